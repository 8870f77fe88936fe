"""Elo ratings within each competition.

Ratings depend on match order, so related matches must be processed sequentially in one task. Matches
that share no team, directly or transitively, are independent. Over the years promotion connects all
teams in a league, but within one year its divisions and regions are disconnected. Matches are therefore
split into periods, and each period into connected components that are processed in parallel. A team's
rating carries forward to the next period in which it plays, or is final if there is none.
"""

from collections.abc import Iterator
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import DataFrame

from touchline.models.results import filter_played_matches
from touchline.operators.frames import derive, union_all
from touchline.operators.graphs import connected_components
from touchline.operators.joins import join_on
from touchline.scratch import Scratch, checkpoint

INITIAL_RATING = 1500.0
K_FACTOR = 20.0

_RATINGS_DDL = "competition_id bigint, team_id bigint, next_step int, matches bigint, rating double, peak_rating double"


def team_elo(fct_matches: DataFrame, months_per_period: int = 12) -> DataFrame:
    """Compute each team's match count, final rating and peak rating per competition, across seasons.

    Periods are aligned to July, when most seasons start. Shorter periods produce smaller components and
    more steps, but do not affect the ratings.
    """
    matches = (
        filter_played_matches(fct_matches)
        .where("competition_id IS NOT NULL AND utc_date IS NOT NULL")
        .selectExpr(
            "competition_id",
            f"(12 * year(utc_date) + month(utc_date) - 7) DIV {months_per_period} AS period",
            "utc_date",
            "match_id",
            "home_team_id AS team_id",
            "away_team_id",
            """CASE WHEN home_score_full > away_score_full THEN 1D
           WHEN home_score_full = away_score_full THEN 0.5D ELSE 0D END AS outcome""",
        )
    )
    with Scratch(fct_matches.sparkSession) as scratch:
        matches = scratch.save(matches)
        teams = scratch.save(_schedule_steps(matches), split_by="step")
        matches = scratch.save(
            join_on(matches, teams, ["competition_id", "period", "team_id"]),
            split_by="step",
        )
        results: list[DataFrame] = []
        for step in range(1, teams.selectExpr("coalesce(max(step), 1)").first()[0] + 1):
            prior_ratings = [df.where(f"next_step = {step}") for df in results]
            initial_state = _with_ratings(teams.where(f"step = {step}"), prior_ratings)
            results.append(
                scratch.save(
                    _replay_games(initial_state, matches.where(f"step = {step}")),
                    split_by="next_step",
                )
            )
        return checkpoint(union_all(results).where("next_step = 0").drop("next_step"))


def _schedule_steps(matches: DataFrame) -> DataFrame:
    """Assign each team and period a connected component (``unit``), a ``step`` and a ``next_step`` (0 if none)."""
    group_keys = ["competition_id", "period"]
    edges = matches.selectExpr(*group_keys, "team_id AS a", "away_team_id AS b")
    components = connected_components(edges, group_keys).toDF(
        *group_keys, "team_id", "unit"
    )
    periods = components.select(*group_keys).distinct()
    steps = periods.selectExpr(
        *group_keys,
        "row_number() OVER (PARTITION BY competition_id ORDER BY period) AS step",
    )
    next_step = (
        "lead(step, 1, 0) OVER (PARTITION BY competition_id, team_id ORDER BY step)"
    )
    return derive(join_on(components, steps, group_keys), next_step=next_step)


def _with_ratings(teams: DataFrame, prior_ratings: list[DataFrame]) -> DataFrame:
    """Add each team's rating state from earlier steps, using the initial values for new teams."""
    defaults = {
        "matches": "0L",
        "rating": f"{INITIAL_RATING}D",
        "peak_rating": f"{INITIAL_RATING}D",
    }
    if not prior_ratings:
        return derive(teams, **defaults)
    joined_df = join_on(
        teams,
        union_all(prior_ratings).drop("next_step"),
        ["competition_id", "team_id"],
        "left",
    )
    return derive(
        joined_df,
        **{name: f"coalesce({name}, {value})" for name, value in defaults.items()},
    )


def _replay_games(teams: DataFrame, matches: DataFrame) -> DataFrame:
    """Apply Elo updates in match order. Each component's team rows sort first, so its matches can be streamed."""
    column_names = [column.split()[0] for column in _RATINGS_DDL.split(", ")]
    schema = pa.schema(
        zip(
            column_names,
            (
                pa.int64(),
                pa.int64(),
                pa.int32(),
                pa.int64(),
                pa.float64(),
                pa.float64(),
            ),
        )
    )

    def rate_component(competition_id: int, rows: Iterator[tuple]) -> Iterator[tuple]:
        next_steps = {}
        match_counts = {}
        ratings = {}
        peaks = {}
        for _, _, team, away_team, outcome, *state in rows:
            if away_team is None:
                next_steps[team], match_counts[team], ratings[team], peaks[team] = state
                continue
            home_delta = K_FACTOR * (
                outcome - 1 / (1 + 10 ** ((ratings[away_team] - ratings[team]) / 400))
            )
            for side, delta in ((team, home_delta), (away_team, -home_delta)):
                match_counts[side] += 1
                ratings[side] += delta
                peaks[side] = max(peaks[side], ratings[side])
        return (
            (
                competition_id,
                team,
                next_steps[team],
                match_counts[team],
                ratings[team],
                peaks[team],
            )
            for team in ratings
        )

    def rate_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        rated_teams = (
            team
            for key, group in groupby(rows, lambda row: row[:2])
            for team in rate_component(key[0], group)
        )
        for chunk in batched(rated_teams, 10_000):
            yield pa.record_batch(list(zip(*chunk)), schema=schema)

    partition_keys = ("competition_id", "unit")
    input_df = teams.unionByName(matches, allowMissingColumns=True).repartition(
        *partition_keys
    )
    input_df = input_df.sortWithinPartitions(*partition_keys, "utc_date", "match_id")
    return input_df.select(
        *partition_keys, "team_id", "away_team_id", "outcome", *column_names[2:]
    ).mapInArrow(rate_partition, _RATINGS_DDL)
