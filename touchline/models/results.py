"""Business rules for played matches and per-team results, shared by all reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from touchline.operators.frames import aggregate

FINISHED = "status = 'FINISHED'"
HAS_TWO_TEAMS = "home_team_id != away_team_id"
HAS_SCORE = "home_score_full IS NOT NULL AND away_score_full IS NOT NULL"
HAS_SCOPE = "competition_id IS NOT NULL AND season_year IS NOT NULL"


def filter_played_matches(matches: DataFrame) -> DataFrame:
    """Keep finished matches with two different teams and a full-time score. Awarded matches are excluded."""
    return matches.where(f"{FINISHED} AND {HAS_TWO_TEAMS} AND {HAS_SCORE}")


def explode_team_results(matches: DataFrame) -> DataFrame:
    """Return two rows per played match, one for each ``team_id``, with its ``result`` and ``points``.

    The result is based on the full-time score, so a match decided by a shoot-out counts as a draw.
    """
    team_matches = filter_played_matches(matches).selectExpr(
        "*",
        """stack(2, true, home_team_id, away_team_id, home_score_full, away_score_full,
                    false, away_team_id, home_team_id, away_score_full, home_score_full)
           AS (at_home, team_id, opponent_id, scored, conceded)""",
    )
    return team_matches.selectExpr(
        "*",
        "CASE WHEN scored > conceded THEN 'W' WHEN scored = conceded THEN 'D' ELSE 'L' END AS result",
        "CASE WHEN scored > conceded THEN 3L WHEN scored = conceded THEN 1L ELSE 0L END AS points",
    )


def team_totals(matches: DataFrame, keys: Sequence[str], **measures: str) -> DataFrame:
    """Aggregate matches played, points, goals and any extra ``measures`` by ``keys`` and team."""
    return aggregate_team_results(explode_team_results(matches), keys, **measures)


def aggregate_team_results(
    team_results: DataFrame, keys: Sequence[str], **measures: str
) -> DataFrame:
    """Compute :func:`team_totals` from rows produced by :func:`explode_team_results`."""
    return aggregate(
        team_results,
        [*keys, "team_id"],
        played="count(*)",
        points="sum(points)",
        goals_for="sum(scored)",
        goals_against="sum(conceded)",
        **measures,
    )
