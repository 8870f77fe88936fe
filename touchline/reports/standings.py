"""League tables, both as reported by the source and recomputed from match results."""

from pyspark.sql import DataFrame

from touchline.functions.literals import literal
from touchline.models.results import HAS_SCOPE, team_totals
from touchline.operators.frames import aggregate
from touchline.operators.joins import join_on, join_dimension, semi_join
from touchline.operators.sorted_groups import number_rows, sort_groups
from touchline.schemas import SCOPE
from touchline.scratch import checkpoint

# A team season has one row per matchday, so window partitions on this key stay small at any scale.
_TEAM_SEASON_KEY = (*SCOPE, "team_id")
_MATCHDAY_WINDOW = f"PARTITION BY {', '.join(_TEAM_SEASON_KEY)} ORDER BY matchday"


def league_table(
    fct_standings: DataFrame,
    dim_competitions: DataFrame,
    dim_teams: DataFrame,
    competition_id: int | None = None,
    season_year: int | None = None,
    matchday: int | None = None,
) -> DataFrame:
    """Return standings with competition and team names, defaulting to each competition season's latest matchday."""
    standings = fct_standings
    for column, value in (
        ("competition_id", competition_id),
        ("season_year", season_year),
        ("matchday", matchday),
    ):
        if value is not None:
            standings = standings.where(f"{column} = {literal(value)}")
    if matchday is None:
        standings = semi_join(
            standings, aggregate(standings, SCOPE, matchday="max(matchday)")
        )
    standings = join_dimension(
        standings,
        "competition_id",
        dim_competitions,
        "competition_id",
        competition_name="name",
    )
    standings = join_dimension(
        standings, "team_id", dim_teams, "team_id", team_name="name"
    )
    return standings.selectExpr(
        "competition_id",
        "competition_name",
        "season_year",
        "matchday",
        "type",
        "position",
        "team_id",
        "team_name",
        "played_games",
        "won",
        "drawn",
        "lost",
        "goals_for",
        "goals_against",
        "goal_difference",
        "points",
    )


def standings_movement(fct_standings: DataFrame) -> DataFrame:
    """Compute each team's change in position and points since the previous stored snapshot."""
    return fct_standings.where(
        "type = 'TOTAL' AND matchday IS NOT NULL AND team_id IS NOT NULL"
    ).selectExpr(
        *_TEAM_SEASON_KEY,
        "matchday",
        "position",
        "points",
        f"lag(matchday) OVER ({_MATCHDAY_WINDOW}) AS previous_matchday",
        f"lag(position) OVER ({_MATCHDAY_WINDOW}) - position AS places_gained",
        f"points - lag(points) OVER ({_MATCHDAY_WINDOW}) AS points_gained",
        f"min(position) OVER ({_MATCHDAY_WINDOW} ROWS UNBOUNDED PRECEDING) AS best_position",
    )


def standings_by_matchday(fct_matches: DataFrame) -> DataFrame:
    """Recompute standings after every matchday from results, since a backfilled season has only its last snapshot.

    Teams rank by points, goal difference, goals and then id. One competition can hold a large share
    of all teams, so ranking avoids shuffling a whole league table into a single task.
    """
    league_matches = fct_matches.where(f"{HAS_SCOPE} AND matchday IS NOT NULL")
    matchday_totals = checkpoint(team_totals(league_matches, [*SCOPE, "matchday"]))
    season_matchdays = aggregate(
        matchday_totals, SCOPE, matchdays="collect_set(matchday)"
    )
    team_seasons = aggregate(
        matchday_totals,
        _TEAM_SEASON_KEY,
        days="map_from_entries(collect_list(struct(matchday, struct(played, points, goals_for, goals_against))))",
    )
    team_matchdays = (
        join_on(team_seasons, season_matchdays, SCOPE)
        .selectExpr(*_TEAM_SEASON_KEY, "days", "explode(matchdays) AS matchday")
        .selectExpr(
            *_TEAM_SEASON_KEY, "matchday", "try_element_at(days, matchday) AS day"
        )
    )
    metrics = {
        "played": "day.played",
        "points": "day.points",
        "goals_for": "day.goals_for",
        "goal_difference": "day.goals_for - day.goals_against",
    }
    cumulative_window = f"OVER ({_MATCHDAY_WINDOW} ROWS UNBOUNDED PRECEDING)"
    running_totals = team_matchdays.selectExpr(
        *_TEAM_SEASON_KEY,
        "matchday",
        *(
            f"sum(coalesce({expr}, 0)) {cumulative_window} AS {name}"
            for name, expr in metrics.items()
        ),
    )
    order_by = ["points DESC", "goal_difference DESC", "goals_for DESC", "team_id"]
    ranked = number_rows(running_totals, [*SCOPE, "matchday"], order_by, "position")
    return ranked.selectExpr(*SCOPE, "matchday", "team_id", "position", *metrics)


def position_at_kickoff(fct_matches: DataFrame, stg_standings: DataFrame) -> DataFrame:
    """Return each team's position in the latest standings snapshot ingested strictly before kick-off.

    This is an as-of join. Snapshots and matches are unioned into one timeline per team and the latest
    snapshot is forward-filled, which avoids joining each match to all of its snapshots.
    """
    snapshots = stg_standings.where(
        "type = 'TOTAL' AND team_id IS NOT NULL"
    ).selectExpr(
        *_TEAM_SEASON_KEY,
        "_ingested_at AS utc_date",
        "struct(_ingested_at, matchday, position, points) AS entry",
    )
    team_matches = fct_matches.selectExpr(
        "match_id",
        "utc_date",
        *SCOPE,
        "stack(2, 'home', home_team_id, 'away', away_team_id) AS (side, team_id)",
    )
    combined = team_matches.unionByName(snapshots, allowMissingColumns=True)
    # Snapshots have a null match id, so they sort after matches with the same timestamp.
    timeline = sort_groups(combined, _TEAM_SEASON_KEY, ["utc_date", "match_id DESC"])
    output_fields = {
        "table_matchday": "matchday",
        "position": "position",
        "points": "points",
    }
    return aggregate(
        timeline.running("max", known="entry").rows().where("match_id IS NOT NULL"),
        ["match_id", "utc_date"],
        **{
            f"{side}_{name}": f"max(if(side = '{side}', known.{field}, NULL))"
            for side in ("home", "away")
            for name, field in output_fields.items()
        },
    )
