"""Reports on individual matches and aggregate results."""

from pyspark.sql import DataFrame

from touchline.models.intermediate import EVENTS
from touchline.models.results import FINISHED, filter_played_matches
from touchline.operators.frames import aggregate, derive, roll_up
from touchline.operators.joins import join_dimension
from touchline.operators.sorted_groups import sort_groups
from touchline.schemas import SCOPE

_EVENT_ORDER = (
    "minute",
    "event_type",
    "person_id",
    "team_id",
    "detail",
    "additional_person_id",
)
_TRACKED_COLUMNS = ("status", "utc_date", "home_score_full", "away_score_full")


def match_results(
    fct_matches: DataFrame, dim_competitions: DataFrame, dim_teams: DataFrame
) -> DataFrame:
    """Return finished matches with competition and team names, newest first.

    Matches whose competition or teams are missing from the dimensions are excluded.
    """
    enriched = join_dimension(
        fct_matches.where(FINISHED),
        "competition_id",
        dim_competitions,
        "competition_id",
        "inner",
        competition_name="name",
        competition_code="code",
    )
    enriched = join_dimension(
        enriched, "home_team_id", dim_teams, "team_id", "inner", home_team_name="name"
    )
    enriched = join_dimension(
        enriched, "away_team_id", dim_teams, "team_id", "inner", away_team_name="name"
    )
    results = enriched.selectExpr(
        "match_id",
        "competition_name",
        "competition_code",
        "season_year",
        "matchday",
        "stage",
        "utc_date",
        "status",
        "home_team_name",
        "away_team_name",
        "home_score_full",
        "away_score_full",
        "home_score_half",
        "away_score_half",
        "winner",
    )
    return results.orderBy("utc_date", "match_id", ascending=[False, True])


def match_detail(current_matches: DataFrame, dim_persons: DataFrame) -> DataFrame:
    """Return numbered events with score, referees and names. A match without events has one row, numbered 0."""
    return build_match_timeline(
        current_matches.selectExpr("*", f"inline_outer({EVENTS})"), dim_persons
    )


def build_match_timeline(match_events: DataFrame, dim_persons: DataFrame) -> DataFrame:
    """Build the :func:`match_detail` report from matches left-joined to their events."""
    order_by = ", ".join(f"{column} NULLS LAST" for column in _EVENT_ORDER)
    timeline = match_events.selectExpr(
        "match_id",
        "status",
        "home_score_full",
        "away_score_full",
        "referee_names AS referees",
        *_EVENT_ORDER,
        f"nvl2(event_type, row_number() OVER (PARTITION BY match_id ORDER BY {order_by}), 0L) AS event_no",
    )
    for role in ("person", "additional_person"):
        timeline = join_dimension(
            timeline,
            f"{role}_id",
            dim_persons,
            "person_id",
            spread_by="match_id",
            **{f"{role}_name": "name"},
        )
    return timeline.selectExpr(
        "match_id",
        "event_no",
        "status",
        "home_score_full",
        "away_score_full",
        "referees",
        "event_type",
        "minute",
        "team_id",
        "detail",
        "person_id",
        "person_name",
        "additional_person_id",
        "additional_person_name",
    )


def score_progression(current_matches: DataFrame) -> DataFrame:
    """Compute the running score after each goal in a played match, and classify the goal's effect.

    Goals are ordered by minute (nulls last), then by their position in the source array.
    """
    goals = (
        filter_played_matches(current_matches)
        .selectExpr(
            "match_id",
            "home_team_id",
            "away_team_id",
            "posexplode(goals) AS (place, goal)",
        )
        .where("goal.team_id IN (home_team_id, away_team_id)")
    )
    cumulative_window = "OVER (PARTITION BY match_id ORDER BY goal.minute NULLS LAST, place ROWS UNBOUNDED PRECEDING)"
    running_scores = goals.selectExpr(
        "match_id",
        f"count(*) {cumulative_window} AS goal_no",
        "goal.minute AS minute",
        "goal.team_id AS team_id",
        f"sum(if(goal.team_id = home_team_id, 1, 0)) {cumulative_window} AS home_goals",
        f"sum(if(goal.team_id = away_team_id, 1, 0)) {cumulative_window} AS away_goals",
        "home_team_id",
    )
    margin = (
        "if(team_id = home_team_id, home_goals - away_goals, away_goals - home_goals)"
    )
    effect = f"""CASE WHEN goal_no = 1 THEN 'opener' WHEN {margin} < 0 THEN 'pulls_back'
        WHEN {margin} = 0 THEN 'equaliser' WHEN {margin} = 1 THEN 'takes_lead' ELSE 'extends_lead' END"""
    return running_scores.selectExpr("* EXCEPT (home_team_id)", f"{effect} AS effect")


def match_history(stg_matches: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each match's status, kick-off time and score across loads."""
    snapshots = stg_matches.selectExpr(
        "match_id", "_ingested_at", *_TRACKED_COLUMNS
    ).distinct()
    state = f"struct({', '.join(_TRACKED_COLUMNS)})"
    versioned = (
        sort_groups(snapshots, ["match_id"], ["_ingested_at"])
        .nearby(
            1,
            previous=f"lag({state}) OVER ({{group}})",
            next_load="lead(_ingested_at) OVER ({group})",
        )
        .running("sum", version_no=f"if(previous <=> {state}, 0, 1)")
        .rows()
    )
    return aggregate(
        versioned,
        ["match_id", "version_no", *_TRACKED_COLUMNS],
        valid_from="min(_ingested_at)",
        valid_to="max_by(next_load, _ingested_at)",
        load_count="count(*)",
    )


def results_rollup(fct_matches: DataFrame) -> DataFrame:
    """Aggregate results, goals and home advantage overall and by competition, season and matchday."""
    totals = roll_up(
        filter_played_matches(fct_matches),
        {
            "competition": "competition_id",
            "season": "season_year",
            "matchday": "matchday",
        },
        matches="count(*)",
        home_wins="count_if(home_score_full > away_score_full)",
        draws="count_if(home_score_full = away_score_full)",
        away_wins="count_if(home_score_full < away_score_full)",
        goals="sum(home_score_full + away_score_full)",
    )
    return derive(
        totals, goals_per_match="goals / matches", home_win_share="home_wins / matches"
    )


def attendance_quantiles(current_matches: DataFrame) -> DataFrame:
    """Estimate the 10th, 50th and 90th attendance percentiles per season, with at most 0.1% rank error."""
    season_quantiles = aggregate(
        current_matches.where(f"{FINISHED} AND attendance IS NOT NULL"),
        SCOPE,
        matches="count(*)",
        quantiles="percentile_approx(attendance, array(0.1, 0.5, 0.9), 1000)",
    )
    return season_quantiles.selectExpr(
        *SCOPE,
        "matches",
        "quantiles[0] AS p10",
        "quantiles[1] AS p50",
        "quantiles[2] AS p90",
    )
