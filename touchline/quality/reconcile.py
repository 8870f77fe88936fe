"""Reconcile source-reported metrics against values computed from the source's match data."""

from pyspark.sql import DataFrame

from touchline.functions.literals import literal, literal_list
from touchline.models.results import (
    FINISHED,
    HAS_SCOPE,
    filter_played_matches,
    team_totals,
)
from touchline.operators.frames import aggregate, derive, union_all
from touchline.operators.joins import join_on
from touchline.operators.versions import last_per_key
from touchline.schemas import SCOPE

_TEAM_SEASON_KEY = (*SCOPE, "team_id")
_PENDING_STATUSES = ("SCHEDULED", "TIMED", "LIVE", "IN_PLAY", "PAUSED")


def reconcile_standings_with_matches(
    fct_standings: DataFrame, fct_matches: DataFrame
) -> DataFrame:
    """Compare each team's latest standings row with totals computed from matches up to that matchday."""
    overall_df = fct_standings.where(
        "type = 'TOTAL' AND matchday IS NOT NULL AND team_id IS NOT NULL"
    )
    reported_df = last_per_key(overall_df, _TEAM_SEASON_KEY, ["matchday"]).selectExpr(
        *_TEAM_SEASON_KEY,
        "matchday",
        "played_games AS reported_played",
        "points AS reported_points",
        "goal_difference AS reported_goal_difference",
    )
    matchday_totals_df = team_totals(
        fct_matches, [*SCOPE, "matchday"]
    ).withColumnRenamed("matchday", "played_on")
    metrics = {
        "played": "played",
        "points": "points",
        "goal_difference": "goals_for - goals_against",
    }
    comparison_df = aggregate(
        join_on(reported_df, matchday_totals_df, _TEAM_SEASON_KEY, "left"),
        reported_df.columns,
        **{
            f"computed_{name}": f"sum(if(played_on <= matchday, {expr}, 0))"
            for name, expr in metrics.items()
        },
    )
    return comparison_df.selectExpr(
        *_TEAM_SEASON_KEY,
        "matchday",
        *(
            f"{prefix}_{name}"
            for name in metrics
            for prefix in ("reported", "computed")
        ),
        f"{' AND '.join(f'reported_{name} <=> computed_{name}' for name in metrics)} AS agrees",
    )


def reconcile_scorers_with_events(
    fct_top_scorers: DataFrame, current_matches_df: DataFrame
) -> DataFrame:
    """Compare each scorer's reported goals with goal events in finished matches, excluding own goals."""
    goals_df = current_matches_df.where(f"{FINISHED} AND {HAS_SCOPE}").selectExpr(
        *SCOPE, "inline(goals)"
    )
    scorer_goals_df = goals_df.where(
        "person_id IS NOT NULL AND NOT detail <=> 'OWN'"
    ).selectExpr(
        *SCOPE, "person_id", "false AS listed", "CAST(NULL AS bigint) AS goals"
    )
    comparison_df = aggregate(
        scorer_goals_df.unionByName(
            fct_top_scorers.selectExpr(*SCOPE, "person_id", "true AS listed", "goals")
        ),
        [*SCOPE, "person_id"],
        reported_goals="max(goals)",
        event_goals="count_if(NOT listed)",
        listed="bool_or(listed)",
    )
    verdict_expr = "CASE WHEN NOT listed THEN 'unlisted' WHEN reported_goals = event_goals THEN 'agrees' ELSE 'differs' END"
    return derive(comparison_df, verdict=verdict_expr).drop("listed")


def reconcile_scores_with_events(current_matches_df: DataFrame) -> DataFrame:
    """Return played matches whose goal events or winner contradict the score, with the first problem found."""
    goal_counts_df = derive(
        filter_played_matches(current_matches_df),
        home_goal_events="CAST(size(filter(goals, goal -> goal.team_id = home_team_id)) AS bigint)",
        away_goal_events="CAST(size(filter(goals, goal -> goal.team_id = away_team_id)) AS bigint)",
    )
    problem_expr = """CASE
        WHEN size(goals) = 0 AND (home_score_full != 0 OR away_score_full != 0) THEN 'no_goal_events'
        WHEN home_goal_events != home_score_full OR away_goal_events != away_score_full THEN 'goal_count'
        WHEN home_score_full != away_score_full
            AND NOT winner <=> if(home_score_full > away_score_full, 'HOME_TEAM', 'AWAY_TEAM') THEN 'winner' END"""
    return goal_counts_df.selectExpr(
        "match_id",
        f"{problem_expr} AS problem",
        "home_score_full",
        "away_score_full",
        "home_goal_events",
        "away_goal_events",
        "winner",
    ).where("problem IS NOT NULL")


def overdue_results(
    fct_matches: DataFrame, raw_matches: DataFrame, grace_days: int = 2
) -> DataFrame:
    """Count matches per season that are still scheduled or in progress over ``grace_days`` after kick-off.

    A default load never reloads an existing match, so these have no score until their season is
    refreshed or change tracking is enabled. Age is measured against the latest ingestion time.
    """
    last_ingested_at = raw_matches.selectExpr("max(_ingested_at)").first()[0]
    pending_df = fct_matches.where(f"status IN ({literal_list(_PENDING_STATUSES)})")
    overdue_df = pending_df.where(
        f"utc_date + INTERVAL {grace_days} DAYS < {literal(last_ingested_at)}"
    )
    return aggregate(
        overdue_df,
        SCOPE,
        matches="count(*)",
        oldest_kickoff="min(utc_date)",
        newest_kickoff="max(utc_date)",
    )


def season_coverage(
    planned_scopes_df: DataFrame,
    fct_matches: DataFrame,
    fct_standings: DataFrame,
    fct_top_scorers: DataFrame,
) -> DataFrame:
    """Count the rows in each fact table for every season that is available from the source or already stored."""
    facts = {
        "match_rows": fct_matches,
        "standing_rows": fct_standings,
        "scorer_rows": fct_top_scorers,
    }
    sources = {"offered": planned_scopes_df.where("status = 'ready'"), **facts}
    combined_df = union_all(
        df.selectExpr(*SCOPE, f"'{origin}' AS origin") for origin, df in sources.items()
    )
    seasons_df = aggregate(
        combined_df.where(HAS_SCOPE),
        SCOPE,
        offered="bool_or(origin = 'offered')",
        **{name: f"count_if(origin = '{name}')" for name in facts},
    )
    count_columns = ", ".join(facts)
    coverage_expr = f"""CASE WHEN least({count_columns}) > 0 THEN 'complete'
        WHEN greatest({count_columns}) = 0 THEN 'missing' ELSE 'partial' END"""
    return derive(seasons_df, coverage=coverage_expr)
