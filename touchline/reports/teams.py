"""Team reports computed from played matches."""

from pyspark.sql import DataFrame

from touchline.models.results import explode_team_results, team_totals
from touchline.operators.frames import aggregate
from touchline.operators.joins import join_dimension
from touchline.operators.sorted_groups import SortedGroups, sort_groups
from touchline.schemas import SCOPE

# The condition a result must meet to extend each type of streak.
_STREAK_CONDITIONS = {
    "W": "result = 'W'",
    "D": "result = 'D'",
    "L": "result = 'L'",
    "unbeaten": "result != 'L'",
}


def team_season_stats(fct_matches: DataFrame, dim_teams: DataFrame) -> DataFrame:
    """Aggregate each team's results per competition season."""
    totals = team_totals(
        fct_matches,
        SCOPE,
        won="count_if(scored > conceded)",
        drawn="count_if(scored = conceded)",
        lost="count_if(scored < conceded)",
        clean_sheets="count_if(conceded = 0)",
    )
    return join_dimension(
        totals, "team_id", dim_teams, "team_id", team_name="name"
    ).selectExpr(
        *SCOPE,
        "team_id",
        "team_name",
        "played",
        "won",
        "drawn",
        "lost",
        "goals_for",
        "goals_against",
        "goals_for - goals_against AS goal_difference",
        "points",
        "clean_sheets",
    )


def head_to_head(fct_matches: DataFrame) -> DataFrame:
    """Return the all-time record for each pair of opponents. Team A is the team with the smaller id."""
    pair_results = explode_team_results(fct_matches).where("team_id < opponent_id")
    return aggregate(
        pair_results.withColumnsRenamed(
            {"team_id": "team_a_id", "opponent_id": "team_b_id"}
        ),
        ["team_a_id", "team_b_id"],
        meetings="count(*)",
        a_wins="count_if(scored > conceded)",
        draws="count_if(scored = conceded)",
        b_wins="count_if(scored < conceded)",
        a_goals="sum(scored)",
        b_goals="sum(conceded)",
        last_match_id="max(struct(utc_date, match_id)).match_id",
    )


def team_form(fct_matches: DataFrame, window_size: int = 5) -> DataFrame:
    """Return each team's last ``window_size`` results (oldest first) and rest days before every match."""
    trailing_window = (
        f"OVER ({{group}} ROWS BETWEEN {window_size} PRECEDING AND 1 PRECEDING)"
    )
    metrics = {
        "form": f"array_join(collect_list(result) {trailing_window}, '')",
        "form_points": f"coalesce(sum(points) {trailing_window}, 0)",
        "form_goals_for": f"coalesce(sum(scored) {trailing_window}, 0)",
        "form_goals_against": f"coalesce(sum(conceded) {trailing_window}, 0)",
        "rest_days": "CAST(datediff(utc_date, lag(utc_date) OVER ({group})) AS bigint)",
    }
    sorted_matches = _sort_team_matches(
        fct_matches, "result", "points", "scored", "conceded"
    )
    return (
        sorted_matches.nearby(window_size, **metrics)
        .rows()
        .selectExpr("team_id", "match_id", "utc_date", *metrics)
    )


def team_streaks(fct_matches: DataFrame) -> DataFrame:
    """Return each team's longest winning, unbeaten and losing streaks, and its current streak.

    Uses gaps and islands: matches in a streak share the same running count of results that break that streak type.
    """
    break_counts = _sort_team_matches(fct_matches, "result").running(
        "sum",
        **{
            f"breaks_{kind}": f"if({condition}, 0, 1)"
            for kind, condition in _STREAK_CONDITIONS.items()
        },
    )
    stack_args = ", ".join(
        f"'{kind}', breaks_{kind}, {condition}"
        for kind, condition in _STREAK_CONDITIONS.items()
    )
    streak_matches = (
        break_counts.rows()
        .selectExpr(
            "team_id",
            "breaks_W + breaks_D + breaks_L AS progress",
            f"stack({len(_STREAK_CONDITIONS)}, {stack_args}) AS (kind, breaks, continues)",
        )
        .where("continues")
    )
    streaks = aggregate(
        streak_matches,
        ["team_id", "kind", "breaks"],
        length="count(*)",
        ended="max(progress)",
    )
    return aggregate(
        streaks,
        ["team_id"],
        longest_winning="max(if(kind = 'W', length, 0))",
        longest_unbeaten="max(if(kind = 'unbeaten', length, 0))",
        longest_losing="max(if(kind = 'L', length, 0))",
        current_result="max_by(kind, ended) FILTER (WHERE kind != 'unbeaten')",
        current_length="max_by(length, ended) FILTER (WHERE kind != 'unbeaten')",
    )


def _sort_team_matches(fct_matches: DataFrame, *columns: str) -> SortedGroups:
    """Sort each team's matches chronologically across all competitions and seasons, excluding null dates."""
    team_results = explode_team_results(
        fct_matches.where("utc_date IS NOT NULL")
    ).selectExpr("team_id", "match_id", "utc_date", *columns)
    return sort_groups(team_results, ["team_id"], ["utc_date", "match_id"])
