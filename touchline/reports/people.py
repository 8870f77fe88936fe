"""Reports on players and referees."""

from pyspark.sql import DataFrame

from touchline.functions.sketches import distinct_sketch
from touchline.models.intermediate import EVENTS
from touchline.models.results import FINISHED
from touchline.operators.frames import aggregate, roll_up
from touchline.operators.joins import join_on, join_dimension
from touchline.operators.versions import first_per_key
from touchline.schemas import SCOPE

_SENT_OFF = "IN ('RED', 'YELLOW_RED')"

# The predicate for each player metric. ``is_main`` distinguishes an event's main person from its additional one.
_PLAYER_COUNTS = {
    "goals": "is_main AND event_type = 'GOAL' AND NOT detail <=> 'OWN'",
    "penalty_goals": "is_main AND event_type = 'GOAL' AND detail = 'PENALTY'",
    "own_goals": "is_main AND event_type = 'GOAL' AND detail = 'OWN'",
    "assists": "NOT is_main AND event_type = 'GOAL'",
    "yellow_cards": "is_main AND event_type = 'BOOKING' AND detail = 'YELLOW'",
    "red_cards": f"is_main AND event_type = 'BOOKING' AND detail {_SENT_OFF}",
    "subbed_in": "is_main AND event_type = 'SUBSTITUTION'",
    "subbed_out": "NOT is_main AND event_type = 'SUBSTITUTION'",
}


def scorer_leaderboard(
    fct_top_scorers: DataFrame, dim_persons: DataFrame, dim_teams: DataFrame
) -> DataFrame:
    """Rank each season's scorers by goals. Ties share a rank, and null goals sort last.

    Ranks are computed from scorer counts per goal total, so the window stays small even for large seasons.
    """
    scorer_counts = aggregate(fct_top_scorers, [*SCOPE, "goals"], scorers="count(*)")
    cumulative_scorers = f"sum(scorers) OVER (PARTITION BY {', '.join(SCOPE)} ORDER BY goals DESC ROWS UNBOUNDED PRECEDING)"
    ranks = scorer_counts.selectExpr(
        *SCOPE, "goals", f"{cumulative_scorers} - scorers + 1 AS goal_rank"
    )
    ranked = join_on(fct_top_scorers, ranks, [*SCOPE, "goals"])
    ranked = join_dimension(
        ranked, "person_id", dim_persons, "person_id", person_name="name"
    )
    ranked = join_dimension(ranked, "team_id", dim_teams, "team_id", team_name="name")
    return ranked.selectExpr(
        *SCOPE,
        "goal_rank",
        "person_id",
        "person_name",
        "team_id",
        "team_name",
        "goals",
        "assists",
        "penalties",
    )


def player_season_stats(
    current_matches: DataFrame, dim_persons: DataFrame
) -> DataFrame:
    """Count each player's goals, assists, cards and substitutions in each season's finished matches."""
    # Flag each player's first occurrence in a match's array, to count matches without grouping by match.
    player_events = (
        current_matches.where(FINISHED)
        .selectExpr(*SCOPE, f"{EVENTS} AS events")
        .selectExpr(
            "*", "concat(events.person_id, events.additional_person_id) AS persons"
        )
        .selectExpr("*", "posexplode_outer(persons) AS (place, person_id)")
        .where("person_id IS NOT NULL")
        .selectExpr(
            *SCOPE,
            "person_id",
            *(
                f"events[place % size(events)].{field} AS {field}"
                for field in ("event_type", "detail")
            ),
            "place < size(events) AS is_main",
            "array_position(persons, person_id) = place + 1 AS is_first",
        )
    )
    # Repartition first: a season's matches span all tasks, so partial aggregation would hold most players in each.
    count_exprs = {
        name: f"count_if({condition})" for name, condition in _PLAYER_COUNTS.items()
    }
    group_keys = [*SCOPE, "person_id"]
    totals = aggregate(
        player_events.repartition(*group_keys),
        group_keys,
        matches_with_events="count_if(is_first)",
        **count_exprs,
    )
    return join_dimension(
        totals, "person_id", dim_persons, "person_id", person_name="name"
    ).selectExpr(
        *SCOPE, "person_id", "person_name", "matches_with_events", *_PLAYER_COUNTS
    )


def active_players(current_matches: DataFrame) -> DataFrame:
    """Count events and estimate distinct players, overall and by competition and season.

    HyperLogLog sketches are built from events once per season, then merged for the higher rollup levels.
    """
    events = current_matches.selectExpr(*SCOPE, f"inline({EVENTS})").where(
        "person_id IS NOT NULL"
    )
    season_sketches = aggregate(
        events, SCOPE, event_count="count(*)", sketch=distinct_sketch("person_id")
    )
    return roll_up(
        season_sketches,
        {"competition": "competition_id", "season": "season_year"},
        events="sum(event_count)",
        players="hll_sketch_estimate(hll_union_agg(sketch))",
    )


def substitute_impact(current_matches: DataFrame) -> DataFrame:
    """Aggregate substitute appearances, mean entry minute, and subsequent goals and assists per team and season."""
    substitutions = (
        current_matches.where(FINISHED)
        .selectExpr("match_id", *SCOPE, "goals", "inline(substitutions)")
        .where("minute IS NOT NULL AND team_id IS NOT NULL AND person_id IS NOT NULL")
    )
    is_goal_since_entry = (
        "goal.team_id = team_id AND goal.minute >= minute AND NOT goal.detail <=> 'OWN'"
    )
    contributions = substitutions.selectExpr(
        "match_id",
        *SCOPE,
        "team_id",
        "person_id",
        "minute",
        f"size(filter(goals, goal -> {is_goal_since_entry} AND goal.person_id = person_id)) AS scored",
        f"size(filter(goals, goal -> {is_goal_since_entry} AND goal.additional_person_id = person_id)) AS assisted",
    )
    return aggregate(
        first_per_key(contributions, ["match_id", "team_id", "person_id"], ["minute"]),
        [*SCOPE, "team_id"],
        entries="count(*)",
        mean_entry_minute="avg(minute)",
        goals="sum(scored)",
        assists="sum(assisted)",
    )


def referee_stats(current_matches: DataFrame) -> DataFrame:
    """Count finished matches, cards and penalty goals per main referee and season."""
    main_referee = "get(filter(referees, each -> each.type = 'REFEREE' AND each.referee_id IS NOT NULL), 0)"
    match_stats = current_matches.where(FINISHED).selectExpr(
        "season_year",
        f"{main_referee} AS referee",
        "size(filter(bookings, card -> card.detail = 'YELLOW')) AS yellows",
        f"size(filter(bookings, card -> card.detail {_SENT_OFF})) AS reds",
        "size(filter(goals, goal -> goal.detail = 'PENALTY')) AS penalties",
    )
    return aggregate(
        match_stats.where("referee IS NOT NULL").selectExpr("*", "referee.*"),
        ["referee_id", "season_year"],
        referee_name="max(name)",
        matches="count(*)",
        yellow_cards="sum(yellows)",
        red_cards="sum(reds)",
        penalty_goals="sum(penalties)",
        cards_per_match="sum(yellows + reds) / count(*)",
    )
