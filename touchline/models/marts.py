"""The star schema: five dimension tables and four fact tables.

In addition to its declared columns, each fact table has ``_ingested_at`` and the scope columns, which
the warehouse uses for merging and partitioning.
"""

from pyspark.sql import DataFrame

from touchline.functions.keys import surrogate_key
from touchline.models.intermediate import EVENT_ID, EVENTS
from touchline.models.staging import SCORER_KEY, STANDING_KEY
from touchline.operators.frames import derive
from touchline.operators.versions import newest
from touchline.schemas import MARTS, SCOPE


def dim_areas(stg_areas: DataFrame) -> DataFrame:
    """Return the distinct area records. A renamed area produces two rows, which the checks report."""
    return stg_areas.selectExpr(*MARTS["dim_areas"]).distinct()


def dim_competitions(stg_competitions: DataFrame) -> DataFrame:
    """Return the latest record for each competition."""
    return newest(stg_competitions, "competition_id").selectExpr(
        *MARTS["dim_competitions"]
    )


def dim_teams(stg_teams: DataFrame) -> DataFrame:
    """Return the latest record for each team."""
    return newest(stg_teams, "team_id").selectExpr(*MARTS["dim_teams"])


def dim_persons(stg_persons: DataFrame) -> DataFrame:
    """Return the latest record for each person."""
    return newest(stg_persons, "person_id").selectExpr(*MARTS["dim_persons"])


def dim_seasons(int_competition_seasons: DataFrame) -> DataFrame:
    """Return one row per competition season, with a key such as ``PL-2023`` (null if either part is null)."""
    return int_competition_seasons.selectExpr(
        "concat(competition_code, '-', CAST(season_year AS string)) AS season_key",
        *SCOPE,
        "season_start_date AS start_date",
        "season_end_date AS end_date",
    )


def fct_matches(current_matches: DataFrame) -> DataFrame:
    """Return the schedule, status, teams, scores, winner and ``referee_names`` of each match."""
    return current_matches.selectExpr(
        *MARTS["fct_matches"], "referee_names", "_ingested_at"
    )


def fct_standings(stg_standings: DataFrame) -> DataFrame:
    """Return the standings reported by the source, one row per team, matchday and table type."""
    standings = derive(stg_standings, standing_id=surrogate_key(*STANDING_KEY))
    return standings.selectExpr(*MARTS["fct_standings"], "_ingested_at")


def fct_top_scorers(stg_top_scorers: DataFrame) -> DataFrame:
    """Return each scorer's latest season totals, as reported by the source."""
    scorers = derive(stg_top_scorers, scorer_id=surrogate_key(*SCORER_KEY))
    return scorers.selectExpr(*MARTS["fct_top_scorers"], "_ingested_at")


def fct_match_events(current_matches: DataFrame) -> DataFrame:
    """Return one row per event with a unique id. Duplicate hashes get the suffixes ``-2``, ``-3`` and so on.

    Sorting each match's event array makes events with the same hash adjacent, so they can be numbered
    without a shuffle.
    """
    # Use an outer explode: an inner one makes Spark infer a filter that sorts each array two more times.
    events = (
        current_matches.selectExpr(
            "match_id", *SCOPE, "_ingested_at", f"sort_array({EVENTS}) AS events"
        )
        .selectExpr(
            "*",
            "arrays_zip(events.event_type, events.minute, events.person_id) AS hashed",
        )
        .selectExpr("*", "posexplode_outer(events) AS (place, event)")
        .where("place IS NOT NULL")
        .selectExpr("*", "event.*")
    )
    suffix_sql = """if(get(hashed, place - 1) = hashed[place],
        concat('-', CAST(place + 2 - array_position(hashed, hashed[place]) AS string)), '')"""
    events_with_id = derive(events, event_id=f"concat({EVENT_ID}, {suffix_sql})")
    return events_with_id.selectExpr(*MARTS["fct_match_events"], *SCOPE, "_ingested_at")
