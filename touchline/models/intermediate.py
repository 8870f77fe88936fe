"""Intermediate models: the latest version of each match, match events and competition seasons."""

from pyspark.sql import DataFrame

from touchline.functions.json_values import integer, text, parse_typed_array
from touchline.functions.keys import surrogate_key
from touchline.models.staging import MATCH_FACT_FIELDS
from touchline.operators.flatten import flatten
from touchline.operators.frames import aggregate
from touchline.operators.joins import join_on
from touchline.operators.versions import newest
from touchline.schemas import FACTS, SCOPE

EVENT_ID = surrogate_key("match_id", "event_type", "minute", "person_id")

# SQL for the combined event array of a current_matches row.
EVENTS = "concat(goals, bookings, substitutions)"

_TYPED_LISTS = {
    "goals": parse_typed_array(
        "goals",
        event_type="'GOAL'",
        minute=integer("minute"),
        person_id=integer("scorer.id"),
        team_id=integer("team.id"),
        detail=text("type"),
        additional_person_id=integer("assist.id"),
    ),
    "bookings": parse_typed_array(
        "bookings",
        event_type="'BOOKING'",
        minute=integer("minute"),
        person_id=integer("player.id"),
        team_id=integer("team.id"),
        detail=text("card"),
        additional_person_id="CAST(NULL AS bigint)",
    ),
    "substitutions": parse_typed_array(
        "substitutions",
        event_type="'SUBSTITUTION'",
        minute=integer("minute"),
        person_id=integer("playerIn.id"),
        team_id=integer("team.id"),
        detail="'Substitution'",
        additional_person_id=integer("playerOut.id"),
    ),
    "referees": parse_typed_array(
        "referees", referee_id=integer("id"), name=text("name"), type=text("type")
    ),
}

_REFEREE_NAMES = f"""transform(array(array_compact({parse_typed_array("referees", name=text("name"))}.name)),
    names -> if(size(names) > 0, array_join(names, ', '), NULL))[0]"""

SEASON_COLUMNS = (
    "competition_id",
    "name AS competition_name",
    "code AS competition_code",
    "season_year",
    "current_season_start_date AS season_start_date",
    "current_season_end_date AS season_end_date",
    "match_count",
    "area_id",
)


def match_versions(raw_matches: DataFrame, with_lists: bool = True) -> DataFrame:
    """Return all match versions with the fact columns, ``attendance``, ``referee_names`` and optional typed arrays.

    ``goals``, ``bookings`` and ``substitutions`` are arrays with a shared event schema, and ``referees``
    is also an array. Events stay nested in their match, so reports that use both need no join.
    """
    array_exprs = (
        [f"{expr} AS {name}" for name, expr in _TYPED_LISTS.items()]
        if with_lists
        else []
    )
    return flatten(
        raw_matches.withColumnRenamed("id", "match_id"), **MATCH_FACT_FIELDS
    ).selectExpr(
        *FACTS["fct_matches"],
        "attendance",
        f"{_REFEREE_NAMES} AS referee_names",
        *array_exprs,
        "_ingested_at",
    )


def current_matches(raw_matches: DataFrame, with_lists: bool = True) -> DataFrame:
    """Deduplicate :func:`match_versions` to the latest version of each match.

    JSON is parsed first so that the shuffle moves compact event structs instead of raw text.
    """
    return newest(match_versions(raw_matches, with_lists), "match_id")


def int_match_events(matches: DataFrame) -> DataFrame:
    """Explode :func:`current_matches` into one row per goal, booking and substitution.

    ``event_id`` is a hash of match, type, minute and person, so events that agree on all four share an id.
    """
    return matches.selectExpr("match_id", f"inline({EVENTS})").selectExpr(
        f"{EVENT_ID} AS event_id", "*"
    )


def int_competition_seasons(
    matches: DataFrame, stg_competitions: DataFrame
) -> DataFrame:
    """Return each competition season in ``matches`` (one row per match), with its match count.

    Every season gets the start and end dates of the competition's current season. Seasons of
    unknown competitions are kept, with null attributes.
    """
    seasons = aggregate(matches, SCOPE, match_count="count(*)")
    enriched = join_on(
        seasons, newest(stg_competitions, "competition_id"), ["competition_id"], "left"
    )
    return enriched.selectExpr(*SEASON_COLUMNS)
