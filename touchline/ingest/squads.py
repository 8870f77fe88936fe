"""Extract squad members, which determine the person details to load."""

from pyspark.sql import DataFrame

from touchline.functions.json_values import integer, parse
from touchline.ingest.responses import explode_records
from touchline.operators.frames import aggregate
from touchline.operators.joins import excluding


def explode_squad_listings(parsed_df: DataFrame) -> DataFrame:
    """Return one row per squad member per team record, excluding ID 0, which the source uses for unnamed members."""
    squad_expr = parse("_record", "struct<squad:array<struct<id:variant>>>") + ".squad"
    members_df = explode_records(parsed_df, "teams").selectExpr(
        "* EXCEPT (_record)", f"explode({squad_expr}) AS member"
    )
    return members_df.selectExpr(
        "competition_code",
        "season_year",
        "id AS team_id",
        f"{integer('id').read('member')} AS person_id",
        "_response_id",
        "_ingested_at",
    ).where("person_id != 0")


def aggregate_squad_members(listings_df: DataFrame) -> DataFrame:
    """Return each team's squad members per season, with response counts and first and last seen timestamps."""
    return aggregate(
        listings_df.distinct(),
        ["competition_code", "season_year", "team_id", "person_id"],
        response_count="count(*)",
        first_seen="min(_ingested_at)",
        last_seen="max(_ingested_at)",
    )


def missing_details(
    listings_df: DataFrame, parsed_df: DataFrame, raw_persons_df: DataFrame
) -> DataFrame:
    """Return squad members with no person record in either the raw table or the readable responses."""
    known_ids_df = raw_persons_df.selectExpr("id AS person_id").unionByName(
        explode_records(parsed_df, "persons").selectExpr("id AS person_id")
    )
    members_df = aggregate(
        listings_df,
        ["person_id"],
        team_count="count(DISTINCT team_id)",
        first_seen="min(_ingested_at)",
    )
    return excluding(members_df, known_ids_df.distinct())
