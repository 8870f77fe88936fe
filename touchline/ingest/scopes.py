"""Determine which competitions and seasons to load."""

from pyspark.sql import DataFrame

from touchline.functions.json_values import leading_year, text
from touchline.functions.literals import literal
from touchline.ingest.resources import FETCH_ORDER, FIRST_SEASON
from touchline.ingest.responses import filter_by_resource, explode_records
from touchline.operators.flatten import flatten
from touchline.operators.frames import derive
from touchline.operators.joins import join_on
from touchline.operators.sorted_groups import number_rows
from touchline.operators.versions import last_per_key


def get_latest_competition_ids(parsed_df: DataFrame) -> DataFrame:
    """Return the latest ID for each competition code, along with the ID of its source response."""
    competitions_df = flatten(
        explode_records(parsed_df, "competitions").where("id IS NOT NULL"),
        competition_code=text("_record.code"),
    )
    latest_df = last_per_key(
        competitions_df.selectExpr("competition_code", "id", *FETCH_ORDER),
        ["competition_code"],
        FETCH_ORDER,
    )
    return latest_df.selectExpr(
        "competition_code", "id AS competition_id", "_response_id"
    )


def get_planned_competitions(parsed_df: DataFrame, plan_codes: DataFrame) -> DataFrame:
    """Return each planned ``competition_code`` with its ``competition_id``, which is null for unknown codes."""
    planned_df = plan_codes.where("code IS NOT NULL").selectExpr(
        "code AS competition_code"
    )
    return join_on(
        planned_df,
        get_latest_competition_ids(parsed_df).drop("_response_id"),
        ["competition_code"],
        "left",
    )


def filter_by_season(responses_df: DataFrame, season: int | None = None) -> DataFrame:
    """Filter responses to ``season``, or by default to all seasons from ``FIRST_SEASON`` onward."""
    return responses_df.where(
        f"season_year >= {FIRST_SEASON}"
        if season is None
        else f"season_year = {literal(season)}"
    )


def get_available_seasons(
    parsed_df: DataFrame, first_season: int = FIRST_SEASON
) -> DataFrame:
    """Return the season start years in each competition's latest readable detail response, numbered in order."""
    details_df = filter_by_resource(parsed_df, "competition_detail").where(
        "status = 'readable' AND competition_code IS NOT NULL"
    )
    latest_df = last_per_key(
        details_df, ["competition_code"], ["fetched_at", "response_id"]
    )
    seasons_df = flatten(
        explode_records(latest_df, "competition_detail"),
        season_year=leading_year("_record.startDate"),
    )
    years_df = (
        seasons_df.selectExpr("competition_code", "season_year")
        .where(f"season_year >= {first_season}")
        .distinct()
    )
    return derive(
        years_df,
        season_no="CAST(row_number() OVER (PARTITION BY competition_code ORDER BY season_year) AS bigint)",
    )


def get_planned_scopes(parsed_df: DataFrame, plan_codes: DataFrame) -> DataFrame:
    """Return each planned code with its ID and seasons. A code missing either gets one row, flagged in ``status``."""
    scopes_df = join_on(
        get_planned_competitions(parsed_df, plan_codes),
        get_available_seasons(parsed_df),
        ["competition_code"],
        "left",
    )
    return scopes_df.where(
        "competition_id IS NOT NULL OR coalesce(season_no, 1) = 1"
    ).selectExpr(
        "competition_code",
        "nvl2(competition_id, season_year, NULL) AS season_year",
        "competition_id",
        """CASE WHEN competition_id IS NULL THEN 'unknown_code'
           WHEN season_year IS NULL THEN 'no_seasons' ELSE 'ready' END AS status""",
    )


def build_load_plan(parsed_df: DataFrame, plan_codes: DataFrame) -> DataFrame:
    """Return :func:`get_planned_scopes` with a ``load_order`` row number, ordered by code and season."""
    return number_rows(
        get_planned_scopes(parsed_df, plan_codes),
        [],
        ["competition_code", "season_year"],
        "load_order",
    )
