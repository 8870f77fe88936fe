"""Queries over API responses in the landing zone, before they are loaded."""

from pyspark.sql import DataFrame, SparkSession

from touchline.ingest import requests, scopes, squads
from touchline.ingest.responses import (
    filter_by_resource,
    parse_responses,
    summarize_response_statuses,
)
from touchline.operators.joins import semi_join
from touchline.plans.run import start_run
from touchline.plans.skips import store_rejects
from touchline.quality import profiles
from touchline.queries.trial import create_scratch_warehouse
from touchline.scratch import checkpoint
from touchline.sources.dataset import Dataset
from touchline.sources.landing import write_landing_responses, read_landed


def scan_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write responses to the landing zone as JSON Lines, read them back, and return each one's parse status.

    Rejected responses are stored with their reject reason and original body.
    """
    dataset = Dataset(spark, data_dir)
    warehouse = create_scratch_warehouse(dataset)
    landing_path = warehouse.root.path("landing")
    write_landing_responses(dataset.responses(), landing_path)
    parsed_df = checkpoint(
        parse_responses(read_landed(spark, landing_path)).drop("records")
    )
    with start_run(warehouse, "scan") as run:
        store_rejects(run, parsed_df)
    return summarize_response_statuses(parsed_df)


def discover_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seasons available from the source for each competition, from 2022 onward."""
    return scopes.get_available_seasons(
        parse_responses(Dataset(spark, data_dir).table("api_responses"))
    )


def resolve_scopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the planned codes to an ordered list of competition ids and seasons, flagging unknown codes."""
    dataset = Dataset(spark, data_dir)
    return scopes.build_load_plan(
        parse_responses(dataset.table("api_responses")), dataset.plan_codes()
    )


def squad_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the members of each squad for every planned competition and season."""
    return squads.aggregate_squad_members(_planned_listings(Dataset(spark, data_dir)))


def missing_person_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return squad members whose details are neither stored nor landed and still need to be fetched."""
    dataset = Dataset(spark, data_dir)
    parsed_df = parse_responses(dataset.responses())
    return squads.missing_details(
        _planned_listings(dataset), parsed_df, dataset.table("raw_persons")
    )


def pending_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return planned requests that have no readable response yet and need to be sent or retried."""
    dataset = Dataset(spark, data_dir)
    planned_scopes_df = scopes.get_planned_scopes(
        parse_responses(dataset.table("api_responses")), dataset.plan_codes()
    )
    return requests.find_pending_requests(
        planned_scopes_df, parse_responses(dataset.responses())
    )


def rate_limit_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per hour, the responses fetched in excess of the source's rate limit of ten requests per minute."""
    return requests.count_rate_limit_breaches(
        Dataset(spark, data_dir).table("api_responses")
    )


def payload_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the source's payload fields, their JSON types, and which of them the raw tables drop."""
    return profiles.field_drift(parse_responses(Dataset(spark, data_dir).responses()))


def _planned_listings(dataset: Dataset) -> DataFrame:
    teams_df = scopes.filter_by_season(filter_by_resource(dataset.responses(), "teams"))
    return squads.explode_squad_listings(
        parse_responses(
            semi_join(teams_df, dataset.plan_codes().toDF("competition_code"))
        )
    )
