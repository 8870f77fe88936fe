"""Queries that run the streaming jobs by replaying an exported table in batches.

The stream is stopped after each batch and restarted from its checkpoint for the next.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from touchline.operators.frames import aggregate
from touchline.operators.joins import join_dimension
from touchline.queries.trial import create_scratch_warehouse
from touchline.schemas import FACTS, RAW
from touchline.sources.dataset import Dataset
from touchline.sources.landing import write_landing_responses, stream_landed
from touchline.sources.match_versions import append_versions, stream_versions
from touchline.storage.warehouse import Warehouse
from touchline.streaming import loading, matches, monitoring
from touchline.streaming.replay import split_by_time

DELIVERIES = 3

_StreamingJob = Callable[[Warehouse, DataFrame], StreamingQuery]


def stream_incremental_load(
    spark: SparkSession, data_dir: str, deliveries: int = DELIVERIES
) -> DataFrame:
    """Stream responses from the landing zone and update all marts, with quarantine disabled.

    Returns the final match fact table, with each match's event count and whether the stream inserted it.
    """
    dataset = Dataset(spark, data_dir)
    warehouse = create_scratch_warehouse(dataset, RAW)
    job = partial(
        loading.start_loading, plan_codes=dataset.plan_codes(), quarantine=False
    )
    _replay_responses(dataset, warehouse, job, deliveries)
    event_counts = aggregate(
        warehouse.read("fct_match_events"), ["match_id"], events="count(*)"
    )
    existing_ids = dataset.table("raw_matches").selectExpr("id").distinct()
    fact_df = join_dimension(
        warehouse.read("fct_matches"),
        "match_id",
        event_counts,
        "match_id",
        events="events",
    )
    fact_df = join_dimension(fact_df, "match_id", existing_ids, "id", was_stored="true")
    return fact_df.selectExpr(
        *FACTS["fct_matches"],
        "coalesce(events, 0) AS event_count",
        "was_stored IS NULL AS is_new"
    )


def stream_match_events(
    spark: SparkSession, data_dir: str, deliveries: int = DELIVERIES
) -> DataFrame:
    """Maintain the event fact table from a stream of match versions, deleting retracted events."""
    return _replay_versions(
        Dataset(spark, data_dir), matches.start_match_events, deliveries
    ).read("fct_match_events")


def stream_team_totals(
    spark: SparkSession, data_dir: str, deliveries: int = DELIVERIES
) -> DataFrame:
    """Maintain each team's season totals from a stream of match versions, retracting superseded results."""
    return _replay_versions(
        Dataset(spark, data_dir), matches.start_team_totals, deliveries
    ).read("team_totals")


def stream_response_health(
    spark: SparkSession, data_dir: str, deliveries: int = DELIVERIES
) -> DataFrame:
    """Count responses, rejects and records per resource and hour from the landing zone stream."""
    dataset = Dataset(spark, data_dir)
    warehouse = create_scratch_warehouse(dataset)
    _replay_responses(dataset, warehouse, monitoring.start_response_health, deliveries)
    return warehouse.read("response_health")


def stream_fetch_sessions(
    spark: SparkSession, data_dir: str, deliveries: int = DELIVERIES
) -> DataFrame:
    """Group the landing zone stream into fetch sessions and flag those longer than two hours."""
    dataset = Dataset(spark, data_dir)
    warehouse = create_scratch_warehouse(dataset)
    _replay_responses(dataset, warehouse, monitoring.start_fetch_sessions, deliveries)
    return warehouse.read("fetch_sessions")


def _replay_responses(
    dataset: Dataset, warehouse: Warehouse, job: _StreamingJob, deliveries: int
) -> None:
    landing_path = warehouse.root.path("landing")
    for batch_df in split_by_time(
        dataset.table("api_responses"), "fetched_at", deliveries
    ):
        write_landing_responses(batch_df, landing_path)
        job(warehouse, stream_landed(dataset.spark, landing_path)).awaitTermination()


def _replay_versions(
    dataset: Dataset, job: _StreamingJob, deliveries: int
) -> Warehouse:
    """Replay match versions with the oldest batch last, simulating a backfill that arrives after live data."""
    warehouse = create_scratch_warehouse(dataset)
    feed_path = warehouse.root.path("feed")
    oldest_batch, *later_batches = split_by_time(
        dataset.table("raw_matches"), "_ingested_at", deliveries
    )
    for batch_df in (*later_batches, oldest_batch):
        append_versions(batch_df, feed_path)
        job(warehouse, stream_versions(dataset.spark, feed_path)).awaitTermination()
    return warehouse
