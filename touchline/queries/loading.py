"""Queries that set up, load, refresh and delete from the raw tables."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from touchline.functions.json_values import array_length
from touchline.functions.literals import literal_list
from touchline.ingest.resources import PER_SEASON_RESOURCES, RESOURCES
from touchline.models.staging import stg_matches
from touchline.operators.frames import aggregate, derive, summary_table, union_all
from touchline.operators.joins import join_on, join_dimension
from touchline.operators.versions import newest
from touchline.plans import refresh
from touchline.plans.build import build_marts
from touchline.plans.daily import refresh_and_build
from touchline.plans.load import (
    DEFAULT_LOAD_OPTIONS,
    LoadOptions,
    LoadResult,
    load_new_files,
    load_raw,
)
from touchline.plans.run import start_run
from touchline.plans.setup import create_raw_store, import_raw
from touchline.queries.trial import create_scratch_warehouse
from touchline.schemas import FACTS, RAW, SCOPE, SCOPED_RAW
from touchline.sources.dataset import Dataset
from touchline.storage.warehouse import Warehouse


def setup_raw_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create raw tables partitioned by day, import the exported rows, and return row counts per partition."""
    dataset = Dataset(spark, data_dir)
    warehouse = create_scratch_warehouse(dataset, raw_by_day=True)
    with start_run(warehouse, "setup") as run:
        create_raw_store(run)
        import_raw(run, dataset.table)
    partition_days = _union_tables(
        warehouse, RAW, "try_cast(partition_day AS date) AS partition_day"
    )
    return aggregate(
        partition_days, ["table_name", "partition_day"], row_count="count(*)"
    )


def ingest_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new areas and return the appended rows."""
    return _ingest(spark, data_dir, "areas")


def ingest_competitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new competitions covered by the plan and return the appended rows."""
    return _ingest(spark, data_dir, "competitions")


def ingest_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new matches, preserving their nested data, and return the appended rows."""
    return _ingest(spark, data_dir, "matches")


def ingest_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new teams, deduplicated across competitions, and return the appended rows."""
    return _ingest(spark, data_dir, "teams")


def ingest_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the details of new squad members and return the appended rows."""
    return _ingest(spark, data_dir, "persons")


def ingest_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new or changed league tables and return them with their entry counts."""
    return derive(
        _ingest(spark, data_dir, "standings"), entry_count=array_length("table_rows")
    )


def ingest_top_scorers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new or changed totals for each season's top 50 scorers and return the appended rows."""
    return _ingest(spark, data_dir, "top_scorers")


def ingest_match_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new and changed matches, so that existing fixtures receive score updates.

    Returns each appended version with the match's previous status.
    """
    dataset = Dataset(spark, data_dir)
    warehouse = create_scratch_warehouse(dataset, ["raw_matches"])
    load = _run_load(
        warehouse, dataset, LoadOptions(("matches",), track_changes=("matches",))
    )
    previous_versions = newest(
        warehouse.table("raw_matches").scan().where(f"_load_id < {load.load_id}"), "id"
    )
    new_versions = stg_matches(warehouse.read("raw_matches", _load_id=load.load_id))
    return join_dimension(
        new_versions,
        "match_id",
        previous_versions,
        "id",
        change_kind="'changed'",
        old_status="status",
    ).selectExpr(
        "match_id AS id",
        "coalesce(change_kind, 'new') AS change_kind",
        "old_status",
        "status",
        "utc_date",
        "home_score_full",
        "away_score_full",
        "_ingested_at",
    )


def load_raw_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill an empty warehouse in two runs: a partial load of three tables, then a full load.

    Returns row counts per table, grouped by the competition and season of the source request.
    """
    dataset = Dataset(spark, data_dir)
    warehouse = create_scratch_warehouse(dataset)
    _run_load(warehouse, dataset, LoadOptions(("areas", "competitions", "standings")))
    _run_load(warehouse, dataset)
    requests = dataset.table("api_responses").where(
        f"resource IN ({literal_list(PER_SEASON_RESOURCES)})"
    )
    requests = requests.selectExpr(
        "response_id AS _response_id", "competition_code", "season_year"
    ).distinct()
    return aggregate(
        join_on(
            _union_tables(warehouse, RAW, "_response_id", "_ingested_at"),
            requests,
            ["_response_id"],
            "left",
        ),
        ["table_name", "competition_code", "season_year"],
        rows_loaded="count(*)",
        first_ingested_at="min(_ingested_at)",
        last_ingested_at="max(_ingested_at)",
    )


def load_raw_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an incremental load of all seven resources twice and count the rows each run appended."""
    dataset = Dataset(spark, data_dir)
    warehouse = create_scratch_warehouse(dataset, RAW)
    first_load = _load_new_files(warehouse, dataset)
    rerun = _load_new_files(warehouse, dataset)
    load_summary = summary_table(
        spark,
        "table_name string, rows_appended bigint, rerun_appended bigint, responses_rejected bigint",
        [
            (
                resource.table,
                first_load.appended[resource.table],
                rerun.appended[resource.table],
                first_load.rejected.get(resource.name, 0),
            )
            for resource in RESOURCES.values()
        ],
    )
    row_counts = aggregate(
        _union_tables(warehouse, RAW, "_load_id"),
        ["table_name"],
        before=f"count_if(_load_id < {first_load.load_id})",
        after="count(*)",
    )
    return load_summary.join(row_counts, "table_name", "left").selectExpr(
        "table_name",
        "coalesce(before, 0) AS rows_before",
        "rows_appended",
        "rerun_appended",
        "coalesce(after, 0) AS rows_after",
        "responses_rejected",
    )


def load_audit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all seven resources into the existing tables and return the audit log of record outcomes and rejects."""
    dataset = Dataset(spark, data_dir)
    warehouse = create_scratch_warehouse(dataset, RAW)
    load = _run_load(warehouse, dataset, LoadOptions(audit=True))
    return warehouse.read("load_log", _load_id=load.load_id).drop(
        "logged_at", "level", "run_id"
    )


def load_raw_scoped(
    spark: SparkSession, data_dir: str, competition: str = "PL", season: int = 2025
) -> DataFrame:
    """Load only the persons and teams of one competition season and return the appended rows."""
    dataset = Dataset(spark, data_dir)
    options = LoadOptions.choose("persons", competition, season)
    tables = [resource.table for resource in options.chosen]
    warehouse = create_scratch_warehouse(dataset, tables)
    load = _run_load(warehouse, dataset, options)
    appended = _union_tables(
        warehouse, tables, "id", "name", "_ingested_at", "_load_id"
    ).where(f"_load_id = {load.load_id}")
    return appended.drop("_load_id")


def refresh_season(
    spark: SparkSession, data_dir: str, competition: str = "PL", season: int = 2023
) -> DataFrame:
    """Overwrite one competition season in the raw tables and the four fact tables, and return ``fct_matches``."""
    dataset = Dataset(spark, data_dir)
    warehouse = create_scratch_warehouse(dataset, SCOPED_RAW)
    with start_run(warehouse, "build") as run:
        build_marts(run, marts=FACTS, quarantine=False)
    with start_run(warehouse, "refresh") as run:
        refresh_and_build(
            run,
            dataset.responses(),
            dataset.plan_codes(),
            [competition],
            season,
            marts=FACTS,
            quarantine=False,
        )
    return warehouse.read("fct_matches")


def refresh_competitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the raw tables for every competition in the plan and return the outcome per season."""
    dataset = Dataset(spark, data_dir)
    with start_run(create_scratch_warehouse(dataset, SCOPED_RAW), "refresh") as run:
        return refresh.refresh_raw(
            run,
            dataset.responses(),
            dataset.plan_codes(),
            competitions=dataset.plan_codes(),
        )


def delete_scope(
    spark: SparkSession,
    data_dir: str,
    scopes: tuple[tuple[str, int | None], ...] = (("PL", 2024), ("CL", None)),
) -> DataFrame:
    """Delete seasons or whole competitions from the raw tables and return the remaining row counts per scope."""
    warehouse = create_scratch_warehouse(
        Dataset(spark, data_dir), ["raw_competitions", *SCOPED_RAW]
    )
    with start_run(warehouse, "delete") as run:
        for competition, season in scopes:
            refresh.delete_scope(run, competition, season)
    return aggregate(
        _union_tables(warehouse, SCOPED_RAW, *SCOPE),
        ["table_name", *SCOPE],
        rows_left="count(*)",
    )


def _run_load(
    warehouse: Warehouse, dataset: Dataset, options: LoadOptions = DEFAULT_LOAD_OPTIONS
) -> LoadResult:
    with start_run(warehouse, "load") as run:
        return load_raw(run, dataset.responses(), dataset.plan_codes(), options)


def _load_new_files(warehouse: Warehouse, dataset: Dataset) -> LoadResult:
    with start_run(warehouse, "load") as run:
        return load_new_files(run, dataset.landing(), dataset.plan_codes())


def _ingest(spark: SparkSession, data_dir: str, resource: str) -> DataFrame:
    dataset = Dataset(spark, data_dir)
    table = RESOURCES[resource].table
    warehouse = create_scratch_warehouse(dataset, [table])
    return warehouse.read(
        table, _load_id=_run_load(warehouse, dataset, LoadOptions((resource,))).load_id
    )


def _union_tables(
    warehouse: Warehouse, tables: Iterable[str], *columns: str
) -> DataFrame:
    return union_all(
        warehouse.table(name).scan().selectExpr(f"'{name}' AS table_name", *columns)
        for name in tables
    )
