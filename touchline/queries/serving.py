"""Queries that publish the models and serve them to downstream consumers."""

from dataclasses import replace
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from touchline.functions.literals import literal
from touchline.plans.build import build_directory, build_marts
from touchline.plans.catalog import profile_published, publish_models
from touchline.plans.run import start_run
from touchline.plans.setup import append_exported
from touchline.queries.models import FIRST_BUILD_BEFORE
from touchline.queries.trial import create_scratch_warehouse
from touchline.reports.dashboard import REPORTS, Dashboard
from touchline.schemas import RAW
from touchline.sources.dataset import Dataset


def publish_catalog(
    spark: SparkSession, data_dir: str, split: datetime = FIRST_BUILD_BEFORE
) -> DataFrame:
    """Publish the models over rows ingested before ``split``, then append the rest and build the marts.

    Returns each model's columns, types, row count and null counts, read by name from a new Spark session.
    """
    dataset = Dataset(spark, data_dir)
    warehouse = create_scratch_warehouse(dataset)
    is_before_split = f"_ingested_at < {literal(split)}"
    with start_run(warehouse, "publish") as run:
        run.for_each(
            RAW,
            lambda name: append_exported(
                run, name, dataset.table(name).where(is_before_split)
            ),
        )
        publish_models(run)
    with start_run(warehouse, "build") as run:
        run.for_each(
            RAW,
            lambda name: append_exported(
                run, name, dataset.table(name).where(f"NOT {is_before_split}")
            ),
        )
        build_marts(run, quarantine=False)
    column_profiles = profile_published(spark.newSession(), warehouse.name)
    return spark.createDataFrame(column_profiles.toArrow())


def serve_dashboard(
    spark: SparkSession,
    data_dir: str,
    competition: str = "PL",
    season: int = 2025,
    matchday: int = 3,
) -> DataFrame:
    """Publish the validated marts and union the five reports, both unfiltered and for one drill-down.

    The drill-down filters to one matchday of a season and shows match detail for its first result.
    """
    dataset = Dataset(spark, data_dir)
    warehouse = create_scratch_warehouse(dataset)
    with start_run(warehouse, "build") as run:
        build_marts(run, dataset.table)
    drill_down = Dashboard(warehouse, competition, season, matchday)
    report_dfs = {
        (selection, name): report(dashboard)
        for selection, dashboard in (
            ("all", Dashboard(warehouse)),
            ("chosen", drill_down),
        )
        for name, report in REPORTS.items()
        if (selection, name) != ("chosen", "match_detail")
    }
    if first_match := report_dfs["chosen", "match_results"].first():
        report_dfs["chosen", "match_detail"] = replace(
            drill_down, match_id=first_match.match_id
        ).match_detail()
    labelled_dfs = (
        df.selectExpr(f"'{selection}' AS selection", f"'{name}' AS report", "*")
        for (selection, name), df in report_dfs.items()
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labelled_dfs
    )


def person_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return a directory with one record per player, coach and referee in the raw tables."""
    dataset = Dataset(spark, data_dir)
    warehouse = create_scratch_warehouse(dataset)
    with start_run(warehouse, "directory") as run:
        build_directory(run, dataset.table)
    return warehouse.read("person_directory")
