"""Command-line interface: ``python -m touchline <command>``.

Exit codes: 0 on success, 1 if any data was skipped, blocked from publishing or failed a check, and
2 on a fatal error.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from touchline.ingest.resources import DEFAULT_PLAN, RESOURCES
from touchline.models.lineage import Models
from touchline.operators.frames import summary_table
from touchline.plans.build import (
    build_directory,
    build_with_quality_gates,
    build_marts,
    run_checks,
)
from touchline.plans.catalog import publish_models
from touchline.plans.daily import load_and_build, refresh_and_build
from touchline.plans.load import LoadOptions, load_raw
from touchline.plans.refresh import REFRESHABLE_RESOURCES, delete_scope
from touchline.plans.run import Run, Status, start_run
from touchline.plans.setup import compact_tables, create_raw_store, import_raw
from touchline.queries.index import all_queries
from touchline.reports.dashboard import REPORTS, Dashboard
from touchline.session import get_session
from touchline.sources.dataset import Dataset
from touchline.sources.landing import LandingZone, read_landed, stream_landed
from touchline.storage.layout import Layout
from touchline.storage.warehouse import Warehouse
from touchline.streaming import monitoring
from touchline.streaming.loading import start_loading

_logger = logging.getLogger("touchline")

_OPTIONS = {
    "warehouse": {"required": True, "help": "root folder of the warehouse"},
    "name": {"help": "prefix of its catalog namespaces (default: the folder's name)"},
    "landing": {"required": True, "help": "folder of landed responses, as JSON Lines"},
    "plan": {
        "help": f"text file with one competition code per line (default: {' '.join(DEFAULT_PLAN)})"
    },
    "resource": {
        "choices": list(RESOURCES),
        "help": "only this resource; persons include their teams",
    },
    "competition": {"help": "only this competition code"},
    "season": {"type": int, "help": "only the season that starts in this year"},
    "track-changes": {
        "nargs": "+",
        "default": [],
        "choices": list(RESOURCES),
        "help": "also append new versions of these resources' stored ids",
    },
    "audit": {
        "action": "store_true",
        "help": "write what became of every record to load_log",
    },
    "no-quarantine": {
        "action": "store_true",
        "help": "publish rows even if they fail a check",
    },
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit code."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    _logger.setLevel(options.log_level)
    try:
        return options.command(spark or get_session(), options)
    except Exception as error:
        _logger.error(
            "%s: %s",
            type(error).__name__,
            error,
            exc_info=_logger.isEnabledFor(logging.DEBUG),
        )
        return Status.FATAL


def _setup(spark: SparkSession, options: argparse.Namespace) -> int:
    """Create the namespaces and raw tables, and optionally import exported raw tables."""
    layout_overrides = {
        name: value
        for name in ("buckets", "shards", "raw_by_day")
        if (value := getattr(options, name))
    }
    warehouse = Warehouse(
        spark,
        options.warehouse,
        options.name,
        Layout(**layout_overrides) if layout_overrides else None,
    )
    with start_run(warehouse, "setup") as run:
        create_raw_store(run)
        if options.import_from:
            import_raw(run, Dataset(spark, options.import_from).table)
    return run.status


def _load(run: Run, options: argparse.Namespace) -> None:
    """Backfill the raw tables by appending missing records from all landed responses."""
    load_options = LoadOptions.choose(
        options.resource, options.competition, options.season
    )
    load_options = replace(
        load_options, track_changes=tuple(options.track_changes), audit=options.audit
    )
    load_raw(run, *_read_inputs(run, options), load_options)


def _build(run: Run, options: argparse.Namespace) -> None:
    """Update the marts from the raw tables."""
    if options.gated:
        build_with_quality_gates(run)
    else:
        build_marts(run, quarantine=not options.no_quarantine, full=options.full)


def _daily(run: Run, options: argparse.Namespace) -> None:
    """Load the files that have landed since the last daily run, then build the marts."""
    load_options = LoadOptions(
        track_changes=tuple(options.track_changes), audit=options.audit
    )
    landing_zone = LandingZone(run.spark, options.landing)
    plan_codes_df = _read_plan_codes(run.spark, options.plan)
    load_and_build(
        run,
        landing_zone,
        plan_codes_df,
        load_options,
        quarantine=not options.no_quarantine,
    )


def _refresh(run: Run, options: argparse.Namespace) -> None:
    """Replace the raw and mart data for the given competitions, optionally limited to one season."""
    scope = (options.competitions, options.season, options.resource)
    refresh_and_build(
        run, *_read_inputs(run, options), *scope, quarantine=not options.no_quarantine
    )


def _delete(run: Run, options: argparse.Namespace) -> None:
    """Delete a competition, or one of its seasons, from the raw tables. The next build propagates the deletion."""
    delete_scope(run, options.competition, options.season)


def _check(run: Run, options: argparse.Namespace) -> None:
    """Run all declared data quality checks on the 18 models and record the results."""
    run_checks(run, Models(run.warehouse.read).parsed_once(run.scratch.save))


def _publish(run: Run, options: argparse.Namespace) -> None:
    """Register all 18 models in the catalog for other sessions, and document their columns."""
    publish_models(run)


def _directory(run: Run, options: argparse.Namespace) -> None:
    """Rebuild the directory of all players, coaches and referees."""
    build_directory(run)


def _compact(run: Run, options: argparse.Namespace) -> None:
    """Compact the small files that daily runs write to the raw and fact tables."""
    compact_tables(run)


def _stream(spark: SparkSession, options: argparse.Namespace) -> int:
    """Load landed files not yet processed by the stream, then build the marts."""
    statuses = [Status.CLEAN]
    start_loading(
        Warehouse(spark, options.warehouse, options.name),
        stream_landed(spark, options.landing),
        _read_plan_codes(spark, options.plan),
        quarantine=not options.no_quarantine,
        track_changes=tuple(options.track_changes),
        every=options.every,
        report_status=statuses.append,
    ).awaitTermination()
    return max(statuses)


def _monitor(spark: SparkSession, options: argparse.Namespace) -> int:
    """Update the hourly response metrics and fetch sessions from newly landed files."""
    warehouse = Warehouse(spark, options.warehouse, options.name)
    for start_query in (
        monitoring.start_response_health,
        monitoring.start_fetch_sessions,
    ):
        start_query(warehouse, stream_landed(spark, options.landing)).awaitTermination()
    return Status.CLEAN


def _query(spark: SparkSession, options: argparse.Namespace) -> int:
    """Run a named query on a directory of exported tables."""
    _write_or_show(all_queries()[options.query](spark, options.data), options.output)
    return Status.CLEAN


def _sql(spark: SparkSession, options: argparse.Namespace) -> int:
    """Run Spark SQL on a warehouse. Tables and views are available by their unqualified names."""
    warehouse = _open_existing_warehouse(spark, options)
    warehouse.expose()
    Models(warehouse.read).expose()
    _write_or_show(spark.sql(options.statement), options.output)
    return Status.CLEAN


def _report(spark: SparkSession, options: argparse.Namespace) -> int:
    """Run a dashboard report on the published marts."""
    filters = (options.competition, options.season, options.matchday, options.match)
    _write_or_show(
        REPORTS[options.report](
            Dashboard(_open_existing_warehouse(spark, options), *filters)
        ),
        options.output,
    )
    return Status.CLEAN


def _open_existing_warehouse(
    spark: SparkSession, options: argparse.Namespace
) -> Warehouse:
    warehouse = Warehouse(spark, options.warehouse, options.name)
    if not warehouse.exists():
        raise FileNotFoundError(f"There is no warehouse at {warehouse.root.location}.")
    return warehouse


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=False)


def _read_inputs(run: Run, options: argparse.Namespace) -> tuple[DataFrame, DataFrame]:
    return read_landed(run.spark, options.landing), _read_plan_codes(
        run.spark, options.plan
    )


def _read_plan_codes(spark: SparkSession, path: str | None) -> DataFrame:
    if path is None:
        return summary_table(spark, "code string", [[code] for code in DEFAULT_PLAN])
    return (
        spark.read.text(path)
        .selectExpr("trim(value) AS code")
        .where("code != ''")
        .distinct()
    )


def _with_run_context(
    job: Callable[[Run, argparse.Namespace], None],
) -> Callable[[SparkSession, argparse.Namespace], int]:
    @wraps(job)
    def wrapper(spark: SparkSession, options: argparse.Namespace) -> int:
        with start_run(
            Warehouse(spark, options.warehouse, options.name), options.job
        ) as run:
            job(run, options)
        return run.status

    return wrapper


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="touchline", description=__doc__)
    parser.add_argument(
        "--log-level", default="INFO", choices=["DEBUG", "INFO", "WARNING", "ERROR"]
    )
    subparsers = parser.add_subparsers(dest="job", required=True)

    def add_command(
        name: str, command: Callable, *options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=inspect.getdoc(command), description=inspect.getdoc(command)
        )
        subparser.set_defaults(command=command)
        for option in options:
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
        return subparser

    target_args = ("warehouse", "name")
    input_args = ("landing", "plan")

    setup_parser = add_command("setup", _setup, *target_args)
    setup_parser.add_argument("--import-from", help="folder of exported raw tables")
    setup_parser.add_argument(
        "--buckets",
        type=int,
        help=f"competition buckets per season (default: {Layout.buckets})",
    )
    setup_parser.add_argument(
        "--shards",
        type=int,
        help=f"parts of each bucket, by row key (default: {Layout.shards})",
    )
    setup_parser.add_argument(
        "--raw-by-day", action="store_true", help="partition the raw tables by day"
    )

    add_command(
        "load",
        _with_run_context(_load),
        *target_args,
        *input_args,
        "resource",
        "competition",
        "season",
        "track-changes",
        "audit",
    )

    build_parser = add_command(
        "build", _with_run_context(_build), *target_args, "no-quarantine"
    )
    build_parser.add_argument(
        "--full",
        action="store_true",
        help="rebuild the facts in place of merging into them",
    )
    build_parser.add_argument(
        "--gated",
        action="store_true",
        help="hold back whole models in place of single rows",
    )

    add_command(
        "daily",
        _with_run_context(_daily),
        *target_args,
        *input_args,
        "track-changes",
        "audit",
        "no-quarantine",
    )

    refresh_parser = add_command(
        "refresh",
        _with_run_context(_refresh),
        *target_args,
        *input_args,
        "season",
        "no-quarantine",
    )
    refresh_parser.add_argument("competitions", nargs="+", help="competition codes")
    refresh_parser.add_argument(
        "--resource", choices=REFRESHABLE_RESOURCES, help="only this resource"
    )

    add_command(
        "delete", _with_run_context(_delete), *target_args, "season"
    ).add_argument("competition", help="competition code")
    add_command("check", _with_run_context(_check), *target_args)
    add_command("publish", _with_run_context(_publish), *target_args)
    add_command("directory", _with_run_context(_directory), *target_args)
    add_command("compact", _with_run_context(_compact), *target_args)

    stream_parser = add_command(
        "stream", _stream, *target_args, *input_args, "track-changes", "no-quarantine"
    )
    stream_parser.add_argument(
        "--every",
        help="keep running, with a batch at this interval, such as '10 minutes'",
    )

    add_command("monitor", _monitor, *target_args, "landing")

    report_parser = add_command(
        "report", _report, *target_args, "competition", "season"
    )
    report_parser.add_argument("report", choices=list(REPORTS))
    report_parser.add_argument(
        "--matchday", type=int, help="only this matchday of results, tables and details"
    )
    report_parser.add_argument(
        "--match", type=int, help="only this match of results and details"
    )

    query_parser = add_command("query", _query)
    query_parser.add_argument(
        "query",
        choices=list(all_queries()),
        metavar="query",
        help="one of: %(choices)s",
    )
    query_parser.add_argument("--data", required=True, help="folder of exported tables")

    sql_parser = add_command("sql", _sql, *target_args)
    sql_parser.add_argument("statement")

    for command_parser in (report_parser, query_parser, sql_parser):
        command_parser.add_argument(
            "--output",
            help="write the whole result here as Parquet (default: show its first rows)",
        )
    return parser
