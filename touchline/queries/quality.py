"""Data quality checks, reconciliations and profiles of the exported tables."""

from pyspark.sql import DataFrame, SparkSession

from touchline.ingest.responses import parse_responses
from touchline.ingest.scopes import get_planned_scopes
from touchline.models.lineage import Models
from touchline.plans.build import run_checks
from touchline.plans.run import start_run
from touchline.quality import checks, integrity, profiles, reconcile
from touchline.queries.trial import load_models, create_scratch_warehouse
from touchline.scratch import keep
from touchline.sources.dataset import Dataset


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run and record all 69 declared checks, and return each check's failures and pass/fail status."""
    dataset = Dataset(spark, data_dir)
    warehouse = create_scratch_warehouse(dataset)
    with start_run(warehouse, "check") as run:
        run_checks(run, Models(dataset.table).parsed_once(run.scratch.save))
    return warehouse.read("check_results").drop("row_count")


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate keys in the 18 models, with their occurrence counts."""
    return checks.repeated_keys(load_models(spark, data_dir).parsed_once(keep))


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each required column. Use ``checks.find_failing_rows`` to inspect the rows."""
    return checks.null_counts(load_models(spark, data_dir).parsed_once(keep))


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the values in each enum column that are outside its accepted set."""
    return checks.unexpected_values(load_models(spark, data_dir).parsed_once(keep))


def check_casts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw match values that become null when cast, such as the minute ``"45+2"``."""
    return integrity.count_cast_failures(Dataset(spark, data_dir).table("raw_matches"))


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the foreign keys in the star schema that have no matching parent row."""
    return integrity.orphaned_ids(load_models(spark, data_dir).parsed_once(keep))


def reconcile_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the source's latest league tables with totals recomputed from the stored matches."""
    models = load_models(spark, data_dir)
    return reconcile.reconcile_standings_with_matches(
        models.fct_standings, models.fct_matches
    )


def reconcile_scorers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the source's scorer totals with the goals in match events."""
    models = load_models(spark, data_dir)
    return reconcile.reconcile_scorers_with_events(
        models.fct_top_scorers, models.current_matches
    )


def reconcile_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return played matches whose goal events or winner are inconsistent with their score."""
    return reconcile.reconcile_scores_with_events(
        load_models(spark, data_dir).current_matches
    )


def overdue_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return seasons that need a refresh because matches are still marked unplayed long after kick-off."""
    dataset = Dataset(spark, data_dir)
    return reconcile.overdue_results(
        Models(dataset.table).fct_matches, dataset.table("raw_matches")
    )


def season_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report fact table coverage of each season the API offers, and flag stored seasons it does not offer."""
    dataset = Dataset(spark, data_dir)
    models = Models(dataset.table)
    planned_scopes = get_planned_scopes(
        parse_responses(dataset.table("api_responses")), dataset.plan_codes()
    )
    return reconcile.season_coverage(
        planned_scopes, models.fct_matches, models.fct_standings, models.fct_top_scorers
    )


def load_watermarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return load progress per competition: stored keys, latest season and latest load."""
    return profiles.load_progress(Dataset(spark, data_dir).table)


def approx_raw_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, null count and approximate distinct count of every raw column."""
    return profiles.column_profile(Dataset(spark, data_dir).table)
