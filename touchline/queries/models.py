"""Queries for the 18 models. Views are registered by name; marts are materialised and read back."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from touchline.functions.literals import literal
from touchline.models.lineage import Models
from touchline.operators.versions import classify_merge_actions
from touchline.plans.facts import update_fact
from touchline.plans.publish import publish
from touchline.plans.run import start_run
from touchline.queries.trial import load_models, create_scratch_warehouse
from touchline.schemas import FACTS
from touchline.scratch import checkpoint
from touchline.sources.dataset import Dataset

# Ingestion cutoff between the initial build and the incremental batch in the merge queries.
FIRST_BUILD_BEFORE = datetime(2025, 12, 1)


def stg_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every loaded version of each area, typed, with its parent's id and name."""
    return _create_view(spark, data_dir, "stg_areas")


def stg_competitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every loaded version of each competition, typed, with its area and current season."""
    return _create_view(spark, data_dir, "stg_competitions")


def stg_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every loaded version of each match, typed, with its competition, season, teams and score."""
    return _create_view(spark, data_dir, "stg_matches")


def stg_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every loaded version of each team, typed, with its area."""
    return _create_view(spark, data_dir, "stg_teams")


def stg_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every loaded version of each person, typed, with their current team's id."""
    return _create_view(spark, data_dir, "stg_persons")


def stg_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest standings entry per team, matchday and table type."""
    return _create_view(spark, data_dir, "stg_standings")


def stg_top_scorers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest totals per scorer and season, with names."""
    return _create_view(spark, data_dir, "stg_top_scorers")


def int_match_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per goal, booking and substitution in the latest version of each match."""
    return _create_view(spark, data_dir, "int_match_events")


def int_competition_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each competition season that has matches, with its match count and competition attributes."""
    return _create_view(spark, data_dir, "int_competition_seasons")


def dim_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the area dimension, with one row per distinct set of area attributes."""
    return _materialise_mart(spark, data_dir, "dim_areas")


def dim_competitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the competition dimension from the latest record for each competition."""
    return _materialise_mart(spark, data_dir, "dim_competitions")


def dim_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the team dimension from the latest record for each team."""
    return _materialise_mart(spark, data_dir, "dim_teams")


def dim_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the person dimension from the latest record for each squad member."""
    return _materialise_mart(spark, data_dir, "dim_persons")


def dim_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the season dimension, with keys such as ``PL-2023``."""
    return _materialise_mart(spark, data_dir, "dim_seasons")


def fct_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the match fact table: schedule, status, teams, scores and winner."""
    return _materialise_mart(spark, data_dir, "fct_matches")


def fct_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the standings fact table: one row per team, matchday and table type."""
    return _materialise_mart(spark, data_dir, "fct_standings")


def fct_top_scorers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the scorer fact table: current totals per season and person."""
    return _materialise_mart(spark, data_dir, "fct_top_scorers")


def fct_match_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the event fact table: one row per goal, booking and substitution, with a surrogate key."""
    return _materialise_mart(spark, data_dir, "fct_match_events")


def merge_fct_matches(
    spark: SparkSession, data_dir: str, split: datetime = FIRST_BUILD_BEFORE
) -> DataFrame:
    """Return the match fact table after a merge that updates reloaded matches and inserts new ones."""
    return _build_then_merge(spark, data_dir, "fct_matches", split)


def merge_fct_standings(
    spark: SparkSession, data_dir: str, split: datetime = FIRST_BUILD_BEFORE
) -> DataFrame:
    """Return the standings fact table after a merge. Teams missing from a newer snapshot are retained."""
    return _build_then_merge(spark, data_dir, "fct_standings", split)


def merge_fct_top_scorers(
    spark: SparkSession, data_dir: str, split: datetime = FIRST_BUILD_BEFORE
) -> DataFrame:
    """Return the scorer fact table after a merge. Totals are overwritten, never accumulated."""
    return _build_then_merge(spark, data_dir, "fct_top_scorers", split)


def merge_fct_match_events(
    spark: SparkSession, data_dir: str, split: datetime = FIRST_BUILD_BEFORE
) -> DataFrame:
    """Return the event fact table after a merge, plus the events deleted from reloaded matches."""
    return _build_then_merge(spark, data_dir, "fct_match_events", split)


def _create_view(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    load_models(spark, data_dir).expose(name)
    return spark.table(name)


def _materialise_mart(spark: SparkSession, data_dir: str, mart: str) -> DataFrame:
    dataset = Dataset(spark, data_dir)
    warehouse = create_scratch_warehouse(dataset)
    with start_run(warehouse, "build") as run:
        publish(run, mart, Models(dataset.table)[mart])
    return warehouse.read(mart)


def _build_then_merge(
    spark: SparkSession, data_dir: str, fact: str, split: datetime
) -> DataFrame:
    """Build a fact table from rows ingested before ``split``, merge the rest, and label each row's merge action."""
    dataset = Dataset(spark, data_dir)
    warehouse = create_scratch_warehouse(dataset)
    columns = [*FACTS[fact], "_ingested_at"]
    with start_run(warehouse, "build") as run:
        update_fact(
            run,
            fact,
            lambda name: dataset.table(name).where(f"_ingested_at < {literal(split)}"),
        )
    before_merge = checkpoint(warehouse.table(fact).scan().selectExpr(*columns))
    with start_run(warehouse, "build") as run:
        update_fact(run, fact, dataset.table)
    after_merge = warehouse.table(fact).scan().selectExpr(*columns)
    return classify_merge_actions(before_merge, after_merge, key=columns[0]).drop(
        "_ingested_at"
    )
