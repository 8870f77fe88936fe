"""Queries that build the star schema and run the daily job end to end."""

from datetime import datetime
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from touchline.functions.keys import row_hash
from touchline.functions.literals import literal
from touchline.models.results import HAS_SCORE
from touchline.operators.frames import aggregate, derive, summary_table, union_all
from touchline.operators.joins import (
    anti_join_wide,
    semi_join_wide,
    split_by_bloom_filter,
)
from touchline.plans.build import build_with_quality_gates, build_marts
from touchline.plans.daily import load_and_build
from touchline.plans.load import LoadOptions
from touchline.plans.run import start_run
from touchline.queries.trial import create_scratch_warehouse
from touchline.schemas import MARTS, RAW, SCOPE
from touchline.scratch import checkpoint
from touchline.sources.dataset import Dataset
from touchline.storage.layout import quarantine_of
from touchline.storage.warehouse import Warehouse

FIRST_RUN_AT = datetime(2026, 3, 15, 6)

# Grouping columns determined by each fact's key. Rows in a group tend to change together or not at all.
_COMPARISON_GROUP_KEYS = {
    "fct_match_events": ("match_id",),
    "fct_standings": (*SCOPE, "matchday"),
    "fct_top_scorers": SCOPE,
}


def build_marts_gated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and test the 18 models in order. Returns each model's status: built, failed or skipped."""
    dataset = Dataset(spark, data_dir)
    with start_run(create_scratch_warehouse(dataset), "build") as run:
        outcomes = build_with_quality_gates(run, dataset.table)
    return summary_table(
        spark,
        "model string, status string, failed_checks bigint, row_count bigint",
        [
            (model, outcome.status, outcome.failed_checks, outcome.row_count)
            for model, outcome in outcomes.items()
        ],
    )


def build_marts_quarantined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the nine marts, quarantining invalid rows. Returns candidate, published and quarantined row counts."""
    dataset = Dataset(spark, data_dir)
    warehouse = create_scratch_warehouse(dataset)
    with start_run(warehouse, "build") as run:
        candidate_counts = build_marts(run, dataset.table, full=True)
    published_df = union_all(
        warehouse.table(mart).scan().selectExpr(f"'{mart}' AS model") for mart in MARTS
    )
    counts_df = summary_table(
        spark, "model string, candidate_rows bigint", candidate_counts.items()
    )
    counts_df = counts_df.join(
        aggregate(published_df, ["model"], published_rows="count(*)"), "model", "left"
    )
    return _with_quarantine_counts(counts_df, warehouse)


def daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job on a warehouse built from the exported tables. Returns change counts per mart.

    Entire rows are compared, so an updated row counts as both removed and added.
    """
    dataset = Dataset(spark, data_dir)
    warehouse = create_scratch_warehouse(dataset, RAW)
    with start_run(warehouse, "build") as run:
        build_marts(run)
    before = checkpoint(_snapshot(warehouse))
    with start_run(warehouse, "daily") as run:
        load_and_build(run, dataset.landing(), dataset.plan_codes())
    return _diff_snapshots(before, _snapshot(warehouse)).drop(
        "newly_quarantined", "released", "newly_scored"
    )


def daily_run_with_changes(
    spark: SparkSession, data_dir: str, first_run_at: datetime = FIRST_RUN_AT
) -> DataFrame:
    """Run the daily job twice with change tracking for matches. Returns change counts per run and mart.

    The first run processes responses and refetches that landed before ``first_run_at``; the second processes all.
    In addition to the counts from :func:`daily_run`, the result includes the number of keys newly quarantined,
    keys released from quarantine, and fixtures that received a score.
    """
    dataset = Dataset(spark, data_dir)
    warehouse = create_scratch_warehouse(dataset, RAW)
    refetches_df = anti_join_wide(
        dataset.table("api_refetches"), dataset.responses().selectExpr("response_id")
    )
    responses_df = dataset.responses().unionByName(refetches_df)
    first_run_ids_df = (
        dataset.table("api_deliveries")
        .where(f"landed_at < {literal(first_run_at)}")
        .selectExpr("response_id")
    )
    with start_run(warehouse, "build") as run:
        build_marts(run)
    snapshots = [checkpoint(_snapshot(warehouse))]
    for batch_df in (semi_join_wide(responses_df, first_run_ids_df), responses_df):
        with start_run(warehouse, "daily") as run:
            load_and_build(
                run,
                batch_df,
                dataset.plan_codes(),
                LoadOptions(track_changes=("matches",)),
            )
        snapshots.append(checkpoint(_snapshot(warehouse)))
    snapshot_pairs = enumerate(pairwise(snapshots), 1)
    return union_all(
        _diff_snapshots(*pair).selectExpr(f"{run_no}L AS run_no", "*")
        for run_no, pair in snapshot_pairs
    )


def _snapshot(warehouse: Warehouse) -> DataFrame:
    """Hash the comparison group (``unit``), key and content of every published and quarantined row.

    Key hashes only need to be unique within a group, and content hashes within a key, so 64 bits each are enough.
    """
    keys = {mart: list(columns)[:1] for mart, columns in MARTS.items()} | {
        "dim_seasons": SCOPE
    }
    return union_all(
        warehouse.table(table)
        .scan()
        .selectExpr(
            f"'{mart}' AS model",
            f"{row_hash(_COMPARISON_GROUP_KEYS.get(mart, keys[mart]), literal(mart))} AS unit",
            f"{row_hash(keys[mart], 1)} AS key",
            f"{row_hash(columns, 2)} AS content",
            f"{table == mart} AS is_published",
            f"{HAS_SCORE if mart == 'fct_matches' else 'true'} AS is_scored",
        )
        for mart, columns in MARTS.items()
        for table in (mart, quarantine_of(mart))
    )


def _diff_snapshots(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return one row per mart summarizing the differences between two snapshots.

    Groups with matching content checksums and no quarantined rows are counted without shuffling their rows.
    """
    combined_df = derive(before, is_after="false").unionByName(
        derive(after, is_after="true")
    )
    checksum_diff_expr = "sum(if(is_after, 1, -1) * CAST(content AS decimal(19)))"
    groups_df = aggregate(
        combined_df,
        ["unit"],
        balance=checksum_diff_expr,
        is_clean="every(is_published)",
    )
    candidates_df, unchanged_df = split_by_bloom_filter(
        combined_df, groups_df.where("balance != 0 OR NOT is_clean").selectExpr("unit")
    )
    state_predicates = {
        "before": "NOT is_after AND is_published",
        "after": "is_after AND is_published",
        "held_before": "NOT is_after AND NOT is_published",
        "held_after": "is_after AND NOT is_published",
        "awaited": "NOT is_after AND is_published AND NOT is_scored",
        "scored": "is_after AND is_published AND is_scored",
    }
    count_exprs = {
        name: f"count_if({predicate})" for name, predicate in state_predicates.items()
    }
    row_counts_df = aggregate(
        candidates_df, ["model", "unit", "key", "content"], **count_exprs
    )
    key_counts_df = aggregate(
        row_counts_df,
        ["model", "unit", "key"],
        added="sum(greatest(after - before, 0))",
        removed="sum(greatest(before - after, 0))",
        **{name: f"sum({name})" for name in state_predicates},
    )
    changes_df = aggregate(
        key_counts_df,
        ["model"],
        rows_before="sum(before)",
        rows_added="sum(added)",
        rows_removed="sum(removed)",
        rows_after="sum(after)",
        quarantined_rows="sum(held_after)",
        newly_quarantined="count_if(before > 0 AND held_after > 0)",
        released="count_if(held_before > 0 AND after > 0)",
        newly_scored="count_if(awaited > 0 AND scored > 0)",
    )
    marts_df = summary_table(
        before.sparkSession, "model string", [[mart] for mart in MARTS]
    )
    unchanged_counts_df = aggregate(
        unchanged_df.where("is_after"), ["model"], same="count(*)"
    )
    summary_df = (
        marts_df.join(changes_df, "model", "left")
        .join(unchanged_counts_df, "model", "left")
        .fillna(0)
    )
    return derive(
        summary_df, rows_before="rows_before + same", rows_after="rows_after + same"
    ).drop("same")


def _read_quarantined_rows(warehouse: Warehouse) -> DataFrame:
    return union_all(
        warehouse.table(quarantine_of(mart))
        .scan()
        .selectExpr(f"'{mart}' AS model", "failed_checks")
        for mart in MARTS
    )


def _with_quarantine_counts(counts_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    quarantine_counts_df = aggregate(
        _read_quarantined_rows(warehouse), ["model"], quarantined_rows="count(*)"
    )
    return counts_df.join(quarantine_counts_df, "model", "left").fillna(0)
