"""Tests for the physical plan properties that determine whether the jobs scale."""

import re

import pytest
from pyspark.sql.functions import count, spark_partition_id

from tests.builders import make_df, values
from touchline.ingest.resources import RESOURCES
from touchline.ingest.responses import parse_responses, explode_records
from touchline.ingest.rows import get_first_record_positions, get_rows_at_positions
from touchline.operators.joins import join_dimension
from touchline.operators.versions import newest
from touchline.quality import checks, integrity
from touchline.queries import landing, quality, reports
from touchline.queries.trial import load_models
from touchline.schemas import FACTS
from touchline.scratch import Scratch
from touchline.sources.dataset import Dataset


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(autouse=True)
def whole_plans(configure):
    configure(
        {
            "spark.sql.maxMetadataStringLength": "10000",
            "spark.sql.debug.maxToStringFields": "1000",
        }
    )


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_fct_matches_parses_five_json_columns_once_each_before_single_shuffle(
    spark, tables, size
):
    plan = get_physical_plan(
        load_models(spark, tables / size).fct_matches.select(*FACTS["fct_matches"])
    )
    assert plan.count("parseJson(concat") == 5 and plan.count("Exchange") == 1
    assert not re.search(r"ReadSchema.*(goals|bookings|odds)", plan)
    after_shuffle, before_shuffle = plan.split("Exchange")
    assert "parseJson" not in after_shuffle and re.search(
        r"WindowGroupLimit.*Partial", before_shuffle
    )


def test_event_numbering_adds_no_shuffle(spark, sample_dir):
    assert (
        get_physical_plan(load_models(spark, sample_dir).fct_match_events).count(
            "Exchange"
        )
        == 1
    )


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (reports.score_progression, 1),
        (quality.reconcile_scores, 1),
        (reports.referee_stats, 2),
    ],
)
def test_event_reports_avoid_joins_and_prune_unused_columns(
    spark, sample_dir, query, shuffles
):
    plan = get_physical_plan(query(spark, sample_dir))
    assert (
        plan.count("Exchange") == shuffles
        and "Join" not in plan
        and "substitutions" not in plan
    )


def test_resource_and_season_filters_are_pushed_down(spark, sample_dir):
    plan = get_physical_plan(landing.squad_members(spark, sample_dir))
    assert (
        "EqualTo(resource,teams)" in plan
        and "GreaterThanOrEqual(season_year,2022)" in plan
    )


@pytest.mark.parametrize(
    "query",
    [
        reports.match_results,
        reports.match_detail,
        reports.league_table,
        reports.scorer_leaderboard,
    ],
)
def test_dashboards_avoid_forced_broadcasts_and_single_partition_stages(
    spark, sample_dir, configure, query
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert not re.search(
        "Broadcast|Cartesian|SinglePartition|Python",
        get_physical_plan(query(spark, sample_dir)),
    )


def test_scratch_table_preserves_edge_case_values_and_prunes_partitions(spark):
    names = ["", "../up", "Teams", "teams", "x" * 500]
    with Scratch(spark) as scratch:
        saved_df = scratch.save(
            make_df(spark, "resource string", [(name,) for name in [None, *names]]),
            split_by="resource",
        )
        assert values(saved_df, "resource") == [None, *names]
        assert re.search(
            r"PartitionFilters.*scratch_folder#\d+ = \d+",
            get_physical_plan(saved_df.where("resource = 'teams'")),
        )


def test_skew_join_splits_hot_key_when_dimension_is_deduplicated_in_same_plan(
    spark, configure
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    events_df = spark.range(100_000).selectExpr(
        "id", "if(id < 70000, NULL, id) AS person_id"
    )
    persons_df = newest(
        spark.range(90_000).selectExpr(
            "id AS person_id", "id AS name", "id AS _ingested_at"
        ),
        "person_id",
    )
    aggregated_df = join_dimension(
        events_df, "person_id", persons_df, "person_id", name="name"
    ).selectExpr("count(name)", "max(id)")
    assert tuple(aggregated_df.collect()[0]) == (20_000, 99_999)
    assert "skew=true" in get_physical_plan(aggregated_df)


def test_null_join_keys_can_be_salted_without_adaptive_execution(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    events_df = spark.range(8000).selectExpr(
        "id", "if(id < 7000, NULL, id) AS person_id"
    )
    joined_df = join_dimension(
        events_df, "person_id", spark.range(7500), "id", spread_by="id", name="id"
    )
    partition_counts = (
        joined_df.groupBy(spark_partition_id()).agg(count("*"), count("name")).collect()
    )
    assert (
        max(row[1] for row in partition_counts) < 1200
        and sum(row[2] for row in partition_counts) == 500
    )


def test_quality_checks_share_one_scan_of_raw_matches(spark, sample_dir):
    with Scratch(spark) as scratch:
        captured_dfs = []
        models = load_models(spark, sample_dir).parsed_once(
            lambda df: captured_dfs.append(df) or scratch.save(df)
        )
        quality_checks = (
            checks.check_results,
            checks.repeated_keys,
            checks.null_counts,
            checks.unexpected_values,
            integrity.orphaned_ids,
        )
        captured_dfs += [check(models) for check in quality_checks]
        assert [
            get_physical_plan(df).count("raw_matches.parquet") for df in captured_dfs
        ] == [1, 0, 0, 0, 0, 0]


def test_existing_ids_are_filtered_before_record_payloads_are_shuffled(
    spark, sample_dir
):
    with Scratch(spark) as scratch:
        records_df = explode_records(
            scratch.save(parse_responses(Dataset(spark, sample_dir).responses())),
            "matches",
        )
        first_positions_df = get_first_record_positions(
            records_df, RESOURCES["matches"]
        )
        assert "_record" not in get_physical_plan(first_positions_df)
        _, before_shuffle = get_physical_plan(
            get_rows_at_positions(
                records_df, RESOURCES["matches"], scratch.save(first_positions_df)
            )
        ).split("Exchange hash")
        assert "LeftSemi" in before_shuffle
