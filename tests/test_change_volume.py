"""Test that small changes shuffle and copy little data regardless of table size. All input is synthetic."""

import pytest

from tests.builders import (
    LEAGUE,
    make_competitions_response,
    list_data_files,
    make_df,
    make_goal,
    match,
    make_response,
    values,
)
from tests.comparison import row_multiset
from tests.shuffles import FORCE_SHUFFLE_CONF, count_shuffled_rows
from touchline.operators import joins
from touchline.plans.load import LoadOptions, load_raw
from touchline.plans.run import start_run
from touchline.queries import building
from touchline.scratch import Scratch, checkpoint
from touchline.storage.table import Table


def events(spark, count, detail="REGULAR"):
    """Return a DataFrame of ``count`` goal events, 100 per match."""
    return spark.range(count, numPartitions=1).selectExpr(
        "md5(CAST(id AS string)) AS event_id",
        "id DIV 100 AS match_id",
        "'GOAL' AS event_type",
        "id % 100 AS minute",
        "id AS person_id",
        "1L AS team_id",
        f"'{detail}' AS detail",
        "CAST(NULL AS bigint) AS additional_person_id",
        f"{LEAGUE}L AS competition_id",
        "2023L AS season_year",
        "TIMESTAMP_NTZ '2024-01-01' AS _ingested_at",
    )


@pytest.mark.parametrize("words", [1, 2**19])
def test_wide_joins_are_exact_with_nulls_duplicates_mixed_types_and_saturated_bloom_filter(
    spark, configure, monkeypatch, words
):
    configure(FORCE_SHUFFLE_CONF)
    monkeypatch.setattr(joins, "_FILTER_WORDS", words)
    df = spark.range(600).selectExpr(
        "nullif(id % 300, 7) AS a", "nullif(id % 3, 1) AS b", "id"
    )
    keys_df = spark.range(100).selectExpr(
        "CAST(nullif(id % 50, 7) AS int) AS a", "nullif(id % 3, 1) AS b"
    )
    assert row_multiset(joins.semi_join_wide(df, keys_df)) == row_multiset(
        joins.semi_join(df, keys_df)
    )
    assert row_multiset(joins.anti_join_wide(df, keys_df)) == row_multiset(
        joins.excluding(df, keys_df)
    )


def test_bloom_prefilter_runs_before_exact_join(spark, configure):
    configure(FORCE_SHUFFLE_CONF)
    df, keys_df = spark.range(5000), spark.range(10)
    assert (
        count_shuffled_rows(
            joins.semi_join(joins.bloom_prefilter(df, keys_df), keys_df)
        )
        < 50
    )


def test_merge_shuffles_only_changed_rows(spark, warehouse, configure, monkeypatch):
    def spy_rewrite(table, rows, partitions):
        shuffle_counts.append(count_shuffled_rows(rows))
        return original_rewrite(table, rows, partitions)

    table = warehouse.table("fct_match_events")
    original_rewrite = Table._rewrite
    shuffle_counts = []
    table.append(events(spark, 5000))
    configure(FORCE_SHUFFLE_CONF)
    monkeypatch.setattr(Table, "_rewrite", spy_rewrite)
    assert table.merge(events(spark, 3), make_df(spark, "match_id bigint", [(0,)])) == 3
    assert table.read().count() == 4903 and 0 < sum(shuffle_counts) < 200
    assert all(".zstd." in file.name for file in list_data_files(table))


def test_change_tracking_does_not_materialize_match_payloads(
    spark, warehouse, monkeypatch
):
    def spy_save(scratch, rows, **options):
        saved_columns.update(rows.columns)
        return original_save(scratch, rows, **options)

    original_save, saved_columns = Scratch.save, set()
    monkeypatch.setattr(Scratch, "save", spy_save)
    first_batch = [
        match(1, odds={"draw": 3, "homeWin": 2}),
        match(2, goals=[make_goal(5, 7)]),
    ]
    second_batch = [
        match(1, odds={"homeWin": 2, "draw": 3}),
        match(2, goals=[make_goal(5, 8)]),
    ]
    for time_offset, matches in enumerate((first_batch, second_batch)):
        responses_df = make_df(
            spark,
            "api_responses",
            [
                make_competitions_response(),
                make_response("matches", matches, time_offset),
            ],
        )
        with start_run(warehouse, "load") as run:
            options = LoadOptions(("matches",), track_changes=("matches",))
            load_raw(
                run, responses_df, make_df(spark, "plan_codes", [("PL",)]), options
            )
    assert (
        values(warehouse.read("raw_matches"), "id") == [1, 2, 2]
        and "goals" not in saved_columns
    )


def test_snapshot_diff_does_not_shuffle_events_of_unchanged_matches(
    spark, warehouse, configure
):
    table = warehouse.table("fct_match_events")
    table.append(events(spark, 5000))
    before_df = checkpoint(building._snapshot(warehouse))
    table.merge(events(spark, 3, "OWN"), events(spark, 4).select("event_id"))
    configure(FORCE_SHUFFLE_CONF)
    changes_df = building._diff_snapshots(before_df, building._snapshot(warehouse))
    assert count_shuffled_rows(changes_df) < 1000
    assert ("fct_match_events", 5000, 3, 4, 4999, 0, 0, 0, 0) in row_multiset(
        changes_df
    )


@pytest.mark.parametrize(
    ("chosen", "used"), [("1g", str(2**24)), ("134217728b", str(2**24)), ("4MB", "4MB")]
)
def test_run_caps_and_restores_max_partition_bytes(
    spark, warehouse, configure, chosen, used
):
    conf_key = "spark.sql.files.maxPartitionBytes"
    configure({conf_key: chosen})
    with start_run(warehouse, "load"):
        assert spark.conf.get(conf_key) == used
    assert spark.conf.get(conf_key) == chosen
