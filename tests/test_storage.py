"""Tests for warehouse table layout, merges, crash recovery and concurrent writers."""

import os
import re
import shutil
import time
from pathlib import Path

import pytest

from tests.builders import (
    CUP,
    LEAGUE,
    SimulatedCrash,
    list_data_files,
    make_df,
    read_log_events,
    make_raw_match,
    inject_crash,
    values,
)
from touchline.files import HadoopDirectory
from touchline.plans.run import start_run
from touchline.plans.setup import create_raw_store, import_raw
from touchline.schemas import RAW, TEAM_TOTALS, ddl
from touchline.storage.layout import NAMESPACES, Layout
from touchline.storage.lease import LeaseLost, WarehouseBusy, exclusive
from touchline.storage.state import StateStore
from touchline.storage.table import Table
from touchline.storage.warehouse import Warehouse

TOTALS_COLUMNS = ("season_year", "team_id", "points")


def make_totals_df(spark, *rows):
    return make_df(
        spark,
        ddl(TEAM_TOTALS),
        [{"competition_id": LEAGUE, **dict(zip(TOTALS_COLUMNS, row))} for row in rows],
    )


def teams(spark, *team_ids):
    return make_df(spark, "team_id bigint", [(team_id,) for team_id in team_ids])


def to_local_path(location: str) -> Path:
    return Path(location.removeprefix("file:"))


@pytest.fixture
def warehouse(new_warehouse):
    """Use one shard so each competition season maps to one partition and file counts are predictable."""
    return new_warehouse(shards=1)


@pytest.fixture
def table(spark, warehouse):
    totals_table = warehouse.table("team_totals")
    assert (
        totals_table.append(
            make_totals_df(
                spark, (2022, 1, 10), (2023, 2, 20), (2023, 3, 30), (None, 4, 40)
            )
        )
        == 4
    )
    return totals_table


def test_empty_append_writes_no_files(spark, table):
    files_before = list_data_files(table)
    assert table.append(make_totals_df(spark)) == 0
    assert (
        table.append(
            make_totals_df(spark, (2022, 1, 0)).join(table.read(), "team_id", "anti")
        )
        == 0
    )
    assert list_data_files(table) == files_before


def test_merge_moves_rows_across_partitions_and_preserves_unaffected_files(
    spark, table
):
    unaffected_files = {
        file for file in list_data_files(table) if "partition_season=2022" in str(file)
    }
    table.merge(
        make_totals_df(spark, (2023, 2, None), (2024, 4, 44), (2024, 5, 50)),
        teams(spark, 2, 4, 5),
    )
    assert values(table.read(), *TOTALS_COLUMNS) == [
        (2022, 1, 10),
        (2023, 2, None),
        (2023, 3, 30),
        (2024, 4, 44),
        (2024, 5, 50),
    ]
    assert unaffected_files and unaffected_files < list_data_files(table)


def test_insert_only_merge_rewrites_no_files(spark, table):
    files_before = list_data_files(table)
    assert table.merge(make_totals_df(spark, (2023, 5, 50)), teams(spark, 5)) == 1
    assert files_before < list_data_files(table) and values(
        table.read(), "team_id"
    ) == [1, 2, 3, 4, 5]


def test_compaction_merges_small_files_and_preserves_rows(spark, table):
    table.append(make_totals_df(spark, (2023, 2, 20), (2024, 5, 50)))
    rows_before = values(table.read(), *TOTALS_COLUMNS)
    files_before = list_data_files(table)
    assert table.compact(small_files=2) == 1
    assert values(table.read(), *TOTALS_COLUMNS) == rows_before
    assert (
        len(files_before),
        len(list_data_files(table)),
        len(files_before & list_data_files(table)),
    ) == (5, 4, 3)


def test_crash_before_recording_pending_rewrite_leaves_table_unchanged(
    spark, warehouse, table, monkeypatch
):
    rows_before = values(table.read(), *TOTALS_COLUMNS)
    inject_crash(
        monkeypatch,
        StateStore,
        "set",
        lambda _, name, value: name.startswith("pending"),
    )
    with pytest.raises(SimulatedCrash):
        table.delete(teams(spark, 2))
    with start_run(warehouse, "next") as run:
        assert values(run.table("team_totals").read(), *TOTALS_COLUMNS) == rows_before


def test_next_run_recovers_interrupted_overwrite(spark, warehouse, table, monkeypatch):
    inject_crash(monkeypatch, Table, "finish_pending")
    with pytest.raises(SimulatedCrash):
        table.merge(make_totals_df(spark, (2023, 2, 22)), teams(spark, 2, 4))
    # Simulate the worst case: the old files are deleted before the new ones are in place.
    shutil.rmtree(to_local_path(table.location) / "partition_season=2023")
    with start_run(Warehouse(spark, warehouse.root.location), "next") as run:
        assert values(run.table("team_totals").read(), *TOTALS_COLUMNS) == [
            (2022, 1, 10),
            (2023, 2, 22),
            (2023, 3, 30),
        ]


def test_task_output_of_killed_append_is_not_committed(spark, table):
    file = next(
        file for file in list_data_files(table) if "partition_season=2022" in str(file)
    )
    orphaned_task_dir = (
        to_local_path(table.location)
        / "_temporary/0/task_1_0000_m_000000"
        / file.parent.relative_to(to_local_path(table.location))
    )
    orphaned_task_dir.mkdir(parents=True)
    shutil.copy(file, orphaned_task_dir / "part-killed.parquet")
    table.append(make_totals_df(spark, (2022, 9, 90)))
    assert values(table.read(), "team_id") == [1, 2, 3, 4, 9]


def test_table_dropped_from_catalog_is_reregistered(spark, warehouse, table):
    rows_before = values(table.read(), *TOTALS_COLUMNS)
    spark.sql(f"DROP TABLE {table.identifier}")
    assert (
        values(
            Warehouse(spark, warehouse.root.location).read("team_totals"),
            *TOTALS_COLUMNS,
        )
        == rows_before
    )


def test_warehouse_rejects_layout_mismatch_and_name_conflict(
    spark, warehouse, tmp_path
):
    with start_run(warehouse, "setup") as run:
        create_raw_store(run)
    with pytest.raises(ValueError, match="was written with"):
        Warehouse(spark, warehouse.root.location, layout=Layout(buckets=3))
    with pytest.raises(ValueError, match="another name"):
        Warehouse(spark, str(tmp_path / "elsewhere"), warehouse.name).read("raw_areas")


def test_day_partitioned_setup_is_clustered_prunable_and_idempotent(
    spark, new_warehouse
):
    warehouse = new_warehouse(raw_by_day=True)
    rows = [
        make_raw_match(3),
        make_raw_match(1),
        make_raw_match(1),
        make_raw_match(2, utcDate=None),
        make_raw_match(4, utcDate="2024-02-04T00:00:00Z"),
    ]

    def run_setup():
        with start_run(warehouse, "setup") as run:
            create_raw_store(run)
            return import_raw(
                run, lambda name: make_df(spark, name, rows), ["raw_matches"]
            )

    assert run_setup() == {"raw_matches": 5}
    files = list_data_files(warehouse.table("raw_matches"))
    assert run_setup() == {"raw_matches": 0}
    assert list_data_files(warehouse.table("raw_matches")) == files and len(files) == 3
    partition_file = next(
        file for file in files if "partition_day=2024-02-03" in str(file)
    )
    assert [row.id for row in spark.read.parquet(str(partition_file)).collect()] == [
        1,
        1,
        3,
    ]
    for file in files - {partition_file}:
        file.write_bytes(b"unreadable, so that scanning it would fail")
    assert values(warehouse.read("raw_matches", partition_day="2024-02-03"), "id") == [
        1,
        1,
        3,
    ]
    assert all(
        spark.catalog.databaseExists(f"{warehouse.name}_{namespace}")
        for namespace in NAMESPACES
    )
    assert all(warehouse.read(name).columns == list(RAW[name]) for name in RAW)


def test_retrying_interrupted_import_creates_no_duplicates(
    spark, warehouse, monkeypatch
):
    def run_import():
        with start_run(warehouse, "setup") as run:
            import_raw(
                run,
                lambda name: make_df(
                    spark, name, [make_raw_match(1), make_raw_match(2, competition=CUP)]
                ),
                ["raw_matches"],
            )

    inject_crash(monkeypatch, Table, "append", after=True)
    with pytest.raises(SimulatedCrash):
        run_import()
    run_import()
    assert values(warehouse.read("raw_matches"), "id") == [1, 2]
    assert values(
        warehouse.read("raw_matches", competition_id=CUP, season_year=2023), "id"
    ) == [2]


def test_truncated_state_file_reads_as_unset(warehouse):
    warehouse.state.set("watermark", {"taken_until": 5})
    to_local_path(warehouse.root.path("_state/watermark")).write_text('{"taken_u')
    assert warehouse.state.get("watermark") is None


def test_log_events_are_flushed_before_run_ends(warehouse):
    with start_run(warehouse, "load") as run:
        run.log("rows_appended", rows=3)
        assert read_log_events(warehouse)[-1]["rows"] == 3


def test_concurrent_run_times_out_waiting_for_lease(warehouse):
    with start_run(warehouse, "first"), pytest.raises(WarehouseBusy), start_run(
        warehouse, "second", wait_seconds=0
    ):
        pass
    assert read_log_events(warehouse)[-1]["status"] == 2


def test_held_lease_is_renewed_and_abandoned_lease_expires(warehouse):
    warehouse.root.write("_leases/abandoned", "")
    os.utime(to_local_path(warehouse.root.path("_leases/abandoned")), (0, 0))
    with exclusive(warehouse.root, wait_seconds=0, expiry_seconds=2):
        time.sleep(2.5)
        with pytest.raises(WarehouseBusy), exclusive(
            warehouse.root, wait_seconds=0, expiry_seconds=2
        ):
            pass


def test_lease_survives_single_renewal_failure(warehouse, monkeypatch):
    with exclusive(warehouse.root, wait_seconds=0, expiry_seconds=3) as lease:
        inject_crash(monkeypatch, HadoopDirectory, "write")
        time.sleep(3.5)
        assert lease.is_held()
        with pytest.raises(WarehouseBusy), exclusive(
            warehouse.root, wait_seconds=0, expiry_seconds=3
        ):
            pass


def test_lost_lease_aborts_run_without_writing_data(
    spark, warehouse, table, monkeypatch
):
    def fail_write(*args):
        raise SimulatedCrash

    files_before = list_data_files(table)
    long_running_df = spark.range(2**36, numPartitions=1).where("xxhash64(id) = 0")
    with pytest.raises(LeaseLost), start_run(warehouse, "load", lease_seconds=3):
        monkeypatch.setattr(HadoopDirectory, "write", fail_write)
        with pytest.raises(Exception, match="cancelled|lease"):
            table.append(
                long_running_df.selectExpr(*(f"id AS {name}" for name in TEAM_TOTALS))
            )
        table.append(make_totals_df(spark, (2022, 9, 90)))
    assert (
        list_data_files(table) == files_before
        and read_log_events(warehouse)[-1]["status"] == 2
    )


@pytest.mark.parametrize("condition", ["= 2023", "IN (2023, 2024)", "> 2022"])
def test_sql_on_mart_prunes_season_and_bucket_partitions(
    spark, warehouse, table, condition
):
    for file in list_data_files(table):
        if "partition_season=2022" in str(file):
            file.write_bytes(b"unreadable, so that scanning it would fail")
    warehouse.expose()
    for name in ("team_totals", table.published_as):
        result_df = spark.sql(
            f"SELECT * FROM {name} WHERE season_year {condition} AND competition_id = {LEAGUE}"
        )
        assert result_df.columns == list(TEAM_TOTALS) and values(
            result_df, "team_id"
        ) == [2, 3]
        assert re.search(
            r"partition_bucket#\d+ = \d",
            result_df._jdf.queryExecution().optimizedPlan().toString(),
        )
        assert values(
            spark.sql(f"SELECT * FROM {name} WHERE season_year IS NULL"), "team_id"
        ) == [4]
