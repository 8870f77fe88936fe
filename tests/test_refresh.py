"""Tests for replacing and deleting competition seasons in the raw and fact tables."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.builders import (
    CUP,
    LEAGUE,
    SimulatedCrash,
    make_competitions_response,
    list_data_files,
    make_df,
    make_goal,
    read_log_events,
    match,
    make_raw_match,
    make_raw_row,
    make_response,
    make_scorer,
    inject_crash,
    make_standings_table,
    values,
)
from tests.comparison import row_multiset
from touchline.models.lineage import Models
from touchline.plans.build import build_marts
from touchline.plans.daily import refresh_and_build
from touchline.plans.refresh import delete_scope, refresh_raw
from touchline.plans.run import start_run
from touchline.plans.setup import import_raw
from touchline.schemas import FACTS, SCOPED_RAW
from touchline.storage.table import Table

SCOPES = [
    {"competition_id": LEAGUE, "season_year": 2023},
    {"competition_id": CUP, "season_year": 2023},
]

STORED_ROWS = {
    "raw_competitions": [
        make_raw_row("raw_competitions", {"id": LEAGUE, "code": "PL"})
    ],
    "raw_matches": [
        make_raw_match(1, at=9, goals=[make_goal(5, 7)]),
        make_raw_match(2, at=9, goals=[make_goal(6, 7)], utcDate=None),
        make_raw_match(3, at=9),
        make_raw_match(3, at=8, season=2022, goals=[make_goal(7, 7)]),
        make_raw_match(4, at=9, competition=CUP, goals=[make_goal(8, 7)]),
    ],
    "raw_standings": [
        make_raw_row(
            "raw_standings", make_standings_table({1: 3, 2: 0}), 9, matchday=1, **scope
        )
        for scope in SCOPES
    ],
    "raw_top_scorers": [
        make_raw_row("raw_top_scorers", make_scorer(7, 2), 9, player_id=7, **scope)
        for scope in SCOPES
    ],
}

# These responses were fetched before the stored rows. The top scorers response is a synthetic error page.
LANDED_RESPONSES = [
    make_competitions_response(),
    make_response("matches", [match(1, goals=[make_goal(55, 8)]), match(5)]),
    make_response("standings", []),
    make_response("top_scorers", "<html>busy</html>"),
    make_response("matches", [], code="CL"),
]


def seed_warehouse(warehouse):
    with start_run(warehouse, "setup") as run:
        import_raw(
            run, lambda name: make_df(run.spark, name, STORED_ROWS[name]), STORED_ROWS
        )
        build_marts(run, marts=FACTS, quarantine=False)


def make_refresh_inputs(spark):
    return make_df(spark, "api_responses", LANDED_RESPONSES), make_df(
        spark, "plan_codes", [("PL",), ("CL",)]
    )


def run_refresh(warehouse):
    with start_run(warehouse, "refresh") as run:
        return refresh_and_build(
            run,
            *make_refresh_inputs(run.spark),
            ["PL", "XX"],
            2023,
            marts=FACTS,
            quarantine=False
        )


def assert_facts_match_raw(warehouse):
    models = Models(warehouse.read)
    for fact, columns in FACTS.items():
        assert row_multiset(warehouse.read(fact)) == row_multiset(
            models[fact].select(*columns)
        ), fact


def assert_refreshed(warehouse):
    assert values(warehouse.read("fct_matches"), "match_id", "season_year") == [
        (1, 2023),
        (3, 2022),
        (4, 2023),
        (5, 2023),
    ]
    assert values(warehouse.read("fct_match_events"), "match_id", "minute") == [
        (1, 55),
        (3, 7),
        (4, 8),
    ]
    assert values(warehouse.read("fct_standings"), "competition_id") == [CUP, CUP]
    assert values(warehouse.read("fct_top_scorers"), "competition_id") == [LEAGUE, CUP]
    assert_facts_match_raw(warehouse)


def test_refresh_replaces_only_scopes_with_valid_responses_and_is_idempotent(warehouse):
    seed_warehouse(warehouse)
    assert values(
        run_refresh(warehouse), "table_name", "outcome", "rows_deleted", "rows_inserted"
    ) == [
        ("raw_matches", "replaced", 3, 2),
        ("raw_standings", "replaced", 1, 0),
        ("raw_top_scorers", "kept", 0, 0),
    ]
    assert {"codes_unknown", "scopes_kept"} <= {
        event["event"] for event in read_log_events(warehouse)
    }
    assert_refreshed(warehouse)

    first_run_rows = [
        row_multiset(warehouse.read(name)) for name in (*SCOPED_RAW, *FACTS)
    ]
    run_refresh(warehouse)
    assert [
        row_multiset(warehouse.read(name)) for name in (*SCOPED_RAW, *FACTS)
    ] == first_run_rows


def test_next_build_completes_interrupted_refresh(new_warehouse, monkeypatch):
    warehouse = new_warehouse(raw_by_day=True)
    seed_warehouse(warehouse)
    inject_crash(
        monkeypatch, Table, "finish_pending", lambda table: table.name == "raw_matches"
    )
    with pytest.raises(SimulatedCrash):
        run_refresh(warehouse)
    with start_run(warehouse, "build") as run:
        build_marts(run, marts=FACTS, quarantine=False)
    assert_refreshed(warehouse)


@pytest.mark.parametrize(
    ("competitions", "resource"), [([], None), ([None], None), (["PL"], "teams")]
)
def test_refresh_requires_competition_and_competition_scoped_resource(
    spark, warehouse, competitions, resource
):
    with pytest.raises(ValueError), start_run(warehouse, "refresh") as run:
        refresh_raw(run, *make_refresh_inputs(spark), competitions, resource=resource)


def test_next_build_removes_deleted_competition_from_facts(warehouse):
    with start_run(warehouse, "delete") as run:
        delete_scope(run, "PL")
    seed_warehouse(warehouse)
    files_before = list_data_files(warehouse.table("raw_matches"))
    with start_run(warehouse, "delete") as run:
        delete_scope(run, "PL", 1999)
        assert list_data_files(run.table("raw_matches")) == files_before
        delete_scope(run, "PL")
        build_marts(run, marts=FACTS, quarantine=False)
    assert values(warehouse.read("raw_matches"), "id") == [4]
    assert_facts_match_raw(warehouse)


def test_delete_propagates_to_facts_when_all_state_files_except_watermarks_are_corrupt(
    warehouse,
):
    seed_warehouse(warehouse)
    with start_run(warehouse, "delete") as run:
        delete_scope(run, "PL", 2023)
    for state_file in Path(warehouse.root.path("_state").removeprefix("file:")).rglob(
        "*"
    ):
        if state_file.is_file() and state_file.parent.name != "watermarks":
            state_file.write_text("")
    with start_run(warehouse, "build") as run:
        build_marts(run, marts=FACTS, quarantine=False)
    assert values(warehouse.read("fct_matches"), "match_id", "season_year") == [
        (3, 2022),
        (4, 2023),
    ]
    assert_facts_match_raw(warehouse)


def test_season_delete_does_not_scan_other_seasons_or_buckets(new_warehouse):
    warehouse = new_warehouse(buckets=7)
    with start_run(warehouse, "delete") as run:
        import_raw(
            run, lambda name: make_df(run.spark, name, STORED_ROWS[name]), STORED_ROWS
        )
        out_of_scope_files = [
            file
            for name in SCOPED_RAW
            for file in list_data_files(run.table(name))
            if pq.ParquetFile(file).read(list(SCOPES[0])).to_pylist()[0] != SCOPES[0]
        ]
        for file in out_of_scope_files:
            file.write_bytes(b"unreadable, so that scanning it would fail")
        delete_scope(run, "PL", 2023)
    assert len(out_of_scope_files) == 4 and {
        file for name in SCOPED_RAW for file in list_data_files(warehouse.table(name))
    } == set(out_of_scope_files)
