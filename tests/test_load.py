"""Tests for loading landed responses into the raw tables. All responses, including malformed ones, are synthetic."""

import json
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

import pytest

from tests.builders import (
    CUP,
    SimulatedCrash,
    make_competitions_response,
    list_data_files,
    make_df,
    make_goal,
    read_log_events,
    match,
    make_raw_match,
    make_response,
    make_scorer,
    inject_crash,
    make_standings_table,
    values,
    write_tables,
)
from tests.comparison import row_multiset
from touchline.ingest.responses import parse_responses
from touchline.plans.load import LoadOptions, load_new_files, load_raw
from touchline.plans.run import start_run
from touchline.queries import landing, loading, models
from touchline.schemas import RAW
from touchline.sources.landing import LandingZone, write_landing_responses, read_landed
from touchline.storage.table import Table
from touchline.storage.warehouse import Warehouse

ALL_RESPONSES = [
    make_response("areas", [{"id": 1, "name": "World"}]),
    make_competitions_response(),
    make_response("matches", [match(1), match(2)]),
    make_response("matches", [], season=2024),
    make_response("teams", [{"id": 1, "squad": [{"id": 7}]}]),
    make_response("persons", {"id": 7}),
    make_response("standings", [make_standings_table({1: 3})]),
    make_response("top_scorers", [make_scorer(7, 1)]),
]
EXPECTED_ROW_COUNTS = dict.fromkeys(RAW, 1) | {"raw_competitions": 2, "raw_matches": 2}


def load(warehouse, responses, options=LoadOptions()):
    spark = warehouse.spark
    with start_run(warehouse, "load") as run:
        return load_raw(
            run,
            make_df(spark, "api_responses", responses),
            make_df(spark, "plan_codes", [("PL",), ("CL",)]),
            options,
        )


def test_backfill_succeeds_and_incremental_load_appends_only_new_rows(warehouse):
    assert load(warehouse, ALL_RESPONSES * 2).appended == EXPECTED_ROW_COUNTS
    assert read_log_events(warehouse)[-1]["status"] == 0
    files_before = list_data_files(warehouse.table("raw_matches"))

    new_response = make_response("matches", [match(1, score=None), match(3)], at=1)
    assert load(warehouse, [*ALL_RESPONSES, new_response]).appended == dict.fromkeys(
        RAW, 0
    ) | {"raw_matches": 1}
    assert files_before < list_data_files(warehouse.table("raw_matches"))
    assert values(warehouse.read("raw_matches"), "id", "status") == [
        (1, "FINISHED"),
        (2, "FINISHED"),
        (3, "FINISHED"),
    ]


def test_backfill_resumes_after_crash(warehouse, monkeypatch):
    inject_crash(
        monkeypatch, Table, "append", lambda table, df: table.name == "raw_persons"
    )
    with pytest.raises(SimulatedCrash):
        load(warehouse, ALL_RESPONSES)
    assert load(warehouse, ALL_RESPONSES).appended == dict.fromkeys(RAW, 0) | {
        "raw_persons": 1
    }
    assert {name: warehouse.read(name).count() for name in RAW} == EXPECTED_ROW_COUNTS


def test_concurrent_loads_do_not_duplicate_rows(spark, warehouse):
    other_warehouse = Warehouse(
        spark.newSession(), warehouse.root.location, layout=warehouse.layout
    )
    assert (
        other_warehouse.read("raw_areas").isEmpty()
        and warehouse.read("raw_areas").isEmpty()
    )
    with ThreadPoolExecutor() as pool:
        results = pool.map(
            lambda target: load(target, ALL_RESPONSES, LoadOptions.choose("areas")),
            [warehouse, other_warehouse],
        )
    assert sorted(result.appended["raw_areas"] for result in results) == [0, 1]


def test_nested_values_are_preserved_as_json(warehouse):
    record = match(
        1,
        goals=[make_goal(23, 501, note={"speed": 2.0, "by": "São"})],
        substitutions=None,
        area="Europe",
        extra=1,
    )
    load(warehouse, [make_response("matches", [record])], LoadOptions.choose("matches"))
    stored_row = warehouse.read("raw_matches").first()
    assert json.dumps(json.loads(stored_row.goals)) == json.dumps(record["goals"])
    assert (
        stored_row.substitutions,
        stored_row.odds,
        stored_row.referees,
        stored_row.area,
    ) == ("null", "null", "[]", '"Europe"')


def test_skipped_input_is_recorded_once_without_aborting_load(warehouse):
    truncated = make_response("teams", '{"teams": [{"id": 9}')
    responses = [
        truncated,
        truncated,
        make_response(
            "teams",
            [{"id": 1, "squad": [{"id": 0}, {"id": None}, {"id": 7}, {"id": 7}]}],
        ),
    ]
    for _ in range(2):
        result = load(warehouse, responses, LoadOptions.choose("persons", "PL"))
    assert (result.rejected, result.unknown_codes, result.missing_details) == (
        {"teams": 1},
        1,
        1,
    )
    assert values(warehouse.read("raw_teams"), "id") == [1]
    assert values(warehouse.read("rejected_responses"), "status", "body") == [
        ("invalid_body", truncated["body"])
    ]
    assert values(warehouse.read("missing_persons"), "person_id") == [7]
    assert read_log_events(warehouse)[-1]["status"] == 1
    assert [name for name in RAW if warehouse.has(name)] == ["raw_teams", "raw_persons"]


def test_corrupt_table_fails_load_instead_of_reading_as_empty(warehouse):
    load(warehouse, ALL_RESPONSES, LoadOptions.choose("areas"))
    (file,) = list_data_files(warehouse.table("raw_areas"))
    file.write_bytes(b"no parquet")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        load(warehouse, ALL_RESPONSES, LoadOptions.choose("areas"))
    assert list_data_files(warehouse.table("raw_areas")) == {file}
    assert read_log_events(warehouse)[-1]["status"] == 2


def test_top_scorers_and_standings_are_appended_only_on_change(warehouse):
    groups = [
        make_standings_table({1: 3}, group="GROUP_A"),
        make_standings_table({2: 3}, group="GROUP_B"),
    ]
    for fetch_day, goals in ((1, 10), (3, 12), (4, 12), (2, 11)):
        responses = [
            make_response("top_scorers", [make_scorer(7, goals)], fetch_day),
            make_response("standings", groups, fetch_day, "CL", matchday=None),
        ]
        load(
            warehouse,
            [make_competitions_response(), *responses],
            LoadOptions(("standings", "top_scorers")),
        )
    assert values(warehouse.read("raw_top_scorers"), "goals") == [10, 12]
    assert values(warehouse.read("raw_standings"), "competition_id", "group_name") == [
        (CUP, "GROUP_A"),
        (CUP, "GROUP_B"),
    ]


def test_loads_explicit_season_before_default_range(warehouse):
    responses = [
        make_response("matches", [match(1)], season=2019),
        make_response("matches", [match(2)], season=2019, code="CL"),
    ]
    load(
        warehouse,
        [*responses, make_response("matches", [match(3)])],
        LoadOptions.choose("matches", "PL", 2019),
    )
    assert values(warehouse.read("raw_matches"), "id") == [1]


def test_rejects_invalid_load_options():
    with pytest.raises(ValueError, match="Unknown resources"):
        LoadOptions.choose("lineups")
    with pytest.raises(ValueError, match="carried over"):
        LoadOptions(season=2023, carry_over=True)


def test_fetched_at_is_parsed_as_utc_with_or_without_offset(spark, tmp_path):
    timestamps = [
        "2025-03-09T02:30:00",
        "2025-03-09T02:30:00Z",
        "2025-03-09T04:30:00+02:00",
    ]
    lines = [
        json.dumps({"response_id": 1, "resource": "areas", "fetched_at": timestamp})
        for timestamp in timestamps
    ]
    (tmp_path / "lines.jsonl").write_text("\n".join(lines))
    assert (
        values(read_landed(spark, str(tmp_path)), "fetched_at")
        == [datetime(2025, 3, 9, 2, 30)] * 3
    )


def test_landing_round_trips_responses_and_tolerates_malformed_line(spark, tmp_path):
    responses_df = make_df(
        spark,
        "api_responses",
        [
            make_response("areas", None, at=0.123456789),
            make_response("areas", '{"a":\n"é\\"'),
            *ALL_RESPONSES,
        ],
    )
    write_landing_responses(responses_df, str(tmp_path))
    assert row_multiset(read_landed(spark, str(tmp_path))) == row_multiset(responses_df)

    (tmp_path / "torn.json").write_text(
        '{"response_id": 99, "resource": "areas", "bo\n'
    )
    parsed_df = parse_responses(read_landed(spark, str(tmp_path)))
    assert values(parsed_df.where("status = 'broken_line'"), "body") == [
        '{"response_id": 99, "resource": "areas", "bo'
    ]
    assert parsed_df.where("status = 'readable'").count() == len(ALL_RESPONSES)


def test_handles_duplicate_keys_trailing_content_and_number_formats_in_new_session(
    spark, tmp_path
):
    expected_by_body = {
        '{"matches":[{"id":1,"venue":1.50},{"id":2,"stage":1e3,"odds":{"a":1,"a":2}}]}': (
            "readable",
            2,
        ),
        '{"matches":[{"id":8}],"matches":[{"id":9,"id":3,"venue":"x","venue":2.0},{"id":4}]}': (
            "readable",
            2,
        ),
        '{"matches":{"id":8},"matches":[{"id":5,"odds":1,"odds":{"b":1}}]}': (
            "readable",
            1,
        ),
        '{"matches":[{"id":8}],"matches":0}': ("no_records", None),
        '{"matches":[{"id":8}]},"x":2': ("invalid_body", None),
        '{"matches":[{"id":8}]}},null] junk': ("invalid_body", None),
        '{"matches":[{"id":8}]},"0"] junk': ("invalid_body", None),
    }
    stored_match = make_raw_match(7) | {
        "home_team": '{"id":1,"name":"a \\"1.0\\"","name":1.50}',
        "score": '{"winner":2.0}',
    }
    responses = [make_response("matches", body) for body in expected_by_body]
    data_dir = write_tables(
        tmp_path,
        api_responses=responses,
        plan_codes=[("PL",)],
        raw_matches=[stored_match],
    )
    scan_results = values(
        landing.scan_responses(spark.newSession(), data_dir),
        "response_id",
        "status",
        "record_count",
    )
    assert [row[1:] for row in scan_results] == list(expected_by_body.values())
    assert values(
        loading.ingest_matches(spark.newSession(), data_dir),
        "id",
        "venue",
        "stage",
        "odds",
    ) == [
        (1, "1.50", None, "null"),
        (2, None, "1e3", '{"a":1,"a":2}'),
        (3, "2.0", None, "null"),
        (4, None, None, "null"),
        (5, None, None, '{"b":1}'),
    ]
    assert values(
        models.stg_matches(spark.newSession(), data_dir), "home_team_name", "winner"
    ) == [("1.50", "2.0")]


def test_audit_log_records_every_run_with_skip_reasons(warehouse):
    responses = [
        make_response("matches", [match(1)]),
        make_response("matches", "", code="CL", season=2024),
    ]
    for _ in range(2):
        load(warehouse, responses, LoadOptions(("matches",), audit=True))
    entries = values(
        warehouse.read("load_log"), "logged_at", "run_id", "level", "reason"
    )
    assert [entry[2:] for entry in entries] == [
        ("INFO", None),
        ("WARNING", "invalid_body"),
        ("INFO", "already_exists"),
        ("WARNING", "invalid_body"),
    ]
    assert len({entry[:2] for entry in entries}) == 2
    (rejection_event,) = (
        event
        for event in read_log_events(warehouse)
        if event["event"] == "responses_rejected"
    )
    assert rejection_event["first_scopes"] == [
        {"resource": "matches", "competition_code": "CL", "season_year": 2024}
    ]


def test_file_with_special_characters_in_name_is_reloaded_only_when_modified(
    spark, warehouse, tmp_path
):
    file = tmp_path / "landing" / "areas [1] {a,b} 100%.jsonl"
    new_file_counts = []
    file.parent.mkdir()
    for area_id in (1, None, 22):
        if area_id:
            file.write_text(
                json.dumps(make_response("areas", [{"id": area_id}]), default=str)
            )
        with start_run(warehouse, "load") as run:
            load_new_files(
                run,
                LandingZone(spark, str(file.parent)),
                make_df(spark, "plan_codes", []),
            )
        new_file_counts += [
            event["new"]
            for event in read_log_events(warehouse)
            if event["event"] == "files_found"
        ]
    assert new_file_counts == [1, 0, 1] and values(
        warehouse.read("raw_areas"), "id"
    ) == [1, 22]
