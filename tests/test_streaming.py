"""Tests for streaming jobs across micro-batch boundaries, restarts and crashes, using synthetic data."""

import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import (
    LEAGUE,
    make_competitions_response,
    list_data_files,
    day,
    make_df,
    make_goal,
    match,
    make_raw_match,
    make_response,
    inject_crash,
    make_standings_table,
    values,
)
from touchline.sources.landing import write_landing_responses, stream_landed
from touchline.sources.match_versions import append_versions, stream_versions
from touchline.storage.table import Table
from touchline.streaming.loading import start_loading
from touchline.streaming.matches import start_match_events, start_team_totals
from touchline.streaming.monitoring import start_fetch_sessions, start_response_health

MINUTE = 1 / 1440


def run_response_stream(job, warehouse, responses, **options):
    landing_dir = warehouse.root.path("landing")
    if responses:
        write_landing_responses(
            make_df(warehouse.spark, "api_responses", responses), landing_dir
        )
    query = job(warehouse, stream_landed(warehouse.spark, landing_dir), **options)
    query.awaitTermination()
    return query


def run_version_stream(job, warehouse, versions):
    feed_dir = warehouse.root.path("feed")
    if versions:
        append_versions(make_df(warehouse.spark, "raw_matches", versions), feed_dir)
    job(warehouse, stream_versions(warehouse.spark, feed_dir)).awaitTermination()


def test_loading_defers_early_responses_and_replays_failed_batch(
    spark, warehouse, monkeypatch
):
    def load_responses(*responses):
        run_response_stream(
            start_loading,
            warehouse,
            responses,
            plan_codes=make_df(spark, "plan_codes", [("PL",)]),
            quarantine=False,
        )

    load_responses(
        make_response("standings", [make_standings_table({1: 3})]),
        make_response("persons", {"id": 7}),
        make_response("persons", {"id": 99}),
        make_response("teams", [{"id": 2, "squad": [{"id": 8}]}]),
        make_response("matches", [match(1)]),
    )
    assert (
        warehouse.read("fct_standings").isEmpty()
        and warehouse.read("dim_persons").isEmpty()
    )

    inject_crash(
        monkeypatch, Table, "merge", lambda table, *dfs: table.name == "fct_matches"
    )
    with pytest.raises(StreamingQueryException):
        load_responses(
            make_competitions_response(at=1),
            make_response("persons", {"id": 8}, at=1),
            make_response("teams", [{"id": 1, "squad": [{"id": 7}]}], at=1),
            make_response("matches", [match(1, score=(5, 5)), match(2)], at=1),
        )
    load_responses()
    assert (
        values(warehouse.read("raw_persons"), "id")
        == values(warehouse.read("dim_persons"), "person_id")
        == [7, 8]
    )
    assert values(warehouse.read("fct_standings"), "competition_id", "points") == [
        (LEAGUE, 3)
    ]
    assert values(warehouse.read("fct_matches"), "match_id", "home_score_full") == [
        (1, 1),
        (2, 1),
    ]
    assert values(warehouse.read("deferred_responses"), "resource") == [
        "competitions",
        "persons",
    ]

    files_before = list_data_files(warehouse.table("dim_persons"))
    load_responses()
    assert list_data_files(warehouse.table("dim_persons")) == files_before


def test_stale_versions_do_not_restore_deleted_events(warehouse, monkeypatch):
    original = make_raw_match(1, at=1, goals=[make_goal(5, 7)])
    run_version_stream(
        start_match_events,
        warehouse,
        [original, make_raw_match(2, at=1, goals=[make_goal(6, 7)])],
    )
    inject_crash(monkeypatch, Table, "merge", after=True)
    with pytest.raises(StreamingQueryException):
        run_version_stream(
            start_match_events,
            warehouse,
            [
                make_raw_match(1, at=3),
                make_raw_match(3, at=3, goals=[make_goal(9, 7)] * 2),
            ],
        )
    run_version_stream(
        start_match_events,
        warehouse,
        [original, make_raw_match(1, at=2, goals=[make_goal(8, 7)])],
    )
    assert values(warehouse.read("fct_match_events"), "match_id", "minute") == [
        (2, 6),
        (3, 9),
        (3, 9),
    ]


def test_result_corrections_are_applied_exactly_once(warehouse, monkeypatch):
    initial_versions = [
        make_raw_match(1, at=1, score=(2, 0)),
        make_raw_match(2, at=1, teams=(1, 3)),
        make_raw_match(3, at=1, competition=None),
    ]
    run_version_stream(start_team_totals, warehouse, initial_versions)
    corrections = [
        make_raw_match(1, at=2, score=(2, 2)),
        make_raw_match(2, at=2, status="CANCELLED"),
        make_raw_match(3, at=2),
    ]
    inject_crash(monkeypatch, Table, "merge", after=True)
    with pytest.raises(StreamingQueryException):
        run_version_stream(start_team_totals, warehouse, corrections)
    run_version_stream(start_team_totals, warehouse, initial_versions)
    totals = values(
        warehouse.read("team_totals"), "competition_id", "team_id", "played", "points"
    )
    assert totals == [(LEAGUE, 1, 2, 4), (LEAGUE, 2, 2, 1)]


def test_totals_are_recomputed_only_for_affected_teams(warehouse, monkeypatch):
    run_version_stream(
        start_team_totals,
        warehouse,
        [
            make_raw_match(1),
            make_raw_match(2, teams=(2, 3)),
            make_raw_match(3, teams=(4, 5)),
        ],
    )
    merged_rows, original_merge = {}, Table.merge

    def spy_merge(table, df, *args):
        merged_rows[table.name] = df.collect()
        return original_merge(table, df, *args)

    monkeypatch.setattr(Table, "merge", spy_merge)
    run_version_stream(
        start_team_totals, warehouse, [make_raw_match(1, at=1, score=(0, 2))]
    )
    assert sorted((row.team_id, row.points) for row in merged_rows["team_totals"]) == [
        (1, 0),
        (2, 6),
    ]
    assert values(warehouse.read("team_totals"), "team_id", "points") == [
        (1, 0),
        (2, 6),
        (3, 0),
        (4, 3),
        (5, 0),
    ]


def test_response_health_deduplicates_and_includes_late_responses(warehouse):
    valid_response = make_response("matches", [match(1), match(2)], at=10)
    run_response_stream(
        start_response_health,
        warehouse,
        [valid_response, valid_response, make_response("matches", [], at=11)],
    )
    run_response_stream(
        start_response_health,
        warehouse,
        [valid_response, make_response("matches", "", at=10 + 59 * MINUTE)],
    )
    hourly_metrics = values(
        warehouse.read("response_health"),
        "window_start",
        "responses",
        "rejected",
        "records",
    )
    assert hourly_metrics == [(day(10), 2, 1, 2), (day(11), 1, 0, 0)]


@pytest.mark.parametrize(
    ("job", "table", "start"),
    [
        (start_response_health, "response_health", "window_start"),
        (start_fetch_sessions, "fetch_sessions", "session_start"),
    ],
)
def test_arbitrarily_late_response_is_counted_exactly_once_after_crash(
    warehouse, monkeypatch, job, table, start
):
    late_response = make_response("matches", [], at=0)
    run_response_stream(
        job,
        warehouse,
        [make_response("matches", [], at=400), make_response("matches", [], at=9000)],
    )
    inject_crash(monkeypatch, Table, "merge")
    with pytest.raises(StreamingQueryException):
        run_response_stream(job, warehouse, [late_response])
    run_response_stream(
        job, warehouse, [late_response, make_response("matches", [], at=400 + MINUTE)]
    )
    assert values(warehouse.read(table), start, "responses") == [
        (day(0), 1),
        (day(400), 2),
        (day(9000), 1),
    ]


def test_sessions_split_on_thirty_minute_gap_and_merge_on_late_response(warehouse):
    def read_sessions():
        return values(
            warehouse.read("fetch_sessions"),
            "session_start",
            "responses",
            "over_target",
        )

    initial_responses = [
        make_response("persons", {"id": 1}, at=minutes * MINUTE)
        for minutes in (0, 25, 50, 75, 100, 120, 150)
    ]
    run_response_stream(start_fetch_sessions, warehouse, initial_responses)
    assert read_sessions() == [(day(0), 6, False), (day(150 * MINUTE), 1, False)]
    run_response_stream(
        start_fetch_sessions,
        warehouse,
        [initial_responses[0], make_response("persons", None, at=130 * MINUTE)],
    )
    assert read_sessions() == [(day(0), 8, True)]
