"""Test mart builds: incremental merges, quarantine, quality gates and the daily job."""

import json
from itertools import pairwise

import pytest

from tests.builders import (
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
from tests.comparison import row_multiset, connect
from touchline.models.lineage import MODELS, Models
from touchline.operators.frames import derive
from touchline.plans.build import build_with_quality_gates, build_marts, run_checks
from touchline.plans.daily import load_and_build
from touchline.plans.facts import update_fact
from touchline.plans.load import LoadOptions
from touchline.plans.publish import publish
from touchline.plans.run import Status, start_run
from touchline.plans.setup import with_load_metadata
from touchline.quality.checks import find_failing_rows
from touchline.quality.rules import CHECKS, get_checks_for_models
from touchline.queries import building
from touchline.queries.plain_sql import statement
from touchline.schemas import FACTS, MARTS, RAW, SCOPED_RAW
from touchline.sources.dataset import Dataset
from touchline.sources.landing import LandingZone, write_landing_responses, read_landed
from touchline.storage.layout import quarantine_of
from touchline.storage.table import Table

MATCH_FACTS = ["fct_matches", "fct_match_events"]

CLEAN = {
    "raw_areas": [make_raw_row("raw_areas", {"id": 1, "name": "World"})],
    "raw_competitions": [
        make_raw_row("raw_competitions", {"id": LEAGUE, "code": "PL", "type": "LEAGUE"})
    ],
    "raw_matches": [
        make_raw_match(1, goals=[make_goal(23, 7)]),
        make_raw_match(2, score=None, teams=(None, None), stage="FINAL"),
    ],
    "raw_teams": [make_raw_row("raw_teams", {"id": 1, "name": "Northbridge"})],
    "raw_persons": [make_raw_row("raw_persons", {"id": 7, "position": "Goalkeeper"})],
    "raw_standings": [
        make_raw_row(
            "raw_standings",
            make_standings_table({1: 3}),
            competition_id=LEAGUE,
            season_year=2023,
            matchday=1,
        )
    ],
    "raw_top_scorers": [
        make_raw_row(
            "raw_top_scorers",
            make_scorer(7, 1),
            competition_id=LEAGUE,
            season_year=2023,
            player_id=7,
        )
    ],
}


def source(spark, **extra_rows):
    return lambda name: make_df(spark, name, CLEAN[name] + extra_rows.get(name, []))


def append_raw_rows(run, name, df):
    run.table(name).append(
        with_load_metadata(
            name, derive(df, _response_id="0L"), run.warehouse.next_load_id()
        )
    )


def build(warehouse, matches=(), marts=MATCH_FACTS, **options):
    with start_run(warehouse, "build") as run:
        append_raw_rows(run, "raw_matches", make_df(run.spark, "raw_matches", matches))
        return build_marts(run, marts=marts, **options)


def test_incremental_merges_match_full_rebuild_regardless_of_arrival_order(
    spark, new_warehouse, hostile_dir
):
    dataset = Dataset(spark, hostile_dir)
    merged = new_warehouse()
    rebuilt = new_warehouse()
    for batch_index in range(3):
        with start_run(merged, "build") as run:
            for name in SCOPED_RAW:
                append_raw_rows(
                    run,
                    name,
                    dataset.table(name).randomSplit([1.0, 1.0, 1.0], seed=1)[
                        batch_index
                    ],
                )
            build_marts(run, marts=FACTS)
    with start_run(rebuilt, "build") as run:
        build_marts(run, dataset.table, marts=FACTS)
    for name in (*FACTS, *map(quarantine_of, FACTS)):
        assert row_multiset(merged.read(name)) == row_multiset(rebuilt.read(name)), name


def test_merge_processes_only_new_rows_deletes_stale_events_and_is_idempotent(
    warehouse,
):
    build(warehouse)
    build(
        warehouse,
        [
            make_raw_match(1, goals=[make_goal(5, 7), make_goal(9, 8)]),
            make_raw_match(2, goals=[make_goal(5, 7)]),
            make_raw_match(3),
        ],
    )
    assert build(
        warehouse,
        [make_raw_match(1, at=1, goals=[make_goal(5, 7)]), make_raw_match(2, at=1)],
    ) == {"fct_matches": 2, "fct_match_events": 1}
    assert values(warehouse.read("fct_match_events"), "match_id", "minute") == [(1, 5)]

    files = [list_data_files(warehouse.table(fact)) for fact in MATCH_FACTS]
    assert build(warehouse) == dict.fromkeys(MATCH_FACTS, 0)
    assert [list_data_files(warehouse.table(fact)) for fact in MATCH_FACTS] == files


def test_rows_are_quarantined_and_released_after_interrupted_merge(
    warehouse, monkeypatch
):
    build_options = {"marts": ["fct_matches"]}
    build(
        warehouse,
        [make_raw_match(1), make_raw_match(2, status="finished"), make_raw_match(3)],
        **build_options,
    )
    inject_crash(
        monkeypatch, Table, "finish_pending", lambda table: table.name == "fct_matches"
    )
    with pytest.raises(SimulatedCrash):
        build(
            warehouse,
            [
                make_raw_match(1, at=1, stage="REPLAY", competition=None),
                make_raw_match(2, at=1),
            ],
            **build_options,
        )
    build(warehouse, **build_options)
    assert values(warehouse.read("fct_matches"), "match_id") == [2, 3]
    assert values(
        warehouse.read("quarantined_fct_matches"), "match_id", "failed_checks"
    ) == [(1, ["not_null(competition_id)", "accepted_values(stage)"])]

    build(warehouse, quarantine=False, **build_options)
    assert values(warehouse.read("fct_matches"), "match_id") == [1, 2, 3]
    assert warehouse.read("quarantined_fct_matches").isEmpty()


def test_quality_gates_pass_clean_data_and_keep_previous_marts_on_failure(
    spark, warehouse
):
    with start_run(warehouse, "build") as run:
        outcomes = build_with_quality_gates(run, source(spark))
    assert {
        name: outcome.status for name, outcome in outcomes.items()
    } == dict.fromkeys(MODELS, "built")
    assert (
        run.status == Status.CLEAN
        and warehouse.read("check_results").count() == len(CHECKS) == 69
    )
    assert values(spark.sql("SELECT * FROM int_match_events"), "minute") == [23]

    duplicate_goal_match = make_raw_match(3, goals=[make_goal(50, 7), make_goal(50, 7)])
    invalid_source = source(
        spark,
        raw_matches=[duplicate_goal_match],
        raw_persons=[make_raw_row("raw_persons", {"id": 8, "position": "Libero"})],
    )
    with start_run(warehouse, "build") as run:
        outcomes = build_with_quality_gates(run, invalid_source)
    assert {
        name: outcome.status
        for name, outcome in outcomes.items()
        if outcome.status != "built"
    } == {
        "stg_persons": "failed",
        "dim_persons": "skipped",
        "int_match_events": "failed",
        "fct_match_events": "skipped",
    }
    assert run.status == Status.INCOMPLETE
    assert values(warehouse.read("fct_matches"), "match_id") == [1, 2, 3]
    assert values(warehouse.read("fct_match_events"), "minute") == [23]
    assert values(warehouse.read("dim_persons"), "person_id") == [7]


def test_each_check_type_detects_injected_violations_and_failing_rows(spark, warehouse):
    standings_df = Models(source(spark)).stg_standings
    corrupted_df = standings_df.union(
        derive(standings_df, team_id="CAST(NULL AS bigint)", type="'total'")
    )
    corrupted_df = corrupted_df.union(corrupted_df.where("team_id IS NULL"))
    with start_run(warehouse, "check") as run:
        results = run_checks(
            run, {"stg_standings": corrupted_df}, get_checks_for_models("stg_standings")
        )
    failures = {row.check_name: row.failures for row in results if not row.passed}
    assert failures == {"unique_combination": 1, "not_null": 2, "accepted_values": 1}
    assert run.status == Status.INCOMPLETE
    assert sorted(
        find_failing_rows(corrupted_df, check).count()
        for check in get_checks_for_models("stg_standings")
    ) == [0, 0, 0, 0, 2, 2, 2]


def test_failed_load_aborts_daily_job_and_next_run_recovers(
    spark, warehouse, monkeypatch
):
    def run_daily(*responses):
        options = LoadOptions(("matches",), track_changes=("matches",))
        with start_run(warehouse, "daily") as run:
            load_and_build(
                run,
                make_df(spark, "api_responses", responses),
                make_df(spark, "plan_codes", [("PL",)]),
                options,
            )

    unplayed_response = make_response(
        "matches", [match(1, score=None), match(2, score=None)]
    )
    inject_crash(
        monkeypatch,
        Table,
        "append",
        lambda table, rows: table.name == "raw_matches",
        after=True,
    )
    with pytest.raises(SimulatedCrash):
        run_daily(unplayed_response)
    assert not warehouse.has("fct_matches")
    assert [event["event"] for event in read_log_events(warehouse)[-2:]] == [
        "run_failed",
        "run_ended",
    ]

    run_daily(
        unplayed_response, make_response("matches", [match(1, score=(2, 2))], at=1)
    )
    assert values(warehouse.read("fct_matches"), "match_id", "home_score_full") == [
        (1, 2),
        (2, None),
    ]


def test_daily_run_reads_only_new_files_and_rewrites_only_affected_tables(
    spark, warehouse, tmp_path
):
    landing_dir = str(tmp_path / "the landing")
    read_paths = []

    def run_daily(*responses):
        if responses:
            write_landing_responses(
                make_df(spark, "api_responses", responses).coalesce(1), landing_dir
            )
        landing = LandingZone(
            spark,
            landing_dir,
            lambda _, paths: read_paths.extend(paths) or read_landed(spark, paths),
        )
        with start_run(warehouse, "daily") as run:
            load_and_build(
                run, landing, make_df(spark, "plan_codes", [("PL",)]), quarantine=False
            )
        return {
            name: list_data_files(warehouse.table(name))
            for name in (*RAW, *MARTS, "deferred_responses")
        }

    first_files = run_daily(
        make_competitions_response(),
        make_response("matches", [match(1)]),
        make_response("persons", {"id": 7}),
    )
    second_files = run_daily(
        make_response("standings", [make_standings_table({1: 3})]),
        make_response("persons", {"id": 8}),
    )
    assert {
        name for name in first_files if first_files[name] != second_files[name]
    } == {"raw_standings", "fct_standings", "deferred_responses"}
    assert (
        first_files["deferred_responses"] < second_files["deferred_responses"]
        and run_daily() == second_files
    )
    assert len(read_paths) == len(set(read_paths)) == 2


def test_match_update_rewrites_one_shard_and_prunes_old_raw_partitions(new_warehouse):
    warehouse = new_warehouse(shards=4)
    build(
        warehouse,
        [
            make_raw_match(99, season=2022),
            *(make_raw_match(match_id) for match_id in range(40)),
        ],
        ["fct_matches"],
    )
    files_before = list_data_files(warehouse.table("fct_matches"))
    for file in list_data_files(warehouse.table("raw_matches")):
        if "partition_season=2022" in str(file):
            file.write_bytes(b"unreadable, so that scanning it would fail")
    build(warehouse, [make_raw_match(5, at=1, score=(7, 7))], ["fct_matches"])
    assert (
        len(files_before),
        len(files_before - list_data_files(warehouse.table("fct_matches"))),
    ) == (5, 1)
    assert values(
        warehouse.read("fct_matches").where("home_score_full = 7"), "match_id"
    ) == [5]


@pytest.mark.parametrize("fact", FACTS)
def test_incremental_update_by_load_time_is_idempotent(
    spark, warehouse, hostile_dir, fact
):
    full_source = Dataset(spark, hostile_dir).table
    with start_run(warehouse, "build") as run:
        assert update_fact(
            run,
            fact,
            lambda name: full_source(name).where("_ingested_at < '2025-12-01'"),
        )
        assert update_fact(run, fact, full_source)
        files = list_data_files(run.table(fact))
        assert (
            update_fact(run, fact, full_source) == 0
            and list_data_files(run.table(fact)) == files
        )


def test_failed_rebuild_leaves_published_dimension_readable(spark, warehouse):
    teams_df = Models(source(spark)).dim_teams
    with pytest.raises(Exception, match="disk full"), start_run(
        warehouse, "build"
    ) as run:
        publish(run, "dim_teams", teams_df)
        publish(
            run,
            "dim_teams",
            derive(teams_df, venue="if(team_id = 1, raise_error('disk full'), venue)"),
        )
    assert values(warehouse.read("dim_teams"), "name") == ["Northbridge"]


def expected_candidates_per_run(data_dir):
    """Yield all mart candidates initially and after each of the two runs, using plain SQL loads and full rebuilds."""
    connection = connect(data_dir)

    def materialize_views(**queries):
        for name, arrow_table in {
            name: connection.sql(query).to_arrow_table()
            for name, query in queries.items()
        }.items():
            connection.from_arrow(arrow_table).create_view(name)

    def fetch_candidates():
        return connection.sql(
            f"FROM ({statement('mart_candidates')}) WHERE content IS NOT NULL"
        ).fetchall()

    refetches_sql = f"FROM '{data_dir}/api_refetches.parquet' ANTI JOIN api_responses USING (response_id)"
    materialize_views(every_response=f"FROM api_responses UNION ALL {refetches_sql}")
    first_batch_sql = f"SELECT response_id FROM '{data_dir}/api_deliveries.parquet' WHERE landed_at < '2026-03-15 06:00'"
    ingest_queries = {name: statement(name.replace("raw_", "ingest_")) for name in RAW}
    ingest_queries[
        "raw_matches"
    ] = f"""FROM ({statement("landed_match_versions")})
        WHERE from_last = 1 AND id IN (SELECT id FROM ({statement("ingest_match_changes")}))"""
    yield fetch_candidates()
    for response_filter in (f"response_id IN ({first_batch_sql})", "true"):
        materialize_views(api_responses=f"FROM every_response WHERE {response_filter}")
        materialize_views(
            **{
                name: f"FROM {name} UNION ALL SELECT {', '.join(RAW[name])} FROM ({ingest_queries[name]})"
                for name in RAW
            }
        )
        yield fetch_candidates()


def test_daily_runs_with_change_tracking_match_full_rebuilds(spark, sample_dir):
    def select_rows(snapshot, mart, quarantined=False):
        return {
            content
            for model, content, is_quarantined in snapshot
            if (model, is_quarantined) == (mart, quarantined)
        }

    def extract_keys(json_rows, mart, is_scored=None):
        key_columns = (
            ["competition_id", "season_year"]
            if mart == "dim_seasons"
            else list(MARTS[mart])[:1]
        )
        return {
            tuple(row[column] for column in key_columns)
            for row in map(json.loads, json_rows)
            if is_scored
            in (
                None,
                None not in (row.get("home_score_full"), row.get("away_score_full")),
            )
        }

    expected = {}
    for run_number, snapshots in enumerate(
        pairwise(expected_candidates_per_run(sample_dir)), 1
    ):
        for mart in MARTS:
            before, quarantined_before, after, quarantined_after = (
                select_rows(snapshot, mart, quarantined)
                for snapshot in snapshots
                for quarantined in (False, True)
            )
            metric_sets = [
                before,
                after - before,
                before - after,
                after,
                quarantined_after,
            ]
            metric_sets += [
                extract_keys(before, mart) & extract_keys(quarantined_after, mart),
                extract_keys(quarantined_before, mart) & extract_keys(after, mart),
            ]
            metric_sets += [
                extract_keys(before, mart, False) & extract_keys(after, mart, True)
            ]
            expected[run_number, mart] = tuple(map(len, metric_sets))
    assert {
        row[:2]: row[2:]
        for row in building.daily_run_with_changes(spark, sample_dir).collect()
    } == expected
