"""Tests for the catalog, dashboard and person directory, using synthetic data."""

from datetime import date

import pytest

from tests.builders import (
    CUP,
    LEAGUE,
    list_data_files,
    make_df,
    make_goal,
    make_raw_match,
    make_raw_row,
    make_scorer,
    values,
)
from tests.comparison import SPARK_TYPES, row_multiset, connect
from tests.test_build import CLEAN, source
from touchline.models.directory import person_directory
from touchline.models.lineage import MODELS, Models
from touchline.plans.build import build_marts
from touchline.plans.catalog import get_layer, publish_models, get_published_name
from touchline.plans.run import start_run
from touchline.plans.setup import append_exported
from touchline.queries import plain_sql, serving
from touchline.reports import matches, people, standings, teams
from touchline.reports.dashboard import REPORTS, Dashboard
from touchline.schemas import MARTS

MORE_MATCHES = [
    make_raw_match(
        3,
        matchday=2,
        teams=(2, 1),
        goals=[make_goal(9, 7)],
        referees=[{"name": "A"}, {}, {"name": "B"}],
    ),
    make_raw_match(4, season=2022, goals=[make_goal(1, 7)]),
    make_raw_match(5, competition=CUP),
]


def test_catalog_exposes_model_schemas_row_counts_and_null_counts_to_new_session(
    spark, hostile_dir
):
    expected = []
    for model in MODELS:
        relation = connect(hostile_dir).sql(plain_sql.statement(model))
        arrow_table = relation.to_arrow_table()
        for position, (column, data_type) in enumerate(
            zip(relation.columns, map(str, relation.types)), 1
        ):
            data_type = SPARK_TYPES.get(data_type, data_type.lower())
            expected.append(
                (
                    model,
                    column,
                    get_layer(model),
                    position,
                    data_type,
                    len(arrow_table),
                    arrow_table[column].null_count,
                )
            )
    assert sorted(
        map(tuple, serving.publish_catalog(spark, hostile_dir).collect())
    ) == sorted(expected)


def test_views_reflect_later_loads_and_publish_is_idempotent(spark, warehouse):
    with start_run(warehouse, "publish") as run:
        publish_models(run)
        initial_metadata = row_multiset(warehouse.read("model_columns"))
        run.for_each(
            CLEAN, lambda name: append_exported(run, name, source(spark)(name))
        )
        publish_models(run)
    assert row_multiset(warehouse.read("model_columns")) == initial_metadata
    assert values(
        warehouse.read("model_columns", model="dim_seasons", column_no=1), "inputs"
    ) == [["int_competition_seasons"]]
    new_session = spark.newSession()
    models = Models(source(spark))
    for view in set(MODELS) - set(MARTS):
        assert (
            row_multiset(new_session.table(get_published_name(warehouse.name, view)))
            == row_multiset(models[view])
            != {}
        ), view


@pytest.fixture
def published(spark, warehouse):
    raw_source = source(
        spark,
        raw_matches=MORE_MATCHES,
        raw_teams=[make_raw_row("raw_teams", {"id": 2, "name": "Southfield"})],
    )
    with start_run(warehouse, "build") as run:
        build_marts(run, raw_source)
    return Models(raw_source)


def test_dashboard_matches_reports_on_clean_data_and_prunes_partitions(
    warehouse, published
):
    expected = {
        "match_results": matches.match_results(
            published.fct_matches, published.dim_competitions, published.dim_teams
        ),
        "league_table": standings.league_table(
            published.fct_standings, published.dim_competitions, published.dim_teams
        ),
        "scorer_leaderboard": people.scorer_leaderboard(
            published.fct_top_scorers, published.dim_persons, published.dim_teams
        ),
        "team_season_stats": teams.team_season_stats(
            published.fct_matches, published.dim_teams
        ),
        "match_detail": matches.match_detail(
            published.current_matches, published.dim_persons
        ),
    }
    for name, report in REPORTS.items():
        assert (
            row_multiset(report(Dashboard(warehouse)))
            == row_multiset(expected[name])
            != {}
        ), name
        assert (
            report(Dashboard(warehouse, "XX")).isEmpty()
            and report(Dashboard(warehouse, season=1999)).isEmpty()
        )

    for file in list_data_files(warehouse.table("fct_matches")) | list_data_files(
        warehouse.table("fct_match_events")
    ):
        if "partition_season=2023" not in str(file):
            file.write_bytes(b"unreadable, so that scanning it would fail")
    assert values(Dashboard(warehouse, "PL", 2023).match_results(), "match_id") == [
        1,
        3,
    ]
    assert values(
        Dashboard(warehouse, "PL", 2023, matchday=2).match_results(), "match_id"
    ) == [3]
    assert Dashboard(warehouse, "PL", 2023, matchday=2).league_table().isEmpty()
    assert values(
        Dashboard(warehouse, "PL", 2023).team_season_stats(), "team_id", "points"
    ) == [(1, 3), (2, 3)]
    assert values(
        Dashboard(warehouse, season=2023, match_id=3).match_detail(),
        "referees",
        "minute",
    ) == [("A, B", 9)]


def test_person_directory_prefers_detail_records_then_latest_then_max_value(spark):
    squad = [
        {"id": 7, "name": "Short", "nationality": "Wales"},
        {"id": 0, "name": "Nobody"},
    ]
    rows_by_table = {
        "raw_persons": [make_raw_row("raw_persons", {"id": 7, "name": "Detailed"})],
        "raw_teams": [
            make_raw_row("raw_teams", {"id": 1, "coach": {"id": 99}}),
            make_raw_row(
                "raw_teams",
                {
                    "id": 1,
                    "coach": {"id": 8, "name": "Old", "dateOfBirth": "1970-01-02"},
                    "squad": squad,
                },
                1,
            ),
        ],
        "raw_matches": [
            make_raw_match(
                1, at=2, referees=[{"id": 8, "name": "A"}, {"id": 8, "name": "B"}]
            )
        ],
        "raw_top_scorers": [
            make_raw_row(
                "raw_top_scorers", make_scorer(5, 1), competition_id=LEAGUE, player_id=6
            )
        ],
    }
    assert sorted(
        map(
            tuple,
            person_directory(
                Models(lambda name: make_df(spark, name, rows_by_table[name]))
            ).collect(),
        )
    ) == [
        (6, None, None, None, None, False, True, False, False),
        (7, "Detailed", None, "Wales", None, True, True, False, False),
        (8, "B", date(1970, 1, 2), None, None, False, False, True, True),
    ]
