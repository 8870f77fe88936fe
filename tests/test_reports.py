"""Tests for behavior the SQL comparison does not cover: row order, options, estimates and cross-partition groups."""

from collections import defaultdict

import pytest

from tests.builders import LEAGUE, make_raw_match, make_raw_row, write_tables
from tests.comparison import assert_matches_sql, row_multiset, connect
from touchline.queries import plain_sql, quality, reports
from touchline.queries.index import all_queries
from touchline.queries.trial import load_models


def is_close(estimate, exact):
    return abs(estimate - exact) <= max(0.03 * exact, 1)


def test_match_results_are_sorted_newest_first_and_exclude_unknown_teams(
    spark, tmp_path
):
    kickoffs = {
        1: None,
        2: "2024-01-01T12:00:00Z",
        4: "2024-05-01T12:00:00Z",
        3: "2024-05-01T12:00:00Z",
    }
    excluded_matches = [
        make_raw_match(5, status="AWARDED"),
        make_raw_match(6, teams=(1, 99)),
        make_raw_match(7, competition=None),
    ]
    data_dir = write_tables(
        tmp_path,
        raw_matches=[
            make_raw_match(match_id, utcDate=kickoff)
            for match_id, kickoff in kickoffs.items()
        ]
        + excluded_matches,
        raw_competitions=[make_raw_row("raw_competitions", {"id": LEAGUE})],
        raw_teams=[make_raw_row("raw_teams", {"id": team_id}) for team_id in (1, 2)],
    )
    assert [
        row.match_id for row in reports.match_results(spark, data_dir).collect()
    ] == [3, 4, 2, 1]


def test_league_table_returns_requested_matchday(spark, hostile_dir):
    actual_df = reports.league_table(
        spark, hostile_dir, competition_id=0, season_year=2023, matchday=1
    )
    expected_df = load_models(spark, hostile_dir).fct_standings.where(
        "competition_id = 0 AND season_year = 2023 AND matchday = 1"
    )
    assert (
        row_multiset(actual_df.select("type", "team_id", "points"))
        == row_multiset(expected_df.select("type", "team_id", "points"))
        != {}
    )


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize(
    "name",
    [
        "match_history",
        "position_at_kickoff",
        "resolve_scopes",
        "standings_by_matchday",
        "team_form",
        "team_streaks",
    ],
)
def test_results_match_reference_sql_when_groups_span_partitions(
    spark, hostile_dir, name
):
    assert_matches_sql(all_queries()[name](spark, hostile_dir), name, hostile_dir)


def test_approx_player_counts_are_within_tolerance_at_every_rollup_level(
    spark, data_dir
):
    events = connect(data_dir).sql(
        f"""SELECT competition_id, season_year, person_id FROM ({plain_sql.statement("int_match_events")})
        JOIN ({plain_sql.statement("fct_matches")}) USING (match_id) WHERE person_id IS NOT NULL"""
    )
    person_ids_by_group = defaultdict(list)
    for competition, season, person_id in events.fetchall():
        for key in (
            ("season", competition, season),
            ("competition", competition, None),
            ("all", None, None),
        ):
            person_ids_by_group[key].append(person_id)
    actual = {
        row[:3]: row for row in reports.approx_active_players(spark, data_dir).collect()
    }
    assert {key: row.events for key, row in actual.items()} == {
        key: len(ids) for key, ids in person_ids_by_group.items()
    }
    assert all(
        is_close(row.players, len(set(person_ids_by_group[key])))
        for key, row in actual.items()
    )


def test_attendance_quantiles_are_observed_values_within_rank_tolerance(
    spark, data_dir
):
    seasons = connect(data_dir).sql(
        f"""SELECT competition_id, season_year, list(attendance ORDER BY attendance)
        FROM ({plain_sql.statement("fct_matches")}) f JOIN ({plain_sql.statement("newest_matches")}) ON id = match_id
        WHERE f.status = 'FINISHED' AND attendance IS NOT NULL GROUP BY ALL"""
    )
    attendances = {
        (competition, season): sorted_values
        for competition, season, sorted_values in seasons.fetchall()
    }
    actual = {
        row[:2]: row
        for row in reports.approx_attendance_quantiles(spark, data_dir).collect()
    }
    assert {key: row.matches for key, row in actual.items()} == {
        key: len(sorted_values) for key, sorted_values in attendances.items()
    }
    for key, row in actual.items():
        for quantile, estimate in ((0.1, row.p10), (0.5, row.p50), (0.9, row.p90)):
            target_rank, tolerance = quantile * row.matches, 0.002 * row.matches + 1
            assert estimate in [
                value
                for rank, value in enumerate(attendances[key], 1)
                if abs(rank - target_rank) <= tolerance
            ]


def test_raw_profile_has_exact_row_and_null_counts_and_approx_distinct_counts(
    spark, data_dir
):
    connection = connect(data_dir)
    profile = quality.approx_raw_profile(spark, data_dir).collect()
    assert len({row[:2] for row in profile}) == len(profile) == 81
    for table, column, row_count, null_count, estimate in profile:
        counts = connection.sql(
            f"SELECT count(*), count({column}), count(DISTINCT {column}) FROM {table}"
        )
        [(total_count, non_null_count, distinct_count)] = counts.fetchall()
        assert (row_count, null_count) == (total_count, total_count - non_null_count)
        assert is_close(estimate, distinct_count) and (estimate == 0) == (
            distinct_count == 0
        )
