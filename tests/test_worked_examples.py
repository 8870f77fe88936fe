"""Small synthetic test cases with hand-computed expected results, independent of any other code."""

import pytest

from tests.builders import (
    LEAGUE,
    make_competitions_response,
    day,
    make_goal,
    match,
    make_raw_match,
    make_raw_row,
    make_response,
    make_scorer,
    values,
    write_tables,
)
from touchline.queries import building, landing, loading, quality, reports

SEASON = {"competition_id": LEAGUE, "season_year": 2023}
REFEREES = [{"id": 4, "type": "VAR"}, {"id": 5, "name": "Whistle", "type": "REFEREE"}]


def make_match_on_day(day_number, score, **fields):
    kickoff = f"{day(day_number):%Y-%m-%dT%H:%M:%S}Z"
    return make_raw_match(
        day_number, at=40, score=score, utcDate=kickoff, matchday=day_number, **fields
    )


def make_standings_snapshot(at, matchday, *entries):
    stat_names = ("position", "playedGames", "points", "goalDifference")
    table = [
        {"team": {"id": team_id}, **dict(zip(stat_names, stats))}
        for team_id, *stats in entries
    ]
    return make_raw_row(
        "raw_standings",
        {"type": "TOTAL", "table": table},
        at,
        matchday=matchday,
        **SEASON,
    )


@pytest.fixture(scope="module")
def season(tmp_path_factory):
    """Write a season where team 1 wins 2-1, wins 1-0 away, draws 0-0 and loses 0-3 to team 2, with two matches unplayed."""
    penalty_kicks = [
        {"team": {"id": team_id}, "scored": scored}
        for team_id, scored in ((1, True), (2, False), (1, True), (2, True))
    ]
    return write_tables(
        tmp_path_factory.mktemp("season"),
        raw_matches=[
            make_match_on_day(
                1,
                (2, 1),
                goals=[
                    make_goal(80, 9, type="PENALTY"),
                    make_goal(10, 8, team=2),
                    make_goal(70, 7, assist={"id": 9}),
                ],
                substitutions=[
                    {"minute": minute, "team": {"id": 1}, "playerIn": {"id": player_id}}
                    for minute, player_id in ((60, 9), (75, 7))
                ],
                bookings=[
                    {"card": "YELLOW"},
                    {"card": "YELLOW"},
                    {"card": "YELLOW_RED"},
                ],
                referees=REFEREES,
            ),
            make_match_on_day(
                8,
                (0, 1),
                teams=(2, 1),
                goals=[make_goal(5, 8, type="OWN")],
                referees=REFEREES,
            ),
            make_match_on_day(11, (0, 0), penalties=penalty_kicks),
            make_match_on_day(20, (0, 3)),
            make_match_on_day(30, None),
            make_match_on_day(39, None),
        ],
        raw_standings=[
            make_standings_snapshot(2, 1, (1, 1, 1, 3, 1), (2, 2, 1, 0, -1)),
            make_standings_snapshot(11, 8, (1, 1, 2, 6, 2), (2, 2, 2, -3, -2)),
        ],
        raw_top_scorers=[
            make_raw_row(
                "raw_top_scorers",
                make_scorer(player_id, goals),
                player_id=player_id,
                **SEASON,
            )
            for player_id, goals in ((7, 1), (8, 2))
        ],
        raw_persons=[
            make_raw_row("raw_persons", {"id": 7, "currentTeam": {"id": team_id}}, at)
            for at, team_id in enumerate((1, 1, 2))
        ],
    )


CASES = [
    (
        reports.team_form,
        "team_id = 1",
        "match_id form form_points form_goals_for form_goals_against rest_days",
        [
            (1, "", 0, 0, 0, None),
            (8, "W", 3, 2, 1, 7),
            (11, "WW", 6, 3, 1, 3),
            (20, "WWD", 7, 3, 1, 9),
        ],
    ),
    (
        reports.team_streaks,
        "true",
        "team_id longest_winning longest_unbeaten longest_losing current_result current_length",
        [(1, 2, 3, 1, "L", 1), (2, 1, 2, 2, "W", 1)],
    ),
    (
        reports.position_at_kickoff,
        "match_id <= 20",
        "match_id home_table_matchday home_position home_points away_points",
        [
            (1, None, None, None, None),
            (8, 1, 2, 0, 3),
            (11, 1, 1, 3, 0),
            (20, 8, 1, 6, -3),
        ],
    ),
    (
        reports.score_progression,
        "match_id = 1",
        "goal_no minute home_goals away_goals effect",
        [
            (1, 10, 0, 1, "opener"),
            (2, 70, 1, 1, "equaliser"),
            (3, 80, 2, 1, "takes_lead"),
        ],
    ),
    (
        reports.substitute_impact,
        "true",
        "team_id entries mean_entry_minute goals assists",
        [(1, 2, 67.5, 1, 1)],
    ),
    (
        reports.referee_stats,
        "true",
        "referee_id referee_name matches yellow_cards red_cards penalty_goals cards_per_match",
        [(5, "Whistle", 2, 2, 1, 1, 1.5)],
    ),
    (
        reports.shootout_results,
        "true",
        "match_id kicks home_scored away_scored",
        [(11, 4, 2, 1)],
    ),
    (
        reports.season_calendar,
        "start_date = '2023-08-11'",
        "first_kickoff last_kickoff matches",
        [(day(1), day(39), 6)],
    ),
    (
        reports.player_transfers,
        "true",
        "person_id from_team_id to_team_id",
        [(7, 1, 2)],
    ),
    (quality.overdue_results, "true", "matches oldest_kickoff", [(1, day(30))]),
    (
        quality.reconcile_standings,
        "true",
        "team_id reported_points computed_points agrees",
        [(1, 6, 6, True), (2, -3, 0, False)],
    ),
    (
        quality.reconcile_scorers,
        "true",
        "person_id reported_goals event_goals verdict",
        [(7, 1, 1, "agrees"), (8, 2, 1, "differs"), (9, None, 1, "unlisted")],
    ),
    (
        quality.reconcile_scores,
        "true",
        "match_id problem",
        [(1, "winner"), (8, "winner"), (20, "no_goal_events")],
    ),
]


@pytest.mark.parametrize(
    ("query", "condition", "shown", "expected"),
    CASES,
    ids=[case[0].__name__ for case in CASES],
)
def test_reports_on_short_season(spark, season, query, condition, shown, expected):
    assert values(query(spark, season).where(condition), *shown.split()) == expected


def test_pending_requests_include_failed_and_unattempted_requests(spark, tmp_path):
    responses = [
        make_competitions_response(),
        make_response("competition_detail", [{"startDate": "2023-08-11"}]),
        make_response("competition_detail", "<html>busy</html>", at=1, code="CL"),
        make_response("competition_detail", {"error": 429}, at=2, code="CL"),
        *(make_response(resource, []) for resource in ("matches", "teams")),
        *(make_response(resource, None, at=3) for resource in ("matches", "standings")),
    ]
    data_dir = write_tables(
        tmp_path, api_responses=responses, plan_codes=[("PL",), ("CL",), ("ELC",)]
    )
    pending_df = landing.pending_requests(spark, data_dir)
    assert values(
        pending_df, "resource", "competition_code", "attempts", "last_status"
    ) == [
        ("areas", None, 0, None),
        ("competition_detail", "CL", 2, "no_records"),
        ("competition_detail", "ELC", 0, None),
        ("standings", "PL", 1, "invalid_body"),
        ("top_scorers", "PL", 0, None),
    ]


def test_eleventh_request_within_one_minute_breaches_rate_limit(spark, tmp_path):
    responses = [
        make_response("areas", [], at=seconds / 86400)
        for seconds in [*range(11), 61, 3600]
    ]
    breaches_df = landing.rate_limit_breaches(
        spark, write_tables(tmp_path, api_responses=responses)
    )
    assert values(breaches_df, "hour_start", "responses", "over_limit") == [
        (day(0), 12, 1),
        (day(1 / 24), 1, 0),
    ]


def test_audit_log_records_first_applicable_reason(spark, tmp_path):
    responses = [
        make_response("matches", [match(1), match(2), match(2), match(None)]),
        make_response("matches", [match(None)], season=2019),
        make_response("teams", "", code="CL"),
    ]
    data_dir = write_tables(
        tmp_path,
        api_responses=responses * 2,
        plan_codes=[("PL",)],
        raw_matches=[make_raw_match(1)],
    )
    entries = values(
        loading.load_audit_log(spark, data_dir),
        "response_id",
        "record_no",
        "record_id",
        "reason",
    )
    assert [entry[1:] for entry in entries] == [
        (1, 1, "already_exists"),
        (2, 2, None),
        (3, 2, "duplicate"),
        (4, None, "no_id"),
        (1, None, "out_of_scope"),
        (0, None, "invalid_body"),
    ]


def test_change_tracking_updates_quarantines_and_releases_matches_and_ignores_stale_response(
    spark, tmp_path
):
    on_time_response = make_response(
        "matches", [match(1, goals=[make_goal(5, 7)]), match(3, stage="REPLAY")], at=2
    )
    stale_response = make_response("matches", [match(1, score=None)], at=1)
    corrected_response = make_response("matches", [match(2), match(3)], at=3)
    data_dir = write_tables(
        tmp_path,
        raw_matches=[
            make_raw_match(1, score=None),
            make_raw_match(2, status="finished"),
            make_raw_match(3),
        ],
        api_responses=[on_time_response, stale_response],
        api_refetches=[
            corrected_response,
            make_response("matches", [match(9)])
            | {"response_id": on_time_response["response_id"]},
        ],
        api_deliveries=[
            (on_time_response["response_id"], day(2)),
            (on_time_response["response_id"], day(900)),
            (stale_response["response_id"], day(900)),
        ],
        plan_codes=[("PL",)],
    )
    changes = {
        row[:2]: row[2:]
        for row in building.daily_run_with_changes(spark, data_dir).collect()
    }
    assert len(changes) == 18
    assert changes[1, "fct_matches"] == (2, 1, 2, 1, 2, 1, 0, 1)
    assert changes[2, "fct_matches"] == (1, 2, 0, 3, 0, 0, 2, 0)
    assert [changes[run_number, "fct_match_events"][:4] for run_number in (1, 2)] == [
        (0, 1, 0, 1),
        (1, 0, 0, 1),
    ]
