"""Tests for player season statistics. All input is synthetic."""

import re

from tests.builders import make_df, make_goal, make_raw_match, values
from touchline.models.intermediate import current_matches
from touchline.reports.people import player_season_stats


def test_counts_distinct_matches_per_player_without_grouping_by_match(spark):
    matches = [
        make_raw_match(
            1,
            goals=[
                make_goal(1, None),
                make_goal(5, 7),
                make_goal(5, 7),
                make_goal(9, 8, assist={"id": 7}),
            ],
        ),
        make_raw_match(
            2,
            goals=[make_goal(3, None, assist={"id": 7})],
            bookings=[{"player": {"id": 8}, "card": "RED"}],
        ),
        make_raw_match(3),
    ]
    names_df = make_df(spark, "person_id bigint, name string", [])
    stats_df = player_season_stats(
        current_matches(make_df(spark, "raw_matches", matches * 2)), names_df
    )
    plan = stats_df._jdf.queryExecution().executedPlan().toString()
    assert values(
        stats_df, "person_id", "matches_with_events", "goals", "assists", "red_cards"
    ) == [(7, 2, 2, 2, 0), (8, 2, 1, 0, 1)]
    assert plan.count("HashAggregate") == 2 and not re.search(
        r"HashAggregate\(keys=\[[^]]*match_id", plan
    )
