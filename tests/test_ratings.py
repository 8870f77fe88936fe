"""Tests comparing ratings with brute-force references and evaluating forecasts on holdout matches."""

import math
from collections import defaultdict
from datetime import datetime

import numpy as np
import pytest

from tests.builders import day, make_df, values
from tests.comparison import row_multiset, connect
from touchline.operators.frames import derive
from touchline.plans.forecast import record_scores
from touchline.plans.run import start_run
from touchline.queries import plain_sql, ratings
from touchline.queries.trial import load_models
from touchline.ratings.elo import team_elo
from touchline.ratings.forecast import fit_goal_model
from touchline.schemas import FACTS, ddl


def run_reference_sql(query_name, data_dir):
    return (
        connect(data_dir)
        .sql(plain_sql.statement(query_name))
        .to_arrow_table()
        .to_pylist()
    )


def make_finished_match(match_id, home_id, away_id, score, at, competition=1):
    return {
        "match_id": match_id,
        "competition_id": competition,
        "status": "FINISHED",
        "utc_date": day(at),
        "home_team_id": home_id,
        "away_team_id": away_id,
        "home_score_full": score[0],
        "away_score_full": score[1],
    }


def assert_matches_reference_elo(result_df, matches):
    rating_history = defaultdict(lambda: [1500.0])
    eligible_matches = [
        match
        for match in matches
        if match["utc_date"] and match["competition_id"] is not None
    ]
    for match in sorted(
        eligible_matches, key=lambda match: (match["utc_date"], match["match_id"])
    ):
        home, away = (
            rating_history[match["competition_id"], match[f"{side}_team_id"]]
            for side in ("home", "away")
        )
        score = (np.sign(match["home_score_full"] - match["away_score_full"]) + 1) / 2
        rating_delta = 20 * (score - 1 / (1 + 10 ** ((away[-1] - home[-1]) / 400)))
        home.append(home[-1] + rating_delta)
        away.append(away[-1] - rating_delta)
    actual = {tuple(row[:2]): row[2:] for row in result_df.collect()}
    assert actual == {
        key: pytest.approx((len(history) - 1, history[-1], max(history)), abs=1e-9)
        for key, history in rating_history.items()
    }


def test_elo_matches_sequential_reference(spark, data_dir):
    assert_matches_reference_elo(
        ratings.team_elo(spark, data_dir), run_reference_sql("played_matches", data_dir)
    )


@pytest.mark.parametrize("months_per_period", [1, 12])
def test_elo_is_independent_of_period_length(spark, months_per_period):
    """Cover two connected components merged by a later match, an isolated third one, and a small competition."""
    pairs = [
        (1, 2),
        (3, 4),
        (2, 1),
        (4, 3),
        (1, 2),
        (3, 4),
        (2, 3),
        (1, 4),
        (5, 6),
        (6, 5),
        (1, 2),
    ]
    matches = [
        make_finished_match(i, *pair, (i % 3, 1), at=20 * (i // 2))
        for i, pair in enumerate(pairs)
    ]
    matches.append(make_finished_match(99, 1, 2, (1, 0), at=0, competition=2))
    assert_matches_reference_elo(
        team_elo(make_df(spark, ddl(FACTS["fct_matches"]), matches), months_per_period),
        matches,
    )


def test_team_strength_matches_linear_system_solution(spark, data_dir):
    sides = run_reference_sql("match_sides", data_dir)
    teams = sorted({side["team_id"] for side in sides})
    matchup_counts = np.zeros((len(teams), len(teams)))
    points = np.zeros(len(teams))
    for side in sides:
        matchup_counts[
            teams.index(side["team_id"]), teams.index(side["opponent_id"])
        ] += 1
        points[teams.index(side["team_id"])] += side["points"]
    matches_played = matchup_counts.sum(axis=1)
    opponent_weights = matchup_counts / matches_played[:, None]
    strength = np.linalg.solve(
        np.eye(len(teams)) - 0.5 * opponent_weights, points / matches_played
    )
    expected = np.column_stack(
        [
            teams,
            matches_played,
            points / matches_played,
            opponent_weights @ strength,
            strength,
        ]
    )
    assert np.array(
        sorted(ratings.team_strength(spark, data_dir).collect())
    ) == pytest.approx(expected, abs=1e-9)


def test_style_clustering_uses_per_team_averages(spark, data_dir):
    bookings = [
        event
        for event in run_reference_sql("int_match_events", data_dir)
        if event["event_type"] == "BOOKING"
    ]
    cards = [(event["match_id"], event["team_id"]) for event in bookings]
    features_by_team = defaultdict(list)
    for side in run_reference_sql("match_sides", data_dir):
        features_by_team[side["team_id"]].append(
            (
                side["scored"],
                side["conceded"],
                cards.count((side["match_id"], side["team_id"])),
            )
        )
    styles = sorted(ratings.cluster_team_styles(spark, data_dir).collect())
    assert {row[0]: row[1:4] for row in styles} == {
        team: pytest.approx(tuple(np.mean(features, axis=0)))
        for team, features in features_by_team.items()
    }
    assert list(dict.fromkeys(row.cluster_id for row in styles)) == [0, 1, 2, 3]


def test_forecasts_outperform_baseline_on_holdout_matches(spark, tables):
    data_dir = str(tables / "sf0.1")
    matches = [
        match
        for match in run_reference_sql("played_matches", data_dir)
        if match["utc_date"]
    ]
    scores = np.array(
        [(match["home_score_full"], match["away_score_full"]) for match in matches]
    )
    outcomes = np.sign(scores[:, 1] - scores[:, 0]) + 1
    holdout_mask = np.array(
        [match["utc_date"] >= ratings.FORECAST_FROM for match in matches]
    )

    def collect_predictions(query):
        by_match = {row.match_id: row[3:] for row in query(spark, data_dir).collect()}
        return np.array(
            [
                by_match[match["match_id"]]
                for match, is_holdout in zip(matches, holdout_mask)
                if is_holdout
            ]
        )

    mse = (
        (collect_predictions(ratings.predict_match_goals) - scores[holdout_mask]) ** 2
    ).mean()
    baseline_mse = (
        (scores[~holdout_mask].mean(axis=0) - scores[holdout_mask]) ** 2
    ).mean()
    log_loss = -np.log(
        collect_predictions(ratings.predict_match_outcome)[
            np.arange(holdout_mask.sum()), outcomes[holdout_mask]
        ]
    ).mean()
    baseline_log_loss = -np.log(
        (np.bincount(outcomes[~holdout_mask]) / (~holdout_mask).sum())[
            outcomes[holdout_mask]
        ]
    ).mean()
    assert mse < 0.95 * baseline_mse and log_loss < 0.97 * baseline_log_loss

    metrics = {
        row.metric: (row.model, row.baseline)
        for row in ratings.forecast_accuracy(spark, data_dir).collect()
    }
    assert metrics == {
        "mean_squared_error": pytest.approx((mse, baseline_mse)),
        "log_loss": pytest.approx((log_loss, baseline_log_loss)),
    }


def test_results_after_cutoff_do_not_leak_into_forecasts(spark, hostile_dir):
    cutoff = datetime(2025, 7, 1)
    matches_df = load_models(spark, hostile_dir).fct_matches
    altered_df = derive(
        matches_df, home_score_full="if(utc_date >= '2025-07-01', 9, home_score_full)"
    )
    original_forecasts_df, altered_forecasts_df = (
        fit_goal_model(df, cutoff).predict(df).drop("home_score_full")
        for df in (matches_df, altered_df)
    )
    assert (
        row_multiset(original_forecasts_df) == row_multiset(altered_forecasts_df) != {}
    )


@pytest.mark.parametrize("history", [[], [(0, 0)], [(900, -4)] * 3])
def test_forecasts_are_valid_for_unseen_teams_and_degenerate_training_data(
    spark, history
):
    training_matches = [
        make_finished_match(i, 1, 2, score, at=0) for i, score in enumerate(history)
    ]
    pairings = [(1, 2), (2, 8), (3, 3), (3, None)]
    holdout_matches = [
        make_finished_match(10 + i, *teams, (None, None), at=5)
        for i, teams in enumerate(pairings)
    ]
    matches_df = make_df(
        spark, ddl(FACTS["fct_matches"]), training_matches + holdout_matches
    )
    forecasts = fit_goal_model(matches_df, day(5)).predict(matches_df).collect()
    assert sorted(row.match_id for row in forecasts) == [10, 11]
    for row in forecasts:
        assert all(
            0 < goals < math.inf
            for goals in (row.expected_home_goals, row.expected_away_goals)
        )
        assert all(
            0 < probability < 1 for probability in (row.p_home, row.p_draw, row.p_away)
        )
        assert row.p_home + row.p_draw + row.p_away == pytest.approx(1)


def test_goal_model_converges_and_metrics_are_persisted(spark, warehouse):
    """Training on one 2-1 win sets every factor to 1, so against a 3-1 holdout one of two scores is off by a goal."""
    matches_df = make_df(
        spark,
        ddl(FACTS["fct_matches"]),
        [
            make_finished_match(1, 1, 2, (2, 1), at=0),
            make_finished_match(2, 1, 2, (3, 1), at=9),
        ],
    )
    model = fit_goal_model(matches_df, day(5))
    assert model.converged and values(model.teams, "attack", "leak") == [(1, 1), (1, 1)]
    with start_run(warehouse, "forecast") as run:
        record_scores(run, model, model.predict(matches_df))
    assert values(
        warehouse.read("forecast_scores"),
        "metric",
        "cutoff",
        "matches",
        "model",
        "baseline",
    ) == [
        ("log_loss", day(5), 1, pytest.approx(-math.log(0.6057), abs=1e-3), 0),
        ("mean_squared_error", day(5), 1, 0.5, 0.5),
    ]


def test_elo_returns_no_ratings_for_empty_input(spark):
    assert team_elo(make_df(spark, ddl(FACTS["fct_matches"]), [])).collect() == []
