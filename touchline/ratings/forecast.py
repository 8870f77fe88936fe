"""Forecast goals and match outcomes with a Poisson model of attack and defence (Maher, 1982).

A team's expected goals are the product of the home or away mean, its attack factor and the opponent's
defensive weakness (``leak``). Both factors are shrunk towards 1, the default for teams without history.
"""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from touchline.functions.literals import literal
from touchline.models.results import (
    HAS_TWO_TEAMS,
    filter_played_matches,
    explode_team_results,
)
from touchline.operators.frames import aggregate, derive
from touchline.operators.joins import join_dimension
from touchline.scratch import checkpoint

# Shrinkage prior: a pseudo-count of goals at the average rate, equivalent to about ten matches per team.
PRIOR_GOALS = 15.0

# Damp the updates, since the attack and defence factors overshoot if both take a full step at once.
_STEP_SIZE = 0.75
_MAX_ITERATIONS = 200
# Above this mean the Poisson distribution is approximately normal, and its first term approaches underflow.
_NORMAL_APPROX_THRESHOLD = 500
_MIN_PROBABILITY = 1e-4
_OUTCOMES = {
    "home": "home_score_full > away_score_full",
    "draw": "home_score_full = away_score_full",
    "away": "home_score_full < away_score_full",
}


@dataclass(frozen=True)
class GoalModel:
    """A model fitted on matches before ``cutoff``, with the historical averages used as its baseline."""

    cutoff: datetime
    teams: DataFrame
    mean_home_goals: float
    mean_away_goals: float
    outcome_shares: dict[str, float]
    converged: bool

    def predict(self, matches: DataFrame) -> DataFrame:
        """Return fixtures at or after the cutoff, with expected goals and outcome probabilities.

        Each prediction depends only on the fixture's home and away teams.
        """
        fixtures = matches.where(
            f"utc_date >= {literal(self.cutoff)} AND {HAS_TWO_TEAMS}"
        )
        with_factors = join_dimension(
            fixtures,
            "home_team_id",
            self.teams,
            "team_id",
            home_attack="attack",
            home_leak="leak",
        )
        with_factors = join_dimension(
            with_factors,
            "away_team_id",
            self.teams,
            "team_id",
            away_attack="attack",
            away_leak="leak",
        )
        predictions = with_factors.selectExpr(
            *matches.columns,
            f"{_expected_goals(self.mean_home_goals, 'home_attack', 'away_leak')} AS expected_home_goals",
            f"{_expected_goals(self.mean_away_goals, 'away_attack', 'home_leak')} AS expected_away_goals",
        )
        return _with_outcome_probabilities(predictions)

    def evaluate(self, predictions: DataFrame) -> DataFrame:
        """Compute goal mean squared error and outcome log loss on played fixtures, for the model and baseline."""
        model_probs = {outcome: f"p_{outcome}" for outcome in _OUTCOMES}
        baseline_probs = {
            outcome: literal(max(share, _MIN_PROBABILITY))
            for outcome, share in self.outcome_shares.items()
        }
        model_error = _squared_error("expected_home_goals", "expected_away_goals")
        baseline_error = _squared_error(
            literal(self.mean_home_goals), literal(self.mean_away_goals)
        )
        return filter_played_matches(predictions).selectExpr(
            f"""stack(2, 'mean_squared_error', count(*), avg({model_error}), avg({baseline_error}),
                         'log_loss', count(*), avg({_log_loss(model_probs)}), avg({_log_loss(baseline_probs)}))
                AS (metric, matches, model, baseline)"""
        )


def fit_goal_model(
    matches: DataFrame,
    cutoff: datetime,
    prior_goals: float = PRIOR_GOALS,
    tolerance: float = 0.005,
) -> GoalModel:
    """Fit the goal model on matches played before ``cutoff``.

    Each iteration updates team factors from those of their opponents, until no relative change exceeds
    ``tolerance``. If the fit does not converge, log a warning and set ``converged`` to False.
    """
    history = aggregate(
        explode_team_results(matches.where(f"utc_date < {literal(cutoff)}")),
        ["team_id", "opponent_id", "at_home"],
        meetings="count(*)",
        wins="count_if(scored > conceded)",
        losses="count_if(scored < conceded)",
        goals_for="sum(greatest(scored, 0D))",
        goals_against="sum(greatest(conceded, 0D))",
    )
    history = checkpoint(history)
    averages = (
        history.where("at_home")
        .selectExpr(
            *(
                f"sum({column}) / sum(meetings)"
                for column in ("goals_for", "goals_against", "wins", "losses")
            )
        )
        .first()
    )
    home_mean, away_mean, home_win_rate, away_win_rate = (
        (1.0, 1.0, 1 / 3, 1 / 3) if averages[0] is None else averages
    )

    with_baseline = derive(
        history,
        usual_for=f"meetings * if(at_home, {literal(home_mean)}, {literal(away_mean)})",
        usual_against=f"meetings * if(at_home, {literal(away_mean)}, {literal(home_mean)})",
    )
    team_factors = checkpoint(
        with_baseline.selectExpr("team_id", "1D AS attack", "1D AS leak").distinct()
    )
    for _ in range(_MAX_ITERATIONS):
        team_factors = checkpoint(
            _update_team_factors(with_baseline, team_factors, prior_goals)
        )
        if converged := team_factors.selectExpr(
            f"count_if(moved > {literal(tolerance)}) = 0"
        ).first()[0]:
            break
    else:
        logging.getLogger("touchline").warning(
            "The goal model did not converge in %d passes.", _MAX_ITERATIONS
        )
    outcome_shares = {
        "home": home_win_rate,
        "draw": 1 - home_win_rate - away_win_rate,
        "away": away_win_rate,
    }
    return GoalModel(
        cutoff, team_factors, home_mean, away_mean, outcome_shares, converged
    )


def _update_team_factors(
    history: DataFrame, team_factors: DataFrame, prior_goals: float
) -> DataFrame:
    """Apply one damped update to each team's factors, given its goals and its opponents' current factors."""
    prior = literal(float(prior_goals))
    target_factors = aggregate(
        join_dimension(
            history,
            "opponent_id",
            team_factors,
            "team_id",
            opponent_attack="attack",
            opponent_leak="leak",
        ),
        ["team_id"],
        due_attack=f"(sum(goals_for) + {prior}) / (sum(usual_for * opponent_leak) + {prior})",
        due_leak=f"(sum(goals_against) + {prior}) / (sum(usual_against * opponent_attack) + {prior})",
    )
    return team_factors.join(target_factors, "team_id").selectExpr(
        "team_id",
        f"{_STEP_SIZE}D * greatest(abs(ln(due_attack / attack)), abs(ln(due_leak / leak))) AS moved",
        *(
            f"{factor} * pow(due_{factor} / {factor}, {_STEP_SIZE}D) AS {factor}"
            for factor in ("attack", "leak")
        ),
    )


def _expected_goals(mean_goals: float, attack_column: str, defence_column: str) -> str:
    """Build the expected goals expression, replacing a zero mean so that scoring remains possible."""
    return f"{literal(mean_goals or 1 / PRIOR_GOALS)} * coalesce({attack_column}, 1) * coalesce({defence_column}, 1)"


def _with_outcome_probabilities(predictions: DataFrame) -> DataFrame:
    """Add outcome probabilities for two independent Poisson scores, in one pass over the higher score ``n``.

    ``h`` and ``a`` are the home and away probabilities of exactly ``n`` goals, and ``h_less`` and ``a_less``
    those of fewer. The sum is truncated where the remaining tail is far below double precision.
    """
    max_mean = "greatest(expected_home_goals, expected_away_goals)"
    prob_diff = "tanh(0.851 * (expected_home_goals - expected_away_goals) / sqrt(expected_home_goals + expected_away_goals))"
    normal_probs = f"named_struct('home', (1 + {prob_diff}) / 2, 'draw', 0D, 'away', (1 - {prob_diff}) / 2)"
    poisson_probs = f"""aggregate(
        sequence(0, CAST({max_mean} + 10 * sqrt({max_mean}) AS int) + 20),
        named_struct('h', exp(-expected_home_goals), 'a', exp(-expected_away_goals),
                     'h_less', 0D, 'a_less', 0D, 'home', 0D, 'draw', 0D, 'away', 0D),
        (s, n) -> named_struct(
            'h', s.h * expected_home_goals / (n + 1), 'a', s.a * expected_away_goals / (n + 1),
            'h_less', s.h_less + s.h, 'a_less', s.a_less + s.a,
            'home', s.home + s.h * s.a_less, 'draw', s.draw + s.h * s.a, 'away', s.away + s.a * s.h_less),
        s -> struct(s.home, s.draw, s.away))"""
    min_prob = literal(_MIN_PROBABILITY)
    total_prob = f"sums.home + sums.draw + sums.away + 3 * {min_prob}"
    return derive(
        predictions,
        sums=f"if({max_mean} < {_NORMAL_APPROX_THRESHOLD}, {poisson_probs}, {normal_probs})",
    ).selectExpr(
        "* EXCEPT (sums)",
        *(
            f"(sums.{outcome} + {min_prob}) / ({total_prob}) AS p_{outcome}"
            for outcome in _OUTCOMES
        ),
    )


def _squared_error(home_goals: str, away_goals: str) -> str:
    return f"(pow(home_score_full - {home_goals}, 2) + pow(away_score_full - {away_goals}, 2)) / 2"


def _log_loss(probabilities: dict[str, str]) -> str:
    cases = " ".join(
        f"WHEN {condition} THEN {probabilities[outcome]}"
        for outcome, condition in _OUTCOMES.items()
    )
    return f"-ln(CASE {cases} END)"
