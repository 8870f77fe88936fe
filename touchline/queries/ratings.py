"""Team ratings, playing styles and forecasts computed from the exported raw matches."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from touchline.plans.forecast import record_scores
from touchline.plans.run import start_run
from touchline.queries.trial import load_models, create_scratch_warehouse
from touchline.ratings import elo, links, strength, styles
from touchline.ratings.forecast import GoalModel, fit_goal_model
from touchline.scratch import checkpoint
from touchline.sources.dataset import Dataset

# Train/test cutoff: models train on matches before this time and predict those at or after it.
FORECAST_FROM = datetime(2025, 7, 1)

_FIXTURE_COLUMNS = ("match_id", "home_team_id", "away_team_id")


def team_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected components of teams linked by played matches."""
    return links.team_components(load_models(spark, data_dir).fct_matches)


def team_elo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Elo ratings per competition, updated match by match across seasons."""
    return elo.team_elo(load_models(spark, data_dir).fct_matches)


def team_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's points per match, adjusted for opponent strength."""
    return strength.team_strength(load_models(spark, data_dir).fct_matches)


def cluster_team_styles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster teams into four playing styles by goals scored, goals conceded and bookings."""
    return styles.team_styles(load_models(spark, data_dir).current_matches)


def predict_match_goals(
    spark: SparkSession, data_dir: str, cutoff: datetime = FORECAST_FROM
) -> DataFrame:
    """Predict home and away goals for fixtures from ``cutoff`` onwards, and record the error on played matches."""
    return _scored_forecast(spark, data_dir, cutoff).selectExpr(
        *_FIXTURE_COLUMNS, "expected_home_goals", "expected_away_goals"
    )


def predict_match_outcome(
    spark: SparkSession, data_dir: str, cutoff: datetime = FORECAST_FROM
) -> DataFrame:
    """Predict home/draw/away probabilities from ``cutoff`` onwards, and record the loss on played matches."""
    return _scored_forecast(spark, data_dir, cutoff).selectExpr(
        *_FIXTURE_COLUMNS, "p_home", "p_draw", "p_away"
    )


def forecast_accuracy(
    spark: SparkSession, data_dir: str, cutoff: datetime = FORECAST_FROM
) -> DataFrame:
    """Evaluate the goal and outcome forecasts on held-out matches against a baseline of simple averages."""
    model, predictions = _forecast(spark, data_dir, cutoff)
    return model.evaluate(predictions)


def _forecast(
    spark: SparkSession, data_dir: str, cutoff: datetime
) -> tuple[GoalModel, DataFrame]:
    required_columns = (
        *_FIXTURE_COLUMNS,
        "utc_date",
        "status",
        "home_score_full",
        "away_score_full",
    )
    matches = checkpoint(
        load_models(spark, data_dir).fct_matches.selectExpr(*required_columns)
    )
    model = fit_goal_model(matches, cutoff)
    return model, model.predict(matches)


def _scored_forecast(spark: SparkSession, data_dir: str, cutoff: datetime) -> DataFrame:
    model, predictions = _forecast(spark, data_dir, cutoff)
    predictions = checkpoint(predictions)
    with start_run(
        create_scratch_warehouse(Dataset(spark, data_dir)), "forecast"
    ) as run:
        record_scores(run, model, predictions)
    return predictions
