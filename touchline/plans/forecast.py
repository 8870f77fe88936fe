"""Record forecast evaluation metrics."""

from pyspark.sql import DataFrame

from touchline.operators.frames import summary_table
from touchline.plans.run import Run
from touchline.ratings.forecast import GoalModel
from touchline.schemas import FORECAST_SCORES, ddl


def record_scores(run: Run, model: GoalModel, predictions_df: DataFrame) -> None:
    """Append the error and log loss on played fixtures, with their baselines, to ``forecast_scores``."""
    scores = model.evaluate(predictions_df).collect()
    scores_with_cutoff = [(model.cutoff, *score) for score in scores]
    run.journal(
        "forecast_scores",
        summary_table(run.spark, ddl(FORECAST_SCORES), scores_with_cutoff),
    )
    for score in scores:
        run.log("forecast_scored", **score.asDict())
    if not model.converged:
        run.warn("forecast_not_converged")
