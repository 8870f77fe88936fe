"""Split a stored table into batches for replay through a streaming job."""

from itertools import pairwise

from pyspark.sql import DataFrame

from touchline.functions.literals import literal, literal_list


def split_by_time(df: DataFrame, time_column: str, max_batches: int) -> list[DataFrame]:
    """Split all rows into at most ``max_batches`` chronological batches of similar size.

    Rows with equal timestamps stay in the same batch.
    """
    probabilities = literal_list(i / max_batches for i in range(1, max_batches + 1))
    quantiles = (
        df.selectExpr(
            f"percentile_approx({time_column}, array({probabilities}))"
        ).first()[0]
        or []
    )
    batches = []
    for lower_bound, upper_bound in pairwise(
        [None, *sorted(set(quantiles))[:-1], None]
    ):
        lower_predicate = (
            "true" if lower_bound is None else f"{time_column} > {literal(lower_bound)}"
        )
        upper_predicate = (
            "true"
            if upper_bound is None
            else f"({time_column} IS NULL OR {time_column} <= {literal(upper_bound)})"
        )
        batches.append(df.where(f"{lower_predicate} AND {upper_predicate}"))
    return batches
