"""Deduplication by key and change detection between DataFrames."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from touchline.operators.frames import aggregate
from touchline.operators.joins import excluding, join_on


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row for each key, ordered by ``order_by``.

    Spark plans this pattern with a window group limit on both sides of the shuffle. Each task emits
    one row per key, so the duplicates or versions of a skewed key never all reach a single task.
    """
    window_spec = f"PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order_by)}"
    return (
        df.selectExpr("*", f"row_number() OVER ({window_spec}) AS _rank")
        .where("_rank = 1")
        .drop("_rank")
    )


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the highest ``order_by`` values for each key. Nulls rank lowest."""
    return first_per_key(df, keys, [f"{column} DESC" for column in order_by])


def newest(df: DataFrame, *keys: str, ties: Sequence[str] = ()) -> DataFrame:
    """Return the most recently ingested row for each key, breaking ties by the highest ``ties`` values."""
    return last_per_key(df, keys, ["_ingested_at", *ties])


def filter_new_or_changed(
    incoming_df: DataFrame, stored_df: DataFrame, keys: Sequence[str], is_same: str
) -> DataFrame:
    """Filter the incoming rows, one per key, to those that are new or changed.

    A row qualifies if its key is not stored, or if it is strictly newer than the key's latest stored
    rows and differs from all of them. ``is_same`` is a SQL predicate comparing its columns with the
    ``stored`` struct. ``incoming_df`` is read twice, so it should be materialized.
    """
    comparison_df = aggregate(
        join_on(stored_df.selectExpr(*keys, "struct(*) AS stored"), incoming_df, keys),
        keys,
        stored_at="max(stored._ingested_at)",
        covered_at=f"max(if(stored._ingested_at >= _ingested_at OR {is_same}, stored._ingested_at, NULL))",
    )
    return excluding(
        incoming_df, comparison_df.where("covered_at = stored_at").selectExpr(*keys)
    )


def classify_merge_actions(
    before_df: DataFrame, after_df: DataFrame, key: str
) -> DataFrame:
    """Compare table snapshots from before and after a merge, and label each row with its ``merge_action``.

    The action is ``inserted``, ``deleted``, ``updated`` (by a later load) or ``kept``. Deleted rows
    have their old values; all other rows have their new values.
    """
    old_df = before_df.selectExpr(key, f"struct({', '.join(after_df.columns)}) AS old")
    new_df = after_df.selectExpr(key, "struct(*) AS new")
    classified_df = old_df.join(new_df, key, "full").selectExpr(
        "coalesce(new, old) AS shown",
        """CASE WHEN old IS NULL THEN 'inserted' WHEN new IS NULL THEN 'deleted'
           WHEN new._ingested_at > old._ingested_at THEN 'updated' ELSE 'kept' END AS merge_action""",
    )
    return classified_df.selectExpr("shown.*", "merge_action")
