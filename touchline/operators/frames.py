"""Helpers for writing DataFrame transforms with SQL expressions."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from touchline.functions.literals import LiteralValue, literal_list
from touchline.schemas import columns


def derive(rows: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace columns."""
    return rows.withColumns(
        {name: expr(expression) for name, expression in expressions.items()}
    )


def aggregate(rows: DataFrame, keys: Sequence[str], /, **measures: str) -> DataFrame:
    """Group by ``keys`` and compute the named aggregate expressions."""
    return rows.groupBy(*keys).agg(
        *(expr(f"{sql} AS {name}") for name, sql in measures.items())
    )


def roll_up(rows: DataFrame, levels: dict[str, str], /, **measures: str) -> DataFrame:
    """Aggregate at every level of a hierarchy. ``levels`` maps level names to columns, outermost first.

    ``total_level`` holds each row's level name, or ``all`` for the grand total, which distinguishes a
    subtotal from a group with a null key.
    """
    level_names = [*reversed(levels), "all"]
    when_clauses = " ".join(
        f"WHEN {2**depth - 1} THEN '{name}'" for depth, name in enumerate(level_names)
    )
    totals = rows.rollup(*levels.values()).agg(
        expr(f"CASE grouping_id() {when_clauses} END AS total_level"),
        *(expr(f"{sql} AS {name}") for name, sql in measures.items()),
    )
    return totals.selectExpr("total_level", *levels.values(), *measures)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def summary_table(
    spark: SparkSession, schema: str, rows: Iterable[Sequence[LiteralValue]]
) -> DataFrame:
    """Create a DataFrame from one or more rows of Python values, such as a job's per-table counts."""
    casts = (
        f"CAST(col{n} AS {dtype}) AS {name}"
        for n, (name, dtype) in enumerate(columns(schema).items(), 1)
    )
    return spark.sql(
        f"VALUES {', '.join(f'({literal_list(row)})' for row in rows)}"
    ).selectExpr(*casts)
