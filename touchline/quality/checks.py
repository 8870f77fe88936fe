"""Run data quality checks with one scan per model, regardless of the number of checks."""

from collections.abc import Sequence
from typing import Protocol

from pyspark.sql import DataFrame

from touchline.functions.keys import row_hash, text_array
from touchline.functions.literals import literal, literal_list
from touchline.operators.frames import aggregate, derive, union_all
from touchline.operators.joins import join_on, semi_join
from touchline.quality.rules import (
    CHECKS,
    UNIQUENESS_CHECK_NAMES,
    Check,
    get_checks_by_name,
)


class ModelLookup(Protocol):
    """A lookup from model name to DataFrame, such as ``Models`` or a dict."""

    def __getitem__(self, name: str, /) -> DataFrame: ...


def check_results(models: ModelLookup, checks: Sequence[Check] = CHECKS) -> DataFrame:
    """Return one row per check, where ``failures`` counts duplicate keys, null rows or distinct invalid values.

    Uniqueness checks count every row, so they also report the model's ``row_count``.
    """
    value_counts_df = _count_check_values(models, checks)
    zero_counts_df = value_counts_df.sparkSession.range(
        len(checks), numPartitions=1
    ).selectExpr(
        "CAST(id AS int) AS check_no",
        "CAST(NULL AS array<string>) AS value",
        "0L AS row_count",
    )
    totals_df = aggregate(
        value_counts_df.unionByName(zero_counts_df),
        ["check_no"],
        row_count="sum(row_count)",
        bad_values="count(value)",
        repeated="count_if(row_count > 1)",
        repeated_filled="count_if(row_count > 1 AND get(value, 0) IS NOT NULL)",
    )
    failures_expr = """CASE check_name WHEN 'unique' THEN repeated_filled WHEN 'unique_combination' THEN repeated
        WHEN 'not_null' THEN row_count ELSE bad_values END"""
    return _with_check_metadata(totals_df, checks).selectExpr(
        "model",
        "check_name",
        "column_name",
        f"{failures_expr} AS failures",
        f"{failures_expr} = 0 AS passed",
        f"if(check_name IN ({literal_list(UNIQUENESS_CHECK_NAMES)}), row_count, NULL) AS row_count",
    )


def repeated_keys(models: ModelLookup) -> DataFrame:
    """Return the duplicate key values in each model, as strings."""
    checks = get_checks_by_name(*UNIQUENESS_CHECK_NAMES)
    duplicates_df = _with_check_metadata(
        _count_check_values(models, checks).where("row_count > 1"), checks
    )
    return duplicates_df.where(
        "check_name = 'unique_combination' OR value[0] IS NOT NULL"
    ).selectExpr(
        "model",
        "column_name",
        "array_join(value, ',', 'null') AS key_value",
        "row_count",
    )


def unexpected_values(models: ModelLookup) -> DataFrame:
    """Return each value that fails an ``accepted_values`` check, with its row count."""
    checks = get_checks_by_name("accepted_values")
    invalid_df = _with_check_metadata(_count_check_values(models, checks), checks)
    return invalid_df.selectExpr(
        "model", "column_name", "value[0] AS bad_value", "row_count"
    )


def null_counts(models: ModelLookup) -> DataFrame:
    """Return the row count and null count of each column with a ``not_null`` check."""
    count_dfs = []
    for model, model_checks in _group_by_model(get_checks_by_name("not_null")).items():
        entries = (
            f"{literal(check.column_name)}, count(*), count_if({check.suspects})"
            for check in model_checks.values()
        )
        stack_expr = f"stack({len(model_checks)}, {', '.join(entries)}) AS (column_name, row_count, null_rows)"
        count_dfs.append(
            models[model].selectExpr(f"{literal(model)} AS model", stack_expr)
        )
    return union_all(count_dfs)


def find_failing_rows(df: DataFrame, check: Check) -> DataFrame:
    """Return the rows that fail the given check."""
    return (
        semi_join(df, find_duplicate_keys(df, check))
        if check.is_uniqueness
        else df.where(check.suspects)
    )


def find_duplicate_keys(df: DataFrame, check: Check) -> DataFrame:
    """Return the key values that fail a uniqueness check."""
    return (
        aggregate(df.where(check.suspects), check.columns, copies="count(*)")
        .where("copies > 1")
        .drop("copies")
    )


def may_have_duplicates(df: DataFrame, check: Check) -> bool:
    """Return False only if :func:`find_duplicate_keys` would find none. Shuffles an 8-byte hash, not the full key."""
    hashes_df = df.where(check.suspects).selectExpr(f"{row_hash(check.columns)} AS key")
    return (
        not aggregate(hashes_df, ["key"], copies="count(*)")
        .where("copies > 1")
        .isEmpty()
    )


def with_failed_checks(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Add ``failed_checks``, the labels of the checks that each row fails; empty if none."""
    columns = df.columns
    label_exprs = []
    flagged_df = df
    for index, check in enumerate(checks):
        condition = check.suspects
        if check.is_uniqueness:
            condition = f"_repeated_{index}"
            flagged_df = join_on(
                flagged_df,
                derive(find_duplicate_keys(df, check), **{condition: "true"}),
                check.columns,
                "left",
            )
        label_exprs.append(f"if({condition}, array({literal(check.label)}), array())")
    failed_checks_expr = (
        f"concat({', '.join(['CAST(array() AS array<string>)', *label_exprs])})"
    )
    return flagged_df.selectExpr(*columns, f"{failed_checks_expr} AS failed_checks")


def _group_by_model(checks: Sequence[Check]) -> dict[str, dict[int, Check]]:
    checks_by_model: dict[str, dict[int, Check]] = {}
    for index, check in enumerate(checks):
        checks_by_model.setdefault(check.model, {})[index] = check
    return checks_by_model


def _count_check_values(models: ModelLookup, checks: Sequence[Check]) -> DataFrame:
    """Count rows by ``check_no`` and ``value``: all rows for uniqueness checks, only failing rows otherwise."""
    value_dfs = []
    for model, model_checks in _group_by_model(checks).items():
        entries = ", ".join(
            f"struct({index} AS check_no, if({'true' if check.is_uniqueness else check.suspects}, "
            f"{text_array(check.columns)}, NULL) AS value)"
            for index, check in model_checks.items()
        )
        value_dfs.append(models[model].selectExpr(f"inline(array({entries}))"))
    return aggregate(
        union_all(value_dfs).where("value IS NOT NULL"),
        ["check_no", "value"],
        row_count="count(*)",
    )


def _with_check_metadata(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    return derive(
        df,
        model=f"array({literal_list(check.model for check in checks)})[check_no]",
        check_name=f"array({literal_list(check.name for check in checks)})[check_no]",
        column_name=f"array({literal_list(check.column_name for check in checks)})[check_no]",
    )
