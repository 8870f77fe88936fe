"""DataFrame transformations shared by the corpus operators."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr

from touchline.operators.joins import join_on

_MAX_SALTED_KEYS = 1024
_MIN_ROWS_PER_SALT = 100


def wrap_columns(
    rows: DataFrame, carry: Sequence[str] = ("*",), /, **inputs: str
) -> DataFrame:
    """Nest the caller's columns in the ``given`` struct to avoid name collisions with intermediate columns."""
    input_exprs = (f"{sql} AS {name}" for name, sql in inputs.items())
    return rows.selectExpr(f"struct({', '.join(carry)}) AS given", *input_exprs)


def unwrap_columns(rows: DataFrame, /, **outputs: str) -> DataFrame:
    """Flatten the ``given`` struct and append ``outputs``. An output replaces a column of the same name in place."""
    output_cols = {name: expr(sql).alias(name) for name, sql in outputs.items()}
    names = rows.schema["given"].dataType.names
    base_cols = [
        (
            output_cols.pop(name.lower())
            if name.lower() in output_cols
            else col("given")[name].alias(name)
        )
        for name in names
    ]
    return rows.select(*base_cols, *output_cols.values())


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``rows`` to a materialized lookup table with one row per join key and that key's row count in ``n_rows``.

    To mitigate skew, hot keys are salted by the hash of ``spread_by``, with a salt count proportional to their
    row count, and the lookup row is replicated for each salt. No salt bucket exceeds 0.1% of a large input.
    Only the counts of the 1,024 most frequent keys are collected to the driver. The join is null-safe.
    """
    key_hash = f"xxhash64({', '.join(keys)})"
    top_keys = (
        lookup.selectExpr(key_hash, "n_rows")
        .orderBy(desc("n_rows"))
        .take(_MAX_SALTED_KEYS)
    )
    rows_per_salt = max(
        sum(size for _, size in top_keys) / _MAX_SALTED_KEYS, _MIN_ROWS_PER_SALT
    )
    hot_key_salts = {
        hash_value: math.ceil(size / rows_per_salt)
        for hash_value, size in reversed(top_keys)
        if size > rows_per_salt
    }
    map_entries = ", ".join(
        f"{hash_value}L, {n_salts}" for hash_value, n_salts in hot_key_salts.items()
    )
    n_salts = f"coalesce(try_element_at(CAST(map({map_entries}) AS MAP<BIGINT, INT>), {key_hash}), 1)"
    salted_rows = rows.selectExpr(
        "*", f"CAST(pmod(xxhash64({spread_by}), {n_salts}) AS INT) AS _salt"
    )
    replicated_lookup = lookup.selectExpr(
        "*", f"explode(sequence(0, {n_salts} - 1)) AS _salt"
    )
    return join_on(salted_rows, replicated_lookup, [*keys, "_salt"], how).drop("_salt")
