"""Surrogate keys and row fingerprints."""

from collections.abc import Iterable

# Placeholder for nulls in surrogate keys. Do not change it: published IDs depend on this value.
NULL_PLACEHOLDER = "_dbt_utils_surrogate_key_null_"


def surrogate_key(*columns: str) -> str:
    """Return the lowercase hex MD5 of the columns, cast to strings and joined with hyphens."""
    string_exprs = ", ".join(
        f"coalesce(CAST({column} AS string), '{NULL_PLACEHOLDER}')"
        for column in columns
    )
    return f"md5(concat_ws('-', {string_exprs}))"


def text_array(values: Iterable[str]) -> str:
    """Build a string array from values of any type, preserving nulls."""
    return f"array({', '.join(f'CAST({value} AS string)' for value in values)})"


def row_hash(values: Iterable[str], salt: int | str = 1) -> str:
    """Compute a 64-bit hash of the values and their null positions."""
    return f"xxhash64({salt}, {', '.join(f'{value} IS NULL, {value}' for value in values)})"


def fingerprint(values: Iterable[str]) -> str:
    """Compute a 128-bit hash of the values and their null positions, to shuffle instead of a wide row."""
    values = list(values)
    return f"struct({row_hash(values, 1)} AS high, {row_hash(values, 2)} AS low)"
