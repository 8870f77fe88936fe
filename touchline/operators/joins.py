"""Null-safe equi-joins.

Null-safe equality also preserves skew join optimisation. Adaptive query execution splits a skewed join only
if both sides come directly from a shuffle. With plain equality, a side that was just grouped or deduplicated
on the join key would skip its shuffle, and the other side's hot key would stay in one task.

Spark decides when to broadcast from measured sizes. The only broadcast hint is on the Bloom
filter in :func:`split_by_bloom_filter`, which has a fixed maximum size.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from touchline.operators.frames import aggregate

# Maximum Bloom filter size in 64-bit words. The false positive rate is about 1 in 70 with three million keys.
_FILTER_WORDS = 2**19


def join_on(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on shared key columns with null-safe equality, keeping the left side's key columns."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = " AND ".join(
        f"{key} <=> {alias}" for key, alias in right_aliases.items()
    )
    joined = left.join(right.withColumnsRenamed(right_aliases), expr(condition), how)
    return joined if how in ("semi", "anti") else joined.drop(*right_aliases.values())


def semi_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows with a match in ``keys``, using a semi join on all columns of ``keys``."""
    return join_on(rows, keys, keys.columns, "semi")


def excluding(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows with no match in ``keys``, using an anti join on all columns of ``keys``."""
    return join_on(rows, keys, keys.columns, "anti")


def split_by_bloom_filter(
    rows: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into candidate matches for ``keys`` and definite non-matches, without shuffling ``rows``.

    The split uses a Bloom filter, so the candidates still need an exact join. The false positive rate
    grows with the number of keys, but there are no false negatives.
    """
    dtypes = dict(rows.dtypes)
    hash_sql = f"xxhash64({', '.join(f'try_cast({key} AS {dtypes[key]})' for key in keys.columns)})"
    word_index = f"pmod({hash_sql}, {_FILTER_WORDS})"
    bitmask = " | ".join(
        f"shiftleft(1L, CAST(shiftright({hash_sql}, {shift}) & 63 AS int))"
        for shift in (32, 40, 48, 56)
    )
    bloom_filter = aggregate(
        keys.selectExpr(f"{word_index} AS _word", f"{bitmask} AS _bits"),
        ["_word"],
        _bits="bit_or(_bits)",
    )
    joined = rows.join(broadcast(bloom_filter), expr(f"{word_index} = _word"), "left")
    may_match = f"(({bitmask}) & ~coalesce(_bits, 0)) = 0"
    # Make a join key depend on the Bloom filter so that Spark cannot push the exact join below it.
    guarded_exprs = (
        f"if({may_match}, {name}, NULL) AS {name}" if name == keys.columns[0] else name
        for name in dtypes
    )
    return joined.where(may_match).selectExpr(*guarded_exprs), joined.where(
        f"NOT {may_match}"
    ).selectExpr(*dtypes)


def bloom_prefilter(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the :func:`semi_join` rows plus some false positives, to reduce the shuffle in a later join."""
    return split_by_bloom_filter(rows, keys)[0]


def semi_join_wide(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi join wide rows that cost more to shuffle than to rescan. Only possible non-matches are shuffled in full."""
    maybe_unmatched, matched = split_by_bloom_filter(
        rows, excluding(rows.selectExpr(*keys.columns), keys)
    )
    return matched.unionByName(semi_join(bloom_prefilter(maybe_unmatched, keys), keys))


def anti_join_wide(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Anti join wide rows that cost more to shuffle than to rescan. Use when few rows match."""
    candidates, unmatched = split_by_bloom_filter(rows, keys)
    return unmatched.unionByName(excluding(candidates, keys))


def join_dimension(
    rows: DataFrame,
    foreign_key: str,
    dimension: DataFrame,
    key: str,
    /,
    how: str = "left",
    spread_by: str | None = None,
    **attributes: str,
) -> DataFrame:
    """Add attributes from the dimension row whose ``key`` equals ``foreign_key``. Null keys never match.

    If null keys are common, pass a ``spread_by`` column to salt them with, which avoids a skewed partition.
    """
    lookup = dimension.where(f"{key} IS NOT NULL").selectExpr(
        f"{key} AS {foreign_key}",
        *(f"{source} AS {name}" for name, source in attributes.items()),
    )
    if spread_by is None:
        return join_on(rows, lookup, [foreign_key], how)
    salted = rows.selectExpr(
        "*",
        f"nvl2({foreign_key}, xxhash64({foreign_key}), xxhash64({spread_by})) AS _lane",
    )
    return join_on(
        salted,
        lookup.selectExpr("*", f"xxhash64({foreign_key}) AS _lane"),
        [foreign_key, "_lane"],
        how,
    ).drop("_lane")
