"""Skew-tolerant window functions.

A standard window sorts each group in a single task, which fails when the keys are heavily skewed.
This module sorts rows globally and splits them into equal-sized blocks, so a large group spans many
blocks. Windows are evaluated per block, and only a few rows or partial aggregates cross each boundary.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc

from touchline.functions.literals import literal_list
from touchline.operators.frames import aggregate, derive
from touchline.operators.joins import join_on
from touchline.scratch import checkpoint

# SQL templates that combine the aggregate of preceding blocks with the running aggregate within a block.
_COMBINE_TEMPLATES = {
    "sum": "coalesce({earlier} + {here}, {earlier}, {here})",
    "max": "greatest({earlier}, {here})",
    "min": "least({earlier}, {here})",
}


@dataclass(frozen=True)
class SortedGroups:
    """Rows with a fixed order within each group. Create instances with :func:`sort_groups`."""

    _rows: DataFrame
    _keys: tuple[str, ...]
    _block_size: int
    _blocks: int

    def rows(self) -> DataFrame:
        """Return the DataFrame with all added columns, dropping the internal ones."""
        return self._rows.drop("_index", "_block")

    def nearby(self, reach: int, /, **expressions: str) -> "SortedGroups":
        """Add window expressions that read at most ``reach`` preceding or following rows.

        ``{group}`` is a placeholder for the window spec, as in ``lag(x) OVER ({group})``. Rows near
        a block boundary are temporarily replicated to neighbouring blocks to evaluate the window.
        """
        first_block = f"greatest(_index - {reach}, 0) DIV {self._block_size}"
        last_block = (
            f"least((_index + {reach}) DIV {self._block_size}, {self._blocks - 1})"
        )
        window_spec = self._window("_host")
        df = (
            self._rows.selectExpr(
                "*", f"explode(sequence({first_block}, {last_block})) AS _host"
            )
            .selectExpr(
                "*",
                *(
                    f"{sql.format(group=window_spec)} AS {name}"
                    for name, sql in expressions.items()
                ),
            )
            .where("_host = _block")
            .drop("_host")
        )
        return replace(self, _rows=df)

    def running(self, agg_func: str, /, **expressions: str) -> "SortedGroups":
        """Add the cumulative ``sum``, ``max`` or ``min`` of each expression within its group."""
        window_spec = f"{self._window('_block')} ROWS UNBOUNDED PRECEDING"
        df = self._rows.selectExpr(
            "*",
            *(
                f"{agg_func}({expr}) OVER ({window_spec}) AS {name}"
                for name, expr in expressions.items()
            ),
        )
        if self._blocks > 1:
            prefix_df = broadcast(self._carried(agg_func, expressions))
            combined_exprs = {
                name: _COMBINE_TEMPLATES[agg_func].format(
                    earlier=f"_earlier_{name}", here=name
                )
                for name in expressions
            }
            df = derive(
                join_on(df, prefix_df, [*self._keys, "_block"], "left"),
                **combined_exprs,
            )
            df = df.drop(*(f"_earlier_{name}" for name in expressions))
        return replace(self, _rows=df)

    def _window(self, block_col: str) -> str:
        return f"PARTITION BY {', '.join([*self._keys, block_col])} ORDER BY _index"

    def _carried(self, agg_func: str, expressions: dict[str, str]) -> DataFrame:
        """Aggregate each group's preceding blocks. Returns at most one row per block, as only one group can span a boundary."""
        block_totals_df = aggregate(
            self._rows,
            [*self._keys, "_block"],
            **{name: f"{agg_func}({expr})" for name, expr in expressions.items()},
        )
        window_spec = f"PARTITION BY {', '.join(self._keys) or 'NULL'} ORDER BY _block"
        preceding_window = (
            f"{window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        )
        prefix_df = block_totals_df.selectExpr(
            *self._keys,
            "_block",
            f"row_number() OVER ({window_spec}) > 1 AS continues",
            *(
                f"{agg_func}({name}) OVER ({preceding_window}) AS _earlier_{name}"
                for name in expressions
            ),
        )
        return prefix_df.where("continues").drop("continues")


def sort_groups(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> SortedGroups:
    """Sort rows globally by ``keys`` and then ``order_by``, whose entries may end in `` DESC``.

    Tied rows cannot be split across tasks, so ``order_by`` should be unique within each group.
    The block count is at most the number of shuffle partitions, and only partition statistics are collected.
    """
    sort_cols = [
        desc(term.removesuffix(" DESC")) if term.endswith(" DESC") else term
        for term in [*keys, *order_by]
    ]
    sorted_df = checkpoint(
        df.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .selectExpr(
            "*",
            "spark_partition_id() AS _part",
            "monotonically_increasing_id() AS _serial",
        )
    )
    partition_stats = sorted(
        aggregate(
            sorted_df, ["_part"], size="count(*)", first_serial="min(_serial)"
        ).collect()
    )
    offsets, total_rows, block_size = [0], 0, 1
    for partition_id, size, first_serial in partition_stats:
        offsets += [0] * (partition_id + 1 - len(offsets))
        offsets[partition_id] = total_rows - first_serial
        total_rows = total_rows + size
        block_size = max(block_size, size)
    indexed_df = sorted_df.selectExpr(
        "* EXCEPT (_part, _serial)",
        f"_serial + array({literal_list(offsets)})[_part] AS _index",
    )
    num_blocks = max(math.ceil(total_rows / block_size), 1)
    return SortedGroups(
        derive(indexed_df, _block=f"_index DIV {block_size}"),
        tuple(keys),
        block_size,
        num_blocks,
    )


def number_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a skew-tolerant ``row_number()`` per group, or over the whole table if ``keys`` is empty."""
    return sort_groups(df, keys, order_by).running("sum", **{output_col: "1"}).rows()
