"""Weighted source mixing with hierarchical token budgets. Uses only built-in functions."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from touchline.functions.literals import literal
from touchline.llm.expressions import WORD_PATTERN, count_matches
from touchline.llm.frames import salted_join, unwrap_columns, wrap_columns
from touchline.operators.frames import aggregate, derive
from touchline.operators.joins import join_on
from touchline.scratch import Scratch, keep

WORD_COUNT = count_matches("text", WORD_PATTERN)

_MAX_DRAW = 2**62 - 1
_NUM_BUCKETS = 4096


@dataclass(frozen=True)
class MixtureLevel:
    """One level of the mixture tree: a SQL expression assigning documents to nodes, and the node weights.

    Weights are relative among siblings. Unlisted nodes, including null, use the ``default`` weight.
    """

    node: str
    weights: Mapping[str, float] = field(default_factory=dict)
    default: float = 1.0

    def __post_init__(self) -> None:
        if not all(
            0 <= weight < math.inf for weight in (*self.weights.values(), self.default)
        ):
            raise ValueError("Weights must be finite and not negative.")

    def weight(self, column: str) -> str:
        """Build SQL for a node's weight, cast to decimal so that sums are order-independent."""
        decode_args = "".join(
            f", {literal(name)}, {literal(float(weight))}"
            for name, weight in self.weights.items()
        )
        weight_sql = (
            f"decode({column}{decode_args}, {literal(float(self.default))})"
            if decode_args
            else literal(self.default)
        )
        return f"CAST({weight_sql} AS DECIMAL(27, 12))"


def mix_sources(
    docs: DataFrame,
    levels: Sequence[MixtureLevel],
    total_tokens: int | None = None,
    share: float = 1.0,
    max_epochs: int = 1,
    seed: int = 0,
    tokens: str = WORD_COUNT,
    annotate: bool = True,
) -> DataFrame:
    """Sample a mixture of ``total_tokens`` tokens, defaulting to ``share`` times the corpus token count.

    The budget is allocated top-down by weight, with each leaf capped at ``max_epochs`` passes over its
    documents. A node's shortfall is redistributed to its siblings, and to its parent's siblings only once
    those are exhausted. Each leaf concatenates one seeded permutation of its documents per epoch and
    contributes the prefix of whole documents whose token count is closest to its budget.

    Returns one row per sampled occurrence of a document, with its input columns. ``annotate`` adds a
    zero-based ``epoch`` and ``leaf_budget``, replacing existing columns with those names. Null is a valid
    node, and null or negative token counts are treated as 0. Leaves with no tokens or zero weight contribute
    nothing. Rows in a leaf that share a ``doc_id`` all count towards the budget and are sampled together.
    The result is independent of partitioning.
    """
    if not levels or max_epochs < 1 or share < 0 or (total_tokens or 0) < 0:
        raise ValueError(
            "A mixture needs a level, an epoch and a budget that is not negative."
        )
    node_exprs = {
        f"node_{depth}": f"CAST({level.node} AS STRING)"
        for depth, level in enumerate(levels)
    }
    path_cols = list(node_exprs)
    draw_sql = f"shiftrightunsigned(xxhash64({seed}L, full_epochs, id), 2)"
    wrapped = wrap_columns(
        docs, id="doc_id", tokens=f"greatest(CAST({tokens} AS BIGINT), 0)", **node_exprs
    )
    with Scratch(docs.sparkSession) as scratch:
        token_counts = scratch.save(wrapped.drop("given"))
        leaves = scratch.save(
            aggregate(token_counts, path_cols, n_rows="count(*)", supply="sum(tokens)")
        )
        if total_tokens is None:
            total_tokens = round(
                share * (leaves.selectExpr("sum(supply)").first()[0] or 0)
            )
        budgets = join_on(
            leaves,
            allocate_leaf_budgets(leaves, levels, total_tokens, max_epochs, scratch),
            path_cols,
            "left",
        )
        leaf_epochs = derive(
            budgets,
            full_epochs="coalesce(budget DIV nullif(supply, 0), 0)",
            wanted="coalesce(budget % nullif(supply, 0), 0)",
        )
        plan = scratch.save(leaf_epochs)
        plan = keep(
            join_on(
                plan,
                _find_sampling_cutoffs(
                    token_counts, plan, path_cols, draw_sql, scratch
                ),
                path_cols,
                "left",
            )
        )
    repeat_counts = derive(
        salted_join(wrapped, plan, path_cols, "id"),
        uses=f"full_epochs + if({draw_sql} < cutoff, 1, 0)",
    )
    sampled = repeat_counts.where("uses > 0").selectExpr(
        "given", "budget", "explode(sequence(0, uses - 1)) AS epoch"
    )
    return (
        unwrap_columns(sampled, epoch="epoch", leaf_budget="budget")
        if annotate
        else unwrap_columns(sampled)
    )


def allocate_leaf_budgets(
    leaves: DataFrame,
    levels: Sequence[MixtureLevel],
    total_tokens: int,
    max_epochs: int,
    scratch: Scratch,
) -> DataFrame:
    """Allocate an integer token ``budget`` to each eligible leaf ``(node_0, node_1, ..., supply)``.

    Uses weighted water-filling: siblings get the same rate of tokens per unit weight, capped at their
    capacity. Each candidate rate assumes that the first k siblings are saturated and the rest share the
    remainder. No candidate exceeds the true rate and one equals it, so the maximum is used.
    """
    path_cols = [f"node_{depth}" for depth in range(len(levels))]
    eligible = leaves.where(
        " AND ".join(
            [
                "supply > 0",
                *(f"{lv.weight(node)} > 0" for lv, node in zip(levels, path_cols)),
            ]
        )
    )
    eligible, path_cols = derive(eligible, root="true"), ["root", *path_cols]
    parent_budgets = None
    for depth, level in enumerate(levels, 1):
        nodes = aggregate(
            eligible, path_cols[: depth + 1], capacity=f"sum(supply) * {max_epochs}"
        )
        nodes = derive(nodes, weight=level.weight(path_cols[depth]))
        steps = _order_by_saturation(nodes, path_cols[:depth])
        steps = (
            derive(steps, budget=literal(float(total_tokens)))
            if depth == 1
            else join_on(steps, parent_budgets, path_cols[:depth])
        )
        rate_sql = "max((budget - spent) / open_weight)"
        rates = scratch.save(
            aggregate(steps, path_cols[:depth], n_rows="sum(n_rows)", rate=rate_sql)
        )
        node_rates = salted_join(nodes, rates, path_cols[:depth], path_cols[depth])
        parent_budgets = node_rates.selectExpr(
            *path_cols[: depth + 1],
            "least(CAST(capacity AS DOUBLE), rate * weight) AS budget",
        )
    return derive(parent_budgets, budget="floor(round(budget, 3))").drop("root")


def _order_by_saturation(nodes: DataFrame, parent_cols: Sequence[str]) -> DataFrame:
    """Compute running totals over siblings ordered by saturation point (capacity per unit weight).

    ``spent`` is the total capacity of the preceding rows; ``open_weight`` is the total weight of the current
    and following rows. Siblings with the same saturation point are aggregated first, so millions of small
    sources reduce to a few rows.
    """
    saturation_points = derive(nodes, dry_at="capacity / CAST(weight AS DOUBLE)")
    steps = aggregate(
        saturation_points,
        [*parent_cols, "dry_at"],
        n_rows="count(*)",
        capacity="sum(capacity)",
        weight="sum(weight)",
    )
    window_spec = f"PARTITION BY {', '.join(parent_cols)} ORDER BY dry_at"
    return derive(
        steps,
        spent=f"sum(capacity) OVER ({window_spec}) - capacity",
        open_weight=f"CAST(sum(weight) OVER ({window_spec} DESC) AS DOUBLE)",
    )


def _find_sampling_cutoffs(
    token_counts: DataFrame,
    plan: DataFrame,
    path_cols: Sequence[str],
    draw_sql: str,
    scratch: Scratch,
) -> DataFrame:
    """Find the hash cutoff below which documents are sampled in each leaf's final, partial epoch.

    Avoids sorting the documents. Each pass sums tokens into 4,096 hash ranges and narrows the search to
    the range where the budget runs out, until one hash remains. Ten billion documents take about four passes.
    """
    leaf_cols = [*path_cols, "n_rows", "full_epochs", "wanted"]
    search_bounds = plan.where("wanted > 0").selectExpr(
        *leaf_cols, "0L AS low", f"{_MAX_DRAW}L AS high"
    )
    while True:
        hashed = derive(
            salted_join(token_counts, search_bounds.drop("tokens"), path_cols, "id"),
            draw=draw_sql,
        )
        candidates = hashed.where("draw BETWEEN low AND high")
        buckets = aggregate(
            derive(
                candidates,
                part=f"(draw - low) DIV ((high - low) DIV {_NUM_BUCKETS} + 1)",
            ),
            [*leaf_cols, "part"],
            tokens="sum(tokens)",
            low="min(draw)",
            high="max(draw)",
        )
        preceding_tokens_sql = f"sum(tokens) OVER (PARTITION BY {', '.join(path_cols)} ORDER BY part) - tokens"
        buckets = derive(buckets, wanted=f"wanted - ({preceding_tokens_sql})")
        search_bounds = scratch.save(
            buckets.where("wanted >= 0 AND wanted < tokens").drop("part")
        )
        if search_bounds.where("low < high").isEmpty():
            return search_bounds.selectExpr(
                *path_cols, "low + if(2 * wanted >= tokens, 1, 0) AS cutoff"
            )
