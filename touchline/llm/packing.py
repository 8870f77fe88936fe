"""Packing of document pieces into training sequences using cutting-stock patterns."""

from collections import Counter
from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from touchline.llm.cutting_stock import Pattern, plan_patterns
from touchline.llm.frames import unwrap_columns, wrap_columns
from touchline.llm.tokens import ID_BYTES
from touchline.operators.frames import aggregate, derive, summary_table
from touchline.operators.sorted_groups import number_rows
from touchline.scratch import keep

_SLOT_RANGES_SCHEMA = (
    "size long, first_rank long, end_rank long, per_sequence long, first_sequence long"
)


def pack_pieces(
    pieces: DataFrame, max_length: int = 4096, class_width: int = 8
) -> DataFrame:
    """Assign each piece ``(doc_id, start, length)`` a ``sequence_id`` and an ``offset`` within that sequence.

    Lengths are rounded up to size classes of ``class_width`` tokens, and only their histogram is collected.
    A linear program chooses how many sequences use each pattern of classes. Pieces are ranked within their
    class across the cluster, and the rank determines the slot. Sequence IDs are consecutive from 0.

    Returns the input rows with both columns added, replacing existing columns with those names. Duplicate
    rows each get a slot, ties are broken by a hash of ``doc_id`` and ``start``, and empty input returns no
    rows. Raises an error if a length is null or not between 1 and ``max_length``.
    """
    if class_width < 1 or max_length % class_width:
        raise ValueError("class_width must divide max_length.")
    materialized = keep(
        wrap_columns(
            pieces,
            length="length",
            size=f"(length + {class_width - 1}) DIV {class_width}",
            draw="xxhash64(doc_id, start)",
            serial="monotonically_increasing_id()",
        )
    )
    capacity = max_length // class_width
    demand = dict(aggregate(materialized, ["size"], pieces="count(*)").collect())
    if not all(size in range(1, capacity + 1) for size in demand):
        raise ValueError(f"Every piece must have 1 to {max_length} tokens.")
    # An LP basis has one pattern per size class, so this table is bounded by the class count, not the corpus size.
    slot_ranges = summary_table(
        pieces.sparkSession,
        _SLOT_RANGES_SCHEMA,
        list(_iter_slot_ranges(plan_patterns(demand, capacity))) or [(0,) * 5],
    )
    ranked = number_rows(
        materialized.drop("given"), ["size"], ["draw", "length", "serial"], "rank"
    )
    assigned = derive(
        ranked.join(broadcast(slot_ranges), "size").where(
            "rank >= first_rank AND rank < end_rank"
        ),
        sequence_id="first_sequence + (rank - first_rank) DIV per_sequence",
    )
    cumulative_length_sql = (
        "sum(length) OVER (PARTITION BY sequence_id ORDER BY size DESC, rank)"
    )
    offsets = assigned.selectExpr(
        "serial", "sequence_id", f"{cumulative_length_sql} - length AS offset"
    )
    return unwrap_columns(
        materialized.join(offsets, "serial"), sequence_id="sequence_id", offset="offset"
    )


def assemble_sequences(
    packed: DataFrame, max_length: int = 4096, pad_id: int = 0
) -> DataFrame:
    """Concatenate packed ``ids`` into one row per sequence, with ``n_tokens`` and piece boundaries in ``pieces``.

    A sequence is padded to ``max_length``, unless its length is a power of two.
    """
    parts_sql = "sort_array(collect_list(struct(offset, length, doc_id, start, ids)))"
    concat_ids_sql = "aggregate(parts.ids, X'', (done, ids) -> concat(done, ids))"
    padded_size_sql = (
        f"if(bit_count(n_tokens) = 1, n_tokens, {max_length}) * {ID_BYTES}"
    )
    return aggregate(
        packed, ["sequence_id"], n_tokens="sum(length)", parts=parts_sql
    ).selectExpr(
        "sequence_id",
        "n_tokens",
        f"rpad({concat_ids_sql}, {padded_size_sql}, X'{pad_id.to_bytes(ID_BYTES, 'little').hex()}') AS ids",
        "transform(parts, part -> struct(part.offset, part.length, part.doc_id, part.start)) AS pieces",
    )


def _iter_slot_ranges(
    pattern_counts: Mapping[Pattern, int],
) -> Iterator[tuple[int, ...]]:
    """Yield the range of piece ranks assigned to each size class of each pattern."""
    assigned_counts: Counter[int] = Counter()
    first_sequence = 0
    for pattern, num_sequences in sorted(pattern_counts.items(), reverse=True):
        for size, per_sequence in Counter(pattern).items():
            first_rank = assigned_counts[size] + 1
            assigned_counts[size] += per_sequence * num_sequences
            yield size, first_rank, assigned_counts[
                size
            ] + 1, per_sequence, first_sequence
        first_sequence += num_sequences
