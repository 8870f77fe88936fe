"""Near-duplicate detection using SimHash and the pigeonring filter of Qin and Xiao (VLDB 2018)."""

from dataclasses import dataclass
from itertools import batched, combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, expr

from touchline.llm.frames import salted_join, unwrap_columns, wrap_columns
from touchline.operators.frames import aggregate
from touchline.operators.graphs import connected_components
from touchline.operators.joins import join_on
from touchline.operators.versions import first_per_key
from touchline.scratch import Scratch, keep

_BITS = 64
_SEED = 42
_SHINGLE_BATCH_SIZE = 2**16

# Distinguishes rows with a null or duplicate id. Rows with the same id and text get the same hash.
_DOC_HASH_SQL = "unhex(md5(concat_ws(' ', doc_id, xxhash64(text))))"


@dataclass(frozen=True)
class SegmentChain:
    """Bit masks for a chain of consecutive ring segments from one starting position."""

    key: int
    prefixes: tuple[int, ...]


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    bucket_limit: int = 1024,
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance ``max_distance``.

    Returns one row per input row: ``doc_id``, ``fingerprint`` (signed), ``component_id`` (the group's minimum
    id), ``component_size``, ``kept`` and ``identity``, a hash of id and text. Other columns are ignored.
    Null and empty texts have fingerprint zero and are linked like any other. In each group, the row with
    the minimum id (nulls last) is kept, along with its exact duplicates. Fingerprints are deduplicated
    before the search. ``bucket_limit`` affects only the search strategy, not the result.
    """
    hashed = keep(
        docs.select(
            "doc_id",
            expr(f"{_DOC_HASH_SQL} AS identity"),
            fingerprint("text", shingle_words),
        )
    )
    min_doc_sql = "min(named_struct('unnamed', doc_id IS NULL, 'doc_id', doc_id, 'identity', identity))"
    with Scratch(docs.sparkSession) as scratch:
        fingerprints = scratch.save(
            aggregate(hashed, ["fingerprint"], n_rows="count(*)", least=min_doc_sql)
        )
        edges = find_near_duplicate_edges(
            fingerprints.select("fingerprint"), max_distance, bucket_limit, scratch
        )
        components = connected_components(edges).withColumnRenamed(
            "node", "fingerprint"
        )
        with_components = fingerprints.join(components, "fingerprint")
        groups = aggregate(
            with_components,
            ["component"],
            n_rows="count(*)",
            size="sum(n_rows)",
            head="min(least)",
        )
        members = salted_join(
            components, scratch.save(groups), ["component"], "fingerprint"
        )
        with_groups = join_on(
            fingerprints, members.drop("n_rows"), ["fingerprint"], "left"
        )
        duplicates = keep(
            with_groups.where("n_rows > 1 OR head IS NOT NULL").selectExpr(
                "fingerprint",
                "n_rows",
                "coalesce(size, n_rows) AS size",
                "coalesce(head, least) AS head",
            )
        )
    return salted_join(
        hashed, duplicates, ["fingerprint"], "identity", "left"
    ).selectExpr(
        "doc_id",
        "fingerprint",
        "coalesce(head.doc_id, doc_id) AS component_id",
        "coalesce(size, 1) AS component_size",
        "head IS NULL OR head.identity = identity AS kept",
        "identity",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return exactly one row, with all its columns, per group from :func:`near_duplicate_groups`."""
    kept_hashes = (
        near_duplicate_groups(docs, shingle_words, max_distance)
        .where("kept")
        .select("identity")
    )
    deduped = first_per_key(
        wrap_columns(docs, identity=_DOC_HASH_SQL),
        ["identity"],
        ["xxhash64(CAST(given AS STRING))"],
    )
    return unwrap_columns(deduped.join(kept_hashes.distinct(), "identity", "semi"))


def fingerprint(text_col: str, shingle_words: int) -> Column:
    """Compute the SimHash of a text column as the bitwise majority of the XXH64 hashes of its word shingles.

    Only A-Z are lowercased. A text with fewer than ``shingle_words`` words is treated as a single shingle.
    """

    @arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            (_simhash(value.as_py() or b"", shingle_words) for value in texts),
            pa.int64(),
        )

    return simhash(col(text_col).cast("binary")).alias("fingerprint")


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    bit_votes = np.zeros(_BITS, np.int64)
    for digests in batched(
        map(xxhash.xxh64_digest, shingles, repeat(_SEED)), _SHINGLE_BATCH_SIZE
    ):
        bits = np.unpackbits(np.frombuffer(b"".join(digests), np.uint8)).reshape(
            -1, _BITS
        )
        bit_votes += 2 * bits.sum(axis=0, dtype=np.int32) - len(digests)
    return int.from_bytes(np.packbits(bit_votes > 0).tobytes(), signed=True)


def build_segment_chains(max_distance: int) -> list[SegmentChain]:
    """Build the pigeonring chains for a ring of ``2 * (max_distance + 1)`` segments.

    For any two fingerprints within ``max_distance``, there is a starting position from which the first ``n``
    segments differ in fewer than ``n / 2`` bits, for every ``n``. The first two segments must therefore match,
    as must one of the next two. Each starting position yields a chain per case, keyed by the matching segments.
    """
    n_segments = 2 * (max_distance + 1)
    boundaries = [_BITS * n // n_segments for n in range(n_segments + 1)]
    segments = [
        (1 << end) - (1 << start) for start, end in zip(boundaries, boundaries[1:])
    ]
    chains = []
    for start in range(n_segments):
        ring = segments[start:] + segments[:start]
        prefixes = tuple(sum(ring[:length]) for length in range(1, n_segments))
        chains += [
            SegmentChain(ring[0] + ring[1] + third_segment, prefixes)
            for third_segment in ring[2:4] or [0]
        ]
    return chains


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, bucket_limit: int, scratch: Scratch
) -> DataFrame:
    """Return edges ``(a, b)`` connecting exactly the distinct fingerprints reachable in hops of up to ``max_distance`` bits.

    Fingerprints are bucketed by their chain keys. Those in buckets larger than ``bucket_limit`` are linked
    without pairwise comparison, so the cost stays linear no matter how many fingerprints are similar.
    """
    if not 0 <= max_distance < _BITS // 2:
        raise ValueError(f"max_distance must be between 0 and {_BITS // 2 - 1}.")
    chains = build_segment_chains(max_distance)
    bucket_keys = ", ".join(
        f"fingerprint & {_to_long_literal(chain.key)}" for chain in chains
    )
    entries = fingerprints.selectExpr(
        "fingerprint", f"posexplode(array({bucket_keys})) AS (chain, key)"
    )
    buckets = scratch.save(
        aggregate(entries, ["chain", "key"], n_rows="count(*)").where("n_rows > 1")
    )
    members = scratch.save(
        salted_join(entries, buckets, ["chain", "key"], "fingerprint")
    )
    edges = _find_chain_edges(
        members.where(f"n_rows <= {bucket_limit}"), chains, max_distance
    )
    oversized = members.where(f"n_rows > {bucket_limit}").select("fingerprint")
    return (
        edges
        if oversized.isEmpty()
        else edges.unionByName(_find_midpoint_edges(oversized.distinct(), max_distance))
    )


def _find_chain_edges(
    members: DataFrame, chains: list[SegmentChain], max_distance: int
) -> DataFrame:
    """Self-join each bucket, pruning pairs by the chain's prefix thresholds before the full Hamming distance check."""
    prefix_filters = [
        f"bit_count((a ^ b) & array({', '.join(map(_to_long_literal, masks))})[chain]) <= {(length - 1) // 2}"
        for length, masks in enumerate(zip(*(chain.prefixes for chain in chains)), 1)
        if length > 2
    ]
    left, right = (
        members.selectExpr("chain", "key", f"fingerprint AS {side}") for side in "ab"
    )
    condition = " AND ".join(
        ["a < b", *prefix_filters, f"bit_count(a ^ b) <= {max_distance}"]
    )
    return left.join(right, ["chain", "key"]).where(condition).select("a", "b")


def _find_midpoint_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Link fingerprints that share a midpoint in Hamming space. At distance 2, at most 65 share any midpoint."""
    flip_counts = range((max_distance + 1) // 2 + 1)
    masks = (
        sum(1 << bit for bit in bits)
        for count in flip_counts
        for bits in combinations(range(_BITS), count)
    )
    exploded = fingerprints.selectExpr(
        "fingerprint",
        f"explode(array({', '.join(map(_to_long_literal, masks))})) AS flip",
    )
    anchor_candidate = f"if(bit_count(flip) <= {max_distance // 2}, fingerprint, NULL)"
    anchor = f"min({anchor_candidate}) OVER (PARTITION BY fingerprint ^ flip)"
    return exploded.selectExpr(f"{anchor} AS a", "fingerprint AS b").where("a != b")


def _to_long_literal(mask: int) -> str:
    return f"{mask - (mask >> _BITS - 1 << _BITS)}L"
