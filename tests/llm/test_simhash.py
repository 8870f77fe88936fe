"""Test SimHash near-duplicate groups against a brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import pytest
import xxhash

from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    WORD_PATTERN,
    reference_components,
    make_df,
    generate_text,
    table_rows,
)
from touchline.llm import queries
from touchline.llm.simhash import (
    find_near_duplicate_edges,
    drop_near_duplicates,
    fingerprint,
    near_duplicate_groups,
    build_segment_chains,
)
from touchline.scratch import Scratch

ALL_BITS = 2**64 - 1


def simhash(text) -> int:
    words = WORD_PATTERN.findall(
        re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    bit_columns = zip(
        *(
            f"{xxhash.xxh64(shingle.encode(), seed=42).intdigest():064b}"
            for shingle in shingles
        )
    )
    return int(
        "0"
        + "".join(
            "01"[2 * column.count("1") > len(shingles)] for column in bit_columns
        ),
        2,
    )


def brute_force_groups(fingerprints: dict, max_distance: int) -> dict:
    edges = (
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((fingerprints[a] ^ fingerprints[b]) & ALL_BITS).bit_count() <= max_distance
    )
    return reference_components(fingerprints, edges)


def test_fingerprints_match_reference_for_edge_case_and_long_texts(spark):
    texts = [*EDGE_CASE_TEXTS, "one two three four", generate_text(1, 70_000)]
    actual = (
        make_df(spark, DOCUMENTS_SCHEMA, enumerate(texts))
        .select("doc_id", fingerprint("text", 3))
        .collect()
    )
    assert [row.fingerprint & ALL_BITS for row in sorted(actual)] == list(
        map(simhash, texts)
    )


def test_simhash_groups_query_matches_brute_force(spark, sample_dir):
    fingerprints = {
        doc["doc_id"]: simhash(doc["text"])
        for doc in table_rows(sample_dir, "documents")
    }
    group_ids = brute_force_groups(fingerprints, 2)
    actual = queries.simhash_groups(spark, sample_dir).collect()
    assert sorted(row[:3] for row in actual) == sorted(
        (doc_id, f"{bits:016x}", group_ids[doc_id])
        for doc_id, bits in fingerprints.items()
    )
    assert (
        {row.doc_id for row in actual if row.kept}
        == set(group_ids.values())
        != set(group_ids)
    )


@pytest.mark.parametrize("max_distance", [0, 1, 2, 3])
def test_segment_chains_cover_all_bit_differences_at_max_distance(max_distance):
    chains = build_segment_chains(max_distance)
    for bits in combinations(range(64), max_distance):
        diff_mask = sum(1 << bit for bit in bits)
        assert any(
            all(
                2 * (diff_mask & prefix).bit_count() < length
                for length, prefix in enumerate(chain.prefixes, 1)
            )
            for chain in chains
            if not diff_mask & chain.key
        )


@pytest.mark.parametrize(
    ("max_distance", "bucket_limit"), [(1, 2), (2, 1024), (2, 3), (3, 4), (5, 1024)]
)
def test_edges_yield_exact_groups_with_and_without_oversized_buckets(
    spark, max_distance, bucket_limit
):
    rng = random.Random(max_distance)
    fingerprints = [0, -1, -(2**63)]
    while len(fingerprints) < 400:
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(64), rng.randint(1, max_distance + 2))
        )
        fingerprints.append(
            ((rng.choice(fingerprints) ^ flip_mask) + 2**63 & ALL_BITS) - 2**63
        )
    with Scratch(spark) as scratch:
        edges = find_near_duplicate_edges(
            make_df(spark, "fingerprint long", zip(set(fingerprints))),
            max_distance,
            bucket_limit,
            scratch,
        ).collect()
    assert reference_components(fingerprints, edges) == brute_force_groups(
        {fp: fp for fp in fingerprints}, max_distance
    )


def test_keeps_one_row_per_group_with_duplicates_null_ids_and_column_name_collisions(
    spark,
):
    long_text = generate_text(1, 4000)
    expected_rows = [
        (3, long_text, "a", 1),
        (None, generate_text(2), None, None),
        (7, generate_text(3), "b", 2),
        (7, generate_text(4), "c", 3),
        (8, None, "d", 4),
    ]
    duplicate_rows = [
        (4, long_text.upper(), "e", 5),
        (5, f"{long_text} more", "f", 6),
        (None, long_text, "g", 7),
        (9, "", "h", 8),
        *expected_rows,
    ]
    docs_df = make_df(
        spark,
        "doc_id long, text string, identity string, fingerprint long",
        duplicate_rows + expected_rows,
    )
    assert sorted(
        map(tuple, drop_near_duplicates(docs_df).collect()), key=repr
    ) == sorted(expected_rows, key=repr)


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(make_df(spark, DOCUMENTS_SCHEMA, [])).collect() == []
