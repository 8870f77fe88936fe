"""Tests for near-duplicate vector detection against brute-force pairwise cosine similarity."""

import math
from itertools import product

import numpy as np
import pytest

from tests.llm.corpus import reference_components, make_df, table_rows
from touchline.llm import queries
from touchline.llm.embeddings import find_near_duplicate_vectors
from touchline.llm.product_codes import ProductCodeDecoder, ProductCodes

VECTORS_SCHEMA = "vec_id long, embedding array<float>, label int"


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def make_vectors_at_cosine(rng, vectors: np.ndarray, cosine: float) -> np.ndarray:
    noise = rng.standard_normal(vectors.shape)
    orthogonal = unit(noise - (noise * vectors).sum(axis=-1, keepdims=True) * vectors)
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def brute_force_groups(rows: list[tuple]) -> list[tuple]:
    ids, vectors, labels = zip(*rows)
    unit_vectors = unit(np.array(vectors, np.float32).astype(float))
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.93)
        & np.equal.outer(labels, labels)
        & ~np.eye(len(ids), dtype=bool)
    )
    roots = reference_components(
        ids, ((ids[a], ids[b]) for a, b in zip(*adjacency.nonzero()))
    )
    return sorted(
        (node, int(degree), roots[node], roots[node] == node)
        for node, degree in zip(ids, adjacency.sum(axis=1))
    )


def test_list_decoding_returns_exactly_the_directions_above_threshold():
    decoder = ProductCodeDecoder(
        ProductCodes(codes=2, blocks=3, words=9, list_size=20), 66
    )
    codewords = np.array(
        [np.concatenate(words) for words in product(*decoder.words.swapaxes(1, 2))]
    )
    rotations = (
        decoder.rotation[:, order] * signs
        for order, signs in zip(decoder.orders, decoder.signs)
    )
    directions = np.concatenate([codewords @ rotation.T for rotation in rotations])
    unit_vectors = unit(np.random.default_rng(5).standard_normal((200, 66)))
    assert np.linalg.norm(directions, axis=1) == pytest.approx(1, abs=1e-5)
    actual = sorted(zip(*decoder.list_decode(unit_vectors)))
    assert actual == sorted(
        zip(*np.nonzero(unit_vectors @ directions.T >= decoder.threshold))
    )
    assert len(actual) / 200 / 2 == pytest.approx(20, rel=0.2)


@pytest.mark.parametrize(
    ("dimensions", "corpus", "threshold"),
    [(8, 1000, 0.93), (64, 10**4, 0.93), (384, 10**4, 0.85), (64, 10**7, 0.93)],
)
def test_filters_have_high_recall_at_threshold_and_few_false_positives(
    dimensions, corpus, threshold
):
    rng = np.random.default_rng(9)
    decoder = ProductCodeDecoder(
        ProductCodes.design(corpus, threshold, 1e-4), dimensions
    )
    vectors = np.concatenate(
        [np.eye(dimensions), unit(rng.standard_normal((600 - dimensions, dimensions)))]
    )
    base_hits, near_hits, far_hits = (
        set(zip(*decoder.list_decode(make_vectors_at_cosine(rng, vectors, c))))
        for c in (1, threshold, 0)
    )
    assert (
        len({row for row, _ in base_hits & near_hits}) >= 599
        and len({row for row, _ in base_hits & far_hits}) <= 3
    )


@pytest.mark.usefixtures("many_partitions")
def test_duplicates_clusters_chains_and_borderline_pairs_match_brute_force(spark):
    rng = np.random.default_rng(1)
    centres = unit(rng.standard_normal((104, 64)))
    clusters = [
        make_vectors_at_cosine(rng, np.tile(centre, (150, 1)), cosine)
        for centre, cosine in zip(centres, (1, 0.999, 0.985, 0.96))
    ]
    chain = [centres[4]]
    for _ in range(40):
        chain.append(make_vectors_at_cosine(rng, chain[-1], 0.94))
    borderline = [
        centres,
        make_vectors_at_cosine(rng, centres[5:55], 0.9301),
        make_vectors_at_cosine(rng, centres[55:], 0.9299),
    ]
    vectors = np.concatenate([*clusters, chain, *borderline]) * rng.uniform(
        0.1, 9, (844, 1)
    )
    rows = list(
        zip(
            rng.permutation(844).tolist(),
            vectors.tolist(),
            (rng.random(844) < 0.1).astype(int).tolist(),
        )
    )
    actual = find_near_duplicate_vectors(
        make_df(spark, VECTORS_SCHEMA, rows), block_size=40
    ).collect()
    assert sorted(map(tuple, actual)) == brute_force_groups(rows)


def test_query_matches_brute_force(spark, sample_dir):
    rows = [tuple(row.values()) for row in table_rows(sample_dir, "embeddings")]
    assert sorted(
        map(tuple, queries.embedding_groups(spark, sample_dir).collect())
    ) == brute_force_groups(rows)


def test_invalid_vectors_stay_unmatched_and_duplicates_are_grouped(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors)]
    rows += [
        (20, [1.0, 2.0], None),
        (21, [1.0, 2.0], None),
        (22, [1.0, 2.0, 0.0], 1),
        (23, [-1.0, -2.0], 1),
    ]
    duplicates = [
        (31, [1.0, 2.0], 1),
        (31, [1.0, 2.0], 1),
        (30, [1e300, 2e300], 1),
        (None, [1e-300, 2e-300], 1),
    ]
    vectors_df = make_df(
        spark,
        "vec_id long, embedding array<double>, label int, node string, unit long",
        rows + duplicates,
    )
    assert sorted(
        map(tuple, find_near_duplicate_vectors(vectors_df).collect()), key=repr
    ) == sorted(
        [(row[0], 0, row[0], True) for row in rows]
        + [(row[0], 3, 30, row[0] == 30) for row in duplicates],
        key=repr,
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        find_near_duplicate_vectors(make_df(spark, VECTORS_SCHEMA, [])).collect() == []
    )
