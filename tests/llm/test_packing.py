"""Test sequence packing: pattern optimality on small inputs and lossless token round trips."""

import os
import subprocess
import sys
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, combinations, product
from pathlib import Path
from textwrap import dedent

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_df,
    generate_text,
    table_rows,
)
from touchline.llm import queries, recipe
from touchline.llm.cutting_stock import (
    find_best_patterns,
    plan_patterns,
    solve_relaxation,
)
from touchline.llm.packing import assemble_sequences, pack_pieces
from touchline.llm.tokens import CachingEncoder, tokenize_and_chunk


def enumerate_patterns(sizes, capacity):
    counts = np.array(list(product(*(range(capacity // size + 1) for size in sizes))))[
        1:
    ]
    return counts[counts @ sizes <= capacity]


def encode_texts(texts, tokenizer_path=None) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(tokenizer_path or recipe.tokenizer_file())
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        for text in texts
    ]


def assert_valid_packing(pieces, docs: list[dict]) -> float:
    """Assert that each token is in exactly one piece and sequences have no gaps. Return the padding ratio."""
    by_doc = defaultdict(list)
    by_sequence = defaultdict(list)
    for piece in pieces:
        by_doc[piece.doc_id].append(piece)
        by_sequence[piece.sequence_id].append((piece.offset, piece.length))
    assert len(by_doc) == len(docs) and sorted(by_sequence) == list(
        range(len(by_sequence))
    )
    for doc, ids in zip(docs, encode_texts(doc["text"] for doc in docs)):
        doc_pieces = sorted(by_doc[doc["doc_id"]], key=lambda piece: piece.start)
        assert [*(piece.start for piece in doc_pieces), len(ids)] == list(
            accumulate((piece.length for piece in doc_pieces), initial=0)
        )
        for piece in doc_pieces:
            token_bytes = np.array(
                ids[piece.start : piece.start + piece.length], "<u4"
            ).tobytes()
            assert (piece.ids_crc32, piece.doc_tokens) == (
                zlib.crc32(token_bytes),
                len(ids),
            )
    for offsets, lengths in (zip(*sorted(spans)) for spans in by_sequence.values()):
        assert (
            offsets == tuple(accumulate(lengths[:-1], initial=0))
            and sum(lengths) <= 4096
        )
    return 1 - sum(piece.length for piece in pieces) / (4096 * len(by_sequence))


def test_knapsack_finds_best_pattern_containing_each_size():
    sizes = np.array([13, 8, 5, 3])
    rng = np.random.default_rng(0)
    patterns = enumerate_patterns(sizes, 29)
    for prices in rng.uniform(-0.2, 1, (50, 4)):
        best_patterns = find_best_patterns(sizes, prices, 29)
        assert (best_patterns @ sizes <= 29).all()
        assert best_patterns @ prices == pytest.approx(
            [(patterns[counts > 0] @ prices).max() for counts in patterns.T]
        )


@pytest.mark.parametrize("seed", range(8))
def test_column_generation_matches_brute_force_optimum(seed):
    rng = np.random.default_rng(seed)
    sizes = -np.sort(-rng.choice(np.arange(7, 20), 3, replace=False))
    demand = rng.integers(50, 900, 3)
    bases = np.array(
        [
            basis
            for basis in combinations(enumerate_patterns(sizes, 31), 3)
            if abs(np.linalg.det(basis)) > 0.5
        ]
    )
    solutions = np.linalg.solve(bases.transpose(0, 2, 1), demand)
    patterns, pattern_counts = solve_relaxation(sizes, demand, 31, tolerance=0)
    assert pattern_counts @ patterns == pytest.approx(demand, abs=1e-3)
    assert pattern_counts.sum() == pytest.approx(
        solutions[(solutions > -1e-9).all(axis=1)].sum(axis=1).min(), abs=1e-3
    )


def test_plan_beats_first_fit_worst_case_at_scale():
    """First-fit decreasing would use 11 sequences for every 9 in the optimal packing."""
    scale = 10**9
    plan = plan_patterns(
        {51: 6 * scale, 27: 6 * scale, 26: 6 * scale, 23: 12 * scale}, 100
    )
    assert 9 * scale <= plan.total() <= 9 * scale + 1


@pytest.mark.parametrize("items", [1, 300, 100_000])
def test_rounded_patterns_have_exactly_one_slot_per_item(items):
    demand = Counter(
        np.clip(np.random.default_rng(items).normal(45, 12, items), 1, 128)
        .astype(int)
        .tolist()
    )
    plan = plan_patterns(demand, 128)
    slots = Counter()
    for pattern, count in plan.items():
        assert sum(pattern) <= 128
        slots.update(
            {
                size: count * occurrences
                for size, occurrences in Counter(pattern).items()
            }
        )
    assert (
        slots == demand
        and plan.total()
        <= 1.002 * sum(size * count for size, count in demand.items()) / 128 + 3
    )


@pytest.mark.parametrize("classes", [128, 479])
def test_planning_does_not_hang_after_spark_style_fork(classes):
    script = f"""
        import subprocess
        from touchline.llm.cutting_stock import plan_patterns
        subprocess.run(["true"], preexec_fn=lambda: None)
        plan_patterns(dict.fromkeys(range(1, {classes} + 1), 1000), {classes})"""
    subprocess.run(
        [sys.executable, "-c", dedent(script)],
        cwd=Path(__file__).parents[2],
        timeout=20,
        check=True,
    )


def test_per_word_encoding_matches_tokenizer_ids():
    rng = np.random.default_rng(0)
    common_fragments = [
        *"abSTdm''.,!-<|> \t\n",
        "<|endoftext|>",
        "'re",
        "\u0301",
        "\u2028",
        "\u3000",
        "語",
        "😀",
    ]
    fragments = [*map(chr, range(0x500)), *common_fragments * 60]
    texts = [
        "".join(fragments[n] for n in rng.integers(len(fragments), size=size))
        for size in rng.integers(0, 12, 40_000)
    ]
    encoder = CachingEncoder(Tokenizer.from_file(recipe.tokenizer_file()))
    actual = [
        np.frombuffer(ids, "<u4").tolist() + [2]
        for ids in encoder.encode(pa.array(["skipped", *texts])[1:])
    ]
    assert encoder.by_word and actual == encode_texts(texts)


def test_packed_pieces_query_packs_all_tokens_with_low_padding(spark, sample_dir):
    assert (
        assert_valid_packing(
            queries.packed_pieces(spark, sample_dir).collect(),
            table_rows(sample_dir, "documents"),
        )
        < 0.012
    )


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize("vocabulary", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_assembled_sequences_round_trip_all_documents(spark, vocabulary):
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], vocabulary)
    texts = [
        *EDGE_CASE_TEXTS,
        "e \u0301 ΟΔΟΣ it's a<|endoftext|>b",
        "x" * 3000,
        "a " * 63,
        generate_text(1, 30_000),
        *[generate_text(2, 9)] * 200,
    ]
    rows = [*enumerate(texts), (3, "one"), (None, "no id")]
    pieces_df = tokenize_and_chunk(
        make_df(spark, f"{DOCUMENTS_SCHEMA}, ids string, start long", rows),
        tokenizer_path,
        64,
        2,
    )
    actual = Counter()
    for sequence in assemble_sequences(
        pack_pieces(pieces_df.selectExpr("*", "'x' AS size", "1 AS offset"), 64, 2),
        64,
        7,
    ).collect():
        ids = np.frombuffer(sequence.ids, "<u4").tolist()
        assert ids[sequence.n_tokens :] == [7] * (
            0 if sequence.n_tokens.bit_count() == 1 else 64 - sequence.n_tokens
        )
        for piece in sequence.pieces:
            actual.update(
                (piece.doc_id, piece.start + n, ids[piece.offset + n])
                for n in range(piece.length)
            )
    expected = zip(rows, encode_texts((text for _, text in rows), tokenizer_path))
    assert actual == Counter(
        (doc_id, *token) for (doc_id, _), ids in expected for token in enumerate(ids)
    )


def test_empty_input_returns_no_pieces(spark):
    assert (
        pack_pieces(
            tokenize_and_chunk(
                make_df(spark, DOCUMENTS_SCHEMA, []), recipe.tokenizer_file(), 4096, 2
            )
        ).collect()
        == []
    )


def test_oversized_piece_raises_value_error(spark):
    with pytest.raises(ValueError, match="1 to 4096"):
        pack_pieces(
            make_df(spark, "doc_id long, start long, length long", [(1, 0, 4097)])
        )
