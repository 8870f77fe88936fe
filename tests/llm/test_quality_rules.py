"""Test document quality signals against a pure Python reference and host filtering against hand-computed results."""

import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    WORD_PATTERN,
    make_df,
    generate_text,
    table_rows,
)
from touchline.llm import queries
from touchline.llm.quality_rules import drop_rejected, fit_prior, evaluate_documents

SIGNALS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def reference_signals(text):
    words = WORD_PATTERN.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_signals_match_reference_for_edge_case_and_long_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "ab c d a bc d",
        "<a> & b|c # $5",
        generate_text(1, 60_000) + "\n" + generate_text(1, 300),
        "ha " * 100_000,
    ]
    signals_df = evaluate_documents(
        make_df(spark, DOCUMENTS_SCHEMA, enumerate(texts))
    ).select("doc_id", *SIGNALS)
    assert sorted(map(tuple, signals_df.collect())) == [
        (doc_id, *reference_signals(text)) for doc_id, text in enumerate(texts)
    ]


def test_host_quality_query_computes_all_signals_and_keeps_clean_documents(
    spark, sample_dir
):
    actual = {
        row.doc_id: row for row in queries.host_quality(spark, sample_dir).collect()
    }
    expected = {
        doc["doc_id"]: reference_signals(doc["text"])
        for doc in table_rows(sample_dir, "documents")
    }
    assert {doc_id: row[1:7] for doc_id, row in actual.items()} == {
        doc_id: (*signals, signals[0] < 50 or 2 * signals[4] > signals[0])
        for doc_id, signals in expected.items()
    }
    for label in table_rows(sample_dir, "labels"):
        row = actual[label["doc_id"]]
        assert row.kept == (label["quality"] == 1 and not row.base_failed)


def test_host_is_rejected_only_with_sufficient_evidence(spark):
    def make_pages(source, n_passing, n_failing):
        return [(generate_text(7), source)] * n_passing + [
            ("too short", source)
        ] * n_failing

    baseline_pages = [
        page
        for i in range(30)
        for page in make_pages(f"site{i}.example", 18 - i % 3, 2 + i % 3)
    ]
    spam_pages = make_pages("https://www.Spam.example:80/a?b", 3, 20) + make_pages(
        "spam.example", 2, 25
    )
    rows = [
        *baseline_pages,
        *spam_pages,
        *make_pages("unlucky.example", 1, 2),
        *make_pages(None, 1, 30),
        *make_pages(" ", 1, 0),
    ]
    passing_df = evaluate_documents(
        make_df(spark, "text string, source string", rows)
    ).where("size(failed_rules) = 0")
    by_host = {row.host: row for row in passing_df.collect()}
    assert {host for host, row in by_host.items() if not row.kept} == {"spam.example"}
    assert (
        by_host["spam.example"].host_documents == 50
        and 0.5 < by_host["spam.example"].host_failure_rate < 0.9
    )
    assert 0.15 < by_host["unlucky.example"].host_failure_rate < 0.5
    assert by_host[None].host_failure_rate is None


def test_fit_prior_recovers_beta_parameters(spark):
    rng = np.random.default_rng(0)
    doc_counts = rng.integers(1, 60, 20_000)
    failures = rng.binomial(doc_counts, rng.beta(2, 8, len(doc_counts)))
    prior = fit_prior(
        make_df(
            spark,
            "n_rows long, failures long",
            zip(doc_counts.tolist(), failures.tolist()),
        )
    )
    assert (prior.failures, prior.passes) == pytest.approx((2, 8), rel=0.1)


def test_drop_rejected_preserves_duplicate_rows_and_colliding_columns(spark):
    schema = f"{DOCUMENTS_SCHEMA}, kept string, host long, given long, n_words string, serial long"
    valid_row = (1, generate_text(1), "en", "a", "no", 1, 2, "x", 3)
    null_id_row = (None, generate_text(2), *[None] * 7)
    docs_df = make_df(
        spark, schema, [valid_row, valid_row, null_id_row, (2, None, "en", "a")]
    )
    assert Counter(map(tuple, drop_rejected(docs_df).collect())) == {
        valid_row: 2,
        null_id_row: 1,
    }


def test_empty_input_returns_no_results(spark):
    assert evaluate_documents(make_df(spark, DOCUMENTS_SCHEMA, [])).collect() == []
