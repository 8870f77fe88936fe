"""Test token budgets against hand-computed values and sampled documents against a sort-based reference."""

import random
from collections import Counter, defaultdict
from itertools import accumulate

import pytest

from tests.llm.corpus import DOCUMENTS_SCHEMA, make_df, generate_text
from touchline.llm import queries
from touchline.llm.mixing import MixtureLevel, allocate_leaf_budgets, mix_sources
from touchline.scratch import Scratch

MIXTURE_LEVELS = (
    MixtureLevel("domain", {"web": 3, "books": 1, "spam": 0}),
    MixtureLevel("lang", {"en": 2}),
    MixtureLevel("source"),
)
TOKEN_SUPPLY = {
    ("web", "en", "a"): 10,
    ("web", "en", "b"): 1000,
    ("web", "fr", "a"): 1000,
    ("books", "en", "c"): 30,
    ("books", None, None): 500,
    ("spam", "en", "d"): 1000,
}


@pytest.mark.parametrize(
    ("total", "max_epochs", "expected"),
    [
        (1200, 1, [10, 590, 300, 30, 270]),
        (2400, 1, [10, 1000, 860, 30, 500]),
        (1200, 2, [20, 580, 300, 60, 240]),
        (9999, 1, [10, 1000, 1000, 30, 500]),
    ],
)
def test_shortfall_is_reallocated_to_siblings_before_ancestors(
    spark, total, max_epochs, expected
):
    leaves_df = make_df(
        spark,
        "node_0 string, node_1 string, node_2 string, supply long",
        [(*p, n) for p, n in TOKEN_SUPPLY.items()],
    )
    with Scratch(spark) as scratch:
        budgets = allocate_leaf_budgets(
            leaves_df, MIXTURE_LEVELS, total, max_epochs, scratch
        ).collect()
    assert {row[:3]: row.budget for row in budgets} == dict(zip(TOKEN_SUPPLY, expected))


@pytest.mark.usefixtures("many_partitions")
def test_each_leaf_samples_epoch_ordered_prefix_closest_to_budget(spark):
    rng = random.Random(1)
    sources = ["hot"] * 9000 + ["small"] * 2000 + [None] * 40
    docs_df = make_df(
        spark,
        "doc_id long, source string, size long",
        [(n, s, rng.randint(1, 99)) for n, s in enumerate(sources)],
    )
    mixed = mix_sources(
        docs_df,
        [MixtureLevel("source")],
        total_tokens=500_000,
        max_epochs=3,
        seed=5,
        tokens="size",
    ).collect()

    doc_epochs_df = docs_df.selectExpr("*", "explode(array(0L, 1L, 2L)) AS epoch")
    docs_by_source, expected = defaultdict(list), []
    for doc in sorted(
        doc_epochs_df.selectExpr(
            "epoch", "shiftrightunsigned(xxhash64(5L, epoch, doc_id), 2)", "*"
        ).collect()
    ):
        docs_by_source[doc.source].append(doc)
    budgets = {row.source: row.leaf_budget for row in mixed}
    for source, docs in docs_by_source.items():
        end_offsets = accumulate(doc.size for doc in docs)
        expected += [
            (doc.doc_id, doc.epoch)
            for doc, end in zip(docs, end_offsets)
            if end - doc.size / 2 <= budgets[source]
        ]
    assert sorted((row.doc_id, row.epoch) for row in mixed) == sorted(expected)
    assert {
        source: max(row.epoch for row in mixed if row.source == source)
        for source in budgets
    } == {"hot": 0, "small": 2, None: 2}
    assert sum(row.size for row in mixed) == pytest.approx(500_000, abs=150)


def test_source_mixture_query_matches_domain_weights(spark, sample_dir):
    token_counts = Counter()
    for row in queries.source_mixture(spark, sample_dir).collect():
        token_counts[row.domain] += row.n_tokens
    shares = {
        domain: count / token_counts.total() for domain, count in token_counts.items()
    }
    assert shares == pytest.approx(
        {"web": 0.4, "reference": 0.15, "books": 0.15, "news": 0.2, "forums": 0.1},
        abs=0.01,
    )


def test_handles_nulls_duplicates_long_texts_and_column_name_collisions(spark):
    duplicate_row = (1, "a b", "en", "a", 7, "x")
    expected_rows = [
        duplicate_row,
        duplicate_row,
        (2, None, "en", "a", 7, "y"),
        (None, generate_text(1, 50_000), None, None, None, None),
    ]
    docs_df = make_df(
        spark,
        f"{DOCUMENTS_SCHEMA}, tokens long, epoch string",
        [*expected_rows, (3, "", "en", "only empty", 7, "z")],
    )
    mixed_df = mix_sources(
        docs_df, [MixtureLevel("lang"), MixtureLevel("source")], share=5, max_epochs=2
    )
    assert mixed_df.columns == [*docs_df.columns, "leaf_budget"]
    assert Counter(row[:6] for row in mixed_df.collect()) == Counter(
        (*row[:5], epoch) for row in expected_rows for epoch in (0, 1)
    )


def test_empty_input_returns_empty_mixture(spark):
    assert (
        mix_sources(
            make_df(spark, DOCUMENTS_SCHEMA, []), [MixtureLevel("source")]
        ).collect()
        == []
    )


def test_invalid_settings_raise_value_error(spark):
    with pytest.raises(ValueError):
        MixtureLevel("lang", {"en": -1})
    with pytest.raises(ValueError):
        mix_sources(
            make_df(spark, DOCUMENTS_SCHEMA, []), [MixtureLevel("source")], max_epochs=0
        )
