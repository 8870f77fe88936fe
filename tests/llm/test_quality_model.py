"""Test the label model against known accuracies and the quality scorer against held-out labels."""

import re

import numpy as np
import pytest

from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_df,
    generate_text,
    table_rows,
)
from touchline.llm import queries
from touchline.llm.quality_model import score_documents, train_quality_model
from touchline.llm.weak_labels import fit_label_model


def corrupt_text(text: str, variant: int) -> str:
    """Corrupt the text in one of four ways, selected by ``variant``."""
    repeated_text = " ".join(text.split()[:6] * 40)
    return [
        text.replace(" ", "### "),
        text.replace(" ", " | "),
        repeated_text,
        re.sub(r"\s", "!! ", text.upper()),
    ][variant % 4]


def test_label_model_recovers_accuracies_without_labels_and_beats_majority_vote(spark):
    rng, n_rows = np.random.default_rng(0), 30_000
    sensitivity = np.array([0.95, 0.9, 0.6, 0.6, 0.7])
    specificity = np.array([0.9, 0.95, 0.6, 0.55, 0.6])
    true_labels = np.where(rng.random((n_rows, 1)) < 0.7, 1, -1)
    is_correct = rng.random((n_rows, 5)) < np.where(
        true_labels > 0, sensitivity, specificity
    )
    votes = np.where(is_correct, true_labels, -true_labels) * (
        rng.random((n_rows, 5)) < 0.8
    )
    model = fit_label_model(make_df(spark, "votes array<int>", zip(votes.tolist())), 5)
    assert [model.prior, *model.sensitivity, *model.specificity] == pytest.approx(
        [0.7, *sensitivity, *specificity], abs=0.025
    )
    is_positive = true_labels[:, 0] > 0
    assert ((model.posterior(votes) > 0.5) == is_positive).mean() > (
        (votes.sum(axis=1) >= 0) == is_positive
    ).mean() + 0.04


def test_weak_label_quality_query_agrees_with_held_out_labels(spark, sample_dir):
    kept_by_doc = {
        row.doc_id: row.kept
        for row in queries.weak_label_quality(spark, sample_dir).collect()
    }
    assert len(kept_by_doc) == len(table_rows(sample_dir, "documents"))
    labels = table_rows(sample_dir, "labels")
    assert (
        np.mean([kept_by_doc[label["doc_id"]] for label in labels if label["quality"]])
        > 0.99
    )
    assert (
        np.mean(
            [kept_by_doc[label["doc_id"]] for label in labels if not label["quality"]]
        )
        < 0.05
    )


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        (
            corrupt_text(generate_text(seed), seed)
            if seed % 5 == 0
            else generate_text(seed)
        )
        for seed in range(400)
    ]
    return train_quality_model(
        make_df(
            spark, DOCUMENTS_SCHEMA, enumerate(texts + EDGE_CASE_TEXTS + texts[:1] * 20)
        ),
        max_training_texts=300,
    )


def test_scorer_classifies_held_out_texts(spark, model):
    held_out = [
        (
            seed,
            (
                corrupt_text(generate_text(seed, 150), seed // 2)
                if seed % 2
                else generate_text(seed, 150)
            ),
        )
        for seed in range(1000, 1080)
    ]
    assert {
        row.doc_id
        for row in score_documents(
            make_df(spark, DOCUMENTS_SCHEMA, held_out), model
        ).collect()
        if row.kept
    } == set(range(1000, 1080, 2))


def test_scorer_handles_edge_case_rows_and_column_name_collisions(spark, model):
    rows = [
        (None, text, "x", 5)
        for text in [
            *EDGE_CASE_TEXTS,
            generate_text(1),
            generate_text(1),
            generate_text(2, 200_000),
        ]
    ]
    scored = score_documents(
        make_df(spark, "doc_id long, text string, score string, kept long", rows), model
    ).collect()
    assert [row[:3] for row in scored] == [row[:3] for row in rows] and all(
        0 <= row.quality_score <= 1 for row in scored
    )
    assert [(row.quality_score, row.kept) for row in scored[:3]] == [
        (0, False)
    ] * 3 and scored[-2] == scored[-3]


def test_empty_input_trains_zero_weight_model(spark):
    docs_df = make_df(spark, DOCUMENTS_SCHEMA, [])
    model = train_quality_model(docs_df)
    assert not model.weights.any() and score_documents(docs_df, model).collect() == []
