"""A linear text quality classifier over hashed features, trained on the weak-label model's posteriors."""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from touchline.functions.literals import literal
from touchline.llm.frames import unwrap_columns, wrap_columns
from touchline.llm.weak_labels import (
    LABELLING_FUNCTIONS,
    LabelModel,
    apply_labelling_functions,
    fit_label_model,
    sigmoid,
)
from touchline.operators.versions import first_per_key
from touchline.scratch import Scratch

_FEATURE_BITS = 18
_TEXTS_PER_SHARD = 2500
_STEPS_PER_SHARD = 10_000
_MIXING_PASSES = 3
_LEARNING_RATE = 0.5

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BYTE_SHAPES = bytes.maketrans(
    bytes(
        [
            *range(ord("a"), ord("z") + 1),
            *range(128, 256),
            *range(ord("A"), ord("Z") + 1),
            *b"0123456789",
        ]
    ),
    b"a" * (26 + 128) + b"A" * 26 + b"0" * 10,
)


@dataclass(frozen=True)
class QualityModel:
    """The fitted label model and the classifier's weight for each hashed feature."""

    labels: LabelModel
    weights: np.ndarray


def train_quality_model(
    docs: DataFrame,
    labelling_functions: Mapping[str, str] = LABELLING_FUNCTIONS,
    max_training_texts: int = 20_000,
) -> QualityModel:
    """Train a text quality classifier with weak supervision, without ground-truth labels.

    The labelling functions vote on all documents, and the label model is fitted to all votes. The classifier
    is a logistic regression on the posteriors of up to ``max_training_texts`` distinct texts, sampled by
    lowest hash. Texts with no words are ignored. If there are no texts, all weights are 0.
    """
    texts = docs.selectExpr("text", "xxhash64(text) AS draw")
    with Scratch(docs.sparkSession) as scratch:
        votes = scratch.save(
            apply_labelling_functions(texts, labelling_functions).drop("text")
        )
        label_model = fit_label_model(votes, len(labelling_functions))
        sample_hashes = (
            votes.select("draw").distinct().orderBy("draw").limit(max_training_texts)
        )
        sample_size, max_hash = sample_hashes.selectExpr(
            "count(*)", "coalesce(max(draw), 0)"
        ).first()
        sample = apply_labelling_functions(
            first_per_key(texts.where(f"draw <= {max_hash}L"), ["draw"], ["text"]),
            labelling_functions,
        )
        return QualityModel(
            label_model, _fit_weights(scratch.save(sample), sample_size, label_model)
        )


def score_documents(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Add ``quality_score`` (0 to 1) and a ``kept`` flag, replacing existing columns with those names.

    Each row is scored on its full text without a shuffle. Null texts and texts with no words score 0.
    """
    broadcast_weights = docs.sparkSession.sparkContext.broadcast(model.weights)

    def score_text(text: bytes) -> float:
        indices, values = extract_hashed_features(text)
        return (
            sigmoid(broadcast_weights.value[indices] @ values) if len(indices) else 0.0
        )

    @arrow_udf("double")
    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            (score_text(text.as_py() or b"") for text in texts), pa.float64()
        )

    scored = wrap_columns(docs, text="CAST(text AS BINARY)").withColumn(
        "score", score_batch("text")
    )
    return unwrap_columns(
        scored, quality_score="score", kept=f"score >= {literal(threshold)}"
    )


def extract_hashed_features(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and values of a text's sparse feature vector.

    The vector has a bias term and three L2-normalized feature groups: words, byte trigram shapes, and
    repetition histograms of words and word bigrams.
    """
    word_hashes = np.fromiter(map(crc32, text.split()), np.uint64)
    if not len(word_hashes):
        return np.zeros(0, np.intp), np.zeros(0)
    shapes = np.frombuffer(b" " + text.translate(_BYTE_SHAPES) + b" ", np.uint8).astype(
        np.uint32
    )
    unique_hashes, word_counts = np.unique(word_hashes, return_counts=True)
    bigram_counts = np.unique(
        word_hashes * _HASH_MULTIPLIER + np.roll(word_hashes, 1), return_counts=True
    )[1]
    repetition_hist = np.concatenate(
        [
            np.bincount(np.log2(counts).astype(int), counts, 32)
            for counts in (word_counts, bigram_counts)
        ]
    )
    feature_groups = [
        (np.zeros(1), np.ones(1)),
        (unique_hashes, word_counts),
        np.unique(
            shapes[:-2] << 16 | shapes[1:-1] << 8 | shapes[2:], return_counts=True
        ),
        (repetition_hist.nonzero()[0], repetition_hist[repetition_hist > 0]),
    ]
    keys = np.concatenate(
        [
            keys.astype(np.uint64) + (group_id << 32)
            for group_id, (keys, _) in enumerate(feature_groups)
        ]
    )
    values = np.concatenate(
        [np.sqrt(counts / counts.sum()) for _, counts in feature_groups]
    )
    return (keys * _HASH_MULTIPLIER >> 64 - _FEATURE_BITS).astype(np.intp), values


def _fit_weights(
    sample: DataFrame, sample_size: int, label_model: LabelModel
) -> np.ndarray:
    """Fit weights by iterative parameter mixing: run SGD on shards in parallel and average after each pass."""
    num_shards = max(math.ceil(sample_size / _TEXTS_PER_SHARD), 1)
    sharded = sample.selectExpr(
        f"pmod(draw, {num_shards}) AS shard",
        "draw",
        "CAST(text AS BINARY) AS text",
        "votes",
    )
    weights = np.zeros(2**_FEATURE_BITS)
    for pass_index in range(_MIXING_PASSES if sample_size else 0):

        def train_shard(shard: pa.Table) -> pa.Table:
            shard, local_weights = shard.sort_by("draw"), weights.copy()
            features = [extract_hashed_features(text.as_py()) for text in shard["text"]]
            targets = label_model.posterior(np.array(shard["votes"].to_pylist()))
            for row in np.random.default_rng(pass_index).permutation(
                _STEPS_PER_SHARD
            ) % len(features):
                indices, values = features[row]
                error = targets[row] - sigmoid(local_weights[indices] @ values)
                np.add.at(
                    local_weights,
                    indices,
                    _LEARNING_RATE / (1 + pass_index) * error * values,
                )
            return pa.table(
                {"shard": shard["shard"][:1], "weights": [local_weights.tobytes()]}
            )

        shard_results = sorted(
            sharded.groupBy("shard")
            .applyInArrow(train_shard, "shard long, weights binary")
            .collect()
        )
        weights = np.mean([np.frombuffer(row.weights) for row in shard_results], axis=0)
    return weights
