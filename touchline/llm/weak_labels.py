"""Labelling functions for text quality, and a label model that estimates their accuracy without ground truth."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from touchline.functions.literals import literal, literal_list
from touchline.llm.expressions import (
    WORD_PATTERN,
    count_matches,
    find_all,
    non_blank_lines,
)
from touchline.operators.frames import aggregate, derive

# The most frequent function words of English, German, French and Spanish.
_STOP_WORDS = """
    the of and to a in is that it for with as was on be by this are from
    der die das und den von zu mit sich des auf für ist nicht ein eine
    le la les de un une et du en est que qui dans pour
    el los las y del por con se no para
""".split()

_NON_PROSE_PATTERN = r"""[^\p{L}\p{M}\s.,;:'’"“”()?-]"""
_STOP_WORDS_USED = f"array_intersect(words, array({literal_list(_STOP_WORDS)}))"
_TERMINATED_LINES = (
    f"filter(lines, line -> right(rtrim(line), 3) RLIKE {literal(r'[.?!。][”"\s]?$')})"
)

# Each labelling function returns true for good text, false for bad text, or null to abstain on short text.
LABELLING_FUNCTIONS = {
    "few_symbols": f"10 * {count_matches('marks', '[#*$%&|<>]')} <= n_words",
    "mostly_prose": "if(n_words < 20, NULL, 20 * length(marks) <= length(text))",
    "calm": f"20 * {count_matches('marks', '!')} <= n_words + 20",
    "not_shouting": f"if(n_words < 5, NULL, 4 * {count_matches('text', r'\p{Lu}{2,}')} <= n_words)",
    "stop_words": f"if(n_words < 50, NULL, size({_STOP_WORDS_USED}) >= least(n_words / 30, 6))",
    "word_length": "if(n_words < 20, NULL, length(text) BETWEEN 3.5 * n_words AND 8 * n_words)",
    "varied_words": "if(n_words < 10, NULL, n_distinct >= least(0.6 * pow(n_words, 0.97), 5 * pow(n_words, 0.6)))",
    "no_loops": "if(n_words < 20, NULL, n_distinct >= 2.5 * sqrt(n_words))",
    "varied_lines": "if(size(lines) < 3, NULL, 2 * size(array_distinct(lines)) > size(lines))",
    "whole_sentences": f"if(n_words < 20, NULL, 2 * size({_TERMINATED_LINES}) >= size(lines))",
}

_MAX_ITERATIONS = 10_000


@dataclass(frozen=True)
class LabelModel:
    """The prior probability that a text is good, and each labelling function's sensitivity and specificity."""

    prior: float
    sensitivity: np.ndarray
    specificity: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that a text is good for each row of votes (1 = good, -1 = bad, 0 = abstain)."""
        positive_weights = np.log(self.sensitivity / (1 - self.specificity))
        negative_weights = np.log((1 - self.sensitivity) / self.specificity)
        log_odds = (
            np.log(self.prior / (1 - self.prior))
            + (votes > 0) @ positive_weights
            + (votes < 0) @ negative_weights
        )
        return sigmoid(log_odds)


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def apply_labelling_functions(
    df: DataFrame, labelling_functions: Mapping[str, str] = LABELLING_FUNCTIONS
) -> DataFrame:
    """Add a ``votes`` array column, dropping rows whose ``text`` contains no words.

    Each labelling function is a SQL expression over ``text``, ``words``, ``n_words``, ``n_distinct``,
    ``lines`` and ``marks`` (the text's non-prose characters).
    """
    tokenized = derive(
        df.where(f"text RLIKE {literal(WORD_PATTERN)}"),
        words=find_all("text", WORD_PATTERN),
        lines=non_blank_lines("text"),
        marks=f"array_join({find_all('text', _NON_PROSE_PATTERN + '+')}, '')",
    )
    with_counts = derive(
        tokenized,
        n_words="CAST(size(words) AS BIGINT)",
        n_distinct="size(array_distinct(words))",
    )
    votes_sql = ", ".join(
        f"coalesce(2 * CAST(({sql}) AS INT) - 1, 0)"
        for sql in labelling_functions.values()
    )
    return with_counts.selectExpr(*df.columns, f"array({votes_sql}) AS votes")


def fit_label_model(
    votes_df: DataFrame, n_functions: int, tolerance: float = 1e-9
) -> LabelModel:
    """Estimate labelling function accuracies from overlapping votes by expectation-maximisation (Dawid and Skene).

    Spark counts the distinct ``votes`` patterns, of which there are at most ``3 ** n_functions``, and EM runs
    on those counts on the driver. Accuracies are smoothed towards 0.8 and constrained to be no worse than
    chance, which also prevents label switching. Abstentions are treated as uninformative.
    """
    pattern_counts = sorted(aggregate(votes_df, ["votes"], n_rows="count(*)").collect())
    votes = np.array([row.votes for row in pattern_counts]).reshape(-1, n_functions)
    counts = np.array([row.n_rows for row in pattern_counts], float)

    def estimate_accuracy(weights: np.ndarray, is_correct: np.ndarray) -> np.ndarray:
        return (weights @ is_correct + 0.8) / (weights @ (votes != 0) + 1)

    p_good = 1 / (1 + (votes < 0).sum(axis=1) ** 2)
    for _ in range(_MAX_ITERATIONS):
        sensitivity = estimate_accuracy(counts * p_good, votes > 0)
        specificity = np.maximum(
            estimate_accuracy(counts * (1 - p_good), votes < 0), 1 - sensitivity
        )
        model = LabelModel(
            (counts @ p_good + 0.8) / (counts.sum() + 1), sensitivity, specificity
        )
        prev_p_good = p_good
        p_good = model.posterior(votes)
        if np.abs(p_good - prev_p_good).max(initial=0) <= tolerance:
            return model
    logging.getLogger(__name__).warning(
        "The label model did not converge in %d steps.", _MAX_ITERATIONS
    )
    return model
