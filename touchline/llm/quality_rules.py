"""Quality rules for documents, and verdicts on the hosts that they come from. Built-in functions only."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from touchline.functions.literals import literal
from touchline.llm.expressions import (
    WORD_PATTERN,
    count_matches,
    find_all,
    non_blank_lines,
)
from touchline.llm.frames import salted_join, unwrap_columns, wrap_columns
from touchline.operators.frames import aggregate, derive
from touchline.scratch import keep

SIGNALS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
)

# Each rule is the condition on the signals under which a document fails it.
BASE_RULES = {
    "too_short": "n_words < 50",
    "repetitive": "100 * n_repeat_words > 50 * n_words",
}
RULES = {
    **BASE_RULES,
    "symbols": "10 * n_symbols > n_words",
    "duplicate_lines": "2 * n_dup_lines > n_lines",
    "word_length": "word_chars NOT BETWEEN 2 * n_words AND 15 * n_words",
}

_HOST_PATTERN = r"^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www\d?\.|m\.)?([^/?#:]*)"
_MIN_CORRELATION = 1e-6


@dataclass(frozen=True)
class BetaPrior:
    """What a host is assumed to be like before its documents are seen, as counts of imagined documents."""

    failures: float
    passes: float


def evaluate_documents(
    docs: DataFrame,
    rules: Mapping[str, str] = RULES,
    max_failure_rate: float = 0.5,
    origin: str = "source",
    carry: Sequence[str] = ("*",),
) -> DataFrame:
    """Apply the rules to each document, judge each host by its documents, and join the verdicts back.

    ``origin`` holds a URL, a host or any name of a source. A host's rate of failing documents is shrunk
    towards a beta prior fitted to all hosts, so that two bad pages do not condemn a site and two thousand
    do. A document is ``kept`` if it fails no rule and that rate is at most ``max_failure_rate``.

    Returns one row per input row: the ``carry`` columns, the signals, ``failed_rules``, ``host``,
    ``host_documents``, ``host_failure_rate``, ``host_kept`` and ``kept``, which replace columns of the
    same names. A null text is empty. Documents without an origin have a null host and rate and are judged
    alone. Repeated rows each count. Texts are read once, and the carried columns are saved meanwhile.
    """
    host = (
        f"nullif(regexp_extract(lower(trim({origin})), {literal(_HOST_PATTERN)}), '')"
    )
    measured = compute_text_signals(
        wrap_columns(docs, carry, text="coalesce(text, '')", host=host)
    )
    failed = ", ".join(
        f"if({condition}, {literal(name)}, NULL)" for name, condition in rules.items()
    )
    checked = derive(
        keep(measured),
        failed_rules=f"array_compact(CAST(array({failed}) AS ARRAY<STRING>))",
    )

    hosts = keep(
        aggregate(
            checked,
            ["host"],
            n_rows="count(*)",
            failures="count_if(size(failed_rules) > 0)",
        )
    )
    prior = fit_prior(hosts.where("host IS NOT NULL"))
    rate = f"(failures + {literal(prior.failures)}) / (n_rows + {literal(prior.failures + prior.passes)})"
    rated = derive(hosts, host_failure_rate=f"if(host IS NULL, NULL, {rate})")
    verdicts = derive(
        rated,
        host_kept=f"coalesce(host_failure_rate <= {literal(max_failure_rate)}, true)",
    )
    return unwrap_columns(
        salted_join(checked, verdicts, ["host"], spread_by="serial"),
        **{name: name for name in (*SIGNALS, "failed_rules", "host")},
        host_documents="n_rows",
        host_failure_rate="host_failure_rate",
        host_kept="host_kept",
        kept="host_kept AND size(failed_rules) = 0",
    )


def drop_rejected(docs: DataFrame, **options) -> DataFrame:
    """The rows that :func:`judge_documents` keeps, with their own columns only."""
    return unwrap_columns(
        evaluate_documents(docs, carry=["struct(*) AS given"], **options).where("kept")
    )


def compute_text_signals(rows: DataFrame) -> DataFrame:
    """Replace the non-null ``text`` with the signals, and number the rows in ``serial``.

    ``n_repeat_words`` counts the words in three-word windows that occur more than once. Sorting a text's
    windows puts equal ones side by side, so they are found exactly, without hashing or a shuffle.
    """
    others = [name for name in rows.columns if name != "text"]
    split = rows.selectExpr(
        *others,
        f"{find_all('text', WORD_PATTERN)} AS words",
        f"{non_blank_lines('text')} AS lines",
        f"{count_matches('text', '[#*$%&|<>]')} AS n_symbols",
    )
    shifted = ", ".join(
        f"slice(words, {first}, size(words) - 2)" for first in (1, 2, 3)
    )
    zipped = f"arrays_zip({shifted}, sequence(0, size(words) - 3))"
    counted = split.selectExpr(
        *others,
        "n_symbols",
        "CAST(size(words) AS BIGINT) AS n_words",
        "CAST(length(array_join(words, '')) AS BIGINT) AS word_chars",
        "CAST(size(lines) AS BIGINT) AS n_lines",
        "CAST(size(lines) - size(array_distinct(lines)) AS BIGINT) AS n_dup_lines",
        f"if(size(words) < 3, array(), sort_array({zipped})) AS windows",
    )
    twins = (
        " AND ".join(f"here.`{n}` = get(windows, i {side} 1).`{n}`" for n in (2, 1, 0))
        for side in "-+"
    )
    repeated = f"filter(windows, (here, i) -> {' OR '.join(twins)})"
    covered = f"flatten(transform({repeated}.`3`, first -> array(first, first + 1, first + 2)))"
    return counted.selectExpr(
        "* EXCEPT (windows)",
        f"CAST(size(array_distinct({covered})) AS BIGINT) AS n_repeat_words",
        "monotonically_increasing_id() AS serial",
    )


def fit_prior(hosts: DataFrame) -> BetaPrior:
    """Fit a beta prior to the ``failures`` among ``n_rows`` of each host, by the method of moments.

    Each host counts once, so that the largest cannot set the prior. The spread of the rates beyond what
    sampling explains decides its strength. Where there is none, all hosts get about the common rate.
    """
    rate = "failures / n_rows"
    moments = hosts.selectExpr(
        f"avg({rate})", f"var_samp({rate})", "avg(1 / n_rows)"
    ).first()
    mean, variance, sampling = (round(value or 0.0, 12) for value in moments)
    room = mean * (1 - mean) * (1 - sampling)
    correlation = (variance - mean * (1 - mean) * sampling) / room if room else 0.0
    strength = 1 / min(max(correlation, _MIN_CORRELATION), 0.5) - 1
    return BetaPrior(mean * strength, (1 - mean) * strength)
