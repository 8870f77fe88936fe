"""Tests for licence scanning against a brute-force reference that runs every rule and compares all detection pairs."""

import random
import re

import pytest
from hypothesis import Phase, find, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_df,
    get_physical_plan,
    table_rows,
)
from touchline.llm import queries
from touchline.llm.license_rules import EVIDENCE_TYPES, RULES, parse_signature
from touchline.llm.licenses import scan_licenses

LICENSE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

LICENSE_CASES = {
    "Licensed under CC BY-NC-SA 4.0.": ["cc-by-nc-sa"],
    "// SPDX-License-Identifier: GPL-2.0-or-later": ["gpl"],
    "Released under the GNU Lesser General Public License, v2.1": ["lgpl"],
    "This is NOT licensed under the GNU General Public License but under the MIT\nLicense.": [
        "mit"
    ],
    "See https://creativecommons.org/licenses/by-nd/4.0/. TOUS DROITS RÉSERVÉS.": [
        "cc-by-nd",
        "all-rights-reserved",
    ],
    "Permission is hereby granted, free of charge, to any person obtaining a copy\n * of this software": [
        "mit"
    ],
    "Submit license plates to the Apache helicopter; Kaffee mit Milch, acc by then.": [],
}


def tokenize_words(text) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )


def remaining(text: str) -> list[tuple]:
    padded = f" {' '.join(tokenize_words(text))} "
    hits = [
        (
            padded.count(" ", 0, hit.start()),
            padded.count(" ", 0, hit.end()),
            EVIDENCE_TYPES[rule.evidence][0],
            -index,
        )
        for index, rule in enumerate(RULES)
        for hit in re.finditer(f" (?:{rule.pattern})(?= )", padded)
    ]
    outermost = [
        a
        for a in hits
        if not any(
            b[0] <= a[0] and a[1] <= b[1] and (a[:2] != b[:2] or b > a) for b in hits
        )
    ]
    unsuppressed = [
        a
        for a in outermost
        if not any(b[2] > a[2] and b[0] < a[1] and a[0] < b[1] for b in outermost)
    ]
    return sorted(
        (start, end, -index)
        for start, end, _, index in unsuppressed
        if RULES[-index].evidence != "denial"
    )


def scan(spark, texts, **options) -> list:
    return sorted(
        scan_licenses(
            make_df(spark, DOCUMENTS_SCHEMA, enumerate(texts)), **options
        ).collect()
    )


def test_statements_resolve_to_expected_license(spark):
    results = scan(spark, LICENSE_CASES)
    assert {
        row.text: [hit.label for hit in row.detections] for row in results
    } == LICENSE_CASES
    assert results[0].labels == ["cc-by", "cc-by-nc-sa"] and [
        results[1].score,
        results[-1].score,
    ] == [1, 0]


def test_every_rule_passes_keyword_prefilter_and_suppression_matches_brute_force(spark):
    generate_only = settings(phases=[Phase.generate], database=None, derandomize=True)
    rng = random.Random(0)
    alphabet = sorted(
        {char for rule in RULES for char in rule.pattern if char.isalnum()} | {" "}
    )
    examples = [
        find(
            st.from_regex(rule.pattern, fullmatch=True, alphabet=[*alphabet, "’"]),
            bool,
            settings=generate_only,
        )
        for rule in RULES
    ]
    assert len(RULES) > 250 and all(
        rule.keyword in example.split() for rule, example in zip(RULES, examples)
    )
    suffixes = ["", "", " license", " 2 0", " nc", " public license"]
    combined = [
        " ".join(
            example + rng.choice(suffixes) for example in rng.choices(examples, k=12)
        )
        for _ in range(150)
    ]
    texts = examples + combined
    assert [
        [(hit.start, hit.end, hit.rule) for hit in row.detections]
        for row in scan(spark, texts)
    ] == list(map(remaining, texts))


def test_resolves_overlaps_by_containment_then_priority_then_rule_order(spark):
    rules = [
        parse_signature("weak", "name", "<a> b"),
        parse_signature("strong", "tag", "<b> c"),
        parse_signature("later", "tag", "b <c>"),
        parse_signature("long", "name", "<x> b c"),
    ]
    results = scan(spark, ["a b c", "x b c", "a b b c"], rules=rules)
    assert [row.labels for row in results] == [["strong"], ["long"], ["strong", "weak"]]


@pytest.mark.parametrize("corpus", ["sample", "odd"])
def test_query_counts_words_and_base_license_phrases(
    spark, sample_dir, tmp_path, corpus
):
    texts = [
        *EDGE_CASE_TEXTS,
        "MIT license_CC-BY cc  by",
        "MİT license, émit license, mit licenseé",
        "CC BY-NC, Apache License. " * 20_000,
    ]
    make_df(spark, DOCUMENTS_SCHEMA, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    data_dir = sample_dir if corpus == "sample" else tmp_path
    expected = []
    for doc in table_rows(data_dir, "documents"):
        words = tokenize_words(doc["text"])
        hits = {
            offset: LICENSE_PHRASES[phrase]
            for offset in range(len(words))
            for n in (2, 4)
            if (phrase := " ".join(words[offset : offset + n])) in LICENSE_PHRASES
        }
        offset_range = min(hits, default=None), max(hits, default=None)
        expected.append(
            (
                doc["doc_id"],
                len(words),
                len(hits),
                *offset_range,
                ",".join(sorted(set(hits.values()))),
            )
        )
    results = queries.license_labels(spark, data_dir).collect()
    assert sorted(row[:6] for row in results) == sorted(expected)
    assert all(
        set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        and 0 <= row.score <= 1
        for row in results
    )


def test_handles_duplicates_column_name_collisions_and_empty_input(spark):
    docs = make_df(
        spark,
        "doc_id long, text string, words long, found long, labels long",
        [(None, "MIT license", 1, 2, 3)] * 2,
    )
    result_df = scan_licenses(docs)
    assert [row[:5] for row in result_df.collect()] == [
        (None, "MIT license", 1, 2, ["mit"])
    ] * 2
    assert scan_licenses(docs.limit(0)).collect() == [] and not re.search(
        "Exchange|EvalPython", get_physical_plan(result_df)
    )
