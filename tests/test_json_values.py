"""Tests for strict JSON parsing. The malformed inputs are synthetic and intentional."""

from datetime import date, datetime

import pytest

from tests.builders import make_df, values
from touchline.functions.json_values import (
    day,
    integer,
    leading_year,
    array_length,
    json_equals,
    text,
    parse_typed_array,
    utc_time,
)
from touchline.functions.keys import surrogate_key
from touchline.functions.literals import literal
from touchline.functions.times import to_instant, to_utc_time
from touchline.operators.flatten import flatten

PARSE_CASES = {
    integer: {
        "12": 12,
        '"12"': 12,
        '"-007"': -7,
        "9223372036854775807": 2**63 - 1,
        "9223372036854775808": None,
        '"9223372036854775808"': None,
        "1.0": None,
        "1.5": None,
        "1e3": None,
        '"45+2"': None,
        '" 1"': None,
        '"+1"': None,
        '"1\\n"': None,
        '""': None,
        "true": None,
        "null": None,
        "[1]": None,
    },
    text: {
        '" a "': " a ",
        '"\\u00e9"': "é",
        '"{}"': "{}",
        "12": "12",
        "true": "true",
        "{}": None,
        "[]": None,
        "null": None,
        "1.50": "1.50",
        "2.0": "2.0",
        "-1e3": "-1e3",
        str(10**40): str(10**40),
        '1, "b": 2.10': "2.10",
    },
    day: {
        '"2024-02-29"': date(2024, 2, 29),
        '"2023-02-29"': None,
        '"2023"': None,
        '"2023-1-1"': None,
        '"2023-01-01 "': None,
    },
    utc_time: {
        '"2025-03-09T02:30:00Z"': datetime(2025, 3, 9, 2, 30),
        '"2025-03-09T02:30:00"': None,
        '"2025-03-09T24:00:00Z"': None,
    },
    leading_year: {'"2023-99-99"': 2023, "2023": 2023, '"TBD"': None, '"202"': None},
}


@pytest.mark.parametrize("reader", PARSE_CASES)
def test_parses_values_strictly(spark, reader):
    df = make_df(
        spark,
        "source string, document string",
        [(source, f'{{"a": {{"b": {source}}}}}') for source in PARSE_CASES[reader]],
    )
    assert (
        dict(values(flatten(df, found=reader("document.a.b")), "source", "found"))
        == PARSE_CASES[reader]
    )


def test_field_is_null_unless_document_is_a_single_json_object(spark):
    invalid_documents = [
        None,
        "",
        '{"id": 1',
        '{"id": 1}}',
        '{"id": 1}}]',
        '{"id": 1} x',
        '{"id": 1},{"id": 1}',
        "{'id': 1}",
        '[{"id": 1}]',
    ]
    df = make_df(
        spark, "document string", [(document,) for document in invalid_documents]
    )
    assert set(values(flatten(df, found=integer("document.id")), "found")) == {None}


def test_non_arrays_parse_as_empty_and_invalid_elements_are_retained(spark):
    expected_ids = {
        '[{"id": 1}, 5, null, {"id": "x"}]': [1, None, None, None],
        '{"id": 1}': [],
        "null": [],
        '[{"id": 1}': [],
    }
    df = make_df(
        spark, "document string", [(document,) for document in expected_ids]
    ).selectExpr(
        "document",
        f"{parse_typed_array('document', id=integer('id'))}.id AS ids",
        f"{array_length('document')} AS length",
    )
    assert {row.document: (row.ids, row.length) for row in df.collect()} == {
        document: (ids, len(ids)) for document, ids in expected_ids.items()
    }


def test_numbers_in_arrays_preserve_original_format(spark):
    df = make_df(
        spark, "document string", [('[{"a": "\\\\"}, 1.0, {"a": 1.50}, {"a": 2E+2}]',)]
    )
    assert df.selectExpr(f"{parse_typed_array('document', a=text('a'))}.a").first()[
        0
    ] == ["\\", None, "1.50", "2E+2"]


def test_json_compares_by_value(spark):
    cases = {
        ('{"a": 1, "b": "\\u00e9"}', '{"b":"é","a":1}'): True,
        ("[1, 2]", "[2, 1]"): False,
        ('{"a": 1}', '{"a": "1"}'): False,
        ('{"a": null}', "{}"): False,
        (None, "null"): True,
    }
    df = make_df(spark, "a string, b string", list(cases)).selectExpr(
        "a", "b", f"{json_equals('a', 'b')} AS same"
    )
    assert {(row.a, row.b): row.same for row in df.collect()} == cases


def test_surrogate_keys_are_stable(spark):
    keys_df = spark.sql(
        f"""SELECT {surrogate_key("1001", "'GOAL'", "23", "501")}, {surrogate_key("1001", "'BOOKING'", "90", "NULL")}"""
    )
    assert tuple(keys_df.first()) == (
        "f44972e10f9999f4e673d6400f4f94e4",
        "1cd73670f93ddd49cfe8d9124450dd32",
    )


def test_literals_round_trip(spark):
    originals = (
        "it's \\' a \"test\"\n{x} ${y}",
        -3,
        0.1,
        None,
        date(2024, 2, 29),
        datetime(2025, 3, 9, 2, 30, 0, 1),
    )
    assert (
        tuple(spark.range(1).selectExpr(*map(literal, originals)).first()) == originals
    )


def test_timestamps_round_trip_in_dst_gap(spark):
    timestamp = datetime(2025, 3, 9, 2, 30, 0, 1)
    instant_expr = to_instant(literal(timestamp))
    assert tuple(
        spark.sql(
            f"SELECT unix_micros({instant_expr}), {to_utc_time(instant_expr)}"
        ).first()
    ) == (1741487400000001, timestamp)
