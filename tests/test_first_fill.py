"""Test the initial load of a warehouse. All input is synthetic."""

import pytest
from pyspark.sql import SparkSession

from tests.builders import make_df, make_goal, make_raw_match, values
from touchline.plans.build import build_marts
from touchline.plans.run import start_run
from touchline.plans.setup import import_raw
from touchline.quality.checks import may_have_duplicates
from touchline.quality.rules import get_publish_checks


@pytest.mark.parametrize(
    ("layout", "is_shuffled"), [({}, False), ({"buckets": 16}, True)]
)
def test_initial_load_shuffles_only_when_writing_many_partitions(
    spark, new_warehouse, monkeypatch, layout, is_shuffled
):
    def spy_sql(session, query, **kwargs):
        if query.startswith("INSERT"):
            plans[query.split()[2]] = (
                kwargs["rows"]._jdf.queryExecution().executedPlan().toString()
            )
        return original_sql(session, query, **kwargs)

    warehouse = new_warehouse(**layout)
    original_sql = SparkSession.sql
    plans = {}
    monkeypatch.setattr(SparkSession, "sql", spy_sql)
    rows = [make_raw_match(match_id, goals=[make_goal(5, 7)]) for match_id in range(3)]
    with start_run(warehouse, "setup") as run:
        import_raw(run, lambda name: make_df(spark, name, rows), ["raw_matches"])
        build_marts(run, marts=["fct_match_events"])
    assert values(warehouse.read("fct_match_events"), "match_id") == [0, 1, 2]
    for name in ("raw_matches", "fct_match_events"):
        assert ("Exchange" in plans[warehouse.table(name).identifier]) == is_shuffled


def test_detects_duplicate_keys_by_hash(spark):
    (uniqueness_check,) = (
        check for check in get_publish_checks("fct_match_events") if check.is_uniqueness
    )
    assert may_have_duplicates(
        make_df(spark, "event_id string", [("a",), ("b",), ("a",)]), uniqueness_check
    )
    assert not may_have_duplicates(
        make_df(spark, "event_id string", [("a",), ("b",), (None,), (None,)]),
        uniqueness_check,
    )
