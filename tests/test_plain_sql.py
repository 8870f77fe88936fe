"""Tests that every query with reference SQL returns the same rows as that SQL on sample and adversarial data."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.builders import write_tables
from tests.comparison import assert_matches_sql
from touchline.queries import plain_sql
from touchline.queries.index import all_queries

QUERIES = all_queries()

# Queries that take a different code path on empty input.
EMPTY_TABLE_QUERIES = (
    "area_rollup",
    "build_marts_gated",
    "load_raw_incremental",
    "merge_fct_match_events",
    "quality_report",
    "refresh_competitions",
    "resolve_scopes",
    "results_rollup",
    "stream_team_totals",
    "team_components",
    "team_form",
)

CASES = [
    (name, data)
    for name in QUERIES
    if plain_sql.exists(name)
    for data in ("sample", "hostile")
]
CASES += [(name, "empty") for name in EMPTY_TABLE_QUERIES]


@pytest.fixture(scope="module")
def comparisons(request, spark, sample_dir, hostile_dir, tmp_path_factory):
    """Run the selected comparisons concurrently, since one query on tables this small leaves most cores idle."""
    data_dirs = {
        "sample": sample_dir,
        "hostile": hostile_dir,
        "empty": write_tables(tmp_path_factory.mktemp("empty")),
    }

    def run_comparison(name, data):
        assert_matches_sql(
            QUERIES[name](spark.newSession(), data_dirs[data]), name, data_dirs[data]
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    with ThreadPoolExecutor(max_workers=5) as pool:
        yield {
            (case["name"], case["data"]): pool.submit(run_comparison, **case)
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "data"), CASES)
def test_query_matches_reference_sql(comparisons, name, data):
    comparisons[name, data].result()
