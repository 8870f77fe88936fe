"""Tests comparing generic operators with simple or brute-force references, with groups spanning many partitions."""

import itertools
import random

import numpy as np
import pytest

from tests.builders import make_df, values
from tests.comparison import row_multiset
from touchline.operators.clustering import with_clusters
from touchline.operators.graphs import find_ancestors, connected_components
from touchline.operators.sorted_groups import number_rows, sort_groups

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture(params=[300, 9])
def skewed(request, spark):
    """Return skewed data with some null keys and values. With nine rows, blocks are smaller than the window frame."""
    choice = random.Random(request.param).choice
    rows = [
        (choice([1, 1, 1, 1, 2, 3, None]), step, choice([None, 1, 2, 50]))
        for step in range(request.param)
    ]
    return make_df(spark, "key bigint, step bigint, amount bigint", rows)


@pytest.mark.parametrize("function", ["sum", "max", "min"])
def test_running_aggregates_match_native_window(skewed, function):
    expected_df = skewed.selectExpr(
        "*", f"{function}(amount) OVER (PARTITION BY key ORDER BY step DESC) AS total"
    )
    assert row_multiset(
        sort_groups(skewed, ["key"], ["step DESC"])
        .running(function, total="amount")
        .rows()
    ) == row_multiset(expected_df)


def test_bounded_frames_match_native_window(skewed):
    window_exprs = {
        "recent": "collect_list(step) OVER ({group} ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)",
        "later": "lead(amount, 2) OVER ({group})",
    }
    expected_df = skewed.selectExpr(
        "*",
        *(
            sql.format(group="PARTITION BY key ORDER BY step")
            for sql in window_exprs.values()
        ),
    )
    assert row_multiset(
        sort_groups(skewed, ["key"], ["step"]).nearby(5, **window_exprs).rows()
    ) == row_multiset(expected_df)


def test_numbers_rows_globally_without_partition_keys(skewed):
    numbered_rows = values(
        number_rows(skewed, [], ["step"], "number"), "step", "number"
    )
    assert numbered_rows == [(step, step + 1) for step in range(skewed.count())]


def reference_components(edges):
    labels = {node: node for edge in edges for node in edge}
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def test_connected_components_of_long_chain_star_and_sparse_graph(spark):
    rng = random.Random(3)
    chain = rng.sample(range(-100, 200), 300)
    graphs = {
        1: list(itertools.pairwise(chain)),
        2: [(2**62 + 50, 2**62 + leaf) for leaf in range(120) if leaf != 50] * 2,
        3: [tuple(rng.sample(range(300), 2)) for _ in range(170)],
    }
    edges_df = make_df(
        spark,
        "graph bigint, a bigint, b bigint",
        [(graph_id, *edge) for graph_id in graphs for edge in graphs[graph_id]],
    )
    expected = sorted(
        (graph_id, *entry)
        for graph_id in graphs
        for entry in reference_components(graphs[graph_id]).items()
    )
    assert (
        values(connected_components(edges_df, ["graph"]), "graph", "node", "component")
        == expected
    )


def test_finds_ancestors_in_deep_chain_cycle_and_self_loop(spark):
    parents = {node: node - 1 for node in range(1, 20)} | {
        0: None,
        30: 31,
        31: 32,
        32: 30,
        33: 30,
        40: 40,
        41: 40,
    }
    expected = []
    for start in parents:
        path, node = [], start
        while node is not None and node not in path:
            path.append(node)
            node = parents[node]
        expected += [
            (start, ancestor, distance) for distance, ancestor in enumerate(path)
        ]
    edges_df = make_df(spark, "node bigint, parent bigint", list(parents.items()))
    assert values(find_ancestors(edges_df), "node", "ancestor", "distance") == sorted(
        expected
    )


def cluster_points(spark, points, num_clusters):
    df = make_df(
        spark,
        "id bigint, x double, y double, z double",
        [(point_id, *point) for point_id, point in enumerate(points)],
    )
    return np.array(
        [
            label
            for _, label in values(
                with_clusters(df, ["x", "y", "z"], num_clusters, "id"),
                "id",
                "cluster_id",
            )
        ]
    )


def within_cluster_sum_of_squares(points, labels):
    return sum(
        ((points[labels == label] - points[labels == label].mean(axis=0)) ** 2).sum()
        for label in set(labels)
    )


@pytest.mark.parametrize("seed", [0, 1])
def test_clustering_cost_is_near_brute_force_optimum(spark, seed):
    points = np.random.default_rng(seed).normal(size=(8, 3)) * [1, 10, 100]
    scaled = (points - points.mean(axis=0)) / points.std(axis=0)
    optimal_cost = min(
        within_cluster_sum_of_squares(scaled, np.array((0, *rest)))
        for rest in itertools.product(range(4), repeat=7)
    )
    labels = cluster_points(spark, points.tolist(), 4)
    assert within_cluster_sum_of_squares(scaled, labels) <= 1.05 * optimal_cost
    assert list(dict.fromkeys(labels)) == [0, 1, 2, 3]


def test_returns_fewer_clusters_only_with_too_few_distinct_points(spark):
    assert cluster_points(spark, [(0.1, 0.1, 0.1)] * 3, 4).tolist() == [0, 0, 0]
    assert cluster_points(
        spark, [(9.0, 0.1, 1.0), (0.0, 0.1, 1.0), (9.0, 0.1, 1.0)], 4
    ).tolist() == [0, 1, 0]
    close_points = [
        (0.0, 0.0, 0.0),
        (1e-5, 0.0, 0.0),
        (3e-5, 0.0, 0.0),
        (9.0, 0.0, 0.0),
        (0.0, 0.0, 0.0),
    ]
    assert cluster_points(spark, close_points, 4).tolist() == [0, 1, 2, 3, 0]


def test_clustering_supports_any_number_of_features(spark):
    feature_cols = [f"x{i}" for i in range(17)]
    df = spark.range(30).selectExpr(
        "id",
        *(
            f"10 * (id % 3) + sin(id * {n}) AS {name}"
            for n, name in enumerate(feature_cols)
        ),
    )
    assert values(with_clusters(df, feature_cols, 3, "id"), "id", "cluster_id") == [
        (n, n % 3) for n in range(30)
    ]
