"""K-means for a small number of standardised features, with deterministic initialisation.

A single run can converge to a poor local optimum, and restarts on the full dataset are expensive. Rows
are therefore first aggregated into a grid of at most 64,000 cells. The restarts run on that summary, and the
lowest-cost result is refined with Lloyd's algorithm on the full dataset.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Row

from touchline.functions.literals import literal, literal_list
from touchline.operators.frames import aggregate, derive

# Maximum cell count across all features. Bins widen away from the mean, and outliers are clamped to the edge bins.
_GRID_CELLS = 64_000
_GRID_RADIUS = 4.0

_NUM_RESTARTS = 64
_DISTANCE_EPSILON = 1e-20

Point = list[float]


def standardise(rows: DataFrame, features: Sequence[str]) -> list[str]:
    """Return SQL expressions that scale each feature to mean 0 and variance 1. A constant feature becomes 0."""
    stats_exprs = (
        f"array(avg({name}), stddev_pop({name}), max({name}) - min({name}))"
        for name in features
    )
    return [
        f"(({name} - {literal(mean)}) / {literal(stddev)})" if value_range else "0D"
        for name, (mean, stddev, value_range) in zip(
            features, rows.selectExpr(*stats_exprs).first()
        )
    ]


def with_clusters(
    rows: DataFrame,
    features: Sequence[str],
    num_clusters: int,
    key: str,
    tolerance: float = 1e-3,
) -> DataFrame:
    """Add ``cluster_id``, numbered from 0 in order of each cluster's minimum ``key``.

    Iteration stops once the relative cost reduction is at most ``tolerance``, which is guaranteed because
    the cost never increases. There are fewer than ``num_clusters`` clusters only if there are fewer distinct
    points. ``rows`` is scanned once per iteration, so pass a checkpointed DataFrame.
    """
    scaled_columns = [f"_axis_{index}" for index in range(len(features))]
    points = derive(rows, **dict(zip(scaled_columns, standardise(rows, features))))
    centres = _choose_initial_centres(points, scaled_columns, num_clusters)
    if not centres:
        return derive(rows, cluster_id="0L")

    previous_cost = float("inf")
    while True:
        assignments = _assign_clusters(points, scaled_columns, centres)
        cluster_stats = _describe_clusters(assignments, scaled_columns, key)
        centres = [row.centre for row in cluster_stats]
        cost = sum(row.cost for row in cluster_stats)
        max_distance, *farthest_point = max(row.farthest for row in cluster_stats)
        if len(cluster_stats) < num_clusters and max_distance > _DISTANCE_EPSILON:
            centres.append(farthest_point)
        elif cost >= previous_cost * (1 - tolerance):
            break
        previous_cost = cost
    cluster_id_sql = f"array_position(array({literal_list(row.nearest for row in cluster_stats)}), nearest) - 1"
    return assignments.selectExpr(*rows.columns, f"{cluster_id_sql} AS cluster_id")


def _assign_clusters(
    points: DataFrame, scaled_columns: list[str], centres: list[Point]
) -> DataFrame:
    """Add the 1-based index of each point's ``nearest`` centre and the squared ``distance`` to it."""

    def squared_distance_sql(centre: Point) -> str:
        return " + ".join(
            f"pow({column} - {literal(value)}, 2)"
            for column, value in zip(scaled_columns, centre)
        )

    with_distances = derive(
        points, distances=f"array({', '.join(map(squared_distance_sql, centres))})"
    )
    return derive(
        with_distances,
        distance="array_min(distances)",
        nearest="array_position(distances, array_min(distances))",
    )


def _describe_clusters(
    assignments: DataFrame, scaled_columns: list[str], key: str
) -> list[Row]:
    """Collect statistics for each non-empty cluster, ordered by minimum key."""
    cluster_stats = aggregate(
        assignments,
        ["nearest"],
        centre=_centroid_sql(scaled_columns),
        cost="sum(distance)",
        farthest=f"max(array(distance, {', '.join(scaled_columns)}))",
        least_key=f"min({key})",
    )
    return sorted(cluster_stats.collect(), key=lambda row: row.least_key)


def _centroid_sql(scaled_columns: list[str]) -> str:
    return f"array({', '.join(f'avg({column})' for column in scaled_columns)})"


def _choose_initial_centres(
    points: DataFrame, scaled_columns: list[str], num_clusters: int
) -> list[Point]:
    grid_columns = scaled_columns[: _GRID_CELLS.bit_length() - 1]
    bins_per_half_axis = int(_GRID_CELLS ** (1 / len(grid_columns)) + 1e-9) // 2
    bin_exprs = (
        f"floor(asinh({column}) * {bins_per_half_axis / _GRID_RADIUS})"
        for column in grid_columns
    )
    cell_sql = ", ".join(
        f"least(greatest({expr}, {-bins_per_half_axis}), {bins_per_half_axis - 1})"
        for expr in bin_exprs
    )
    cells = aggregate(
        derive(points, cell=f"array({cell_sql})"),
        ["cell"],
        mean=_centroid_sql(scaled_columns),
        weight="count(*)",
    )
    cell_stats = sorted(cells.collect())
    if len(cell_stats) <= num_clusters:
        return [row.mean for row in cell_stats]
    means = np.array([row.mean for row in cell_stats])
    weights = np.array([row.weight for row in cell_stats])
    rng = np.random.default_rng(0)
    runs = (
        _weighted_k_means(means, weights, num_clusters, rng)
        for _ in range(_NUM_RESTARTS)
    )
    return min(runs, key=lambda run: run[0])[1].tolist()


def _weighted_k_means(
    points: np.ndarray, weights: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> tuple[float, np.ndarray]:
    """Run weighted k-means++ once on the grid summary and return the cost and centres."""

    def squared_distances(centres: np.ndarray) -> np.ndarray:
        return ((points[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)

    seed_indices, sampling_weights = [], weights
    for _ in range(num_clusters):
        seed_indices.append(
            rng.choice(len(points), p=sampling_weights / sampling_weights.sum())
        )
        sampling_weights = weights * squared_distances(points[seed_indices]).min(axis=1)
    centres, labels = points[seed_indices], None
    while True:
        previous_labels = labels
        labels = squared_distances(centres).argmin(axis=1)
        if np.array_equal(previous_labels, labels):
            break
        for cluster in np.unique(labels):
            centres[cluster] = np.average(
                points[labels == cluster], axis=0, weights=weights[labels == cluster]
            )
    return float(weights @ squared_distances(centres).min(axis=1)), centres
