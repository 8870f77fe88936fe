"""Connected components and transitive closure of ancestors, in a logarithmic number of iterations."""

from collections.abc import Iterator, Sequence
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from touchline.operators.frames import aggregate
from touchline.operators.joins import join_on
from touchline.scratch import Scratch, checkpoint

# Number of Arrow batches a task holds in memory at once: two million edges at the default batch size.
_BATCHES_PER_CHUNK = 200


def connected_components(edges: DataFrame, group_keys: Sequence[str] = ()) -> DataFrame:
    """Label each ``node`` of the undirected edges ``(a, b)`` with the minimum node id in its component.

    Each value of ``group_keys``, which must not be null, defines a separate graph. Self-loops are
    ignored. Edges are first contracted into stars within each partition. Stars are then merged across
    partitions with the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), implemented as aggregations and joins so that no task needs all
    neighbours of a node.
    """
    parent_edges = edges.where("a != b").selectExpr(
        *group_keys, "greatest(a, b) AS node", "least(a, b) AS parent"
    )
    with Scratch(edges.sparkSession) as scratch:
        stars = scratch.save(
            _contract_local_components(parent_edges.distinct(), group_keys)
        )
        while not _is_star_forest(stars, group_keys):
            parent_edges = _small_star(
                scratch.save(_large_star(stars, group_keys)), group_keys
            )
            stars = scratch.save(
                _contract_local_components(parent_edges.distinct(), group_keys)
            )
        components = stars.selectExpr(
            *group_keys, "explode(array(node, parent)) AS node", "parent AS component"
        )
        return checkpoint(components.distinct())


def _contract_local_components(
    edges: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    """Link each node to the minimum node reachable within its chunk. Range partitioning co-locates nearby ids."""
    group_columns = list(group_keys)

    def contract_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
            endpoints = pd.concat(chunk).melt(
                id_vars=group_columns, value_vars=["node", "parent"], value_name="id"
            )
            grouped = endpoints.groupby([*group_columns, "id"])
            nodes = grouped.size().index.to_frame(index=False)
            left, right = np.split(grouped.ngroup().to_numpy(), 2)
            root = np.arange(len(nodes))
            while (root[left] != root[right]).any():
                np.minimum.at(
                    root,
                    np.maximum(root[left], root[right]),
                    np.minimum(root[left], root[right]),
                )
                while (root[root] != root).any():
                    root = root[root]
            stars = nodes.rename(columns={"id": "node"}).assign(
                parent=nodes["id"].to_numpy()[root]
            )
            yield stars[stars["node"] != stars["parent"]]

    return edges.repartitionByRange(*group_columns, "parent", "node").mapInPandas(
        contract_partition, edges.schema
    )


def _is_star_forest(edges: DataFrame, group_keys: Sequence[str]) -> bool:
    """Return whether every node with a parent has exactly one edge."""
    endpoints = edges.selectExpr(
        *group_keys, "stack(2, node, true, parent, false) AS (node, is_child)"
    )
    node_degrees = aggregate(
        endpoints, [*group_keys, "node"], links="count(*)", is_child="bool_or(is_child)"
    )
    return node_degrees.where("is_child AND links > 1").isEmpty()


def _get_min_parents(edges: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    return aggregate(edges, [*group_keys, "node"], least="min(parent)")


def _large_star(edges: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Reattach each node's children to its minimum parent."""
    grandparents = _get_min_parents(edges, group_keys).withColumnRenamed(
        "node", "parent"
    )
    joined = join_on(edges, grandparents, [*group_keys, "parent"], "left")
    return joined.selectExpr(*group_keys, "node", "coalesce(least, parent) AS parent")


def _small_star(edges: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Attach each node and its other parents to its minimum parent."""
    joined = join_on(edges, _get_min_parents(edges, group_keys), [*group_keys, "node"])
    return joined.selectExpr(
        *group_keys, "if(parent = least, node, parent) AS node", "least AS parent"
    )


def find_ancestors(edges: DataFrame) -> DataFrame:
    """Return the transitive closure ``(node, ancestor, distance)``, given one ``(node, parent)`` edge per node.

    Every node is its own ancestor at distance 0, and a null parent marks a root. Each iteration doubles
    the distance covered. Cyclic input also terminates, because it eventually yields no new pairs.
    """
    base_paths = edges.selectExpr(
        "node", "stack(2, node, 0L, parent, 1L) AS (ancestor, distance)"
    )
    paths = checkpoint(
        base_paths.where("ancestor IS NOT NULL AND (distance = 0 OR ancestor != node)")
    )
    depth = 1
    while not (frontier := paths.where(f"distance = {depth}")).isEmpty():
        extensions = paths.selectExpr(
            "node AS via", "ancestor", f"distance + {depth} AS distance"
        )
        new_paths = join_on(
            frontier.selectExpr("node", "ancestor AS via"), extensions, ["via"]
        ).drop("via")
        paths = checkpoint(
            aggregate(
                paths.unionByName(new_paths),
                ["node", "ancestor"],
                distance="min(distance)",
            )
        )
        depth *= 2
    return paths
