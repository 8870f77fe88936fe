"""Near-duplicate vector detection: assign spherical-cap filters, join on them and verify the candidate pairs."""

import math
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from touchline.functions.literals import literal
from touchline.llm.expressions import let
from touchline.llm.frames import salted_join
from touchline.llm.product_codes import ProductCodeDecoder, ProductCodes
from touchline.operators.frames import aggregate, derive
from touchline.operators.graphs import connected_components
from touchline.operators.joins import join_on
from touchline.scratch import Scratch, keep

_VECTOR_BATCH_SIZE = 512

_UNIT_VECTOR_EXPR = let(
    "if(norm > 0 AND NOT isnan(norm), transform(scaled, x -> x / norm), NULL)",
    peak="array_max(transform(embedding, x -> abs(CAST(x AS DOUBLE))))",
    scaled="transform(embedding, x -> try_divide(CAST(x AS DOUBLE), peak))",
    norm="sqrt(aggregate(scaled, 0D, (total, x) -> total + x * x))",
)


def find_near_duplicate_vectors(
    vectors: DataFrame,
    min_cosine: float = 0.93,
    miss_rate: float = 1e-4,
    block_size: int = 1024,
) -> DataFrame:
    """Link ``(vec_id, embedding, label)`` rows with the same label and cosine similarity of at least ``min_cosine``.

    Each vector is assigned to every filter whose spherical cap contains it, and pairs that share a filter are
    verified in double precision. To verify each pair only once, each vector is placed in the cell of its most
    populated filter, cells that share a filter are joined, and their vectors are multiplied in blocks of about
    ``block_size``. Vectors within half the threshold angle of their cell's centroid are guaranteed to match, so
    they are counted without being compared, which keeps the cost linear for exact and near-exact duplicates.
    The product codes are sized for the largest label, so that a pair exactly at the threshold is missed with
    probability ``miss_rate`` and more similar pairs far less often.

    Returns one row per input row: ``vec_id``, ``n_links``, ``component_id`` (the minimum id in the connected
    component) and ``kept``. Vectors that are null, empty or zero, contain a null or non-finite element, or have
    a null label are never linked, nor are vectors of different dimensions. Duplicate rows link to each other.
    A row with a null id is kept if every id in its component is null. Other columns are ignored.
    """
    if not (0 < min_cosine <= 1 and 0 < miss_rate < 1):
        raise ValueError("min_cosine and miss_rate must lie between 0 and 1.")
    label_counts = aggregate(
        vectors.where("label IS NOT NULL"), ["label"], n_rows="count(*)"
    )
    codes = ProductCodes.design(
        label_counts.selectExpr("coalesce(max(n_rows), 0)").first()[0],
        min_cosine,
        miss_rate,
    )
    with Scratch(vectors.sparkSession) as scratch:
        nodes = vectors.selectExpr(
            "monotonically_increasing_id() AS node",
            "vec_id",
            "named_struct('label', label, 'dimensions', size(embedding)) AS space",
            f"if(label IS NULL, NULL, {_UNIT_VECTOR_EXPR}) AS unit",
        )
        nodes = scratch.save(
            nodes.withColumn("filters", _assign_filters("unit", codes))
        )
        members = scratch.save(
            _assign_cells(nodes.where("unit IS NOT NULL"), min_cosine, scratch)
        )
        cell_stats = scratch.save(
            aggregate(members, ["cell"], n_rows="count(*)", first_node="min(node)")
        )
        members_with_stats = salted_join(members, cell_stats, ["cell"], "node")
        core_links = members_with_stats.where("cell.is_core").selectExpr(
            "node", "n_rows - 1 AS links", "first_node AS other"
        )
        verified_links = _verify_candidate_pairs(
            _build_block_pairs(members_with_stats, block_size, scratch), min_cosine
        )
        links = scratch.save(core_links.unionByName(verified_links))

        components = connected_components(links.selectExpr("node AS a", "other AS b"))
        degrees = nodes.select("node", "vec_id").join(
            aggregate(links, ["node"], links="sum(links)"), "node", "left"
        )
        clustered = scratch.save(
            derive(
                degrees.join(components, "node", "left"),
                component="coalesce(component, node)",
            )
        )
        component_stats = aggregate(
            clustered.where("links > 0"),
            ["component"],
            n_rows="count(*)",
            least="min(vec_id)",
        )
        return keep(
            salted_join(
                clustered, scratch.save(component_stats), ["component"], "node", "left"
            ).selectExpr(
                "vec_id",
                "coalesce(links, 0) AS n_links",
                "coalesce(least, vec_id) AS component_id",
                "least IS NULL OR vec_id <=> least AS kept",
            )
        )


def _assign_filters(unit_vector_col: str, codes: ProductCodes) -> Column:
    """Return the ids of the filters that contain each unit vector, or an empty array for a null vector."""

    @arrow_udf("array<long>")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        get_decoder = lru_cache(maxsize=4)(partial(ProductCodeDecoder, codes))
        for vectors in batches:
            dims = vectors.value_lengths().fill_null(0).to_numpy()
            row_indices = [np.zeros(0, np.int64)]
            filter_ids = [np.zeros(0, np.int64)]
            for dim in np.unique(dims[dims > 0]).tolist():
                same_dim_rows = np.flatnonzero(dims == dim)
                for chunk in np.split(
                    same_dim_rows,
                    range(_VECTOR_BATCH_SIZE, len(same_dim_rows), _VECTOR_BATCH_SIZE),
                ):
                    matrix = vectors.take(chunk).flatten().to_numpy().reshape(-1, dim)
                    matched_rows, matched_filters = get_decoder(dim).list_decode(matrix)
                    row_indices.append(chunk[matched_rows])
                    filter_ids.append(matched_filters)
            order = np.argsort(row_indices := np.concatenate(row_indices))
            offsets = np.searchsorted(row_indices[order], np.arange(len(vectors) + 1))
            yield pa.ListArray.from_arrays(offsets, np.concatenate(filter_ids)[order])

    return decode(unit_vector_col)


def _assign_cells(nodes: DataFrame, min_cosine: float, scratch: Scratch) -> DataFrame:
    """Return the vectors that share a filter with another vector, with their ``shared`` filters and ``cell``."""
    node_caps = derive(
        nodes.selectExpr("node", "space", "explode(filters) AS cap"),
        cap="xxhash64(space, cap)",
    )
    shared_caps = scratch.save(
        aggregate(node_caps, ["cap"], n_rows="count(*)").where("n_rows > 1")
    )
    collisions = salted_join(node_caps, shared_caps, ["cap"], "node")
    assignments = aggregate(
        collisions,
        ["node"],
        home="max(struct(n_rows, cap)).cap",
        shared="collect_list(cap)",
    )
    members = scratch.save(
        nodes.select("node", "space", "unit").join(assignments, "node")
    )
    cell_keys = ["space", "home"]

    coordinates = members.selectExpr(*cell_keys, "posexplode(unit) AS (axis, x)")
    centroids = aggregate(
        aggregate(coordinates, [*cell_keys, "axis"], x="sum(x)", n_rows="count(*)"),
        cell_keys,
        n_rows="max(n_rows)",
        norm="sqrt(sum(x * x))",
        centre="sort_array(collect_list(struct(axis, x))).x",
    )
    dot_product = "aggregate(zip_with(unit, centre, (x, y) -> x * y), 0D, (total, x) -> total + x)"
    is_core = (
        f"{dot_product} > norm * {literal(math.cos(math.acos(min_cosine) / 2) + 1e-9)}"
    )
    return salted_join(members, scratch.save(centroids), cell_keys, "node").selectExpr(
        "node",
        "unit",
        "shared",
        f"named_struct('space', space, 'home', home, 'is_core', {is_core}) AS cell",
    )


def _build_block_pairs(
    members: DataFrame, block_size: int, scratch: Scratch
) -> DataFrame:
    """Return the pairs of vector blocks whose cells share a filter. A core cell is not paired with itself."""
    members = derive(members, blocks=f"ceil(n_rows / {block_size})")
    bucketed = derive(members, block="pmod(xxhash64(node), blocks)")
    blocks = aggregate(
        bucketed, ["cell", "block"], members="collect_list(struct(node, unit))"
    )
    blocks = scratch.save(
        blocks.selectExpr(
            "cell", "block", "members.node AS nodes", "flatten(members.unit) AS units"
        )
    )
    cell_caps = scratch.save(
        members.selectExpr("cell", "blocks", "explode(shared) AS cap").distinct()
    )

    def add_suffix(df: DataFrame, suffix: str) -> DataFrame:
        return df.withColumnsRenamed(
            {column: f"{column}_{suffix}" for column in df.columns if column != "cap"}
        )

    pairs = (
        join_on(add_suffix(cell_caps, "a"), add_suffix(cell_caps, "b"), ["cap"])
        .where(
            "cell_a.space = cell_b.space AND (cell_a < cell_b OR cell_a = cell_b AND NOT cell_a.is_core)"
        )
        .drop("cap")
        .distinct()
    )
    for side, first_block in (("a", "0"), ("b", "if(cell_a = cell_b, block_a, 0)")):
        exploded = pairs.selectExpr(
            "*", f"explode(sequence({first_block}, blocks_{side} - 1)) AS block_{side}"
        )
        pairs = join_on(
            exploded, add_suffix(blocks, side), [f"cell_{side}", f"block_{side}"]
        )
    return pairs.select("nodes_a", "units_a", "nodes_b", "units_b")


def _verify_candidate_pairs(pairs: DataFrame, min_cosine: float) -> DataFrame:
    """Return each matched ``node`` per block pair, with its match count (``links``) and component root (``other``)."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = [np.zeros((3, 0), np.int64)]
            for row in zip(*batch.columns):
                nodes_a, units_a, nodes_b, units_b = (
                    value.values.to_numpy() for value in row
                )
                adjacency = (
                    units_a.reshape(len(nodes_a), -1)
                    @ units_b.reshape(len(nodes_b), -1).T
                    >= min_cosine
                )
                if nodes_a[0] == nodes_b[0]:
                    adjacency = np.triu(adjacency, 1)
                if adjacency.any():
                    nodes = np.concatenate([nodes_a, nodes_b])
                    degrees = np.concatenate([adjacency.sum(1), adjacency.sum(0)])
                    results.append(
                        np.stack(
                            [nodes, degrees, nodes[_find_component_roots(adjacency)]]
                        )[:, degrees > 0]
                    )
            yield pa.record_batch(
                list(np.hstack(results)), names=["node", "links", "other"]
            )

    return pairs.mapInArrow(verify, "node long, links long, other long")


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the minimum index in each node's component of a bipartite graph, numbering rows before columns."""
    left, right = np.nonzero(adjacency)
    right = right + len(adjacency)
    root = np.arange(sum(adjacency.shape))
    while (unmerged := root[left] != root[right]).any():
        left, right = left[unmerged], right[unmerged]
        np.minimum.at(
            root,
            np.maximum(root[left], root[right]),
            np.minimum(root[left], root[right]),
        )
        while (root[root] != root).any():
            root = root[root]
    return root
