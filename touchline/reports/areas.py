"""Reports on the area hierarchy and its rollup totals."""

from pyspark.sql import DataFrame

from touchline.operators.frames import aggregate
from touchline.operators.graphs import find_ancestors
from touchline.operators.joins import join_on, join_dimension
from touchline.operators.versions import newest
from touchline.scratch import checkpoint

_COUNT_COLUMNS = ("competitions", "teams", "matches")


def area_hierarchy(stg_areas: DataFrame) -> DataFrame:
    """Build a closure table pairing each area with itself and its ancestors. Orphaned areas become roots."""
    areas = newest(stg_areas, "area_id").selectExpr("area_id", "name", "parent_area_id")
    stored_ids = stg_areas.selectExpr("area_id").distinct()
    tree = checkpoint(
        join_dimension(areas, "parent_area_id", stored_ids, "area_id", parent="area_id")
    )
    ancestors = find_ancestors(tree.selectExpr("area_id AS node", "parent"))
    enriched = join_dimension(
        ancestors,
        "ancestor",
        tree,
        "area_id",
        ancestor_name="name",
        is_root="parent IS NULL",
    )
    return enriched.selectExpr(
        "node AS area_id",
        "ancestor AS ancestor_id",
        "ancestor_name",
        "distance",
        "is_root",
    )


def area_rollup(
    stg_areas: DataFrame,
    dim_competitions: DataFrame,
    dim_teams: DataFrame,
    fct_matches: DataFrame,
) -> DataFrame:
    """Count the areas, competitions, teams and matches in each area, including its descendants.

    Counts are pre-aggregated, so only one row per area is joined to the hierarchy.
    """
    match_counts = aggregate(fct_matches, ["competition_id"], matches="count(*)")
    competitions = join_on(dim_competitions, match_counts, ["competition_id"], "left")
    entity_counts = competitions.selectExpr(
        "area_id", "1 AS competitions", "matches"
    ).unionByName(
        dim_teams.selectExpr("area_id", "1 AS teams"), allowMissingColumns=True
    )
    area_counts = aggregate(
        entity_counts,
        ["area_id"],
        **{column: f"sum({column})" for column in _COUNT_COLUMNS},
    )
    hierarchy_counts = join_on(
        area_hierarchy(stg_areas), area_counts, ["area_id"], "left"
    )
    return aggregate(
        hierarchy_counts.selectExpr(
            "ancestor_id AS area_id", "ancestor_name AS name", *_COUNT_COLUMNS
        ),
        ["area_id", "name"],
        areas="count(*)",
        **{column: f"coalesce(sum({column}), 0)" for column in _COUNT_COLUMNS},
    )
