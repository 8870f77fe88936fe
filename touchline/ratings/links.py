"""Connected components of teams linked by played matches. Ratings are only comparable within a component."""

from pyspark.sql import DataFrame

from touchline.models.results import filter_played_matches
from touchline.operators.frames import aggregate
from touchline.operators.graphs import connected_components
from touchline.operators.joins import join_on


def team_components(fct_matches: DataFrame) -> DataFrame:
    """Return each team's component id (the smallest team id in the component) and component size."""
    components = connected_components(
        filter_played_matches(fct_matches).selectExpr(
            "home_team_id AS a", "away_team_id AS b"
        )
    )
    with_sizes = join_on(
        components,
        aggregate(components, ["component"], component_size="count(*)"),
        ["component"],
    )
    return with_sizes.selectExpr(
        "node AS team_id", "component AS component_id", "component_size"
    )
