"""Cluster teams into playing styles by goals scored, goals conceded and cards per match."""

from pyspark.sql import DataFrame

from touchline.models.results import explode_team_results
from touchline.operators.clustering import with_clusters
from touchline.operators.frames import aggregate, derive
from touchline.scratch import checkpoint

_FEATURES = {
    "scored_per_match": "avg(scored)",
    "conceded_per_match": "avg(conceded)",
    "cards_per_match": "avg(cards)",
}


def team_styles(current_matches: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Return each team's three per-match averages and the ``cluster_id`` of its playing style."""
    with_cards = derive(
        explode_team_results(current_matches),
        cards="size(filter(bookings, card -> card.team_id = team_id))",
    )
    return with_clusters(
        checkpoint(aggregate(with_cards, ["team_id"], **_FEATURES)),
        list(_FEATURES),
        num_clusters,
        "team_id",
    )
