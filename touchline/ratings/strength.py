"""Team strength across competitions: points per match, adjusted for opponent strength."""

import math

from pyspark.sql import DataFrame

from touchline.functions.literals import literal, literal_list
from touchline.models.results import explode_team_results
from touchline.operators.frames import aggregate
from touchline.operators.joins import join_on
from touchline.scratch import Scratch, checkpoint

OPPONENT_WEIGHT = 0.5

_STATE_COLUMNS = ("matches", "points_per_match", "strength", "step")
_CHECKPOINT_INTERVAL = 6


def team_strength(fct_matches: DataFrame, tolerance: float = 1e-13) -> DataFrame:
    """Solve ``strength = points_per_match + 0.5 * opponent_strength`` for all teams at once.

    ``opponent_strength`` is the mean over the team's matches. Each iteration is one join and one
    aggregation over the team-opponent pairs. The number of iterations depends only on ``tolerance``,
    not on the data size.
    """
    step_sizes = _chebyshev_step_sizes(tolerance)
    weight = literal(OPPONENT_WEIGHT)
    pairs = aggregate(
        explode_team_results(fct_matches),
        ["team_id", "opponent_id"],
        meetings="count(*)",
        points="sum(points)",
    )
    with Scratch(fct_matches.sparkSession) as scratch:
        pairs = scratch.save(pairs)
        teams = aggregate(
            pairs,
            ["team_id"],
            matches="sum(meetings)",
            points_per_match="sum(points) / sum(meetings)",
        )
        state = scratch.save(
            teams.selectExpr(
                "*", f"points_per_match / (1 - {weight}) AS strength", "0 AS step"
            )
        )
        # Self-loops pass each team's own state through the join, so an iteration reads the state only once.
        self_loops = state.selectExpr(
            "team_id", "team_id AS opponent_id", "0L AS meetings"
        )
        edges = pairs.drop("points").unionByName(self_loops)
        for step in range(1, len(step_sizes) + 1):
            state = _update_strengths(edges, state, step_sizes)
            if step % _CHECKPOINT_INTERVAL == 0 and step < len(step_sizes):
                state = scratch.save(state)
        opponent_strength = (
            f"(strength - points_per_match) / {weight} AS opponent_strength"
        )
        return checkpoint(
            state.selectExpr(
                "team_id", "matches", "points_per_match", opponent_strength, "strength"
            )
        )


def _update_strengths(
    edges: DataFrame, state: DataFrame, step_sizes: list[float]
) -> DataFrame:
    """Run one iteration, updating each team's strength from its opponents' current strengths."""
    aggregated = aggregate(
        join_on(
            edges, state.withColumnRenamed("team_id", "opponent_id"), ["opponent_id"]
        ),
        ["team_id"],
        opposition="sum(meetings * strength)",
        **{name: f"max(if(meetings = 0, {name}, NULL))" for name in _STATE_COLUMNS},
    )
    residual = f"points_per_match + {literal(OPPONENT_WEIGHT)} * opposition / matches - strength"
    return aggregated.selectExpr(
        "team_id",
        "matches",
        "points_per_match",
        f"strength + array({literal_list(step_sizes)})[step] * ({residual}) AS strength",
        "step + 1 AS step",
    )


def _chebyshev_step_sizes(tolerance: float) -> list[float]:
    """Return step sizes that scale the error by at most ``tolerance``, in half the steps of fixed-point iteration.

    Match counts are symmetric, so the system's eigenvalues are real and within ``OPPONENT_WEIGHT`` of 1.
    The optimal step sizes are the reciprocals of that interval's Chebyshev nodes.
    """
    num_steps = math.ceil(math.acosh(1 / tolerance) / math.acosh(1 / OPPONENT_WEIGHT))
    return [
        1 / (1 + OPPONENT_WEIGHT * math.cos(math.pi * (2 * step + 1) / (2 * num_steps)))
        for step in range(num_steps)
    ]
