"""Spherical-cap filters from random product codes, after Becker, Ducas, Gama and Laarhoven (SODA 2016)."""

import math
from dataclasses import dataclass, replace

import numpy as np

# Shorter vectors are embedded in this many dimensions, so that each block is large enough for its codewords.
_MIN_DIMENSIONS = 64

# Enough filter directions per vector to make collisions between unrelated vectors rare.
_DIRECTIONS_PER_VECTOR = 400
_MAX_CODEWORDS = 1024
_TRIAL_PAIRS, _TRIAL_CODES = 512, 32


@dataclass(frozen=True)
class ProductCodes:
    """Parameters for independent product codes, each with ``words ** blocks`` implicit filter directions.

    Each code randomly rotates the space and splits it into ``blocks``. A direction concatenates one random
    codeword from each block. Caps are sized so that a vector lies in ``list_size`` caps per code on average.
    """

    codes: int
    blocks: int
    words: int
    list_size: float = 1.25
    seed: int = 0

    @classmethod
    def design(
        cls, num_vectors: int, min_cosine: float, miss_rate: float
    ) -> "ProductCodes":
        """Choose codes so that a pair at exactly ``min_cosine`` shares no filter with probability ``miss_rate``.

        The direction count scales with ``num_vectors``, keeping random collisions per vector nearly constant.
        The number of codes is derived from the simulated per-code collision rate of random pairs at that
        similarity. The estimate is conservative for higher dimensions.
        """
        num_directions = _DIRECTIONS_PER_VECTOR * max(num_vectors, 1)
        num_blocks = max(3, math.ceil(math.log(num_directions, _MAX_CODEWORDS)))
        trial = cls(
            _TRIAL_CODES, num_blocks, math.ceil(num_directions ** (1 / num_blocks))
        )
        planes = np.linalg.qr(
            np.random.default_rng(1).standard_normal((_TRIAL_PAIRS, _MIN_DIMENSIONS, 2))
        )[0]
        decoder = ProductCodeDecoder(trial, _MIN_DIMENSIONS)
        pair_coords = ([1, 0], [min_cosine, math.sqrt(1 - min_cosine**2)])
        left_caps, right_caps = (
            set(zip(*decoder.list_decode(planes @ coords))) for coords in pair_coords
        )
        collisions = len(
            {
                (pair, cap // trial.words**num_blocks)
                for pair, cap in left_caps & right_caps
            }
        )
        if collisions < 100:
            raise ValueError(
                f"A cosine of {min_cosine} is too low to filter {num_vectors} vectors by."
            )
        collision_prob = (collisions - 2 * math.sqrt(collisions)) / (
            _TRIAL_PAIRS * _TRIAL_CODES
        )
        return replace(
            trial, codes=math.ceil(math.log(miss_rate) / math.log(1 - collision_prob))
        )


class ProductCodeDecoder:
    """List decoder for vectors of a fixed dimension. Codes share a rotation and codewords; each permutes the axes."""

    def __init__(self, codes: ProductCodes, dimensions: int):
        rng = np.random.default_rng(codes.seed)
        block_size = math.ceil(max(dimensions, _MIN_DIMENSIONS) / codes.blocks)
        num_axes = codes.blocks * block_size
        self.rotation = np.linalg.qr(rng.standard_normal((num_axes, dimensions)))[0].T
        self.orders = rng.permuted(
            np.tile(np.arange(num_axes), (codes.codes, 1)), axis=1
        )
        self.signs = rng.choice(np.float32([-1, 1]), (codes.codes, num_axes))
        self.words = rng.standard_normal(
            (codes.blocks, block_size, codes.words), np.float32
        )
        self.words /= np.linalg.norm(self.words, axis=1, keepdims=True) * math.sqrt(
            codes.blocks
        )

        thresholds = np.linspace(1, -1, 200_001)
        cumulative_mass = np.cumsum((1 - thresholds**2) ** ((num_axes - 3) / 2))
        cap_fraction = codes.list_size / codes.words**codes.blocks
        self.threshold = float(
            thresholds[
                np.searchsorted(
                    cumulative_mass[:-1], cap_fraction * cumulative_mass[-1]
                )
            ]
        )

    def list_decode(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return row indices and filter IDs for all vector-direction pairs whose inner product meets the threshold.

        The best codeword of each block determines a vector's slack above the threshold. Directions are built
        block by block, pruning codewords that exceed the remaining slack, so every prefix leads to a match.
        """
        num_blocks, block_size, num_codewords = self.words.shape
        rotated = (unit_vectors @ self.rotation).astype(np.float32)
        matched_rows = []
        matched_filters = []
        for code, (permutation, signs) in enumerate(zip(self.orders, self.signs)):
            scores = (rotated.take(permutation, axis=1) * signs).reshape(
                -1, num_blocks, block_size
            ).swapaxes(0, 1) @ self.words
            max_scores = scores.max(axis=2)
            slack = max_scores.sum(axis=0) - self.threshold
            rows = np.flatnonzero(slack >= 0)
            slack = slack[rows]
            filters = np.full(len(rows), code)
            for block in range(num_blocks):
                remaining_slack = (slack - max_scores[block, rows])[:, None] + scores[
                    block, rows
                ]
                prefixes, codewords = np.nonzero(remaining_slack >= 0)
                rows = rows[prefixes]
                slack = remaining_slack[prefixes, codewords]
                filters = filters[prefixes] * num_codewords + codewords
            matched_rows.append(rows)
            matched_filters.append(filters)
        return np.concatenate(matched_rows), np.concatenate(matched_filters)
