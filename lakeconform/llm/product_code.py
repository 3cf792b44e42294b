"""Spherical-cap filters whose directions form a random product code (Becker, Ducas, Gama and Laarhoven, 2016).

A direction concatenates one short codeword per block of coordinates. A few thousand codewords thus define billions of
directions, and the caps that contain a vector can be enumerated without scanning the rest.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import acos, ceil, cos, log

import numpy as np

from lakeconform.llm.arrays import mix64, lengths_to_row_indices, concat_ranges

_NUM_BLOCKS = 3
# Shorter vectors are zero-padded to this dimension to allow enough distinct directions.
_MIN_DIMENSION = 48
# Caps within a code overlap heavily, so many sparse codes reach a target recall with fewer caps than a few dense ones.
_CAPS_PER_CODE = 2
# Expected fraction of a vector's caps that also contain an unrelated vector.
_RANDOM_COLLISION_RATE = 0.02
_TRIAL_PAIRS = 1_000


@dataclass(frozen=True)
class ProductCode:
    # Codewords per block, with the code's random rotation already applied.
    codewords: np.ndarray
    height: float

    @classmethod
    def random(cls, dimension: int, size: int, height: float, seed: int) -> ProductCode:
        rng = np.random.default_rng(seed)
        rotation = np.linalg.qr(rng.normal(size=(dimension, dimension)))[0].reshape(
            _NUM_BLOCKS, -1, dimension
        )
        codewords = unit(
            rng.normal(size=(_NUM_BLOCKS, size, dimension // _NUM_BLOCKS))
        ) / np.sqrt(_NUM_BLOCKS)
        return cls((codewords @ rotation).astype(np.float32), height)

    def decode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return ``(row, direction)`` for every direction whose dot product with a unit vector is at least ``height``.

        Directions are built block by block, pruning any prefix that can no longer reach ``height``.
        """
        size = self.codewords.shape[1]
        products = (
            vectors.astype(np.float32) @ self.codewords[..., : vectors.shape[1]].mT
        )
        max_products = products.max(2)
        slack = (max_products.sum(0) - self.height).astype(np.float64)
        rows = np.flatnonzero(slack >= 0)
        directions = np.zeros(len(rows), np.int64)
        remaining_slack = slack[rows]
        for block in range(_NUM_BLOCKS):
            row, codeword = np.nonzero(
                products[block] >= (max_products[block] - slack)[:, None]
            )
            loss = (max_products[block][row] - products[block][row, codeword]).astype(
                np.float64
            )
            # Losses are below 4, so this composite key sorts by row and then by loss.
            order = np.argsort(keys := 4 * row + loss)
            starts = np.searchsorted(keys[order], 4 * rows)
            feasible_counts = (
                np.searchsorted(keys[order], 4 * rows + remaining_slack, "right")
                - starts
            )
            parent = lengths_to_row_indices(feasible_counts)
            selected = order[concat_ranges(starts, feasible_counts)]
            rows = rows[parent]
            directions = directions[parent] * size + codeword[selected]
            remaining_slack = np.maximum(remaining_slack[parent] - loss[selected], 0)
        return rows, directions


@dataclass(frozen=True)
class CapFilters:
    """Parameters for a set of independent product codes, which are regenerated from their seeds on demand."""

    dimension: int
    size: int
    height: float
    count: int

    @classmethod
    def tuned(
        cls, dimension: int, num_vectors: int, min_cosine: float, recall: float
    ) -> CapFilters:
        """Size the caps for ``num_vectors`` and choose enough codes to reach ``recall`` on pairs at ``min_cosine``.

        Per-code recall is estimated on random pairs. Each code is randomly rotated, so the estimate holds for any data.
        """
        dimension = _NUM_BLOCKS * ceil(max(dimension, _MIN_DIMENSION) / _NUM_BLOCKS)
        heights = np.linspace(1, -1, 20_001)
        area = np.cumsum((1 - heights**2) ** ((dimension - 3) / 2))
        area /= area[-1]
        # A cap much narrower than the angle between two similar vectors would rarely contain both.
        is_feasible = (area >= _RANDOM_COLLISION_RATE / max(num_vectors, 100)) & (
            heights <= max(cos(1.8 * acos(min_cosine)), 0.3)
        )
        height_idx = is_feasible.argmax()
        size = ceil((_CAPS_PER_CODE / area[height_idx]) ** (1 / _NUM_BLOCKS))
        height = float(heights[height_idx])

        rng = np.random.default_rng(0)
        anchors, orthogonal = unit(rng.normal(size=(2, _TRIAL_PAIRS, dimension)))
        orthogonal = unit(
            orthogonal - anchors * (anchors * orthogonal).sum(1, keepdims=True)
        )
        neighbours = min_cosine * anchors + np.sqrt(1 - min_cosine**2) * orthogonal
        trial_code = ProductCode.random(dimension, size, height, seed=1)
        anchor_caps, neighbour_caps = (
            set(zip(*trial_code.decode(side), strict=True))
            for side in (anchors, neighbours)
        )
        recall_per_code = (
            len({row for row, _ in anchor_caps & neighbour_caps}) + 1
        ) / (_TRIAL_PAIRS + 2)
        return cls(
            dimension, size, height, ceil(log(1 - recall) / log(1 - recall_per_code))
        )

    def codes(self) -> list[ProductCode]:
        return [
            ProductCode.random(self.dimension, self.size, self.height, seed + 1)
            for seed in range(self.count)
        ]


def assign_caps(
    vectors: np.ndarray, codes: list[ProductCode]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``(row, cap)`` assignments across all ``codes``, identifying each cap by a 64-bit id."""
    decoded = [code.decode(vectors) for code in codes]
    cap_ids = [
        mix64(directions * len(codes) + code_idx)
        for code_idx, (_, directions) in enumerate(decoded)
    ]
    return np.concatenate([rows for rows, _ in decoded]), np.concatenate(cap_ids)


def unit(vectors: np.ndarray) -> np.ndarray:
    """L2-normalise non-zero vectors without overflow."""
    vectors = vectors / np.abs(vectors).max(-1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)
