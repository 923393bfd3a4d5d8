"""Multiprobe cross-polytope LSH (Andoni, Indyk, Laarhoven, Razenshteyn, Schmidt, 2015).

Each vector is pseudo-randomly rotated by three rounds of sign flips and a fast Hadamard transform,
then hashed to the nearest cross-polytope vertex: the index and sign of its coordinate with the
largest magnitude.
"""

from dataclasses import dataclass
from itertools import product

import numpy as np

from chartpulse.llm.text_arrays import GOLDEN_RATIO_64, mix64

MIN_DIMENSIONS = 32
ROTATION_ROUNDS = 3
VERTICES_PER_HASH = 3


def normalise_vectors(vectors: np.ndarray) -> np.ndarray:
    """L2-normalise each row in double precision, rescaling first to avoid overflow."""
    vectors = vectors.astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt(np.square(vectors).sum(axis=1, keepdims=True))


def hadamard_transform(values: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Hadamard transform along axis 0, whose size must be a power of two."""
    result = values / values.dtype.type(np.sqrt(len(values)))
    span = 1
    while span < len(values):
        halves = result.reshape(len(values) // (2 * span), 2, -1)
        difference = halves[:, 0] - halves[:, 1]
        halves[:, 0] += halves[:, 1]
        halves[:, 1] = difference
        span *= 2
    return result


@dataclass(frozen=True)
class CrossPolytopeLSH:
    """LSH with `tables` hash tables, `hashes` hashes per bucket key and `probes` probes per table.

    More hashes make buckets smaller; more tables and probes improve recall.
    """

    tables: int = 10
    hashes: int = 4
    probes: int = 5
    seed: int = 1

    def __post_init__(self):
        max_probes = VERTICES_PER_HASH**self.hashes
        if min(self.tables, self.hashes, self.probes) < 1 or self.probes > max_probes:
            raise ValueError(
                "there must be a table, a hash, and from 1 to 3^hashes probes"
            )

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        """Return 32-bit bucket codes indexed by `[vector, table, probe]`.

        Probe 0 is the vector's primary bucket, followed by the next most likely buckets.
        """
        rotated = self._rotate(normalise_vectors(vectors))
        vertices, gaps = _find_nearest_vertices(rotated)
        candidates = np.array(
            list(product(range(VERTICES_PER_HASH), repeat=self.hashes))
        )
        # The larger a vertex's gap to the nearest one, the less likely a neighbour hashes to it.
        costs = sum(
            np.square(gaps[:, :, h, candidates[:, h]]) for h in range(self.hashes)
        )
        top_probes = candidates[
            np.argsort(costs, axis=-1, kind="stable")[..., : self.probes]
        ]
        codes = np.zeros(top_probes.shape[:3], np.uint64)
        for h in range(self.hashes):
            vertex = np.take_along_axis(vertices[:, :, h], top_probes[..., h], axis=-1)
            codes = mix64(codes + GOLDEN_RATIO_64 + vertex.astype(np.uint64))
        return (codes >> np.uint64(32)).astype(np.uint32).view(np.int32)

    def _rotate(self, vectors: np.ndarray) -> np.ndarray:
        """Return zero-padded, rotated vectors indexed by `[vector, table, hash, coordinate]`."""
        num_vectors, input_dim = vectors.shape
        padded_dim = max(MIN_DIMENSIONS, 1 << (input_dim - 1).bit_length())
        shape = (ROTATION_ROUNDS, padded_dim, self.tables, self.hashes, 1)
        random_bits = mix64(
            (np.arange(np.prod(shape), dtype=np.uint64) + (self.seed << 40))
            * GOLDEN_RATIO_64
        )
        rotated = np.zeros(
            (padded_dim, self.tables, self.hashes, num_vectors), np.float32
        )
        rotated[:input_dim] = vectors.T[:, None, None, :]
        for sign_flips in (random_bits & np.uint64(1)).reshape(shape):
            rotated = hadamard_transform(
                rotated * (1 - 2 * sign_flips.astype(np.float32))
            )
        return np.ascontiguousarray(rotated.transpose(3, 1, 2, 0))


def _find_nearest_vertices(rotated: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the nearest vertices along the last axis and their magnitude gaps to the closest."""
    magnitudes, axes = np.abs(rotated), []
    for _ in range(VERTICES_PER_HASH):
        axes.append(magnitudes.argmax(axis=-1, keepdims=True))
        np.put_along_axis(magnitudes, axes[-1], -1, axis=-1)
    axes = np.concatenate(axes, axis=-1)
    values = np.take_along_axis(rotated, axes, axis=-1)
    return 2 * axes + (values < 0), np.abs(values[..., :1]) - np.abs(values)
