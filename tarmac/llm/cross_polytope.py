"""Cross-polytope LSH: randomly rotate a vector and hash it to the nearest signed axis."""

import math
from dataclasses import dataclass

import numpy as np


def hadamard(matrix: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform to each column (of power-of-two length)."""
    n_rows, n_cols = matrix.shape
    result, stride = matrix / math.sqrt(n_rows), 1
    while stride < n_rows:
        pairs = result.reshape(n_rows // (2 * stride), 2, stride * n_cols)
        result = np.stack(
            [pairs[:, 0] + pairs[:, 1], pairs[:, 0] - pairs[:, 1]], axis=1
        )
        stride *= 2
    return result.reshape(n_rows, n_cols)


@dataclass(frozen=True)
class HashTable:
    """An LSH table that hashes a vector's direction from ``centre`` to one vertex per polytope.

    Polytope ``p`` has ``axes[p]`` axes and is rotated by three rounds of random sign flips
    (``signs[p]``) and Hadamard transforms, which cheaply approximates a random rotation.
    """

    centre: np.ndarray
    signs: np.ndarray
    axes: tuple[int, ...]

    @classmethod
    def draw(
        cls, centre: np.ndarray, n_bits: int, rng: np.random.Generator
    ) -> "HashTable":
        """Sample a table with ``2**n_bits`` buckets, or one full polytope if that has more.

        With several polytopes, the last has only the axes needed to reach the bucket count.
        """
        padded_dim = 1 << (len(centre) - 1).bit_length()
        n_full, extra_bits = divmod(
            max(n_bits, padded_dim.bit_length()), padded_dim.bit_length()
        )
        axes = (padded_dim,) * n_full + (1 << extra_bits >> 1,) * (extra_bits > 0)
        return cls(centre, rng.choice([-1.0, 1.0], (len(axes), 3, padded_dim, 1)), axes)

    @property
    def size(self) -> int:
        """The number of buckets."""
        return math.prod(2 * n_axes for n_axes in self.axes)

    def _closeness(self, vectors: np.ndarray) -> list[np.ndarray]:
        """Compute the cosine similarity between each vector and each vertex, per polytope."""
        centred = (vectors - self.centre).T
        unit_vectors = np.zeros((self.signs.shape[2], len(vectors)))
        unit_vectors[: len(centred)] = centred / np.maximum(
            np.linalg.norm(centred, axis=0), 1e-300
        )
        cosines = []
        for sign_rounds, n_axes in zip(self.signs, self.axes):
            rotated = unit_vectors
            for signs in sign_rounds:
                rotated = hadamard(rotated * signs)
            cosines.append(np.concatenate([rotated[:n_axes], -rotated[:n_axes]]).T)
        return cosines

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return the bucket ID of each vector."""
        buckets = np.zeros(len(vectors), np.int64)
        for cosines in self._closeness(vectors):
            buckets = buckets * cosines.shape[1] + cosines.argmax(axis=1)
        return buckets

    def probes(self, vectors: np.ndarray, n_probes: int) -> np.ndarray:
        """Return the ``n_probes`` nearest buckets for each vector, starting with its own bucket."""
        buckets = np.zeros((len(vectors), 1), np.int64)
        scores = np.zeros((len(vectors), 1))
        for cosines in self._closeness(vectors):
            n_vertices = cosines.shape[1]
            candidate_scores = (scores[:, :, None] + cosines[:, None, :]).reshape(
                len(vectors), -1
            )
            top_indices = np.argsort(-candidate_scores, axis=1, kind="stable")[
                :, :n_probes
            ]
            buckets = (
                np.take_along_axis(buckets, top_indices // n_vertices, 1) * n_vertices
                + top_indices % n_vertices
            )
            scores = np.take_along_axis(candidate_scores, top_indices, 1)
        return buckets
