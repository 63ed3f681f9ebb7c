"""Cross-polytope hashing with fast Hadamard rotations and multiprobe.

See Andoni, Indyk, Laarhoven, Razenshteyn and Schmidt, "Practical and optimal LSH for angular
distance" (NeurIPS 2015).
"""

from dataclasses import dataclass

import numpy as np

AXES = 64
_RUNNERS_UP = 2
_ROTATION_STEPS = 3


def hadamard_transform(values: np.ndarray) -> np.ndarray:
    """Apply the Walsh-Hadamard transform along axis 0, whose length must be a power of two."""
    shape = values.shape
    for level in range(len(values).bit_length() - 1):
        upper, lower = values.reshape(1 << level, 2, -1).swapaxes(0, 1)
        values = np.stack([upper + lower, upper - lower], axis=1)
    return values.reshape(shape)


@dataclass(frozen=True)
class CrossPolytopeLSH:
    """LSH that hashes a rotated vector to the nearest signed axis among the first `AXES`.

    tables: number of hash tables. More tables improve recall.
    hashes: number of hashes per table key. Each reduces random collisions by up to 128x, so add
        one hash and 50% more tables for every 100x increase beyond a million vectors.
    probes: number of buckets a vector is assigned to per table, taking the most likely keys.
    """

    tables: int = 16
    hashes: int = 4
    probes: int = 4
    seed: int = 0

    def _rotated(self, vectors: np.ndarray) -> np.ndarray:
        """Apply pseudo-random rotations, returning an array indexed by (vector, table, hash, axis)."""
        padded_dim = max(AXES, 1 << (vectors.shape[1] - 1).bit_length())
        rotated = np.zeros((padded_dim, 1, 1, len(vectors)), np.float32)
        rotated[: vectors.shape[1], 0, 0] = vectors.T
        shape = (_ROTATION_STEPS, padded_dim, self.hashes, self.tables, 1)
        for signs in np.random.default_rng(self.seed).choice(
            np.float32([-1, 1]), shape
        ):
            rotated = hadamard_transform(rotated * signs)
        return np.ascontiguousarray(rotated[:AXES].T)

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's bucket keys. Vectors of different dimensions never share a key.

        A probe replaces some of the nearest axes with the next-nearest ones. Its cost is the sum
        of the squared differences in magnitude between those axes and their replacements.
        """
        rotated = self._rotated(vectors)
        top_axes = np.argsort(-np.abs(rotated))[..., : _RUNNERS_UP + 1]
        top_coords = np.take_along_axis(rotated, top_axes, -1)
        vertices = top_axes * 2 + (top_coords < 0)
        axis_costs = (np.abs(top_coords[..., :1]) - np.abs(top_coords)) ** 2

        shape = len(vectors), self.tables, -1
        keys = (vectors.shape[1] * self.tables + np.arange(self.tables)).reshape(
            1, -1, 1
        )
        costs = np.zeros(keys.shape)
        for hash_idx in range(self.hashes):
            keys = (
                keys[..., None] * 2 * AXES + vertices[:, :, hash_idx, None]
            ).reshape(shape)
            costs = (costs[..., None] + axis_costs[:, :, hash_idx, None]).reshape(shape)
            best_probes = np.argsort(costs, kind="stable")[..., : self.probes]
            keys, costs = (
                np.take_along_axis(values, best_probes, -1) for values in (keys, costs)
            )
        return keys.reshape(len(vectors), -1)
