"""Positions of documents on a Hilbert curve, from the tokens they hold."""

from __future__ import annotations

import numpy as np

#: Buckets of a hashed document vector, dimensions it is projected to, and bits for each.
BUCKETS, DIMENSIONS, BITS = 256, 3, 16


class DocumentCurve:
    """Maps token ids to the place of their document along the curve.

    A document's vector counts its tokens in hashed buckets, each token with a hashed
    sign.  The vector, scaled to length one, is projected to a few dimensions by a
    fixed random matrix.  Documents with similar tokens get near coordinates, and the
    curve keeps near coordinates mostly near in its order."""

    def __init__(self, vocabulary_size: int, seed: int = 7) -> None:
        random = np.random.default_rng(seed)
        self._bucket = random.integers(0, BUCKETS, vocabulary_size)
        self._sign = random.choice([-1.0, 1.0], vocabulary_size)
        self._projection = random.normal(size=(BUCKETS, DIMENSIONS))

    def coordinates(self, ids: np.ndarray) -> np.ndarray:
        """Coordinates of one document; all zero if it has no tokens."""
        counts = np.bincount(self._bucket[ids], self._sign[ids], BUCKETS)
        return counts @ self._projection / (np.linalg.norm(counts) or 1.0)

    def keys(self, documents: list[np.ndarray]) -> np.ndarray:
        """Curve positions (int64) of several documents."""
        points = np.array([self.coordinates(ids) for ids in documents]).reshape(-1, DIMENSIONS)
        # A projected unit vector is spread like a normal variable; this squashes it evenly.
        cells = (1 / (1 + np.exp(-1.7 * points)) * (2**BITS - 1)).astype(np.int64)
        return hilbert_keys(cells, BITS)


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Index along the Hilbert curve of each row of non-negative cell coordinates.

    Works from the highest bit down: where a coordinate has the bit, the lower bits of
    the first coordinate are mirrored, elsewhere they change places with it.  The bits
    left, as a Gray code over all dimensions, number the cells along the curve."""
    x = cells.T.copy()
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for axis in x:
            mirrored = (axis >> bit & 1).astype(bool)
            swap = np.where(mirrored, 0, (x[0] ^ axis) & low)
            x[0] ^= np.where(mirrored, low, swap)
            axis ^= swap
    keys = np.zeros(x.shape[1], np.int64)
    parity = np.zeros(x.shape[1], np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in x:
            parity ^= axis >> bit & 1
            keys = keys << 1 | parity
    return keys
