"""Vectors of an Arrow batch as NumPy arrays."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def vectors_by_length(vectors: pa.ListArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each vector length in the batch: the numbers of the rows that have
    it, and their vectors as a matrix. Null and empty vectors are left out."""
    offsets = vectors.offsets.to_numpy()
    values = vectors.values.to_numpy(zero_copy_only=False)
    lengths = np.diff(offsets)
    for length in np.unique(lengths[lengths > 0]):
        rows = np.flatnonzero(lengths == length)
        yield rows, values[offsets[rows][:, None] + np.arange(length)]


def squared_distances(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances of rows to centres, added in dimension order as the
    column expressions do, so both give the same bits."""
    total = np.zeros((len(x), len(centres)))
    for i in range(x.shape[1]):
        gap = x[:, i, None] - centres[None, :, i]
        total += gap * gap
    return total
