"""Helpers for operators that read whole texts in Arrow batches."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def slices(batches: Iterable[pa.RecordBatch], size: int = 8 << 20, column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut record batches where a column of texts passes each ``size`` bytes, so
    a task's memory follows ``size`` and the longest single text."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        block = np.cumsum(lengths, dtype=np.int64) // size
        edges = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), batch.num_rows]
        for start, end in pairwise(edges):
            if end > start:
                yield batch.slice(start, end - start)


def text_bytes(batch: pa.RecordBatch) -> list[bytes]:
    """UTF-8 bytes of each text; a null text is empty."""
    return pc.fill_null(batch.column("text"), "").cast(pa.binary()).to_pylist()


def flat_text(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts of a column as one byte array, and the offsets that part them.
    A null text is empty."""
    column = pc.fill_null(column, b"" if pa.types.is_binary(column.type) else "").cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    if offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(offsets), np.int64)
    data = np.frombuffer(column.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]
