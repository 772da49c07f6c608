"""Nearest-centre search in Arrow batches, for centre sets that fit in memory.

The sets hold at most k centres (or a few k candidates) for each feed of the
catalogue. They are gathered once and sent to every executor; the points stay
where they are, so a search needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StructField, StructType

from carrykm.functions.batches import squared_distances, vectors_by_length


def with_nearest(points: DataFrame, sets: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``prediction``, ``center``, ``centre_weight`` and ``d2`` (the squared
    distance) of the nearest centre in the point's group.

    ``sets`` has one row per group: ``keys`` (whole numbers, never null) and
    ``centres``, sorted. Equal distances go to the centre that comes first. The
    new columns are NULL for points whose group has no centres or whose vector
    has another length.
    """
    keys = list(keys)
    known = {}
    for row in sets.select(*keys, "centres").collect():
        centres = [c for c in row["centres"] if c["features"]]
        if centres:
            known[tuple(int(row[k]) for k in keys)] = (
                np.array([c["prediction"] for c in centres], np.int32),
                np.array([c["features"] for c in centres], np.float64),
                np.array([c["weight"] for c in centres], np.float64),
            )
    shared = points.sparkSession.sparkContext.broadcast(known)
    added = [
        StructField("prediction", IntegerType()), StructField("center", ArrayType(DoubleType())),
        StructField("centre_weight", DoubleType()), StructField("d2", DoubleType()),
    ]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = batch.num_rows
            found = np.zeros(size, bool)
            label, weight, d2 = np.zeros(size, np.int32), np.zeros(size), np.zeros(size)
            ids = np.stack([batch.column(k).to_numpy(zero_copy_only=False).astype(np.int64) for k in keys], axis=1)
            widths = np.zeros(size, np.int64)
            chosen: list[tuple[np.ndarray, np.ndarray]] = []
            for rows, x in vectors_by_length(batch.column("features")):
                groups, owner = np.unique(ids[rows], axis=0, return_inverse=True)
                for number, group in enumerate(groups.tolist()):
                    predictions, centres, weights = shared.value.get(tuple(group), (None, None, None))
                    if predictions is None or centres.shape[1] != x.shape[1]:
                        continue
                    mine = np.flatnonzero(owner.ravel() == number)
                    distances = squared_distances(x[mine], centres)
                    best = distances.argmin(axis=1)
                    at = rows[mine]
                    found[at], label[at], weight[at] = True, predictions[best], weights[best]
                    d2[at] = distances[np.arange(len(mine)), best]
                    widths[at] = x.shape[1]
                    chosen.append((at, centres[best]))
            ends = np.append(0, np.cumsum(widths))
            flat = np.zeros(ends[-1])
            for at, vectors in chosen:
                flat[ends[at][:, None] + np.arange(vectors.shape[1])] = vectors
            center = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(flat), mask=pa.array(~found))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(label, mask=~found), center, pa.array(weight, mask=~found), pa.array(d2, mask=~found)],
                names=[*batch.schema.names, *(field.name for field in added)],
            )

    return points.mapInArrow(search, StructType([*points.schema.fields, *added]))
