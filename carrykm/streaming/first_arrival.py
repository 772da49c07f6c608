"""Keep each text line's first arrival.

A line is ``(file_path, line_no)``; it counts once, at its first arrival
(landed_at, then file_id). Per path, the line numbers seen so far are kept as
merged intervals: a file's lines arrive as a few runs of consecutive numbers,
so this state stays a few numbers per path, not a row per line, however long a
file (or a spool that keeps growing) gets.

Per micro-batch only line numbers, gathered by path, are compared with these
intervals; the lines themselves stay in Spark's own joins and aggregates. The
state is versioned like the other tables of the stream (see
``carrykm.streaming.state``), so a restart or a replayed micro-batch sees
exactly the state the batch first saw.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

#: Per path: the intervals seen, and which lines of the version's own micro-batch had been seen before.
SEEN = StructType(
    [
        StructField("file_path", StringType()),
        StructField("lo", ArrayType(LongType())),
        StructField("hi", ArrayType(LongType())),
        StructField("again", ArrayType(LongType())),
    ]
)


def _contained(lo: np.ndarray, hi: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Which values fall inside one of the sorted, disjoint intervals [lo, hi]."""
    if len(lo) == 0:
        return np.zeros(len(values), dtype=bool)
    idx = np.searchsorted(lo, values, side="right") - 1
    ok = idx >= 0
    out = np.zeros(len(values), dtype=bool)
    out[ok] = values[ok] <= hi[idx[ok]]
    return out


def merge_intervals(lo: np.ndarray, hi: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Add ``values`` to the intervals and merge touching or overlapping runs."""
    starts = np.concatenate([lo, values]).astype(np.int64)
    ends = np.concatenate([hi, values]).astype(np.int64)
    if len(starts) == 0:
        return starts, ends
    order = np.lexsort((ends, starts))
    starts, ends = starts[order], ends[order]
    run_end = np.maximum.accumulate(ends)
    new_run = np.concatenate([[True], starts[1:] > run_end[:-1] + 1])
    run_id = np.cumsum(new_run) - 1
    out_lo = starts[new_run]
    out_hi = np.zeros(len(out_lo), dtype=np.int64)
    np.maximum.at(out_hi, run_id, ends)
    return out_lo, out_hi


@F.pandas_udf(StructType(SEEN.fields[1:]))
def _add_lines(lo: pd.Series, hi: pd.Series, lines: pd.Series) -> pd.DataFrame:
    """Add each path's new line numbers to its intervals (null for a new path)."""
    none = np.zeros(0, dtype=np.int64)
    rows = []
    for starts, ends, values in zip(lo, hi, lines):
        starts, ends = (none, none) if starts is None else (starts, ends)
        rows.append((*merge_intervals(starts, ends, values), values[_contained(starts, ends, values)]))
    return pd.DataFrame(rows, columns=SEEN.fieldNames()[1:])


def delivered(lines: DataFrame, input_files: DataFrame) -> DataFrame:
    """Lines (file_id, line_no, value) with their delivery's feed, path and landing time."""
    files = input_files.select("file_id", "dataset_id", "file_path", "landed_at")
    return lines.select("file_id", "line_no", "value").join(files, "file_id")


def add_seen(rows: DataFrame, seen: DataFrame) -> DataFrame:
    """``seen`` (columns of ``SEEN``) after the delivered lines ``rows``."""
    arrived = rows.groupBy("file_path").agg(F.collect_list("line_no").alias("lines"))
    touched = arrived.join(seen.drop("again"), "file_path", "left").select(
        "file_path", _add_lines("lo", "hi", "lines").alias("added")
    )
    others = seen.join(arrived, "file_path", "left_anti").withColumn("again", F.array().cast("array<long>"))
    return touched.select("file_path", "added.*").unionByName(others)


def first_arrivals(rows: DataFrame, seen: DataFrame) -> DataFrame:
    """The delivered lines ``rows``, each ``(file_path, line_no)`` once, at its first
    arrival, without lines of earlier micro-batches. ``seen``: from ``add_seen``."""
    again = seen.select("file_path", F.explode("again").alias("line_no"))
    first = F.min_by(F.struct("file_id", "dataset_id", "landed_at", "value"), F.struct("landed_at", "file_id"))
    return (
        rows.groupBy("file_path", "line_no")
        .agg(first.alias("first"))
        .join(again, ["file_path", "line_no"], "left_anti")
        .select("file_path", "line_no", "first.*")
    )
