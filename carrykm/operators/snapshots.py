"""Saved centre state: latest committed batch, history merge and drift.

A saved batch is a ``(run_id, batch_id)``. Replayed writes leave exact copies
of rows; rows equal in (run_id, batch_id, prediction) are copies, so they
collapse to one. A batch counts only when all its rows are committed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carrykm.functions.vectors import euclidean

STATE_COLS = ["run_id", "dataset_id", "batch_id", "window_id", "prediction", "features", "weight", "committed", "written_at"]


def distinct_rows(snapshots: DataFrame) -> DataFrame:
    """One row per (run_id, batch_id, prediction)."""
    return snapshots.select(*STATE_COLS).dropDuplicates(["run_id", "batch_id", "prediction"])


def committed_batches(snapshots: DataFrame) -> DataFrame:
    """Batches whose rows are all committed, with their time (latest write)."""
    return (
        snapshots.groupBy("run_id", "batch_id")
        .agg(
            F.first("dataset_id").alias("dataset_id"),
            F.min(F.col("committed").cast("int")).alias("__all"),
            F.max("written_at").alias("batch_time"),
        )
        .where(F.col("__all") == 1)
        .drop("__all")
    )


def latest_committed(snapshots: DataFrame) -> DataFrame:
    """Per feed, the rows of its latest committed batch (greatest time, ties to
    the larger run_id, then the larger batch_id)."""
    latest = committed_batches(snapshots).groupBy("dataset_id").agg(
        F.max_by(F.struct("run_id", "batch_id"), F.struct("batch_time", "run_id", "batch_id")).alias("b")
    ).select("dataset_id", F.col("b.run_id").alias("run_id"), F.col("b.batch_id").alias("batch_id"))
    return distinct_rows(snapshots).join(F.broadcast(latest), ["dataset_id", "run_id", "batch_id"]).select(
        "dataset_id", "run_id", "batch_id", "window_id", "prediction", "features", "weight"
    )


HISTORY_KEY = ["dataset_id", "window_id", "prediction"]
HISTORY_COLS = ["dataset_id", "window_id", "prediction", "run_id", "batch_id", "features", "weight", "written_at"]


def newest_per_key(rows: DataFrame) -> DataFrame:
    """Keep, per (dataset_id, window_id, prediction), the row with the latest
    written_at, ties to the larger run_id, then the larger batch_id.

    The rule is a maximum, so merging is idempotent and independent of order
    and of how the input is split.
    """
    order = F.struct("written_at", "run_id", "batch_id")
    return rows.groupBy(*HISTORY_KEY).agg(
        F.max_by(F.struct(*[c for c in HISTORY_COLS if c not in HISTORY_KEY]), order).alias("r")
    ).select(*HISTORY_KEY, *[F.col(f"r.{c}").alias(c) for c in HISTORY_COLS if c not in HISTORY_KEY])


def history_updates(snapshots: DataFrame) -> DataFrame:
    """Committed, de-duplicated saved rows in history form."""
    return distinct_rows(snapshots).where(F.col("committed")).select(*HISTORY_COLS)


def merge_history(history: DataFrame | None, updates: DataFrame) -> DataFrame:
    """Merge ``updates`` into ``history`` by key, keeping the newest version."""
    rows = updates.select(*HISTORY_COLS)
    if history is not None:
        rows = history.select(*HISTORY_COLS).unionByName(rows)
    return newest_per_key(rows)


def centre_shifts(snapshots: DataFrame) -> DataFrame:
    """Between consecutive committed batches of a run: each centre's shift and
    weight change."""
    rows = distinct_rows(snapshots).where(F.col("committed"))
    batches = rows.select("run_id", "batch_id").distinct()
    prev = batches.withColumn(
        "prev_batch", F.lag("batch_id").over(Window.partitionBy("run_id").orderBy("batch_id"))
    ).where(F.col("prev_batch").isNotNull())
    cur = rows.alias("c")
    old = rows.select(
        "run_id", F.col("batch_id").alias("prev_batch"), "prediction",
        F.col("features").alias("old_features"), F.col("weight").alias("old_weight"),
    )
    return (
        cur.join(prev, ["run_id", "batch_id"])
        .join(old, ["run_id", "prev_batch", "prediction"])
        .select(
            "run_id", "dataset_id", "batch_id", "prediction",
            euclidean(F.col("features"), F.col("old_features")).alias("shift"),
            (F.col("weight") - F.col("old_weight")).alias("weight_change"),
        )
    )
