"""Brings window summaries up to date after more files have landed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carrykm.functions.vectors import normalized
from carrykm.operators import lines as L
from carrykm.operators.chain import RULE_FIRST, run_chain
from carrykm.session import materialize, scratch_path
from carrykm.sinks import writers
from carrykm.sources import tables

WINDOW = ["dataset_id", "window_id"]


def points_of(spark: SparkSession, tables_dir: str, files: DataFrame) -> DataFrame:
    """Numbered points of the lines that ``files`` delivered, written once."""
    feeds = tables.datasets(spark, tables_dir)
    lines = materialize(L.tokenized(L.distinct_lines(tables.point_lines(spark, tables_dir), files), feeds))
    return materialize(L.valid_points(L.judged_lines(lines)).select(*WINDOW, "id", "features", "weight"), "refresh-points")


def first_changed_windows(before: DataFrame, after: DataFrame) -> DataFrame:
    """Per feed with a change: ``first_changed``, the lowest window whose points
    differ between two states. Windows are compared by their number of points
    and two 64-bit sums over hashes of id and vector, so points aren't joined."""

    def content(pts: DataFrame, name: str) -> DataFrame:
        row = ("id", normalized(F.col("features")))
        return pts.groupBy(*WINDOW).agg(
            F.struct(F.count("*"), F.bit_xor(F.xxhash64(*row)), F.bit_xor(F.xxhash64(F.lit(1), *row))).alias(name)
        )

    both = content(before, "old").join(content(after, "new"), WINDOW, "full")
    return both.where(~F.col("old").eqNullSafe(F.col("new"))).groupBy("dataset_id").agg(F.min("window_id").alias("first_changed"))


def refresh_after_late_files(
    spark: SparkSession, tables_dir: str, landed_before: str = "2026-11-01T00:00:00Z", output_dir: str | None = None
) -> DataFrame:
    """Summarize the files that landed before a time, then bring the summaries up
    to date with all files: each feed's chain goes on from its last window whose
    points are still the same.

    A late file sorts into the middle of its feed, so ids and windows after it
    shift. The first summaries are written to ``before`` under ``output_dir`` (by
    default a fresh folder), the refreshed ones to ``after``: windows before the
    change as they were, later ones replaced, and none that no longer exist.
    Returns the replaced windows' rows with ``first_changed``.
    """
    output_dir = output_dir or scratch_path(spark, "refreshed")
    files = tables.input_files(spark, tables_dir)
    feeds = tables.datasets(spark, tables_dir)
    early = points_of(spark, tables_dir, files.where(F.col("landed_at") < F.lit(landed_before).cast("timestamp")))
    before = run_chain(spark, early, feeds, RULE_FIRST)
    writers.write_partitioned(before, f"{output_dir}/before", ["dataset_id"])
    full = points_of(spark, tables_dir, files)
    changed = materialize(first_changed_windows(early, full), "changed-windows", spread=False)
    later = full.join(F.broadcast(changed), "dataset_id").where(F.col("window_id") >= F.col("first_changed"))
    known = before.join(F.broadcast(changed), "dataset_id", "left")
    carried = known.where(F.col("window_id") == F.col("first_changed") - 1).drop("first_changed")
    redone = run_chain(
        spark, later, feeds, RULE_FIRST, initial_state=carried, output_dir=scratch_path(spark, "redone")
    ).join(F.broadcast(changed), "dataset_id")
    kept = known.where(F.col("first_changed").isNull() | (F.col("window_id") < F.col("first_changed")))
    kept.drop("first_changed").unionByName(redone.drop("first_changed")).write.mode("overwrite").parquet(f"{output_dir}/after")
    return redone.select(*WINDOW, "prediction", "features", "weight", "first_changed")
