"""Readers for the Parquet tables the jobs work on.

Every table is read with ``spark.read.parquet`` so column pruning and filter
pushdown reach the scan. Callers pass the folder holding the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = (
    "datasets",
    "input_files",
    "point_lines",
    "weighted_points",
    "summary_snapshots",
    "embeddings",
)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def datasets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed catalogue: one row per feed with its clustering settings."""
    return read_table(spark, tables_dir, "datasets").select(
        "dataset_id", "dataset", "dims", "label_token", "k", "window_size"
    )


def input_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per delivered text file."""
    return read_table(spark, tables_dir, "input_files")


def point_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw text lines, one row per line as read."""
    return read_table(spark, tables_dir, "point_lines").select("file_id", "line_no", "value")


def weighted_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The structured feed of weighted observations."""
    return read_table(spark, tables_dir, "weighted_points")


def summary_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Centre state saved by earlier incremental runs."""
    return read_table(spark, tables_dir, "summary_snapshots")


def embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A shared table of fixed-width embedding vectors."""
    return read_table(spark, tables_dir, "embeddings")
