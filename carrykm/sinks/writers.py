"""Writers for point tables, summaries and reports.

Tables are Parquet laid out by feed (and window where it helps pruning), with
dynamic partition overwrite: a rerun replaces only the partitions it writes.
Text exports are CSV with vectors rendered as JSON arrays, which CSV can hold,
compressed with gzip, as numbers take over twice their size as text.

Rows are clustered by the partition columns with a ``rebalance`` hint rather
than ``repartition``: adaptive execution then splits a partition that holds a
hot feed over several tasks (several files) and merges small ones, so no
feed, however large, is written by a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

#: Layout of tables that hold few rows for each of very many windows.
WINDOW_RANGES = ["dataset_id", "window_range"]


def with_window_range(df: DataFrame, windows: int = 1000) -> DataFrame:
    """Add ``window_range``: 0 for the first ``windows`` windows, then 1, 2, ...

    A folder for each window would hold a few hundred rows; a folder for a range
    of windows keeps files large, and ``window_id`` stays a column.
    """
    return df.withColumn("window_range", F.floor((F.col("window_id") - 1) / windows))


def write_partitioned(df: DataFrame, path: str, partition_cols: Sequence[str], fmt: str = "parquet") -> None:
    """Write ``df`` under ``path`` partitioned by ``partition_cols``, replacing
    only the partitions present in ``df``."""
    (
        df.hint("rebalance", *partition_cols)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .format(fmt)
        .save(path)
    )


def write_by_window(df: DataFrame, path: str, new: bool) -> None:
    """Write ``df`` with a folder for each feed and window, replacing only those
    present in ``df``; nothing is replaced in a ``new`` folder.

    Windows are small and many, so making their files takes the time, not their
    bytes: all tasks write some, however little data there is. Reading so many
    files takes as long again, so a job should return the rows it wrote from
    where it had them.
    """
    spark = df.sparkSession
    tasks = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    writer = df.repartition(tasks, "dataset_id", "window_id").write.partitionBy("dataset_id", "window_id")
    if not new:
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)


def written(df: DataFrame, path: str, partition_cols: Sequence[str]) -> DataFrame:
    """Write ``df`` with ``write_partitioned`` and read back what was written."""
    write_partitioned(df, path, partition_cols)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def text_safe(df: DataFrame) -> DataFrame:
    """Render every array column as a JSON string so the rows fit in CSV."""
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, ArrayType):
            cols.append(F.to_json(F.col(field.name)).alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)


def write_csv_report(df: DataFrame, path: str, partition_cols: Sequence[str]) -> None:
    """Write a report as CSV with a header, vectors as ``[x,y,...]`` text. They are
    moved as numbers and become text where they are written."""
    (
        text_safe(df.hint("rebalance", *partition_cols))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("header", True)
        .option("compression", "gzip")
        .partitionBy(*partition_cols)
        .csv(path)
    )


def write_csv(df: DataFrame, path: str, partition_cols: Sequence[str]) -> DataFrame:
    """Write ``df`` (scalar columns only) as CSV with a header, partitioned by
    ``partition_cols``, and read it back with the same schema and column order."""
    (
        df.hint("rebalance", *partition_cols)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("header", True)
        .option("compression", "gzip")
        .partitionBy(*partition_cols)
        .csv(path)
    )
    back = df.sparkSession.read.schema(df.schema).option("header", True).csv(path)
    return back.select(*df.columns)
