"""Versioned state tables for exactly-once micro-batch processing.

Every micro-batch ``b`` reads the newest state version committed before
``b`` and writes its outputs and its own version ``b`` with overwrite. A
version counts as committed once its ``_SUCCESS`` marker exists. A replayed
batch therefore recomputes from the same inputs and overwrites the same
folders, so a replay cannot count anything twice, and a stop at any point is
resumed from the stream checkpoint plus the last committed version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def _fs(spark: SparkSession, path: str):
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath, jpath.getFileSystem(spark._jsc.hadoopConfiguration())


def committed_versions(spark: SparkSession, table_dir: str, before: int | None = None) -> list[int]:
    """Batch ids with a committed version under ``table_dir`` (``batch_id=<b>``)."""
    jpath, fs = _fs(spark, table_dir)
    if not fs.exists(jpath):
        return []
    out = []
    for st in fs.listStatus(jpath):
        name = st.getPath().getName()
        if not name.startswith("batch_id="):
            continue
        b = int(name.split("=", 1)[1])
        if before is not None and b >= before:
            continue
        marker = spark._jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")
        if fs.exists(marker):
            out.append(b)
    return sorted(out)


def read_version(spark: SparkSession, table_dir: str, batch_id: int | None, schema: StructType) -> DataFrame:
    """The rows of version ``batch_id``, or an empty frame when there is none."""
    if batch_id is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{table_dir}/batch_id={batch_id}")


def read_versions(spark: SparkSession, table_dir: str, batch_ids: list[int], schema: StructType) -> DataFrame:
    """The union of the given versions (for append-style tables)."""
    if not batch_ids:
        return spark.createDataFrame([], schema)
    paths = [f"{table_dir}/batch_id={b}" for b in batch_ids]
    return spark.read.schema(schema).parquet(*paths)


def write_version(df: DataFrame, table_dir: str, batch_id: int) -> None:
    """Write (or, on replay, overwrite) version ``batch_id``."""
    df.write.mode("overwrite").parquet(f"{table_dir}/batch_id={batch_id}")


def read_all(spark: SparkSession, table_dir: str, schema: StructType) -> DataFrame:
    """Every committed version of an append-style table."""
    return read_versions(spark, table_dir, committed_versions(spark, table_dir), schema)
