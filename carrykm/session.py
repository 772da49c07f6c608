"""Session helpers: the shared scratch folder and a builder for local runs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A cluster names a shared folder there; it is read from the session. Only
    when nothing is set (a local run or a test) is a fresh local folder made.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if not conf_dir:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        conf_dir = tempfile.mkdtemp(prefix="carrykm-ckpt-")
    sc.setCheckpointDir(conf_dir)
    return sc.getCheckpointDir() or conf_dir


def materialize(df: DataFrame, name: str = "stage", spread: bool = True) -> DataFrame:
    """Write ``df`` once as Parquet in a fresh folder under the shared
    checkpoint folder and read it back.

    Used where several branches of one job read the same expensive input: the
    input is computed in one job, later reads get column pruning and filter
    pushdown, and the job's lineage stops at the written table. A copy of
    points comes back as few files when it is small; with ``spread`` it is
    spread over the session's parallelism so the CPU-heavy steps after it do
    not run in a single task. Tables of centres or candidates (a few rows per
    feed) pass ``spread=False``: they are broadcast or joined, never scanned
    by many tasks.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    out = spark.read.parquet(path)
    if not spread:
        return out
    parallelism = spark.sparkContext.defaultParallelism
    if out.rdd.getNumPartitions() < parallelism:
        out = out.repartition(parallelism)
    return out


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder name under the shared checkpoint folder."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/{name}-{uuid.uuid4().hex[:12]}"


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "carrykm") -> SparkSession:
    """A local session with the settings the jobs are tuned for.

    On a cluster, build the session yourself; these jobs only need adaptive
    execution on (the default) so joins and skewed shuffles are re-planned
    from measured sizes.
    """
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )
