"""The window chain advanced micro-batch by micro-batch.

State per feed, versioned like every other streaming table: the carried
summary (at most k rows) and the points of the open, not yet complete window
(at most W+1 rows). A legacy window n is complete once the feed's next id
exceeds its last id (n·W), so each micro-batch summarizes exactly the windows
its points complete, in order, and nothing else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from carrykm.operators.chain import RULE_FIRST, SUMMARY_SCHEMA, run_chain
from carrykm.streaming import state as V
from carrykm.session import materialize

OPEN_POINTS = StructType(
    [
        StructField("dataset_id", LongType()),
        StructField("id", LongType()),
        StructField("window_id", LongType()),
        StructField("features", ArrayType(DoubleType())),
        StructField("weight", DoubleType()),
    ]
)


def _path(work_dir: str, name: str) -> str:
    return f"{work_dir.rstrip('/')}/{name}"


def advance_chain(
    spark: SparkSession,
    work_dir: str,
    datasets: DataFrame,
    points: DataFrame,
    feed_state: DataFrame,
    last: int | None,
    batch_id: int,
) -> None:
    """Summarize the windows completed by this micro-batch's ``points``.

    ``feed_state``: dataset_id, next_id after this batch. ``last``: the
    previous committed version.
    """
    carried = V.read_version(spark, _path(work_dir, "carried"), last, SUMMARY_SCHEMA)
    buffered = V.read_version(spark, _path(work_dir, "open"), last, OPEN_POINTS)
    feeds = datasets.select("dataset_id", "k", "window_size")
    complete = feed_state.join(F.broadcast(feeds), "dataset_id").select(
        "dataset_id",
        F.when(
            F.col("next_id") - 1 >= F.col("window_size"),
            F.floor((F.col("next_id") - 1) / F.col("window_size")),
        )
        .otherwise(F.lit(0))
        .cast("long")
        .alias("done_upto"),
    )
    pending = buffered.unionByName(points.select(*OPEN_POINTS.fieldNames())).join(
        F.broadcast(complete), "dataset_id"
    )
    ready = materialize(pending.where(F.col("window_id") <= F.col("done_upto")).drop("done_upto"), "ready")
    still_open = pending.where(F.col("window_id") > F.col("done_upto")).drop("done_upto")
    summaries = materialize(run_chain(spark, ready, feeds, RULE_FIRST, initial_state=carried), "summaries")
    V.write_version(summaries, _path(work_dir, "summaries"), batch_id)
    newest = summaries.groupBy("dataset_id").agg(F.max("window_id").alias("window_id"))
    latest = summaries.join(newest, ["dataset_id", "window_id"])
    kept = carried.join(newest.select("dataset_id"), "dataset_id", "left_anti")
    V.write_version(kept.unionByName(latest), _path(work_dir, "carried"), batch_id)
    V.write_version(still_open, _path(work_dir, "open"), batch_id)


def flush(spark: SparkSession, work_dir: str, datasets: DataFrame, state_table: str = "feeds") -> DataFrame:
    """Summarize every feed's open (partial) last window once input has ended.

    Written as the ``final`` table beside the window summaries; returns all
    summaries.
    """
    versions = V.committed_versions(spark, _path(work_dir, state_table))
    last = versions[-1] if versions else None
    carried = V.read_version(spark, _path(work_dir, "carried"), last, SUMMARY_SCHEMA)
    buffered = V.read_version(spark, _path(work_dir, "open"), last, OPEN_POINTS)
    feeds = datasets.select("dataset_id", "k", "window_size")
    flushed = run_chain(spark, buffered, feeds, RULE_FIRST, initial_state=carried)
    flushed.write.mode("overwrite").parquet(_final(spark, work_dir))
    return all_summaries(spark, work_dir)


def _final(spark: SparkSession, work_dir: str) -> str:
    """The folder of partial last windows that belongs to the newest state, so
    those of an earlier flush don't count once more input has come."""
    versions = V.committed_versions(spark, _path(work_dir, "open"))
    return _path(work_dir, f"final-{versions[-1] if versions else 'empty'}")


def all_summaries(spark: SparkSession, work_dir: str) -> DataFrame:
    """Summaries of completed windows plus, after a flush, the partial last ones."""
    done = V.read_all(spark, _path(work_dir, "summaries"), SUMMARY_SCHEMA)
    final = _final(spark, work_dir)
    jpath = spark._jvm.org.apache.hadoop.fs.Path(final)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.exists(jpath):
        done = done.unionByName(spark.read.schema(SUMMARY_SCHEMA).parquet(final))
    return done
