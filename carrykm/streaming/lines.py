"""Streaming ingest of text lines, with optional chain, scores and window counts.

The stream delivers ``point_lines`` rows (``file_id, line_no, value``) as
files land. Per micro-batch (``foreachBatch``):

1. each row is joined to its delivery, and every ``(file_path, line_no)`` is kept
   once, at its first arrival (see ``carrykm.streaming.first_arrival``);
2. lines are judged with the batch rules (tokens, dimension, reason); a feed
   without a declared dimension takes it from its first all-numeric line in
   arrival order, and keeps it;
3. valid points get the next gapless ids of their feed in arrival order
   (landed_at, file_id, line_no) and their count-based windows;
4. outputs of the batch are written as version ``b``: points, quarantined
   lines, the lines seen and the per-feed state (next id, dimension); optionally
   window counts, scores against fixed centres, and the window chain (carried
   summary plus the open window's points).

See ``carrykm.streaming.state`` for why replays and restarts are exact.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from carrykm.functions import tokens as T
from carrykm.operators import lines as L
from carrykm.operators import reports
from carrykm.operators.numbering import gapless_ids
from carrykm.operators.windows import legacy_window
from carrykm.streaming import state as V
from carrykm.streaming.chain import advance_chain
from carrykm.streaming.first_arrival import SEEN, add_seen, delivered, first_arrivals
from carrykm.session import materialize

FEED_STATE = StructType(
    [StructField("dataset_id", LongType()), StructField("next_id", LongType()), StructField("dim", IntegerType())]
)
POINTS = StructType(
    [
        StructField("dataset_id", LongType()),
        StructField("id", LongType()),
        StructField("window_id", LongType()),
        StructField("features", ArrayType(DoubleType())),
        StructField("weight", DoubleType()),
    ]
)
QUARANTINE = StructType(
    [
        StructField("dataset_id", LongType()),
        StructField("file_id", LongType()),
        StructField("line_no", LongType()),
        StructField("value", StringType()),
        StructField("reason", StringType()),
    ]
)
COUNTS = StructType(
    [
        StructField("dataset_id", LongType()),
        StructField("window_id", LongType()),
        StructField("points", LongType()),
        StructField("first_id", LongType()),
        StructField("last_id", LongType()),
    ]
)
SCORES = StructType(
    [
        StructField("dataset_id", LongType()),
        StructField("id", LongType()),
        StructField("prediction", IntegerType()),
        StructField("dist", DoubleType()),
    ]
)


@dataclass
class LineStreamJob:
    """Micro-batch handler for the text-line stream.

    ``work_dir`` holds the versioned outputs and state; the stream's own
    checkpoint should live beside it. ``centres`` (dataset_id, prediction,
    features), when given, are scored against every new point; ``chain``
    turns on the incremental window chain; ``counts`` the window counts.
    """

    spark: SparkSession
    input_files: DataFrame
    datasets: DataFrame
    work_dir: str
    centres: DataFrame | None = None
    chain: bool = False
    counts: bool = False

    def path(self, name: str) -> str:
        return f"{self.work_dir.rstrip('/')}/{name}"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = self.spark
        prev = V.committed_versions(spark, self.path("feeds"), before=batch_id)
        last = prev[-1] if prev else None
        feed_state = V.read_version(spark, self.path("feeds"), last, FEED_STATE)

        rows = delivered(batch, self.input_files)
        V.write_version(add_seen(rows, V.read_version(spark, self.path("seen"), last, SEEN)), self.path("seen"), batch_id)
        first = first_arrivals(rows, V.read_version(spark, self.path("seen"), batch_id, SEEN))
        tok = materialize(L.tokenized(first, self.datasets), "arrivals")
        inferred = (
            tok.where(T.all_numbers(F.col("nums")))
            .groupBy("dataset_id")
            .agg(F.min_by(F.size("nums"), F.struct("landed_at", "file_id", "line_no")).alias("batch_dim"))
        )
        known = self.datasets.select("dataset_id", "dims").join(feed_state, "dataset_id", "left").join(
            inferred, "dataset_id", "left"
        ).select(
            "dataset_id",
            F.coalesce("dims", "dim", "batch_dim").cast("int").alias("dim"),
            F.coalesce("next_id", F.lit(0).cast("long")).alias("next_id"),
        )
        judged = L.judge(tok.join(F.broadcast(known), "dataset_id"))
        valid = judged.where(F.col("reason").isNull())
        numbered = gapless_ids(
            valid, ["dataset_id"], ["landed_at", "file_id", "line_no"], id_col="rank", lead_cols=["landed_at", "file_id"]
        )
        points = materialize(numbered.select(
            "dataset_id",
            (F.col("next_id") + F.col("rank")).alias("id"),
            legacy_window(F.col("next_id") + F.col("rank"), F.col("window_size")).alias("window_id"),
            F.col("coords").alias("features"),
            F.lit(1.0).alias("weight"),
        ), "points")
        quarantine = judged.where(F.col("reason").isNotNull()).select(*QUARANTINE.fieldNames())

        V.write_version(points, self.path("points"), batch_id)
        V.write_version(quarantine, self.path("quarantine"), batch_id)
        if self.centres is not None:
            self._score(points, batch_id)
        added = points.groupBy("dataset_id").agg(F.count(F.lit(1)).alias("added"))
        new_state = known.join(added, "dataset_id", "left").select(
            "dataset_id", (F.col("next_id") + F.coalesce("added", F.lit(0))).alias("next_id"), "dim"
        )
        if self.counts:
            self._counts(points, prev[-1] if prev else None, batch_id)
        if self.chain:
            advance_chain(spark, self.work_dir, self.datasets, points, new_state, last, batch_id)
        V.write_version(new_state, self.path("feeds"), batch_id)

    def _score(self, points: DataFrame, batch_id: int) -> None:
        sets = reports.centre_sets(self.centres.withColumn("weight", F.lit(0.0)), ["dataset_id"])
        scored = reports.assign(points, sets, ["dataset_id"], broadcast=True).select(
            "dataset_id", "id", "prediction", "dist"
        )
        V.write_version(scored, self.path("scores"), batch_id)

    def _counts(self, points: DataFrame, last: int | None, batch_id: int) -> None:
        before = V.read_version(self.spark, self.path("counts"), last, COUNTS)
        fresh = points.groupBy("dataset_id", "window_id").agg(
            F.count(F.lit(1)).alias("points"), F.min("id").alias("first_id"), F.max("id").alias("last_id")
        )
        merged = before.unionByName(fresh).groupBy("dataset_id", "window_id").agg(
            F.sum("points").cast("long").alias("points"),
            F.min("first_id").alias("first_id"),
            F.max("last_id").alias("last_id"),
        )
        V.write_version(merged, self.path("counts"), batch_id)

    def table(self, name: str, schema: StructType) -> DataFrame:
        return V.read_all(self.spark, self.path(name), schema)


def run_stream(stream: DataFrame, handler, checkpoint: str) -> None:
    """Run ``handler`` over ``stream`` until the available input is processed
    (``availableNow``); a later run resumes from ``checkpoint``."""
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
