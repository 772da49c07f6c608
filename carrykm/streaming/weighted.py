"""The window chain over the structured weighted feed read as a stream.

Records arrive in ``received_at`` order. A ``point_id`` counts once, on its
first arriving row: rows sharing a point_id are exact copies, so Spark's
stateful ``dropDuplicates`` on the stream keeps one (see
``carrykm.plans.streams``). Per micro-batch: records are validated with the batch rules, a feed without a
declared dimension takes it from its first qualifying record in arrival
order; valid records get the next gapless ids of their feed in arrival order
(received_at, point_id), their legacy windows, and advance the window chain.
Outputs and state are versioned per batch (see ``carrykm.streaming.state``).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from carrykm.functions.vectors import all_finite
from carrykm.operators import weighted as W
from carrykm.operators.numbering import gapless_ids
from carrykm.operators.windows import legacy_window
from carrykm.session import materialize
from carrykm.streaming import state as V
from carrykm.streaming.chain import OPEN_POINTS, advance_chain

FEED_STATE = StructType(
    [StructField("dataset_id", LongType()), StructField("next_id", LongType()), StructField("dim", IntegerType())]
)

#: Arrivals within an hour are numbered together.
BLOCK_MICROS = 3_600_000_000


@dataclass
class WeightedStreamJob:
    """Micro-batch handler for the weighted-record stream."""

    spark: SparkSession
    datasets: DataFrame
    work_dir: str

    def path(self, name: str) -> str:
        return f"{self.work_dir.rstrip('/')}/{name}"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = self.spark
        prev = V.committed_versions(spark, self.path("feeds"), before=batch_id)
        last = prev[-1] if prev else None
        feed_state = V.read_version(spark, self.path("feeds"), last, FEED_STATE)

        first = materialize(
            batch.select("point_id", "dataset_id", "seq", "features", "weight", "received_at"), "arrivals"
        )
        looks_valid = F.col("features").isNotNull() & (F.size("features") > 0) & all_finite(F.col("features"))
        inferred = first.where(looks_valid).groupBy("dataset_id").agg(
            F.min_by(F.size("features"), F.struct("received_at", "point_id")).alias("batch_dim")
        )
        known = (
            self.datasets.select("dataset_id", "dims", "k", "window_size")
            .join(feed_state, "dataset_id", "left")
            .join(inferred, "dataset_id", "left")
            .select(
                "dataset_id", "k", "window_size",
                F.coalesce("dims", "dim", "batch_dim").cast("int").alias("dim"),
                F.coalesce("next_id", F.lit(0).cast("long")).alias("next_id"),
            )
        )
        reason = (
            F.when(F.col("features").isNull(), F.lit(W.REASON_NULL_FEATURES))
            .when(F.col("dim").isNull() | (F.size("features") != F.col("dim")), F.lit(W.REASON_WRONG_LENGTH))
            .when(~all_finite(F.col("features")), F.lit(W.REASON_NON_FINITE))
            .when(
                F.col("weight").isNull() | F.isnan("weight") | (F.abs("weight") == F.lit(float("inf")))
                | (F.col("weight") < 0),
                F.lit(W.REASON_BAD_WEIGHT),
            )
        )
        judged = first.join(F.broadcast(known), "dataset_id").withColumn("reason", reason)
        numbered = gapless_ids(
            judged.where(F.col("reason").isNull()).withColumn("arrival", F.unix_micros("received_at")),
            ["dataset_id"], ["arrival", "point_id"], id_col="rank", block_rows=BLOCK_MICROS,
        )
        points = materialize(numbered.select(
            "dataset_id",
            (F.col("next_id") + F.col("rank")).alias("id"),
            legacy_window(F.col("next_id") + F.col("rank"), F.col("window_size")).alias("window_id"),
            "features", "weight",
        ), "points")
        V.write_version(points, self.path("points"), batch_id)
        V.write_version(
            judged.where(F.col("reason").isNotNull()).select("dataset_id", "point_id", "seq", "reason"),
            self.path("rejected"), batch_id,
        )
        added = points.groupBy("dataset_id").agg(F.count(F.lit(1)).alias("added"))
        new_state = known.join(added, "dataset_id", "left").select(
            "dataset_id", (F.col("next_id") + F.coalesce("added", F.lit(0))).alias("next_id"), "dim"
        )
        advance_chain(spark, self.work_dir, self.datasets, points, new_state, last, batch_id)
        V.write_version(new_state, self.path("feeds"), batch_id)

    def points(self) -> DataFrame:
        return V.read_all(self.spark, self.path("points"), OPEN_POINTS)
