"""The structured weighted feed: deduplication, validation and producer-order ids.

Exact repeated rows count once; when distinct rows share a ``point_id`` the one
received later wins, then the larger ``seq``. A feed's dimension is declared,
or else the length of its first record (by ``seq``) whose vector is non-empty
and all finite. A record is valid when its vector has exactly that many finite
elements and its weight is finite and not negative (zero is allowed).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carrykm.functions.vectors import all_finite
from carrykm.operators.numbering import gapless_ids

REASON_NULL_FEATURES = "null_features"
REASON_WRONG_LENGTH = "wrong_length"
REASON_NON_FINITE = "non_finite"
REASON_BAD_WEIGHT = "bad_weight"


def winning_records(weighted_points: DataFrame) -> DataFrame:
    """One row per point_id: the latest-received copy, ties to the larger seq."""
    cols = ["dataset_id", "seq", "features", "weight", "observed_at", "received_at"]
    return weighted_points.groupBy("point_id").agg(
        F.max_by(F.struct(*cols), F.struct("received_at", "seq")).alias("r")
    ).select("point_id", *[F.col(f"r.{c}").alias(c) for c in cols])


def _finite(x):
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def judged_records(records: DataFrame, datasets: DataFrame) -> DataFrame:
    """Add the feed's ``dim`` and ``reason`` (NULL for valid records)."""
    looks_valid = F.col("features").isNotNull() & (F.size("features") > 0) & all_finite(F.col("features"))
    first = records.where(looks_valid).groupBy("dataset_id").agg(
        F.min_by(F.size("features"), F.struct("seq", "point_id")).alias("first_dim")
    )
    feeds = F.broadcast(
        datasets.select("dataset_id", "dims", "k", "window_size").join(first, "dataset_id", "left").select(
            "dataset_id", "k", "window_size", F.coalesce("dims", "first_dim").alias("dim")
        )
    )
    reason = (
        F.when(F.col("features").isNull(), F.lit(REASON_NULL_FEATURES))
        .when(F.col("dim").isNull() | (F.size("features") != F.col("dim")), F.lit(REASON_WRONG_LENGTH))
        .when(~all_finite(F.col("features")), F.lit(REASON_NON_FINITE))
        .when(~_finite(F.col("weight")) | (F.col("weight") < 0), F.lit(REASON_BAD_WEIGHT))
    )
    return records.join(feeds, "dataset_id", "left").withColumn("reason", reason)


def valid_records(weighted_points: DataFrame, datasets: DataFrame) -> DataFrame:
    """Valid records, not numbered.

    Columns: dataset_id, point_id, seq, features, weight, k, window_size.
    """
    return judged_records(winning_records(weighted_points), datasets).where(F.col("reason").isNull()).select(
        "dataset_id", "point_id", "seq", "features", "weight", "k", "window_size"
    )


def clean_points(weighted_points: DataFrame, datasets: DataFrame) -> DataFrame:
    """Valid records numbered 0, 1, 2, ... per feed by (seq, point_id).

    Columns: dataset_id, point_id, seq, id, features, weight, k, window_size.
    """
    return gapless_ids(valid_records(weighted_points, datasets), ["dataset_id"], ["seq", "point_id"]).select(
        "dataset_id", "point_id", "seq", "id", "features", "weight", "k", "window_size"
    )
