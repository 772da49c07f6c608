"""Scalable k-means++ (k-means||, Bahmani et al., 2012) for every feed at once.

Distributed part (DataFrame operations over all points):

* one starting candidate per feed: the positive-weight point with the
  smallest seeded hash (a uniform pick that does not depend on partitioning);
* ``steps`` rounds: each point's cost is its squared distance to the nearest
  candidate; it is sampled when a seeded hash in [0, 1) falls below
  ``2 k w cost / sum(w cost)``; the expected sample is 2k per round;
* candidates are weighted by the total weight of the points nearest to them.

Local part (one small group per feed, in a grouped Pandas UDF): weighted
k-means++ picks k of the weighted candidates. The candidates a round adds
(about 2k rows per feed) are written as a small table and broadcast to the
next round, so the plan does not grow with the rounds and no candidate
passes through the driver.

When sampling gives fewer than ``min(k, distinct positive-weight vectors)``
candidates, the first distinct vectors in seeded-hash order fill the gap, so
a feed always gets exactly that many distinct seeds, each a real point.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, LongType, StructField, StructType

from carrykm.operators import kernels
from carrykm.operators.nearest import with_nearest
from carrykm.operators.summarize import first_distinct_seeds
from carrykm.session import materialize

SEED_SCHEMA = StructType(
    [
        StructField("dataset_id", LongType()),
        StructField("prediction", IntegerType()),
        StructField("features", ArrayType(DoubleType())),
    ]
)

def _unit_hash(*cols) -> F.Column:
    """A seeded hash mapped to [0, 1)."""
    h = F.xxhash64(*cols)
    return (F.pmod(h, F.lit(1 << 52)).cast("double")) / F.lit(float(1 << 52))


def _candidate_sets(cands: DataFrame) -> DataFrame:
    """One array of candidates per feed, sorted so that a point equally near
    two candidates picks the same one however the rows arrived."""
    return cands.groupBy("dataset_id").agg(
        F.array_sort(
            F.collect_list(F.struct(F.lit(0).alias("prediction"), "features", F.lit(0.0).alias("weight")))
        ).alias("centres")
    )


def _pick(cands: pd.DataFrame, xb: np.ndarray | None, k: int, rng: np.random.Generator) -> np.ndarray:
    """k distinct seeds from weighted candidates, topped up from the backups."""
    target = min(k, 0 if xb is None else len(xb))
    if len(cands):
        xc = np.stack([np.asarray(v, dtype=float) for v in cands["features"]])
        wc = cands["cweight"].to_numpy(dtype=float)
    else:
        xc, wc = np.zeros((0, xb.shape[1])), np.zeros(0)
    if len(xc) < target:
        present = {row.tobytes() for row in (xc + 0.0)}
        extra = [row for row in (xb + 0.0) if row.tobytes() not in present][: target - len(xc)]
        xc = np.vstack([xc, np.asarray(extra)]) if len(xc) else np.asarray(extra)
        wc = np.concatenate([wc, np.ones(len(extra))])
    if len(xc) > target:
        xc = kernels._weighted_plus_plus(xc, wc, target, rng)
    return xc


def _local_pick(seed: int, k_values: tuple[int, ...] | None = None):
    """Grouped step: seeds for the feed's own k, or for each of ``k_values``."""

    def run(cands: pd.DataFrame, backups: pd.DataFrame) -> pd.DataFrame:
        cols = ["dataset_id", "prediction", "features"] if k_values is None else ["dataset_id", "k", "prediction", "features"]
        if len(cands) == 0 and len(backups) == 0:
            return pd.DataFrame(columns=cols)
        src = cands if len(cands) else backups
        dataset_id = int(src["dataset_id"].iloc[0])
        # Candidates arrive in shuffle order; sort them so the seeded picks do not depend on it.
        order = sorted(range(len(cands)), key=lambda i: tuple(cands["features"].iloc[i]))
        cands = cands.iloc[order]
        backups = backups.sort_values("prediction")
        xb = np.stack([np.asarray(v, dtype=float) for v in backups["features"]]) if len(backups) else None
        out = []
        for k in (int(src["k"].iloc[0]),) if k_values is None else k_values:
            rng = np.random.default_rng([seed, dataset_id % 1_000_003, k])
            for p, row in enumerate(_pick(cands, xb, k, rng)):
                key = (dataset_id, p) if k_values is None else (dataset_id, k, p)
                out.append((*key, [float(v) for v in row]))
        return pd.DataFrame(out, columns=cols)

    return run


def parallel_candidates(
    spark: SparkSession, points: DataFrame, k_col: str, k_max: int, steps: int = 3, seed: int = 42
) -> tuple[DataFrame, DataFrame]:
    """Weighted k-means|| candidates per feed, and backup seeds.

    ``points``: dataset_id, point_id, features, weight and ``k_col``.
    Returns (candidates: dataset_id, features, cweight, k; backups: the first
    distinct positive-weight vectors in seeded-hash order, numbered).

    Points are read as they are in every round and compared with all candidates
    so far (a few k per feed), so no round writes them again.
    """
    pos = points.where(F.col("weight") > 0).select(
        "dataset_id", "point_id", "features", "weight", F.col(k_col).alias("k")
    )
    start = pos.groupBy("dataset_id").agg(
        F.min_by("features", _unit_hash(F.lit(seed), F.lit(-1), "point_id")).alias("features")
    )
    found = materialize(start, "kmeans-parallel-candidates", spread=False)
    for step in range(steps):
        near = with_nearest(pos, _candidate_sets(found), ["dataset_id"])
        totals = near.groupBy("dataset_id").agg(F.sum(F.col("weight") * F.col("d2")).alias("total"))
        added = materialize(
            near.join(F.broadcast(totals), "dataset_id")
            .where(F.col("total") > 0)
            .where(
                _unit_hash(F.lit(seed), F.lit(step), "point_id")
                < F.lit(2.0) * F.col("k") * F.col("weight") * F.col("d2") / F.col("total")
            )
            .select("dataset_id", "features"),
            "kmeans-parallel-candidates",
            spread=False,
        )
        found = found.unionByName(added)
    weighted = with_nearest(pos, _candidate_sets(found), ["dataset_id"]).groupBy(
        "dataset_id", F.col("center").alias("features")
    ).agg(F.sum("weight").alias("cweight"), F.first("k").alias("k"))
    backups = first_distinct_seeds(
        pos.withColumn("__h", F.xxhash64(F.lit(seed), "point_id")), ["dataset_id"], ["__h", "point_id"], "k", k_max,
        keep_k=True,
    )
    return weighted, backups


def parallel_init(
    spark: SparkSession, points: DataFrame, k_col: str, k_max: int, steps: int = 3, seed: int = 42
) -> DataFrame:
    """k seeds per feed by k-means||.

    ``points``: dataset_id, point_id, features, weight and ``k_col``.
    Returns dataset_id, prediction, features.
    """
    weighted, backups = parallel_candidates(spark, points, k_col, k_max, steps, seed)
    return (
        weighted.groupBy("dataset_id")
        .cogroup(backups.groupBy("dataset_id"))
        .applyInPandas(_local_pick(seed), SEED_SCHEMA)
    )


def parallel_init_each_k(
    spark: SparkSession, points: DataFrame, k_values: tuple[int, ...], steps: int = 3, seed: int = 42
) -> DataFrame:
    """Seeds per feed for every k in ``k_values`` from one k-means|| run.

    Candidates are drawn once with the largest k, whose oversampling (2k per
    round) covers every smaller k; weighted k-means++ then picks each k's
    seeds from them. Returns dataset_id, k, prediction, features.
    """
    k_top = max(k_values)
    weighted, backups = parallel_candidates(
        spark, points.withColumn("__k", F.lit(k_top)), "__k", k_top, steps, seed
    )
    schema = "dataset_id long, k int, prediction int, features array<double>"
    return (
        weighted.groupBy("dataset_id")
        .cogroup(backups.groupBy("dataset_id"))
        .applyInPandas(_local_pick(seed, tuple(k_values)), schema)
    )
