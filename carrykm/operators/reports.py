"""Assignment, distance reports, cost and silhouette against given centres.

Centres are gathered into one array per group (a feed, or a feed's window), at
most k entries. Sets of feeds are sent to the points; sets of windows, whose
number grows with the data, are joined to them. No point-by-centre pairs are
ever materialized as rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carrykm.functions.vectors import euclidean, nearest, squared_distance
from carrykm.operators.nearest import with_nearest
from carrykm.operators.vector_stats import vector_totals


def centre_sets(centres: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per group with ``centres``: array of (prediction, features, weight)."""
    return centres.groupBy(*keys).agg(
        F.array_sort(
            F.collect_list(
                F.struct(
                    F.col("prediction").cast("int").alias("prediction"),
                    F.col("features").alias("features"),
                    F.col("weight").alias("weight"),
                )
            )
        ).alias("centres")
    )


def assign(points: DataFrame, sets: DataFrame, keys: Sequence[str], broadcast: bool = False) -> DataFrame:
    """Add prediction, center, centre_weight, dist (Euclidean) to each point.

    ``broadcast`` is for centre sets bounded by the catalogue (k per feed);
    sets that grow with the data (one per window) are shuffle-joined, and their
    array stays in the result as ``centres``. Points without centres are left out.
    """
    keys = list(keys)
    if broadcast:
        near = with_nearest(points, sets, keys).where(F.col("prediction").isNotNull())
        return near.withColumn("dist", F.sqrt("d2")).drop("d2")
    near = nearest(F.col("features"), F.col("centres"))
    return (
        points.join(sets, keys)
        .withColumn("__near", near)
        .withColumn("prediction", F.col("__near.prediction"))
        .withColumn("center", F.col("__near.features"))
        .withColumn("dist", F.sqrt(F.col("__near.d2")))
        .withColumn(
            "centre_weight",
            F.get(F.filter("centres", lambda c: c["prediction"] == F.col("prediction")), 0)["weight"],
        )
        .drop("__near")
    )


def with_margins(assigned: DataFrame, keys: Sequence[str], k_col: str = "k", broadcast: bool = False) -> DataFrame:
    """Add ``min_dist`` (smallest dist in the row's cluster) and ``margins``.

    ``margins[j]`` is 0 for the own centre, the distance to centre j minus the
    own cluster's ``min_dist`` otherwise, NULL when there is no centre j.

    The minimum is a partially combined aggregate joined back (broadcast when
    the clusters are bounded by the catalogue), so a large cluster is never
    gathered in one task.
    """
    keys = list(keys)
    mins = assigned.groupBy(*keys, "prediction").agg(F.min("dist").alias("min_dist"))
    withmin = assigned.join(F.broadcast(mins) if broadcast else mins, keys + ["prediction"])
    # Each row's distance to every centre is computed once, keyed by centre
    # number, and laid over the k slots (in slot order) by a hash-based map
    # merge, so a row costs O(k * dim) rather than a search per slot.
    slots = F.sequence(F.lit(0), F.col(k_col) - 1)
    empty = F.map_from_arrays(slots, F.array_repeat(F.lit(None).cast("double"), F.col(k_col)))
    by_centre = F.map_from_arrays(
        F.transform("centres", lambda c: c["prediction"]),
        F.transform("centres", lambda c: euclidean(F.col("features"), c["features"]) - F.col("min_dist")),
    )
    margins = F.map_values(
        F.map_zip_with(
            empty, by_centre, lambda j, _, m: F.when(j == F.col("prediction"), F.lit(0.0)).otherwise(m)
        )
    )
    return withmin.withColumn("margins", margins)


def silhouette(assigned: DataFrame, keys: Sequence[str], broadcast: bool = False) -> DataFrame:
    """Weighted squared-Euclidean silhouette per group. ``broadcast`` is for
    groups bounded by the catalogue (feeds): points are then not shuffled.

    For point i in cluster A, a(i) is the weight-averaged squared distance to
    the points of A (itself included) and b(i) the smallest such average over
    other clusters; both come from per-cluster totals (weight, weighted sum,
    weighted squared norm), so no pairs are formed. s(i) = (b - a) / max(a, b),
    0 when i is alone in A or max(a, b) = 0. Zero-weight points and clusters
    without weight are left out. Returns keys, clusters, silhouette (NULL when
    fewer than two clusters count).
    """
    keys = list(keys)
    small = F.broadcast if broadcast else lambda totals: totals
    positive = assigned.where(F.col("weight") > 0)
    # Distances do not change under translation; centring each group on its
    # mean keeps the squared norms small, so the expansion below loses no
    # precision on large coordinates.
    origin = vector_totals(positive.withColumn("__one", F.lit(1.0)), keys, weight="__one").select(
        *keys, F.transform("wsum", lambda s: s / F.col("tw")).alias("__origin")
    )
    pts = (
        positive.join(small(origin), keys)
        .withColumn("features", F.zip_with("features", "__origin", lambda a, b: a - b))
        .drop("__origin")
        .withColumn("__sq", squared_distance(F.col("features"), F.array_repeat(F.lit(0.0), F.size("features"))))
    )
    sums = vector_totals(pts, keys + ["prediction"])
    sq = pts.groupBy(*keys, "prediction").agg(F.sum(F.col("weight") * F.col("__sq")).alias("tq"))
    stats = (
        sums.join(sq, keys + ["prediction"])
        .withColumnRenamed("n", "tn")
        .groupBy(*keys)
        .agg(
            F.collect_list(F.struct("prediction", "tw", "tq", "tn", "wsum")).alias("stats"),
            F.count(F.lit(1)).alias("clusters"),
        )
    )

    def avg_sq(c):
        dot = F.aggregate(
            F.zip_with(F.col("features"), c["wsum"], lambda a, b: a * b), F.lit(0.0), lambda s, v: s + v
        )
        return F.col("__sq") - F.lit(2.0) * dot / c["tw"] + c["tq"] / c["tw"]

    scored = (
        pts.join(small(stats), keys)
        .withColumn("__own", F.get(F.filter("stats", lambda c: c["prediction"] == F.col("prediction")), 0))
        .withColumn("__a", F.greatest(avg_sq(F.col("__own")), F.lit(0.0)))
        .withColumn(
            "__b",
            F.array_min(
                F.transform(
                    F.filter("stats", lambda c: c["prediction"] != F.col("prediction")),
                    lambda c: F.greatest(avg_sq(c), F.lit(0.0)),
                )
            ),
        )
        .withColumn(
            "__s",
            F.when((F.col("__own.tn") <= 1) | (F.greatest("__a", "__b") == 0), F.lit(0.0)).otherwise(
                (F.col("__b") - F.col("__a")) / F.greatest("__a", "__b")
            ),
        )
    )
    return scored.groupBy(*keys).agg(
        F.first("clusters").cast("int").alias("clusters"),
        (F.sum(F.col("weight") * F.col("__s")) / F.sum("weight")).alias("__sil"),
    ).select(
        *keys, "clusters", F.when(F.col("clusters") >= 2, F.col("__sil")).alias("silhouette")
    )
