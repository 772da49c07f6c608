"""Jobs over saved centre state: restart state, history, drift, and every
report that scores clean weighted points against the latest saved centres.

The latest centres are at most k per feed of the catalogue, so their sets are
broadcast; every per-point step is a map over the points, and every
per-cluster figure is a partially combined aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carrykm.functions.vectors import euclidean
from carrykm.operators import reports
from carrykm.operators import snapshots as S
from carrykm.operators.chain import RULE_FIRST, run_chain
from carrykm.operators.vector_stats import feature_summary
from carrykm.plans import lines as line_jobs
from carrykm.plans import weighted as weighted_jobs
from carrykm.session import materialize, scratch_path
from carrykm.sinks import writers
from carrykm.sources import tables


def latest_centres(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.latest_committed(tables.summary_snapshots(spark, tables_dir))


def latest_committed_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed, the centres of its latest committed saved batch (the state a
    restarted run resumes from), with replayed copies removed."""
    return latest_centres(spark, tables_dir)


def upsert_summary_history(
    spark: SparkSession, tables_dir: str, history_dir: str | None = None
) -> DataFrame:
    """Merge committed saved state into a history table keyed by feed, window
    and centre, keeping the newest version of each key.

    The history is stored as numbered versions under ``history_dir``; each
    merge reads the newest version and writes the next, so a merge never
    overwrites what it reads and re-running it leaves the content unchanged.
    """
    updates = S.history_updates(tables.summary_snapshots(spark, tables_dir))
    return merge_into_history(spark, updates, history_dir or scratch_path(spark, "history"))


def merge_into_history(spark: SparkSession, updates: DataFrame, history_dir: str) -> DataFrame:
    """Merge ``updates`` into the newest version under ``history_dir`` and
    write the result as the next version."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(history_dir)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    versions = []
    if fs.exists(jvm_path):
        for st in fs.listStatus(jvm_path):
            name = st.getPath().getName()
            if name.startswith("v=") and fs.exists(spark._jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
                versions.append(int(name[2:]))
    current = spark.read.parquet(f"{history_dir}/v={max(versions)}") if versions else None
    merged = S.merge_history(current, updates)
    nxt = (max(versions) + 1) if versions else 0
    merged.write.parquet(f"{history_dir}/v={nxt}")
    return spark.read.parquet(f"{history_dir}/v={nxt}").select(*S.HISTORY_COLS)


def snapshot_center_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each saved centre moved, and its weight changed, between
    consecutive committed batches of a run."""
    return S.centre_shifts(tables.summary_snapshots(spark, tables_dir))


def _latest_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.centre_sets(latest_centres(spark, tables_dir), ["dataset_id"])


def assignments(spark: SparkSession, tables_dir: str, reused: bool = False) -> DataFrame:
    """Clean weighted points of feeds with saved centres, each with its
    nearest latest centre and the distance to it.

    ``reused``: the caller reads the result in several branches, so it is
    written once to the shared checkpoint folder.
    """
    pts = weighted_jobs.valid(spark, tables_dir).select("dataset_id", "point_id", "features", "weight", "k")
    out = reports.assign(pts, _latest_sets(spark, tables_dir), ["dataset_id"], broadcast=True)
    return materialize(out, "assignments") if reused else out


def assign_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label every clean weighted point with its nearest latest saved centre."""
    return assignments(spark, tables_dir).select("dataset_id", "point_id", "prediction", "dist")


def distance_report_latest_centers(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """The per-point distance report against the latest saved centres: own
    centre and its weight, distance, the cluster's minimum distance, and the
    margins to every centre. It is written as CSV with vectors as text, one
    folder per feed, under ``output_dir`` (by default a fresh folder)."""
    assigned = assignments(spark, tables_dir, reused=True).join(
        F.broadcast(_latest_sets(spark, tables_dir)), "dataset_id"
    )
    report = reports.with_margins(assigned, ["dataset_id"], "k", broadcast=True).select(
        "dataset_id", "point_id", "features", F.col("weight").alias("input_weight"), "prediction",
        "center", F.col("centre_weight").alias("weight"), "dist", "min_dist", "margins",
    )
    report = materialize(report, "reports", spread=False)
    writers.write_csv_report(report, output_dir or scratch_path(spark, "reports-text"), ["dataset_id"])
    return report


def attach_centers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every clean weighted point with its nearest latest centre and that
    centre's weight; the point's own weight is ``input_weight``."""
    return assignments(spark, tables_dir).select(
        "dataset_id", "point_id", "features", F.col("weight").alias("input_weight"), "prediction",
        "center", F.col("centre_weight").alias("weight"),
    )


def with_center_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every clean weighted point with its own centre and the Euclidean
    distance to it (unsquared, unweighted)."""
    return assignments(spark, tables_dir).select("dataset_id", "point_id", "features", "prediction", "center", "dist")


def _cluster_minima(assigned: DataFrame) -> DataFrame:
    return assigned.groupBy("dataset_id", "prediction").agg(F.min("dist").alias("min_dist"))


def cluster_min_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per latest centre with points: the smallest member-to-centre distance."""
    return _cluster_minima(assignments(spark, tables_dir))


def attach_min_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every clean weighted point with its distance and its cluster's smallest
    distance. The minima (at most k per feed) are broadcast back."""
    assigned = assignments(spark, tables_dir, reused=True)
    return assigned.join(F.broadcast(_cluster_minima(assigned)), ["dataset_id", "prediction"]).select(
        "dataset_id", "point_id", "prediction", "dist", "min_dist"
    )


def center_margins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every clean weighted point's margins to the k centres of its feed: 0 for
    its own centre, else the distance to centre j minus its own cluster's
    smallest distance; NULL where the feed has no centre j."""
    assigned = assignments(spark, tables_dir, reused=True).join(
        F.broadcast(_latest_sets(spark, tables_dir)), "dataset_id"
    )
    return reports.with_margins(assigned, ["dataset_id"], "k", broadcast=True).select(
        "dataset_id", "point_id", "prediction", "margins"
    )


def distinct_centers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed, the latest centres that have at least one point, one row per
    centre number (the centre list a wide report is built from)."""
    used = assignments(spark, tables_dir).select("dataset_id", "prediction").distinct()
    return latest_centres(spark, tables_dir).join(used, ["dataset_id", "prediction"], "left_semi").select(
        "dataset_id", "prediction", F.col("features").alias("center")
    )


def _per_centre(spark: SparkSession, tables_dir: str, stats: DataFrame, fill: dict) -> DataFrame:
    centres = latest_centres(spark, tables_dir).select("dataset_id", "prediction")
    return centres.join(stats, ["dataset_id", "prediction"], "left").fillna(fill)


def cluster_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per latest centre: how many clean weighted points it is nearest to."""
    counts = assignments(spark, tables_dir).groupBy("dataset_id", "prediction").agg(
        F.count(F.lit(1)).alias("points")
    )
    return _per_centre(spark, tables_dir, counts, {"points": 0})


def cluster_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per latest centre: the total weight of its assigned points."""
    sums = assignments(spark, tables_dir).groupBy("dataset_id", "prediction").agg(
        F.sum("weight").alias("weight")
    )
    return _per_centre(spark, tables_dir, sums, {"weight": 0.0})


def cluster_distance_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per latest centre with points: count, smallest, largest and weighted mean distance."""
    return assignments(spark, tables_dir).groupBy("dataset_id", "prediction").agg(
        F.count(F.lit(1)).alias("points"),
        F.min("dist").alias("min_dist"),
        F.max("dist").alias("max_dist"),
        F.sum(F.col("weight") * F.col("dist")).alias("__wd"),
        F.sum("weight").alias("__w"),
    ).select(
        "dataset_id", "prediction", "points", "min_dist", "max_dist",
        F.when(F.col("__w") > 0, F.col("__wd") / F.col("__w")).alias("mean_dist"),
    )


def point_center_distances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every clean weighted point against every latest centre of its feed,
    ranked from the nearest (equal distances by lower prediction)."""
    pts = weighted_jobs.valid(spark, tables_dir).select("dataset_id", "point_id", "features")
    ranked = F.array_sort(
        F.transform(
            "centres",
            lambda c: F.struct(
                euclidean(F.col("features"), c["features"]).alias("distance"),
                c["prediction"].alias("prediction"),
            ),
        )
    )
    return (
        pts.join(F.broadcast(_latest_sets(spark, tables_dir)), "dataset_id")
        .select("dataset_id", "point_id", F.posexplode(ranked).alias("pos", "c"))
        .select(
            "dataset_id", "point_id", F.col("c.prediction").alias("prediction"),
            F.col("c.distance").alias("distance"), (F.col("pos") + 1).cast("int").alias("rank"),
        )
    )


def farthest_points_per_cluster(spark: SparkSession, tables_dir: str, m: int = 10) -> DataFrame:
    """Per latest centre, its ``m`` assigned points farthest from it.

    The row-number limit is applied before the shuffle as well, so each map
    task sends at most ``m`` rows per centre.
    """
    order = Window.partitionBy("dataset_id", "prediction").orderBy(F.col("dist").desc(), F.col("point_id"))
    return (
        assignments(spark, tables_dir)
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= m)
        .select("dataset_id", "prediction", F.col("rank").cast("int").alias("rank"), "point_id", "dist", "weight")
    )


def cluster_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed: weighted sum of squared distances to the nearest latest centre."""
    return assignments(spark, tables_dir).groupBy("dataset_id").agg(
        F.count(F.lit(1)).alias("points"),
        F.sum("weight").alias("total_weight"),
        F.sum(F.col("weight") * F.col("dist") * F.col("dist")).alias("cost"),
    ).withColumn(
        "mean_cost", F.when(F.col("total_weight") != 0, F.col("cost") / F.col("total_weight"))
    )


def cluster_silhouette(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed: weighted squared-Euclidean silhouette of the clean weighted
    points under their nearest latest centres."""
    assigned = assignments(spark, tables_dir, reused=True)
    feeds = assigned.select("dataset_id").distinct()
    sil = reports.silhouette(assigned, ["dataset_id"], broadcast=True)
    return feeds.join(sil, "dataset_id", "left").select(
        "dataset_id", F.coalesce("clusters", F.lit(0)).alias("clusters"), "silhouette"
    )


def cluster_feature_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per latest centre with points: weighted mean, minimum and maximum of
    each coordinate of its assigned points."""
    return feature_summary(assignments(spark, tables_dir), ["dataset_id", "prediction"])


def approx_dist_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Per latest centre with points: approximate 50th, 90th and 99th
    percentile of point-to-centre distance (rank error about 1/accuracy)."""
    q = F.percentile_approx("dist", [0.5, 0.9, 0.99], accuracy)
    return assignments(spark, tables_dir).groupBy("dataset_id", "prediction").agg(
        F.count(F.lit(1)).alias("points"), q.alias("q")
    ).select(
        "dataset_id", "prediction", "points",
        F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"),
    )


def merge_with_summary(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """The next window's clustering input for each feed with saved state: the
    points of window w+1 appended to the latest centres (covering windows up
    to w), matched by column name. It is written per feed and window under
    ``output_dir`` (by default a fresh folder)."""
    state = latest_centres(spark, tables_dir)
    next_window = state.groupBy("dataset_id").agg((F.max("window_id") + 1).alias("window_id"))
    pts = line_jobs.window_points(spark, tables_dir, next_window).select(
        "dataset_id", "window_id", "id", F.lit(None).cast("int").alias("prediction"), "features", "weight"
    )
    centres = state.select(
        "dataset_id", (F.col("window_id") + 1).alias("window_id"), "prediction", "features", "weight"
    )
    merged = pts.unionByName(centres, allowMissingColumns=True)
    merged = writers.written(merged, output_dir or scratch_path(spark, "merged"), ["dataset_id", "window_id"])
    return merged.select("dataset_id", "id", "prediction", "features", "weight")


def resume_incremental_kmeans(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Restart each feed's deterministic chain from its latest committed saved
    state and continue over the text points of later windows. Feeds without
    state start at window 1. Only the new windows' summaries are written
    (dynamic partition overwrite), under ``output_dir`` (by default a fresh
    folder)."""
    state = latest_centres(spark, tables_dir)
    covered = state.groupBy("dataset_id").agg(F.max("window_id").alias("covered"))
    pts = materialize(
        line_jobs.points(spark, tables_dir)
        .join(F.broadcast(covered), "dataset_id", "left")
        .where(F.col("window_id") > F.coalesce(F.col("covered"), F.lit(0)))
        .select("dataset_id", "id", "window_id", "features", "weight"),
        "resume-points",
    )
    feeds = tables.datasets(spark, tables_dir).select("dataset_id", "k", "window_size")
    initial = state.select("dataset_id", "window_id", "prediction", "features", "weight")
    out = run_chain(spark, pts, feeds, RULE_FIRST, initial_state=initial)
    writers.write_by_window(out, output_dir or scratch_path(spark, "resumed"), new=output_dir is None)
    return out

