"""Jobs built on the window chain over text points.

The deterministic chain (first-k-distinct seeds) is the flagship; the original
job's variant seeds each window with k-means|| instead. The per-window reports
(distance report, cost, silhouette, drift, plot layers) are computed from the
chain's summaries for all windows at once, since each window's report only
needs its own points, its own summary and the previous one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carrykm.functions.vectors import all_finite, nearest
from carrykm.operators import reports
from carrykm.operators.chain import RULE_FIRST, RULE_PARALLEL, run_chain
from carrykm.operators.numbering import gapless_ids
from carrykm.operators.vector_stats import feature_summary
from carrykm.operators.window_search import nearest_in_windows
from carrykm.operators.windows import uniform_window
from carrykm.plans import lines as line_jobs
from carrykm.sinks import writers
from carrykm.sources import tables
from carrykm.session import materialize, scratch_path


def chain_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text points of every feed, materialized once under the checkpoint folder.

    The chain reads them twice (to size its blocks, then to run), and the
    reports read them again, so the parse and numbering run only once.
    """
    return materialize(
        line_jobs.points(spark, tables_dir).select(
            "dataset_id", "id", "window_id", "features", "weight", "k", "window_size"
        ),
        "chain-points",
    )


def _feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.datasets(spark, tables_dir).select("dataset_id", "k", "window_size")


def deterministic_chain(spark: SparkSession, tables_dir: str, pts: DataFrame | None = None) -> DataFrame:
    """All window summaries of the deterministic chain, written once.

    The reports read the summaries in several branches (carried rows, centre
    sets, cluster minima); writing them (at most k rows per window) under
    the checkpoint folder runs the chain once instead of once per branch.
    """
    pts = pts if pts is not None else chain_points(spark, tables_dir)
    return run_chain(spark, pts, _feeds(spark, tables_dir), RULE_FIRST)


def seeded_chain(spark: SparkSession, tables_dir: str, pts: DataFrame, seed: int) -> DataFrame:
    """All window summaries with k-means|| seeds, as the original job fits them, written once."""
    return run_chain(
        spark, pts, _feeds(spark, tables_dir), RULE_PARALLEL, seed=seed, output_dir=scratch_path(spark, "chain-summaries")
    )


def incremental_kmeans_per_dataset(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deterministic incremental weighted k-means per feed.

    Window 1 is summarized from its points; window n from its points plus
    window n-1's centres as weighted points. Seeds are the first k distinct
    vectors (carried centres by prediction, then points by id); one weighted
    assign-and-move step; a final reassignment gives the weights. Only the
    carried summary passes between windows. The summaries are written
    partitioned by feed and window under ``output_dir`` (by default a fresh
    folder).
    """
    summaries = deterministic_chain(spark, tables_dir)
    writers.write_by_window(summaries, output_dir or scratch_path(spark, "summaries"), new=output_dir is None)
    return summaries


def embedding_points(spark: SparkSession, tables_dir: str, window_size: int = 100) -> DataFrame:
    """Valid embeddings as weight-1 points in uniform windows of ``window_size``.

    A row is valid when its vector is non-empty, all finite, and as long as
    the valid-looking row with the smallest vec_id.
    """
    emb = tables.embeddings(spark, tables_dir).select(
        "vec_id", F.col("embedding").cast("array<double>").alias("features")
    )
    emb = emb.withColumn("dataset_id", F.lit(0).cast("long"))
    looks_valid = F.col("features").isNotNull() & (F.size("features") > 0) & all_finite(F.col("features"))
    width = emb.where(looks_valid).groupBy("dataset_id").agg(F.min_by(F.size("features"), "vec_id").alias("width"))
    valid = emb.join(F.broadcast(width), "dataset_id").where(looks_valid & (F.size("features") == F.col("width")))
    numbered = gapless_ids(valid, ["dataset_id"], ["vec_id"])
    return numbered.select(
        "dataset_id", "id",
        uniform_window(F.col("id"), F.lit(window_size)).alias("window_id"),
        "features", F.lit(1.0).alias("weight"),
    )


def embedding_window_summaries(spark: SparkSession, tables_dir: str, k: int = 5, window_size: int = 100) -> DataFrame:
    """The deterministic chain on the shared embeddings table: k centres per
    window of ``window_size`` vectors, carried forward window by window."""
    pts = embedding_points(spark, tables_dir, window_size)
    feeds = spark.createDataFrame([(0, k, window_size)], "dataset_id long, k int, window_size long")
    return run_chain(spark, pts, feeds, RULE_FIRST).select("window_id", "prediction", "features", "weight")


def merged_inputs(pts: DataFrame, summaries: DataFrame) -> DataFrame:
    """Each window's clustering input: its points, plus window n-1's centres
    as weighted rows with a NULL id."""
    new = pts.select("dataset_id", "window_id", "id", "features", F.col("weight").alias("input_weight"))
    carried = summaries.select(
        "dataset_id", (F.col("window_id") + 1).alias("window_id"),
        F.lit(None).cast("long").alias("id"), "features", F.col("weight").alias("input_weight"),
    ).join(new.select("dataset_id", "window_id").distinct(), ["dataset_id", "window_id"], "left_semi")
    return new.unionByName(carried)


def distance_reports(spark: SparkSession, tables_dir: str, pts: DataFrame, summaries: DataFrame) -> DataFrame:
    k = F.broadcast(_feeds(spark, tables_dir).select("dataset_id", "k"))
    return nearest_in_windows(merged_inputs(pts, summaries).join(k, "dataset_id"), summaries, margins=True).select(
        "dataset_id", "window_id", "id", "features", "input_weight", "prediction", "center",
        F.col("centre_weight").alias("weight"), "dist", "min_dist", "margins",
    )


def window_distance_reports(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Per window of the deterministic chain: every merged-input row's nearest
    centre, distance, its cluster's minimum distance and margins to all
    centres. Each window's report is written as CSV with vectors as text under
    ``output_dir`` (by default a fresh folder)."""
    pts = chain_points(spark, tables_dir)
    report = distance_reports(spark, tables_dir, pts, deterministic_chain(spark, tables_dir, pts))
    report = materialize(report, "reports", spread=False)
    writers.write_csv_report(writers.with_window_range(report), output_dir or scratch_path(spark, "reports-text"), writers.WINDOW_RANGES)
    return report


def window_cost_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per window: new and carried rows, input weight and weighted squared cost."""
    pts = chain_points(spark, tables_dir)
    summaries = deterministic_chain(spark, tables_dir, pts)
    return nearest_in_windows(merged_inputs(pts, summaries), summaries).groupBy("dataset_id", "window_id").agg(
        F.count("id").alias("new_points"),
        F.sum(F.when(F.col("id").isNull(), 1).otherwise(0)).cast("long").alias("carried"),
        F.sum("input_weight").alias("input_weight"),
        F.sum(F.col("input_weight") * F.col("dist") * F.col("dist")).alias("cost"),
    ).withColumn("mean_cost", F.col("cost") / F.col("input_weight"))


def window_silhouette_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per window: weighted squared-Euclidean silhouette of its merged input."""
    keys = ["dataset_id", "window_id"]
    pts = chain_points(spark, tables_dir)
    summaries = deterministic_chain(spark, tables_dir, pts)
    merged = merged_inputs(pts, summaries).withColumnRenamed("input_weight", "weight")
    assigned = nearest_in_windows(merged, summaries)
    sil = reports.silhouette(assigned, keys)
    windows = merged.select(*keys).distinct()
    return windows.join(sil, keys, "left").select(
        *keys, F.coalesce("clusters", F.lit(0)).alias("clusters"), "silhouette"
    )


def window_feature_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per window and centre of the deterministic chain: rows, total weight and
    the weighted mean, minimum and maximum of each coordinate of the window's
    merged input (its points and the carried centres) assigned to that centre.

    Windows hold at most ``window_size`` points, so no group is larger than a
    window; the per-coordinate sums are partially combined before the shuffle.
    """
    keys = ["dataset_id", "window_id"]
    pts = chain_points(spark, tables_dir)
    summaries = deterministic_chain(spark, tables_dir, pts)
    merged = merged_inputs(pts, summaries).withColumnRenamed("input_weight", "weight")
    assigned = nearest_in_windows(merged, summaries)
    return feature_summary(assigned, keys + ["prediction"])


def center_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per centre of window n >= 2: the nearest centre of window n-1, how far
    apart they are and how the weight changed."""
    summaries = deterministic_chain(spark, tables_dir)
    previous = reports.centre_sets(
        summaries.withColumn("window_id", F.col("window_id") + 1), ["dataset_id", "window_id"]
    )
    near = nearest(F.col("features"), F.col("centres"))
    return (
        summaries.where(F.col("window_id") >= 2)
        .join(previous, ["dataset_id", "window_id"])
        .withColumn("__n", near)
        .select(
            "dataset_id", "window_id", "prediction",
            F.col("__n.prediction").alias("matched_prediction"),
            F.sqrt(F.col("__n.d2")).alias("shift"),
            (F.col("weight") - F.get(F.filter("centres", lambda c: c["prediction"] == F.col("__n.prediction")), 0)["weight"]).alias("weight_change"),
        )
    )


def plot_layers(pts: DataFrame, summaries: DataFrame) -> DataFrame:
    pts2 = pts.where(F.size("features") >= 2)
    feeds2 = pts2.select("dataset_id").distinct()
    sums2 = summaries.join(feeds2, "dataset_id", "left_semi")
    windows = pts2.select("dataset_id", "window_id").distinct()

    def xy(df, layer):
        return df.select(
            "dataset_id", "window_id", F.lit(layer).alias("layer"),
            F.col("features")[0].alias("x"), F.col("features")[1].alias("y"), "weight",
        )

    previous = sums2.withColumn("window_id", F.col("window_id") + 1).join(
        windows, ["dataset_id", "window_id"], "left_semi"
    )
    return xy(pts2, "points").unionByName(xy(previous, "previous")).unionByName(xy(sums2, "centres"))


def window_plot_layers(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Per window: the rows behind its scatter plot (new points, previous
    centres, new centres) on the first two coordinates."""
    pts = chain_points(spark, tables_dir)
    layers = plot_layers(pts, deterministic_chain(spark, tables_dir, pts))
    if output_dir is not None:
        writers.write_partitioned(writers.with_window_range(layers), output_dir, writers.WINDOW_RANGES)
    return layers


def summary_coordinates_long(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Every window summary unpacked to one row per coordinate, written by feed
    and window under ``output_dir`` (by default a fresh folder)."""
    out = deterministic_chain(spark, tables_dir).select(
        "dataset_id", "window_id", "prediction",
        F.posexplode("features").alias("dim", "coordinate"), "weight",
    ).withColumn("dim", F.col("dim").cast("int"))
    writers.write_by_window(out, output_dir or scratch_path(spark, "coordinates"), new=output_dir is None)
    return out


def incremental_kmeans_from_lines(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None, seed: int = 42
) -> DataFrame:
    """The original job on every feed: each count window of text points plus
    the previous window's weighted centres is fitted with k centres seeded by
    k-means|| (3 rounds) and one weighted Lloyd step, then every input row is
    reassigned to its nearest fitted centre for the carried weights.

    It writes every window's input (from window 2 on with the carried centres),
    summary, distance report (CSV, vectors as text) and plot layers, by feed and
    range of windows, under ``output_dir`` (by default a fresh folder).
    """
    pts = chain_points(spark, tables_dir)
    output_dir = output_dir or scratch_path(spark, "job")
    summaries = seeded_chain(spark, tables_dir, pts, seed)
    ranged, keys = writers.with_window_range, writers.WINDOW_RANGES
    writers.write_partitioned(ranged(merged_inputs(pts, summaries)), f"{output_dir}/inputs", keys)
    kept = writers.written(ranged(summaries), f"{output_dir}/summaries", keys)
    writers.write_csv_report(ranged(distance_reports(spark, tables_dir, pts, summaries)), f"{output_dir}/reports", keys)
    writers.write_partitioned(ranged(plot_layers(pts, summaries)), f"{output_dir}/plots", keys)
    return kept.drop("window_range")
