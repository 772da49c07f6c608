"""Jobs over the structured weighted feed.

Clean weighted points are the valid, deduplicated records numbered per feed
in producer order (``seq``). Whole-feed summaries use the distributed
summary rule; per-window work uses bounded groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carrykm.functions.vectors import euclidean, normalized
from carrykm.operators import weighted as W
from carrykm.operators.chain import RULE_FIRST, run_chain, summarize_groups
from carrykm.operators.kmeans_parallel import parallel_init, parallel_init_each_k
from carrykm.operators.nearest import with_nearest
from carrykm.operators.overtaking import overtaken_by
from carrykm.operators.reports import centre_sets
from carrykm.operators.summarize import (
    assigned_weights,
    first_distinct_seeds,
    move_centres,
    summarize,
)
from carrykm.operators.windows import legacy_window, uniform_window
from carrykm.session import materialize, scratch_path
from carrykm.sinks import writers
from carrykm.sources import tables


def max_k(spark: SparkSession, tables_dir: str) -> int:
    """The largest k in the catalogue (one small aggregate over a fixed table)."""
    row = tables.datasets(spark, tables_dir).agg(F.max("k").alias("k")).collect()[0]
    return int(row["k"] or 1)


def clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean weighted points with their feed's k and window size."""
    return W.clean_points(tables.weighted_points(spark, tables_dir), tables.datasets(spark, tables_dir))


def valid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean weighted points without ids, for jobs that need no numbering."""
    return W.valid_records(tables.weighted_points(spark, tables_dir), tables.datasets(spark, tables_dir))


def clean_weighted_points(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Validate and deduplicate the weighted feed; number valid records per feed
    from 0 in (seq, point_id) order. The clean table is written partitioned by
    feed, and the rejected records, with their reason, beside it, under
    ``output_dir`` (by default a fresh folder)."""
    out = clean(spark, tables_dir).select("dataset_id", "point_id", "seq", "id", "features", "weight")
    output_dir = output_dir or scratch_path(spark, "clean-points")
    judged = W.judged_records(
        W.winning_records(tables.weighted_points(spark, tables_dir)), tables.datasets(spark, tables_dir)
    )
    writers.write_partitioned(
        judged.where(F.col("reason").isNotNull()).select("dataset_id", "point_id", "seq", "features", "weight", "reason"),
        f"{output_dir}/rejected", ["dataset_id"],
    )
    return writers.written(out, f"{output_dir}/clean", ["dataset_id"])


def weighted_points_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed: rows, resent copies, records, and records by validity class."""
    wp = tables.weighted_points(spark, tables_dir)
    rows = wp.groupBy("dataset_id").agg(F.count(F.lit(1)).alias("rows"))
    distinct_rows = wp.distinct().groupBy("dataset_id").agg(F.count(F.lit(1)).alias("distinct_rows"))
    judged = W.judged_records(W.winning_records(wp), tables.datasets(spark, tables_dir))

    def n(reason):
        return F.sum(F.when(F.col("reason") == reason, 1).otherwise(0)).cast("long").alias(reason)

    classes = judged.groupBy("dataset_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum(F.when(F.col("reason").isNull(), 1).otherwise(0)).cast("long").alias("valid"),
        n(W.REASON_NULL_FEATURES), n(W.REASON_WRONG_LENGTH), n(W.REASON_NON_FINITE), n(W.REASON_BAD_WEIGHT),
    )
    return rows.join(distinct_rows, "dataset_id").join(classes, "dataset_id").select(
        "dataset_id", "rows", (F.col("rows") - F.col("distinct_rows")).alias("repeated"), "records",
        "valid", "null_features", "wrong_length", "non_finite", "bad_weight",
    )


def assign_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each clean weighted point's window under the original boundary and
    under uniform windows of W points."""
    c = clean(spark, tables_dir)
    return c.select(
        "dataset_id", "point_id", "id",
        legacy_window(F.col("id"), F.col("window_size")).alias("legacy_window"),
        uniform_window(F.col("id"), F.col("window_size")).alias("uniform_window"),
    )


def windowed_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean(spark, tables_dir).withColumn(
        "window_id", legacy_window(F.col("id"), F.col("window_size"))
    )


def summarize_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each feed's clean weighted points reduced, as one window, to at most k
    weighted centres by the deterministic rule (distributed over the feed)."""
    pts = materialize(valid(spark, tables_dir).select("dataset_id", "seq", "point_id", "features", "weight", "k"), "clean-points")
    return summarize(pts, ["dataset_id"], ["seq", "point_id"], "k", max_k(spark, tables_dir), broadcast=True)


def collapse(spark: SparkSession, tables_dir: str) -> DataFrame:
    pts = clean(spark, tables_dir)
    return pts.groupBy("dataset_id", normalized(F.col("features")).alias("features")).agg(
        F.sum("weight").alias("weight"),
        F.count(F.lit(1)).alias("records"),
        F.min("id").alias("first_id"),
        F.first("k").alias("k"),
    )


def collapse_duplicate_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identical clean vectors of a feed merged into one weighted point."""
    return collapse(spark, tables_dir).select("dataset_id", "features", "weight", "records", "first_id")


def collapse_then_summarize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The deterministic summary of each feed computed on its collapsed points
    (ordered by first_id); equal to summarizing the uncollapsed points."""
    collapsed = materialize(collapse(spark, tables_dir), "collapsed-points")
    return summarize(collapsed, ["dataset_id"], ["first_id"], "k", max_k(spark, tables_dir), broadcast=True)


def approx_distinct_points(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per feed: exact clean record count and a HyperLogLog++ estimate of its
    distinct vectors (never above the record count)."""
    pts = valid(spark, tables_dir)
    return pts.groupBy("dataset_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.approx_count_distinct(F.xxhash64(normalized(F.col("features"))), rsd).alias("approx"),
    ).select("dataset_id", "records", F.least("approx", "records").cast("long").alias("approx_distinct"))


def independent(spark: SparkSession, tables_dir: str) -> DataFrame:
    pts = windowed_clean(spark, tables_dir)
    return summarize_groups(pts, ["dataset_id", "window_id"], RULE_FIRST)


def independent_window_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every count window summarized on its own, nothing carried; all windows
    run in parallel, one bounded group each."""
    return independent(spark, tables_dir)


def merged_window_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All independent window summaries of a feed merged into at most k
    weighted centres (ordered by window, then prediction)."""
    ind = materialize(
        independent(spark, tables_dir).join(
            F.broadcast(tables.datasets(spark, tables_dir).select("dataset_id", "k")), "dataset_id"
        ),
        "window-summaries",
    )
    return summarize(
        ind, ["dataset_id"], ["window_id", "prediction"], "k", max_k(spark, tables_dir), broadcast=True
    )


def incremental_kmeans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The window chain over clean weighted points in the original job's
    windows: window n's points plus window n-1's centres as weighted points,
    each reduced by the deterministic rule."""
    pts = materialize(windowed_clean(spark, tables_dir).select(
        "dataset_id", "id", "window_id", "features", "weight"
    ), "clean-points")
    feeds = tables.datasets(spark, tables_dir).select("dataset_id", "k", "window_size")
    return run_chain(spark, pts, feeds, RULE_FIRST)


def lloyd_rounds(points: DataFrame, seeds: DataFrame, keys: list[str], tol: float, max_rounds: int) -> DataFrame:
    """Weighted Lloyd rounds until no centre of a group moves more than ``tol``,
    or ``max_rounds`` have run.

    ``points``: keys, features, weight; ``seeds``: keys, prediction, features.
    Returns the seeds' columns with the moved vectors, and ``rounds``.

    Each round is one distributed assign-and-move over the groups still moving.
    The centres (k per group), each group's round count and whether it still
    moves are a small table written under the checkpoint folder after every
    round; the driver only asks whether any group still moves.
    """
    state = materialize(
        seeds.select(*keys, "prediction", "features", F.lit(0).alias("rounds"), F.lit(True).alias("moving")),
        "converging-centres",
        spread=False,
    )
    for _ in range(max_rounds):
        live = state.where("moving")
        if live.isEmpty():
            break
        moved = move_centres(points, live.select(*keys, "prediction", "features"), keys, True)
        stepped = live.join(moved.withColumnRenamed("features", "__new"), [*keys, "prediction"]).withColumn(
            "__shift", euclidean(F.col("features"), F.col("__new"))
        )
        still = F.max("__shift").over(Window.partitionBy(*keys)) > F.lit(tol)
        stepped = stepped.select(
            *keys, "prediction", F.col("__new").alias("features"), (F.col("rounds") + 1).alias("rounds"), still.alias("moving")
        )
        state = materialize(state.where(~F.col("moving")).unionByName(stepped), "converging-centres", spread=False)
    return state.drop("moving")


def converged_weighted_kmeans(
    spark: SparkSession, tables_dir: str, tol: float = 1e-4, max_rounds: int = 20
) -> DataFrame:
    """Weighted Lloyd rounds from the first k distinct vectors until no centre
    moves more than ``tol`` (or ``max_rounds``), then a final assignment."""
    pts = materialize(valid(spark, tables_dir).select("dataset_id", "seq", "point_id", "features", "weight", "k"), "clean-points")
    plain = pts.select("dataset_id", "features", "weight")
    seeds = first_distinct_seeds(pts, ["dataset_id"], ["seq", "point_id"], "k", max_k(spark, tables_dir))
    final = lloyd_rounds(plain, seeds, ["dataset_id"], tol, max_rounds)
    out = assigned_weights(plain, final.drop("rounds"), ["dataset_id"], True)
    done = final.groupBy("dataset_id").agg(F.max("rounds").alias("rounds"))
    return out.join(F.broadcast(done), "dataset_id")


def kmeans_parallel_init(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """k starting centres per feed by k-means|| with 3 rounds."""
    pts = materialize(valid(spark, tables_dir).select("dataset_id", "point_id", "features", "weight", "k"), "clean-points")
    return parallel_init(spark, pts, "k", max_k(spark, tables_dir), 3, seed)


def fit_weighted_kmeans(
    spark: SparkSession, tables_dir: str, seed: int = 42, k: int | None = None, max_iter: int = 1, init_steps: int = 3,
    tol: float = 1e-4,
) -> DataFrame:
    """Fit k weighted centres to each feed's clean weighted points: k-means||
    seeds (``init_steps`` rounds), weighted Lloyd rounds until no centre moves
    more than ``tol`` or ``max_iter`` have run, final reassignment. The defaults
    are the original job's settings; ``k`` comes from the catalogue unless given."""
    pts = valid(spark, tables_dir).select("dataset_id", "point_id", "features", "weight", "k")
    pts = materialize(pts if k is None else pts.withColumn("k", F.lit(k)), "clean-points")
    seeds = parallel_init(spark, pts, "k", k or max_k(spark, tables_dir), init_steps, seed)
    plain = pts.select("dataset_id", "features", "weight")
    centres = lloyd_rounds(plain, seeds, ["dataset_id"], tol, max_iter)
    return assigned_weights(plain, centres.drop("rounds"), ["dataset_id"], True)


def tune_fit_settings(
    spark: SparkSession, tables_dir: str, max_iters: tuple[int, ...] = (1, 20), init_steps: tuple[int, ...] = (2, 3),
    tol: float = 1e-4, seed: int = 42,
) -> DataFrame:
    """Fit every feed under each pair of settings and report the fit's rounds,
    centres and cost; ``best`` marks one fit per feed with the lowest cost.

    Fits with equal ``init_steps`` start from the same seeds. All feeds and both
    seedings run in the same passes over the points.
    """
    pts = materialize(valid(spark, tables_dir).select("dataset_id", "point_id", "features", "weight", "k"), "clean-points")
    keys = ["dataset_id", "init_steps"]
    k_max = max_k(spark, tables_dir)
    seeds = None
    for steps in init_steps:
        drawn = parallel_init(spark, pts, "k", k_max, steps, seed).withColumn("init_steps", F.lit(steps))
        seeds = drawn if seeds is None else seeds.unionByName(drawn)
    seeds = materialize(seeds, "seeds", spread=False)
    plain = pts.select("dataset_id", "features", "weight")
    per_seeding = plain.withColumn("init_steps", F.explode(F.array(*map(F.lit, init_steps))))
    fits = None
    for rounds in max_iters:
        fit = lloyd_rounds(per_seeding, seeds, keys, tol, rounds).withColumn("max_iter", F.lit(rounds))
        fits = fit if fits is None else fits.unionByName(fit)
    keys = ["dataset_id", "max_iter", "init_steps"]
    per_fit = per_seeding.withColumn("max_iter", F.explode(F.array(*map(F.lit, max_iters))))
    costs = with_nearest(per_fit, centre_sets(fits.withColumn("weight", F.lit(0.0)), keys), keys).groupBy(*keys).agg(
        F.sum(F.col("weight") * F.col("d2")).alias("cost")
    )
    centres = fits.groupBy(*keys).agg(
        F.max("rounds").alias("rounds"),
        F.transform(F.array_sort(F.collect_list(F.struct("prediction", "features"))), lambda c: c["features"]).alias("centers"),
    )
    rank = F.row_number().over(Window.partitionBy("dataset_id").orderBy("cost", "max_iter", "init_steps"))
    return centres.join(costs, keys).select(*keys, "rounds", "centers", "cost", (rank == 1).alias("best"))


def cost_by_k(spark: SparkSession, tables_dir: str, k_values: tuple[int, ...] = tuple(range(2, 11)), seed: int = 42) -> DataFrame:
    """For every k in ``k_values`` (2 to 10), fit each feed as the original job
    does (k-means|| seeds, one weighted Lloyd step) and report the weighted
    squared-distance cost of the fit, to help choose k.

    One k-means|| run supplies the candidates for every k. The Lloyd step and
    the cost run for all k in the same passes: each point is paired with the
    handful of k values (a fixed parameter list) and the centre sets, at most
    k per feed and k, are broadcast.
    """
    pts = materialize(valid(spark, tables_dir).select("dataset_id", "point_id", "features", "weight"), "clean-points")
    seeds = materialize(parallel_init_each_k(spark, pts, tuple(k_values), 3, seed), "seeds", spread=False)
    keys = ["dataset_id", "k"]
    per_k = pts.select(
        "dataset_id", "features", "weight",
        F.explode(F.array(*[F.lit(k) for k in k_values])).alias("k"),
    )
    moved = materialize(move_centres(per_k, seeds, keys, True), "fits", spread=False)
    sets = centre_sets(moved.withColumn("weight", F.lit(0.0)), keys)
    return (
        with_nearest(per_k, sets, keys)
        .groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("points"),
            F.sum("weight").alias("total_weight"),
            F.sum(F.col("weight") * F.col("d2")).alias("cost"),
        )
        .select("dataset_id", F.col("k").cast("int").alias("k"), "points", "total_weight", "cost")
    )


def out_of_order_points(spark: SparkSession, tables_dir: str, block_rows: int = 100_000) -> DataFrame:
    """Weighted records (winning row per point_id, valid or not) that arrived
    after a record of the same feed with a greater seq, with how many such
    records overtook them."""
    records = W.winning_records(tables.weighted_points(spark, tables_dir)).select(
        "dataset_id", "point_id", "seq", "received_at"
    )
    counted = overtaken_by(records, "dataset_id", "seq", "received_at", block_rows)
    return counted.where(F.col("overtaken_by") > 0).select(
        "dataset_id", "point_id", "seq", "received_at", "overtaken_by"
    )
