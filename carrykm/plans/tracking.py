"""Jobs that judge the window chain: outliers against the carried centres, the
choice of carried weight, clusters followed from window to window, and final
clusters against codes from outside."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carrykm.functions import tokens as T
from carrykm.functions.vectors import nearest
from carrykm.operators import lines as L
from carrykm.operators import reports
from carrykm.operators.chain import CARRY_COUNT, CARRY_SUM, CARRY_UNIT, RULE_FIRST, run_chain
from carrykm.operators.window_search import nearest_in_windows
from carrykm.plans import chain
from carrykm.plans import lines as line_jobs
from carrykm.session import materialize
from carrykm.sources import tables

WINDOW = ["dataset_id", "window_id"]
CENTRE = [*WINDOW, "prediction"]


def carried_into_next(summaries: DataFrame) -> DataFrame:
    """Summary rows under the number of the window that they are carried into."""
    return summaries.withColumn("window_id", F.col("window_id") + 1)


def compare_carry_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the chain with each rule for a carried centre's weight (the weight or
    number of the rows assigned to it, or 1) and score how well the centres
    predict the next window: the mean squared distance of its points to them."""
    pts = chain.chain_points(spark, tables_dir)
    feeds = tables.datasets(spark, tables_dir)
    rules = (CARRY_SUM, CARRY_COUNT, CARRY_UNIT)
    runs = None
    for rule in rules:
        run = run_chain(spark, pts, feeds, RULE_FIRST, carry=rule).withColumn("carry", F.lit(rule))
        runs = run if runs is None else runs.unionByName(run)
    centre = F.struct("prediction", "features")
    sets = carried_into_next(runs).groupBy(*WINDOW).agg(
        *[F.collect_list(F.when(F.col("carry") == rule, centre)).alias(rule) for rule in rules]
    )
    means = pts.select(*WINDOW, "features").join(sets, WINDOW).groupBy("dataset_id").agg(
        F.count("*").alias("points"), *[F.avg(nearest(F.col("features"), F.col(rule))["d2"]).alias(rule) for rule in rules]
    )
    rows = F.array(*[F.struct(F.lit(rule).alias("carry"), F.col(rule).alias("mean_cost")) for rule in rules])
    return means.select("dataset_id", "points", F.inline(rows)).select("dataset_id", "carry", "points", "mean_cost")


def flag_outlier_points(spark: SparkSession, tables_dir: str, deviations: float = 3.0) -> DataFrame:
    """Points unusually far from every centre carried into their window, with
    the text line that they came from: the distance is above the mean of the
    window's distances by more than ``deviations`` standard deviations."""
    pts = materialize(line_jobs.points(spark, tables_dir).drop("file_id"), "chain-points")
    summaries = chain.deterministic_chain(spark, tables_dir, pts)
    scored = nearest_in_windows(
        pts.select(*WINDOW, "id", "file_path", "line_no", "features"), carried_into_next(summaries)
    ).drop("center", "features")
    window = Window.partitionBy(*WINDOW)
    return (
        scored.withColumn("threshold", F.avg("dist").over(window) + deviations * F.stddev_pop("dist").over(window))
        .withColumn("differ", F.min("dist").over(window) < F.max("dist").over(window))
        .where(F.col("differ") & (F.col("dist") > F.col("threshold")))
        .select(*WINDOW, "id", "file_path", "line_no", "prediction", "dist", "threshold")
    )


def follow_tracks(summaries: DataFrame) -> DataFrame:
    """Add where each centre's track started and how many centres it succeeds.

    A centre's successor is the nearest centre of the next window. Of several
    with one successor the heaviest hands its track on. Tracks are followed by
    doubling: each round joins a centre with the one its link has reached, so a
    track over n windows takes about log2(n) rounds, however long the feed is.
    """
    succeeded = (
        carried_into_next(summaries)
        .join(reports.centre_sets(summaries, WINDOW), WINDOW)
        .select(*CENTRE, "weight", nearest(F.col("features"), F.col("centres"))["prediction"].alias("successor"))
        .groupBy(*WINDOW, F.col("successor").alias("prediction"))
        .agg(
            F.count("*").cast("int").alias("parents"),
            F.min_by("prediction", F.struct(-F.col("weight"), "prediction")).alias("parent"),
        )
    )
    started = F.col("parent").isNull()
    links = materialize(
        summaries.join(succeeded, CENTRE, "left").select(
            *CENTRE, "features", "weight", F.coalesce("parents", F.lit(0)).alias("parents"),
            F.when(started, F.col("window_id")).otherwise(F.col("window_id") - 1).alias("track_window"),
            F.coalesce("parent", "prediction").alias("track_prediction"), started.alias("found"),
        ),
        "tracks", spread=False,
    )
    while not links.where(~F.col("found")).isEmpty():
        reached = links.select(
            "dataset_id", F.col("window_id").alias("track_window"), F.col("prediction").alias("track_prediction"),
            F.struct("track_window", "track_prediction", "found").alias("next"),
        )
        moved = links.where(~F.col("found")).join(reached, ["dataset_id", "track_window", "track_prediction"]).select(
            *CENTRE, "features", "weight", "parents", "next.track_window", "next.track_prediction", "next.found"
        )
        links = materialize(links.where("found").unionByName(moved), "tracks", spread=False)
    return links.select(*CENTRE, "features", "weight", "track_window", "track_prediction", "parents")


def track_clusters(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """The original job's centres with a lasting identity: the window and number
    of the centre where each one's track began."""
    pts = chain.chain_points(spark, tables_dir)
    return follow_tracks(chain.seeded_chain(spark, tables_dir, pts, seed))


def grouping_agreement(labelled: DataFrame) -> DataFrame:
    """How well two groupings of a feed's rows agree.

    ``labelled``: dataset_id, prediction, code. Returns dataset_id, points,
    codes, clusters, purity and adjusted_rand (the adjusted Rand index; NULL
    where it is not defined). Only counts of (cluster, code) pairs are shuffled.
    """
    cells = labelled.groupBy("dataset_id", "prediction", "code").agg(F.count("*").alias("n"))

    def pairs(n):
        return F.sum(n.cast("double") * (n - 1) / 2)

    by_cluster = cells.groupBy("dataset_id", "prediction").agg(
        F.sum("n").alias("n"), F.max("n").alias("largest"), pairs(F.col("n")).alias("both")
    ).groupBy("dataset_id").agg(
        F.sum("n").alias("points"), F.count("*").alias("clusters"), F.sum("largest").alias("largest"),
        F.sum("both").alias("both"), pairs(F.col("n")).alias("a"),
    )
    by_code = cells.groupBy("dataset_id", "code").agg(F.sum("n").alias("n")).groupBy("dataset_id").agg(
        F.count("*").alias("codes"), pairs(F.col("n")).alias("b")
    )
    every = F.col("points").cast("double") * (F.col("points") - 1) / 2
    chance = F.col("a") * F.col("b")
    span = every * (F.col("a") + F.col("b")) / 2 - chance
    return by_cluster.join(by_code, "dataset_id").select(
        "dataset_id", "points", "codes", "clusters", (F.col("largest") / F.col("points")).alias("purity"),
        F.when(span != 0, (every * F.col("both") - chance) / span).alias("adjusted_rand"),
    )


def cluster_code_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare the final clusters of feeds whose lines end with a producer code
    with those codes, which clustering never sees. Codes that aren't numbers
    are left out."""
    judged = L.judged_lines(line_jobs.parsed_lines(spark, tables_dir))
    pts = materialize(L.valid_points(judged.where("label_token")), "chain-points")
    summaries = chain.deterministic_chain(spark, tables_dir, pts)
    last = summaries.groupBy("dataset_id").agg(F.max("window_id").alias("window_id"))
    final = reports.centre_sets(summaries.join(last, WINDOW, "left_semi"), ["dataset_id"])
    coded = judged.where("valid and label_token").select(
        "dataset_id", F.col("coords").alias("features"), T.token_number(F.try_element_at(T.raw_tokens(F.col("value")), F.lit(-1))).alias("code")
    ).where(F.col("code").isNotNull())
    return grouping_agreement(reports.assign(coded, final, ["dataset_id"], broadcast=True))
