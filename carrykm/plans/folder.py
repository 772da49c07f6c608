"""The incremental clustering job on a folder of text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carrykm.operators import lines as L
from carrykm.operators.chain import CARRY_SUM, RULE_FIRST, run_chain
from carrykm.plans.chain import merged_inputs
from carrykm.session import materialize, scratch_path
from carrykm.sinks import writers
from carrykm.sources.text import read_point_lines


def cluster_text_folder(
    spark: SparkSession, folder: str, k: int, window_size: int, label_token: bool = False, dims: int | None = None,
    output_dir: str | None = None, carry: str = CARRY_SUM,
) -> DataFrame:
    """Cluster all points in the text files under ``folder``, window by window.

    Every line is a point: numbers separated by spaces or tabs, with a last token
    to drop if ``label_token``. Points keep file order; ``dims`` is taken from the
    first all-numeric line unless given, and other lines are skipped. Each window
    of ``window_size`` points is reduced, together with the centres before it, to
    at most ``k`` centres (see ``run_chain`` for ``carry``).

    Every window's input and summary are written under ``output_dir`` (by default
    a fresh folder). Returns window_id, prediction, features, weight.
    """
    feed = spark.range(1).select(
        F.col("id").alias("dataset_id"), F.lit(dims).cast("int").alias("dims"), F.lit(label_token).alias("label_token"),
        F.lit(k).cast("int").alias("k"), F.lit(window_size).cast("long").alias("window_size"),
    )
    lines = read_point_lines(spark, folder, line_sep=None).select(
        F.lit(0).cast("long").alias("dataset_id"), "file_path", "line_no", "value", F.lit(None).cast("long").alias("file_id")
    )
    points = materialize(L.valid_points(L.judged_lines(materialize(L.tokenized(lines, feed), "folder-lines"))), "folder-points")
    summaries = run_chain(spark, points, feed, RULE_FIRST, output_dir=scratch_path(spark, "chain-summaries"), carry=carry)
    output_dir = output_dir or scratch_path(spark, "folder-job")
    ranges = ["window_range"]
    writers.write_partitioned(
        writers.with_window_range(merged_inputs(points, summaries).drop("dataset_id")), f"{output_dir}/inputs", ranges
    )
    kept = writers.written(writers.with_window_range(summaries.drop("dataset_id")), f"{output_dir}/summaries", ranges)
    return kept.drop("window_range")
