"""Jobs over the text feed: deduplication, validation, numbering and windows.

Each job takes ``(spark, tables_dir)`` and returns a DataFrame. Jobs that have
an output to persist also take ``output_dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carrykm.functions import tokens as T
from carrykm.operators import lines as L
from carrykm.operators.numbering import gapless_ids
from carrykm.operators.overtaking import overtaken_by
from carrykm.operators.windows import legacy_range, legacy_window_count
from carrykm.session import materialize, scratch_path
from carrykm.sinks import writers
from carrykm.sources import tables


def _distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.distinct_lines(tables.point_lines(spark, tables_dir), tables.input_files(spark, tables_dir))


def parsed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct lines with their tokens read as numbers, materialized once.

    Every later step (the feed's dimension, validity, the block counts and the
    numbering) reads this copy instead of repeating the deduplicating shuffle
    and the parse.
    """
    return materialize(L.tokenized(_distinct(spark, tables_dir), tables.datasets(spark, tables_dir)))


def _judged(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.judged_lines(parsed_lines(spark, tables_dir))


def points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid text points of every feed, numbered and windowed (weight 1)."""
    return L.valid_points(_judged(spark, tables_dir))


def dedupe_point_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One copy of each text line: the latest-landed delivery's, with the copy count."""
    return _distinct(spark, tables_dir)


def infer_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed: declared dimension, the original job's first-line rule, the
    first line's token count and the dimension the ingest uses."""
    tok = parsed_lines(spark, tables_dir)
    first = tok.groupBy("dataset_id").agg(
        F.min_by(
            F.struct(
                F.col("dims"),
                (T.reference_piece_count(F.col("value")) - 1).alias("reference_dims"),
                F.col("token_count"),
            ),
            F.struct("file_path", "line_no"),
        ).alias("f")
    )
    dims = L.feed_dimensions(tok)
    return first.join(dims, "dataset_id", "left").select(
        "dataset_id",
        F.col("f.dims").cast("int").alias("declared"),
        F.col("f.reference_dims").cast("int").alias("reference_dims"),
        F.col("f.token_count").cast("int").alias("token_count"),
        F.col("dim").cast("int").alias("inferred"),
    )


def parse_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct line as a fixed-width coordinate vector plus a validity flag."""
    return _judged(spark, tables_dir).select("dataset_id", "file_id", "line_no", "coords", "valid")


def with_row_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct line of a feed numbered from 0 in file order, valid or not."""
    lines = _distinct(spark, tables_dir)
    return gapless_ids(lines, ["dataset_id"], ["file_path", "line_no"], id_col="row_id", lead_cols=["file_path"]).select(
        "dataset_id", "file_id", "line_no", "row_id"
    )


def quarantine_invalid_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct line that cannot be a point, with its raw value and reason."""
    return (
        _judged(spark, tables_dir)
        .where(~F.col("valid"))
        .select("dataset_id", "file_id", "line_no", "value", "reason")
    )


def validate_point_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivered file: rows, repeated rows, valid lines and invalid lines by reason.

    Each delivery's lines are judged on their own values, with the feed's
    dimension taken from the winning copies.
    """
    datasets = tables.datasets(spark, tables_dir)
    delivered = L.delivered_lines(tables.point_lines(spark, tables_dir), tables.input_files(spark, tables_dir))
    per_line = delivered.groupBy("file_id", "dataset_id", "file_path", "line_no").agg(
        F.count(F.lit(1)).alias("rows"), F.first("value").alias("value")
    )
    dims = F.broadcast(L.feed_dimensions(parsed_lines(spark, tables_dir)))
    judged = L.judge(L.tokenized(per_line, datasets).join(dims, "dataset_id", "left"))

    def count_reason(r: str):
        return F.sum(F.when(F.col("reason") == r, 1).otherwise(0)).cast("long").alias(r)

    return judged.groupBy("file_id", "dataset_id", "file_path").agg(
        F.sum("rows").cast("long").alias("rows"),
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.when(F.col("reason").isNull(), 1).otherwise(0)).cast("long").alias("valid"),
        count_reason(T.REASON_EMPTY),
        count_reason(T.REASON_NOT_NUMERIC),
        count_reason(T.REASON_WRONG_COUNT),
    ).select(
        "file_id", "dataset_id", "file_path", "rows", "lines",
        (F.col("rows") - F.col("lines")).alias("repeated"),
        "valid", "empty", "not_numeric", "wrong_count",
    )


def redelivered_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paths delivered more than once, first and last delivery, and whether all
    deliveries hold the same set of (line_no, value) pairs."""
    files = tables.input_files(spark, tables_dir)
    order = F.struct("landed_at", "file_id")
    paths = (
        files.groupBy("file_path")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.first("dataset_id").alias("dataset_id"),
            F.min_by("file_id", order).alias("first_file_id"),
            F.max_by("file_id", order).alias("last_file_id"),
        )
        .where(F.col("deliveries") > 1)
    )
    lines = tables.point_lines(spark, tables_dir).join(
        files.select("file_id", "file_path").join(paths.select("file_path"), "file_path", "left_semi"),
        "file_id",
    )
    pairs = (
        lines.select("file_path", "file_id", "line_no", "value")
        .distinct()
        .groupBy("file_path", "line_no", "value")
        .agg(F.count(F.lit(1)).alias("holders"))
        .groupBy("file_path")
        .agg(F.min("holders").alias("min_holders"))
    )
    return paths.join(pairs, "file_path", "left").select(
        "file_path", "dataset_id", "deliveries", "first_file_id", "last_file_id",
        (F.col("min_holders").isNull() | (F.col("min_holders") == F.col("deliveries"))).alias("same_lines"),
    )


def dimension_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed and token count: how many distinct lines and files carry it."""
    tok = L.tokenized(_distinct(spark, tables_dir), tables.datasets(spark, tables_dir))
    return tok.groupBy("dataset_id", F.col("token_count").cast("int").alias("tokens")).agg(
        F.count(F.lit(1)).alias("lines"), F.countDistinct("file_path").alias("files")
    )


def file_id_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed and file: the block of point ids its valid lines received."""
    return points(spark, tables_dir).groupBy("dataset_id", "file_path").agg(
        F.min("id").alias("first_id"), F.max("id").alias("last_id"), F.count(F.lit(1)).alias("points")
    )


def ingest_point_lines(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse, deduplicate, number and window every feed's text points (weight 1).

    The point table is written partitioned by feed and window, overwriting only
    the partitions it rewrites; invalid lines go to a quarantine
    table beside it. Both lie under ``output_dir`` (by default a fresh folder).
    """
    judged = _judged(spark, tables_dir)
    pts = materialize(L.valid_points(judged).select("dataset_id", "id", "window_id", "features", "weight"), "points")
    new, output_dir = output_dir is None, output_dir or scratch_path(spark, "ingested")
    quarantine = judged.where(~F.col("valid")).select("dataset_id", "file_id", "line_no", "value", "reason")
    writers.write_partitioned(quarantine, f"{output_dir}/quarantine", ["dataset_id"])
    writers.write_by_window(pts, f"{output_dir}/points", new)
    return pts


def count_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed: valid points, the windows they fill and the last window's size."""
    per_feed = L.valid_lines(_judged(spark, tables_dir)).groupBy("dataset_id", "window_size").agg(
        F.count(F.lit(1)).alias("points")
    )
    windows = legacy_window_count(F.col("points"), F.col("window_size"))
    last_first = F.when(windows == 1, F.lit(0)).otherwise((windows - 1) * F.col("window_size") + 1)
    return per_feed.select(
        "dataset_id", "points", windows.alias("windows"),
        (F.col("points") - last_first).cast("long").alias("last_window_points"),
    )


def window_points(spark: SparkSession, tables_dir: str, wanted: DataFrame) -> DataFrame:
    """The points of one window of each feed. ``wanted``: dataset_id, window_id.
    Files without points of that window are neither sorted nor numbered."""
    feeds = tables.datasets(spark, tables_dir).select("dataset_id", "window_size")
    ranges = feeds.join(wanted, "dataset_id").select("dataset_id", *legacy_range(F.col("window_id"), F.col("window_size")))
    return L.valid_points(_judged(spark, tables_dir), ranges).join(F.broadcast(wanted), ["dataset_id", "window_id"], "left_semi")


def select_window(spark: SparkSession, tables_dir: str, n: int = 2) -> DataFrame:
    """The points of window ``n`` of every feed."""
    wanted = tables.datasets(spark, tables_dir).select("dataset_id", F.lit(n).cast("long").alias("window_id"))
    return window_points(spark, tables_dir, wanted).select(
        "dataset_id", "id", "features", "weight"
    )


def window_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed and window: id range, size, and the files of its first and last point."""
    return points(spark, tables_dir).groupBy("dataset_id", "window_id").agg(
        F.min("id").alias("first_id"),
        F.max("id").alias("last_id"),
        F.count(F.lit(1)).alias("points"),
        F.min_by("file_path", "id").alias("first_file_path"),
        F.max_by("file_path", "id").alias("last_file_path"),
    )


def point_density_grid(spark: SparkSession, tables_dir: str, cells: int = 100) -> DataFrame:
    """Per feed, counts of text points on a cells-by-cells grid over the first two coordinates."""
    pts = L.valid_lines(_judged(spark, tables_dir)).where(F.size("features") >= 2).select(
        "dataset_id", F.col("features")[0].alias("x"), F.col("features")[1].alias("y")
    )
    bounds = pts.groupBy("dataset_id").agg(
        F.min("x").alias("xmin"), F.max("x").alias("xmax"), F.min("y").alias("ymin"), F.max("y").alias("ymax")
    )

    def cell(v, lo, hi):
        raw = F.floor(F.lit(cells) * (F.col(v) - F.col(lo)) / (F.col(hi) - F.col(lo)))
        return F.when(F.col(hi) == F.col(lo), F.lit(0)).otherwise(F.least(raw, F.lit(cells - 1))).cast("int")

    return (
        pts.join(F.broadcast(bounds), "dataset_id")
        .groupBy("dataset_id", cell("x", "xmin", "xmax").alias("cx"), cell("y", "ymin", "ymax").alias("cy"))
        .agg(F.count(F.lit(1)).alias("points"))
    )



def late_files(spark: SparkSession, tables_dir: str, block_rows: int = 100_000) -> DataFrame:
    """Deliveries that landed after some delivery of the same feed with a
    greater file_path: arrival order differs from file order there.

    ``overtaken_by`` counts those deliveries exactly (re-deliveries included).
    """
    files = tables.input_files(spark, tables_dir).select(
        "file_id", "dataset_id", "file_path", "landed_at", "created_at"
    )
    counted = overtaken_by(files, "dataset_id", "file_path", "landed_at", block_rows)
    return counted.where(F.col("overtaken_by") > 0).select(
        "file_id", "dataset_id", "file_path", "landed_at", "overtaken_by", "created_at"
    )
