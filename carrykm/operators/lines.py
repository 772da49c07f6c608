"""Text lines to points: deduplication, tokens, dimension, validity and ids.

A line is identified by ``(file_path, line_no)``: re-deliveries of a path share
lines, and a repeated row (a double write) is the same line. The copy from the
latest-landed delivery wins, ties to the larger ``file_id``.

Point order inside a feed is ``file_path`` then ``line_no``; valid points are
numbered 0, 1, 2, ... in that order without gaps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carrykm.functions import tokens as T
from carrykm.operators.numbering import gapless_ids
from carrykm.operators.windows import legacy_window


def delivered_lines(point_lines: DataFrame, input_files: DataFrame) -> DataFrame:
    """Every point_lines row with its delivery's feed, path and landing time."""
    files = input_files.select("file_id", "dataset_id", "file_path", "landed_at")
    return point_lines.join(files, "file_id")


def distinct_lines(point_lines: DataFrame, input_files: DataFrame) -> DataFrame:
    """One row per ``(file_path, line_no)`` with the winning copy and the copy count.

    Columns: dataset_id, file_path, line_no, file_id, value, copies. The value
    is kept byte for byte.
    """
    rows = delivered_lines(point_lines, input_files)
    winner = F.max_by(
        F.struct("dataset_id", "file_id", "value"), F.struct("landed_at", "file_id")
    )
    return rows.groupBy("file_path", "line_no").agg(
        winner.alias("w"), F.count(F.lit(1)).alias("copies")
    ).select(
        F.col("w.dataset_id").alias("dataset_id"),
        "file_path",
        "line_no",
        F.col("w.file_id").alias("file_id"),
        F.col("w.value").alias("value"),
        "copies",
    )


def tokenized(lines: DataFrame, datasets: DataFrame) -> DataFrame:
    """Add ``token_count`` (all tokens) and ``nums`` (the coordinate tokens,
    each read once as a finite double, NULL where it is not a number).

    The catalogue is joined by broadcast: it has one row per feed.
    """
    feeds = F.broadcast(datasets.select("dataset_id", "dims", "label_token", "k", "window_size"))
    return (
        lines.join(feeds, "dataset_id")
        .withColumn("__raw", T.raw_tokens(F.col("value")))
        .withColumn("token_count", F.size("__raw"))
        .withColumn("nums", T.numbers(T.coordinate_tokens(F.col("__raw"), F.col("label_token"))))
        .drop("__raw")
    )


def feed_dimensions(tok: DataFrame, order_cols: tuple[str, ...] = ("file_path", "line_no")) -> DataFrame:
    """Per feed: the declared dimension, else the coordinate-token count of its
    first line (in ``order_cols`` order) whose tokens are all numbers.

    Columns: dataset_id, dim. A feed with no such line and no declared value
    gets NULL. The aggregate is partially combined, so a hot feed is not
    gathered in one task.
    """
    first_numeric = (
        tok.where(T.all_numbers(F.col("nums")))
        .groupBy("dataset_id")
        .agg(F.min_by(F.size("nums"), F.struct(*order_cols)).alias("first_dim"))
    )
    declared = tok.select("dataset_id", "dims").distinct()
    return declared.join(first_numeric, "dataset_id", "left").select(
        "dataset_id", F.coalesce(F.col("dims"), F.col("first_dim")).cast("int").alias("dim")
    )


def judge(tok: DataFrame) -> DataFrame:
    """Add ``reason`` (NULL when valid), ``valid`` and ``coords`` to tokenized
    lines that carry their feed's ``dim``."""
    return (
        tok.withColumn("reason", T.line_reason(F.col("token_count"), F.col("nums"), F.col("dim")))
        .withColumn("valid", F.col("reason").isNull())
        .withColumn("coords", T.coordinates(F.col("nums"), F.col("dim")))
    )


def judged_lines(tok: DataFrame) -> DataFrame:
    """Tokenized distinct lines with their feed's dimension, reason, ``valid``
    and ``coords``."""
    return judge(tok.join(F.broadcast(feed_dimensions(tok)), "dataset_id", "left"))


def number_points(valid_lines: DataFrame, block_rows: int | None = None, ranges: DataFrame | None = None) -> DataFrame:
    """Gapless ids per feed over valid lines in ``(file_path, line_no)`` order,
    and the legacy window of each id. ``ranges``: see ``gapless_ids``."""
    kwargs = {} if block_rows is None else {"block_rows": block_rows}
    numbered = gapless_ids(valid_lines, ["dataset_id"], ["file_path", "line_no"], lead_cols=["file_path"], ranges=ranges, **kwargs)
    return numbered.withColumn("window_id", legacy_window(F.col("id"), F.col("window_size")))


def valid_lines(judged: DataFrame) -> DataFrame:
    """Lines that are points, not numbered, with their vector as ``features``."""
    return judged.where("valid").select(
        "dataset_id", "file_path", "line_no", "file_id", "k", "window_size", F.col("coords").alias("features")
    )


def valid_points(judged: DataFrame, ranges: DataFrame | None = None) -> DataFrame:
    """Valid judged lines, numbered and windowed, weight 1.

    Columns: dataset_id, id, window_id, features, weight, file_path, line_no,
    file_id, k, window_size. ``ranges``: see ``gapless_ids``.
    """
    return number_points(valid_lines(judged), ranges=ranges).select(
        "dataset_id", "id", "window_id", "features",
        F.lit(1.0).alias("weight"),
        "file_path", "line_no", "file_id", "k", "window_size",
    )
