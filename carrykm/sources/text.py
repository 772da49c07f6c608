"""Read point text files directly, with gapless line numbers per file.

``spark.read.text`` splits large files into blocks read by different tasks,
so there is no single-partition step: each line keeps the file path and the
start of its block from ``_metadata``, plus a scan-order id; lines are then
numbered 1, 2, 3, ... per file by block offsets (see
``carrykm.operators.numbering``). The scan-order id is not stable across
recomputation, so the scan is materialized before numbering.

By default lines end at ``\n`` only: a carriage return before it stays in the
value, byte for byte, as a point line keeps it (the tokenizer strips it).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carrykm.operators.numbering import gapless_ids
from carrykm.session import materialize


def read_point_lines(spark: SparkSession, path: str, line_sep: str | None = "\n") -> DataFrame:
    """Lines of every text file under ``path``: file_path, line_no (from 1), value.

    The schema is fixed to one string column, as for any point feed. With
    ``line_sep=None`` a line ends at ``\n``, ``\r`` or both.
    """
    reader = spark.read.schema("value string").option("recursiveFileLookup", "true")
    if line_sep is not None:
        reader = reader.option("lineSep", line_sep)
    scanned = materialize(
        reader.text(path)
        .select(
            "value",
            F.col("_metadata.file_path").alias("file_path"),
            F.col("_metadata.file_block_start").alias("block_start"),
            F.monotonically_increasing_id().alias("scan_id"),
        ),
        "text-scan",
    )
    numbered = gapless_ids(
        scanned, ["file_path"], ["block_start", "scan_id"], id_col="line_index", lead_cols=["block_start"]
    )
    return numbered.select("file_path", (F.col("line_index") + 1).alias("line_no"), "value")
