"""Gapless row numbering without funnelling a feed through one task.

A plain ``row_number()`` over ``Window.partitionBy(feed)`` sorts a whole feed
in one task, and one feed may hold a third of all rows. Instead:

1. cut each feed into ordered blocks of at most ``block_rows`` order values,
2. count rows per block (a small aggregate, partially combined map-side),
3. prefix-sum the block counts per feed (the block table is tiny),
4. number rows inside each block and add the block's offset.

Only the block table is ever ordered per feed; rows are sorted per block.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK_ROWS = 1 << 20


def gapless_ids(
    df: DataFrame,
    partition_cols: Sequence[str],
    order_cols: Sequence[str],
    id_col: str = "id",
    block_rows: int = DEFAULT_BLOCK_ROWS,
    lead_cols: Sequence[str] = (),
    ranges: DataFrame | None = None,
) -> DataFrame:
    """Add ``id_col``: 0, 1, 2, ... per ``partition_cols`` in ``order_cols`` order.

    ``order_cols`` must be unique within a partition. It starts with
    ``lead_cols`` (coarse keys such as a file path) followed by an integral
    column; blocks are the lead keys plus that column divided by
    ``block_rows``.

    With ``ranges`` (``partition_cols``, low and high; a small table) only blocks
    that hold ids from low to high are numbered, and other rows are left out.
    """
    partition_cols = list(partition_cols)
    order_cols = list(order_cols)
    lead = list(lead_cols)
    bucket = order_cols[len(lead)]
    block_col = "__block"
    block_keys = partition_cols + lead + [block_col]

    blocked = df.withColumn(block_col, F.floor(F.col(bucket) / F.lit(block_rows)))
    counts = blocked.groupBy(*block_keys).agg(F.count(F.lit(1)).alias("__n"))
    prefix = Window.partitionBy(*partition_cols).orderBy(*(lead + [block_col])).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    offsets = counts.select(
        *block_keys, "__n", (F.sum("__n").over(prefix) - F.col("__n")).alias("__offset")
    )
    if ranges is not None:
        offsets = offsets.join(ranges, partition_cols).where("__offset <= high AND __offset + __n > low").drop("low", "high")
    offsets = offsets.drop("__n")
    within = Window.partitionBy(*block_keys).orderBy(*order_cols)
    return (
        blocked.join(offsets, block_keys)
        .withColumn(id_col, F.col("__offset") + F.row_number().over(within) - F.lit(1))
        .drop(block_col, "__offset")
    )
