"""Exact "overtaken by" counts without forming pairs or gathering a group.

For every row i of a group, count the rows j of the same group with a greater
order key (``x_j > x_i``) that arrived strictly earlier (``y_j < y_i``). This is
an inversion count between producer order and arrival order.

Both keys are replaced by dense ranks (ties share a rank), computed with a
range-partitioned sort, so no group is sorted in one task. Rows are cut into
blocks of at most ``block_rows`` distinct ranks along each key, and the count
splits into three parts:

* rows in a later x-block and an earlier y-block: read from per-group 2-D
  suffix sums over the small grid of block cell counts;
* rows in a later x-block and the same y-block: counted inside each y-block;
* rows in the same x-block: counted inside each x-block.

The last two run as grouped Pandas UDFs on one block each, with a Fenwick tree,
so every task holds at most one block.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carrykm.session import materialize


def dense_ranks(df: DataFrame, group_cols: Sequence[str], order_col: str, out_col: str, partitions: int = 64) -> DataFrame:
    """Add ``out_col``: 0, 1, 2, ... over the distinct values of ``order_col``
    within each group, equal values sharing a rank.

    The distinct values are range-partitioned and written once with their
    partition's number, since ranges are sampled anew on each evaluation; each partition
    numbers its slice, and partition offsets (one row per partition and
    group) make the numbers global.
    """
    group_cols = list(group_cols)
    values = df.select(*group_cols, order_col).distinct()
    ranged = materialize(
        values.repartitionByRange(partitions, *group_cols, order_col).withColumn("__pid", F.spark_partition_id()),
        "ranges",
    )
    local = ranged.withColumn(
        "__local", F.row_number().over(Window.partitionBy("__pid", *group_cols).orderBy(order_col))
    )
    counts = local.groupBy("__pid", *group_cols).agg(F.max("__local").alias("__n"))
    before = Window.partitionBy(*group_cols).orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("__off", F.coalesce(F.sum("__n").over(before), F.lit(0)))
    ranked = local.join(offsets, ["__pid", *group_cols]).select(
        *group_cols, order_col, (F.col("__off") + F.col("__local") - 1).cast("long").alias(out_col)
    )
    return df.join(ranked, [*group_cols, order_col])


class _Fenwick:
    def __init__(self, n: int):
        self.n = n
        self.tree = np.zeros(n + 1, dtype=np.int64)

    def add(self, i: int) -> None:
        i += 1
        while i <= self.n:
            self.tree[i] += 1
            i += i & -i

    def prefix(self, i: int) -> int:
        """Count of added positions < i."""
        s = 0
        while i > 0:
            s += self.tree[i]
            i -= i & -i
        return int(s)


def _count_greater_earlier(keys: np.ndarray, times: np.ndarray) -> np.ndarray:
    """For each row: rows with a greater key and a strictly smaller time."""
    n = len(keys)
    out = np.zeros(n, dtype=np.int64)
    if n == 0:
        return out
    uniq = np.unique(keys)
    pos = np.searchsorted(uniq, keys)
    tree = _Fenwick(len(uniq))
    order = np.lexsort((keys, times))
    added = 0
    i = 0
    while i < n:
        j = i
        while j < n and times[order[j]] == times[order[i]]:
            j += 1
        for r in order[i:j]:
            out[r] = added - tree.prefix(pos[r] + 1)
        for r in order[i:j]:
            tree.add(pos[r])
            added += 1
        i = j
    return out


def _within(key_col: str, time_col: str, out_col: str):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.copy()
        pdf[out_col] = _count_greater_earlier(pdf[key_col].to_numpy(), pdf[time_col].to_numpy())
        return pdf[["__row", out_col]]

    return run


def _grid(group_key: str, block_rows: int):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        nx = int(pdf["__bx"].max()) + 1
        ny = int(pdf["__by"].max()) + 1
        grid = np.zeros((nx, ny), dtype=np.int64)
        np.add.at(grid, (pdf["__bx"].to_numpy(), pdf["__by"].to_numpy()), pdf["__cells"].to_numpy())
        # later x-blocks (suffix over x, exclusive) and earlier y-blocks (prefix over y, exclusive)
        suffix_x = np.cumsum(grid[::-1], axis=0)[::-1]
        suffix_x = np.vstack([suffix_x[1:], np.zeros((1, ny), dtype=np.int64)])
        prefix_y = np.cumsum(suffix_x, axis=1)
        prefix_y = np.hstack([np.zeros((nx, 1), dtype=np.int64), prefix_y[:, :-1]])
        bx, by = pdf["__bx"].to_numpy(), pdf["__by"].to_numpy()
        return pd.DataFrame({group_key: pdf[group_key], "__bx": bx, "__by": by, "__grid": prefix_y[bx, by]})

    return run


def overtaken_by(
    df: DataFrame, group_col: str, key_col: str, time_col: str, block_rows: int = 100_000
) -> DataFrame:
    """Add ``overtaken_by``: rows of the same group with a greater ``key_col``
    and a strictly earlier ``time_col``."""
    rows = df.withColumn("__row", F.monotonically_increasing_id())
    rows = dense_ranks(rows, [group_col], key_col, "__rx")
    rows = dense_ranks(rows, [group_col], time_col, "__ry")
    rows = materialize(rows.withColumn("__bx", F.floor(F.col("__rx") / block_rows).cast("long")).withColumn(
        "__by", F.floor(F.col("__ry") / block_rows).cast("long")
    ), "overtaking")

    cells = rows.groupBy(group_col, "__bx", "__by").agg(F.count(F.lit(1)).alias("__cells"))
    grid = cells.groupBy(group_col).applyInPandas(
        _grid(group_col, block_rows), f"{group_col} long, __bx long, __by long, __grid long"
    )
    same_x = rows.select("__row", group_col, "__bx", "__rx", "__ry").groupBy(group_col, "__bx").applyInPandas(
        _within("__rx", "__ry", "__cx"), "__row long, __cx long"
    )
    later_x_same_y = rows.select("__row", group_col, "__by", "__bx", "__ry").groupBy(group_col, "__by").applyInPandas(
        _within("__bx", "__ry", "__cy"), "__row long, __cy long"
    )
    return (
        rows.join(grid, [group_col, "__bx", "__by"])
        .join(same_x, "__row")
        .join(later_x_same_y, "__row")
        .withColumn("overtaken_by", F.col("__grid") + F.col("__cx") + F.col("__cy"))
        .drop("__row", "__rx", "__ry", "__bx", "__by", "__grid", "__cx", "__cy")
    )
