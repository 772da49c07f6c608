"""Count-based windows over gapless point ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _ceil_div(a: Column, b: Column) -> Column:
    return F.ceil(a / b).cast("long")


def legacy_window(point_id: Column, window_size: Column) -> Column:
    """The original job's windows: 1 for ids 0..W (W+1 points), n for (n-1)W+1..nW."""
    return F.greatest(F.lit(1).cast("long"), _ceil_div(point_id, window_size))


def legacy_range(window: Column, window_size: Column) -> tuple[Column, Column]:
    """The first and the last id of a legacy window."""
    low = F.when(window <= 1, F.lit(0)).otherwise((window - 1) * window_size + 1)
    return low.cast("long").alias("low"), (window * window_size).cast("long").alias("high")


def uniform_window(point_id: Column, window_size: Column) -> Column:
    """Windows of exactly W points: floor(id / W) + 1."""
    return (F.floor(point_id / window_size) + F.lit(1)).cast("long")


def legacy_window_count(points: Column, window_size: Column) -> Column:
    """How many legacy windows ``points`` points fill, the partial last included."""
    return F.when(points <= 0, F.lit(0).cast("long")).otherwise(
        F.greatest(F.lit(1).cast("long"), _ceil_div(points - F.lit(1), window_size))
    )
