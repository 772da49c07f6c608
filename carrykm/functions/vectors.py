"""Vector column expressions over ``array<double>`` columns.

Distances are written with higher-order functions so they work for any
dimension without a Python UDF; the sums run in dimension order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def squared_distance(a: Column, b: Column) -> Column:
    """Sum over i of (a[i] - b[i])^2, added in dimension order."""
    return F.aggregate(
        F.zip_with(a, b, lambda x, y: (x - y) * (x - y)),
        F.lit(0.0).cast("double"),
        lambda acc, v: acc + v,
    )


def euclidean(a: Column, b: Column) -> Column:
    """Euclidean distance, unsquared and unweighted."""
    return F.sqrt(squared_distance(a, b))


def normalized(features: Column) -> Column:
    """The vector with -0.0 turned into 0.0, so equal numbers compare equal."""
    return F.transform(features, lambda x: x + F.lit(0.0))


def all_finite(features: Column) -> Column:
    """True when no element is NULL, NaN or infinite."""
    return F.forall(
        features,
        lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))),
    )


def nearest(features: Column, centres: Column) -> Column:
    """The nearest centre as ``struct(d2, prediction, features)``.

    ``centres`` is an ``array<struct<prediction:int, features:array<double>>>``.
    Structs compare field by field, so equal distances go to the lower
    prediction. NULL when there are no centres.
    """
    return F.array_min(
        F.transform(
            centres,
            lambda c: F.struct(
                squared_distance(features, c["features"]).alias("d2"),
                c["prediction"].alias("prediction"),
                c["features"].alias("features"),
            ),
        )
    )


def coordinate_columns(features: str, width: int, prefix: str = "f_") -> list[Column]:
    """Coordinates ``0 .. width-1`` of a vector as columns ``f_0, f_1, ...``;
    NULL past the end of a shorter vector."""
    return [F.get(F.col(features), i).alias(f"{prefix}{i}") for i in range(width)]


def assembled(columns: list[str]) -> Column:
    """Coordinate columns packed, in the given order, into one vector."""
    return F.array(*[F.col(c).cast("double") for c in columns])


def point_weight(weight_col: str | None = None) -> Column:
    """A point's weight: the caller's column, or 1 for every new point."""
    return (F.col(weight_col).cast("double") if weight_col else F.lit(1.0)).alias("weight")
