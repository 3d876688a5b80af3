"""Limits that surely hold a disc's count, from a small summary instead of all points.

The summary has one row for each square of a fixed grid that holds points: their
number and their smallest rectangle.  A rectangle wholly inside a disc counts
for the lower limit, one that the disc touches for the upper limit.  Distances to
a rectangle's nearest and farthest place are computed exactly as distances to
points are, and rounding keeps their order, so the limits hold without a margin.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from georange.functions.parsing import is_finite
from georange.operators.range_join import range_join


def point_summary(points: DataFrame, error: float = 0.01) -> DataFrame:
    """``points, min_x, max_x, min_y, max_y`` for each square that holds finite points.

    A square's diagonal is shorter than ``error``.  The summary grows with the
    area that the points cover, not with their number.
    """
    width = 0.7 * error

    def square(c: Column) -> Column:
        # So far out, doubles no longer tell squares apart; there each coordinate is its own.
        return F.when(F.abs(c) < F.lit(width * 2.0**40), F.floor(c / F.lit(width)).cast("double")).otherwise(c)

    x, y = F.col("x"), F.col("y")
    return (
        points.where(is_finite(x) & is_finite(y))
        .groupBy(square(x).alias("_sx"), square(y).alias("_sy"))
        .agg(F.count(F.lit(1)).alias("points"), F.min(x).alias("min_x"), F.max(x).alias("max_x"), F.min(y).alias("min_y"), F.max(y).alias("max_y"))
        .drop("_sx", "_sy")
    )


def bounded_counts(summary: DataFrame, queries: DataFrame, error: float = 0.01) -> DataFrame:
    """``queries`` with ``low`` <= the exact count of points in the open disc <= ``high``, and an ``estimate`` between them.

    ``summary`` comes from :func:`point_summary` with the same ``error``;
    ``high`` - ``low`` is at most the number of points within ``error`` of the
    disc's edge.  Queries with a negative or non-finite value get 0 in all three.
    """
    cx, cy, radius = F.col("_qx"), F.col("_qy"), F.col("_qr")
    asked = queries.where("radius >= 0").select("query_id", F.col("cx").alias("_qx"), F.col("cy").alias("_qy"), F.col("radius").alias("_qr"))
    pairs = range_join(
        summary, asked, point_coords=[F.col("min_x"), F.col("min_y")], center=[cx, cy],
        # Wide enough to meet the lower left corner of every rectangle that the disc touches.
        radius=radius + F.lit(error) + F.lit(1e-9) * (F.abs(cx) + F.abs(cy) + radius),
        shape="ball", distance_col=None, small_points_rows=500_000,
    )
    near = [F.greatest(F.col(f"min_{a}") - c, c - F.col(f"max_{a}"), F.lit(0.0)) for a, c in (("x", cx), ("y", cy))]
    far = [F.greatest(F.abs(F.col(f"min_{a}") - c), F.abs(F.col(f"max_{a}") - c)) for a, c in (("x", cx), ("y", cy))]
    nearest, farthest = (F.sqrt(d[0] * d[0] + d[1] * d[1]) for d in (near, far))
    # Of a rectangle on the edge, the share that the radius has passed is taken to be inside.
    share = F.when(radius > farthest, 1.0).otherwise((radius - nearest) / (farthest - nearest))
    found = pairs.where(radius > nearest).groupBy("query_id").agg(
        F.sum(F.when(radius > farthest, F.col("points")).otherwise(0)).alias("_low"),
        F.sum("points").alias("_high"),
        F.sum(F.col("points") * share).alias("_estimate"),
    )
    low, high = (F.coalesce(F.col(c), F.lit(0)).cast("long") for c in ("_low", "_high"))
    estimate = F.greatest(low.cast("double"), F.least(high.cast("double"), F.coalesce("_estimate", F.lit(0.0))))
    return queries.join(found, "query_id", "left").select(*queries.columns, low.alias("low"), high.alias("high"), estimate.alias("estimate"))
