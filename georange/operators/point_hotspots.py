"""Hotspots: connected places where a given share of all points lies within reach.

Points are first summed up in small squares.  Distances between the squares'
rectangles settle for most of them at once whether their points are dense and
whether two squares are linked; those on the border are split into smaller
ones, and only what is then still open is looked at point by point.  Every dense point has a fixed share of all points around it, so few
squares can hold dense points, however many points there are.  Those squares
alone reach the driver, which links them.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from georange.functions.parsing import is_finite
from georange.operators.answers import disc_counts
from georange.operators.range_join import range_join
from georange.session import shared_root

_RECTANGLE = ["min_x", "max_x", "min_y", "max_y"]
#: So many places on the border are looked at one by one; more are settled in smaller squares first.
_FEW_PLACES = 100_000
#: Times that squares on the border are split at most, each into 64.
_SPLITS = 4
_RESULT = "hotspot long, points long, center_x double, center_y double, min_x double, max_x double, min_y double, max_y double"


def _rectangle() -> list[Column]:
    return [F.min("x").alias("min_x"), F.max("x").alias("max_x"), F.min("y").alias("min_y"), F.max("y").alias("max_y")]


def _square(c: Column, size: float) -> Column:
    # So far out, doubles no longer tell squares apart; there each coordinate is its own.
    return F.when(F.abs(c) < F.lit(size * 2.0**40), F.floor(c / F.lit(size)).cast("double")).otherwise(c)


def _split_border(points: DataFrame, places: DataFrame, reach: float, share: float, total: Column, width: float) -> tuple[DataFrame, DataFrame]:
    """The ``places`` (x, y) that squares of ``width`` show to be dense, and those that they leave open.

    All places of a square have at least the points that are well within reach of
    its centre around them, and at most those that are barely out of reach.
    """
    placed = places.select("x", "y", _square(F.col("x"), width).alias("sx"), _square(F.col("y"), width).alias("sy"))
    centre = [(F.col(f"min_{a}") / 2 + F.col(f"max_{a}") / 2).alias(f"c{a}") for a in ("x", "y")]
    spans = [F.col(f"max_{a}") / 2 - F.col(f"min_{a}") / 2 for a in ("x", "y")]
    squares = placed.groupBy("sx", "sy").agg(*_rectangle()).select("sx", "sy", *centre, F.sqrt(spans[0] * spans[0] + spans[1] * spans[1]).alias("half"))
    more = F.col("half") + F.lit(1e-9) * (F.abs("cx") + F.abs("cy") + F.lit(reach))
    bounds = squares.select("sx", "sy", "cx", "cy", F.explode(F.array(F.lit(reach) - more, F.lit(reach) + more)).alias("radius"))
    asked = bounds.withColumn("query_id", F.monotonically_increasing_id()).checkpoint()
    enough = F.col("count") / total >= share
    sure = F.max(enough & (F.col("radius") < reach)).alias("sure")
    limits = disc_counts(points, asked).groupBy("sx", "sy").agg(sure, F.max(enough).alias("maybe")).where("maybe")
    settled = placed.join(limits, ["sx", "sy"]).select("x", "y", "sure").checkpoint()
    return settled.where("sure").select("x", "y"), settled.where("not sure").select("x", "y")


def _dense_points(points: DataFrame, reach: float, share: float) -> DataFrame:
    """Rows of ``points`` (point_id, x, y, sx, sy) with at least ``share`` of all of them closer than ``reach``."""
    squares = points.groupBy("sx", "sy").agg(F.count(F.lit(1)).alias("n"), *_rectangle()).checkpoint()
    total = F.lit(squares.agg(F.sum("n")).first()[0] or 1)
    other = squares.select(*[F.col(c).alias(f"o_{c}") for c in squares.columns])
    near, far = [], []
    for a in ("x", "y"):
        low, high, o_low, o_high = (F.col(f"{p}{end}_{a}") for p in ("", "o_") for end in ("min", "max"))
        near.append(F.greatest(low - o_high, o_low - high, F.lit(0.0)))
        far.append(F.greatest(high - o_low, o_high - low))
    nearest, farthest = (F.sqrt(d[0] * d[0] + d[1] * d[1]) for d in (near, far))
    around = range_join(
        other, squares, point_coords=[F.col("o_min_x"), F.col("o_min_y")], center=[F.col("min_x"), F.col("min_y")],
        radius=F.lit(1.5 * reach) + F.lit(1e-9) * (F.abs("min_x") + F.abs("min_y")), shape="ball", distance_col=None,
    )
    limits = around.where(nearest < reach).groupBy("sx", "sy").agg(
        F.sum(F.when(farthest < reach, F.col("o_n")).otherwise(0)).alias("least"), F.sum("o_n").alias("most")
    )
    # A quotient rounds like the share itself, so points with exactly that share are dense.
    sure = limits.where(F.col("least") / total >= share)
    border = limits.where((F.col("least") / total < share) & (F.col("most") / total >= share))
    places = points.join(border, ["sx", "sy"], "left_semi").select("x", "y").distinct().checkpoint()
    found, width = places.limit(0), reach / 8
    for _ in range(_SPLITS):
        if places.count() <= _FEW_PLACES:
            break
        width /= 8
        more, places = _split_border(points, places, reach, share, total, width)
        found = found.unionByName(more)
    asked = places.select(F.monotonically_increasing_id().alias("query_id"), F.col("x").alias("cx"), F.col("y").alias("cy"), F.lit(reach).alias("radius")).checkpoint()
    dense = disc_counts(points, asked).where(F.col("count") / total >= share).select(F.col("cx").alias("x"), F.col("cy").alias("y"))
    found = found.unionByName(dense).checkpoint()
    return points.join(sure, ["sx", "sy"], "left_semi").unionByName(points.join(found, ["x", "y"], "left_semi"))


def _distances(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest and farthest distance between each rectangle of ``a`` and each of ``b``."""
    a, b = a[:, None, :], b[None, :, :]
    gaps = [np.maximum(np.maximum(a[..., i] - b[..., i + 1], b[..., i] - a[..., i + 1]), 0) for i in (0, 2)]
    spans = [np.maximum(a[..., i + 1] - b[..., i], b[..., i + 1] - a[..., i]) for i in (0, 2)]
    return np.sqrt(gaps[0] ** 2 + gaps[1] ** 2), np.sqrt(spans[0] ** 2 + spans[1] ** 2)


def find_hotspots(points: DataFrame, reach: float = 0.04, share: float = 0.02) -> DataFrame:
    """One row for each hotspot of ``points`` (point_id, x, y).

    A point is dense when at least ``share`` of all points, itself included, are
    closer than ``reach``; dense points closer than that to each other share a
    hotspot.  ``hotspot`` is the lowest id among its dense points, ``points``
    their number; their mean and extreme coordinates follow.  Points without
    finite coordinates take no part.
    """
    spark, width = points.sparkSession, reach / 8
    shared_root(spark)
    x, y = F.col("x"), F.col("y")

    usable = points.where(is_finite(x) & is_finite(y)).select("point_id", "x", "y", _square(x, width).alias("sx"), _square(y, width).alias("sy"))
    dense = _dense_points(usable, reach, share)
    squares = dense.groupBy("sx", "sy").agg(
        F.min("point_id").alias("id"), F.count(F.lit(1)).alias("n"), F.sum("x").alias("x"), F.sum("y").alias("y"), *_rectangle()
    ).collect()
    group = list(range(len(squares)))

    def first(i: int) -> int:
        while group[i] != i:
            group[i] = group[group[i]]
            i = group[i]
        return i

    rectangles = np.array([[s[c] for c in _RECTANGLE] for s in squares]).reshape(-1, 4)
    unsettled = []
    for i in range(len(squares)):
        near, far = (d[0] for d in _distances(rectangles[i : i + 1], rectangles[i + 1 :]))
        for j in np.flatnonzero(far < reach):
            group[first(i + 1 + int(j))] = first(i)
        unsettled += [(i, i + 1 + int(j)) for j in np.flatnonzero((near < reach) & (far >= reach))]
    while unsettled := [(i, j) for i, j in unsettled if first(i) != first(j)]:
        # Smaller and smaller parts of the two squares, down to single places, tell whether any two points are close.
        width /= 4
        wanted = spark.createDataFrame([(i, squares[i].sx, squares[i].sy) for i in sorted({i for pair in unsettled for i in pair})], "i int, sx double, sy double")
        parts: dict[int, list] = {}
        for r in dense.join(F.broadcast(wanted), ["sx", "sy"]).groupBy("i", _square(x, width), _square(y, width)).agg(*_rectangle()).collect():
            parts.setdefault(r.i, []).append([r[c] for c in _RECTANGLE])
        still = []
        for i, j in unsettled:
            near, far = _distances(np.array(parts[i]), np.array(parts[j]))
            if (far < reach).any():
                group[first(j)] = first(i)
            elif (near < reach).any():
                still.append((i, j))
        unsettled = still
    members: dict[int, list] = {}
    for i, s in enumerate(squares):
        members.setdefault(first(i), []).append(s)
    rows = []
    for found in members.values():
        n = sum(s.n for s in found)
        ends = [pick(s[c] for s in found) for c, pick in zip(_RECTANGLE, (min, max, min, max))]
        rows.append((min(s.id for s in found), n, sum(s.x for s in found) / n, sum(s.y for s in found) / n, *ends))
    return spark.createDataFrame(rows, _RESULT)
