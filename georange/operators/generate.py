"""Reproducible query workload generation.

A workload is ``n`` radius queries crowding around ``k`` hotspots.  Every column
is a pure function of ``(seed, stream, query_id)`` (see
:mod:`georange.functions.draws`), so a workload of any size is one projection
over ``spark.range(n)``: it is generated in parallel, does not depend on how
rows fall into partitions, and the same seed regenerates identical rows.  The
only join is to the hotspot table, whose size is the parameter ``k``.

Centre rules: ``uni`` -- hotspot mean plus a one-sided uniform offset
``width * U`` per dimension; ``gau`` -- hotspot mean plus ``sigma * Z``.
Radius rules: a uniformly chosen mode plus ``width * U`` (``uni``) or
``sigma * |Z|`` (``gau``); or ``shift + scale * Exp(mean)``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from georange.functions.draws import choice_index, exponential, standard_normal, uniform

# Default hotspot rectangle (degrees) and radius modes of the standard workloads.
DEFAULT_BOUNDS = ((9.05, 9.3), (45.35, 45.5))
DEFAULT_MODES = (0.02, 0.04, 0.06)
# Radius modes of the point workloads, in the scaled point units.
POINT_MODES = (0.02, 0.08, 0.1)


def require_within_extent(grid: DataFrame, bounds: Sequence[tuple[float, float]] = DEFAULT_BOUNDS) -> None:
    """Raise unless the rectangle lies within the grid's least and greatest x and y."""
    e = grid.agg(F.min("x").alias("x0"), F.max("x").alias("x1"), F.min("y").alias("y0"), F.max("y").alias("y1")).first()
    if e is None or e["x0"] is None:
        raise ValueError("the grid has no rows")
    (xl, xh), (yl, yh) = bounds
    if not (e["x0"] <= xl <= xh <= e["x1"] and e["y0"] <= yl <= yh <= e["y1"]):
        raise ValueError(
            f"hotspot bounds x[{xl},{xh}) y[{yl},{yh}) lie outside the grid extent "
            f"x[{e['x0']},{e['x1']}] y[{e['y0']},{e['y1']}]"
        )


def finite_extent(points: DataFrame, x: str = "x", y: str = "y") -> tuple[tuple[float, float], tuple[float, float]]:
    """Least and greatest finite ``x`` and ``y`` of a point table (one aggregate)."""
    from georange.functions.parsing import is_finite

    usable = points.where(is_finite(F.col(x)) & is_finite(F.col(y)))
    e = usable.agg(F.min(x).alias("x0"), F.max(x).alias("x1"), F.min(y).alias("y0"), F.max(y).alias("y1")).first()
    if e is None or e["x0"] is None:
        raise ValueError("the point table has no finite coordinates")
    return (float(e["x0"]), float(e["x1"])), (float(e["y0"]), float(e["y1"]))


def require_rows(grid: DataFrame) -> None:
    if not grid.limit(1).count():
        raise ValueError("the grid has no rows")


def hotspots(spark: SparkSession, k: int = 5, seed: int = 42, bounds: Sequence[tuple[float, float]] = DEFAULT_BOUNDS) -> DataFrame:
    """``hotspot_id, mean_x, mean_y`` drawn uniformly inside ``bounds``."""
    (xl, xh), (yl, yh) = bounds
    i = F.col("id")
    return spark.range(k).select(
        i.cast("int").alias("hotspot_id"),
        (F.lit(xl) + F.lit(xh - xl) * uniform(seed, "hotspot/x", i)).alias("mean_x"),
        (F.lit(yl) + F.lit(yh - yl) * uniform(seed, "hotspot/y", i)).alias("mean_y"),
    )


def _centres(rule: str, seed: int, stream: str, i: Column, width: float, sigma: float) -> tuple[Column, Column]:
    if rule == "uni":
        return (F.col("mean_x") + F.lit(width) * uniform(seed, f"{stream}/ux", i),
                F.col("mean_y") + F.lit(width) * uniform(seed, f"{stream}/uy", i))
    if rule == "gau":
        return (F.col("mean_x") + F.lit(sigma) * standard_normal(seed, f"{stream}/zx", i),
                F.col("mean_y") + F.lit(sigma) * standard_normal(seed, f"{stream}/zy", i))
    raise ValueError(f"unknown centre rule {rule!r}")


def query_centres(
    spark: SparkSession,
    n: int = 50_000,
    spots: DataFrame | None = None,
    rule: str = "uni",
    seed: int = 42,
    width: float = 0.04,
    sigma: float = 0.01,
    k: int = 5,
    stream: str = "centres",
) -> DataFrame:
    """``query_id, hotspot_id, cx, cy``: a uniformly chosen hotspot plus an offset."""
    spots = spots if spots is not None else hotspots(spark, k, seed)
    i = F.col("query_id")
    base = spark.range(n).select(F.col("id").alias("query_id")).withColumn(
        "hotspot_id", choice_index(seed, f"{stream}/pick", i, k)
    )
    # The hotspot table has exactly k rows (a parameter), so broadcasting it is bounded.
    joined = base.join(F.broadcast(spots), on="hotspot_id", how="inner")
    cx, cy = _centres(rule, seed, stream, i, width, sigma)
    return joined.select("query_id", "hotspot_id", cx.alias("cx"), cy.alias("cy"))


def _modes(modes: Sequence[float], seed: int, stream: str, i: Column) -> Column:
    pick = choice_index(seed, f"{stream}/mode", i, len(modes))
    return F.element_at(F.array(*[F.lit(float(m)) for m in modes]), pick + 1)


def radius_column(rule: str, seed: int, stream: str, i: Column, modes=DEFAULT_MODES, width: float = 0.02, sigma: float = 0.03) -> tuple[Column, Column]:
    """``(mode, radius)`` columns for the uniform or half-normal radius rule."""
    mode = _modes(modes, seed, stream, i)
    if rule == "uni":
        return mode, mode + F.lit(width) * uniform(seed, f"{stream}/u", i)
    if rule == "gau":
        return mode, mode + F.lit(sigma) * F.abs(standard_normal(seed, f"{stream}/z", i))
    raise ValueError(f"unknown radius rule {rule!r}")


def query_radii(
    spark: SparkSession,
    n: int = 50_000,
    rule: str = "uni",
    seed: int = 42,
    modes: Sequence[float] = DEFAULT_MODES,
    width: float = 0.02,
    sigma: float = 0.03,
    ids: DataFrame | None = None,
    stream: str = "radii",
) -> DataFrame:
    """``query_id, mode, radius`` for ``0..n-1`` (or for the ``query_id`` of ``ids``)."""
    base = ids.select("query_id") if ids is not None else spark.range(n).select(F.col("id").alias("query_id"))
    mode, radius = radius_column(rule, seed, stream, F.col("query_id"), modes, width, sigma)
    return base.select("query_id", mode.alias("mode"), radius.alias("radius"))


def exponential_radii(
    spark: SparkSession, n: int = 50_000, seed: int = 42, shift: float = 0.1, scale: float = 0.09, mean: float = 0.1, stream: str = "radii/exp"
) -> DataFrame:
    """``query_id, radius`` with ``radius = shift + scale * Exp(mean)``."""
    i = F.col("id")
    return spark.range(n).select(
        i.alias("query_id"), (F.lit(shift) + F.lit(scale) * exponential(seed, stream, i, mean)).alias("radius")
    )


STANDARD_WORKLOADS = ("gau_gau", "gau_uni", "uni_gau", "uni_uni")


def generate_workload(
    spark: SparkSession,
    name: str,
    n: int = 50_000,
    seed: int = 42,
    spots: DataFrame | None = None,
    k: int = 5,
    width: float = 0.04,
    sigma: float = 0.01,
    modes: Sequence[float] = DEFAULT_MODES,
    radius_width: float = 0.02,
    radius_sigma: float = 0.03,
) -> DataFrame:
    """One workload ``<centre rule>_<radius rule>``: ``workload, query_id, hotspot_id, cx, cy, radius``.

    Centres and radii are drawn from independent streams named after the
    workload, so the four standard workloads are independent of each other
    while sharing the hotspots.
    """
    centre_rule, radius_rule = name.split("_")
    spots = spots if spots is not None else hotspots(spark, k, seed)
    c = query_centres(spark, n, spots, centre_rule, seed, width, sigma, k, stream=f"{name}/centres")
    _, radius = radius_column(radius_rule, seed, f"{name}/radii", F.col("query_id"), modes, radius_width, radius_sigma)
    return c.select(F.lit(name).alias("workload"), "query_id", "hotspot_id", "cx", "cy", radius.alias("radius"))


def standard_workloads(spark: SparkSession, n: int = 50_000, seed: int = 42, k: int = 5) -> DataFrame:
    """The four standard 2-D workloads over shared hotspots, as one table."""
    spots = hotspots(spark, k, seed)
    out = None
    for name in STANDARD_WORKLOADS:
        w = generate_workload(spark, name, n, seed, spots, k)
        out = w if out is None else out.unionByName(w)
    return out
