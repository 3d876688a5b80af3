"""Distance and containment predicates as native column expressions.

Expressions are unrolled over the dimensions so they stay inside whole-stage
code generation (higher-order array lambdas do not).  Boundary conventions:
the disc is open (``radius > distance``), the ball and the box are closed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def squared_distance(point: Sequence[Column], center: Sequence[Column]) -> Column:
    """Sum over dimensions of ``(p_i - c_i)^2``, added in dimension order."""
    if len(point) != len(center):
        raise ValueError(f"dimension mismatch: point {len(point)} vs centre {len(center)}")
    total = None
    for p, c in zip(point, center):
        term = (p - c) * (p - c)
        total = term if total is None else total + term
    return total


def euclidean_distance(point: Sequence[Column], center: Sequence[Column]) -> Column:
    return F.sqrt(squared_distance(point, center))


def in_open_disc(distance: Column, radius: Column) -> Column:
    return radius > distance


def in_closed_ball(distance: Column, radius: Column) -> Column:
    return distance <= radius


def in_closed_box(point: Sequence[Column], center: Sequence[Column], half_width: Column) -> Column:
    """Every ``c_i - h <= p_i <= c_i + h``, bounds computed as those sums."""
    if len(point) != len(center):
        raise ValueError(f"dimension mismatch: point {len(point)} vs centre {len(center)}")
    cond = None
    for p, c in zip(point, center):
        term = (p >= c - half_width) & (p <= c + half_width)
        cond = term if cond is None else cond & term
    return cond


def array_elements(arr: Column, d: int) -> list[Column]:
    """The first ``d`` elements of an array column as scalar columns."""
    return [F.get(arr, i) for i in range(d)]


def finite_vector(arr: Column, d: int) -> Column:
    """Non-null array of exactly ``d`` elements, all finite."""
    finite = None
    for e in array_elements(arr, d):
        term = F.abs(e) < F.lit(float("inf"))
        finite = term if finite is None else finite & term
    return arr.isNotNull() & (F.size(arr) == d) & F.coalesce(finite, F.lit(False))
