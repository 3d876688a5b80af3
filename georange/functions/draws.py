"""Reproducible random draws from hashes.

``rand(seed)`` depends on how rows fall into partitions, so a regenerated
workload would differ whenever the cluster shape does.  Draws here are pure
functions of ``(seed, stream, row id)``: the first 13 hex digits of
``md5("seed:stream:id")`` divided by 2^52 give a uniform value in [0, 1).
Normal draws use Box-Muller on two independent uniforms.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_52 = float(2**52)


def uniform(seed: int, stream: str, row_id: Column) -> Column:
    """U in [0, 1) determined by the seed, a stream name and the row id."""
    key = F.concat_ws(":", F.lit(str(seed)), F.lit(stream), row_id.cast("string"))
    digits = F.substring(F.md5(key), 1, 13)
    return F.conv(digits, 16, 10).cast("double") / F.lit(TWO_POW_52)


def standard_normal(seed: int, stream: str, row_id: Column) -> Column:
    """Z ~ N(0, 1) by Box-Muller; ``1 - U`` keeps the logarithm finite."""
    u1 = F.lit(1.0) - uniform(seed, f"{stream}/bm1", row_id)
    u2 = uniform(seed, f"{stream}/bm2", row_id)
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)


def exponential(seed: int, stream: str, row_id: Column, mean: float) -> Column:
    """E with the given mean, by inversion: ``-mean * ln(1 - U)``."""
    return F.lit(-mean) * F.log(F.lit(1.0) - uniform(seed, stream, row_id))


def choice_index(seed: int, stream: str, row_id: Column, k: int) -> Column:
    """A uniformly chosen index in 0..k-1."""
    return F.least(F.floor(uniform(seed, stream, row_id) * F.lit(k)), F.lit(k - 1)).cast("int")
