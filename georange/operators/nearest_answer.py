"""The most similar past query for each new one, found without comparing all pairs.

Past queries lie in cells of a grid over centre and radius, cut at quantiles so
that crowded regions get small cells, and cells form a pyramid: eight of one
level make one of the level above.  A query walks down the pyramid with the
cells that may hold its match.  The farthest corner of a cell bounds the match's
distance from above, and cells whose nearest point lies beyond that bound drop
out.  Only the past queries of the last cells left are compared exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from georange.functions.geometry import euclidean_distance
from georange.functions.parsing import is_finite

_AXES = ("cx", "cy", "radius")


def _usable() -> Column:
    return is_finite(F.col("cx")) & is_finite(F.col("cy")) & is_finite(F.col("radius")) & (F.col("radius") >= 0)


def _length(deltas: list[Column]) -> Column:
    """Euclidean length; only where the squares overflow are the parts scaled down first."""
    plain = euclidean_distance(deltas, [F.lit(0.0)] * len(deltas))
    most = F.greatest(*[F.abs(d) for d in deltas])
    scaled = most * euclidean_distance([d / most for d in deltas], [F.lit(0.0)] * len(deltas))
    return F.when(plain < float("inf"), plain).otherwise(scaled)


def nearest_answers(answered: DataFrame, queries: DataFrame, levels: int = 5) -> DataFrame:
    """``queries`` with the nearest row of ``answered``: its answer_id, distance, count and avg.

    Distance is Euclidean on cx, cy and radius; ties go to the lowest answer_id.
    Rows with a null or non-finite value or a negative radius never match, and
    queries without a match get nulls.  The grid has at most ``8 ** levels`` cells,
    which is what makes their table small enough to broadcast.
    """
    if not 1 <= levels <= 6:
        raise ValueError("levels must lie between 1 and 6")
    past = answered.where(_usable()).select("answer_id", *_AXES, "count", "avg")
    parts = 1 << levels
    quantiles = [i / parts for i in range(1, parts)]
    cuts = past.agg(*[F.percentile_approx(a, quantiles, 1000).alias(a) for a in _AXES]).first()
    number = lambda a: sum((F.when(F.col(a) > cut, 1).otherwise(0) for cut in sorted(set(cuts[a] or []))), F.lit(0))
    names = [f"_i{k}" for k in range(3)]
    placed = past.select("*", *[number(a).alias(n) for a, n in zip(_AXES, names)])
    edges = [e for a in _AXES for e in (F.min(a).alias(f"_lo_{a}"), F.max(a).alias(f"_hi_{a}"))]
    cells = placed.groupBy(*names).agg(*edges).checkpoint()

    asked = queries.where(_usable()).select("query_id", *[F.col(a).alias(f"_q_{a}") for a in _AXES])
    left = asked.select("*", *[F.lit(0).alias(n) for n in names])
    gap = [F.greatest(F.col(f"_lo_{a}") - F.col(f"_q_{a}"), F.col(f"_q_{a}") - F.col(f"_hi_{a}"), F.lit(0.0)) for a in _AXES]
    reach = [F.greatest(F.abs(F.col(f"_lo_{a}") - F.col(f"_q_{a}")), F.abs(F.col(f"_hi_{a}") - F.col(f"_q_{a}"))) for a in _AXES]
    for level in range(1, levels + 1):
        shift = levels - level
        own = cells.groupBy(*[F.shiftright(n, shift).alias(n) for n in names]).agg(
            *[f(f"_{side}_{a}").alias(f"_{side}_{a}") for a in _AXES for side, f in (("lo", F.min), ("hi", F.max))]
        )
        own = own.select("*", *[F.shiftright(n, 1).alias(f"{n}_up") for n in names])
        up = left.select("query_id", *[f"_q_{a}" for a in _AXES], *[F.col(n).alias(f"{n}_up") for n in names])
        near = up.join(F.broadcast(own), [f"{n}_up" for n in names])
        bound = F.min("_most").over(Window.partitionBy("query_id"))
        near = near.withColumn("_most", _length(reach)).withColumn("_bound", bound)
        left = near.where(_length(gap) <= F.col("_bound") * (1 + 1e-9)).select("query_id", *[f"_q_{a}" for a in _AXES], *names)
    distance = _length([F.col(a) - F.col(f"_q_{a}") for a in _AXES])
    best = placed.join(left, names).groupBy("query_id").agg(F.min(F.struct(distance.alias("distance"), "answer_id", "count", "avg")).alias("best"))
    found = queries.join(best, "query_id", "left")
    return found.select(*queries.columns, "best.answer_id", "best.distance", "best.count", "best.avg")
