"""Range join: pair every query with the points inside its disc, ball or box.

A theta join on a distance predicate is planned by Spark as a nested loop that
tests every (point, query) pair.  Here it is rewritten as an equi-join:

1. Each point gets one grid bucket per bucketed dimension, ``floor(p / h)``.
2. Each query is exploded over the buckets its (slightly padded) bounding box
   touches.  A point has exactly one bucket, so no pair can appear twice.
3. The two sides are equi-joined on the bucket ids and the exact predicate is
   applied to the surviving pairs.

Plan choice, by sizes that are checked, never assumed:

* The exploded query side is counted first (one small aggregate over the
  workload).  When it is at most ``broadcast_rows`` rows it is broadcast, and
  the point table is streamed through a hash probe with no shuffle at all; the
  matches feed a partial aggregate in the same stage.
* When the exploded query side is over the budget, or over
  ``count_points_above`` rows while the points are too few partitions to
  occupy the cluster's task slots, the points are counted once; when they are
  within the budget and fewer than the query cells they are broadcast instead
  and the query cells stream through them in parallel (a huge workload over a
  small table), with the width chosen again for that direction.
* Otherwise both sides are shuffled on the bucket ids plus a salt: points get
  ``salt = row number mod salts`` and every query cell is replicated once
  per salt, so even a bucket holding a third of all points is split over
  ``salts`` tasks (AQE skew-join splitting applies on top).
* Queries whose box would cover more than ``max_cells_per_query`` buckets (huge
  radii) are joined again, on their own, with a coarser bucket width chosen
  from their own radii.  At the coarsest candidate width at least half of them
  become narrow, so the levels are few (at most log2 of the wide count) and
  every level is the same bucketed equi-join -- no pair of a point and a query
  is ever tested unless they share a bucket at the query's level.

Non-finite points and queries (null, NaN, infinite, negative radius) never take
part; callers left-join results back so such queries still get an empty answer.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from georange.functions.geometry import euclidean_distance, in_closed_box
from georange.functions.parsing import is_finite

SHAPES = ("disc", "ball", "box")
_EPS = 1e-9
# Each level at least halves the wide queries, so 64 levels cover any table.
_MAX_LEVELS = 64
# Buckets beyond this number are one: doubles no longer tell them apart.
_LAST_BUCKET = 1 << 53


def bucket_number(x: Column) -> Column:
    """The bucket of a coordinate given in bucket widths; very large ones share the outermost."""
    return F.greatest(F.least(F.floor(x), F.lit(_LAST_BUCKET)), F.lit(-_LAST_BUCKET))


def is_outermost(bucket: Column) -> Column:
    """True for the two buckets without an outer edge."""
    return F.abs(bucket) >= F.lit(_LAST_BUCKET)


def _radius_stats(q: DataFrame) -> tuple[float | None, int]:
    """Median of the positive radii (None without any) and number of usable queries."""
    row = q.agg(F.percentile_approx(F.when(F.col("_r") > 0, F.col("_r")), 0.5, 1000).alias("m"), F.count(F.lit(1)).alias("n")).first()
    m = row["m"] if row is not None else None
    n = int(row["n"]) if row is not None else 0
    return (float(m) if m is not None and m > 0 else None), n


def _cell_span(center: Column, radius: Column, width: float) -> tuple[Column, Column]:
    hl = F.lit(float(width))
    lo = bucket_number((center - radius) / hl - F.lit(_EPS))
    hi = bucket_number((center + radius) / hl + F.lit(_EPS))
    return lo, hi


def _cells_bound(radius: Column, width: float, k: int) -> Column:
    """Upper bound (as a double) of the buckets a query box touches: (2r/h + 2)^k.

    Computed in doubles so a huge radius cannot overflow the bucket arithmetic;
    queries above the limit never reach the explode.
    """
    per_dim = F.lit(2.0) * radius / F.lit(float(width)) + F.lit(2.0)
    return F.pow(per_dim, F.lit(float(k)))


def _plan_widths(q: DataFrame, ccols: Sequence[str], k: int, widths: Sequence[float], max_cells: int) -> list[tuple[float, int, int]]:
    """For each candidate width: (width, exploded rows of narrow queries, wide queries).

    All candidates are measured in one aggregate over the query side.
    """
    aggs = []
    for j, w in enumerate(widths):
        narrow = _cells_bound(F.col("_r"), w, k) <= F.lit(float(max_cells))
        cells = None
        for i in range(k):
            lo, hi = _cell_span(F.col(ccols[i]), F.col("_r"), w)
            span = hi - lo + F.lit(1)
            cells = span if cells is None else cells * span
        aggs.append(F.coalesce(F.sum(F.when(narrow, cells)), F.lit(0)).alias(f"n{j}"))
        aggs.append(F.count(F.when(~narrow, F.lit(1))).alias(f"w{j}"))
    row = q.agg(*aggs).first()
    return [(w, int(row[f"n{j}"]), int(row[f"w{j}"])) for j, w in enumerate(widths)]


def choose_bucket_width(
    q: DataFrame,
    ccols: Sequence[str],
    k: int,
    max_cells: int,
    budget_rows: int | None,
    max_wide: int,
    cells_per_query: int = 64,
) -> tuple[float, int, int]:
    """Finest width whose exploded query side fits ``budget_rows`` with few wide queries.

    Candidates are fractions and multiples of the median radius: finer
    buckets mean fewer false candidate pairs, coarser ones a smaller exploded
    query side.  Two small aggregates over the query table.
    """
    median, n = _radius_stats(q)
    if median is None:
        return _plan_widths(q, ccols, k, [1.0], max_cells)[0]
    if budget_rows is None:
        budget_rows = cells_per_query * max(n, 1)
    widths = [median * f for f in (0.25, 0.5, 1.0, 2.0, 4.0, 8.0, 16.0)]
    plans = _plan_widths(q, ccols, k, widths, max_cells)
    for w, rows, wide in plans:
        if rows <= budget_rows and wide <= max_wide:
            return w, rows, wide
    return plans[-1]


def range_join(
    points: DataFrame,
    queries: DataFrame,
    *,
    point_coords: Sequence[Column],
    center: Sequence[Column],
    radius: Column,
    shape: str = "disc",
    bucket_dims: int = 2,
    bucket_width: float | None = None,
    max_cells_per_query: int = 1024,
    broadcast_rows: int = 4_000_000,
    salts: int = 16,
    distance_col: str | None = "distance",
    small_points_rows: int | None = None,
    points_rows: int | None = None,
    keep_cell: Callable[[Sequence[Column], Sequence[Column], Column, float], Column] | None = None,
    plan: dict | None = None,
    wide: str = "join",
    max_wide: int = 1000,
    nested_loop_pairs: int = 50_000_000,
    count_points_above: int = 1_000_000,
    cells_per_query: int = 64,
    _level: int = 0,
) -> DataFrame:
    """All (query, point) pairs satisfying the shape predicate.

    ``point_coords`` are expressions over ``points``; ``center`` and ``radius``
    are expressions over ``queries`` (for ``box`` the radius is the half-width).
    The result has every column of both inputs (their names must not clash),
    plus ``distance_col`` for discs and balls.

    ``small_points_rows`` marks the point side as a bounded dimension table
    (a grid, say): when a row count proves it at most that size, the bucketed
    points are broadcast and the exploded queries stream past them in
    parallel instead.  ``points_rows`` passes a row count the caller already
    knows, saving that count.

    ``keep_cell(buckets, centre, radius, width)`` keeps only some exploded
    query cells in the bucket join (callers that answer the other cells from
    per-bucket summaries); ``plan``, when given, receives the chosen bucket
    width, limits and number of wide queries so such callers can explode the
    same cells.  ``keep_cell`` applies at this level only: wide queries, which
    such callers cannot have summarised, are joined point by point.

    ``wide="join"`` joins wide queries at coarser levels; ``wide="exclude"``
    leaves them out, for callers that select them with :func:`is_wide` and
    answer them at their own coarser level.  ``max_wide`` is how many queries
    may stay wide when the width is chosen, and ``cells_per_query`` how many
    buckets per query the width may cost when the query cells stream rather
    than being broadcast; each coarser level passes half of
    its own wide count, which bounds the number of levels.  Against a bounded
    point table, wide queries are tested against every point instead when
    that is at most ``nested_loop_pairs`` pairs.
    """
    if shape not in SHAPES:
        raise ValueError(f"shape must be one of {SHAPES}, got {shape!r}")
    if wide not in ("join", "exclude"):
        raise ValueError(f"wide must be 'join' or 'exclude', got {wide!r}")
    d = len(point_coords)
    if d != len(center):
        raise ValueError(f"dimension mismatch: points have {d}, queries {len(center)}")
    clash = set(points.columns) & set(queries.columns)
    if clash:
        raise ValueError(f"point and query columns clash: {sorted(clash)}")

    pcols = [f"_p{i}" for i in range(d)]
    ccols = [f"_c{i}" for i in range(d)]
    p_finite = None
    for c in pcols:
        t = is_finite(F.col(c))
        p_finite = t if p_finite is None else p_finite & t
    pts = points.select("*", *[e.alias(n) for e, n in zip(point_coords, pcols)]).where(p_finite)

    q_ok = is_finite(F.col("_r")) & (F.col("_r") >= 0)
    for c in ccols:
        q_ok = q_ok & is_finite(F.col(c))
    q = queries.select("*", *[e.alias(n) for e, n in zip(center, ccols)], radius.alias("_r")).where(q_ok)

    k = max(1, min(bucket_dims, d))
    max_cells_per_query = effective_max_cells(max_cells_per_query, k)
    if small_points_rows is not None and points_rows is None:
        points_rows = pts.count()
    points_small = small_points_rows is not None and points_rows <= small_points_rows
    # With the points broadcast the exploded queries are streamed, so their
    # count only costs CPU: allow about 64 buckets per query.  Otherwise the
    # exploded side is what gets broadcast and must fit its row budget.
    budget = None if points_small else broadcast_rows
    if bucket_width and _level == 0:
        h = float(bucket_width)
        _, narrow_rows, wide_queries = _plan_widths(q, ccols, k, [h], max_cells_per_query)[0]
    else:
        h, narrow_rows, wide_queries = choose_bucket_width(
            q, ccols, k, max_cells_per_query, budget, max_wide=max_wide, cells_per_query=cells_per_query
        )
    over_budget = narrow_rows > broadcast_rows
    if not points_small and (over_budget or (narrow_rows > count_points_above and _cannot_fill_slots(pts))):
        # A large exploded query side: one count of the points decides which
        # side to broadcast.  Points within the budget and fewer than the
        # query cells are broadcast and the query cells stream in parallel;
        # the width is then chosen again, free of the broadcast budget.  Under
        # the budget the count is only taken when the points are too few
        # partitions to occupy the cluster's task slots (a small table), so a
        # large point table is never scanned just to learn that it is large;
        # over the budget it replaces a salted shuffle of the whole table.
        if points_rows is None:
            points_rows = pts.count()
        if points_rows <= broadcast_rows and (narrow_rows > broadcast_rows or points_rows < narrow_rows):
            points_small = True
            if not (bucket_width and _level == 0):
                h, narrow_rows, wide_queries = choose_bucket_width(
                    q, ccols, k, max_cells_per_query, None, max_wide=max_wide, cells_per_query=cells_per_query
                )
    hl = F.lit(float(h))
    for i in range(k):
        lo, hi = _cell_span(F.col(ccols[i]), F.col("_r"), h)
        q = q.withColumn(f"_lo{i}", lo).withColumn(f"_hi{i}", hi)
    # Wide/narrow is decided on the double-valued bound, never on long spans.
    q = q.withColumn("_cells", _cells_bound(F.col("_r"), h, k))

    def predicate() -> Column:
        pc = [F.col(c) for c in pcols]
        cc = [F.col(c) for c in ccols]
        if shape == "box":
            return in_closed_box(pc, cc, F.col("_r"))
        dist = euclidean_distance(pc, cc)
        return (F.col("_r") > dist) if shape == "disc" else (dist <= F.col("_r"))

    if plan is not None:
        plan.update(
            bucket_width=h, bucket_dims=k, max_cells=max_cells_per_query, wide_queries=wide_queries,
            exploded_rows=narrow_rows, broadcast_rows=broadcast_rows,
        )
    bucket_names = [f"_b{i}" for i in range(k)]
    narrow = q.where(F.col("_cells") <= max_cells_per_query)
    for i in range(k):
        narrow = narrow.withColumn(f"_b{i}", F.explode(F.sequence(F.col(f"_lo{i}"), F.col(f"_hi{i}"))))
        if shape != "box" and i:
            # Much of a ball's bounding box lies outside the ball: drop buckets
            # whose nearest point is farther than the radius, after each
            # dimension, so that the rest of the explosion starts from few.
            narrow = narrow.where(
                bucket_may_reach([F.col(b) for b in bucket_names[: i + 1]], [F.col(c) for c in ccols[: i + 1]], F.col("_r"), h)
            )
    helper = [f"_lo{i}" for i in range(k)] + [f"_hi{i}" for i in range(k)] + ["_cells"]
    narrow = narrow.drop(*helper)
    if keep_cell is not None:
        narrow = narrow.where(keep_cell([F.col(b) for b in bucket_names], [F.col(c) for c in ccols[:k]], F.col("_r"), h))
    pts_b = pts
    for i in range(k):
        pts_b = pts_b.withColumn(f"_b{i}", bucket_number(F.col(pcols[i]) / hl))

    if points_small:
        joined = narrow.join(F.broadcast(pts_b), on=bucket_names, how="inner")
    elif narrow_rows <= broadcast_rows:
        joined = pts_b.join(F.broadcast(narrow), on=bucket_names, how="inner")
    else:
        pts_b = pts_b.withColumn("_salt", F.pmod(F.monotonically_increasing_id(), F.lit(salts)))
        narrow = narrow.withColumn("_salt", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(salts - 1).cast("long"))))
        joined = pts_b.join(narrow, on=bucket_names + ["_salt"], how="inner").drop("_salt")
    matched = joined.where(predicate()).drop(*bucket_names)

    if wide_queries and wide == "join" and points_small and wide_queries * points_rows <= nested_loop_pairs:
        # A few wide queries against a bounded dimension table: testing every
        # pair is cheaper than another level, and the pair count is checked.
        few = q.where(F.col("_cells") > max_cells_per_query).drop(*helper)
        matched = matched.unionByName(few.join(F.broadcast(pts), on=predicate(), how="inner"))
        wide_queries = 0

    if distance_col and shape != "box":
        matched = matched.withColumn(
            distance_col, euclidean_distance([F.col(c) for c in pcols], [F.col(c) for c in ccols])
        )
    matched = matched.drop(*pcols, *ccols, "_r")

    if wide_queries and wide == "join":
        if _level >= _MAX_LEVELS:
            raise RuntimeError("wide queries did not resolve into narrow levels")
        # The query side keeps its own columns next to the helper ones, so the
        # same centre and radius expressions apply to the wide subset.
        coarse = q.where(F.col("_cells") > max_cells_per_query).drop(*helper, *ccols, "_r")
        matched = matched.unionByName(
            range_join(
                points, coarse, point_coords=point_coords, center=center, radius=radius, shape=shape,
                bucket_dims=bucket_dims, max_cells_per_query=max_cells_per_query,
                broadcast_rows=broadcast_rows, salts=salts, distance_col=distance_col,
                small_points_rows=small_points_rows, points_rows=points_rows,
                max_wide=min(max_wide, wide_queries // 2), nested_loop_pairs=nested_loop_pairs,
                count_points_above=count_points_above, cells_per_query=cells_per_query, _level=_level + 1,
            )
        )
    return matched


def _cannot_fill_slots(df: DataFrame) -> bool:
    """True when ``df`` has no more partitions than the cluster has task slots.

    Streaming such a side through a broadcast would leave cores idle; it is
    also a table small enough that counting it is cheap.  For a side read
    straight from files only the scan's partitions are planned and no job
    runs; under adaptive execution a side that ends in a shuffle has that
    shuffle run first.
    """
    return df.rdd.getNumPartitions() <= df.sparkSession.sparkContext.defaultParallelism


def bucket_may_reach(buckets: Sequence[Column], center: Sequence[Column], radius: Column, width: float) -> Column:
    """False only when no point of the bucket can lie within ``radius`` of the centre.

    The distance from the centre to the bucket's nearest point over the
    bucketed dimensions is a lower bound of any point's full distance; a
    margin far above rounding keeps every bucket a matching point floors into.
    """
    h = F.lit(float(width))
    near = None
    for b, c in zip(buckets, center):
        lo, hi = b * h, (b + F.lit(1)) * h
        gap = F.when(is_outermost(b), 0.0).otherwise(F.greatest(lo - c, c - hi, F.lit(0.0)))
        near = gap * gap if near is None else near + gap * gap
    margin = F.lit(1e-9) * (F.lit(1.0) + radius + h + sum((F.abs(c) for c in center), F.lit(0.0)))
    return F.sqrt(near) <= radius + margin


def effective_max_cells(max_cells: int, k: int) -> int:
    """The bucket limit per query actually applied: at least ``3**k``.

    A query whose radius is at most half the bucket width touches at most
    three buckets per dimension, so with this floor every coarser level turns
    the queries with radii up to half its width narrow.
    """
    return max(int(max_cells), 3**k)


def is_wide(center: Sequence[Column], radius: Column, width: float, bucket_dims: int, max_cells: int) -> Column:
    """True for usable queries that cover more than ``max_cells`` buckets of ``width``.

    These are the queries :func:`range_join` leaves out with ``wide="exclude"``.
    """
    ok = is_finite(radius) & (radius >= 0)
    for c in center:
        ok = ok & is_finite(c)
    k = max(1, min(bucket_dims, len(center)))
    return ok & (_cells_bound(radius, width, k) > F.lit(float(max_cells)))


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Mark ``df`` for broadcast only when a row count proves it small.

    The count is one job over ``df`` (meant for small dimension-like inputs);
    above the bound the DataFrame is returned unmarked and Spark shuffles.
    """
    return F.broadcast(df) if df.count() <= max_rows else df


def explode_query_cells(
    queries: DataFrame, center: Sequence[Column], radius: Column, width: float, bucket_dims: int, max_cells: int
) -> DataFrame:
    """Usable queries exploded over the buckets of their padded bounding boxes.

    Adds ``_c<i>``, ``_r`` and ``_b<i>`` columns; queries covering more than
    ``max_cells`` buckets are left out, exactly as in :func:`range_join`.
    """
    d = len(center)
    ccols = [f"_c{i}" for i in range(d)]
    ok = is_finite(F.col("_r")) & (F.col("_r") >= 0)
    for c in ccols:
        ok = ok & is_finite(F.col(c))
    q = queries.select("*", *[e.alias(n) for e, n in zip(center, ccols)], radius.alias("_r")).where(ok)
    k = max(1, min(bucket_dims, d))
    for i in range(k):
        lo, hi = _cell_span(F.col(ccols[i]), F.col("_r"), width)
        q = q.withColumn(f"_lo{i}", lo).withColumn(f"_hi{i}", hi)
    q = q.where(_cells_bound(F.col("_r"), width, k) <= F.lit(float(max_cells)))
    for i in range(k):
        q = q.withColumn(f"_b{i}", F.explode(F.sequence(F.col(f"_lo{i}"), F.col(f"_hi{i}"))))
    return q.drop(*[f"_lo{i}" for i in range(k)], *[f"_hi{i}" for i in range(k)])
