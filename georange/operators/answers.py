"""Exact COUNT / AVG answers of disc queries over 2-D measured points.

A workload is a table, so answering it is one range join, one group-by on the
query id and one left join back to the workload: every valid line gets a row,
repeated lines and empty ranges included.  The point table is read once for
all workloads, with only ``x``, ``y`` and the measure projected and the
null-coordinate filter pushed into the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from georange.functions.geometry import euclidean_distance
from georange.functions.parsing import is_finite
from georange.operators.disc_tiles import tiled_disc_sums
from georange.operators.range_join import bucket_number, explode_query_cells, is_outermost, is_wide, range_join
from georange.session import shared_root

#: From so many pairs of a point and a disc on, sums are added up block by block.
TILED_PAIRS = 4_000_000_000


def _clean_measure(value: str):
    v = F.col(value)
    return F.when(~F.isnan(v), v)


def disc_pairs(points: DataFrame, queries: DataFrame, **join_options) -> DataFrame:
    """``(query_id, point_id, distance)`` for every point strictly inside each disc."""
    return range_join(
        points.select("point_id", "x", "y"),
        queries.select("query_id", "cx", "cy", "radius"),
        point_coords=[F.col("x"), F.col("y")],
        center=[F.col("cx"), F.col("cy")],
        radius=F.col("radius"),
        shape="disc",
        **join_options,
    ).select("query_id", "point_id", "distance")


def bucket_inside_disc(buckets, center, radius: Column, width: float) -> Column:
    """True when the whole bucket lies strictly inside the open disc.

    The corner farthest from the centre must be closer than the radius by a
    margin far above rounding, so every point whose coordinates floor into the
    bucket passes the exact test.
    """
    h = F.lit(float(width))
    far = None
    for b, c in zip(buckets, center):
        lo, hi = b * h, (b + F.lit(1)) * h
        f = F.when(is_outermost(b), float("inf")).otherwise(F.greatest(F.abs(lo - c), F.abs(hi - c)))
        far = f * f if far is None else far + f * f
    margin = F.lit(1e-9) * (F.lit(1.0) + F.abs(center[0]) + F.abs(center[1]) + radius + h)
    return F.sqrt(far) < radius - margin


def _disc_aggregates(
    points: DataFrame, queries: DataFrame, value: str | None, summarise: bool, join_options, extra: dict[str, Column] | None = None
) -> DataFrame:
    """Per query: matched points ``_n``, sum ``_s`` and count ``_m`` of clean measures,
    plus the sum of each ``extra`` per-point column under its own name.

    The join meets more points near each disc's edge the more points there are;
    large numbers of both are left to :func:`tiled_disc_sums`.
    """
    v = _clean_measure(value) if value else F.lit(None).cast("double")
    extra = extra or {}
    pts = points.select("x", "y", v.alias("_v"), *[e.alias(name) for name, e in extra.items()])
    sums = [F.count(F.lit(1)).alias("_n"), F.sum("_v").alias("_s"), F.count("_v").alias("_m")]
    sums += [F.sum(name).alias(name) for name in extra]
    if summarise and not join_options and queries.count() * points.count() >= TILED_PAIRS:
        shared_root(points.sparkSession)
        found = tiled_disc_sums(pts, queries, sums)
        return found.withColumn("_s", F.when(F.col("_m") > 0, F.col("_s")))
    resum = [F.sum(name).alias(name) for name in ("_n", "_s", "_m", *extra)]
    return aggregate_discs(pts, queries, sums, resum, summarise, join_options)


def aggregate_discs(
    pts: DataFrame, queries: DataFrame, sums: list[Column], resum: list[Column], summarise: bool, join_options, level: int = 0
) -> DataFrame:
    """Aggregates ``sums`` over the points in each query's open disc; queries without points get no row.

    ``pts`` has x, y and what ``sums`` reads.  ``resum`` merges partial results
    of ``sums`` under the same names.

    With ``summarise``, buckets lying wholly inside a disc are answered from
    per-bucket summaries (one partially aggregated pass over the points) and
    only boundary buckets go through the point-level join.  Queries too wide
    for the chosen bucket width are answered the same way one level up, with
    a coarser width chosen from their own radii, so a huge disc costs its
    boundary buckets plus one summary row per interior bucket.
    """
    qsel = queries.select(
        "query_id", F.col("cx").alias("_qcx"), F.col("cy").alias("_qcy"), F.col("radius").alias("_qr")
    )
    plan: dict = {}
    keep = (lambda b, c, r, h: ~bucket_inside_disc(b, c, r, h)) if summarise else None
    if summarise:
        # Interior buckets cost one summary row each, so finer buckets pay
        # off: only the boundary band is tested point by point.
        join_options = {"cells_per_query": 256, **join_options}
    pairs = range_join(
        pts, qsel,
        point_coords=[F.col("x"), F.col("y")], center=[F.col("_qcx"), F.col("_qcy")], radius=F.col("_qr"),
        shape="disc", distance_col=None, keep_cell=keep, plan=plan, wide="exclude", **join_options,
    )
    parts = pairs.groupBy("query_id").agg(*sums)
    if summarise and plan:
        h = plan["bucket_width"]
        hl = F.lit(float(h))
        stats = (
            pts.where(is_finite(F.col("x")) & is_finite(F.col("y")))
            .groupBy(bucket_number(F.col("x") / hl).alias("_b0"), bucket_number(F.col("y") / hl).alias("_b1"))
            .agg(*sums)
        )
        cells = explode_query_cells(
            qsel, [F.col("_qcx"), F.col("_qcy")], F.col("_qr"), h, plan["bucket_dims"], plan["max_cells"]
        )
        inner = cells.where(
            bucket_inside_disc([F.col("_b0"), F.col("_b1")], [F.col("_c0"), F.col("_c1")], F.col("_r"), h)
        ).select("query_id", "_b0", "_b1")
        # Interior cells are a subset of the exploded cells, whose count the
        # join has checked: within the budget they are broadcast and the
        # bucket summaries stream past them; otherwise both sides shuffle on
        # the bucket (one summary row per bucket; AQE splits a hot bucket).
        if plan["exploded_rows"] <= plan["broadcast_rows"]:
            inner = F.broadcast(inner)
        from_summaries = inner.join(stats, on=["_b0", "_b1"], how="inner").groupBy(
            "query_id"
        ).agg(*resum)
        parts = parts.unionByName(from_summaries).groupBy("query_id").agg(*resum)
    if plan.get("wide_queries"):
        if level >= 64:
            raise RuntimeError("wide queries did not resolve into narrow levels")
        center = [F.col("cx"), F.col("cy")]
        coarse = queries.where(
            is_wide(center, F.col("radius"), plan["bucket_width"], plan["bucket_dims"], plan["max_cells"])
        )
        # Each level takes its width from the queries it is given and must
        # leave at most half of them wide, which bounds the number of levels.
        options = {key: v for key, v in join_options.items() if key != "bucket_width"}
        options["max_wide"] = min(options.get("max_wide", 1000), plan["wide_queries"] // 2)
        parts = parts.unionByName(aggregate_discs(pts, coarse, sums, resum, summarise, options, level + 1))
    return parts


def disc_count_avg(
    points: DataFrame, queries: DataFrame, value: str = "update_in_days", summarise: bool = True, **join_options
) -> DataFrame:
    """Per query: ``count`` of points in the open disc and ``avg`` of the measure.

    ``avg`` ignores null and NaN measures; it is 0.0 for an empty range and null
    when points matched but none carries a measure.  Output keeps every query
    column and appends ``count`` and ``avg``.
    """
    agg = _disc_aggregates(points, queries, value, summarise, join_options)
    out = queries.join(agg, on="query_id", how="left")
    count = F.coalesce(F.col("_n"), F.lit(0)).cast("long")
    avg = F.when(count == 0, F.lit(0.0)).when(F.col("_m") > 0, F.col("_s") / F.col("_m"))
    return out.select(*queries.columns, count.alias("count"), avg.alias("avg"))


def disc_sums(points: DataFrame, queries: DataFrame, value: str = "update_in_days", **join_options) -> DataFrame:
    """What :func:`disc_count_avg` is made of, to be added up over parts of the points.

    ``query_id`` with the number of ``points``, and ``total`` and number
    ``measured`` of their measures; queries without points have no row.
    """
    sums = _disc_aggregates(points, queries, value, True, join_options)
    return sums.select("query_id", F.col("_n").alias("points"), F.col("_s").alias("total"), F.col("_m").alias("measured"))


def disc_statistics(points: DataFrame, queries: DataFrame, value: str = "update_in_days", sketch_size: int = 800, **join_options) -> DataFrame:
    """Per query: ``measured``, ``sum``, ``min``, ``max``, ``stddev`` (population) and ``median`` of the finite measures in its open disc.

    All but the median are exact.  The median comes from quantile sketches, one
    for each bucket inside the disc and one for the points near its edge, which
    merge without adding error: with the default ``sketch_size`` its rank is
    within half a percent of the middle (with a chance of 99%, and within one
    percent almost surely).  All but ``measured`` are null without any measure.
    """
    v = F.col("_v")
    pts = points.where(is_finite(F.col(value))).select("x", "y", F.col(value).cast("double").alias("_v"))
    moments = F.struct(F.count(v).alias("n"), F.avg(v).alias("mean"), F.var_pop(v).alias("var"))
    sums = [
        F.count(v).alias("_n"), F.sum(v).alias("_s"), F.min(v).alias("_lo"), F.max(v).alias("_hi"),
        F.array(moments).alias("_parts"), F.kll_sketch_agg_double(v, sketch_size).alias("_sketch"),
    ]
    resum = [
        F.sum("_n").alias("_n"), F.sum("_s").alias("_s"), F.min("_lo").alias("_lo"), F.max("_hi").alias("_hi"),
        F.flatten(F.collect_list("_parts")).alias("_parts"), F.kll_merge_agg_double("_sketch", sketch_size).alias("_sketch"),
    ]
    out = queries.join(aggregate_discs(pts, queries, sums, resum, True, join_options), "query_id", "left")
    # Squares of distances from the disc's own mean: sums of plain squares would lose the spread of large, close values.
    mean = F.col("_s") / F.col("_n")
    square = F.aggregate("_parts", F.lit(0.0), lambda total, p: total + p.n * (p["var"] + (p.mean - mean) * (p.mean - mean)))
    median = F.when(F.col("_n") > 0, F.kll_sketch_get_quantile_double("_sketch", F.lit(0.5)))
    return out.select(
        *queries.columns, F.coalesce("_n", F.lit(0)).cast("long").alias("measured"), F.col("_s").alias("sum"), F.col("_lo").alias("min"),
        F.col("_hi").alias("max"), F.sqrt(square / F.col("_n")).alias("stddev"), median.alias("median"),
    )


def disc_counts(points: DataFrame, queries: DataFrame, summarise: bool = True, **join_options) -> DataFrame:
    """Per query: ``count`` of points in the open disc (0 for empty ranges)."""
    agg = _disc_aggregates(points, queries, None, summarise, join_options)
    out = queries.join(agg, on="query_id", how="left")
    return out.select(*queries.columns, F.coalesce(F.col("_n"), F.lit(0)).cast("long").alias("count"))


def refreshed_answers(points: DataFrame, answered: DataFrame) -> DataFrame:
    """Past queries with ``count`` and ``avg`` of today's points next to the stored ``old_count`` and ``old_avg``."""
    old = answered.select(
        F.col("answer_id").alias("query_id"), "workload", "cx", "cy", "radius", F.col("count").alias("old_count"), F.col("avg").alias("old_avg")
    )
    return disc_count_avg(points, old).withColumnRenamed("query_id", "answer_id")


def _disc_filter(points: DataFrame, cx: float, cy: float, radius: float) -> DataFrame:
    params_ok = all(v == v and abs(v) != float("inf") for v in (cx, cy, radius)) and radius >= 0
    if not params_ok:
        return points.where(F.lit(False))
    # A padded bounding box is implied by the disc; stating it lets the scan
    # skip row groups by their min/max statistics before the exact test.
    pad = 1e-9 * (1.0 + abs(cx) + abs(cy) + radius)
    box = (
        (F.col("x") >= F.lit(cx - radius - pad))
        & (F.col("x") <= F.lit(cx + radius + pad))
        & (F.col("y") >= F.lit(cy - radius - pad))
        & (F.col("y") <= F.lit(cy + radius + pad))
    )
    dist = euclidean_distance([F.col("x"), F.col("y")], [F.lit(float(cx)), F.lit(float(cy))])
    return points.where(box & is_finite(F.col("x")) & is_finite(F.col("y")) & (F.lit(float(radius)) > dist))


def points_in_disc(points: DataFrame, cx: float, cy: float, radius: float) -> DataFrame:
    """Rows of ``points`` strictly inside one disc; a negative or non-finite parameter gives none."""
    return _disc_filter(points, cx, cy, radius)


def single_disc_count(points: DataFrame, cx: float = 0.2, cy: float = -0.2, radius: float = 0.01) -> DataFrame:
    """One row: the number of points strictly inside one disc."""
    return _disc_filter(points.select("x", "y"), cx, cy, radius).agg(F.count(F.lit(1)).alias("count"))


def workload_summary(answers: DataFrame, invalid: DataFrame) -> DataFrame:
    """Per workload: queries answered, invalid lines, empty queries, mean and max count."""
    per = answers.groupBy("workload").agg(
        F.count(F.lit(1)).alias("queries"),
        F.count(F.when(F.col("count") == 0, F.lit(1))).alias("empty_queries"),
        F.avg("count").alias("mean_count"),
        F.max("count").alias("max_count"),
    )
    bad = invalid.groupBy("workload").agg(F.count(F.lit(1)).alias("invalid_lines"))
    out = per.join(bad, on="workload", how="left")
    return out.select(
        "workload",
        "queries",
        F.coalesce(F.col("invalid_lines"), F.lit(0)).cast("long").alias("invalid_lines"),
        "empty_queries",
        "mean_count",
        "max_count",
    )


def sampled_disc_counts(
    points: DataFrame, queries: DataFrame, fraction: float = 0.01, seed: int = 7, **join_options
) -> DataFrame:
    """Estimate each query's count from a Bernoulli sample of the points, scaled by 1/fraction.

    The sample is drawn per row from a hash of the point id, so it is the same
    on every run and under any partitioning; only ``fraction`` of the point
    rows reach the join.
    """
    from georange.functions.draws import uniform

    sample = points.where(uniform(seed, "sample", F.col("point_id")) < F.lit(fraction))
    counted = disc_counts(sample, queries, **join_options)
    return counted.select(
        *queries.columns,
        F.col("count").alias("sample_count"),
        (F.col("count") / F.lit(fraction)).alias("estimate"),
    )


def sampled_count_accuracy(
    points: DataFrame,
    queries: DataFrame,
    fractions=(0.01, 0.02, 0.05, 0.1),
    seed: int = 7,
    tolerance: float = 0.1,
    **join_options,
) -> DataFrame:
    """How well Bernoulli samples of the points estimate each workload's counts.

    The samples are the ones :func:`sampled_disc_counts` draws (a hash of the
    point id against the fraction), so they are nested: every fraction's sample
    count is one more conditional sum in the same exact disc join, and all
    fractions cost one pass.  Per workload and fraction: queries scored (those
    with a non-empty exact range), mean relative error ``|estimate - exact| /
    exact``, the share of those queries within ``tolerance``, mean absolute
    error over all queries and how many non-empty queries the sample misses.
    """
    from georange.functions.draws import uniform

    u = uniform(seed, "sample", F.col("point_id"))
    names = {f: f"_f{i}" for i, f in enumerate(fractions)}
    extra = {name: F.when(u < F.lit(float(f)), F.lit(1)).otherwise(F.lit(0)).cast("long") for f, name in names.items()}
    agg = _disc_aggregates(points, queries, None, True, join_options, extra=extra)
    per_query = queries.select("query_id", "workload").join(agg, on="query_id", how="left")
    exact = F.coalesce(F.col("_n"), F.lit(0)).cast("double")
    # One row per (query, fraction) from a single pass over the answers.
    per_fraction = F.explode(F.array(*[
        F.struct(
            F.lit(float(f)).alias("fraction"),
            (F.coalesce(F.col(name), F.lit(0)).cast("double") / F.lit(float(f))).alias("_est"),
        )
        for f, name in names.items()
    ]))
    long_form = per_query.select("workload", exact.alias("_exact"), per_fraction.alias("_p")).select(
        "workload", "_p.fraction", "_exact", "_p._est"
    )
    rel = F.abs(F.col("_est") - F.col("_exact")) / F.col("_exact")
    scored = F.col("_exact") > 0
    return long_form.groupBy("workload", "fraction").agg(
        F.count(F.lit(1)).alias("queries"),
        F.count(F.when(scored, F.lit(1))).alias("scored_queries"),
        F.avg(F.when(scored, rel)).alias("mean_relative_error"),
        (F.count(F.when(scored & (rel <= F.lit(tolerance)), F.lit(1))) / F.count(F.when(scored, F.lit(1)))).alias(
            "share_within_tolerance"
        ),
        F.avg(F.abs(F.col("_est") - F.col("_exact"))).alias("mean_absolute_error"),
        F.count(F.when(scored & (F.col("_est") == 0), F.lit(1))).alias("missed_queries"),
    )


def answer_lines(answers: DataFrame, columns=("cx", "cy", "radius", "count", "avg")) -> DataFrame:
    """``workload, query_id, line``: answers as comma-separated text, null printed as 'null'.

    Doubles print in shortest round-trip form (plain between 1e-3 and 1e7,
    otherwise with an exponent, e.g. ``1.0E-4``); counts as integers.
    """
    from georange.functions.formatting import delimited_text

    return answers.select("workload", "query_id", delimited_text(answers, list(columns)).alias("line"))
