"""The bucketed range join equals a brute-force nested loop for any bucket width and plan."""

from __future__ import annotations

import itertools
import math
import random

import pytest
from pyspark.sql import functions as F

from georange.operators.range_join import range_join


def _brute(points, queries, shape):
    out = set()
    for (pid, *p), (qid, *c, r) in itertools.product(points, queries):
        if any(v is None or math.isnan(v) or math.isinf(v) for v in p + c + [r]) or r < 0:
            continue
        if shape == "box":
            ok = all(ci - r <= pi <= ci + r for pi, ci in zip(p, c))
        else:
            dist = math.sqrt(sum((pi - ci) * (pi - ci) for pi, ci in zip(p, c)))
            ok = r > dist if shape == "disc" else dist <= r
        if ok:
            out.add((qid, pid))
    return out


def _random_case(seed, d, n_points=300, n_queries=40):
    rnd = random.Random(seed)
    points = []
    for i in range(n_points):
        if i % 17 == 0:
            p = [0.25] * d  # a hot spot: many identical points
        else:
            p = [round(rnd.uniform(-0.5, 0.5), 3) for _ in range(d)]
        if i % 53 == 0:
            p[0] = None if i % 2 else float("nan")  # made-up bad coordinates
        points.append((i, *p))
    queries = []
    for j in range(n_queries):
        c = [round(rnd.uniform(-0.5, 0.5), 3) for _ in range(d)]
        r = round(rnd.choice([0.0, 0.05, 0.1, 0.2, 0.7, -0.1]), 3)
        queries.append((j, *c, r))
    queries.append((n_queries, *[0.25] * d, 0.0))
    queries.append((n_queries + 1, *[0.25] * d, 0.001))
    queries.append((n_queries + 2, float("nan"), *[0.0] * (d - 1), 0.1))
    queries.append((n_queries + 3, *[0.0] * d, 1e250))  # finite but astronomically wide
    return points, queries


@pytest.mark.parametrize("shape,d", [("disc", 2), ("ball", 2), ("box", 2), ("ball", 3), ("box", 3)])
@pytest.mark.parametrize(
    "options",
    [{}, {"bucket_width": 0.013}, {"bucket_width": 0.5}, {"broadcast_rows": 0, "salts": 4},
     {"max_cells_per_query": 2}, {"small_points_rows": 10_000}, {"count_points_above": 0}],
)
def test_bucketed_join_matches_nested_loop(spark, shape, d, options):
    points, queries = _random_case(7 * d + len(shape), d)
    pcols = [f"p{i}" for i in range(d)]
    ccols = [f"c{i}" for i in range(d)]
    pdf = spark.createDataFrame(points, ", ".join(["pid long"] + [f"{c} double" for c in pcols]))
    qdf = spark.createDataFrame(queries, ", ".join(["qid long"] + [f"{c} double" for c in ccols] + ["r double"]))
    got = range_join(
        pdf, qdf, point_coords=[F.col(c) for c in pcols], center=[F.col(c) for c in ccols],
        radius=F.col("r"), shape=shape, distance_col=None, **options,
    ).select("qid", "pid").collect()
    pairs = [(r["qid"], r["pid"]) for r in got]
    assert len(pairs) == len(set(pairs)), "a pair appeared twice"
    assert set(pairs) == _brute(points, queries, shape)


def test_counts_never_fall_as_radius_grows(spark):
    points, _ = _random_case(3, 2)
    pdf = spark.createDataFrame(points, "pid long, p0 double, p1 double")
    qdf = spark.createDataFrame([(i, 0.1, -0.1, 0.02 * i) for i in range(15)], "qid long, c0 double, c1 double, r double")
    counts = {}
    for shape in ("disc", "ball", "box"):
        rows = range_join(pdf, qdf, point_coords=[F.col("p0"), F.col("p1")], center=[F.col("c0"), F.col("c1")],
                          radius=F.col("r"), shape=shape, distance_col=None).groupBy("qid").count().collect()
        c = {r["qid"]: r["count"] for r in rows}
        counts[shape] = [c.get(i, 0) for i in range(15)]
        assert counts[shape] == sorted(counts[shape])
    assert all(o <= b <= x for o, b, x in zip(counts["disc"], counts["ball"], counts["box"]))


def _multi_scale_case(seed):
    """Radii from 1e-4 to 1e6, so several coarser levels are needed."""
    rnd = random.Random(seed)
    points = [(i, rnd.uniform(-50, 50), rnd.uniform(-50, 50), float(i % 7)) for i in range(400)]
    points += [(400 + i, 1.5, -2.5, 1.0) for i in range(60)]  # a hot spot of identical points
    queries = []
    for j in range(120):
        r = 10.0 ** rnd.uniform(-4, 6)
        queries.append((j, rnd.uniform(-60, 60), rnd.uniform(-60, 60), r))
    queries.append((120, 1.5, -2.5, 1e-3))
    return points, queries


@pytest.mark.parametrize("options", [{}, {"max_cells_per_query": 4}, {"broadcast_rows": 0, "salts": 3, "max_cells_per_query": 9},
                                     {"count_points_above": 0, "max_cells_per_query": 4}])
def test_wide_queries_resolve_over_levels(spark, options):
    points, queries = _multi_scale_case(11)
    pdf = spark.createDataFrame(points, "pid long, p0 double, p1 double, v double")
    qdf = spark.createDataFrame(queries, "qid long, c0 double, c1 double, r double")
    got = range_join(
        pdf, qdf, point_coords=[F.col("p0"), F.col("p1")], center=[F.col("c0"), F.col("c1")],
        radius=F.col("r"), shape="disc", distance_col=None, **options,
    ).select("qid", "pid").collect()
    pairs = [(r["qid"], r["pid"]) for r in got]
    assert len(pairs) == len(set(pairs)), "a pair appeared twice"
    assert set(pairs) == _brute([p[:3] for p in points], queries, "disc")


@pytest.mark.parametrize("summarise", [True, False])
@pytest.mark.parametrize("options", [{}, {"max_cells_per_query": 4}, {"bucket_width": 0.01, "broadcast_rows": 0},
                                     {"count_points_above": 0}])
def test_disc_answers_over_levels_match_brute_force(spark, summarise, options):
    from georange.operators.answers import disc_count_avg

    points, queries = _multi_scale_case(5)
    pdf = spark.createDataFrame(points, "point_id long, x double, y double, update_in_days double")
    qdf = spark.createDataFrame(queries, "query_id long, cx double, cy double, radius double")
    got = {r["query_id"]: (r["count"], r["avg"]) for r in disc_count_avg(pdf, qdf, summarise=summarise, **options).collect()}
    for qid, cx, cy, r in queries:
        inside = [v for _, x, y, v in points if r > math.sqrt((x - cx) ** 2 + (y - cy) ** 2)]
        n, avg = got[qid]
        assert n == len(inside), qid
        assert avg == pytest.approx(sum(inside) / len(inside) if inside else 0.0, rel=1e-9, abs=1e-9)


def test_random_plan_options_match_nested_loop(spark):
    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    options = st.fixed_dictionaries({}, optional={
        "bucket_width": st.floats(min_value=0.003, max_value=2.0),
        "broadcast_rows": st.sampled_from([0, 50, 4_000_000]),
        "salts": st.integers(min_value=1, max_value=5),
        "max_cells_per_query": st.sampled_from([1, 9, 64, 1024]),
        "count_points_above": st.sampled_from([0, 1_000_000]),
    })

    @settings(max_examples=8, deadline=None, derandomize=True, suppress_health_check=list(HealthCheck))
    @given(seed=st.integers(min_value=0, max_value=10_000), shape=st.sampled_from(["disc", "ball", "box"]), opts=options)
    def check(seed, shape, opts):
        points, queries = _random_case(seed, 2, n_points=120, n_queries=15)
        pdf = spark.createDataFrame(points, "pid long, p0 double, p1 double")
        qdf = spark.createDataFrame(queries, "qid long, c0 double, c1 double, r double")
        got = range_join(
            pdf, qdf, point_coords=[F.col("p0"), F.col("p1")], center=[F.col("c0"), F.col("c1")],
            radius=F.col("r"), shape=shape, distance_col=None, **opts,
        ).select("qid", "pid").collect()
        pairs = [(r["qid"], r["pid"]) for r in got]
        assert len(pairs) == len(set(pairs))
        assert set(pairs) == _brute(points, queries, shape)

    check()


def _join(spark, points, queries, shape, **options):
    p = spark.createDataFrame(points, "point_id long, x double, y double")
    q = spark.createDataFrame(queries, "query_id long, cx double, cy double, r double")
    found = range_join(p, q, point_coords=[F.col("x"), F.col("y")], center=[F.col("cx"), F.col("cy")], radius=F.col("r"), shape=shape, **options)
    return {(r.query_id, r.point_id) for r in found.collect()}


@pytest.mark.parametrize("shape", ["disc", "ball", "box"])
def test_wide_query_among_zero_radii(spark, shape):
    points = [(i, i % 10 * 1.0, i // 10 * 1.0) for i in range(100)]
    queries = [(0, 1.0, 1.0, 0.0), (1, 2.0, 2.0, 0.0), (2, 5.0, 5.0, 50.0)]
    assert _join(spark, points, queries, shape) == _brute(points, queries, shape)


@pytest.mark.parametrize("shape", ["disc", "ball", "box"])
def test_centres_far_beyond_the_points(spark, shape):
    points = [(0, 0.0, 0.0), (1, 1e30, 0.0), (2, -1e30, 5.0)]
    queries = [(0, 0.0, 0.0, 0.1), (1, 1e30, 0.0, 0.1), (2, 1e30, 0.0, 1e31), (3, 1e300, 1e300, 0.5)]
    assert _join(spark, points, queries, shape) == _brute(points, queries, shape)


def test_points_at_one_address_spread_over_tasks(spark):
    points = [(i, 0.25, 0.25) for i in range(400)]
    queries = [(i, 0.25, 0.25, 0.1) for i in range(5)]
    assert len(_join(spark, points, queries, "disc", broadcast_rows=1)) == 2000
