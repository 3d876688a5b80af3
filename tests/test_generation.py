"""Generated workloads follow their laws and do not depend on partitioning."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from georange.operators import generate


def test_same_seed_same_rows_under_any_partitioning(spark):
    a = generate.generate_workload(spark, "gau_uni", 2000, seed=5)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    b = generate.generate_workload(spark, "gau_uni", 2000, seed=5).repartition(7)
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert sorted(a.collect()) == sorted(b.collect())
    c = generate.generate_workload(spark, "gau_uni", 2000, seed=6)
    assert sorted(a.collect()) != sorted(c.collect())


def test_uniform_centres_and_radii_laws(spark):
    n = 50_000
    spots = generate.hotspots(spark, 5, 42)
    c = generate.query_centres(spark, n, spots, "uni", 42).join(spots, "hotspot_id")
    s = c.agg(
        F.min(F.col("cx") - F.col("mean_x")).alias("lo"), F.max(F.col("cx") - F.col("mean_x")).alias("hi"),
        F.avg(F.col("cx") - F.col("mean_x")).alias("m"),
    ).first()
    assert 0 <= s["lo"] and s["hi"] < 0.04
    assert abs(s["m"] - 0.02) <= 0.02 * 0.02
    shares = [r["count"] / n for r in c.groupBy("hotspot_id").count().collect()]
    assert len(shares) == 5 and all(abs(x - 0.2) <= 0.01 for x in shares)
    r = generate.query_radii(spark, n, "uni", 42)
    t = r.agg(F.min("radius").alias("lo"), F.max("radius").alias("hi"), F.avg(F.col("radius") - F.col("mode")).alias("m")).first()
    assert 0.02 <= t["lo"] and t["hi"] < 0.08
    assert abs(t["m"] - 0.01) <= 0.01 * 0.02


def test_gaussian_and_half_normal_laws(spark):
    n = 50_000
    spots = generate.hotspots(spark, 5, 42)
    c = generate.query_centres(spark, n, spots, "gau", 42).join(spots, "hotspot_id")
    s = c.agg(F.avg(F.col("cy") - F.col("mean_y")).alias("m"), F.stddev_pop(F.col("cy") - F.col("mean_y")).alias("sd")).first()
    assert abs(s["m"]) <= 0.0003 and abs(s["sd"] - 0.01) <= 0.01 * 0.02
    r = generate.query_radii(spark, n, "gau", 42)
    t = r.agg(F.min(F.col("radius") - F.col("mode")).alias("lo"), F.avg(F.col("radius") - F.col("mode")).alias("m")).first()
    assert t["lo"] >= 0
    assert abs(t["m"] - 0.03 * math.sqrt(2 / math.pi)) <= 0.02 * 0.03 * math.sqrt(2 / math.pi)


def test_exponential_radii(spark):
    r = generate.exponential_radii(spark, 50_000, 42)
    median = 0.1 + 0.09 * 0.1 * math.log(2)
    s = r.agg(F.min("radius").alias("lo"), F.avg("radius").alias("m"), F.avg((F.col("radius") < median).cast("double")).alias("below")).first()
    assert s["lo"] >= 0.1
    assert abs(s["m"] - 0.109) <= 0.109 * 0.005
    assert abs(s["below"] - 0.5) <= 0.01


def test_hotspots_outside_grid_stop_the_job(spark):
    grid = spark.createDataFrame([(1, 0.0, 0.0), (1, 1.0, 1.0)], "cell_id int, x double, y double")
    with pytest.raises(ValueError):
        generate.require_within_extent(grid)
    generate.require_within_extent(grid, bounds=((0.1, 0.5), (0.2, 0.9)))


def test_generated_point_workloads_answer_exactly(spark, data_dir):
    import numpy as np

    from georange.plans import queries

    path = f"{data_dir}/sf0.001"
    got = queries.generated_point_workload_answers(spark, path, n=60, seed=5).collect()
    assert sorted({r["workload"] for r in got}) == ["points_gau_gau", "points_gau_uni", "points_uni_gau", "points_uni_uni"]
    assert len(got) == 240
    pts = spark.read.parquet(f"{path}/measured_points.parquet").select("x", "y", "update_in_days").collect()
    xy = np.array([(p["x"], p["y"]) for p in pts], dtype=float)
    v = np.array([np.nan if p["update_in_days"] is None else p["update_in_days"] for p in pts], dtype=float)
    ok = np.isfinite(xy).all(axis=1)
    for r in got:
        d = np.sqrt(((xy[ok] - (r["cx"], r["cy"])) ** 2).sum(axis=1))
        inside = r["radius"] > d
        assert r["count"] == int(inside.sum()), r
        vals = v[ok][inside]
        vals = vals[~np.isnan(vals)]
        if r["count"] == 0:
            assert r["avg"] == 0.0
        elif len(vals):
            assert r["avg"] == pytest.approx(vals.mean(), rel=1e-9)


def test_generated_cell_workloads_answer_exactly(spark, data_dir):
    import numpy as np

    from georange.plans import queries

    path = f"{data_dir}/sf0.001"
    got = queries.generated_cell_workload_answers(spark, path, n=40, seed=9).collect()
    assert len(got) == 160
    grid = spark.read.parquet(f"{path}/grid_cells.parquet").collect()
    corners: dict = {}
    for g in grid:
        if g["x"] is not None and g["y"] is not None:
            corners.setdefault(g["cell_id"], []).append((g["x"], g["y"]))
    sums: dict = {}
    for a in spark.read.parquet(f"{path}/activity.parquet").select("square_id", "smsin").collect():
        if a["smsin"] is not None:
            s = sums.setdefault(a["square_id"], [0.0, 0])
            s[0] += a["smsin"]
            s[1] += 1
    means = {k: v[0] / v[1] for k, v in sums.items()}
    ids = sorted(corners)
    for r in got:
        inside = [c for c in ids if any(r["radius"] > np.hypot(x - r["cx"], y - r["cy"]) for x, y in corners[c])]
        assert r["cell_count"] == len(inside), r
        vals = [means[c] for c in inside if c in means]
        if vals:
            assert r["avg_smsin"] == pytest.approx(sum(vals) / len(vals), rel=1e-9)
        else:
            assert r["avg_smsin"] is None
