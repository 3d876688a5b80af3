"""Disc statistics, reused and refreshed answers, daily answers and streamed points."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from georange.operators import answers, nearest_answer
from georange.plans import jobs, queries
from georange.sources.tables import SCHEMAS, read_table

QUERY = "query_id long, workload string, line_no long, cx double, cy double, radius double"


def _queries(spark, discs):
    return spark.createDataFrame([(i, "points_a", i, *map(float, d)) for i, d in enumerate(discs)], QUERY)


def test_disc_statistics_equal_numpy(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    p = read_table(spark, folder, "measured_points").toPandas()
    p = p[np.isfinite(p.x) & np.isfinite(p.y) & np.isfinite(p.update_in_days)]
    discs = {r.query_id: r for r in queries.point_workload_answers(spark, folder).collect()}
    found = queries.workload_disc_statistics(spark, folder).collect()
    assert len(found) == len(discs) and max(r.measured for r in found) > 1000
    for r in found:
        q = discs[r.query_id]
        inside = (q.radius > np.hypot(p.x - q.cx, p.y - q.cy)) if q.radius >= 0 else p.x.isna()
        v = p.update_in_days[inside].to_numpy()
        if not len(v):
            assert tuple(r)[2:] == (0, None, None, None, None, None)
            continue
        assert (r.measured, r.min, r.max) == (len(v), v.min(), v.max()) and r.min <= r.median <= r.max
        assert math.isclose(r.sum, v.sum(), rel_tol=1e-9) and math.isclose(r.stddev, v.std(), rel_tol=1e-9, abs_tol=1e-9)
        assert min((v <= r.median).mean(), (v >= r.median).mean()) >= 0.49


def test_spread_of_large_close_values(spark):
    rows = [(i, 0.001 * (i % 9), 0.0, 1e9 + i % 2) for i in range(1000)]
    points = spark.createDataFrame(rows, "point_id long, x double, y double, update_in_days double")
    r = answers.disc_statistics(points, _queries(spark, [(0, 0, 1), (5, 5, 1)])).orderBy("query_id").collect()
    assert r[0].stddev == pytest.approx(0.5) and r[1].measured == 0 and r[1].stddev is None


@pytest.mark.parametrize("levels", [1, 3, 5])
def test_nearest_answers_equal_brute_force(spark, levels):
    rnd = random.Random(levels)
    place = lambda: (round(rnd.gauss(0, 1), 1), round(rnd.gauss(0, 1), 1), round(rnd.random(), 1))
    past = [(i, "w", *place(), i, None if i % 3 else 1.0) for i in range(400)]
    past += [(900, "w", math.nan, 0.0, 0.1, 1, 1.0), (901, "w", 0.0, 0.0, -1.0, 1, 1.0), (902, "w", 1e7, 1e7, 5.0, 1, 1.0)]
    discs = [place() for _ in range(150)] + [(1e200, -1e200, 1), (40, 40, 3), (math.inf, 0, 1), (0, 0, -0.5), (9e6, 0, 0)]
    table = spark.createDataFrame(past, SCHEMAS["answered_queries"])
    asked = _queries(spark, discs)
    usable = [p for p in past if all(map(math.isfinite, p[2:5])) and p[4] >= 0]
    for r in nearest_answer.nearest_answers(table, asked, levels).collect():
        q = (r.cx, r.cy, r.radius)
        if not all(map(math.isfinite, q)) or r.radius < 0:
            assert r.answer_id is r.distance is None
            continue
        length = lambda p: math.sqrt(sum((a - b) ** 2 for a, b in zip(p[2:5], q))) if abs(q[0]) < 1e100 else math.dist(p[2:5], q)
        best = min(usable, key=lambda p: (length(p), p[0]))
        assert (r.answer_id, r["count"], r.avg) == (best[0], best[5], best[6]) and r.distance == pytest.approx(length(best))
    empty = nearest_answer.nearest_answers(table.where("false"), asked, levels)
    assert empty.where("distance is null").count() == len(discs)


def test_a_repeated_day_changes_that_day_only(spark, data_dir, workdir):
    folder, out = f"{data_dir}/sf0.001", f"{workdir}/daily"
    activity = read_table(spark, folder, "activity")
    day = F.floor(F.col("time_interval") / 86_400_000)
    days = sorted(r[0] for r in activity.select(day).distinct().collect())[:2]
    for i, d in enumerate(days):
        activity.where(day == d).write.csv(f"{workdir}/day{i}.tsv", sep="\t")
    activity.where(day == days[0]).withColumn("smsin", F.col("smsin") * 2).write.csv(f"{workdir}/again.tsv", sep="\t")
    run = lambda name: jobs.answer_daily_cells(spark, f"{workdir}/{name}.tsv", f"{folder}/grid_cells.parquet", f"{folder}/workload_lines.parquet", out, f"{workdir}/bad")
    first, other = run("day0"), run("day1")
    assert len(first) == len(other) == 1 and first[0].rpartition("/")[0] != other[0].rpartition("/")[0]
    again = run("again")
    assert again[0].rpartition("/")[0] == first[0].rpartition("/")[0] and again[0] > first[0]
    numbers = lambda place: sorted((r[0].split(",")[:3], r[0].split(",")[3:]) for r in spark.read.text(place).select("value").collect())
    before, after = numbers(first[0]), numbers(again[0])
    assert any(b[1][0] != "null" for b in before)
    for (query, (old, cells)), (same, (new, count)) in zip(before, after):
        assert query == same and cells == count and (old == new == "null" or float(new) == pytest.approx(2 * float(old)))


def test_results_of_other_inputs_are_errors(spark, data_dir, workdir):
    folder, out = f"{data_dir}/sf0.001", f"{workdir}/one"
    assert jobs.run_sql(spark, folder, "select 1 as n", out) is True
    assert jobs.run_sql(spark, folder, "select 1 as n", out) is False
    with pytest.raises(ValueError, match="another input or setting"):
        jobs.run_sql(spark, folder, "select 2 as n", out)
    jobs.prepare_incident_points(spark, f"{folder}/incidents.parquet", f"{workdir}/points")
    with pytest.raises(ValueError, match="another input or setting"):
        jobs.prepare_incident_points(spark, f"{data_dir}/sf0.01/incidents.parquet", f"{workdir}/points")


def test_incidents_are_answered_from_the_prepared_table(spark, data_dir, workdir):
    folder = f"{data_dir}/sf0.001"
    done = jobs.answer_incidents(spark, f"{folder}/incidents.parquet", f"{folder}/workload_lines.parquet", f"{workdir}/points", f"{workdir}/out", f"{workdir}/bad")
    expected = queries.incidents_to_answers(spark, folder)
    assert sorted(done) == sorted(r[0] for r in expected.select("workload").distinct().collect())
    assert spark.read.text([f"{workdir}/out/{w}" for w in done]).count() == expected.count()
