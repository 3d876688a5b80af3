"""Points stored in blocks, counts bounded by a summary, repeating incidents, and estimates over vectors."""

from __future__ import annotations

import math
import random
from collections import defaultdict

import pytest

from georange.operators import answers, disc_bounds, near_repeats, point_store
from georange.plans import jobs, queries
from georange.sources.tables import read_table

from .conftest import rows_of

POINT = "point_id long, x double, y double, update_in_days double"


@pytest.mark.parametrize("sample_per_block", [20, 1000])
def test_blocks_share_points_evenly_even_at_one_place(spark, sample_per_block):
    rnd = random.Random(3)
    rows = [(i, *((0.25, 0.25) if i % 3 == 0 else (rnd.gauss(0, 0.1), rnd.random())), 1.0) for i in range(3000)]
    rows += [(5000, None, 0.0, 1.0), (5001, math.nan, 0.0, None), (5002, 0.0, math.inf, 2.0)]
    for blocks in (1, 7, 16):
        found = point_store.with_blocks(spark.createDataFrame(rows, POINT), blocks, sample_per_block).collect()
        sizes = defaultdict(int)
        for r in found:
            sizes[r.block] += 1
        assert sizes.pop(None) == 3 and set(sizes) == set(range(blocks))
        assert max(sizes.values()) <= math.ceil((1 if sample_per_block == 1000 else 2) * 3000 / blocks)


def test_few_and_no_points_can_be_stored(spark, workdir):
    for n in (0, 1, 3):
        rows = spark.createDataFrame([(i, 0.5, 0.5, None) for i in range(n)], POINT)
        assert point_store.write_point_store(rows, f"{workdir}/{n}")
        assert point_store.stored_points_in_disc(spark, f"{workdir}/{n}", 0.5, 0.5, 0.1).count() == n


def test_a_disc_reads_few_blocks_of_the_store(spark, data_dir, workdir):
    points, store = f"{data_dir}/sf0.1/measured_points.parquet", f"{workdir}/store"
    assert jobs.store_points(spark, points, store) and not jobs.store_points(spark, points, store)
    with pytest.raises(ValueError, match="another input or setting"):
        jobs.store_points(spark, points, store, blocks=32)
    raw = spark.read.parquet(points)
    assert rows_of(point_store.stored_points(spark, store).drop("block")) == rows_of(raw)
    blocks = point_store.stored_blocks(spark, store)
    touched = 0
    centres = raw.where("abs(x) < 1 and abs(y) < 1").orderBy("point_id").limit(8).collect()
    for c in centres:
        found = point_store.stored_points_in_disc(spark, store, c.x, c.y, 0.05)
        assert rows_of(found.drop("block")) == rows_of(answers.points_in_disc(raw, c.x, c.y, 0.05))
        touched += point_store.blocks_near(blocks, c.x, c.y, 0.05).count()
        assert len({f.rpartition("/")[0] for f in found.inputFiles()}) == point_store.blocks_near(blocks, c.x, c.y, 0.05).count()
    assert touched / len(centres) <= 64 / 6
    assert jobs.disc_count(spark, store, 0.1, -0.1, 0.05) == jobs.disc_count(spark, points, 0.1, -0.1, 0.05)


def test_limits_hold_for_every_disc(spark):
    rnd = random.Random(8)
    places = [(rnd.gauss(0, 0.05), rnd.gauss(0, 0.05)) for _ in range(2000)] + [(0.1, 0.0)] * 300
    places += [(1e15, 1.0), (1e15 + 1, 1.0), (-1e300, 0.0), (math.nan, 0.0), (None, 0.0), (3e9, 3e9)]
    discs = [(*rnd.choice(places[:2300]), rnd.random() / 5) for _ in range(60)]
    discs += [(0.0, 0.0, 0.1), (0.1, 0.0, 0.0), (0.0, 0.0, 1e20), (1e15, 1.0, 1.0), (0.0, 0.0, -0.005), (math.nan, 0.0, 1.0), (0.0, 0.0, math.inf)]
    points = spark.createDataFrame([(i, *p, 1.0) for i, p in enumerate(places)], POINT)
    asked = spark.createDataFrame([(i, *d) for i, d in enumerate(discs)], "query_id long, cx double, cy double, radius double")
    finite = [p for p in places if p[0] is not None and math.isfinite(p[0])]
    found = disc_bounds.bounded_counts(disc_bounds.point_summary(points), asked).collect()
    assert len(found) == len(discs)
    for r in found:
        if not all(map(math.isfinite, (r.cx, r.cy, r.radius))) or r.radius < 0:
            assert (r.low, r.high, r.estimate) == (0, 0, 0.0)
            continue
        distances = [math.hypot(x - r.cx, y - r.cy) for x, y in finite]
        assert r.low <= sum(r.radius > d for d in distances) <= r.high and r.low <= r.estimate <= r.high
        assert r.high - r.low <= sum(abs(d - r.radius) <= 0.01 for d in distances)


def test_summary_is_reused_without_the_points(spark, data_dir, workdir):
    folder = f"{data_dir}/sf0.01"
    args = (spark, f"{folder}/measured_points.parquet", f"{folder}/workload_lines.parquet", f"{workdir}/summary")
    assert jobs.bound_point_workloads(*args, f"{workdir}/first") and jobs.bound_point_workloads(*args, f"{workdir}/second")
    first = spark.read.parquet(f"{workdir}/first")
    assert rows_of(first) == rows_of(spark.read.parquet(f"{workdir}/second"))
    exact = queries.point_workload_answers(spark, folder).select("query_id", "count")
    assert first.join(exact, "query_id").where("low <= count and count <= high").count() == exact.count() == first.count()


def test_repeats_count_records_not_rows(spark):
    # Made-up incidents: versions, exact repeats, the limits of distance and time, and unusable rows.
    day = lambda d, clock="12:00:00 PM": f"01/{d:02d}/2015 {clock}"
    rows = [
        (1, day(1), 1000, 1000, "THEFT"), (1, day(1), 1000, 1000, " theft "), (1, day(1), 1001, 1000, "THEFT"),
        (2, day(15), 1000, 1000, "Theft"), (3, day(15, "12:00:01 PM"), 1000, 1000, "THEFT"),
        (4, day(2), 1000 + 2640, 1000, "THEFT"), (5, day(2), 1000 + 2639, 1000, "THEFT"),
        (6, day(1), 1000, 1000, "THEFT"), (7, day(3), 1000, 1000, "ARSON"),
        (8, "1/3/2015 12:00:00 PM", 1000, 1000, "THEFT"), (9, day(3), 0, 1000, "THEFT"), (10, day(3), 1000, 1000, " "), (11, None, 5, 5, None),
    ]
    table = spark.createDataFrame(rows, "record_id long, date string, x_coordinate int, y_coordinate int, primary_type string")
    found = {r.record_id: (r.earlier, r.days_since) for r in near_repeats.near_repeats(table).collect()}
    second = 1 / 86400
    assert found == {
        1: (0, None), 6: (0, None), 7: (0, None), 4: (1, 1.0), 5: (2, 1.0),
        2: (3, 13.0), 3: (2, pytest.approx(second)),
    }


def test_records_that_meet_in_many_versions_count_once(spark):
    # Two versions of record 1 each follow three versions of record 2, and one of record 3.
    rows = [(1, 10.0, "01/10/2020 10:00:00 AM"), (1, 20.0, "01/11/2020 10:00:00 AM"), (3, 5.0, "01/09/2020 10:00:00 AM")]
    rows += [(2, float(x), "01/08/2020 10:00:00 AM") for x in (1, 2, 3)]
    table = spark.createDataFrame([(i, "THEFT", d, x, 7.0) for i, x, d in rows * 2], "record_id long, primary_type string, date string, x_coordinate double, y_coordinate double")
    found = near_repeats.near_repeats(table)
    assert {r.record_id: (r.earlier, r.days_since) for r in found.collect()} == {1: (2, 1.0), 2: (0, None), 3: (1, 1.0)}
    # Distinct pairs would have to be sent, and they grow with the square of the incidents.
    assert "distinct" not in found._jdf.queryExecution().optimizedPlan().toString()
