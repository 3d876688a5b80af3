"""Hotspots against a brute-force search."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from georange.operators import point_hotspots
from georange.operators.point_hotspots import find_hotspots
from georange.plans import queries
from georange.sources.tables import read_table

POINT = "point_id long, x double, y double"


def brute_force(rows, reach=0.04, share=0.02):
    rows = [r for r in rows if r[1] is not None and r[2] is not None and math.isfinite(r[1]) and math.isfinite(r[2])]
    ids, x, y = (np.array(c) for c in zip(*rows))
    near = lambda i, xs, ys: np.sqrt((xs - x[i]) ** 2 + (ys - y[i]) ** 2) < reach
    dense = np.array([near(i, x, y).sum() / len(x) >= share for i in range(len(x))])
    left, found = set(np.flatnonzero(dense).tolist()), {}
    while left:
        spot, frontier = [], [left.pop()]
        while frontier:
            i = frontier.pop()
            spot.append(i)
            rest = np.array(sorted(left), int)
            close = rest[near(i, x[rest], y[rest])].tolist() if len(rest) else []
            left -= set(close)
            frontier += close
        a, b = x[spot], y[spot]
        found[int(ids[spot].min())] = (len(spot), a.mean(), b.mean(), a.min(), a.max(), b.min(), b.max())
    return found


def check(found, rows, **options):
    expected = brute_force(rows, **options)
    assert {r.hotspot: tuple(r)[1:] for r in found.collect()} == {k: pytest.approx(v) for k, v in expected.items()}
    return expected


@pytest.mark.parametrize("gap", [0.0399, 0.04, 0.0401])
def test_groups_link_only_within_reach(spark, gap):
    rnd = random.Random(5)
    # Two groups whose closest points are ``gap`` apart, an address with many points, and unusable rows.
    rows = [(i, -rnd.random() / 50, rnd.random() / 20) for i in range(300)] + [(300, 0.0, 0.02), (301, gap, 0.02)]
    rows += [(400 + i, gap + rnd.random() / 50, rnd.random() / 20) for i in range(300)]
    rows += [(800 + i, 0.7, 0.7) for i in range(40)] + [(900, None, 0.0), (901, math.nan, 0.0), (902, 1e12, -1e300), (903, 0.0, math.inf)]
    check(find_hotspots(spark.createDataFrame(rows, POINT)), rows)


def test_few_of_many_points_on_the_border_are_counted_alone(spark, monkeypatch):
    draw = np.random.default_rng(8)
    xy = np.concatenate([draw.uniform(-0.26, 0.26, (2000, 2)), np.full((40, 2), 0.2)])
    rows = [(i, *p) for i, p in enumerate(xy.tolist())] + [(9000, 1e12, -1e300), (9001, None, 0.0)]
    asked, count = [], point_hotspots.disc_counts
    monkeypatch.setattr(point_hotspots, "disc_counts", lambda points, discs: asked.append(discs.where("radius = 0.04").count()) or count(points, discs))
    points = spark.createDataFrame(rows, POINT)
    assert check(find_hotspots(points), rows)
    monkeypatch.setattr(point_hotspots, "_FEW_PLACES", 20)
    assert check(find_hotspots(points), rows)
    assert asked[-1] < asked[0] / 10


def test_measured_points_have_the_same_hotspots(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    rows = [tuple(r) for r in read_table(spark, folder, "measured_points").select("point_id", "x", "y").collect()]
    assert len(check(queries.point_hotspots(spark, folder), rows)) > 1


def test_no_points_and_no_dense_points(spark):
    assert find_hotspots(spark.createDataFrame([], POINT)).isEmpty()
    assert find_hotspots(spark.createDataFrame([(i, float(i), 0.0) for i in range(100)], POINT)).isEmpty()
