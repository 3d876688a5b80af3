"""Vectors stored in the leaves of a tree: counts are exact, and few vectors are tested."""

from __future__ import annotations

import random

import numpy as np
import pytest

from georange.operators import vector_store
from georange.plans import jobs


def test_tree_isolates_a_frequent_vector_and_ends_at_equal_ones():
    rng = np.random.default_rng(1)
    sample = np.vstack([np.full((500, 3), 0.5), rng.random((500, 3))])
    nodes, depth = vector_store.fit_tree(sample, 64)
    assert sum(n["low"] is None for n in nodes) == 64 and depth < 40
    assert vector_store.fit_tree(np.ones((100, 3)), 8)[1] == vector_store.fit_tree(np.zeros((0, 3)), 8)[1] == 0


@pytest.mark.parametrize("shape", ["ball", "box"])
@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 28])
def test_stored_counts_equal_brute_force(spark, workdir, shape, broadcast_bytes):
    rnd = random.Random(4)
    rows = [(i, [0.25, 0.5, 0.5] if i % 3 == 0 else [rnd.randint(0, 8) / 8 for _ in range(3)]) for i in range(600)]
    odd = [(700, None), (701, [0.1]), (702, [0.1, float("nan"), 0.1]), (None, [0.5, 0.5, 0.5]), (0, [0.25, 0.5, 0.5])]
    points = spark.createDataFrame(rows + odd, "point_id long, scaled_open array<double>")
    assert vector_store.write_vector_store(points, f"{workdir}/s", leaves=16, d=3)
    asked = [(i, [rnd.randint(0, 8) / 8 for _ in range(3)], rnd.randint(0, 6) / 8) for i in range(40)]
    asked += [(50, [0.5, 0.5, 0.5], 9.0), (51, [0.5, 0.5, 0.5], -1.0), (52, None, 1.0), (53, [9.0, 9.0, 9.0], 0.5), (54, [0.5] * 3, float("inf"))]
    queries = spark.createDataFrame(asked, "query_id long, center array<double>, radius double")
    found = {r.query_id: r for r in vector_store.stored_counts(spark, f"{workdir}/s", queries, shape, 3, broadcast_bytes).collect()}
    whole = np.array([v for _, v in rows] + [[0.5, 0.5, 0.5], [0.25, 0.5, 0.5]])
    for i, c, r in asked:
        if c is None or not 0 <= r < float("inf"):
            assert (found[i]["count"], found[i].tested) == (0, 0)
            continue
        gaps = np.abs(whole - c)
        inside = (gaps**2).sum(1) <= r * r if shape == "ball" else gaps.max(1) <= r
        assert found[i]["count"] == inside.sum()
    assert (found[50]["count"], found[50].tested) == (602, 0) and found[53].tested == 0


def test_store_without_vectors(spark, workdir):
    points = spark.createDataFrame([(1, None)], "point_id long, scaled_open array<double>")
    vector_store.write_vector_store(points, f"{workdir}/s")
    queries = spark.createDataFrame([(1, [0.0] * 8, 1.0)], "query_id long, center array<double>, radius double")
    assert vector_store.stored_counts(spark, f"{workdir}/s", queries).first()["count"] == 0


def test_vector_job_answers_from_a_store(spark, data_dir, workdir):
    source, lines = (f"{data_dir}/sf0.001/{t}.parquet" for t in ("vector_points", "workload_lines"))
    jobs.store_vectors(spark, source, f"{workdir}/store", 16)
    answers = {}
    for name, place in (("table", source), ("store", f"{workdir}/store")):
        folders = jobs.answer_vector_workloads(spark, place, lines, f"{workdir}/{name}", f"{workdir}/bad-{name}")
        answers[name] = {f: sorted(r.value for r in spark.read.text(f"{workdir}/{name}/{f}").collect()) for f in folders}
    assert answers["table"] and answers["table"] == answers["store"]
