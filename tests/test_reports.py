"""Queries whose results SQL cannot state: checked by rank bounds, brute force and laws."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from georange.operators import answers
from georange.plans import queries
from georange.plans import sql as reference_sql

from .conftest import duckdb_raw

FOLDERS = ["sf0.01", "odd"]


def _lag_values_per_category(folder: str) -> dict[str, list[float]]:
    """Lag days of the current row of every record, per trimmed upper-cased category (DuckDB)."""
    latest = reference_sql.load("incident_latest_versions")
    lag = reference_sql.load("incident_lag_days").replace("FROM incidents", "FROM cur")
    sql = f"""
        WITH cur AS ({latest}
        ), lag AS ({lag}
        )
        SELECT upper(regexp_replace(cur.primary_type, '^\\s+|\\s+$', '', 'g')) AS category, lag.lag_days
        FROM cur JOIN lag USING (record_id)
        WHERE lag.lag_days IS NOT NULL
    """
    _, rows = duckdb_raw(folder, sql)
    out: dict[str, list[float]] = {}
    for cat, v in rows:
        if cat:
            out.setdefault(cat, []).append(v)
    return out


def _u(seed: int, stream: str, row_id: int) -> float:
    digest = hashlib.md5(f"{seed}:{stream}:{row_id}".encode()).hexdigest()
    return int(digest[:13], 16) / 2.0**52


def test_sampled_counts_equal_brute_force_on_the_sample(spark):
    # Made-up points: a dense block, a repeated hot point and unusable coordinates.
    pts = [(i, (i % 40) / 40.0, (i // 40) / 40.0) for i in range(1600)]
    pts += [(2000 + i, 0.5, 0.5) for i in range(50)]
    pts += [(3000, float("nan"), 0.1), (3001, None, 0.2)]
    qs = [(1, 0.5, 0.5, 0.2), (2, 0.1, 0.9, 0.05), (3, 0.5, 0.5, 0.0), (4, 5.0, 5.0, 1.0), (5, 0.5, 0.5, 30.0)]
    pdf = spark.createDataFrame(pts, "point_id long, x double, y double")
    qdf = spark.createDataFrame(qs, "query_id long, cx double, cy double, radius double")
    fraction = 0.2
    got = {r["query_id"]: (r["sample_count"], r["estimate"]) for r in
           answers.sampled_disc_counts(pdf, qdf, fraction=fraction, seed=7).collect()}
    sample = [(x, y) for pid, x, y in pts if _u(7, "sample", pid) < fraction]
    assert 0 < len(sample) < len(pts)
    for qid, cx, cy, r in qs:
        n = sum(1 for x, y in sample if x is not None and not math.isnan(x) and r > math.hypot(x - cx, y - cy))
        assert got[qid] == (n, pytest.approx(n / fraction))


def test_sampled_estimates_track_exact_counts(spark, data_dir):
    path = f"{data_dir}/sf0.1"
    est = queries.sampled_disc_count_estimates(spark, path).select("query_id", "estimate")
    exact = queries.point_workload_answers(spark, path).select("query_id", "count")
    rows = est.join(exact, "query_id").collect()
    total_est = sum(r["estimate"] for r in rows)
    total = sum(r["count"] for r in rows)
    assert total > 0
    assert abs(total_est - total) / total < 0.25


def test_bootstrap_sample_draws_existing_rows(spark, data_dir):
    path = f"{data_dir}/sf0.1"
    incidents = spark.read.parquet(f"{path}/incidents.parquet")
    sample = queries.incident_bootstrap_sample(spark, path)
    n, m = incidents.count(), sample.count()
    expected = 0.01 * n
    assert abs(m - expected) <= 6 * math.sqrt(expected) + 1
    assert sample.columns == incidents.columns
    # A row may be drawn more than once, but every drawn row is an incident row.
    assert sample.subtract(incidents).count() == 0


def _fixed_point(rows: np.ndarray, centers: np.ndarray) -> np.ndarray:
    d2 = ((rows[:, None, :] - centers[None, :, :]) ** 2).sum(axis=2)
    nearest = d2.argmin(axis=1)
    return np.array([rows[nearest == j].mean(axis=0) for j in range(len(centers))]), nearest


def _check_kmeans_law(rows: np.ndarray, report):
    centers = np.array([r["center"] for r in report])
    sizes = np.array([r["size"] for r in report])
    assert sizes.sum() == len(rows)
    moved, nearest = _fixed_point(rows, centers)
    assert np.all(np.abs(moved - centers) <= 1e-4 * np.maximum(1.0, np.abs(centers)))
    assert sorted(np.bincount(nearest, minlength=len(centers))) == sorted(sizes)
    return centers, nearest


def test_query_clustering_report_is_a_fixed_point(spark, data_dir):
    path = f"{data_dir}/sf0.01"
    report = queries.query_clustering_report(spark, path).collect()
    a = spark.read.parquet(f"{path}/answered_queries.parquet").select("cx", "cy", "radius").collect()
    rows = np.array([tuple(r) for r in a], dtype=float)
    assert 1 <= len(report) <= 5
    centers, nearest = _check_kmeans_law(rows, report)
    for j, r in enumerate(report):
        wssse = float(((rows[nearest == j] - centers[j]) ** 2).sum())
        assert r["wssse"] == pytest.approx(wssse, rel=1e-6, abs=1e-12)


def test_k_sweep_scores_fall_with_k(spark, data_dir):
    path = f"{data_dir}/sf0.01"
    rows = sorted(queries.kmeans_k_sweep(spark, path).collect(), key=lambda r: r["k"])
    assert [r["k"] for r in rows] == list(range(30, 101, 10))
    assert all(r["centers"] <= r["k"] for r in rows)
    assert len({r["rows"] for r in rows}) == 1
    for r in rows:
        assert r["mean_distance"] >= 0 and r["wssse"] >= 0
        # Mean distance is at most the root mean squared distance.
        assert r["mean_distance"] <= math.sqrt(r["wssse"] / r["rows"]) + 1e-9
    assert rows[-1]["wssse"] <= rows[0]["wssse"]


def test_holdout_report_metrics_agree(spark, data_dir):
    path = f"{data_dir}/sf0.01"
    r = queries.holdout_regression_report(spark, path).first()
    total = spark.read.parquet(f"{path}/answered_queries.parquet").count()
    assert r["train_rows"] + r["test_rows"] == total
    assert 0 < r["test_rows"] < r["train_rows"]
    assert r["rmse"] == pytest.approx(math.sqrt(r["mse"]))
    assert r["mae"] <= r["rmse"] + 1e-9


def test_sample_accuracy_matches_brute_force(spark):
    # Made-up points on a lattice plus a hot spot and an unusable row; two workloads.
    pts = [(i, (i % 50) / 50.0, (i // 50) / 50.0) for i in range(2500)]
    pts += [(5000 + i, 0.3, 0.3, ) for i in range(40)] + [(6000, None, 0.5)]
    qs = [(1, "points_a", 0.3, 0.3, 0.2), (2, "points_a", 0.7, 0.7, 0.1), (3, "points_a", 9.0, 9.0, 0.1),
          (4, "points_b", 0.5, 0.5, 0.3), (5, "points_b", 0.5, 0.5, 0.3), (6, "points_b", 0.1, 0.9, 0.05)]
    pdf = spark.createDataFrame(pts, "point_id long, x double, y double")
    qdf = spark.createDataFrame(qs, "query_id long, workload string, cx double, cy double, radius double")
    fractions = (0.05, 0.2)
    got = {(r["workload"], r["fraction"]): r for r in
           answers.sampled_count_accuracy(pdf, qdf, fractions=fractions, seed=3).collect()}
    for wl in ("points_a", "points_b"):
        for f in fractions:
            errs, abs_errs, missed = [], [], 0
            for qid, w, cx, cy, r in qs:
                if w != wl:
                    continue
                inside = [pid for pid, x, y in pts if x is not None and r > math.hypot(x - cx, y - cy)]
                est = sum(1 for pid in inside if _u(3, "sample", pid) < f) / f
                abs_errs.append(abs(est - len(inside)))
                if inside:
                    errs.append(abs(est - len(inside)) / len(inside))
                    missed += est == 0
            row = got[(wl, f)]
            assert row["queries"] == len(abs_errs) and row["scored_queries"] == len(errs)
            assert row["mean_relative_error"] == pytest.approx(sum(errs) / len(errs))
            assert row["share_within_tolerance"] == pytest.approx(sum(e <= 0.1 for e in errs) / len(errs))
            assert row["mean_absolute_error"] == pytest.approx(sum(abs_errs) / len(abs_errs))
            assert row["missed_queries"] == missed


def test_model_comparison_uses_one_split(spark, data_dir):
    path = f"{data_dir}/sf0.01"
    rows = {r["model"]: r for r in queries.clustered_vs_global_holdout(spark, path).collect()}
    assert set(rows) == {"global", "clustered"}
    report = queries.holdout_regression_report(spark, path).first()
    g = rows["global"]
    assert (g["train_rows"], g["test_rows"]) == (report["train_rows"], report["test_rows"])
    assert g["rmse"] == pytest.approx(report["rmse"]) and g["r2"] == pytest.approx(report["r2"])
    c = rows["clustered"]
    assert (c["train_rows"], c["test_rows"]) == (g["train_rows"], g["test_rows"])
    assert c["mae"] <= c["rmse"] + 1e-9


def test_category_counts_cover_every_coded_incident(spark, data_dir):
    path = f"{data_dir}/odd"
    counts = queries.incident_category_cluster_counts(spark, path).collect()
    coded = queries.incident_feature_zscores(spark, path).count()
    assert sum(r["count"] for r in counts) == coded
    assert len({r["cluster"] for r in counts}) <= 5


def test_standardised_sweep_keeps_its_rows(spark, data_dir):
    rows = sorted(queries.incident_category_clustering(spark, f"{data_dir}/sf0.01").collect(), key=lambda r: r["k"])
    assert [r["k"] for r in rows] == list(range(30, 101, 10))
    assert len({r["rows"] for r in rows}) == 1
    assert all(0 <= r["mean_distance"] <= math.sqrt(r["wssse"] / r["rows"]) + 1e-9 for r in rows)
