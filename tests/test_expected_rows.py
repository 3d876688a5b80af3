"""Incident, activity and clustering results against rows written out by hand."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from georange.operators import activity, clustering, generate, incidents
from georange.sources.tables import SCHEMAS


def _incident(record, case="AB000001", date="01/02/2015 01:00:00 AM", updated="01/03/2015 01:00:00 PM", x=5, y=6, beat=" 0101", district="001 ", kind=" theft ", text="A"):
    return record, case, date, updated, x, y, beat, district, kind, text


@pytest.fixture()
def reports(spark):
    # Made-up reports, some damaged on purpose.
    rows = [
        _incident(1),
        _incident(1, updated="01/04/2015 01:00:00 AM", kind="ROBBERY", text="B"),
        _incident(1, updated="02/30/2015 01:00:00 AM", kind="ARSON"),
        _incident(2, case=" "),
        _incident(3, date="1/2/2015 01:00:00 AM"),
        _incident(4, x=0, district="002"),
        _incident(5, case=None, date="x", x=None, district=""),
        _incident(6, updated=None, beat="", district="002", kind=""),
    ]
    return spark.createDataFrame(rows, SCHEMAS["incidents"])


def test_ingest_types_valid_rows_and_explains_the_rest(reports):
    typed, bad = incidents.ingest(reports)
    assert sorted((r["record_id"], r["reason"]) for r in bad.collect()) == [
        (2, "missing_case_number"), (3, "bad_date"), (4, "bad_coordinates"), (5, "missing_case_number"),
    ]
    one = typed.where("description = 'B'").first()
    assert tuple(one)[:2] == (1, "AB000001") and tuple(one)[4:] == (5, 6, "0101", "001", "ROBBERY", "B")
    seconds = typed.where("description = 'B'").select(F.unix_seconds("occurred_at"), F.unix_seconds("updated_at")).first()
    assert tuple(seconds) == tuple(int((datetime(2015, 1, d, 1) - datetime(1970, 1, 1)).total_seconds()) for d in (2, 4))
    assert sorted((r["record_id"], r["beat"], r["primary_type"]) for r in typed.where("record_id = 6").collect()) == [(6, None, None)]
    assert typed.count() == 4


def test_latest_version_and_lags_by_district(reports):
    current = {r["record_id"]: r for r in incidents.latest_versions(reports).collect()}
    assert (current[1]["primary_type"], current[1]["description"], current[1]["versions"]) == ("ROBBERY", "B", 3)
    assert [current[i]["versions"] for i in (2, 3, 4, 5, 6)] == [1] * 5
    slim = incidents.latest_versions(reports, description=False)
    assert {r["record_id"]: tuple(r) for r in slim.collect()} == {k: tuple(v[c] for c in slim.columns) for k, v in current.items()}
    by_district = {r["district"]: tuple(r)[1:] for r in incidents.lag_by_district(slim).collect()}
    assert by_district == {"001": (3, 2, 1.75, 2.0), "002": (2, 1, 1.5, 1.5)}
    median = {r["category"]: (r["n"], r["p50"]) for r in incidents.lag_quantiles(slim).collect()}
    assert median == {"ROBBERY": (1, 2.0), "THEFT": (2, 1.5)}


def test_reports_leave_out_descriptions(spark, data_dir, capsys):
    from georange.plans import queries

    for report in (queries.incident_lag_by_district, queries.update_lag_quantiles):
        report(spark, f"{data_dir}/sf0.001").explain()
        assert "description" not in capsys.readouterr().out


def test_activity_keeps_known_squares_once(spark):
    row = (1, 1_772_409_600_000, 39, 1.0, None, None, None, None)
    rows = spark.createDataFrame([row, row, (1, *row[1:3], 2.0, *row[4:]), (9, *row[1:])], SCHEMAS["activity"])
    grid = spark.createDataFrame([(1, 9.0, 45.0), (1, 9.1, 45.0)], SCHEMAS["grid_cells"])
    typed, unknown = activity.ingest_activity(rows, grid)
    assert sorted((r["square_id"], r["smsin"]) for r in typed.collect()) == [(1, 1.0), (1, 2.0)]
    assert [r["square_id"] for r in unknown.collect()] == [9]


def test_category_report_lines(spark):
    rows = spark.createDataFrame([(0.0, "THEFT"), (1.0, "THEFT"), (9.0, None), (5.0, "ARSON")], "x double, kind string")
    counts = clustering.label_counts(clustering.assign_clusters(rows, ["x"], [[0.0], [10.0]]), "kind")
    report = clustering.label_report(counts).orderBy("position").collect()
    assert [r["line"] for r in report] == ["0             ARSON       1", "0             THEFT       2", "1              null       1"]


def test_sweep_counts_repeated_rows(spark):
    rows = spark.createDataFrame([(0.0,)] * 6 + [(1.0,)] * 2 + [(100.0,)] * 2, "x double")
    two, three = clustering.kmeans_sweep(rows, ["x"], ks=(2, 3), restarts=3).orderBy("k").collect()
    assert two["mean_distance"] == pytest.approx((6 * 0.25 + 2 * 0.75) / 10) and two["wssse"] == pytest.approx(1.5)
    assert three["mean_distance"] == pytest.approx(0) and three["rows"] == 10


def test_hotspots_lie_in_their_rectangle(spark):
    spots = generate.hotspots(spark, 500, seed=3, bounds=((2.0, 3.0), (-1.0, 4.0))).collect()
    assert all(2 <= r["mean_x"] <= 3 and -1 <= r["mean_y"] <= 4 for r in spots)
    assert max(r["mean_y"] for r in spots) > 3.9 and min(r["mean_y"] for r in spots) < -0.9
