"""Small hand-made tables for boundaries, empty ranges, null measures and cell weighting."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from georange.operators import answers, cells, clustering
from georange.operators.incidents import code_zscores, update_lag_points

POINTS = [(1, 0.0, 0.0, 10.0), (2, 0.0, 0.0, 30.0), (3, 3.0, 4.0, 20.0), (4, 1.0, 1.0, None), (5, 5.0, 5.0, 40.0)]
QUERIES = [
    (1, "points_t", 1, 0.0, 0.0, 5.0),      # points on the boundary
    (2, "points_t", 2, 0.0, 0.0, 5.0),      # duplicate query keeps its own row
    (3, "points_t", 3, 100.0, 100.0, 1.0),  # empty range
    (4, "points_t", 4, 0.0, 0.0, 0.0),      # zero radius
    (5, "points_t", 5, 1.0, 1.0, 0.5),      # only a null measure
    (6, "points_t", 6, 0.0, 0.0, -1.0),     # negative radius
]
EXPECTED_DISC = {1: (3, 20.0), 2: (3, 20.0), 3: (0, 0.0), 4: (0, 0.0), 5: (1, None), 6: (0, 0.0)}
EXPECTED_BALL = {1: 4, 2: 4, 3: 0, 4: 2, 5: 1, 6: 0}
EXPECTED_BOX = {1: 5, 2: 5, 3: 0, 4: 2, 5: 1, 6: 0}


@pytest.fixture()
def points(spark):
    return spark.createDataFrame(POINTS, "point_id long, x double, y double, update_in_days double")


@pytest.fixture()
def queries(spark):
    return spark.createDataFrame(QUERIES, "query_id long, workload string, line_no long, cx double, cy double, radius double")


@pytest.mark.parametrize("options", [{}, {"bucket_width": 0.7}, {"broadcast_rows": 0, "salts": 3}, {"max_cells_per_query": 1}])
def test_disc_count_avg_edges(points, queries, options):
    out = {r["query_id"]: (r["count"], r["avg"]) for r in answers.disc_count_avg(points, queries, **options).collect()}
    assert out == EXPECTED_DISC


def test_dimension_mismatch_raises():
    from georange.functions.geometry import squared_distance

    with pytest.raises(ValueError):
        squared_distance([F.lit(1.0), F.lit(2.0)], [F.lit(0.0), F.lit(0.0), F.lit(0.0)])


def test_cell_average_weights_cells_equally(spark):
    grid = spark.createDataFrame([(1, 0.0, 0.0), (1, 0.0, 1.0), (2, 1.0, 0.0), (3, 1.0, 1.0)], "cell_id int, x double, y double")
    activity = spark.createDataFrame([(1, 1.0), (1, 3.0), (1, None), (2, 10.0)], "square_id int, smsin double")
    q = spark.createDataFrame(
        [(1, "cells_t", 1, 0.0, 0.0, 2.0), (2, "cells_t", 2, 1.0, 1.0, 0.5), (3, "cells_t", 3, 9.0, 9.0, 1.0)],
        "query_id long, workload string, line_no long, cx double, cy double, radius double",
    )
    out = {r["query_id"]: (r["avg_smsin"], r["cell_count"]) for r in cells.cell_disc_averages(activity, grid, q).collect()}
    assert out == {1: (6.0, 3), 2: (None, 1), 3: (None, 0)}


def test_lag_days_are_utc_and_absolute(spark):
    cols = "record_id long, case_number string, date string, updated_on string, x_coordinate int, y_coordinate int, beat string, district string, primary_type string, description string"
    rows = [
        (1, "AA1", "03/07/2015 12:00:00 PM", "03/08/2015 12:00:00 PM", 1, 2, "0101", "001", "THEFT", "X"),
        (2, "AA2", "03/08/2015 12:00:00 PM", "03/07/2015 12:00:00 PM", 1, 2, "0101", "001", "THEFT", "X"),
        (3, "AA3", "03/08/2015 12:00:00 PM", "03/07/2015 12:00:00 PM", 1, 2, "0101", "001", None, "X"),
    ]
    lags = [r["time_to_update"] for r in update_lag_points(spark.createDataFrame(rows, cols)).collect()]
    assert lags == [1.0, 1.0]


def test_wssse_and_mean_distance(spark):
    df = spark.createDataFrame([(0.0,), (4.0,), (10.0,)], "v double")
    assert clustering.wssse(df, ["v"], [[2.0], [10.0]]).first()["wssse"] == 8.0
    assert clustering.mean_centroid_distance(df, ["v"], [[2.0], [10.0]]).first()["score"] == pytest.approx(4 / 3)


def test_single_disc_count_rejects_bad_parameters(points):
    assert answers.single_disc_count(points, 0.0, 0.0, -1.0).first()["count"] == 0
    assert answers.single_disc_count(points, float("nan"), 0.0, 1.0).first()["count"] == 0
    assert answers.single_disc_count(points, 0.0, 0.0, 5.0).first()["count"] == 3
    assert math.isclose(answers.points_in_disc(points, 0.0, 0.0, 5.0).count(), 3)


def test_answer_lines_print_shortest_doubles_and_null(spark):
    from georange.functions.formatting import double_text

    df = spark.createDataFrame(
        [("points_t", 1, 0.1, 1e-4, 1e23, 3, None), ("points_t", 2, 20.0, 1.2345678e7, 0.001, 0, 0.0)],
        "workload string, query_id long, cx double, cy double, radius double, count long, avg double",
    )
    lines = {r["query_id"]: r["line"] for r in answers.answer_lines(df).collect()}
    assert lines == {1: "0.1,1.0E-4,1.0E23,3,null", 2: "20.0,1.2345678E7,0.001,0,0.0"}
    values = [0.11038393584711072, 2.82879384806159e17, 9999999.0, 0.0009999, -2.5e-7, 5e-324, -1.0, -0.0, None, float("inf"), float("-inf")]
    printed = spark.createDataFrame([(v,) for v in [*values, float("nan")]], "v double").coalesce(1).select("v", double_text(F.col("v")).alias("t")).collect()
    assert all(r["t"] is None if r["v"] is None else r["v"] != r["v"] or float(r["t"]) == r["v"] for r in printed)
    assert [r["t"] for r in printed[5:]] == ["5.0E-324", "-1.0", "-0.0", None, "Infinity", "-Infinity", "NaN"]
