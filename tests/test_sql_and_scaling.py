"""SQL over tables, scaling, estimates and scans."""

from __future__ import annotations

import pytest
from georange.plans import jobs
from georange.sources import text
from georange.sources.tables import read_table


def test_sql_over_tables_binds_parameters(spark, data_dir, workdir):
    from georange.operators.answers import points_in_disc

    sql = "SELECT point_id FROM measured_points WHERE :r > sqrt((x - :cx) * (x - :cx) + (y - :cy) * (y - :cy))"
    jobs.run_sql(spark, f"{data_dir}/sf0.01", sql, f"{workdir}/inside", {"r": 0.05, "cx": 0.1, "cy": -0.1})
    points = read_table(spark, f"{data_dir}/sf0.01", "measured_points")
    expected = points_in_disc(points, 0.1, -0.1, 0.05).select("point_id").collect()
    assert expected and sorted(spark.read.parquet(f"{workdir}/inside").collect()) == sorted(expected)
