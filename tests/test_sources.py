"""Text scans and commit-by-rename sinks."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from georange.sources import text


def test_workload_text_scan_numbers_lines_per_file(spark, workdir):
    for name, lines in {"points_a": ["0.1,0.2,0.05", "  0.3, 0.4 ,0.01 ", "", "#note"], "cells_b x": ["9.1,45.4,0.02"]}.items():
        os.makedirs(f"{workdir}/{name}")
        with open(f"{workdir}/{name}/part-0", "w") as fh:
            fh.write("\n".join(lines) + "\n")
    df = text.workload_text_scan(spark, [f"{workdir}/points_a", f"{workdir}/cells_b x"])
    rows = sorted((r["workload"], r["line_no"], r["line"]) for r in df.collect())
    assert rows == [
        ("cells_b x", 1, "9.1,45.4,0.02"),
        ("points_a", 1, "0.1,0.2,0.05"),
        ("points_a", 2, "  0.3, 0.4 ,0.01 "),
        ("points_a", 3, ""),
        ("points_a", 4, "#note"),
    ]
    again = text.workload_text_scan(spark, [f"{workdir}/points_a", f"{workdir}/cells_b x"])
    assert sorted(r["query_id"] for r in df.collect()) == sorted(r["query_id"] for r in again.collect())
    assert df.select("query_id").distinct().count() == 5


def test_csv_scans_keep_empty_strings_apart_from_nulls(spark, workdir):
    path = f"{workdir}/t.csv"
    with open(path, "w") as fh:
        fh.write('a,b\n1,\n2,""\n3,x\n')
    rows = sorted(tuple(r) for r in text.csv_header_scan(spark, path, ["a", "b"]).collect())
    assert rows == [("1", None), ("2", ""), ("3", "x")]
    typed = text.csv_typed_scan(spark, path, T.StructType([T.StructField("a", T.IntegerType()), T.StructField("b", T.StringType())]))
    assert sorted(r["a"] for r in typed.collect()) == [1, 2, 3]
    pos = text.csv_positional_scan(spark, path, ["first", "second"])
    assert pos.columns == ["first", "second"] and pos.count() == 4


def test_tsv_activity_and_answer_lines(spark, workdir):
    with open(f"{workdir}/a.tsv", "w") as fh:
        fh.write("1\t1772409600000\t39\t0.5\t\t\t\t2.0\n")
    act = text.tsv_activity_scan(spark, f"{workdir}/a.tsv").first()
    assert (act["square_id"], act["time_interval"], act["smsin"], act["smsout"], act["internet_traffic"]) == (1, 1772409600000, 0.5, None, 2.0)
    with open(f"{workdir}/ans.txt", "w") as fh:
        fh.write("0.1,0.2,0.05,12,3.5\n0.3,0.4,0.01,0,null\n")
    ans = sorted(tuple(r) for r in text.answer_lines_scan(spark, f"{workdir}/ans.txt").collect())
    assert ans == [(0.1, 0.2, 0.05, 12), (0.3, 0.4, 0.01, 0)]


def test_shared_root_is_read_not_set(spark):
    from georange.session import CHECKPOINT_KEY, scratch_path, shared_root

    before = spark.conf.get(CHECKPOINT_KEY, None)
    root = shared_root(spark)
    assert root and spark.sparkContext.getCheckpointDir() is not None
    assert spark.conf.get(CHECKPOINT_KEY, None) == before
    a, b = scratch_path(spark, "job"), scratch_path(spark, "job")
    assert a != b and a.startswith(root) and b.startswith(root)


def test_header_csv_columns_go_by_name(spark, workdir):
    path = f"{workdir}/cells.csv"
    with open(path, "w") as f:
        f.write('cell_id,extra,y,x\n1,,2.5,"SAID ""A, B"" TWICE"\n2,z,3.5,"two\nlines"\n')
    rows = text.csv_header_scan(spark, path, ["cell_id", "x", "y"]).collect()
    assert sorted(map(tuple, rows)) == [("1", 'SAID "A, B" TWICE', "2.5"), ("2", "two\nlines", "3.5")]
    with pytest.raises(Exception, match="missing"):
        text.csv_header_scan(spark, path, ["missing"]).collect()


def test_answer_lines_that_are_not_numbers_are_kept_apart(spark, workdir):
    with open(f"{workdir}/answers.txt", "w") as f:
        f.write("0.1,0.2,0.3,4,1.5\n 0.1,1e-2,1,5,null\n0.1,0.2,x,4\n\n0.1,0.2\nNaN,0,0,1\n")
    rows = sorted(tuple(r) for r in text.answer_lines_scan(spark, f"{workdir}/answers.txt").collect())
    assert rows == [(0.1, 0.01, 1.0, 5), (0.1, 0.2, 0.3, 4)]
    rejected = text.rejected_answer_lines(spark, f"{workdir}/answers.txt").collect()
    assert sorted(r["line"] for r in rejected) == ["0.1,0.2", "0.1,0.2,x,4", "NaN,0,0,1"]


def test_inferred_csv_has_typed_columns(spark, workdir):
    with open(f"{workdir}/a.csv", "w") as f:
        f.write("id,share,name\n1,0.5,a\n2,,b\n")
    found = text.csv_inferred_scan(spark, f"{workdir}/a.csv")
    assert found.dtypes == [("id", "int"), ("share", "double"), ("name", "string")]
    assert [tuple(r) for r in found.collect()] == [(1, 0.5, "a"), (2, None, "b")]
