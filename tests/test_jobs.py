"""Jobs run from paths, commit whole outputs and are safe to rerun."""

from __future__ import annotations

import csv
import math
import os

import pytest
from pyspark.sql import functions as F

from georange.operators import incidents as incident_ops
from georange.plans import jobs, queries
from georange.plans.__main__ import main
from georange.sources.tables import read_table


def _files(folder):
    out = {}
    for root, _, names in os.walk(folder):
        for n in names:
            p = os.path.join(root, n)
            out[p] = os.path.getmtime(p)
    return out


def test_point_answers_rerun_finishes_missing_workloads(spark, data_dir, workdir):
    folder = f"{data_dir}/sf0.01"
    lines_path = f"{folder}/workload_lines.parquet"
    out, quarantine = f"{workdir}/answers", f"{workdir}/quarantine"
    # A first run that stopped after one workload: only that one is committed.
    one = read_table(spark, folder, "workload_lines").where(F.col("workload").startswith("points_"))
    first = sorted(r[0] for r in one.select("workload").distinct().collect())[0]
    staged_lines = f"{workdir}/lines_first"
    one.where(F.col("workload") == first).write.parquet(staged_lines)
    assert jobs.answer_point_workloads(spark, f"{folder}/measured_points.parquet", staged_lines, out, quarantine) == [first]
    before = _files(f"{out}/{first}")
    assert jobs.answer_point_workloads(spark, f"{folder}/measured_points.parquet", lines_path, out, f"{workdir}/q2") == []
    assert _files(f"{out}/{first}") == before
    written = spark.read.text(f"{out}/{first}").count()
    expected = queries.point_workload_answers(spark, folder).where(F.col("workload") == first).count()
    assert written == expected


def test_cell_answers_one_file_per_workload(spark, data_dir, workdir):
    folder = f"{data_dir}/sf0.01"
    out = f"{workdir}/cells"
    done = jobs.answer_cell_workloads(
        spark, f"{folder}/activity.parquet", f"{folder}/grid_cells.parquet", f"{folder}/workload_lines.parquet", out, f"{workdir}/q"
    )
    assert done
    for w in done:
        parts = [n for n in os.listdir(f"{out}/{w}") if n.startswith("part-")]
        assert len(parts) == 1


def test_update_lag_export_is_one_replaced_file(spark, data_dir, workdir):
    folder = f"{data_dir}/sf0.001"
    csv_path = f"{workdir}/incidents.csv"
    read_table(spark, folder, "incidents").coalesce(1).write.option("header", "true").csv(csv_path)
    target = f"{workdir}/out/lags.txt"
    jobs.export_update_lags(spark, csv_path, target)
    jobs.export_update_lags(spark, csv_path, target)
    assert os.path.isfile(target)
    lines = open(target).read().splitlines()
    assert len(lines) == incident_ops.update_lag_points(read_table(spark, folder, "incidents")).count()
    assert all(line.startswith("(") and line.endswith(")") and line.count(",") == 2 for line in lines)
    assert not [n for n in os.listdir(f"{workdir}/out") if n.startswith(".staging")]


def test_ingest_rerun_leaves_no_duplicates(spark, data_dir, workdir):
    folder = f"{data_dir}/sf0.01"
    src = f"{folder}/incidents.parquet"
    jobs.ingest_incidents(spark, src, f"{workdir}/typed", f"{workdir}/bad")
    jobs.ingest_incidents(spark, src, f"{workdir}/typed", f"{workdir}/bad")
    typed = spark.read.parquet(f"{workdir}/typed").count()
    bad = spark.read.parquet(f"{workdir}/bad").count()
    assert typed == queries.incident_ingest(spark, folder).count()
    assert typed + bad == read_table(spark, folder, "incidents").count()


def test_upsert_current_state_is_idempotent(spark, data_dir, workdir):
    folder = f"{data_dir}/sf0.01"
    inc = read_table(spark, folder, "incidents")
    first, second = f"{workdir}/d1", f"{workdir}/d2"
    inc.where(F.col("record_id") % 2 == 0).write.parquet(first)
    inc.where(F.col("record_id") % 2 == 1).write.parquet(second)
    table = f"{workdir}/current"
    jobs.upsert_incidents(spark, first, table, "d1")
    jobs.upsert_incidents(spark, second, table, "d2")
    assert jobs.upsert_incidents(spark, second, table, "d2").endswith(max(n for n in os.listdir(table) if n.startswith("v=")))
    current = incident_ops.read_current_state(spark, table)
    expected = queries.incident_latest_versions(spark, folder)
    assert current.count() == expected.count()
    assert current.agg(F.sum("versions")).first()[0] == inc.count()


def test_activity_ingest_from_tsv(spark, data_dir, workdir):
    folder = f"{data_dir}/sf0.001"
    tsv = f"{workdir}/activity.tsv"
    read_table(spark, folder, "activity").write.option("sep", "\t").csv(tsv)
    jobs.ingest_activity(spark, tsv, f"{folder}/grid_cells.parquet", f"{workdir}/typed", f"{workdir}/bad")
    assert spark.read.parquet(f"{workdir}/typed").count() == queries.activity_ingest(spark, folder).count()


def test_generated_workloads_are_reproducible(spark, data_dir, workdir):
    grid = f"{data_dir}/sf0.001/grid_cells.parquet"
    a = jobs.generate_workloads(spark, grid, f"{workdir}/a", n=500, seed=7)
    b = jobs.generate_workloads(spark, grid, f"{workdir}/b", n=500, seed=7)
    assert sorted(a) == sorted(b) == ["gau_gau", "gau_uni", "uni_gau", "uni_uni"]
    for w in a:
        la = sorted(spark.read.text(f"{workdir}/a/{w}").collect())
        lb = sorted(spark.read.text(f"{workdir}/b/{w}").collect())
        assert la == lb and len(la) == 500


def test_prepared_points_round_trip_and_cluster_report(spark, data_dir, workdir):
    folder = f"{data_dir}/sf0.01"
    jobs.prepare_incident_points(spark, f"{folder}/incidents.parquet", f"{workdir}/points")
    back = jobs.read_input(spark, f"{workdir}/points", "measured_points")
    assert back.count() == queries.incident_point_preparation(spark, folder).count()
    answered = read_table(spark, folder, "answered_queries").select(
        F.concat_ws(",", "cx", "cy", "radius", "count").alias("value")
    )
    answered.write.text(f"{workdir}/answer_lines")
    jobs.cluster_answer_lines(spark, f"{workdir}/answer_lines", f"{workdir}/report")
    report = spark.read.parquet(f"{workdir}/report")
    assert report.agg(F.sum("size")).first()[0] == answered.count()


def _lines(folder):
    return sorted(line for path in _files(folder) if "part-" in path and path.endswith(".txt") for line in open(path).read().splitlines())


def test_generated_workloads_are_answered_over_cells(spark, data_dir, workdir):
    grid_path = f"{data_dir}/sf0.001/grid_cells.parquet"
    corners = read_table(spark, f"{data_dir}/sf0.001", "grid_cells").collect()
    ids = sorted({r["cell_id"] for r in corners})
    # Made-up activity: every square sends as many messages as its number.
    slots = [(i, 1_772_409_600_000, 39, float(i), None, None, None, None) for i in ids]
    spark.createDataFrame(slots, read_table(spark, f"{data_dir}/sf0.001", "activity").schema).write.parquet(f"{workdir}/activity")
    main(["generate-workloads", "--grid", grid_path, "--out", f"{workdir}/workloads", "--n", "40", "--seed", "0"])
    main(["answer-cells", "--activity", f"{workdir}/activity", "--grid", grid_path, "--lines", f"{workdir}/workloads",
          "--out", f"{workdir}/answers", "--quarantine", f"{workdir}/bad"])
    assert sorted(os.listdir(f"{workdir}/answers")) == ["gau_gau", "gau_uni", "uni_gau", "uni_uni"]
    for name in os.listdir(f"{workdir}/answers"):
        answered = {tuple(line.split(",")[:3]): line.split(",")[3:] for line in _lines(f"{workdir}/answers/{name}")}
        assert set(answered) == {tuple(line.split(",")) for line in _lines(f"{workdir}/workloads/{name}")}
        for query, (average, count) in answered.items():
            x, y, radius = map(float, query)
            inside = {r["cell_id"] for r in corners if math.dist((r["x"], r["y"]), (x, y)) < radius}
            assert int(count) == len(inside)
            assert average == "null" if not inside else float(average) == pytest.approx(sum(inside) / len(inside))


def test_incident_file_to_answers(spark, workdir):
    # A made-up delivery with other columns, another column order and awkward text.
    names = ["ward", "description", "record_id", "case_number", "updated_on", "date", "y_coordinate", "x_coordinate", "beat", "district", "primary_type"]
    with open(f"{workdir}/incidents.csv", "w", newline="") as f:
        out = csv.writer(f)
        out.writerow(names)
        for i, (x, y, day) in enumerate([(100, 200, "03"), (300, 200, "04"), (100, 400, "07"), (300, 400, "03"), (0, 9, "03")]):
            out.writerow(["w", f'SAID "A, B"\nTWICE {i}', i, f"AB{i:06}", f"01/{day}/2015 12:00:00 PM", "01/02/2015 12:00:00 PM", y, x, "0101", "001", "THEFT"])
    os.makedirs(f"{workdir}/lines/corners+edges")
    with open(f"{workdir}/lines/corners+edges/queries.txt", "w") as f:
        f.write("-0.5,-0.5,0.1\n0,-0.5,0.6\nnot a query\n0,0,0.1\n")
    main(["prepare-points", "--incidents", f"{workdir}/incidents.csv", "--out", f"{workdir}/points"])
    answer = ["answer-points", "--points", f"{workdir}/points", "--out", f"{workdir}/answers", "--quarantine", f"{workdir}/bad", "--lines"]
    main([*answer, f"{workdir}/lines"])
    assert _lines(f"{workdir}/answers/corners+edges") == ["-0.5,-0.5,0.1,1,1.0", "0.0,-0.5,0.6,2,1.5", "0.0,0.0,0.1,0,0.0"]
    # A later workload adds its invalid lines to those of the first.
    os.makedirs(f"{workdir}/more/later")
    with open(f"{workdir}/more/later/queries.txt", "w") as f:
        f.write("1,2\n0,0,2\n")
    main([*answer, f"{workdir}/more"])
    bad = spark.read.option("recursiveFileLookup", "true").parquet(f"{workdir}/bad")
    assert sorted((r["workload"], r["line"]) for r in bad.collect()) == [("corners+edges", "not a query"), ("later", "1,2")]
    os.makedirs(f"{workdir}/none/cells_x")
    with open(f"{workdir}/none/cells_x/queries.txt", "w") as f:
        f.write("0,0,2\n")
    with pytest.raises(ValueError, match="no points_ workload"):
        main([*answer, f"{workdir}/none"])


def test_workloads_of_another_seed_are_refused(spark, data_dir, workdir):
    grid = f"{data_dir}/sf0.001/grid_cells.parquet"
    assert len(jobs.generate_workloads(spark, grid, f"{workdir}/w", n=20, seed=0)) == 4
    assert jobs.generate_workloads(spark, grid, f"{workdir}/w", n=20, seed=0) == []
    for n, seed in ((20, 1), (21, 0)):
        with pytest.raises(ValueError, match="other settings"):
            jobs.generate_workloads(spark, grid, f"{workdir}/w", n=n, seed=seed)


def test_delivery_repeated_under_another_id_changes_nothing(spark, data_dir, workdir):
    source = f"{data_dir}/sf0.001/incidents.parquet"
    first = jobs.upsert_incidents(spark, source, f"{workdir}/current", "monday")
    spark.read.parquet(source).repartition(3).write.parquet(f"{workdir}/again")
    assert jobs.upsert_incidents(spark, f"{workdir}/again", f"{workdir}/current", "tuesday") == first
    assert sorted(os.listdir(f"{workdir}/current")) == ["rows", os.path.basename(first)]
    assert len(os.listdir(f"{workdir}/current/rows")) == 1


def test_delivery_rewrites_only_its_own_buckets(spark, data_dir, workdir):
    rows = read_table(spark, f"{data_dir}/sf0.001", "incidents").where("record_id is not null")
    table = f"{workdir}/current"
    before = incident_ops.upsert_current_state(rows, table, "all", buckets=16)
    old = {r.bucket: r.place for r in spark.read.parquet(before).collect()}
    state = {r.record_id: r for r in incident_ops.read_current_state(spark, table).collect()}
    one = rows.where(F.col("record_id") == min(state)).limit(1).withColumn("updated_on", F.lit("01/02/2099 03:04:05 PM"))
    after = incident_ops.upsert_current_state(one, table, "one")
    new = {r.bucket: r.place for r in spark.read.parquet(after).collect()}
    assert len(old) == 16 and old.keys() == new.keys() and sum(old[b] != new[b] for b in old) == 1
    found = {r.record_id: r for r in incident_ops.read_current_state(spark, table).collect()}
    changed = found.pop(min(state))
    assert changed.updated_on == "01/02/2099 03:04:05 PM" and changed.versions == state.pop(changed.record_id).versions + 1
    assert found == state


def test_current_state_of_an_empty_delivery(spark, data_dir, workdir):
    rows = read_table(spark, f"{data_dir}/sf0.001", "incidents")
    incident_ops.upsert_current_state(rows.where("false"), f"{workdir}/current", "none", buckets=4)
    assert incident_ops.read_current_state(spark, f"{workdir}/current").count() == 0
    incident_ops.upsert_current_state(rows, f"{workdir}/current", "all")
    assert incident_ops.read_current_state(spark, f"{workdir}/current").columns == incident_ops.latest_versions(rows).columns


def test_vector_job_reads_ml_vectors(spark, workdir):
    from pyspark.ml.linalg import Vectors

    rows = [(i, Vectors.dense([i / 10] + [0.0] * 7)) for i in range(4)]
    spark.createDataFrame(rows, ["point_id", "scaled_open"]).write.parquet(f"{workdir}/vectors")
    os.makedirs(f"{workdir}/lines/vectors_d8_a")
    with open(f"{workdir}/lines/vectors_d8_a/queries.txt", "w") as f:
        f.write("0,0,0,0,0,0,0,0,0.15\n")
    jobs.answer_vector_workloads(spark, f"{workdir}/vectors", f"{workdir}/lines", f"{workdir}/out", f"{workdir}/bad")
    assert _lines(f"{workdir}/out/vectors_d8_a") == ["0.0,0.0,0.0,0.0,0.0,0.0,0.0,0.0,0.15,2"]


def test_large_csv_files_are_split_where_the_session_allows(spark, data_dir, workdir):
    rows = read_table(spark, f"{data_dir}/sf0.01", "incidents").where("description not rlike '[\\\\n\\\\r]' or description is null")
    rows.coalesce(1).write.option("header", True).option("escape", '"').csv(f"{workdir}/incidents.csv")
    piece = spark.conf.get("spark.sql.files.maxPartitionBytes")
    whole = jobs.read_input(spark, f"{workdir}/incidents.csv", "incidents")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "200k")
        assert whole.rdd.getNumPartitions() == 1
        spark.conf.set("georange.csv.multiLine", "false")
        split = jobs.read_input(spark, f"{workdir}/incidents.csv", "incidents")
        assert split.rdd.getNumPartitions() > 1
        assert sorted(map(str, split.collect())) == sorted(map(str, whole.collect()))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", piece)
        spark.conf.unset("georange.csv.multiLine")
