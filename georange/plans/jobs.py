"""Whole jobs: read inputs by path, compute, and commit outputs and quarantines.

Each job takes its input and output locations as arguments and is safe to
rerun after a stop: outputs are committed by rename (see
:mod:`georange.sources.sinks`), per-workload outputs already committed are
skipped -- and filtered out before any computation -- and single-file outputs
are replaced atomically.  A table that was made from another input or with other
settings is never taken for the result: that is an error.  ``python -m georange.plans <job> --help`` lists the
arguments of each job.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from georange.functions.formatting import delimited_text
from georange.functions.parsing import number_list_values, strip_ws
from georange.operators import activity as activity_ops
from georange.operators import answers, cells, clustering, disc_bounds, generate, incidents, point_store, vector_store, vectors
from georange.operators.estimator import ClusteredRegression, estimate_vector_counts
from georange.operators.workload import planar_queries, quarantine_lines, vector_queries, workload_dimension
from georange.sources import text
from georange.sources.sinks import (
    HadoopFS,
    commit_single_file,
    committed_folders,
    origin_of,
    write_partition_versions,
    write_partitioned_folders,
    write_table,
    write_version,
)
from georange.sources.tables import SCHEMAS


def _file_format(spark: SparkSession, path: str) -> str:
    """``csv``, ``tsv``, ``txt`` or ``parquet``: told by the path's ending or by a file in the folder."""
    fs, waiting = HadoopFS(spark), [path.rstrip("/")]
    while waiting:
        place = waiting.pop()
        endings = place.rpartition("/")[2].split(".")[1:]
        for known in ("csv", "tsv", "txt", "parquet"):
            if known in endings:
                return known
        waiting += [f"{place}/{name}" for name in fs.list(place) if not name.startswith(("_", "."))]
    return "parquet"


def read_input(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read a raw table by path with its declared schema.

    CSV files have a header and are read as text, then cast.  Their quoted
    fields may hold line breaks, so one task reads each file; where the session
    setting ``georange.csv.multiLine`` is false, large files without such
    fields are split over many tasks.  ``tsv`` and
    ``txt`` files are headerless tab-separated activity or, for
    ``workload_lines``, one workload per folder; anything else is Parquet.
    Folders written by the other jobs are recognised by the files in them.
    """
    schema, kind = SCHEMAS[table], _file_format(spark, path)
    if kind == "csv":
        whole = spark.conf.get("georange.csv.multiLine", "true").lower() == "true"
        raw = text.csv_header_scan(spark, path, [f.name for f in schema.fields], multi_line=whole)
        # Every field arrives as text; numeric columns are typed here, and a
        # field that does not parse becomes null for the job's own checks.
        return raw.select(*[
            F.col(f.name) if f.dataType.typeName() == "string" else strip_ws(F.col(f.name)).try_cast(f.dataType).alias(f.name)
            for f in schema.fields
        ])
    if kind in ("tsv", "txt"):
        if table not in ("activity", "workload_lines"):
            raise ValueError(f"{path}: {table} cannot be read from {kind} files")
        return text.tsv_activity_scan(spark, path) if table == "activity" else text.workload_text_scan(spark, path)
    if table == "vector_points":
        # Vectors that normalize_vectors has stored lie in a column of their own name.
        own = "scaled" if "scaled" in spark.read.parquet(path).columns else "scaled_open"
        return text.parquet_vector_scan(spark, path, own).select("point_id", F.col(own).alias("scaled_open"))
    return spark.read.schema(schema).parquet(path)


def _workload_lines(spark: SparkSession, path: str, prefix: str) -> DataFrame:
    """Lines of the workloads whose names start with ``prefix``.

    Of workload text files, those named without any known prefix (generated
    ones, say) belong to whichever job is given them.  An input without any
    such workload is an error.
    """
    lines = read_input(spark, path, "workload_lines")
    own = F.col("workload").startswith(prefix)
    if _file_format(spark, path) == "txt":
        own = own | workload_dimension(F.col("workload")).isNull()
    lines = lines.where(own)
    if lines.isEmpty():
        raise ValueError(f"{path} holds no {prefix} workload")
    return lines


def _write_quarantine(lines: DataFrame, dims: int, quarantine: str) -> None:
    """Invalid lines as one committed Parquet folder per workload, so later workloads add theirs."""
    bad = quarantine_lines(lines, dims=dims)
    write_partitioned_folders(bad.withColumn("folder", F.col("workload")), quarantine, "folder", fmt="parquet")


def _missing_workloads(spark: SparkSession, lines: DataFrame, out: str) -> DataFrame:
    """Lines of workloads whose output folder is not committed yet (a rerun finishes only those)."""
    done = committed_folders(spark, out)
    return lines.where(~F.col("workload").isin(done)) if done else lines


def _typed_points(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("point_id").cast("long"), F.col("x").cast("double"), F.col("y").cast("double"),
        F.col("update_in_days").cast("double"),
    )


# -- workload answers ------------------------------------------------------------------

def answer_point_workloads(spark: SparkSession, points_path: str, lines_path: str, out: str, quarantine: str) -> list[str]:
    """Answer every points_ workload; one folder of ``cx,cy,radius,count,avg`` lines per workload."""
    lines = _workload_lines(spark, lines_path, "points_")
    _write_quarantine(lines, 2, quarantine)
    points = _typed_points(read_input(spark, points_path, "measured_points"))
    answered = answers.disc_count_avg(points, planar_queries(_missing_workloads(spark, lines, out)))
    return write_partitioned_folders(answers.answer_lines(answered).select("workload", "line"), out, "workload")


def answer_cell_workloads(
    spark: SparkSession, activity_path: str, grid_path: str, lines_path: str, out: str, quarantine: str
) -> list[str]:
    """Answer every cells_ workload; one single file of ``cx,cy,radius,avg,count`` lines per workload."""
    lines = _workload_lines(spark, lines_path, "cells_")
    _write_quarantine(lines, 2, quarantine)
    activity_rows = read_input(spark, activity_path, "activity")
    grid = read_input(spark, grid_path, "grid_cells")
    answered = cells.cell_disc_averages(activity_rows, grid, planar_queries(_missing_workloads(spark, lines, out)))
    out_lines = answered.select("workload", delimited_text(answered, ["cx", "cy", "radius", "avg_smsin", "cell_count"]).alias("line"))
    return write_partitioned_folders(out_lines, out, "workload", single_file=True)


def answer_vector_workloads(
    spark: SparkSession, vectors_path: str, lines_path: str, out: str, quarantine: str
) -> list[str]:
    """Closed-ball counts of vectors_d8_ workloads: ``c1..c8,radius,count`` lines per workload.

    Invalid lines and malformed points are written to ``<quarantine>/lines``
    and ``<quarantine>/points``.  The vectors may also be a store made by
    :func:`store_vectors`, of which only leaves on the edge of a ball are read.
    """
    lines = _workload_lines(spark, lines_path, "vectors_d8_")
    _write_quarantine(lines, 8, f"{quarantine}/lines")
    queries = vector_queries(_missing_workloads(spark, lines, out), "")
    if vector_store.is_vector_store(spark, vectors_path):
        counted = vector_store.stored_counts(spark, vectors_path.rstrip("/"), queries)
    else:
        points = read_input(spark, vectors_path, "vector_points")
        # One folder for each delivery of points, so that none hides another's malformed ones.
        write_table(vectors.malformed_vectors(points), f"{quarantine}/points/input={origin_of(spark, vectors_path)}")
        counted = vectors.ball_counts(points, queries)
    flat = counted.select("workload", *[F.get(F.col("center"), i).alias(f"c{i}") for i in range(8)], "radius", "count")
    line = delimited_text(flat, [f"c{i}" for i in range(8)] + ["radius", "count"])
    return write_partitioned_folders(flat.select("workload", line.alias("line")), out, "workload")


def answer_incidents(spark: SparkSession, incidents_path: str, lines_path: str, points_out: str, out: str, quarantine: str) -> list[str]:
    """From raw incidents to answers: prepare the points, then answer every points_ workload from that table."""
    prepare_incident_points(spark, incidents_path, points_out)
    return answer_point_workloads(spark, points_out, lines_path, out, quarantine)


def answer_daily_cells(spark: SparkSession, activity_path: str, grid_path: str, lines_path: str, out: str, quarantine: str) -> list[str]:
    """Answer every cells_ workload for each day that the activity covers: lines as in :func:`answer_cell_workloads`.

    Each day lies under ``out/day=<date>``, in versions with one folder per
    workload.  A day that is delivered again gets a new version, which counts
    from then on; other days stay untouched.  Returns the new versions' folders.
    """
    lines = _workload_lines(spark, lines_path, "cells_")
    _write_quarantine(lines, 2, quarantine)
    daily = cells.daily_cell_averages(read_input(spark, activity_path, "activity"), read_input(spark, grid_path, "grid_cells"), planar_queries(lines))
    line = delimited_text(daily, ["cx", "cy", "radius", "avg_smsin", "cell_count"])
    return write_partition_versions(daily.select("day", "workload", line.alias("line")), out, "day", ["workload"], "text")


def refresh_answers(spark: SparkSession, points_path: str, answered_path: str, table: str) -> str:
    """Answer all past queries anew and make the result the newest version of the training ``table``.

    ``answered_path`` may be a version of that table.  A stop at any point
    leaves the old version in place.
    """
    points = _typed_points(read_input(spark, points_path, "measured_points"))
    fresh = answers.refreshed_answers(points, read_input(spark, answered_path, "answered_queries"))
    return write_version(fresh.select(*[f.name for f in SCHEMAS["answered_queries"].fields]), table)


def store_points(spark: SparkSession, points_path: str, store: str, blocks: int = 64) -> bool:
    """Write the points in spatially compact blocks, of which a disc needs only a few."""
    points = _typed_points(read_input(spark, points_path, "measured_points"))
    return point_store.write_point_store(points, store, blocks, origin=origin_of(spark, points_path, settings=blocks))


def store_vectors(spark: SparkSession, vectors_path: str, store: str, blocks: int = 64) -> bool:
    """Write the usable vectors in the leaves of a k-d tree, so that workloads read and test few of them."""
    points = read_input(spark, vectors_path, "vector_points")
    return vector_store.write_vector_store(points, store, blocks, origin=origin_of(spark, vectors_path, settings=blocks))


def bound_point_workloads(spark: SparkSession, points_path: str, lines_path: str, summary: str, out: str) -> bool:
    """Limits and estimates for the counts of every points_ query, from a summary that later workloads reuse.

    The points are read only while ``summary`` does not exist.
    """
    write_table(
        disc_bounds.point_summary(_typed_points(read_input(spark, points_path, "measured_points"))), summary,
        origin=origin_of(spark, points_path),
    )
    queries = planar_queries(_workload_lines(spark, lines_path, "points_"), "")
    return write_table(disc_bounds.bounded_counts(spark.read.parquet(summary), queries), out, origin=origin_of(spark, summary, lines_path))


def disc_count(spark: SparkSession, points_path: str, cx: float, cy: float, radius: float) -> int:
    """Number of points strictly inside one disc; of a store of blocks, only those near the disc are read."""
    if HadoopFS(spark).exists(f"{points_path.rstrip('/')}/blocks"):
        return point_store.stored_points_in_disc(spark, points_path.rstrip("/"), cx, cy, radius).count()
    points = _typed_points(read_input(spark, points_path, "measured_points"))
    return int(answers.single_disc_count(points, cx, cy, radius).first()["count"])


def run_sql(spark: SparkSession, tables: str, statement: str, out: str, parameters: Mapping | None = None) -> bool:
    """Result of one SQL statement over the raw tables of a folder, each a view under its name.

    Spark binds ``parameters`` to the statement's ``:name`` markers; they never
    become part of its text.
    """
    for name in SCHEMAS:
        if HadoopFS(spark).exists(f"{tables}/{name}.parquet"):
            read_input(spark, f"{tables}/{name}.parquet", name).createOrReplaceTempView(name)
    origin = origin_of(spark, tables, settings=(statement, sorted((parameters or {}).items())))
    return write_table(spark.sql(statement, args=dict(parameters or {})), out, origin=origin)


# -- incidents -------------------------------------------------------------------------

def export_update_lags(spark: SparkSession, incidents_path: str, out_file: str) -> None:
    """One text file of ``(x,y,days)`` lines, replacing any earlier file atomically."""
    pts = incidents.update_lag_points(read_input(spark, incidents_path, "incidents"))
    tuple_line = F.concat(F.lit("("), delimited_text(pts, ["x", "y", "time_to_update"]), F.lit(")"))
    commit_single_file(pts.select(tuple_line.alias("value")), out_file)


def prepare_incident_points(spark: SparkSession, incidents_path: str, out: str) -> bool:
    """Scaled points with update lags as a header CSV table (for the answer job)."""
    pts = incidents.prepare_points(read_input(spark, incidents_path, "incidents"))
    return write_table(pts.select(F.col("record_id").alias("point_id"), "x", "y", "update_in_days"), out, "csv", origin_of(spark, incidents_path), header="true")


def ingest_incidents(spark: SparkSession, incidents_path: str, out: str, quarantine: str) -> None:
    """Typed incident table plus a quarantine of rows failing validation, with reasons."""
    typed, bad = incidents.ingest(read_input(spark, incidents_path, "incidents"))
    origin = origin_of(spark, incidents_path)
    write_table(bad, quarantine, origin=origin)
    write_table(typed, out, origin=origin)


def upsert_incidents(spark: SparkSession, delivery_path: str, table: str, delivery_id: str, buckets: int = 64) -> str:
    """Merge one incident delivery into the current-state table, which its first delivery divides into ``buckets``."""
    return incidents.upsert_current_state(read_input(spark, delivery_path, "incidents"), table, delivery_id, buckets)


# -- activity, vectors, generation, models ---------------------------------------------------

def ingest_activity(spark: SparkSession, activity_path: str, grid_path: str, out: str, quarantine: str) -> None:
    """Typed, de-duplicated activity of known squares plus a quarantine of unknown squares."""
    typed, bad = activity_ops.ingest_activity(read_input(spark, activity_path, "activity"), read_input(spark, grid_path, "grid_cells"))
    origin = origin_of(spark, activity_path, grid_path)
    write_table(bad, quarantine, origin=origin)
    write_table(typed, out, origin=origin)


def normalize_vectors(spark: SparkSession, vectors_path: str, out: str, rejected: str) -> None:
    """Per-dimension min-max scaled vectors as Parquet, plus the rows left out and why."""
    points = read_input(spark, vectors_path, "vector_points")
    origin = origin_of(spark, vectors_path)
    write_table(vectors.malformed_vectors(points), rejected, origin=origin)
    write_table(vectors.minmax_scale_vectors(points), out, origin=origin)


def estimate_vector_workloads(spark: SparkSession, vectors_path: str, lines_path: str, scaled: str, out: str, estimates: str, quarantine: str) -> bool:
    """Scale and store the vectors, answer the vectors_d8_ workloads on them, and estimate each count from all answers.

    ``estimates`` gets ``workload, center, radius, count, cluster, estimate``,
    read from the answer lines in ``out``.
    """
    normalize_vectors(spark, vectors_path, scaled, f"{quarantine}/vectors")
    answer_vector_workloads(spark, scaled, lines_path, out, f"{quarantine}/answers")
    values = number_list_values(F.col("line"))
    answered = text.workload_text_scan(spark, out).select(
        "workload", F.slice(values, 1, 8).alias("center"), F.get(values, F.lit(8)).alias("radius"), F.get(values, F.lit(9)).cast("long").alias("count")
    )
    return write_table(estimate_vector_counts(answered), estimates, origin=origin_of(spark, vectors_path, lines_path))


def generate_workloads(spark: SparkSession, grid_path: str, out: str, n: int = 50_000, seed: int = 42) -> list[str]:
    """The four standard workloads as ``cx,cy,radius`` lines, one folder each.

    Stops with an error when the hotspot rectangle lies outside the grid, or
    when ``out`` holds workloads of another size or seed.  The same seed gives
    identical workloads.
    """
    fs, settings = HadoopFS(spark), f"_generated-n={n}-seed={seed}"
    present = fs.list(out)
    if settings not in present and (committed_folders(spark, out) or any(p.startswith("_generated-") for p in present)):
        raise ValueError(f"{out} holds workloads made with other settings than n={n}, seed={seed}; choose another folder")
    generate.require_within_extent(read_input(spark, grid_path, "grid_cells"))
    fs.mkdirs(f"{out.rstrip('/')}/{settings}")
    w = generate.standard_workloads(spark, n, seed)
    return write_partitioned_folders(w.select("workload", delimited_text(w, ["cx", "cy", "radius"]).alias("line")), out, "workload")


def cluster_answer_lines(
    spark: SparkSession, answers_path: str, out: str, quarantine: str | None = None, k: int = 5, seed: int = 1
) -> bool:
    """k-means report (centre, size, wssse) over headerless ``cx,cy,radius,count`` lines.

    Lines that are not such numbers are written to ``quarantine``, if given.
    """
    if quarantine:
        write_table(text.rejected_answer_lines(spark, answers_path), quarantine, origin=origin_of(spark, answers_path))
    a = text.answer_lines_scan(spark, answers_path)
    feats = ["cx", "cy", "radius"]
    centers = clustering.fit_kmeans(a, feats, k=k, seed=seed)
    return write_table(clustering.cluster_summary(a, feats, centers), out, origin=origin_of(spark, answers_path, settings=(k, seed)))


def fit_clustered_model(spark: SparkSession, answered_path: str, model_dir: str) -> None:
    """Fit the clustered regression on answered queries and save it."""
    a = read_input(spark, answered_path, "answered_queries")
    ClusteredRegression(inputCols=["cx", "cy", "radius"], labelCol="count").fit(a).save(model_dir)
