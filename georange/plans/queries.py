"""Named queries over a folder of raw tables.

Every function here takes ``(spark, folder)`` -- a folder holding the raw tables
as ``<name>.parquet`` -- and returns a lazy DataFrame.  They are the batch views
of the jobs in :mod:`georange.plans.jobs`, which add file outputs, quarantines
and restartability around the same operators.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from georange.operators import (
    activity, answers, cells, clustering, disc_bounds, generate, incidents, near_repeats, nearest_answer, point_hotspots as hotspots, point_store,
    regression_reports, vector_store,
)
from georange.operators.workload import parse_workload, planar_queries, quarantine_lines, vector_queries
from georange.session import scratch_path, shared_root
from georange.sources.tables import ACTIVITY_MEASURES, SCHEMAS, read_table


# --------------------------------------------------------------------------
# Point workloads: exact disc COUNT / AVG over measured points
# --------------------------------------------------------------------------

def point_workload_answers(spark: SparkSession, folder: str) -> DataFrame:
    """Count and average update lag of the points inside every points_ query disc."""
    points = read_table(spark, folder, "measured_points")
    queries = planar_queries(read_table(spark, folder, "workload_lines"), "points_")
    return answers.disc_count_avg(points, queries)


def workload_disc_count_avg(spark: SparkSession, folder: str) -> DataFrame:
    """The flagship answers as one table: ``query_id, count, avg``."""
    return point_workload_answers(spark, folder).select("query_id", "count", "avg")


def workload_disc_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Number, sum, extremes, spread and median of the update lags in every points_ query disc."""
    queries = planar_queries(read_table(spark, folder, "workload_lines"), "points_")
    found = answers.disc_statistics(read_table(spark, folder, "measured_points"), queries)
    return found.select("query_id", "workload", "measured", "sum", "min", "max", "stddev", "median")


def nearest_answered_query(spark: SparkSession, folder: str) -> DataFrame:
    """For every points_ query the most similar past query, with its distance and stored answer."""
    queries = planar_queries(read_table(spark, folder, "workload_lines"), "points_")
    found = nearest_answer.nearest_answers(read_table(spark, folder, "answered_queries"), queries)
    return found.select("query_id", "workload", "answer_id", "distance", "count", "avg")


def answered_queries_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Every past query answered anew on the current points, next to its stored answer."""
    return answers.refreshed_answers(read_table(spark, folder, "measured_points"), read_table(spark, folder, "answered_queries"))


def incidents_to_answers(spark: SparkSession, folder: str) -> DataFrame:
    """Points prepared from raw incidents, and the points_ workloads answered on them."""
    points = incidents.prepare_points(_incidents(spark, folder))
    return answers.disc_count_avg(points, planar_queries(read_table(spark, folder, "workload_lines"), "points_"))


def spatial_point_store(spark: SparkSession, folder: str, blocks: int = 64) -> DataFrame:
    """The measured points with the number of the stored, spatially compact block that holds each."""
    store = scratch_path(spark, "point-store")
    point_store.write_point_store(read_table(spark, folder, "measured_points"), store, blocks)
    return point_store.stored_points(spark, store)


def point_hotspots(spark: SparkSession, folder: str) -> DataFrame:
    """The places where measured points crowd: connected areas with 2% of all points within 0.04 of each dense point."""
    return hotspots.find_hotspots(read_table(spark, folder, "measured_points"))


def workload_answer_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per points_ workload: answered queries, invalid lines, empty queries, mean and max count."""
    lines = read_table(spark, folder, "workload_lines").where(F.col("workload").startswith("points_"))
    invalid = quarantine_lines(lines, dims=2)
    return answers.workload_summary(point_workload_answers(spark, folder), invalid)


def answer_preview(spark: SparkSession, folder: str, n: int = 20, offset: int = 0) -> DataFrame:
    """First ``n`` flagship answers by query id after skipping ``offset``."""
    queries = planar_queries(read_table(spark, folder, "workload_lines"), "points_")
    shown = queries.orderBy("query_id").offset(offset).limit(n)
    a = answers.disc_count_avg(read_table(spark, folder, "measured_points"), shown)
    return a.select("query_id", "workload", "cx", "cy", "radius", "count", "avg").orderBy("query_id")


def single_disc_count(
    spark: SparkSession, folder: str, cx: float = 0.2, cy: float = -0.2, radius: float = 0.01
) -> DataFrame:
    """Number of measured points strictly inside one disc."""
    return answers.single_disc_count(read_table(spark, folder, "measured_points"), cx, cy, radius)


def points_in_disc(
    spark: SparkSession, folder: str, cx: float = 0.1, cy: float = -0.1, radius: float = 0.05
) -> DataFrame:
    """Measured points strictly inside one disc, columns unchanged."""
    return answers.points_in_disc(read_table(spark, folder, "measured_points"), cx, cy, radius)


def disc_query_point_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Every (points_ query, measured point) pair with the point strictly inside the disc."""
    points = read_table(spark, folder, "measured_points")
    queries = planar_queries(read_table(spark, folder, "workload_lines"), "points_")
    return answers.disc_pairs(points, queries)


def sampled_disc_count_estimates(spark: SparkSession, folder: str, fraction: float = 0.01) -> DataFrame:
    """Count estimates of points_ queries from a 1% sample of the points, scaled up."""
    points = read_table(spark, folder, "measured_points")
    queries = planar_queries(read_table(spark, folder, "workload_lines"), "points_")
    return answers.sampled_disc_counts(points, queries, fraction=fraction).select(
        "query_id", "workload", "sample_count", "estimate"
    )


def sampled_disc_count_accuracy(
    spark: SparkSession, folder: str, fractions=(0.01, 0.02, 0.05, 0.1)
) -> DataFrame:
    """Error of sampled count estimates against exact counts, per points_ workload and sample fraction."""
    points = read_table(spark, folder, "measured_points")
    queries = planar_queries(read_table(spark, folder, "workload_lines"), "points_")
    return answers.sampled_count_accuracy(points, queries, fractions=fractions)


def workload_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Workload lines parsed into centre arrays and radii; invalid lines dropped."""
    return parse_workload(read_table(spark, folder, "workload_lines"))


# --------------------------------------------------------------------------
# Cell workloads: grid squares, telecom activity
# --------------------------------------------------------------------------

def _cell_inputs(spark: SparkSession, folder: str):
    activity = read_table(spark, folder, "activity")
    grid = read_table(spark, folder, "grid_cells")
    queries = planar_queries(read_table(spark, folder, "workload_lines"), "cells_")
    return activity, grid, queries


def cell_workload_answers(spark: SparkSession, folder: str) -> DataFrame:
    """Per cells_ query: distinct cells in the open disc and the equal-weight mean of their SMS means."""
    activity, grid, queries = _cell_inputs(spark, folder)
    return cells.cell_disc_averages(activity, grid, queries)


def workload_cell_averages(spark: SparkSession, folder: str) -> DataFrame:
    """Per cells_ query as one table: ``query_id, avg_smsin, cell_count``."""
    return cell_workload_answers(spark, folder).select("query_id", "avg_smsin", "cell_count")


def cell_workload_daily_answers(spark: SparkSession, folder: str) -> DataFrame:
    """Every cells_ query answered separately for each day of activity."""
    found = cells.daily_cell_averages(*_cell_inputs(spark, folder))
    return found.select("workload", "query_id", "line_no", "cx", "cy", "radius", "day", "avg_smsin", "cell_count")


def multi_workload_cell_answers(spark: SparkSession, folder: str) -> DataFrame:
    """All cells_ workloads answered in one plan, summarised per workload."""
    return cells.workload_cell_report(cell_workload_answers(spark, folder))


def query_cells_in_disc(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (cells_ query, cell) pairs with a cell corner strictly inside the disc."""
    _, grid, queries = _cell_inputs(spark, folder)
    return cells.cells_in_disc(grid, queries)


def cell_sms_means(spark: SparkSession, folder: str) -> DataFrame:
    """Mean incoming SMS and row count per activity square."""
    return cells.cell_means(read_table(spark, folder, "activity"), ["smsin"]).select(
        "square_id", "avg_smsin", "rows"
    )


def cell_measure_means(spark: SparkSession, folder: str) -> DataFrame:
    """Row count and mean of every activity measure per square."""
    return cells.cell_means(read_table(spark, folder, "activity"), ACTIVITY_MEASURES)


# --------------------------------------------------------------------------
# Vector workloads: 8-D balls and boxes
# --------------------------------------------------------------------------


def vector_store_answers(spark: SparkSession, folder: str, leaves: int = 1024) -> DataFrame:
    """Ball and box counts of the vectors_ queries from vectors stored in a k-d tree, with how many vectors each had to test."""
    store = scratch_path(spark, "vector-store")
    vector_store.write_vector_store(read_table(spark, folder, "vector_points"), store, leaves)
    found = vector_queries(read_table(spark, folder, "workload_lines"))
    for shape in ("ball", "box"):
        found = vector_store.stored_counts(spark, store, found, shape).withColumnsRenamed({"count": f"{shape}_count", "tested": f"{shape}_tested"})
    return found.select("workload", "query_id", "line_no", "ball_count", "ball_tested", "box_count", "box_tested")


# --------------------------------------------------------------------------
# Incidents: filters, dates, current versions, points
# --------------------------------------------------------------------------

def _incidents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "incidents")


def incident_complete_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Incident rows with a value in every column."""
    return incidents.complete_rows(_incidents(spark, folder))


def incident_nonempty_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Incidents whose beat and district are present and non-empty."""
    return incidents.nonempty_codes(_incidents(spark, folder)).select("record_id", "beat", "district", "primary_type")


def incident_valid_coordinates(spark: SparkSession, folder: str) -> DataFrame:
    """Incidents with both planar coordinates present and non-zero."""
    return incidents.valid_coordinates(_incidents(spark, folder)).select(
        "record_id", "case_number", "x_coordinate", "y_coordinate"
    )


def incident_missing_case_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Incident rows without a case number, flagged null or blank."""
    return incidents.missing_case_numbers(_incidents(spark, folder))


def incident_bootstrap_sample(spark: SparkSession, folder: str, fraction: float = 0.01, seed: int = 11) -> DataFrame:
    """A 1% with-replacement sample of the incident rows."""
    return incidents.bootstrap_sample(_incidents(spark, folder), fraction, seed)


def incident_timestamp_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrence and update instants parsed strictly in UTC."""
    return incidents.parse_timestamps(_incidents(spark, folder))


def incident_lag_days(spark: SparkSession, folder: str) -> DataFrame:
    """Fractional days between occurrence and last update, per incident row."""
    return incidents.lag_days_per_row(_incidents(spark, folder))


def incident_update_lag_export(spark: SparkSession, folder: str) -> DataFrame:
    """Complete incident rows as ``x, y, time_to_update`` points."""
    return incidents.update_lag_points(_incidents(spark, folder))


def incident_point_preparation(spark: SparkSession, folder: str) -> DataFrame:
    """Valid-coordinate incidents as min-max scaled points with their update lag."""
    return incidents.prepare_points(_incidents(spark, folder))


def incident_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Validated, typed incident rows (the quarantine is written by the ingest job)."""
    typed, _ = incidents.ingest(_incidents(spark, folder))
    return typed


def incident_latest_versions(spark: SparkSession, folder: str) -> DataFrame:
    """One current row per incident record, the latest update winning."""
    return incidents.latest_versions(_incidents(spark, folder))


def incident_lag_by_district(spark: SparkSession, folder: str) -> DataFrame:
    """Per district: current incidents and their mean and maximum update lag."""
    return incidents.lag_by_district(incidents.latest_versions(_incidents(spark, folder), description=False))


def incident_near_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """For every incident, how many of the same category happened nearby in the two weeks before."""
    return near_repeats.near_repeats(_incidents(spark, folder))


def update_lag_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile update lag per category."""
    return incidents.lag_quantiles(incidents.latest_versions(_incidents(spark, folder), description=False))


def incident_feature_zscores(spark: SparkSession, folder: str) -> DataFrame:
    """Numeric beat and district codes as population z-scores."""
    return incidents.code_zscores(_incidents(spark, folder))


# Default centres on (beat, district) codes for the category contingency table.
CATEGORY_CENTERS = ((500.0, 5.0), (1000.0, 10.0), (1500.0, 15.0), (2000.0, 20.0))


def cluster_category_counts(spark: SparkSession, folder: str, centers=CATEGORY_CENTERS) -> DataFrame:
    """Incident category counts per nearest (beat, district) centre."""
    rows = incidents.numeric_codes(_incidents(spark, folder))
    assigned = clustering.assign_clusters(rows, ["beat_num", "district_num"], centers)
    return clustering.label_counts(assigned, "primary_type")


def cluster_category_report(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster-by-category counts as fixed-width report lines."""
    return clustering.label_report(cluster_category_counts(spark, folder))


def incident_category_cluster_counts(spark: SparkSession, folder: str, k: int = 5, seed: int = 1) -> DataFrame:
    """k-means on (beat, district) codes, then category counts per fitted cluster."""
    rows = incidents.numeric_codes(_incidents(spark, folder))
    centers = clustering.fit_kmeans(rows, ["beat_num", "district_num"], k=k, seed=seed)
    assigned = clustering.assign_clusters(rows, ["beat_num", "district_num"], centers)
    return clustering.label_counts(assigned, "primary_type")


def kmeans_k_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Mean centroid distance for k = 30..100 on the raw (beat, district) codes."""
    rows = incidents.numeric_codes(_incidents(spark, folder))
    return clustering.kmeans_sweep(rows, ["beat_num", "district_num"])


def incident_category_clustering(spark: SparkSession, folder: str) -> DataFrame:
    """Mean centroid distance for k = 30..100 on the standardised (beat, district) codes."""
    z = incidents.code_zscores(_incidents(spark, folder))
    return clustering.kmeans_sweep(z, ["z_beat", "z_district"])


# --------------------------------------------------------------------------
# Answered queries: clustering, linear models, metrics
# --------------------------------------------------------------------------

QUERY_FEATURES = ["cx", "cy", "radius"]
# Default centres on (cx, cy, radius), numbered 0..4.
QUERY_CENTERS = ((-0.2, -0.2, 0.05), (0.2, 0.2, 0.05), (0.0, 0.0, 0.1), (-0.2, 0.2, 0.08), (0.2, -0.2, 0.08))
# Default global linear model: intercept and weights on (cx, cy, radius).
LINEAR_INTERCEPT = 150.0
LINEAR_WEIGHTS = (20.0, -30.0, 2500.0)
# Default clustered model: cluster j has intercept 20*j and these weights.
CLUSTER_WEIGHTS = (100.0, -100.0, 3000.0)


def _answered(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "answered_queries")


def training_set_build(spark: SparkSession, folder: str) -> DataFrame:
    """Answered queries as ``label`` (the count) and ``features`` [cx, cy, radius]."""
    a = _answered(spark, folder)
    return a.select("answer_id", F.col("count").cast("double").alias("label"), F.array(*QUERY_FEATURES).alias("features"))


def query_cluster_assignment(spark: SparkSession, folder: str, centers=QUERY_CENTERS) -> DataFrame:
    """Every answered query routed to its nearest given centre, with the distance."""
    a = _answered(spark, folder).select("answer_id", *QUERY_FEATURES, "count")
    return clustering.assign_clusters(a, QUERY_FEATURES, centers)


def kmeans_wssse(spark: SparkSession, folder: str, centers=QUERY_CENTERS) -> DataFrame:
    """Sum of squared distances of answered queries to their nearest given centre."""
    return clustering.wssse(_answered(spark, folder), QUERY_FEATURES, centers)


def mean_centroid_distance(spark: SparkSession, folder: str, centers=QUERY_CENTERS) -> DataFrame:
    """Mean distance of answered queries to their nearest given centre."""
    return clustering.mean_centroid_distance(_answered(spark, folder), QUERY_FEATURES, centers)


def linear_training_summary(spark: SparkSession, folder: str) -> DataFrame:
    """MLlib's training summary of the global model: coefficients, iterations, objective history, RMSE, R^2."""
    return regression_reports.training_summary(_answered(spark, folder), QUERY_FEATURES, "count")


def holdout_regression_report(spark: SparkSession, folder: str) -> DataFrame:
    """Elastic-net fit on the 90% part, error metrics on the held-out 10%."""
    return regression_reports.holdout_report(_answered(spark, folder), QUERY_FEATURES, "count")


def clustered_vs_global_holdout(spark: SparkSession, folder: str) -> DataFrame:
    """Hold-out RMSE, MAE and R^2 of the clustered regression and the global elastic net on one 90/10 split."""
    return regression_reports.holdout_comparison(_answered(spark, folder), QUERY_FEATURES, "count")


def query_clustering_report(spark: SparkSession, folder: str, k: int = 5, seed: int = 1) -> DataFrame:
    """k-means (k = 5) over answered queries: centres, sizes and within-cluster squared error."""
    a = _answered(spark, folder)
    centers = clustering.fit_kmeans(a, QUERY_FEATURES, k=k, seed=seed)
    return clustering.cluster_summary(a, QUERY_FEATURES, centers)


# --------------------------------------------------------------------------
# Workload generation
# --------------------------------------------------------------------------

def hotspot_generation(spark: SparkSession, folder: str, k: int = 5, seed: int = 42) -> DataFrame:
    """k hotspot means drawn uniformly in the default rectangle (checked against the grid)."""
    generate.require_within_extent(read_table(spark, folder, "grid_cells"))
    return generate.hotspots(spark, k, seed)


def uniform_query_centres(spark: SparkSession, folder: str, n: int = 50_000, seed: int = 42) -> DataFrame:
    """n query centres: a random hotspot plus a one-sided uniform offset up to 0.04."""
    generate.require_within_extent(read_table(spark, folder, "grid_cells"))
    return generate.query_centres(spark, n, rule="uni", seed=seed)


def gaussian_query_centres(spark: SparkSession, folder: str, n: int = 50_000, seed: int = 42) -> DataFrame:
    """n query centres: a random hotspot plus normal noise with sigma 0.01."""
    generate.require_within_extent(read_table(spark, folder, "grid_cells"))
    return generate.query_centres(spark, n, rule="gau", seed=seed)


def uniform_query_radii(spark: SparkSession, folder: str, n: int = 50_000, seed: int = 42) -> DataFrame:
    """n radii: a random mode of 0.02/0.04/0.06 plus up to 0.02 uniformly."""
    generate.require_rows(read_table(spark, folder, "grid_cells"))
    return generate.query_radii(spark, n, rule="uni", seed=seed)


def half_normal_query_radii(spark: SparkSession, folder: str, n: int = 50_000, seed: int = 42) -> DataFrame:
    """n radii: a random mode plus the absolute value of normal noise with sigma 0.03."""
    generate.require_rows(read_table(spark, folder, "grid_cells"))
    return generate.query_radii(spark, n, rule="gau", seed=seed)


def exponential_query_radii(spark: SparkSession, folder: str, n: int = 50_000, seed: int = 42) -> DataFrame:
    """n radii: 0.1 plus 0.09 times an exponential draw with mean 0.1."""
    generate.require_rows(read_table(spark, folder, "grid_cells"))
    return generate.exponential_radii(spark, n, seed)


def workload_generation(spark: SparkSession, folder: str, n: int = 50_000, seed: int = 42) -> DataFrame:
    """The four standard 2-D workloads (Gaussian/uniform centres x radii) around shared hotspots."""
    generate.require_within_extent(read_table(spark, folder, "grid_cells"))
    return generate.standard_workloads(spark, n, seed)


# --------------------------------------------------------------------------
# Ingest and export views
# --------------------------------------------------------------------------

def activity_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Activity rows typed and de-duplicated, restricted to squares of the grid."""
    typed, _ = activity.ingest_activity(read_table(spark, folder, "activity"), read_table(spark, folder, "grid_cells"))
    return typed


def answer_lines_export(spark: SparkSession, folder: str) -> DataFrame:
    """The flagship answers as headerless comma-separated lines: cx,cy,radius,count,avg."""
    return answers.answer_lines(point_workload_answers(spark, folder))


# --------------------------------------------------------------------------
# Streaming jobs run to completion over the current table files
# --------------------------------------------------------------------------


def generated_point_workload_answers(spark: SparkSession, folder: str, n: int = 50_000, seed: int = 42) -> DataFrame:
    """The four standard workloads of n queries, generated around hotspots inside the
    measured points' extent, each query answered with the exact count and average
    update lag of the points in its open disc.

    Gaussian centres crowd around five hotspots, so many queries share the same
    buckets: the plan that answers them is the same bucketed join, whose salted
    shuffle (or broadcast of the checked query side) keeps hot buckets spread.
    """
    points = read_table(spark, folder, "measured_points")
    bounds = generate.finite_extent(points)
    spots = generate.hotspots(spark, 5, seed, bounds)
    parts = [
        generate.generate_workload(spark, name, n, seed, spots, modes=generate.POINT_MODES).select(
            F.concat(F.lit("points_"), F.col("workload")).alias("workload"),
            (F.col("query_id") + F.lit(i * n)).alias("query_id"),
            F.col("query_id").alias("line_no"),
            "cx", "cy", "radius",
        )
        for i, name in enumerate(generate.STANDARD_WORKLOADS)
    ]
    queries = parts[0]
    for p in parts[1:]:
        queries = queries.unionByName(p)
    shared_root(spark)
    queries = queries.checkpoint(eager=True)
    answered = answers.disc_count_avg(points, queries)
    return answered.select(
        "workload", F.col("line_no").alias("query_id"), "cx", "cy", "radius", "count", "avg"
    )


def generated_cell_workload_answers(spark: SparkSession, folder: str, n: int = 50_000, seed: int = 42) -> DataFrame:
    """The four standard workloads of n queries, generated over the grid's area and
    answered with cell counts and equal-weight cell SMS means, in one plan."""
    activity_rows, grid, _ = _cell_inputs(spark, folder)
    generate.require_within_extent(grid)
    spots = generate.hotspots(spark, 5, seed)
    parts = [
        generate.generate_workload(spark, name, n, seed, spots).select(
            "workload",
            (F.col("query_id") + F.lit(i * n)).alias("query_id"),
            F.col("query_id").alias("line_no"),
            "cx", "cy", "radius",
        )
        for i, name in enumerate(generate.STANDARD_WORKLOADS)
    ]
    queries = parts[0]
    for p in parts[1:]:
        queries = queries.unionByName(p)
    # The join sizes the workload before running; materialise it once in the
    # shared checkpoint folder instead of regenerating it for every pass.
    shared_root(spark)
    queries = queries.checkpoint(eager=True)
    answered = cells.cell_disc_averages(activity_rows, grid, queries)
    return answered.select(
        "workload", F.col("line_no").alias("query_id"), "cx", "cy", "radius", "avg_smsin", "cell_count"
    )
