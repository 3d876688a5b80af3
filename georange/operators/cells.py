"""Per-cell answers: activity summarised per grid square, then averaged over query discs.

The activity table is the largest input, so it is aggregated exactly once per
run (partial aggregation before the shuffle, so a square holding a tenth of all
rows costs no more than any other) and only the per-square summary meets the
queries.  A cell counts toward a query when any of its corner rows lies
strictly inside the disc; cells are de-duplicated per query before the summary
is joined, so each cell weighs equally and cells without activity still count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from georange.functions.parsing import is_finite
from georange.operators.range_join import range_join


def cell_means(
    activity: DataFrame, measures: Sequence[str] = ("smsin",), key: str = "square_id"
) -> DataFrame:
    """One row per square: ``rows`` and ``avg_<measure>`` of the non-null values."""
    aggs = [F.count(F.lit(1)).alias("rows")] + [F.avg(m).alias(f"avg_{m}") for m in measures]
    return activity.groupBy(key).agg(*aggs)


# The grid is a dimension table whose size is fixed by its definition, not by
# the data volume; up to this many corner rows it is broadcast to the queries.
GRID_BROADCAST_ROWS = 2_000_000


def cell_shapes(grid: DataFrame) -> tuple[DataFrame, float, int, int]:
    """One row per cell -- ``cell_id, ax, ay, corners`` -- the largest
    anchor-to-corner distance, the number of cells and the most corners of a cell.

    The anchor is the cell's least x and least y.  One aggregate over the grid.
    """
    shapes = grid.where(F.col("x").isNotNull() & F.col("y").isNotNull()).groupBy("cell_id").agg(
        F.min("x").alias("ax"), F.min("y").alias("ay"), F.collect_list(F.struct("x", "y")).alias("corners")
    )
    reach = F.array_max(
        F.transform("corners", lambda c: F.sqrt((c["x"] - F.col("ax")) * (c["x"] - F.col("ax")) + (c["y"] - F.col("ay")) * (c["y"] - F.col("ay"))))
    )
    row = shapes.agg(
        F.max(reach).alias("pad"), F.count(F.lit(1)).alias("n"), F.max(F.size("corners")).alias("most")
    ).first()
    pad = float(row["pad"]) if row and row["pad"] is not None else 0.0
    return shapes, pad, int(row["n"]) if row else 0, int(row["most"] or 0) if row else 0


def cells_in_disc(grid: DataFrame, queries: DataFrame, **join_options) -> DataFrame:
    """Distinct ``(query_id, cell_id)`` with at least one corner strictly inside the disc.

    Each cell takes part once, as its anchor point: the join radius is widened
    by the largest anchor-to-corner distance, which by the triangle inequality
    keeps every cell with a corner inside, and the exact "any corner strictly
    inside" test follows.  Pairs come out unique, so no distinct is needed.
    """
    shapes, pad, n_cells, most = cell_shapes(grid)
    return _pairs_in_disc(shapes, pad, n_cells, most, queries, (), join_options)


def _pairs_in_disc(shapes, pad, n_cells, most, queries, carry: Sequence[str], join_options) -> DataFrame:
    """``query_id, cell_id`` and the ``carry`` columns of ``shapes`` for cells in each disc."""
    join_options.setdefault("small_points_rows", GRID_BROADCAST_ROWS)
    join_options.setdefault("points_rows", n_cells)
    widen = pad * (1.0 + 1e-9) + 1e-12
    q = queries.select(
        "query_id", F.col("cx").alias("_qcx"), F.col("cy").alias("_qcy"), F.col("radius").alias("_qr")
    ).where((F.col("_qr") >= 0) & is_finite(F.col("_qr")))
    pairs = range_join(
        shapes,
        q,
        point_coords=[F.col("ax"), F.col("ay")],
        center=[F.col("_qcx"), F.col("_qcy")],
        radius=F.col("_qr") + F.lit(widen),
        shape="disc",
        distance_col=None,
        **join_options,
    )
    def corner_inside(c: Column) -> Column:
        dx, dy = c["x"] - F.col("_qcx"), c["y"] - F.col("_qcy")
        return F.col("_qr") > F.sqrt(dx * dx + dy * dy)

    if most <= 8:
        # Unrolled over the known corner count so the test stays in generated
        # code; a missing corner is null and never counts.
        inside = None
        for i in range(max(most, 1)):
            term = F.coalesce(corner_inside(F.get(F.col("corners"), i)), F.lit(False))
            inside = term if inside is None else inside | term
    else:
        inside = F.exists("corners", corner_inside)
    return pairs.where(inside).select("query_id", "cell_id", *carry)


def cell_disc_averages(
    activity: DataFrame, grid: DataFrame, queries: DataFrame, measure: str = "smsin", **join_options
) -> DataFrame:
    """Per query: ``avg_<measure>``, the equal-weight mean of cell means, and ``cell_count``.

    The average is null when no cell of the query has a mean (no cells, or only
    cells without non-null activity); ``cell_count`` counts cells either way.

    Cell means are attached to the grid cells before the range join, so the
    (query, cell) pairs carry them and go straight into a partial aggregate on
    the query id: no pair is shuffled by cell, and a cell that a third of all
    queries cover costs no more than any other.  The means are first cut down
    to the grid's cells (at most one row per cell, as many as the counted grid),
    which bounds what is broadcast.
    """
    shapes, pad, n_cells, most = cell_shapes(grid)
    means = cell_means(activity, [measure]).select(
        F.col("square_id").alias("cell_id"), F.col(f"avg_{measure}").alias("_m")
    )
    if n_cells <= GRID_BROADCAST_ROWS:
        on_grid = means.join(F.broadcast(shapes.select("cell_id")), on="cell_id", how="inner")
        shapes = shapes.join(F.broadcast(on_grid), on="cell_id", how="left")
    else:
        # Two per-cell tables, one row per cell each: a plain shuffle join.
        shapes = shapes.join(means, on="cell_id", how="left")
    per_cell = _pairs_in_disc(shapes, pad, n_cells, most, queries, ("_m",), join_options)
    agg = per_cell.groupBy("query_id").agg(
        F.count(F.lit(1)).alias("_cells"), F.avg("_m").alias("_avg")
    )
    out = queries.join(agg, on="query_id", how="left")
    return out.select(
        *queries.columns,
        F.col("_avg").alias(f"avg_{measure}"),
        F.coalesce(F.col("_cells"), F.lit(0)).cast("long").alias("cell_count"),
    )


def daily_cell_averages(activity: DataFrame, grid: DataFrame, queries: DataFrame) -> DataFrame:
    """:func:`cell_disc_averages` of smsin for each UTC day that has activity: one row per query and day.

    Cells enter the range join once, with their means of all days, so more days
    add no more distance tests.  The days' dates pass through the driver.
    """
    shapes, pad, n_cells, most = cell_shapes(grid)
    date = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.col("time_interval") / 86_400_000).cast("int"))
    dated = activity.select(F.col("square_id").alias("cell_id"), "smsin", date.alias("day"))
    days = [r["day"] for r in dated.select("day").distinct().collect()]
    if not days:
        return queries.select("*", F.lit(None).cast("date").alias("day"), F.lit(None).cast("double").alias("avg_smsin"), F.lit(0).cast("long").alias("cell_count")).where("false")
    means = dated.groupBy("cell_id", "day").agg(F.avg("smsin").alias("mean")).where("mean is not null")
    by_cell = means.groupBy("cell_id").agg(F.collect_list(F.struct("day", "mean")).alias("means"))
    shapes = shapes.join(by_cell, "cell_id", "left")
    pairs = _pairs_in_disc(shapes, pad, n_cells, most, queries, ("means",), {})
    # An entry without a day counts the cell itself, whether it has activity or not.
    itself = F.array(F.struct(F.lit(None).cast("date").alias("day"), F.lit(None).cast("double").alias("mean")))
    entries = F.concat(itself, F.coalesce("means", F.slice(itself, 1, 0)))
    found = pairs.select("query_id", F.inline(entries)).groupBy("query_id", "day").agg(F.count(F.lit(1)).alias("n"), F.avg("mean").alias("avg_smsin"))
    by_query = found.groupBy("query_id").agg(
        F.max(F.when(F.col("day").isNull(), F.col("n"))).alias("cell_count"),
        F.map_from_entries(F.collect_list(F.when(F.col("day").isNotNull(), F.struct("day", "avg_smsin")))).alias("means"),
    )
    asked = queries.join(by_query, "query_id", "left").select("*", F.explode(F.array(*[F.lit(d) for d in sorted(days)])).alias("day"))
    return asked.select(
        *queries.columns, "day", F.try_element_at("means", F.col("day")).alias("avg_smsin"), F.coalesce("cell_count", F.lit(0)).cast("long").alias("cell_count")
    )


def workload_cell_report(answers: DataFrame, measure: str = "smsin") -> DataFrame:
    """Per workload: valid queries, queries without cells, queries with cells but no
    average, total cells and the mean of the non-null averages."""
    avg_col = F.col(f"avg_{measure}")
    return answers.groupBy("workload").agg(
        F.count(F.lit(1)).alias("queries"),
        F.count(F.when(F.col("cell_count") == 0, F.lit(1))).alias("no_cells"),
        F.count(F.when((F.col("cell_count") > 0) & avg_col.isNull(), F.lit(1))).alias("null_average"),
        F.sum("cell_count").cast("long").alias("total_cells"),
        F.avg(avg_col).alias(f"mean_avg_{measure}"),
    )
