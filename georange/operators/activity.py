"""Activity deliveries: typed, de-duplicated rows restricted to known grid squares."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from georange.operators.range_join import broadcast_if_small
from georange.sources.tables import ACTIVITY_SCHEMA

ACTIVITY_COLUMNS = [f.name for f in ACTIVITY_SCHEMA.fields]


def ingest_activity(activity: DataFrame, grid: DataFrame, max_broadcast_cells: int = 5_000_000) -> tuple[DataFrame, DataFrame]:
    """Split activity rows into ``(typed, quarantine)``.

    Exact repeats (all eight columns equal, nulls equal) are kept once: the
    de-duplication groups on all columns, so a square holding a tenth of the
    rows still spreads over many tasks.  Rows of squares missing from the grid
    go to the quarantine with a reason.  The set of grid cells is bounded by
    the grid definition; it is broadcast only after its size is checked.
    """
    distinct = activity.select(*ACTIVITY_COLUMNS).dropDuplicates(ACTIVITY_COLUMNS)
    cells = broadcast_if_small(grid.select(F.col("cell_id").alias("square_id")).distinct(), max_broadcast_cells)
    known = distinct.join(cells, on="square_id", how="left_semi")
    typed = known.select(
        "square_id",
        F.timestamp_millis(F.col("time_interval")).alias("slot_start"),
        "country_code", "smsin", "smsout", "callin", "callout", "internet_traffic",
    )
    quarantine = distinct.join(cells, on="square_id", how="left_anti").withColumn("reason", F.lit("unknown_square"))
    return typed, quarantine
