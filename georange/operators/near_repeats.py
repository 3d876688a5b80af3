"""Incidents that repeat: how many of the same category happened nearby shortly before."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from georange.functions.parsing import strip_ws
from georange.functions.timeparse import MILLIS_PER_DAY, parse_incident_timestamp
from georange.operators.incidents import valid_coordinates


def near_repeats(incidents: DataFrame, distance: float = 2640.0, days: int = 14) -> DataFrame:
    """``record_id, earlier, days_since`` for every record with a usable place, date and category.

    ``earlier`` counts the other records of the same category that happened less
    than ``distance`` away and up to ``days`` before; ``days_since`` is the time
    since the latest of them.  All versions of a record count as one record.

    Rows meet only in shared squares and periods: one side is bucketed by category,
    square and period, the other visits the buckets in its reach.  Two records
    whose versions meet more than once are counted where they first do, so that no
    list of pairs is ever sorted or sent.
    """
    kind, at = F.upper(strip_ws(F.col("primary_type"))), F.unix_millis(parse_incident_timestamp(F.col("date")))
    rows = (
        valid_coordinates(incidents)
        .select("record_id", at.alias("at"), kind.alias("kind"), F.col("x_coordinate").cast("double").alias("x"), F.col("y_coordinate").cast("double").alias("y"))
        .where("kind <> '' and at is not null")
    )
    period, side = int(days * MILLIS_PER_DAY), 2 * distance
    version = F.struct("at", "kind", "x", "y")
    records = rows.where("record_id is not null").groupBy("record_id").agg(F.collect_set(version).alias("all"))
    each = records.select("record_id", F.when(F.size("all") > 1, F.col("all")).alias("all"), F.explode("all").alias("v")).select("record_id", "all", "v.*")

    def reached(value: Column, low: float, high: float, width: float) -> Column:
        return F.explode(F.sequence(F.floor((value + F.lit(low)) / F.lit(width)), F.floor((value + F.lit(high)) / F.lit(width))))

    around = (
        each.withColumn("sx", reached(F.col("x"), -distance, distance, side))
        .withColumn("sy", reached(F.col("y"), -distance, distance, side))
        .withColumn("slot", reached(F.col("at"), -period, 0, period))
    )
    square = lambda axis: F.floor(F.col(axis) / F.lit(side))
    before = each.select(
        F.col("record_id").alias("other"), F.col("all").alias("o_all"), "kind", F.col("x").alias("ox"), F.col("y").alias("oy"), F.col("at").alias("then"),
        square("x").alias("sx"), square("y").alias("sy"), F.floor(F.col("at") / F.lit(period)).alias("slot"),
    )

    def close(x: Column, y: Column, at: Column, ox: Column, oy: Column, then: Column) -> Column:
        dx, dy, gap = x - ox, y - oy, at - then
        return (gap > 0) & (gap <= period) & (F.lit(distance) > F.sqrt(dx * dx + dy * dy))

    pairs = around.join(before, ["kind", "sx", "sy", "slot"]).where(
        (F.col("record_id") != F.col("other")) & close(*[F.col(c) for c in ("x", "y", "at", "ox", "oy", "then")])
    )
    own = version
    its = F.struct(F.col("then").alias("at"), "kind", F.col("ox").alias("x"), F.col("oy").alias("y"))
    met_before = F.exists(
        F.coalesce("all", F.array(own)),
        lambda a: F.exists(
            F.coalesce("o_all", F.array(its)),
            lambda b: (a.kind == b.kind) & close(a.x, a.y, a["at"], b.x, b.y, b["at"]) & ((a < own) | ((a == own) & (b < its))),
        ),
    )
    first = F.when(F.col("all").isNull() & F.col("o_all").isNull(), 1).when(met_before, 0).otherwise(1)
    # Every record takes part once without a partner, so that those without any are kept.
    alone = rows.select("record_id", F.lit(0).alias("first"), F.lit(None).cast("long").alias("gap"))
    return pairs.select("record_id", first.alias("first"), (F.col("at") - F.col("then")).alias("gap")).unionByName(alone).groupBy("record_id").agg(
        F.sum("first").alias("earlier"), (F.min("gap") / F.lit(MILLIS_PER_DAY)).alias("days_since")
    )
