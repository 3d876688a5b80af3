"""Workload lines -> typed queries, plus a quarantine of lines that are not queries.

A workload line is ``c1,...,cd,radius`` as decimal text.  The dimension follows
the workload's name: ``cells_`` and ``points_`` workloads are 2-D, ``vectors_d8_``
workloads are 8-D.  Parsing is a projection over the line table, so any number
of workloads is parsed in one pass and nothing reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from georange.functions.parsing import (
    is_finite,
    number_list_pattern,
    number_list_values,
    parse_number_list,
)

# Workload name prefix -> number of centre dimensions.
WORKLOAD_DIMENSIONS = {"cells_": 2, "points_": 2, "vectors_d8_": 8}


def workload_dimension(workload: Column) -> Column:
    expr = None
    for prefix, d in WORKLOAD_DIMENSIONS.items():
        cond = workload.startswith(prefix)
        expr = F.when(cond, F.lit(d)) if expr is None else expr.when(cond, F.lit(d))
    return expr


def _parsed(lines: DataFrame, dims: int | None) -> DataFrame:
    """Attach ``_values`` and ``_reason`` for every line."""
    if dims is not None:
        values, reason = parse_number_list(F.col("line"), dims + 1)
        return lines.withColumn("_values", values).withColumn("_reason", reason)
    out = lines.withColumn("_dim", workload_dimension(F.col("workload")))
    branches = {}
    for d in sorted(set(WORKLOAD_DIMENSIONS.values())):
        branches[d] = parse_number_list(F.col("line"), d + 1)
    values = None
    reason = None
    for d, (v, r) in branches.items():
        cond = F.col("_dim") == d
        values = F.when(cond, v) if values is None else values.when(cond, v)
        reason = F.when(cond, r) if reason is None else reason.when(cond, r)
    reason = F.when(F.col("_dim").isNull(), F.lit("unknown_workload")).otherwise(reason)
    return out.withColumn("_values", values).withColumn("_reason", reason).drop("_dim")


def _valid_line(dims: int | None) -> Column:
    if dims is not None:
        return F.col("line").rlike(number_list_pattern(dims + 1))
    cond = None
    for prefix, d in WORKLOAD_DIMENSIONS.items():
        term = F.col("workload").startswith(prefix) & F.col("line").rlike(number_list_pattern(d + 1))
        cond = term if cond is None else cond | term
    return cond


def parse_workload(lines: DataFrame, dims: int | None = None) -> DataFrame:
    """Valid lines as ``query_id, workload, line_no, center, radius, usable``.

    ``dims`` fixes the dimension; by default it follows each workload's name.
    ``usable`` is false when any value is non-finite or the radius is negative:
    such a query is still answered, as an empty range.
    """
    p = lines.where(_valid_line(dims)).withColumn("_values", number_list_values(F.col("line")))
    center = F.slice(F.col("_values"), 1, F.size(F.col("_values")) - 1)
    radius = F.try_element_at(F.col("_values"), F.lit(-1))
    usable = F.forall(F.col("_values"), lambda v: is_finite(v)) & (radius >= 0)
    return p.select(
        "query_id",
        "workload",
        "line_no",
        center.alias("center"),
        radius.alias("radius"),
        usable.alias("usable"),
    )


def quarantine_lines(lines: DataFrame, dims: int | None = None) -> DataFrame:
    """Lines that are not valid queries, with the first rule they fail."""
    return (
        _parsed(lines, dims)
        .where(F.col("_reason").isNotNull())
        .select("query_id", "workload", "line_no", "line", F.col("_reason").alias("reason"))
    )


def planar_queries(lines: DataFrame, prefix: str = "") -> DataFrame:
    """2-D workloads starting with ``prefix`` as ``query_id, workload, line_no, cx, cy, radius``."""
    q = parse_workload(lines.where(F.col("workload").startswith(prefix)), dims=2)
    return q.select(
        "workload",
        "query_id",
        "line_no",
        F.get(F.col("center"), 0).alias("cx"),
        F.get(F.col("center"), 1).alias("cy"),
        "radius",
    )


def vector_queries(lines: DataFrame, prefix: str = "vectors_d8_", dims: int = 8) -> DataFrame:
    """N-D workloads as ``query_id, workload, line_no, center, radius``."""
    q = parse_workload(lines.where(F.col("workload").startswith(prefix)), dims=dims)
    return q.select("workload", "query_id", "line_no", "center", "radius")
