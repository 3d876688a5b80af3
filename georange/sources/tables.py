"""Explicit schemas of the raw tables and a reader that applies them.

Every scan names its schema up front: no inference pass over the data, and a
file whose columns drift fails at read time instead of deep inside a job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

INCIDENTS_SCHEMA = T.StructType(
    [
        T.StructField("record_id", T.LongType()),
        T.StructField("case_number", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("updated_on", T.StringType()),
        T.StructField("x_coordinate", T.IntegerType()),
        T.StructField("y_coordinate", T.IntegerType()),
        T.StructField("beat", T.StringType()),
        T.StructField("district", T.StringType()),
        T.StructField("primary_type", T.StringType()),
        T.StructField("description", T.StringType()),
    ]
)

# The same ten columns, every one as delivered text (header CSV origin).
INCIDENTS_TEXT_SCHEMA = T.StructType(
    [T.StructField(f.name, T.StringType()) for f in INCIDENTS_SCHEMA.fields]
)

# Telecom activity: eight named columns of the tab-separated delivery.
ACTIVITY_SCHEMA = T.StructType(
    [
        T.StructField("square_id", T.IntegerType()),
        T.StructField("time_interval", T.LongType()),
        T.StructField("country_code", T.IntegerType()),
        T.StructField("smsin", T.DoubleType()),
        T.StructField("smsout", T.DoubleType()),
        T.StructField("callin", T.DoubleType()),
        T.StructField("callout", T.DoubleType()),
        T.StructField("internet_traffic", T.DoubleType()),
    ]
)

ACTIVITY_MEASURES = ["smsin", "smsout", "callin", "callout", "internet_traffic"]

GRID_CELLS_SCHEMA = T.StructType(
    [
        T.StructField("cell_id", T.IntegerType()),
        T.StructField("x", T.DoubleType()),
        T.StructField("y", T.DoubleType()),
    ]
)

MEASURED_POINTS_SCHEMA = T.StructType(
    [
        T.StructField("point_id", T.LongType()),
        T.StructField("x", T.DoubleType()),
        T.StructField("y", T.DoubleType()),
        T.StructField("update_in_days", T.DoubleType()),
    ]
)

VECTOR_POINTS_SCHEMA = T.StructType(
    [
        T.StructField("point_id", T.LongType()),
        T.StructField("scaled_open", T.ArrayType(T.DoubleType())),
    ]
)

WORKLOAD_LINES_SCHEMA = T.StructType(
    [
        T.StructField("query_id", T.LongType()),
        T.StructField("workload", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

ANSWERED_QUERIES_SCHEMA = T.StructType(
    [
        T.StructField("answer_id", T.LongType()),
        T.StructField("workload", T.StringType()),
        T.StructField("cx", T.DoubleType()),
        T.StructField("cy", T.DoubleType()),
        T.StructField("radius", T.DoubleType()),
        T.StructField("count", T.LongType()),
        T.StructField("avg", T.DoubleType()),
    ]
)

SCHEMAS = {
    "incidents": INCIDENTS_SCHEMA,
    "activity": ACTIVITY_SCHEMA,
    "grid_cells": GRID_CELLS_SCHEMA,
    "measured_points": MEASURED_POINTS_SCHEMA,
    "vector_points": VECTOR_POINTS_SCHEMA,
    "workload_lines": WORKLOAD_LINES_SCHEMA,
    "answered_queries": ANSWERED_QUERIES_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` inside a folder of ``<name>.parquet`` tables."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one raw table from a folder of Parquet tables with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))
