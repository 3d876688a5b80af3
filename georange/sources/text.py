"""Delimited-text scans with explicit schemas.

The raw deliveries are text: header CSV (incidents, grids, prepared points),
headerless CSV (answer lines), tab-separated activity and workload files of
``c1,...,cd,radius`` lines.  Every reader names its schema, so no inference
pass runs over the data.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from georange.functions.parsing import strip_ws
from georange.sources.tables import ACTIVITY_SCHEMA


# An unquoted empty field is a missing value, a quoted "" an empty string.  By
# default Spark reads both as null; a null marker that never occurs in text
# keeps the two apart.
_NO_NULL_MARKER = "\u0000"


def csv_header_scan(
    spark: SparkSession, path: str, columns: Sequence[str] | None = None, multi_line: bool = True
) -> DataFrame:
    """Header CSV with every column read as text; ``columns`` picks some by their header names.

    A missing column is an error.  Quotes inside quoted fields are doubled, and
    such fields may hold line breaks; files known to have none can be read in
    parallel pieces with ``multi_line=False``.
    """
    reader = spark.read.option("header", "true").option("inferSchema", "false").option("mode", "PERMISSIVE")
    reader = reader.option("nullValue", _NO_NULL_MARKER).option("escape", '"').option("multiLine", multi_line)
    rows = reader.csv(path)
    return rows if columns is None else rows.select(*[f"`{c}`" for c in columns])


def csv_inferred_scan(spark: SparkSession, path: str, header: bool = True) -> DataFrame:
    """CSV with column types inferred by an extra pass over the file (exploration only;
    jobs use declared schemas)."""
    return spark.read.option("header", str(header).lower()).option("inferSchema", "true").csv(path)


def parquet_vector_scan(spark: SparkSession, path: str, col: str = "scaled_open") -> DataFrame:
    """Parquet table whose vector column may be an MLlib vector or an array; always an array."""
    from pyspark.ml.functions import vector_to_array
    from pyspark.ml.linalg import VectorUDT

    df = spark.read.parquet(path)
    if isinstance(df.schema[col].dataType, VectorUDT):
        df = df.withColumn(col, vector_to_array(F.col(col)))
    return df.withColumn(col, F.col(col).cast("array<double>"))


def csv_typed_scan(spark: SparkSession, path: str, schema: T.StructType, header: bool = True) -> DataFrame:
    """CSV read with a declared schema; malformed fields become null."""
    return spark.read.option("header", str(header).lower()).option("mode", "PERMISSIVE").schema(schema).csv(path)


def csv_positional_scan(spark: SparkSession, path: str, names: Sequence[str], types: Sequence[T.DataType] | None = None) -> DataFrame:
    """Headerless CSV whose columns are named by position."""
    types = types or [T.StringType()] * len(names)
    schema = T.StructType([T.StructField(n, t) for n, t in zip(names, types)])
    return spark.read.option("header", "false").schema(schema).csv(path)


def tsv_activity_scan(spark: SparkSession, path: str) -> DataFrame:
    """Tab-separated activity delivery with its eight named, typed columns."""
    return spark.read.option("sep", "\t").option("header", "false").schema(ACTIVITY_SCHEMA).csv(path)


def workload_text_scan(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Workload files as ``workload, line_no, line, query_id`` rows.

    The workload is named after each file's parent folder.  ``line_no`` is the
    1-based position of the line in its file and ``query_id`` a stable id made
    from the file path and line number, so rereading gives the same ids.  Line
    numbering needs each file read as one split: workload files are bounded by
    the workload size, not by the data volume.  Folders are searched at any depth.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    raw = spark.read.option("recursiveFileLookup", "true").text(paths).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
    )
    # Within one split ids grow with line order; splits of a file are ordered
    # by their start offset.
    per_file = raw.withColumn("_pos", F.monotonically_increasing_id())
    from pyspark.sql import Window

    w = Window.partitionBy("_file").orderBy("_block", "_pos")
    numbered = per_file.withColumn("line_no", F.row_number().over(w).cast("long"))
    folder = F.element_at(F.split(F.col("_file"), "/"), -2)
    return numbered.select(
        F.xxhash64("_file", "line_no").alias("query_id"),
        F.url_decode(F.replace(folder, F.lit("+"), F.lit("%2B"))).alias("workload"),
        "line_no",
        "line",
    )


def _answer_line_fields(spark: SparkSession, path: str) -> DataFrame:
    """Each line with its first four fields as numbers, and whether all of them are."""
    fields = F.split("value", ",")
    types = {"cx": "double", "cy": "double", "radius": "double", "count": "long"}
    row = F.struct(*[strip_ws(F.get(fields, i)).try_cast(t).alias(n) for i, (n, t) in enumerate(types.items())])
    read = spark.read.text(path).select("value", row.alias("row"))
    known = [F.col(f"row.{n}").isNotNull() & ~F.isnan(F.col(f"row.{n}").cast("double")) for n in types]
    return read.withColumn("known", reduce(and_, known))


def answer_lines_scan(spark: SparkSession, path: str) -> DataFrame:
    """Headerless answer lines ``cx,cy,radius,count``; later fields (an average) are ignored.

    Lines whose first four fields are not numbers are left out; see
    :func:`rejected_answer_lines`.
    """
    return _answer_line_fields(spark, path).where("known").select("row.*")


def rejected_answer_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines that :func:`answer_lines_scan` leaves out, as ``line``; empty lines are none."""
    return _answer_line_fields(spark, path).where("not known and value != ''").select(F.col("value").alias("line"))
