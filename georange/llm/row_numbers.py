"""Numbers that tell a table's rows apart in every pass over it."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_ROW_BITS = 40


def number_rows(docs: DataFrame, name: str) -> DataFrame:
    """``docs`` with a unique bigint column ``name`` that is the same whenever the rows are read again.

    Spark deals files out to tasks by the number of cores it has at the moment,
    so numbers that depend on partitions change when an executor is lost.  Rows
    of Parquet files are numbered by file and place in it instead; the names of
    the files pass through the driver.  Rows from elsewhere are numbered once
    and written with their numbers to the checkpoint folder.
    """
    file = F.col("_metadata.file_path")
    try:
        placed = docs.select("*", file.alias("_file"), F.col("_metadata.row_index").alias(name))
        files = docs.select(file.alias("f")).distinct().collect()
    except AnalysisException:
        return docs.withColumn(name, F.monotonically_increasing_id()).checkpoint()
    numbered = [(f, i << _ROW_BITS) for i, f in enumerate(sorted(r.f for r in files))]
    starts = docs.sparkSession.createDataFrame(numbered, "_file string, _start bigint")
    joined = placed.join(F.broadcast(starts), "_file")
    return joined.select(*[F.col(f"`{c}`") for c in docs.columns], (F.col("_start") + F.col(f"`{name}`")).alias(name))
