"""Shards of equal row counts along a Hilbert curve over metadata columns.

Rows close in every chosen column lie close on the curve, so each shard (and
each file in it) covers a small box of values and readers can skip most files
for a filter on any of the columns.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters of a string, after the prefix that all values share, that decide its level.
_LETTERS = 7


def _ranks(rows: DataFrame, columns: list[str]) -> list[Column]:
    """Each column as a number in the same order; strings by the first bytes in which they differ."""
    strings = [c for c in columns if dict(rows.dtypes)[c] == "string"]
    ends = rows.agg(*[f(F.col(f"`{c}`")).alias(f"{i}{f.__name__}") for i, c in enumerate(strings) for f in (F.min, F.max)]).first() if strings else ()
    skip = {}
    for i, c in enumerate(strings):
        low, high = ends[2 * i], ends[2 * i + 1]
        same = next((n for n, (a, b) in enumerate(zip(low or "", high or "")) if a != b), min(len(low or ""), len(high or "")))
        skip[c] = len((low or "")[:same].encode())
    out = []
    for c in columns:
        column = F.col(f"`{c}`")
        if c in skip:
            bytes_ = F.substring(F.encode(column, "UTF-8"), skip[c] + 1, _LETTERS)
            column = F.conv(F.rpad(F.hex(bytes_), 2 * _LETTERS, "0"), 16, 10)
        out.append(column.cast("double"))
    return out


def hilbert_index(levels: list[Column], bits: int) -> Column:
    """Position on the Hilbert curve of points with integer coordinates below ``2 ** bits``."""

    @F.arrow_udf("bigint")
    def position(*axes: pa.Array) -> pa.Array:
        x = [a.to_numpy(zero_copy_only=False).astype(np.int64) for a in axes]
        for bit in range(bits - 1, 0, -1):  # undo the rotations of each level, from the coarsest
            low = (1 << bit) - 1
            for i in range(len(x)):
                turned = (x[i] >> bit) & 1 == 1
                swap = np.where(turned, 0, (x[0] ^ x[i]) & low)
                x[0] = np.where(turned, x[0] ^ low, x[0] ^ swap)
                x[i] = x[i] ^ swap if i else x[0]
        for i in range(1, len(x)):  # Gray code
            x[i] = x[i] ^ x[i - 1]
        flip = np.zeros_like(x[0])
        for bit in range(bits - 1, 0, -1):
            flip ^= np.where((x[-1] >> bit) & 1 == 1, (1 << bit) - 1, 0)
        index = np.zeros_like(x[0])
        for bit in range(bits - 1, -1, -1):
            for axis in x:
                index = index << 1 | ((axis ^ flip) >> bit) & 1
        return pa.array(index)

    return position(*levels)


def assign_shards(
    rows: DataFrame, dimensions: list[str], shards: int, tie: list[str], bits: int = 5, accuracy: int = 1_000
) -> DataFrame:
    """``rows`` in curve order with the columns curve, shard and slot.

    Shards 0 to ``shards - 1`` have row counts at most one apart; slots count
    from 0 without gaps in each.  Every dimension (numbers or strings) is cut at
    its quantiles into at most ``2 ** bits`` levels; null is the lowest level.
    Rows at one curve position are ordered by the ``tie`` columns and, if those
    repeat, by their place in the input, so a crowded position is split over
    tasks and shards.  Columns named curve, shard or slot are replaced.

    The ordered rows are checkpointed once; pass only columns that are needed.
    """
    ranks = _ranks(rows, dimensions)
    steps = [i / 2**bits for i in range(1, 2**bits)]
    cuts = rows.agg(*[F.percentile_approx(r, steps, accuracy).alias(f"c{i}") for i, r in enumerate(ranks)]).first()
    levels = [
        F.coalesce(sum((r > v).cast("int") for v in sorted(set(c or []))) + F.lit(0), F.lit(0)).cast("int")
        for r, c in zip(ranks, cuts)
    ]
    keyed = rows.drop("curve", "shard", "slot").withColumn("curve", hilbert_index(levels, bits))
    order = ["curve", *[f"`{c}`" for c in tie], "slot"]
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = (
        keyed.withColumn("slot", F.monotonically_increasing_id())
        .repartitionByRange(parts, *order)
        .sortWithinPartitions(*order)
        .withColumn("shard", F.spark_partition_id())
        .withColumn("slot", F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1))
        .checkpoint()
    )
    counts = sorted(ordered.groupBy("shard").count().collect())  # one row for each partition
    total = sum(n for _, n in counts)
    before, at = {}, 0
    for part, n in counts:
        before[part] = at
        at += n
    first = F.lit(0).cast("long")
    if before:
        first = F.element_at(F.create_map(*[F.lit(x) for part, n in before.items() for x in (part, n)]), F.col("shard")).cast("long")
    place = ordered.withColumn("slot", first + F.col("slot"))
    place = place.withColumn("shard", F.expr(f"slot * {shards} div {max(total, 1)}").cast("int"))
    return place.withColumn("slot", F.col("slot") - F.expr(f"(shard * {total}L + {shards - 1}) div {shards}"))


def write_shards(assigned: DataFrame, path: str) -> None:
    """Write one folder of Parquet for each shard, in curve order inside its files."""
    assigned.repartition("shard").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
