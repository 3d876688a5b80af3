"""Points stored in spatially compact blocks, so that a disc reads only the blocks it can touch.

The blocks are the leaves of a k-d tree that is fitted to a bounded sample: each
cut halves the wider side of its part at the median.  Cuts compare both
coordinates and then a hash of the point's id, so even points that share one
place are divided evenly.  The store keeps every block's rectangle next to the
points; a query reads that small table first and then only the files of the
blocks within its reach.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from georange.functions.draws import uniform
from georange.functions.parsing import is_finite
from georange.operators.answers import points_in_disc
from georange.sources.sinks import SUCCESS, HadoopFS, commit_folder, is_written, staging_folder

_TREE = "array<struct<axis: int, cut: array<double>, low: int, high: int>>"


def _fit_tree(sample: list[tuple[float, float, float]], blocks: int) -> tuple[list[dict], int]:
    """Nodes of a k-d tree with ``blocks`` leaves, the root first, and its depth; block b is child -b - 1."""
    nodes: list[dict] = []

    def grow(rows, first: int, count: int) -> tuple[int, int]:
        if count == 1:
            return -first - 1, 0
        sides = [max(v) - min(v) for v in (list(zip(*rows))[:2] if rows else [(0.0,), (0.0,)])]
        axis = int(sides[1] > sides[0])
        keys = sorted((r[axis], r[1 - axis], r[2]) for r in rows)
        below = count // 2
        place = len(keys) * below // count
        node = {"axis": axis, "cut": list(keys[place]) if keys else [0.0, 0.0, 0.0]}
        nodes.append(node)
        number = len(nodes) - 1
        back = (lambda k: (k[1], k[0], k[2])) if axis else (lambda k: k)
        node["low"], left = grow([back(k) for k in keys[:place]], first, below)
        node["high"], right = grow([back(k) for k in keys[place:]], first + below, count - below)
        return number, 1 + max(left, right)

    _, depth = grow(sample, 0, blocks)
    return nodes, depth


def with_blocks(points: DataFrame, blocks: int = 64, sample_per_block: int = 1000, seed: int = 5) -> DataFrame:
    """``points`` with the number of their ``block``, from 0 to ``blocks`` - 1.

    Points without finite coordinates get a null block.  The tree is fitted to
    about ``sample_per_block`` points for each block, or to all points if they
    are fewer; then no block holds more than its even share, rounded up.  From
    a sample of the default size, a block of twice its share is all but
    impossible.
    """
    if blocks < 1:
        raise ValueError(f"blocks must be at least 1, got {blocks}")
    x, y, tie = F.col("x"), F.col("y"), uniform(seed, "tie", F.col("point_id"))
    placed = is_finite(x) & is_finite(y)
    share = blocks * sample_per_block / max(points.where(placed).count(), 1)
    chosen = points.where(placed & (uniform(seed, "block-sample", F.col("point_id")) < F.lit(share)))
    nodes, depth = _fit_tree([tuple(r) for r in chosen.select("x", "y", tie).collect()], blocks)
    if not depth:
        return points.withColumn("block", F.when(placed, F.lit(0)))
    tree = F.from_json(F.lit(json.dumps(nodes)), _TREE)

    def step(place: Column, _: Column) -> Column:
        node = F.get(tree, place)
        key = F.when(node.axis == 0, F.array(x, y, tie)).otherwise(F.array(y, x, tie))
        return F.when(place < 0, place).when(key < node.cut, node.low).otherwise(node.high)

    leaf = F.aggregate(F.sequence(F.lit(1), F.lit(depth)), F.lit(0), step)
    return points.withColumn("block", F.when(placed, -leaf - 1))


def write_point_store(points: DataFrame, store: str, blocks: int = 64, rows_per_file: int = 5_000_000, origin: str | None = None) -> bool:
    """Write ``points`` as a store of ``blocks`` blocks; a store that is already committed is left alone.

    One made from another ``origin`` is an error, as in :func:`georange.sources.sinks.write_table`.

    ``store/points`` has one folder for each block, in files of about
    ``rows_per_file`` rows, ``store/blocks`` their rectangles and sizes, and
    ``store/columns`` the columns without rows.
    """
    spark = points.sparkSession
    fs = HadoopFS(spark)
    if is_written(fs, store, origin):
        return False
    files = 1 + points.count() // (blocks * rows_per_file)
    part = F.pmod(F.xxhash64("point_id"), F.lit(files))
    staged = staging_folder(store)
    try:
        with_blocks(points, blocks).repartition("block", part).write.partitionBy("block").parquet(f"{staged}/points")
        # Without rows there are no block folders to learn the columns from.
        points.withColumn("block", F.lit(0)).limit(0).write.parquet(f"{staged}/columns")
        rectangles = stored_points(spark, staged).where("block is not null").groupBy("block").agg(
            F.min("x").alias("min_x"), F.max("x").alias("max_x"), F.min("y").alias("min_y"), F.max("y").alias("max_y"),
            F.count(F.lit(1)).alias("points"),
        )
        rectangles.coalesce(1).write.parquet(f"{staged}/blocks")
        if origin:
            fs.touch(f"{staged}/_origin-{origin}")
        fs.touch(f"{staged}/{SUCCESS}")
        return commit_folder(fs, staged, store)
    finally:
        if fs.exists(staged):
            fs.delete_own(staged)


def stored_blocks(spark: SparkSession, store: str) -> DataFrame:
    """``block, min_x, max_x, min_y, max_y, points`` of every block that holds points."""
    return spark.read.parquet(f"{store}/blocks")


def stored_points(spark: SparkSession, store: str, blocks: list[int] | None = None) -> DataFrame:
    """The points of a store with their ``block``: all of them, or those of some blocks, whose folders alone are read."""
    columns = spark.read.parquet(f"{store}/columns").schema
    if blocks is not None and not blocks:
        return spark.createDataFrame([], columns)
    root = f"{store}/points"
    places = [root] if blocks is None else [f"{root}/block={b}" for b in blocks]
    return spark.read.schema(columns).option("basePath", root).parquet(*places)


def blocks_near(blocks: DataFrame, cx: float | Column, cy: float | Column, radius: float | Column) -> DataFrame:
    """The blocks whose rectangles an open disc touches."""
    gaps = [
        F.greatest(F.col(f"min_{axis}") - c, c - F.col(f"max_{axis}"), F.lit(0.0))
        for axis, c in (("x", F.lit(cx)), ("y", F.lit(cy)))
    ]
    return blocks.where(F.lit(radius) > F.sqrt(gaps[0] * gaps[0] + gaps[1] * gaps[1]))


def stored_points_in_disc(spark: SparkSession, store: str, cx: float, cy: float, radius: float) -> DataFrame:
    """The stored points strictly inside one disc, read from the blocks that it touches and no others."""
    near = [r.block for r in blocks_near(stored_blocks(spark, store), cx, cy, radius).select("block").collect()]
    return points_in_disc(stored_points(spark, store, near), cx, cy, radius)
