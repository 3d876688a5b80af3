"""Vectors stored in the leaves of a k-d tree, so that balls and boxes are counted from few of them.

A tree over all dimensions is fitted to a bounded sample.  Every leaf's rows lie
in a folder of their own, next to a small table of the leaves' sizes and smallest
boxes.  A leaf wholly inside a query's ball or box counts as a whole; vectors are
read and tested only for leaves on its edge.  The distance to a box's nearest or
farthest place is computed exactly as the distance to a vector, and rounding
keeps their order, so the counts are exact.
"""

from __future__ import annotations

import heapq
import json

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from georange.functions.draws import uniform
from georange.functions.geometry import array_elements, euclidean_distance, finite_vector, in_closed_box
from georange.functions.parsing import is_finite
from georange.operators.vectors import usable_vectors
from georange.sources.sinks import SUCCESS, HadoopFS, commit_folder, is_written, staging_folder

_TREE = "array<struct<axis: int, cut: double, low: int>>"


def fit_tree(sample: np.ndarray, leaves: int) -> tuple[list[dict], int]:
    """Nodes of a k-d tree with up to ``leaves`` leaves, the root first, and its depth.

    The fullest part is halved next, across its widest dimension.  Vectors below
    the cut go to node ``low``, others to the node after it; leaves have none.
    Equal vectors stay together, so a part that holds only one vector is a leaf.
    """
    nodes = [{"axis": 0, "cut": 0.0, "low": None}]
    depths, waiting = [0], [(-len(sample), 0, np.arange(len(sample)))]
    while waiting and len(nodes) < 2 * leaves - 1:
        _, at, rows = heapq.heappop(waiting)
        if len(rows) < 2:
            continue
        axis = int(np.argmax(np.ptp(sample[rows], axis=0)))
        x = sample[rows, axis]
        if x.min() == x.max():
            continue
        cut = np.partition(x, len(x) // 2)[len(x) // 2]
        if cut == x.min():
            cut = x[x > cut].min()
        nodes[at] = {"axis": axis, "cut": float(cut), "low": len(nodes)}
        for part in (x < cut, x >= cut):
            heapq.heappush(waiting, (-int(part.sum()), len(nodes), rows[part]))
            nodes.append({"axis": 0, "cut": 0.0, "low": None})
            depths.append(depths[at] + 1)
    return nodes, max(depths)


def _leaf(vector: Column, nodes: list[dict], depth: int) -> Column:
    tree = F.from_json(F.lit(json.dumps(nodes)), _TREE)

    def step(place: Column, _: Column) -> Column:
        node = F.get(tree, place)
        return F.when(node.low.isNull(), place).otherwise(node.low + (F.get(vector, node.axis) >= node.cut).cast("int"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(depth)), F.lit(0), step) if depth else F.lit(0)


def write_vector_store(
    points: DataFrame, store: str, leaves: int = 256, col: str = "scaled_open", d: int = 8,
    sample_per_leaf: int = 100, rows_per_file: int = 5_000_000, origin: str | None = None,
) -> bool:
    """Write the usable vectors of ``points`` as ``point_id, vector`` in up to ``leaves`` leaves.

    The tree is fitted to about ``sample_per_leaf`` vectors for each leaf.  A
    store that is committed is left alone; one made from another ``origin`` is
    an error, as in :func:`georange.sources.sinks.write_table`.
    """
    if leaves < 1:
        raise ValueError(f"leaves must be at least 1, got {leaves}")
    spark = points.sparkSession
    fs = HadoopFS(spark)
    if is_written(fs, store, origin):
        return False
    vectors = usable_vectors(points, col, d).select("point_id", F.col(col).alias("vector"))
    total = vectors.count()
    chosen = vectors.where(uniform(7, "leaf-sample", F.col("point_id")) < F.lit(leaves * sample_per_leaf / max(total, 1)))
    sample = np.array([r.vector for r in chosen.select("vector").collect()], float).reshape(-1, d)
    placed = vectors.withColumn("leaf", _leaf(F.col("vector"), *fit_tree(sample, leaves)))
    part = F.pmod(F.xxhash64("point_id"), F.lit(1 + total // (leaves * rows_per_file)))
    staged = staging_folder(store)
    try:
        placed.repartition("leaf", part).write.partitionBy("leaf").parquet(f"{staged}/vectors")
        # Without rows there are no leaf folders to learn the columns from.
        placed.limit(0).write.parquet(f"{staged}/columns")
        e = array_elements(F.col("vector"), d)
        boxes = stored_vectors(spark, staged).groupBy("leaf").agg(
            F.count(F.lit(1)).alias("vectors"), F.array(*map(F.min, e)).alias("low"), F.array(*map(F.max, e)).alias("high")
        )
        boxes.coalesce(1).write.parquet(f"{staged}/leaves")
        if origin:
            fs.touch(f"{staged}/_origin-{origin}")
        fs.touch(f"{staged}/{SUCCESS}")
        return commit_folder(fs, staged, store)
    finally:
        if fs.exists(staged):
            fs.delete_own(staged)


def is_vector_store(spark: SparkSession, path: str) -> bool:
    return HadoopFS(spark).exists(f"{path.rstrip('/')}/leaves")


def stored_vectors(spark: SparkSession, store: str, leaves: list[int] | None = None) -> DataFrame:
    """``point_id, vector, leaf`` of all leaves, or of some, whose folders alone are read."""
    columns = spark.read.parquet(f"{store}/columns").schema
    if leaves is not None and not leaves:
        return spark.createDataFrame([], columns)
    root = f"{store}/vectors"
    places = [root] if leaves is None else [f"{root}/leaf={n}" for n in leaves]
    return spark.read.schema(columns).option("basePath", root).parquet(*places)


def stored_counts(
    spark: SparkSession, store: str, queries: DataFrame, shape: str = "ball", d: int = 8,
    broadcast_bytes: int = 256 << 20, salts: int = 16,
) -> DataFrame:
    """``queries`` with the ``count`` of stored vectors inside, and how many of all were ``tested`` one by one.

    ``shape`` is ``ball`` or ``box`` (``radius`` is then the half-width); both are
    closed.  Queries with a malformed centre or radius count none.  Queries on
    the edge of leaves are broadcast up to ``broadcast_bytes``; more are shuffled,
    every leaf in ``salts`` parts.
    """
    if shape not in ("ball", "box"):
        raise ValueError(f"shape must be 'ball' or 'box', got {shape!r}")
    c, r = array_elements(F.col("_qc"), d), F.col("_qr")
    low, high = array_elements(F.col("low"), d), array_elements(F.col("high"), d)
    if shape == "ball":
        zero = [F.lit(0.0)] * d
        near = euclidean_distance([F.greatest(a - x, x - b, F.lit(0.0)) for a, b, x in zip(low, high, c)], zero)
        far = euclidean_distance([F.greatest(F.abs(a - x), F.abs(b - x)) for a, b, x in zip(low, high, c)], zero)
        touched, inside = near <= r, far <= r
    else:
        touched = F.lit(True)
        for a, b, x in zip(low, high, c):
            touched = touched & (b >= x - r) & (a <= x + r)
        inside = in_closed_box(low, c, r) & in_closed_box(high, c, r)
    asked = queries.where(finite_vector(F.col("center"), d) & is_finite(F.col("radius")) & (F.col("radius") >= 0))
    asked = asked.select("query_id", F.col("center").alias("_qc"), F.col("radius").alias("_qr"))
    # One row for each leaf, whose number is a parameter of the store: small enough to meet every query.
    pairs = asked.join(F.broadcast(spark.read.parquet(f"{store}/leaves")), touched).withColumn("_inside", inside)
    whole = pairs.groupBy("query_id").agg(
        F.sum(F.when(F.col("_inside"), F.col("vectors")).otherwise(0)).alias("_n"),
        F.sum(F.when(F.col("_inside"), 0).otherwise(F.col("vectors"))).alias("_tested"),
    )
    edge = pairs.where(~F.col("_inside")).select("query_id", "leaf", "_qc", "_qr")
    open_leaves = {row.leaf: row["count"] for row in edge.groupBy("leaf").count().collect()}
    vectors, on = stored_vectors(spark, store, sorted(open_leaves)).select("leaf", "vector"), ["leaf"]
    if sum(open_leaves.values()) * (8 * d + 64) <= broadcast_bytes:
        edge = F.broadcast(edge)
    else:
        vectors = vectors.withColumn("_salt", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(salts)).cast("int"))
        edge, on = edge.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1)))), ["leaf", "_salt"]
    v = array_elements(F.col("vector"), d)
    fits = euclidean_distance(v, c) <= r if shape == "ball" else in_closed_box(v, c, r)
    single = vectors.join(edge, on).where(fits).groupBy("query_id").agg(F.count(F.lit(1)).alias("_n"), F.lit(0).cast("long").alias("_tested"))
    found = whole.unionByName(single).groupBy("query_id").agg(F.sum("_n").alias("_n"), F.sum("_tested").alias("_tested"))
    total = [F.coalesce(F.col(f), F.lit(0)).cast("long").alias(n) for f, n in (("_n", "count"), ("_tested", "tested"))]
    return queries.join(found, "query_id", "left").select(*queries.columns, *total)
