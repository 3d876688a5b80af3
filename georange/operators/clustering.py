"""K-means fitting, nearest-centre assignment and clustering scores.

Fitting uses MLlib's distributed k-means.  Everything after the fit works from
the centres as plain numbers: assignment is one native expression (the minimum
of ``(distance, cluster)`` structs, so ties go to the lowest cluster id), and
scores are single aggregates.  The input is never collected.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from georange.functions.geometry import euclidean_distance


def nearest_center(features: Sequence[Column], centers: Sequence[Sequence[float]]) -> Column:
    """Struct ``(distance, cluster)`` of the nearest centre; ties go to the lowest id."""
    if not centers:
        raise ValueError("at least one centre is required")
    options = []
    for j, c in enumerate(centers):
        if len(c) != len(features):
            raise ValueError(f"centre {j} has {len(c)} values, features have {len(features)}")
        dist = euclidean_distance(list(features), [F.lit(float(v)) for v in c])
        options.append(F.struct(dist.alias("distance"), F.lit(j).alias("cluster")))
    return options[0] if len(options) == 1 else F.array_min(F.array(*options))


def assign_clusters(
    df: DataFrame, features: Sequence[str], centers: Sequence[Sequence[float]]
) -> DataFrame:
    """Append ``cluster`` and ``distance`` (to the nearest centre) to every row."""
    best = nearest_center([F.col(c) for c in features], centers)
    return df.withColumn("_nc", best).select(
        *df.columns, F.col("_nc.cluster").alias("cluster"), F.col("_nc.distance").alias("distance")
    )


def wssse(df: DataFrame, features: Sequence[str], centers: Sequence[Sequence[float]]) -> DataFrame:
    """``rows, wssse``: sum of squared distances to the nearest centre."""
    a = assign_clusters(df, features, centers)
    return a.agg(F.count(F.lit(1)).alias("rows"), F.sum(F.col("distance") * F.col("distance")).alias("wssse"))


def mean_centroid_distance(df: DataFrame, features: Sequence[str], centers: Sequence[Sequence[float]]) -> DataFrame:
    """``rows, score``: mean (unsquared) distance to the nearest centre."""
    a = assign_clusters(df, features, centers)
    return a.agg(F.count(F.lit(1)).alias("rows"), F.avg("distance").alias("score"))


def feature_vector(df: DataFrame, features: Sequence[str], out: str = "features") -> DataFrame:
    """Add an MLlib vector column built from scalar columns (MLlib boundary only)."""
    from pyspark.ml.functions import array_to_vector

    return df.withColumn(out, array_to_vector(F.array(*[F.col(c).cast("double") for c in features])))


def fit_kmeans(
    df: DataFrame,
    features: Sequence[str],
    k: int = 5,
    seed: int = 1,
    max_iter: int = 20,
    tol: float = 1e-4,
) -> list[list[float]]:
    """Fit MLlib k-means on scalar feature columns and return its centres.

    MLlib may return fewer than ``k`` centres when the data has fewer distinct
    points; only those are returned.
    """
    from pyspark.ml.clustering import KMeans

    data = feature_vector(df.select(*features), features)
    model = KMeans(k=k, seed=seed, maxIter=max_iter, tol=tol, featuresCol="features").fit(data)
    return [list(map(float, c)) for c in model.clusterCenters()]


def cluster_summary(df: DataFrame, features: Sequence[str], centers: Sequence[Sequence[float]]) -> DataFrame:
    """Per non-empty cluster: ``center`` (mean of its rows), ``size`` and ``wssse`` about that mean.

    Rows are routed to their nearest given centre; a first aggregate gives each
    cluster's mean (k rows reach the driver), a second sums squared distances
    to those means, so no cancellation-prone ``sum(x^2) - n*m^2`` is used.
    """
    a = assign_clusters(df, features, centers)
    means = a.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("size"), *[F.avg(f).alias(f"_m{i}") for i, f in enumerate(features)]
    ).collect()
    if not means:
        return df.sparkSession.createDataFrame([], "cluster int, center array<double>, size long, wssse double")
    sq = None
    for i, f in enumerate(features):
        m = None
        for r in means:
            v = F.lit(float(r[f"_m{i}"]))
            m = F.when(F.col("cluster") == r["cluster"], v) if m is None else m.when(F.col("cluster") == r["cluster"], v)
        term = (F.col(f) - m) * (F.col(f) - m)
        sq = term if sq is None else sq + term
    spread = a.groupBy("cluster").agg(F.sum(sq).alias("wssse"))
    table = df.sparkSession.createDataFrame(
        [(int(r["cluster"]), [float(r[f"_m{i}"]) for i in range(len(features))], int(r["size"])) for r in means],
        "cluster int, center array<double>, size long",
    )
    return table.join(spread, on="cluster", how="inner")


def kmeans_sweep(
    df: DataFrame,
    features: Sequence[str],
    ks: Sequence[int] = tuple(range(30, 101, 10)),
    seed: int = 1,
    max_iter: int = 20,
    tol: float = 1e-6,
    restarts: int = 1,
) -> DataFrame:
    """Per k: the mean centroid distance of the best of ``restarts`` fits.

    Equal feature rows are counted first and fitted once with that weight; the
    counts are checkpointed, so no fit reads the input again.
    """
    from georange.session import shared_root

    spark = df.sparkSession
    shared_root(spark)
    counts = df.groupBy(*features).agg(F.count(F.lit(1)).cast("double").alias("_weight"))
    data = feature_vector(counts, features).checkpoint(eager=True)
    total = F.sum("_weight")
    from pyspark.ml.clustering import KMeans

    rows = []
    for k in ks:
        best = None
        for r in range(restarts):
            model = KMeans(k=k, seed=seed + r, maxIter=max_iter, tol=tol, weightCol="_weight").fit(data)
            cost = model.summary.trainingCost
            if best is None or cost < best[0]:
                best = (cost, [list(map(float, c)) for c in model.clusterCenters()])
        assigned = assign_clusters(data, features, best[1])
        score = assigned.agg((F.sum(F.col("distance") * F.col("_weight")) / total).alias("score"), total.alias("rows")).first()
        rows.append((int(k), len(best[1]), float(best[0]), float(score["score"]), int(score["rows"])))
    return spark.createDataFrame(rows, "k int, centers int, wssse double, mean_distance double, rows long")


def label_counts(assigned: DataFrame, label: str) -> DataFrame:
    """Cluster x label contingency table: ``cluster, label, count``."""
    return assigned.groupBy("cluster", F.col(label).alias("label")).agg(F.count(F.lit(1)).alias("count"))


def label_report(counts: DataFrame) -> DataFrame:
    """Fixed-width lines (cluster in 1, label in 18, count in 8) ordered by cluster, label.

    The contingency table is small (clusters x labels), so ranking it in one
    ordered window is cheap.
    """
    from pyspark.sql import Window

    label = F.coalesce(F.col("label"), F.lit("null"))
    line = F.format_string("%1s%18s%8s", F.col("cluster").cast("string"), label, F.col("count").cast("string"))
    w = Window.orderBy(F.col("cluster").asc(), F.col("label").asc_nulls_first())
    return counts.select(F.row_number().over(w).cast("long").alias("position"), line.alias("line"))
