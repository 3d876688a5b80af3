"""Model reports: training summaries, validated fits, hold-out metrics and per-cluster scores.

Parameter selection works on sufficient statistics: the moments of the
training and validation parts come from one grouped aggregate, and the
validation error of every candidate setting is computed from the validation
moments, so the data is read once however large the parameter grid is.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from georange.operators.regression import (
    Moments,
    grouped_moments,
    predict,
    regression_metrics,
    solve_elastic_net,
    split_by_key,
)


def _mse(m: Moments, coef: Sequence[float], intercept: float) -> float:
    var_r = m.var_y
    d = len(coef)
    for i in range(d):
        var_r -= 2 * coef[i] * m.cxy[i]
        for j in range(d):
            var_r += coef[i] * coef[j] * m.cov[i][j]
    bias = m.my - intercept - sum(coef[i] * m.mx[i] for i in range(d))
    return max(var_r, 0.0) + bias * bias


def _pooled(a: Moments, b: Moments) -> Moments:
    """Moments of the union of two disjoint parts (parallel-axis combination)."""
    n = a.n + b.n
    fa, fb = a.n / n, b.n / n
    d = len(a.mx)
    mx = [fa * a.mx[i] + fb * b.mx[i] for i in range(d)]
    my = fa * a.my + fb * b.my
    dx = [a.mx[i] - b.mx[i] for i in range(d)]
    dy = a.my - b.my
    cov = [[fa * a.cov[i][j] + fb * b.cov[i][j] + fa * fb * dx[i] * dx[j] for j in range(d)] for i in range(d)]
    cxy = [fa * a.cxy[i] + fb * b.cxy[i] + fa * fb * dx[i] * dy for i in range(d)]
    var_y = fa * a.var_y + fb * b.var_y + fa * fb * dy * dy
    return Moments(n, mx, my, cov, cxy, var_y)


def validated_fit(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    reg_params: Sequence[float] = (0.3, 0.1, 0.01),
    l1_ratios: Sequence[float] = (0.8, 0.5),
    train_ratio: float = 0.8,
    fit_intercept: bool = False,
    key: str = "answer_id",
    seed: int = 2024,
) -> DataFrame:
    """Choose (lambda, alpha) by validation RMSE on a keyed split, then refit on all rows.

    One row per candidate: its validation RMSE, whether it was chosen, and for
    the chosen one the refitted coefficients and intercept.
    """
    parts = split_by_key(df, key, (train_ratio, 1 - train_ratio), seed, ("fit", "validate"))
    stats = grouped_moments(parts, "part", features, label)
    if "fit" not in stats or "validate" not in stats:
        raise ValueError("both parts of the split need rows")
    results = []
    for reg in reg_params:
        for l1 in l1_ratios:
            m = solve_elastic_net(stats["fit"], reg, l1, fit_intercept)
            results.append((reg, l1, math.sqrt(_mse(stats["validate"], m.coefficients, m.intercept))))
    best = min(results, key=lambda r: r[2])
    final = solve_elastic_net(_pooled(stats["fit"], stats["validate"]), best[0], best[1], fit_intercept)
    rows = []
    for reg, l1, rmse in results:
        chosen = (reg, l1) == (best[0], best[1])
        rows.append((float(reg), float(l1), float(rmse), chosen,
                     [float(w) for w in final.coefficients] if chosen else None,
                     float(final.intercept) if chosen else None))
    return df.sparkSession.createDataFrame(
        rows,
        "reg_param double, elastic_net_param double, validation_rmse double, chosen boolean, "
        "coefficients array<double>, intercept double",
    )


def holdout_report(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    weights=(0.9, 0.1),
    seed: int = 12345,
    reg: float = 0.3,
    l1_ratio: float = 0.8,
    fit_intercept: bool = False,
    key: str = "answer_id",
) -> DataFrame:
    """Fit on the training part, score on the held-out part: one report row."""
    parts = split_by_key(df, key, weights, seed)
    train_stats = grouped_moments(parts.where(F.col("part") == "train"), "part", features, label)["train"]
    model = solve_elastic_net(train_stats, reg, l1_ratio, fit_intercept)
    test = predict(parts.where(F.col("part") == "test"), features, model.coefficients, model.intercept)
    met = regression_metrics(test, label=label, with_rows=True).first()
    row = (
        int(train_stats.n), int(met["rows"]), [float(w) for w in model.coefficients], float(model.intercept),
        met["mse"], met["rmse"], met["mae"], met["r2"], met["explained_variance"],
    )
    return df.sparkSession.createDataFrame(
        [row],
        "train_rows long, test_rows long, coefficients array<double>, intercept double, "
        "mse double, rmse double, mae double, r2 double, explained_variance double",
    )


def training_summary(
    df: DataFrame, features: Sequence[str], label: str, reg: float = 0.3, l1_ratio: float = 0.8, max_iter: int = 10, fit_intercept: bool = False
) -> DataFrame:
    """MLlib ``LinearRegression`` training summary as one row.

    Reports what MLlib's iterative solver reached within ``max_iter`` passes,
    next to the exact optimum's objective from the moment solver.
    """
    from pyspark.ml.regression import LinearRegression

    from georange.operators.clustering import feature_vector
    from georange.operators.regression import moments, objective

    data = feature_vector(df.select(*features, F.col(label).cast("double").alias("label")), features)
    lr = LinearRegression(maxIter=max_iter, regParam=reg, elasticNetParam=l1_ratio, fitIntercept=fit_intercept)
    model = lr.fit(data)
    s = model.summary
    m = moments(df, features, label)
    coef = [float(v) for v in model.coefficients]
    exact = solve_elastic_net(m, reg, l1_ratio, fit_intercept)
    row = (
        coef,
        float(model.intercept),
        int(s.totalIterations),
        [float(v) for v in s.objectiveHistory],
        float(s.rootMeanSquaredError),
        float(s.r2),
        float(objective(m, coef, float(model.intercept), reg, l1_ratio)),
        float(exact.objective),
    )
    return df.sparkSession.createDataFrame(
        [row],
        "coefficients array<double>, intercept double, iterations int, objective_history array<double>, "
        "rmse double, r2 double, objective double, optimal_objective double",
    )


def per_cluster_report(predicted: DataFrame, model_table: DataFrame, label: str) -> DataFrame:
    """Per cluster with routed rows: size, the model's coefficients, RMSE and R^2 on its rows."""
    y = F.col(label).cast("double")
    p = F.col("prediction")
    g = predicted.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg((y - p) * (y - p)).alias("_mse"),
        F.var_pop(y).alias("_vy"),
    )
    # The model table has one row per cluster (k rows), so it is broadcast.
    joined = g.join(F.broadcast(model_table.select("cluster", "intercept", "coefficients")), on="cluster", how="inner")
    return joined.select(
        "cluster",
        "rows",
        "intercept",
        "coefficients",
        F.sqrt("_mse").alias("rmse"),
        F.when(F.col("_vy") > 0, F.lit(1.0) - F.col("_mse") / F.col("_vy")).alias("r2"),
    )


def holdout_comparison(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    weights=(0.9, 0.1),
    seed: int = 12345,
    k: int = 5,
    kmeans_seed: int = 1,
    reg: float = 0.3,
    l1_ratio: float = 0.8,
    key: str = "answer_id",
) -> DataFrame:
    """Hold-out error of the clustered regression next to one global elastic net.

    Both models train on the same keyed training part and are scored on the
    same held-out part, so the rows compare like with like: one row per model
    (``global``: no intercept, as the single model is fitted; ``clustered``:
    k-means then one model with intercept per cluster).  Fitting reads the
    training part for one pass of sufficient statistics per model; scoring
    is one aggregate over the held-out part.
    """
    from georange.operators.estimator import ClusteredRegression

    parts = split_by_key(df, key, weights, seed)
    train = parts.where(F.col("part") == "train").drop("part")
    test = parts.where(F.col("part") == "test").drop("part")
    stats = grouped_moments(parts.where(F.col("part") == "train"), "part", features, label)
    if "train" not in stats:
        raise ValueError("the training part is empty")
    train_rows = int(stats["train"].n)
    glob = solve_elastic_net(stats["train"], reg, l1_ratio, False)
    scored_global = predict(test, features, glob.coefficients, glob.intercept)
    model = ClusteredRegression(
        inputCols=list(features), labelCol=label, k=k, seed=kmeans_seed, regParam=reg, elasticNetParam=l1_ratio
    ).fit(train)
    scored_clustered = model.transform(test)
    out = None
    for name, scored in (("global", scored_global), ("clustered", scored_clustered)):
        m = regression_metrics(scored, label=label, with_rows=True).select(
            F.lit(name).alias("model"),
            F.lit(train_rows).cast("long").alias("train_rows"),
            F.col("rows").alias("test_rows"),
            "rmse", "mae", "r2",
        )
        out = m if out is None else out.unionByName(m)
    return out
