"""Least-squares fits as distributed aggregates."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakelab.functions import distributions as D
from lakelab.session import ship_library


def linear_trend(df: DataFrame, x: str, y: str, by: Sequence[str] = ()) -> DataFrame:
    """Least-squares line of ``y`` on ``x`` per group.

    Returns ``by`` plus n, slope, intercept, r_value and p_value (two-sided,
    for slope = 0, from t = r*sqrt((n-2)/(1-r^2)) on n-2 degrees of freedom).
    Fewer than three rows or a constant x give NULL statistics.
    """
    ship_library(df.sparkSession)
    g = df.groupBy(*by) if by else df.groupBy()
    xc, yc = F.col(x).cast("double"), F.col(y).cast("double")
    agg = g.agg(F.regr_count(yc, xc).alias("n"), F.regr_sxx(yc, xc).alias("sxx"),
                F.regr_syy(yc, xc).alias("syy"), F.regr_sxy(yc, xc).alias("sxy"),
                F.regr_avgx(yc, xc).alias("mx"), F.regr_avgy(yc, xc).alias("my"))
    ok = (F.col("n") >= 3) & (F.col("sxx") > 0)
    slope = F.when(ok, F.try_divide(F.col("sxy"), F.col("sxx")))
    r = F.when(ok, F.when(F.col("syy") > 0, F.try_divide(F.col("sxy"), F.sqrt(F.col("sxx") * F.col("syy"))))
               .otherwise(0.0))
    out = agg.withColumn("slope", slope).withColumn("intercept", F.col("my") - F.col("slope") * F.col("mx")) \
        .withColumn("r_value", r)
    dfree = F.col("n").cast("double") - 2
    t = F.when(F.abs(F.col("r_value")) < 1,
               F.col("r_value") * F.sqrt(F.try_divide(dfree, 1 - F.col("r_value") * F.col("r_value"))))
    p = F.when(F.abs(F.col("r_value")) >= 1, F.lit(0.0)).otherwise(
        D.nan_to_null(D.t_two_sided_p(t, dfree)))
    out = out.withColumn("p_value", F.when(ok, p))
    return out.select(*by, F.col("n").cast("long").alias("n"), "slope", "intercept", "r_value", "p_value")


def gram_sums(df: DataFrame, features: Sequence[str], target: str) -> DataFrame:
    """One-row aggregate of n, X'X and X'y (map-side combined, no data movement beyond it)."""
    cols = [F.count(F.lit(1)).alias("n")]
    for i, a in enumerate(features):
        for j, b in enumerate(features):
            if j >= i:
                cols.append(F.sum(F.col(a).cast("double") * F.col(b).cast("double")).alias(f"xx_{i}_{j}"))
        cols.append(F.sum(F.col(a).cast("double") * F.col(target).cast("double")).alias(f"xy_{i}"))
    return df.agg(*cols)


def least_squares(df: DataFrame, features: Sequence[str], target: str, intercept: bool = False) -> tuple[list, int]:
    """Coefficients minimising sum((target - b.features)^2), through the origin by default.

    Spark sums the k x k normal equations across the cluster; only those
    k(k+3)/2 numbers reach the driver, where a k x k system is solved.
    Rows with a NULL feature or target must be removed by the caller.
    """
    feats = list(features)
    data = df
    if intercept:
        data = df.withColumn("__one", F.lit(1.0))
        feats = feats + ["__one"]
    row = gram_sums(data, feats, target).first()
    k = len(feats)
    n = int(row["n"])
    if n == 0:
        return [None] * len(features) + ([None] if intercept else []), 0
    xtx = np.zeros((k, k))
    xty = np.zeros(k)
    for i in range(k):
        for j in range(i, k):
            xtx[i, j] = xtx[j, i] = row[f"xx_{i}_{j}"] or 0.0
        xty[i] = row[f"xy_{i}"] or 0.0
    coef, *_ = np.linalg.lstsq(xtx, xty, rcond=None)
    return [float(c) for c in coef], n
