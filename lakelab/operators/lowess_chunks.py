"""Exact robust LOWESS of series that are too long for one task.

A series is cut into chunks of readings. A local fit needs weighted sums over its window, and
the tricube weight is a polynomial in the distance on either side of the fitted point. So
the chunks that lie wholly inside the windows of a chunk's readings are represented by
their power sums; only the chunk itself and those where windows begin or end are sent row by
row. The median residual between two robustness passes comes from counts per distinct value.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import comb

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakelab.operators.relational import join_on_keys
from lakelab.session import checkpoint_root, ship_library

CHUNK = 512
_POWERS = 12  # a weight of degree 9 times the squared distance
_TRICUBE = (1, -3, 3, -1)  # (1 - t^3)^3 by powers of t^3
_I, _L = np.array([(i, k) for i in range(_POWERS) for k in range(i + 1)]).T
_CHOOSE = np.array([comb(i, k) for i, k in zip(_I, _L)], float)
_HEADS = np.searchsorted(_I, np.arange(_POWERS))


def _power_sums(shift: np.ndarray, scale: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """Sums of (shift + scale * u)^i for i below _POWERS, from the ``sums`` of the powers of u.

    The first axis runs over independent sets of values, the last over the two columns of
    weights: plain ones and those multiplied by y.
    """
    shifts, scales = shift[:, None] ** np.arange(_POWERS), scale[:, None] ** np.arange(_POWERS)
    terms = (_CHOOSE * shifts[:, _I - _L] * scales[:, _L])[:, :, None] * sums[:, _L]
    return np.add.reduceat(terms, _HEADS, axis=1)


def _summaries(frames):
    """One row of power sums for each chunk, about its middle and in units of half its width."""
    for pdf in frames:
        out = []
        for xs, ys, ws in zip(pdf["xs"], pdf["ys"], pdf["ws"]):
            half = (xs[-1] - xs[0]) / 2 or 1.0
            powers = ((xs - (xs[0] + xs[-1]) / 2) / half)[:, None] ** np.arange(_POWERS)
            out.append((powers.T @ np.stack([ws, ws * ys], 1)).ravel())
        yield pdf.drop(columns=["xs", "ys", "ws"]).assign(
            first=[x[0] for x in pdf["xs"]], last=[x[-1] for x in pdf["xs"]], sums=out)


def _window_plan(pdf: pd.DataFrame, chunk: int) -> pd.DataFrame:
    """For each chunk of a series: the chunks whose rows it needs, and the power sums of those inside all its windows.

    The window of p starts at the first place l with x[l] + x[l + r] >= 2p. The first and last
    values of the chunks bound that place for all readings of a chunk.
    """
    pdf = pdf.sort_values("part").reset_index(drop=True)
    first, last, sums = pdf["first"].to_numpy(), pdf["last"].to_numpy(), np.stack(pdf["sums"]).reshape(-1, _POWERS, 2)
    n, r, end = int(pdf["n"][0]), int(pdf["r"][0]), len(pdf) - 1
    middle, half = (first + last) / 2, np.where(last > first, (last - first) / 2, 1.0)
    starts = np.arange(min((n - r) // chunk, end) + 1)  # chunks where windows can start
    opposite = np.minimum((starts * chunk + r) // chunk, end)
    low = np.searchsorted(last[starts] + last[np.minimum(opposite + 1, end)], 2 * first, "left").clip(max=starts[-1])
    high = np.searchsorted(first[starts] + first[opposite], 2 * last, "left").clip(max=starts[-1])
    wants, inner, scales = [], [], []
    for k in range(end + 1):
        near, far = (low[k] * chunk + r - 1) // chunk, min((high[k] * chunk + r + chunk - 1) // chunk, end)
        wants.append(np.unique(np.r_[low[k]:high[k] + 1, k, min(near, end):far + 1]))
        between = np.setdiff1d(np.arange(high[k] + 1, near), wants[-1])
        scale = max(abs(first[between] - middle[k]).max(initial=0), abs(last[between] - middle[k]).max(initial=0)) or 1.0
        sides = [(between[between < k], -1), (between[between > k], 1)]
        inner.append(np.concatenate([_power_sums(side * (middle[at] - middle[k]) / scale, side * half[at] / scale, sums[at])
                                     .sum(0).ravel() for at, side in sides]))
        scales.append(scale)
    return pdf.drop(columns=["first", "last", "sums"]).assign(
        wants=wants, inner=inner, middle=middle, scale=scales, low=low, high=high)


def _fit_chunk(own: int, rows: pd.DataFrame, plan: pd.Series, chunk: int) -> np.ndarray:
    """Local lines at every reading of chunk ``own``."""
    rows = rows.sort_values("part")
    xs, ys, ws = (np.concatenate(rows[c].to_list()) for c in ("xs", "ys", "ws"))
    seq = np.concatenate([part * chunk + np.arange(len(x)) for part, x in zip(rows["part"], rows["xs"])])
    points = rows.loc[rows["part"] == own, "xs"].iloc[0]
    n, r = int(plan["n"]), int(plan["r"])
    places = np.arange(plan["low"] * chunk, min((plan["high"] + 1) * chunk, n - r))
    ends = xs[np.searchsorted(seq, places)] + xs[np.searchsorted(seq, places + r)]
    low = plan["low"] * chunk + np.searchsorted(ends, 2 * points, "left")
    reach = np.maximum(points - xs[np.searchsorted(seq, low)], xs[np.searchsorted(seq, low + r - 1)] - points)
    unit = np.where(reach > 0, reach, 1.0)
    start, stop = np.searchsorted(seq, low), np.searchsorted(seq, low + r)
    at = start[:, None] + np.arange((stop - start).max())
    inside, at = at < stop[:, None], np.minimum(at, len(xs) - 1)
    t, ys = (xs[at] - points[:, None]) / unit[:, None], ys[at]
    size = np.minimum(np.abs(t), 1)
    weight = 1 - size * size * size
    weight = weight * weight * weight * ws[at] * inside
    total, along, square = weight.sum(1), (weight * t).sum(1), (weight * t * t).sum(1)
    height, slant = (weight * ys).sum(1), (weight * t * ys).sum(1)
    for side, sums in zip((-1, 1), plan["inner"].reshape(2, _POWERS, 2)):
        ratio = np.where(reach > 0, plan["scale"] / unit, 0.0)
        near = side * (plan["middle"] - points) / plan["scale"]
        moved = _power_sums(near * ratio, ratio, np.broadcast_to(sums, (len(points), _POWERS, 2)))
        plain, high = (sum(c * moved[:, 3 * k + a, b] for k, c in enumerate(_TRICUBE)) for a, b in ((0, 0), (0, 1)))
        total, height = total + plain, height + high
        along = along + side * sum(c * moved[:, 3 * k + 1, 0] for k, c in enumerate(_TRICUBE))
        slant = slant + side * sum(c * moved[:, 3 * k + 1, 1] for k, c in enumerate(_TRICUBE))
        square = square + sum(c * moved[:, 3 * k + 2, 0] for k, c in enumerate(_TRICUBE))
    known = total > 1e-12 * r
    safe = np.where(known, total, 1.0)
    centre = along / safe
    spread = square - centre * along
    flat = spread <= 1e-12 * safe
    slope = np.where(flat, 0.0, (slant - centre * height) / np.where(flat, 1.0, spread))
    return np.where(known, height / safe - slope * centre, np.nan)


def exact_median(df: DataFrame, by: Sequence[str], value: str, out: str) -> DataFrame:
    """The median of each group, without holding a group's values in one place.

    A sketch brackets the median; only values inside the bracket are counted one by one.
    """
    near = df.groupBy(*by).agg(F.count(value).alias("__n"), F.percentile_approx(value, [0.4995, 0.5005], 10_000).alias("__near"))
    df = join_on_keys(df.where(F.col(value).isNotNull()), near, by)
    v, low, high = F.col(value), F.element_at("__near", 1), F.element_at("__near", 2)
    kept = F.when(v < low, F.lit(float("-inf"))).when(v <= high, v).otherwise(F.lit(float("inf")))
    counts = df.groupBy(*by, kept.alias("__v")).agg(F.count(F.lit(1)).alias("__c"), F.first("__n").alias("__n"))
    upto = F.sum("__c").over(Window.partitionBy(*by).orderBy("__v"))
    middle = [F.floor((F.col("__n") + k) / 2) for k in (1, 2)]
    counts = counts.withColumn("__upto", upto)
    return counts.groupBy(*by).agg((sum(F.min(F.when(F.col("__upto") >= m, F.col("__v"))) for m in middle) / 2).alias(out))


def lowess_long_series(df: DataFrame, by: Sequence[str], seq: str, x: str, y: str, frac: float, iters: int = 3,
                       out: str = "smoothed", chunk: int = CHUNK) -> DataFrame:
    """``df`` with the LOWESS value of every reading, equal to ``smoothing.lowess_fit`` of each whole series.

    ``seq`` is the reading's position in its series, from 0 and without gaps, in the order of
    ``x``. One task holds a few chunks of ``chunk`` readings, or one summary row for each
    chunk of a series. x and y must not be NULL.
    """
    spark, by = df.sparkSession, list(by)
    ship_library(spark)
    checkpoint_root(spark)
    spread = int(spark.conf.get("spark.sql.shuffle.partitions"))  # small in bytes, but not in work
    read = df.groupBy(*by, F.floor(F.col(seq) / chunk).alias("part")).agg(
        F.sort_array(F.collect_list(F.struct(seq, *[c for c in df.columns if c not in (*by, seq)]))).alias("rows")).checkpoint()
    arrays = read.select(*by, "part", F.col("rows")[x].alias("xs"), F.col("rows")[y].alias("ys"))
    total = F.aggregate("ys", F.lit(0.0), lambda a, v: a + v)
    stats = arrays.groupBy(*by).agg(F.sum(F.size("xs")).alias("n"), F.min(F.element_at("xs", 1)).alias("x0"),
                                    F.sum(total).alias("y0")).withColumn("y0", F.col("y0") / F.col("n"))
    size = F.least(F.col("n"), F.greatest(F.lit(2), F.floor(F.col("n") * frac))).cast("long")
    parts = join_on_keys(arrays, stats.withColumn("r", size), by).select(
        *by, "part", "n", "r", "y0", F.transform("xs", lambda v: v - F.col("x0")).alias("xs"),
        F.transform("ys", lambda v: v - F.col("y0")).alias("ys"), F.transform("xs", lambda _: F.lit(1.0)).alias("ws"))

    keys = [f for f in parts.schema.fields if f.name in by]
    doubles, long = T.ArrayType(T.DoubleType()), T.LongType()
    shared = [*keys, *(T.StructField(c, long) for c in ("part", "n", "r"))]
    summary = T.StructType([*shared]).add("first", "double").add("last", "double").add("sums", doubles)
    planned = T.StructType([*shared]).add("wants", T.ArrayType(long)).add("inner", doubles).add("middle", "double").add(
        "scale", "double").add("low", long).add("high", long)
    fitted = T.StructType([*keys, T.StructField("part", long)]).add("fit", doubles)

    def plan(pdf: pd.DataFrame) -> pd.DataFrame:
        return _window_plan(pdf, chunk)

    def fit(sent: pd.DataFrame) -> pd.DataFrame:
        own = sent.iloc[0]
        return sent[[*by, "to"]].head(1).rename(columns={"to": "part"}).assign(fit=[_fit_chunk(own["to"], sent, own, chunk)])

    for k in range(iters + 1):
        plans = parts.select(*by, "part", "n", "r", "xs", "ys", "ws").mapInPandas(_summaries, summary).groupBy(*by).applyInPandas(
            plan, planned).withColumnRenamed("part", "to").withColumn("part", F.explode("wants")).drop("wants")
        sent = join_on_keys(plans, parts.select(*by, "part", "xs", "ys", "ws"), [*by, "part"])
        fits = sent.repartition(spread, *by, "to").groupBy(*by, "to").applyInPandas(fit, fitted)
        parts = join_on_keys(parts.drop("fit"), fits, [*by, "part"]).checkpoint()
        if k == iters:
            break
        errors = F.zip_with("ys", "fit", lambda a, b: a - b)
        median = exact_median(parts.select(*by, F.explode(F.transform(errors, F.abs)).alias("e")).where(~F.isnan("e")), by, "e", "s")

        def bisquare(e, w):
            u = e / (6 * F.col("s"))
            return F.when(F.col("s") > 0, F.when(F.abs(u) < 1, F.pow(1 - u * u, 2)).otherwise(0.0)).otherwise(w)
        parts = join_on_keys(parts, median.checkpoint(), by, "left").withColumn("ws", F.zip_with(errors, "ws", bisquare)).drop("s")
    found = parts.select(*by, "part", F.transform("fit", lambda v: v + F.col("y0")).alias(out))
    return join_on_keys(read, found, [*by, "part"]).select(*by, F.explode(F.arrays_zip("rows", out)).alias("v")).select(
        *by, "v.rows.*", f"v.{out}").select(*df.columns, out)
