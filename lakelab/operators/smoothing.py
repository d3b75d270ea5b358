"""Series smoothers: robust LOWESS and the Kalman filter / Rauch-Tung-Striebel smoother.

The numeric cores work on one series in memory. Exact versions for series of any
length are in ``lowess_chunks`` and ``kalman_scan``; ``chunked_kalman`` and
``anchor_lowess`` are cheaper approximations in bounded, overlapping pieces.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from lakelab.session import ship_library


# ---------------------------------------------------------------- LOWESS (numeric core)

def _tricube(u: np.ndarray) -> np.ndarray:
    u = np.clip(np.abs(u), 0.0, 1.0)
    return (1 - u ** 3) ** 3


def _window_starts(x: np.ndarray, points: np.ndarray, r: int) -> np.ndarray:
    """Left edge of the window of the r points of sorted ``x`` nearest to each point.

    The window [lo, lo + r) slides right while its next point on the right is
    strictly closer than its leftmost point; that test is monotone in lo, so
    all points are searched at once by bisection.
    """
    n = len(x)
    idx = np.searchsorted(x, points, side="left")
    lo = np.clip(idx - r, 0, n - r)
    hi = np.clip(idx, 0, n - r)
    while True:
        active = lo < hi
        if not active.any():
            return lo
        mid = (lo + hi) // 2
        right_closer = (x[np.minimum(mid + r, n - 1)] - points) < (points - x[mid])
        right_closer &= (mid + r) < n
        lo = np.where(active & right_closer, mid + 1, lo)
        hi = np.where(active & ~right_closer, mid, hi)


def _fit_at(x, y, rob, points, starts, r, block=4096):
    """Weighted local lines at ``points`` over their windows, many points per NumPy call."""
    out = np.empty(len(points))
    offs = np.arange(r)
    for b in range(0, len(points), block):
        p = points[b:b + block]
        idx = starts[b:b + block, None] + offs[None, :]
        xs, ys = x[idx], y[idx]
        d = np.abs(xs - p[:, None])
        dmax = d.max(axis=1, keepdims=True)
        scale = np.where(dmax > 0, dmax, 1.0)
        w = np.where(dmax > 0, _tricube(d / scale), 1.0) * rob[idx]
        xs = (xs - p[:, None]) / scale  # the window spans at most -1 to 1 whatever the unit of x
        sw = w.sum(axis=1)
        safe = np.where(sw > 0, sw, 1.0)
        mx = (w * xs).sum(axis=1) / safe
        my = (w * ys).sum(axis=1) / safe
        dx = xs - mx[:, None]
        sxx = (w * dx * dx).sum(axis=1)
        sxy = (w * dx * (ys - my[:, None])).sum(axis=1)
        flat = sxx <= 1e-12 * safe
        slope = np.where(flat, 0.0, sxy / np.where(flat, 1.0, sxx))
        fit = my - slope * mx
        out[b:b + block] = np.where(sw > 0, fit, np.nan)
    return out


def lowess_fit(x: np.ndarray, y: np.ndarray, frac: float, iters: int = 3,
               at: np.ndarray | None = None) -> np.ndarray:
    """Robust locally weighted linear regression (Cleveland 1979) of y on sorted x.

    Each fit uses the r = max(2, floor(frac * n)) nearest points with tricube
    weights on distance / (largest of those r distances), then ``iters``
    robustness passes with bisquare weights on residual / (6 * median |residual|).
    With ``at`` the final curve is evaluated at those positions instead of x.
    """
    x = np.asarray(x, dtype=float)
    y = np.asarray(y, dtype=float)
    n = len(x)
    if n == 0:
        return np.array([])
    if n == 1:
        return np.array(y, dtype=float) if at is None else np.full(len(at), float(y[0]))
    r = min(n, max(2, int(np.floor(frac * n))))
    robust = np.ones(n)
    starts = _window_starts(x, x, r)
    fitted = _fit_at(x, y, robust, x, starts, r)
    for _ in range(iters):
        resid = y - fitted
        s = np.median(np.abs(resid))
        if not np.isfinite(s) or s <= 0:
            break
        u = resid / (6.0 * s)
        robust = np.where(np.abs(u) < 1, (1 - u ** 2) ** 2, 0.0)
        fitted = _fit_at(x, y, robust, x, starts, r)
    if at is None:
        return fitted
    at = np.asarray(at, dtype=float)
    return _fit_at(x, y, robust, at, _window_starts(x, at, r), r)


# ---------------------------------------------------------------- Kalman (numeric core)

def kalman_smooth(obs: np.ndarray, transition: np.ndarray, obs_cov: np.ndarray, trans_cov: np.ndarray,
                  initial_mean: np.ndarray | None = None, initial_cov: np.ndarray | None = None
                  ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Kalman filter and RTS smoother with identity observation matrix.

    ``obs`` is n x k with NaN for missing values; a row with any missing value
    gets a prediction but no update. The first row is an update without a
    prediction. Returns the smoothed means, the filtered means and the
    smoothed covariances.
    """
    n, k = obs.shape
    a = np.asarray(transition, dtype=float)
    r = np.asarray(obs_cov, dtype=float)
    q = np.asarray(trans_cov, dtype=float)
    complete = ~np.isnan(obs).any(axis=1)
    if initial_mean is None:
        first = np.flatnonzero(complete)
        initial_mean = obs[first[0]] if len(first) else np.zeros(k)
    p0 = r if initial_cov is None else np.asarray(initial_cov, dtype=float)
    xf = np.empty((n, k))
    pf = np.empty((n, k, k))
    xp = np.empty((n, k))
    pp = np.empty((n, k, k))
    eye = np.eye(k)
    for t in range(n):
        if t == 0:
            xpred, ppred = np.asarray(initial_mean, dtype=float), p0
        else:
            xpred = a @ xf[t - 1]
            ppred = a @ pf[t - 1] @ a.T + q
        xp[t], pp[t] = xpred, ppred
        if complete[t]:
            gain = ppred @ np.linalg.inv(ppred + r)
            xf[t] = xpred + gain @ (obs[t] - xpred)
            pf[t] = (eye - gain) @ ppred
        else:
            xf[t], pf[t] = xpred, ppred
    xs = xf.copy()
    ps = pf.copy()
    for t in range(n - 2, -1, -1):
        j = pf[t] @ a.T @ np.linalg.pinv(pp[t + 1])
        xs[t] = xf[t] + j @ (xs[t + 1] - xp[t + 1])
        ps[t] = pf[t] + j @ (ps[t + 1] - pp[t + 1]) @ j.T
    return xs, xf, ps


def kalman_by_series(df: DataFrame, by: Sequence[str], order: str, cols: Sequence[str], transition, obs_cov,
                     trans_cov, suffix: str = "") -> DataFrame:
    """Kalman smoothing of ``cols`` in every series, ordered by ``order``; one row per input row.

    NULL or NaN values count as missing. The smoothed values replace ``cols``
    (or are added as ``<col><suffix>`` when a suffix is given).
    """
    ship_library(df.sparkSession)
    cols = list(cols)
    out_fields = list(df.schema.fields)
    names = [f.name for f in out_fields]
    for c in cols:
        if suffix:
            out_fields.append(T.StructField(c + suffix, T.DoubleType()))
        else:
            out_fields[names.index(c)] = T.StructField(c, T.DoubleType())
    schema = T.StructType(out_fields)
    a, r, q = (np.asarray(m, dtype=float) for m in (transition, obs_cov, trans_cov))

    def smooth(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(order, kind="mergesort").reset_index(drop=True)
        obs = pdf[cols].astype(float).to_numpy()
        xs, _, _ = kalman_smooth(obs, a, r, q)
        for i, c in enumerate(cols):
            pdf[c + suffix] = xs[:, i]
        return pdf

    return df.groupBy(*by).applyInPandas(smooth, schema)


# ---------------------------------------------------------------- long-series approximations

def _chunk_ids(df: DataFrame, seq: str, chunk: int, overlap: int) -> DataFrame:
    """Assign each row to its own chunk and, inside the overlap, to the neighbouring chunks too."""
    c = F.floor(F.col(seq) / F.lit(chunk)).cast("long")
    pos = F.pmod(F.col(seq), F.lit(chunk))
    ids = F.array(c)
    ids = F.when(pos < overlap, F.array(c, c - 1)).otherwise(ids)
    ids = F.when(pos >= chunk - overlap, F.array_union(ids, F.array(c + 1))).otherwise(ids)
    return df.withColumn("__own", c).withColumn("__chunk", F.explode(ids)).where(F.col("__chunk") >= 0)


def chunked_kalman(df: DataFrame, by: Sequence[str], seq: str, cols: Sequence[str], transition, obs_cov,
                   trans_cov, chunk: int = 5000, overlap: int = 500) -> DataFrame:
    """Approximate Kalman smoothing of very long series in overlapping chunks.

    ``seq`` is the zero-based position inside the series. Each chunk of
    ``chunk`` rows is smoothed together with ``overlap`` rows on either side,
    and only its own rows are kept, so a task never holds more than
    chunk + 2 * overlap rows. The smoother forgets its start after a few
    dozen steps, so the overlap hides the chunk edges; the result converges
    to the exact smoother as the overlap grows.
    """
    parts = _chunk_ids(df, seq, chunk, overlap)
    smoothed = kalman_by_series(parts, list(by) + ["__chunk"], seq, cols, transition, obs_cov, trans_cov)
    return smoothed.where(F.col("__own") == F.col("__chunk")).drop("__own", "__chunk")


def anchor_lowess(df: DataFrame, by: Sequence[str], seq: str, x: str, y: str, frac: float, iters: int = 3,
                  chunk: int = 5000, anchors_per_chunk: int = 100, out: str = "smoothed") -> DataFrame:
    """Approximate LOWESS for very long series: fit at anchor points, interpolate between them.

    ``seq`` is the zero-based position inside the series. The series is cut
    into chunks of ``chunk`` rows; each chunk travels with the r = frac * n
    rows on either side (n is the whole series' length), which contain every
    neighbourhood the chunk's fits need. The curve is fitted at
    ``anchors_per_chunk`` evenly spaced anchors and every reading takes the
    linear interpolation of the anchor fits. Robustness weights are computed
    per chunk, so the result approximates the exact smoother; the fitting
    cost drops from n * r to anchors * r.
    """
    ship_library(df.sparkSession)
    counts = df.groupBy(*by).agg(F.count(F.lit(1)).alias("__n"))
    with_n = df.join(counts, list(by))
    r = F.greatest(F.floor(F.col("__n") * F.lit(frac)), F.lit(2)).cast("long")
    first = F.greatest(F.floor((F.col(seq) - r) / F.lit(chunk)), F.lit(0)).cast("long")
    last = F.floor((F.col(seq) + r) / F.lit(chunk)).cast("long")
    parts = with_n.withColumn("__own", F.floor(F.col(seq) / F.lit(chunk)).cast("long")) \
        .withColumn("__chunk", F.explode(F.sequence(first, last)))
    schema = T.StructType(df.schema.fields + [T.StructField(out, T.DoubleType())])
    keep = [f.name for f in df.schema.fields]

    def smooth(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(x, kind="mergesort").reset_index(drop=True)
        own = (pdf["__own"] == pdf["__chunk"]).to_numpy()
        if not own.any():
            empty = pdf.iloc[0:0][keep].copy()
            empty[out] = pd.Series(dtype="float64")
            return empty
        n_total = int(pdf["__n"].iloc[0])
        xs = pdf[x].to_numpy(dtype=float)
        ys = pdf[y].to_numpy(dtype=float)
        r_rows = min(len(xs), max(2, int(np.floor(frac * n_total))))
        own_x = xs[own]
        anchors = np.unique(np.linspace(own_x.min(), own_x.max(), anchors_per_chunk))
        fit = lowess_fit(xs, ys, r_rows / len(xs) + 1e-12, iters, at=anchors)
        res = pdf.loc[own, keep].copy()
        res[out] = np.interp(own_x, anchors, fit)
        return res

    return parts.groupBy(*by, "__chunk").applyInPandas(smooth, schema)
