"""Exact Kalman filtering and RTS smoothing of long series in bounded chunks.

The filter and the smoother are both associative scans (Sarkka and
Garcia-Fernandez, "Temporal parallelization of Bayesian smoothers", IEEE
TAC 2021): each step is an element, and composing the elements of a stretch
of steps gives one element of the same size that maps the state before the
stretch to the state after it. So a series is cut into chunks of ``chunk``
rows; every chunk is reduced to one element in parallel, the few elements of
a series are scanned in order, and every chunk then runs the ordinary
recursions from its exact starting state. No task ever holds more than one
chunk of a series, however long the series is, and the result equals the
sequential smoother up to rounding.

Model: x_k = A x_{k-1} + w (cov Q), y_k = x_k + v (cov R). The first row
is an update of the prior (the series' first complete reading, covariance R)
without a prediction; a row with a missing value is predicted but not updated.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakelab.session import checkpoint_root, ship_library

_ARR = T.ArrayType(T.DoubleType())


def _compose_filter(e1, e2):
    """Filtering elements (A, b, C, eta, J): e1 covers earlier steps than e2."""
    a1, b1, c1, n1, j1 = e1
    a2, b2, c2, n2, j2 = e2
    k = len(b1)
    eye = np.eye(k)
    m = np.linalg.solve((eye + c1 @ j2).T, a2.T).T
    nn = np.linalg.solve((eye + j2 @ c1).T, a1).T
    return (m @ a1, m @ (b1 + c1 @ n2) + b2, m @ c1 @ a2.T + c2,
            nn @ (n2 - j2 @ b1) + n1, nn @ j2 @ a1 + j1)


def _step_element(y, a, q, r, s_inv, gain):
    k = len(a)
    if y is None:
        return (a, np.zeros(k), q, np.zeros(k), np.zeros((k, k)))
    ik = np.eye(k) - gain
    return (ik @ a, gain @ y, ik @ q, a.T @ s_inv @ y, a.T @ s_inv @ a)


def _first_element(y, m0, p0, r):
    k = len(m0)
    if y is None:
        m, p = m0, p0
    else:
        g = p0 @ np.linalg.inv(p0 + r)
        m, p = m0 + g @ (y - m0), (np.eye(k) - g) @ p0
    return (np.zeros((k, k)), m, p, np.zeros(k), np.zeros((k, k)))


def _obs(pdf, cols):
    o = pdf[cols].astype(float).to_numpy()
    return [None if np.isnan(row).any() else row for row in o]


def kalman_smooth_chunked(df: DataFrame, by: Sequence[str], seq: str, cols: Sequence[str], transition, obs_cov,
                          trans_cov, chunk: int = 4096, suffix: str = "") -> DataFrame:
    """Kalman filter + RTS smoother of ``cols`` per series (``by``), ordered by ``seq``; exact, in chunks.

    NULL or NaN values count as missing. Returns every input column with the
    smoothed values replacing ``cols`` (or added as ``<col><suffix>``).
    """
    ship_library(df.sparkSession)
    by, cols = list(by), list(cols)
    k = len(cols)
    a = np.asarray(transition, dtype=float)
    r = np.asarray(obs_cov, dtype=float)
    q = np.asarray(trans_cov, dtype=float)
    s_inv = np.linalg.inv(q + r)
    gain = q @ s_inv
    complete = F.lit(True)
    for c in cols:
        complete = complete & F.col(c).isNotNull() & ~F.isnan(F.col(c).cast("double"))
    series = df.groupBy(*by).agg(
        F.min(seq).alias("__first"), F.max(seq).alias("__last"),
        F.min_by(F.array(*[F.col(c).cast("double") for c in cols]), F.when(complete, F.col(seq))).alias("__init"))
    data = df.join(series, by).withColumn(
        "__chunk", F.floor((F.col(seq) - F.col("__first")) / F.lit(chunk)).cast("long")).withColumn(
        "__last_chunk", F.floor((F.col("__last") - F.col("__first")) / F.lit(chunk)).cast("long"))
    # A long gap can leave whole chunks without rows; numbering the others densely keeps each next to its successor.
    present = data.select(*by, "__chunk").distinct().withColumn(
        "__dense", F.row_number().over(Window.partitionBy(*by).orderBy("__chunk")).cast("long") - 1)
    present = present.withColumn("__last_chunk", F.max("__dense").over(Window.partitionBy(*by)))
    data = data.drop("__last_chunk").join(present, [*by, "__chunk"]).drop("__chunk").withColumnRenamed(
        "__dense", "__chunk")
    key_fields = [df.schema[b] for b in by]

    # 1. one filtering element per chunk
    elem_schema = T.StructType(key_fields + [T.StructField("__chunk", T.LongType())] +
                               [T.StructField(n, _ARR) for n in ("A", "b", "C", "eta", "J")])

    def chunk_element(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(seq, kind="mergesort")
        ys = _obs(pdf, cols)
        e = None
        for i, y in enumerate(ys):
            if i == 0 and int(pdf["__chunk"].iloc[0]) == 0:
                init = pdf["__init"].iloc[0]
                m0 = np.zeros(k) if init is None else np.asarray(init, dtype=float)
                step = _first_element(y, m0, r, r)
            else:
                step = _step_element(y, a, q, r, s_inv, gain)
            e = step if e is None else _compose_filter(e, step)
        out = {b: [pdf[b].iloc[0]] for b in by}
        out["__chunk"] = [int(pdf["__chunk"].iloc[0])]
        for name, v in zip(("A", "b", "C", "eta", "J"), e):
            out[name] = [np.asarray(v, dtype=float).ravel().tolist()]
        return pd.DataFrame(out)

    # The last chunk's element is never needed (nothing follows it), so a series
    # that fits in one chunk skips this pass entirely.
    elems = data.where(F.col("__chunk") < F.col("__last_chunk")).groupBy(*by, "__chunk") \
        .applyInPandas(chunk_element, elem_schema)

    # 2. filtered state at the end of every earlier chunk (one small ordered pass per series)
    start_schema = T.StructType(key_fields + [T.StructField("__chunk", T.LongType()),
                                              T.StructField("__m_in", _ARR), T.StructField("__p_in", _ARR)])

    def prefix(pdf: pd.DataFrame) -> pd.DataFrame:
        # Elements exist for chunks 0..last-1; chunk c starts from the composition of chunks 0..c-1.
        pdf = pdf.sort_values("__chunk")
        acc = None
        rows = []
        for chunk_id, row in zip(pdf["__chunk"], pdf.itertuples(index=False)):
            e = (np.reshape(row.A, (k, k)), np.asarray(row.b), np.reshape(row.C, (k, k)),
                 np.asarray(row.eta), np.reshape(row.J, (k, k)))
            acc = e if acc is None else _compose_filter(acc, e)
            rows.append((int(chunk_id) + 1, acc[1].tolist(), acc[2].ravel().tolist()))
        out = {b: [pdf[b].iloc[0]] * len(rows) for b in by}
        out["__chunk"] = [c for c, _, _ in rows]
        out["__m_in"] = [m for _, m, _ in rows]
        out["__p_in"] = [p for _, _, p in rows]
        return pd.DataFrame(out)

    starts = elems.groupBy(*by).applyInPandas(prefix, start_schema)

    # 3. filter every chunk from its exact start; keep per-row filtered mean and covariance
    filt_fields = list(data.schema.fields) + [T.StructField("__m", _ARR), T.StructField("__p", _ARR)]
    filt_schema = T.StructType(filt_fields)

    def forward(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(seq, kind="mergesort").reset_index(drop=True)
        ys = _obs(pdf, cols)
        ms, ps = [], []
        first_chunk = int(pdf["__chunk"].iloc[0]) == 0
        m, p = None, None
        if not first_chunk:
            m = np.asarray(pdf["__m_in"].iloc[0], dtype=float)
            p = np.reshape(np.asarray(pdf["__p_in"].iloc[0], dtype=float), (k, k))
        for i, y in enumerate(ys):
            if i == 0 and first_chunk:
                init = pdf["__init"].iloc[0]
                mp = np.zeros(k) if init is None else np.asarray(init, dtype=float)
                pp = r
            else:
                mp, pp = a @ m, a @ p @ a.T + q
            if y is None:
                m, p = mp, pp
            else:
                g = pp @ np.linalg.inv(pp + r)
                m, p = mp + g @ (y - mp), (np.eye(k) - g) @ pp
            ms.append(m.tolist())
            ps.append(p.ravel().tolist())
        out = pdf.drop(columns=["__m_in", "__p_in"])
        out["__m"] = ms
        out["__p"] = ps
        return out

    filt = data.join(starts, by + ["__chunk"], "left").groupBy(*by, "__chunk").applyInPandas(forward, filt_schema)
    # Two passes read the filtered rows; a checkpoint in the shared folder keeps them from being recomputed.
    checkpoint_root(df.sparkSession)
    filt = filt.checkpoint()

    # 4. one smoothing element per chunk, then the smoothed state entering each chunk from the right
    selem_schema = T.StructType(key_fields + [T.StructField("__chunk", T.LongType()),
                                              T.StructField("E", _ARR), T.StructField("g", _ARR),
                                              T.StructField("L", _ARR)])

    def smooth_element(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(seq, kind="mergesort").reset_index(drop=True)
        last_chunk = int(pdf["__chunk"].iloc[0]) == int(pdf["__last_chunk"].iloc[0])
        e = g = l_ = None
        for i in range(len(pdf) - 1, -1, -1):
            m = np.asarray(pdf["__m"].iloc[i])
            p = np.reshape(np.asarray(pdf["__p"].iloc[i]), (k, k))
            if last_chunk and i == len(pdf) - 1:
                ei, gi, li = np.zeros((k, k)), m, p
            else:
                ei = np.linalg.solve(a @ p @ a.T + q, a @ p).T
                gi, li = m - ei @ a @ m, p - ei @ a @ p
            if e is None:
                e, g, l_ = ei, gi, li
            else:
                e, g, l_ = ei @ e, ei @ g + gi, ei @ l_ @ ei.T + li
        out = {b: [pdf[b].iloc[0]] for b in by}
        out["__chunk"] = [int(pdf["__chunk"].iloc[0])]
        out["E"], out["g"], out["L"] = [e.ravel().tolist()], [g.tolist()], [l_.ravel().tolist()]
        return pd.DataFrame(out)

    # The first chunk's smoothing element is never needed (nothing precedes it).
    selems = filt.where(F.col("__chunk") > 0).groupBy(*by, "__chunk").applyInPandas(smooth_element, selem_schema)
    end_schema = T.StructType(key_fields + [T.StructField("__chunk", T.LongType()),
                                            T.StructField("__xs_next", _ARR), T.StructField("__ps_next", _ARR)])

    def suffix_scan(pdf: pd.DataFrame) -> pd.DataFrame:
        # Elements exist for chunks 1..last; the state entering chunk c - 1 from the right is the
        # composition of the elements of chunks c..last.
        pdf = pdf.sort_values("__chunk", ascending=False)
        nxt = None
        rows = []
        for chunk_id, row in zip(pdf["__chunk"], pdf.itertuples(index=False)):
            e, g, l_ = np.reshape(row.E, (k, k)), np.asarray(row.g), np.reshape(row.L, (k, k))
            nxt = (g, l_) if nxt is None else (e @ nxt[0] + g, e @ nxt[1] @ e.T + l_)
            rows.append((int(chunk_id) - 1, nxt[0].tolist(), nxt[1].ravel().tolist()))
        out = {b: [pdf[b].iloc[0]] * len(rows) for b in by}
        out["__chunk"] = [c for c, _, _ in rows]
        out["__xs_next"] = [x for _, x, _ in rows]
        out["__ps_next"] = [p for _, _, p in rows]
        return pd.DataFrame(out)

    ends = selems.groupBy(*by).applyInPandas(suffix_scan, end_schema)

    # 5. smooth every chunk backwards from its exact end state
    out_fields = [f for f in df.schema.fields]
    names = [f.name for f in out_fields]
    for c in cols:
        if suffix:
            out_fields.append(T.StructField(c + suffix, T.DoubleType()))
        else:
            out_fields[names.index(c)] = T.StructField(c, T.DoubleType())
    out_schema = T.StructType(out_fields)
    keep = [f.name for f in df.schema.fields]

    def backward(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(seq, kind="mergesort").reset_index(drop=True)
        n = len(pdf)
        xs = np.empty((n, k))
        nxt = pdf["__xs_next"].iloc[0]
        x_next = None if nxt is None else np.asarray(nxt, dtype=float)
        for i in range(n - 1, -1, -1):
            m = np.asarray(pdf["__m"].iloc[i])
            p = np.reshape(np.asarray(pdf["__p"].iloc[i]), (k, k))
            if x_next is None:
                xs[i] = m
            else:
                e = np.linalg.solve(a @ p @ a.T + q, a @ p).T
                xs[i] = m + e @ (x_next - a @ m)
            x_next = xs[i]
        out = pdf[keep].copy()
        for j, c in enumerate(cols):
            out[c + suffix] = xs[:, j]
        return out

    return filt.join(ends, by + ["__chunk"], "left").groupBy(*by, "__chunk").applyInPandas(backward, out_schema)
