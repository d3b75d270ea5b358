import numpy as np
import pytest
from pyspark.sql import functions as F

from lakelab.operators.smoothing import kalman_smooth, lowess_fit
from lakelab.plans import sensors as S
from lakelab.sources.tables import read_table
from tests.oracle import assert_same


@pytest.mark.parametrize("scale", ["medium", "odd"])
def test_ingest_matches_sql(spark, request, scale):
    base = request.getfixturevalue(scale)
    assert_same(S.sysinfo_ingest_tables(spark, base), base, S.SYSINFO_INGEST_SQL)


def _brute_lowess(x, y, frac, iters=3):
    n = len(x)
    r = max(2, int(np.floor(frac * n)))
    rob = np.ones(n)

    def once(rob):
        out = np.empty(n)
        for i in range(n):
            d = np.abs(x - x[i])
            idx = np.argsort(d, kind="stable")[:r]
            dmax = d[idx].max()
            w = (1 - np.clip(d[idx] / dmax, 0, 1) ** 3) ** 3 * rob[idx]
            coef = np.polyfit(x[idx], y[idx], 1, w=np.sqrt(w))
            out[i] = np.polyval(coef, x[i])
        return out

    fit = once(rob)
    for _ in range(iters):
        e = y - fit
        s = np.median(np.abs(e))
        u = e / (6 * s)
        rob = np.where(np.abs(u) < 1, (1 - u * u) ** 2, 0.0)
        fit = once(rob)
    return fit


def test_lowess_matches_brute_force():
    rng = np.random.default_rng(3)
    x = np.sort(rng.uniform(0, 100, 120))
    y = np.sin(x / 10) + rng.normal(0, 0.3, len(x))
    y[10] = 8.0  # an outlier the robustness passes should ignore
    assert np.allclose(lowess_fit(x, y, 0.2, 3), _brute_lowess(x, y, 0.2, 3), atol=1e-8)
    assert np.allclose(lowess_fit(x, y, 0.2, 0), _brute_lowess(x, y, 0.2, 0), atol=1e-8)


def test_kalman_matches_dense_least_squares():
    # The smoother's means are the minimiser of the joint Gaussian objective.
    rng = np.random.default_rng(1)
    n, k = 12, 2
    a = np.array([[0.9, 0.1], [0.0, 1.0]])
    q = np.diag([0.3, 0.2])
    r = np.diag([0.5, 0.4])
    z = rng.normal(size=(n, k))
    xs, _, _ = kalman_smooth(z, a, r, q)
    m0, p0 = z[0], r
    rows, rhs, wts = [], [], []
    lq, lr, lp = [np.linalg.cholesky(np.linalg.inv(m)) for m in (q, r, p0)]
    big = np.zeros(((2 * n) * k, n * k))
    vec = np.zeros((2 * n) * k)
    big[0:k, 0:k] = lp.T
    vec[0:k] = lp.T @ m0
    row = k
    for t in range(1, n):
        big[row:row + k, t * k:(t + 1) * k] = lq.T
        big[row:row + k, (t - 1) * k:t * k] = -lq.T @ a
        row += k
    for t in range(n):
        big[row:row + k, t * k:(t + 1) * k] = lr.T
        vec[row:row + k] = lr.T @ z[t]
        row += k
    sol = np.linalg.lstsq(big[:row], vec[:row], rcond=None)[0].reshape(n, k)
    assert np.allclose(xs, sol, atol=1e-8)


def test_kalman_known_answer():
    xs, _, _ = kalman_smooth(np.array([[0.0], [3.0]]), [[1.0]], [[1.0]], [[1.0]])
    assert np.allclose(xs.ravel(), [0.6, 1.8])


def test_next_step_regression_matches_numpy(spark, medium):
    got = {r.feature: r for r in S.next_step_regression_tables(spark, medium).collect()}
    ing = S.sysinfo_ingest_tables(spark, medium).toPandas().sort_values(["host", "timestamp"])
    ing["target"] = ing.groupby("host")["temperature"].shift(-1)
    d = ing.dropna(subset=S.SENSORS + ["target"])
    coef = np.linalg.lstsq(d[S.SENSORS].to_numpy(), d["target"].to_numpy(), rcond=None)[0]
    for f, c in zip(S.SENSORS, coef):
        assert got[f].coefficient == pytest.approx(c, rel=1e-6, abs=1e-9)
        assert got[f].n == len(d)


def test_residual_histogram_has_all_bins(spark, medium):
    h = S.next_step_residual_histogram_tables(spark, medium).orderBy("bin").collect()
    assert [r.bin for r in h] == list(range(100))
    n = S.next_step_regression_tables(spark, medium).first().n
    assert sum(r["count"] for r in h) == n


def test_smoothers_cover_every_reading(spark, odd):
    ing = S.sysinfo_ingest_tables(spark, odd)
    n_all = ing.count()
    n_temp = ing.where(F.col("temperature").isNotNull()).count()
    assert S.kalman_smooth_cpu_tables(spark, odd).count() == n_all
    assert S.lowess_smooth_temperature_tables(spark, odd).count() == n_temp
    assert S.sensor_denoise_tables(spark, odd).count() == n_all


def test_chunked_kalman_close_to_exact(spark, medium):
    exact = S.kalman_smooth_cpu_tables(spark, medium).toPandas().sort_values(["host", "timestamp"])
    readings = read_table(spark, medium, "sysinfo")
    approx = S.kalman_chunked_approx(readings, chunk=300, overlap=100).toPandas() \
        .sort_values(["host", "timestamp"])
    assert len(exact) == len(approx)
    assert np.allclose(exact.temperature.to_numpy(), approx.temperature.to_numpy(), atol=1e-6)


def test_anchor_lowess_close_to_exact(spark, medium):
    exact = S.lowess_smooth_temperature_tables(spark, medium).toPandas().sort_values(["host", "timestamp"])
    readings = read_table(spark, medium, "sysinfo")
    approx = S.lowess_anchor_approx(readings, chunk=500, anchors_per_chunk=250).toPandas() \
        .sort_values(["host", "timestamp"])
    assert len(exact) == len(approx)
    err = np.abs(exact.smoothed.to_numpy() - approx.smoothed.to_numpy())
    assert np.median(err) < 0.5


def test_learned_smoother_reports_both_splits(spark, medium):
    rows = S.learned_smoother_tables(spark, medium).collect()
    assert {r.split for r in rows} == {"train", "valid"}
    assert all(r.n > 0 and r.regression_rmse >= 0 for r in rows)


def test_chunked_exact_kalman_equals_sequential(spark, medium):
    from lakelab.operators.kalman_scan import kalman_smooth_chunked
    from lakelab.operators.smoothing import kalman_by_series
    clean = S.sysinfo_ingest_tables(spark, medium).select("host", "timestamp", "seq", *S.CPU_STATE)
    exact = kalman_by_series(clean, ["host"], "timestamp", S.CPU_STATE, S.CPU_TRANSITION, S._diag_sq(S.CPU_OBS_STD),
                             S._diag_sq(S.CPU_TRANS_STD)).toPandas().sort_values(["host", "timestamp"])
    got = kalman_smooth_chunked(clean, ["host"], "seq", S.CPU_STATE, S.CPU_TRANSITION,
                                S._diag_sq(S.CPU_OBS_STD), S._diag_sq(S.CPU_TRANS_STD), chunk=97) \
        .toPandas().sort_values(["host", "timestamp"])
    assert len(got) == len(exact)
    for c in S.CPU_STATE:
        assert np.allclose(got[c].to_numpy(), exact[c].to_numpy(), rtol=1e-7, atol=1e-7)


def test_temperature_anomalies_against_pandas(spark, medium):
    got = S.temperature_anomalies_tables(spark, medium).toPandas()
    sm = S.lowess_smooth_temperature_tables(spark, medium).toPandas()
    sm["residual"] = sm.temperature - sm.smoothed
    for host, g in sm.groupby("host"):
        r = np.sort(np.abs(g.residual.to_numpy()))
        flagged = got[got.host == host]
        scale_lo = 1.4826 * r[max(0, int(np.ceil(len(r) / 2)) - 2)]
        scale_hi = 1.4826 * r[min(len(r) - 1, int(np.ceil(len(r) / 2)))]
        sure = g[np.abs(g.residual) > 3 * scale_hi]
        maybe = g[np.abs(g.residual) > 3 * scale_lo]
        assert set(sure.timestamp) <= set(flagged.timestamp) <= set(maybe.timestamp)


def test_temperature_curve_equals_whole_series(spark, medium):
    """The chunked smoother gives each host the curve that a fit of its whole series gives."""
    got = S.lowess_smooth_temperature_tables(spark, medium).toPandas()
    for _, own in got.groupby("host"):
        own = own.sort_values("timestamp")
        x = own.timestamp.astype("int64").to_numpy() / (1e9 if own.timestamp.dtype == "datetime64[ns]" else 1e6)
        assert np.allclose(own.smoothed, lowess_fit(x, own.temperature.to_numpy(), 0.07), atol=1e-5)
