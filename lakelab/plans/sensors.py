"""Machine sensor jobs: cleaning, smoothing and next-step temperature regression.

Readings arrive about every 30 seconds per host, with gaps, repeats and rows
out of order. Within a host a timestamp identifies a reading, so repeated
(host, timestamp) rows are copies and count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakelab.functions.time import epoch_seconds
from lakelab.operators import smoothing as S
from lakelab.operators.kalman_scan import kalman_smooth_chunked
from lakelab.operators.lowess_chunks import lowess_long_series
from lakelab.operators.regression import least_squares
from lakelab.operators.relational import equal_width_histogram, ordered_index
from lakelab.sources import schemas
from lakelab.sources.files import read_csv
from lakelab.sources.tables import read_table

SENSORS = ["temperature", "cpu_percent", "fan_rpm", "sys_load_1", "cpu_freq"]

# Fixed CPU model: state and observation order, transition rows and deviations.
CPU_STATE = ["temperature", "cpu_percent", "sys_load_1", "fan_rpm"]
CPU_TRANSITION = [[0.94, 0.5, 0.2, -0.001],
                  [0.1, 0.4, 2.1, 0.0],
                  [0.0, 0.0, 0.94, 0.0],
                  [0.0, 0.0, 0.0, 1.0]]
CPU_OBS_STD = [0.5, 0.5, 0.5, 0.5]
CPU_TRANS_STD = [0.05, 0.05, 0.05, 0.05]

# Learned model: regression features in order; the temperature row of the
# transition is learned, the other rows are identity.
LEARNED_STATE = ["temperature", "cpu_percent", "fan_rpm", "sys_load_1", "cpu_freq"]
LEARNED_OBS_STD = [1.1, 2.0, 2.0, 1.0, 10.0]
LEARNED_TRANS_STD = [0.4, 80.0, 100.0, 10.0, 100.0]

LOWESS_FRACTION = 0.07
SECONDS_PER_CHUNK_DAY = 86400


def _diag_sq(stds):
    return [[(s * s if i == j else 0.0) for j in range(len(stds))] for i, s in enumerate(stds)]


def _sysinfo(spark, base_dir):
    return read_table(spark, base_dir, "sysinfo")


def _clean(readings: DataFrame) -> DataFrame:
    """One row per (host, timestamp), NaN turned into NULL."""
    clean = readings.dropDuplicates(["host", "timestamp"]).select(
        "host", "timestamp", *[F.when(~F.isnan(F.col(c)), F.col(c)).alias(c) for c in SENSORS])
    return clean.where(F.col("host").isNotNull() & F.col("timestamp").isNotNull())


def _in_order(readings: DataFrame) -> DataFrame:
    """Adds ``seq``, the position of a reading within its host."""
    return ordered_index(readings, order=[F.col("timestamp")],
                         chunks=[("__day", F.floor(F.unix_seconds("timestamp") / SECONDS_PER_CHUNK_DAY), True)],
                         by=["host"], name="seq")


def sysinfo_ingest(readings: DataFrame) -> DataFrame:
    """One row per (host, timestamp), NaN turned into NULL, and ``seq`` = position within the host.

    The repeat removal groups on (host, timestamp), which spreads even a very
    busy host over many tasks. ``seq`` is numbered within each host and day and
    shifted by the running count of the host's earlier days, so no task sorts
    a whole host.
    """
    return _in_order(_clean(readings)).select("host", "timestamp", "seq", *SENSORS)


SYSINFO_INGEST_SQL = """
WITH d AS (SELECT host, timestamp, any_value(temperature) AS temperature, any_value(cpu_percent) AS cpu_percent,
                  any_value(fan_rpm) AS fan_rpm, any_value(sys_load_1) AS sys_load_1, any_value(cpu_freq) AS cpu_freq
           FROM sysinfo GROUP BY host, timestamp)
SELECT host, timestamp, (ROW_NUMBER() OVER (PARTITION BY host ORDER BY timestamp) - 1)::BIGINT AS seq,
       CASE WHEN isnan(temperature) THEN NULL ELSE temperature END AS temperature,
       CASE WHEN isnan(cpu_percent) THEN NULL ELSE cpu_percent END AS cpu_percent,
       CASE WHEN isnan(fan_rpm) THEN NULL ELSE fan_rpm END AS fan_rpm,
       CASE WHEN isnan(sys_load_1) THEN NULL ELSE sys_load_1 END AS sys_load_1,
       CASE WHEN isnan(cpu_freq) THEN NULL ELSE cpu_freq END AS cpu_freq
FROM d
"""


def sysinfo_ingest_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    return sysinfo_ingest(_sysinfo(spark, base_dir))


def sysinfo_ingest_job(spark: SparkSession, input_path: str, output_dir: str) -> DataFrame:
    """Read sensor CSV (header, declared types) and write the cleaned table partitioned by host."""
    result = sysinfo_ingest(read_csv(spark, input_path, schemas.SYSINFO, header=True))
    result.write.mode("overwrite").partitionBy("host").parquet(output_dir)
    return result


# ---------------------------------------------------------------- smoothing

def lowess_temperature(readings: DataFrame, frac: float = LOWESS_FRACTION) -> DataFrame:
    """Robust LOWESS of each host's temperature over time (x = epoch seconds).

    Exact, and computed in chunks of a host's readings (see ``lowess_long_series``).
    """
    clean = _clean(readings).where(F.col("temperature").isNotNull()).select(
        "host", "timestamp", "temperature", epoch_seconds("timestamp").alias("__x"))
    sm = lowess_long_series(_in_order(clean), ["host"], "seq", "__x", "temperature", frac)
    return sm.select("host", "timestamp", "temperature", "smoothed")


def lowess_smooth_temperature_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    return lowess_temperature(_sysinfo(spark, base_dir))


# Robust z-score above which a reading counts as an anomaly, and the factor that turns a
# median absolute deviation into a normal-consistent standard deviation.
ANOMALY_Z = 3.0
MAD_TO_SD = 1.4826


def temperature_anomalies(readings: DataFrame, z: float = ANOMALY_Z, frac: float = LOWESS_FRACTION) -> DataFrame:
    """Readings whose temperature departs from the host's LOWESS curve by more than ``z`` robust deviations.

    The robust deviation is 1.4826 x the median absolute residual of the host,
    taken from a mergeable quantile sketch, so a busy host is summarised
    map-side. Hosts whose residuals are all 0 flag nothing.
    """
    sm = lowess_temperature(readings, frac).withColumn("residual", F.col("temperature") - F.col("smoothed"))
    scale = sm.groupBy("host").agg(
        (F.percentile_approx(F.abs("residual"), 0.5, 10_000) * F.lit(MAD_TO_SD)).alias("__scale"))
    out = sm.join(scale, "host").withColumn("robust_z", F.try_divide(F.col("residual"), F.col("__scale")))
    return out.where(F.abs(F.col("robust_z")) > z).select(
        "host", "timestamp", "temperature", "smoothed", "residual", "robust_z")


def temperature_anomalies_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    return temperature_anomalies(_sysinfo(spark, base_dir))


def kalman_cpu(readings: DataFrame) -> DataFrame:
    """Kalman filter and RTS smoother of each host's four CPU channels with the fixed model.

    Exact, and computed in bounded chunks of each host's readings (see
    ``kalman_smooth_chunked``), so a host with a very long series is spread
    over many tasks.
    """
    clean = sysinfo_ingest(readings).select("host", "timestamp", "seq", *CPU_STATE)
    sm = kalman_smooth_chunked(clean, ["host"], "seq", CPU_STATE, CPU_TRANSITION,
                               _diag_sq(CPU_OBS_STD), _diag_sq(CPU_TRANS_STD))
    return sm.select("host", "timestamp", *CPU_STATE)


def kalman_smooth_cpu_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    return kalman_cpu(_sysinfo(spark, base_dir))


def sensor_denoise(readings: DataFrame) -> DataFrame:
    """Raw temperature beside its LOWESS and Kalman smoothed values, per reading."""
    lw = lowess_temperature(readings).select("host", "timestamp", F.col("smoothed").alias("lowess_temperature"))
    kf = kalman_cpu(readings).select("host", "timestamp", F.col("temperature").alias("kalman_temperature"))
    raw = sysinfo_ingest(readings).select("host", "timestamp", "temperature")
    return raw.join(lw, ["host", "timestamp"], "left").join(kf, ["host", "timestamp"], "left")


def sensor_denoise_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    return sensor_denoise(_sysinfo(spark, base_dir))


def kalman_chunked_approx(readings: DataFrame, chunk: int = 2000, overlap: int = 200) -> DataFrame:
    """The fixed-model CPU smoother run on overlapping chunks of each host (opt-in approximation)."""
    clean = sysinfo_ingest(readings).select("host", "timestamp", "seq", *CPU_STATE)
    sm = S.chunked_kalman(clean, ["host"], "seq", CPU_STATE, CPU_TRANSITION, _diag_sq(CPU_OBS_STD),
                          _diag_sq(CPU_TRANS_STD), chunk=chunk, overlap=overlap)
    return sm.select("host", "timestamp", *CPU_STATE)


def kalman_chunked_approx_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    return kalman_chunked_approx(_sysinfo(spark, base_dir))


def lowess_anchor_approx(readings: DataFrame, frac: float = LOWESS_FRACTION, chunk: int = 1000,
                         anchors_per_chunk: int = 100) -> DataFrame:
    """Temperature LOWESS fitted at anchor points per chunk and interpolated (opt-in approximation)."""
    clean = sysinfo_ingest(readings).where(F.col("temperature").isNotNull())
    clean = ordered_index(clean.drop("seq"), order=[F.col("timestamp")],
                          chunks=[("__day", F.floor(F.unix_seconds("timestamp") / SECONDS_PER_CHUNK_DAY), True)],
                          by=["host"], name="seq")
    clean = clean.select("host", "timestamp", "seq", "temperature", epoch_seconds("timestamp").alias("__x"))
    sm = S.anchor_lowess(clean, ["host"], "seq", "__x", "temperature", frac, chunk=chunk,
                         anchors_per_chunk=anchors_per_chunk)
    return sm.select("host", "timestamp", "temperature", "smoothed")


def lowess_anchor_approx_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    return lowess_anchor_approx(_sysinfo(spark, base_dir))


# ---------------------------------------------------------------- next-step regression

def next_step_rows(readings: DataFrame) -> DataFrame:
    """Readings with ``target`` = the host's next temperature; rows with any NULL dropped.

    The next reading is found by joining on (host, seq + 1) instead of a
    window over the whole host.
    """
    ing = sysinfo_ingest(readings)
    nxt = ing.select("host", (F.col("seq") - 1).alias("seq"), F.col("temperature").alias("target"))
    rows = ing.join(nxt, ["host", "seq"])
    cond = F.col("target").isNotNull()
    for c in SENSORS:
        cond = cond & F.col(c).isNotNull()
    return rows.where(cond)


def next_step_coefficients(rows: DataFrame) -> tuple[list[float], int]:
    return least_squares(rows, SENSORS, "target")


def next_step_regression(readings: DataFrame) -> DataFrame:
    """Least-squares coefficients (no intercept) of next temperature on the five sensors."""
    rows = next_step_rows(readings)
    coef, n = next_step_coefficients(rows)
    spark = readings.sparkSession
    return spark.createDataFrame([(f, c, n) for f, c in zip(SENSORS, coef)],
                                 "feature string, coefficient double, n bigint")


def next_step_regression_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    return next_step_regression(_sysinfo(spark, base_dir))


def _residuals(rows: DataFrame, coef: list[float]) -> DataFrame:
    pred = sum((F.col(c) * F.lit(b) for c, b in zip(SENSORS, coef)), F.lit(0.0))
    return rows.withColumn("prediction", pred).withColumn("residual", F.col("target") - F.col("prediction"))


def next_step_residual_histogram(readings: DataFrame, bins: int = 100) -> DataFrame:
    """Hundred-bin histogram of target minus fitted next temperature."""
    rows = next_step_rows(readings)
    coef, _ = next_step_coefficients(rows)
    return equal_width_histogram(_residuals(rows, coef), "residual", bins)


def next_step_residual_histogram_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    return next_step_residual_histogram(_sysinfo(spark, base_dir))


def learned_smoother(readings: DataFrame, holdout: float = 0.25) -> DataFrame:
    """Kalman smoother whose temperature transition row is the learned next-step regression.

    The regression is fitted on each host's earlier readings; the last
    ``holdout`` share of every host's readings (by time) is held out. Both
    parts are smoothed with the learned model, and each (host, split) reports
    how well the regression predicts the next temperature and how far the
    smoothed temperature sits from the next observed one.
    """
    rows = next_step_rows(readings)
    counts = rows.groupBy("host").agg(F.max("seq").alias("__last"))
    rows = rows.join(counts, "host").withColumn(
        "split", F.when(F.col("seq") >= F.col("__last") * (1 - holdout), F.lit("valid")).otherwise(F.lit("train")))
    coef, _ = next_step_coefficients(rows.where(F.col("split") == "train"))
    transition = [[float(c) for c in coef]] + [[1.0 if i == j else 0.0 for j in range(5)] for i in range(1, 5)]
    scored = _residuals(rows, coef)
    sm = kalman_smooth_chunked(scored.select("host", "split", "seq", "target", "residual", *LEARNED_STATE),
                               ["host", "split"], "seq", LEARNED_STATE, transition, _diag_sq(LEARNED_OBS_STD),
                               _diag_sq(LEARNED_TRANS_STD), suffix="_smoothed")
    return sm.groupBy("host", "split").agg(
        F.count(F.lit(1)).alias("n"),
        F.sqrt(F.avg(F.col("residual") * F.col("residual"))).alias("regression_rmse"),
        F.sqrt(F.avg(F.pow(F.col("target") - F.col("temperature_smoothed"), 2))).alias("smoothed_rmse"),
        F.lit(float(coef[0])).alias("temperature_coefficient"))


def learned_smoother_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    return learned_smoother(_sysinfo(spark, base_dir))
