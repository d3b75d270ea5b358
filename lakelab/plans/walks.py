"""GPS walk jobs: track points, lengths, sensor buckets, clock alignment and smoothing.

Each walk has one GPX document (its GPS track) and two phone sensor feeds:
the accelerometer, stamped with real time, and the phone's own sensors,
stamped with seconds on the phone's clock, which is offset from the
accelerometer's clock by an unknown few seconds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakelab.functions.geo import haversine_m
from lakelab.functions.time import round_micros
from lakelab.operators.kalman_scan import kalman_smooth_chunked
from lakelab.sources.gpx import gpx_documents, gpx_points, read_gpx_files, write_gpx_documents
from lakelab.session import scratch_path
from lakelab.sources.tables import read_table

BUCKET_SECONDS = 4
BUCKET_MICROS = BUCKET_SECONDS * 1_000_000
# Candidate clock offsets: -5.0 s to 5.0 s in tenths (101 values).
OFFSET_TENTHS = list(range(-50, 51))
# Relative difference below which two offset scores count as equal.
SCORE_TIE = 1e-9

# GPS smoothing model: state (lat, lon, Bx, By); the magnetometer nudges the position.
GPS_STATE = ["lat", "lon", "Bx", "By"]
GPS_TRANSITION = [[1.0, 0.0, 5e-7, 34e-7],
                  [0.0, 1.0, -49e-7, 9e-7],
                  [0.0, 0.0, 1.0, 0.0],
                  [0.0, 0.0, 0.0, 1.0]]
GPS_OBS_STD = [0.5, 0.5, 0.05, 0.05]
GPS_TRANS_STD = [0.4, 0.4, 0.5, 0.5]


def _diag_sq(stds):
    return [[(s * s if i == j else 0.0) for j in range(len(stds))] for i, s in enumerate(stds)]


def _gpx(spark, base_dir):
    return read_table(spark, base_dir, "gpx_files")


def _sensors(spark, base_dir):
    return read_table(spark, base_dir, "walk_sensors")


# ---------------------------------------------------------------- GPS points

def gpx_ingest(gpx_files: DataFrame) -> DataFrame:
    """Ordered track points of every walk document."""
    return gpx_points(gpx_files, "gpx", "walk_id")


def gpx_ingest_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    return gpx_ingest(_gpx(spark, base_dir))


def gpx_ingest_job(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Read a directory of GPX files (one document each), keep each file's name, write Parquet."""
    docs = read_gpx_files(spark, input_dir).withColumn("walk_id", F.xxhash64("file_name"))
    pts = gpx_points(docs, "gpx", "walk_id").join(docs.select("walk_id", "file_name"), "walk_id")
    pts.write.mode("overwrite").parquet(output_dir)
    return pts


def path_length(points: DataFrame, key: str = "walk_id", order: str = "seq") -> DataFrame:
    """Points and summed haversine length (metres) per track; 0 for a one-point track.

    The window is per track, and a track's points come from a single
    document, so a partition never holds more than one document's points.
    """
    w = Window.partitionBy(key).orderBy(order)
    steps = points.select(key, order, "lat", "lon",
                          F.lead("lat").over(w).alias("__lat2"), F.lead("lon").over(w).alias("__lon2"))
    return steps.groupBy(key).agg(
        F.count(F.lit(1)).alias("points"),
        F.coalesce(F.sum(haversine_m("lat", "lon", "__lat2", "__lon2")), F.lit(0.0)).alias("length_m"))


def track_length(gpx_files: DataFrame) -> DataFrame:
    """Number of points and length in metres of every walk."""
    return path_length(gpx_ingest(gpx_files))


def track_length_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    return track_length(_gpx(spark, base_dir))


# ---------------------------------------------------------------- sensor buckets

def bucket_of_micros(micros) -> "F.Column":
    return F.timestamp_micros(round_micros(micros, BUCKET_MICROS))


def walk_speeds(points: DataFrame) -> DataFrame:
    """Speed in metres a second between each track point and the next one of its walk.

    Points without a time or position are passed over, and so are pairs whose time does not
    move forward. ``point_time`` is that of the later point.
    """
    w = Window.partitionBy("walk_id").orderBy("seq")
    placed = points.where("point_time IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL")
    pairs = placed.select("walk_id", "seq", "point_time",
                          haversine_m(F.lag("lat").over(w), F.lag("lon").over(w), "lat", "lon").alias("metres"),
                          ((F.unix_micros("point_time") - F.unix_micros(F.lag("point_time").over(w))) / 1e6).alias("seconds"))
    return pairs.where("seconds > 0").select("walk_id", "seq", "point_time", (F.col("metres") / F.col("seconds")).alias("speed"))


def walk_speed_profile(speeds: DataFrame) -> DataFrame:
    """Number, minimum, mean and maximum of the speeds in every 4-second bucket of a walk."""
    bucket = bucket_of_micros(F.unix_micros("point_time")).alias("bucket")
    return speeds.groupBy("walk_id", bucket).agg(
        F.count("speed").alias("n"), F.min("speed").alias("min_speed"), F.mean("speed").alias("mean_speed"),
        F.max("speed").alias("max_speed"))


def walk_speed_job(spark: SparkSession, gpx_files: DataFrame, output_dir: str) -> DataFrame:
    """Write the speed of every pair of points to ``output_dir`` and return the profile of that table."""
    walk_speeds(gpx_ingest(gpx_files)).write.parquet(output_dir)
    return walk_speed_profile(spark.read.parquet(output_dir))


def walk_speed_profile_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    return walk_speed_job(spark, _gpx(spark, base_dir), scratch_path(spark, "walk-speeds"))


def accel_bucket_means(sensors: DataFrame) -> DataFrame:
    """Accelerometer readings averaged per walk and nearest 4-second bucket."""
    acc = sensors.where((F.col("source") == "accl") & F.col("timestamp").isNotNull() & F.col("x").isNotNull())
    return acc.groupBy("walk_id", bucket_of_micros(F.unix_micros("timestamp")).alias("bucket")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("x").alias("mean_x"))


_BUCKET_SQL = """CASE WHEN 2 * (us % {w}) > {w} OR (2 * (us % {w}) = {w} AND ((us - us % {w}) // {w}) % 2 = 1)
          THEN us - us % {w} + {w} ELSE us - us % {w} END"""

ACCEL_BUCKET_MEANS_SQL = f"""
WITH a AS (SELECT walk_id, x, epoch_us(timestamp) AS us FROM walk_sensors
           WHERE source = 'accl' AND timestamp IS NOT NULL AND x IS NOT NULL)
SELECT walk_id, make_timestamp({_BUCKET_SQL.format(w=BUCKET_MICROS)}) AS bucket,
       COUNT(*)::BIGINT AS n, AVG(x)::DOUBLE AS mean_x
FROM a GROUP BY 1, 2
"""


def accel_bucket_means_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    return accel_bucket_means(_sensors(spark, base_dir))


def phone_rows(sensors: DataFrame) -> DataFrame:
    """Phone sensor rows with elapsed seconds as whole microseconds."""
    return sensors.where((F.col("source") == "phone") & F.col("elapsed").isNotNull()).select(
        "walk_id", F.round(F.col("elapsed") * 1e6).cast("long").alias("elapsed_us"), "gFx", "Bx", "By")


def best_clock_offset(sensors: DataFrame) -> DataFrame:
    """Per walk, the phone clock offset in [-5, 5] s (tenths) that best matches the accelerometer.

    For every candidate offset the phone's gFx is averaged into the same
    4-second buckets as the accelerometer; the score is the sum over shared
    buckets of mean gFx x mean x. The 101 offsets are a column, not a loop:
    the phone rows are multiplied by 101 and immediately aggregated per
    (walk, offset, bucket) in the same stage, then joined to the
    accelerometer buckets once. Ties go to the smallest offset.
    """
    acc = accel_bucket_means(sensors)
    start = acc.groupBy("walk_id").agg(F.min("bucket").alias("__start"))
    ph = phone_rows(sensors).where(F.col("gFx").isNotNull()).join(start, "walk_id")
    offs = F.array(*[F.lit(o) for o in OFFSET_TENTHS])
    t = F.unix_micros("__start") + F.col("elapsed_us") + F.col("__o") * F.lit(100_000)
    ph = ph.withColumn("__o", F.explode(offs)).groupBy(
        "walk_id", "__o", bucket_of_micros(t).alias("bucket")).agg(F.avg("gFx").alias("__g"))
    scores = ph.join(acc.select("walk_id", "bucket", "mean_x"), ["walk_id", "bucket"]).groupBy(
        "walk_id", "__o").agg(F.sum(F.col("__g") * F.col("mean_x")).alias("score"))
    # Offsets that put the phone rows into the same buckets score the same up
    # to the order of floating-point additions, so scores within a relative
    # SCORE_TIE of the best count as ties and the smallest offset wins.
    top = scores.groupBy("walk_id").agg(F.max("score").alias("__max"))
    near = scores.join(top, "walk_id").where(
        F.col("score") >= F.col("__max") - F.abs(F.col("__max")) * F.lit(SCORE_TIE))
    best = near.groupBy("walk_id").agg(F.min("__o").alias("__o"), F.first("__max").alias("score"))
    walks = sensors.select("walk_id").distinct()
    return walks.join(best, "walk_id", "left").select(
        "walk_id", (F.col("__o") / F.lit(10.0)).alias("best_offset"), "score")


BEST_CLOCK_OFFSET_SQL = f"""
WITH a AS (SELECT walk_id, x, epoch_us(timestamp) AS us FROM walk_sensors
           WHERE source = 'accl' AND timestamp IS NOT NULL AND x IS NOT NULL),
ab AS (SELECT walk_id, {_BUCKET_SQL.format(w=BUCKET_MICROS)} AS b, AVG(x) AS mx FROM a GROUP BY 1, 2),
st AS (SELECT walk_id, MIN(b) AS s FROM ab GROUP BY 1),
p AS (SELECT s.walk_id, o.o, s.s + CAST(round(w.elapsed * 1e6) AS BIGINT) + o.o * 100000 AS us, w.gFx
      FROM walk_sensors w JOIN st s ON w.walk_id = s.walk_id, (SELECT range AS o FROM range(-50, 51)) o
      WHERE w.source = 'phone' AND w.elapsed IS NOT NULL AND w.gFx IS NOT NULL),
pb AS (SELECT walk_id, o, {_BUCKET_SQL.format(w=BUCKET_MICROS)} AS b, AVG(gFx) AS mg FROM p GROUP BY 1, 2, 3),
sc AS (SELECT pb.walk_id, pb.o, SUM(pb.mg * ab.mx) AS score FROM pb JOIN ab ON pb.walk_id = ab.walk_id AND pb.b = ab.b
       GROUP BY 1, 2),
mx AS (SELECT walk_id, MAX(score) AS m FROM sc GROUP BY 1),
best AS (SELECT sc.walk_id, MIN(o) AS o, ANY_VALUE(mx.m) AS score FROM sc JOIN mx ON sc.walk_id = mx.walk_id
         WHERE sc.score >= mx.m - abs(mx.m) * 1e-9 GROUP BY 1)
SELECT w.walk_id, (best.o / 10.0)::DOUBLE AS best_offset, best.score::DOUBLE AS score
FROM (SELECT DISTINCT walk_id FROM walk_sensors) w LEFT JOIN best ON w.walk_id = best.walk_id
"""


def best_clock_offset_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    return best_clock_offset(_sensors(spark, base_dir))


def phone_buckets(sensors: DataFrame, offsets: DataFrame) -> DataFrame:
    """Phone readings re-timed by each walk's best offset and averaged per 4-second bucket."""
    acc = accel_bucket_means(sensors)
    start = acc.groupBy("walk_id").agg(F.min("bucket").alias("__start"))
    ph = phone_rows(sensors).join(start, "walk_id").join(
        offsets.where(F.col("best_offset").isNotNull()).select("walk_id", "best_offset"), "walk_id")
    t = F.unix_micros("__start") + F.col("elapsed_us") + F.round(F.col("best_offset") * 10).cast("long") * 100_000
    return ph.groupBy("walk_id", bucket_of_micros(t).alias("bucket")).agg(
        F.avg("gFx").alias("gFx"), F.avg("Bx").alias("Bx"), F.avg("By").alias("By"))


def sensor_sync(gpx_files: DataFrame, sensors: DataFrame) -> DataFrame:
    """GPS position beside the phone magnetometer per walk and 4-second bucket, after clock correction.

    Buckets must be present in the GPS, phone and accelerometer feeds, with
    every mean non-NULL.
    """
    offsets = best_clock_offset(sensors)
    ph = phone_buckets(sensors, offsets)
    acc = accel_bucket_means(sensors).select("walk_id", "bucket", "mean_x")
    gps = gpx_ingest(gpx_files).where(F.col("point_time").isNotNull()).groupBy(
        "walk_id", bucket_of_micros(F.unix_micros("point_time")).alias("bucket")).agg(
        F.avg("lat").alias("lat"), F.avg("lon").alias("lon"))
    fused = gps.join(ph, ["walk_id", "bucket"]).join(acc, ["walk_id", "bucket"])
    cond = F.lit(True)
    for c in ["lat", "lon", "Bx", "By", "gFx", "mean_x"]:
        cond = cond & F.col(c).isNotNull()
    return fused.where(cond).select("walk_id", F.col("bucket").alias("datetime"), "lat", "lon", "Bx", "By")


def sensor_sync_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    return sensor_sync(_gpx(spark, base_dir), _sensors(spark, base_dir))


def sensor_sync_job(spark: SparkSession, base_dir: str, output_dir: str) -> DataFrame:
    """Fuse the walks; write each walk's track as GPX, the magnetometer as CSV, and the offsets as CSV.

    The per-walk offsets are written as a table (``output_dir/offsets``)
    rather than printed, since there is one line per walk.
    """
    gpx_files, sensors = _gpx(spark, base_dir), _sensors(spark, base_dir)
    fused = sensor_sync(gpx_files, sensors)
    pts = fused.select("walk_id", F.unix_micros("datetime").alias("seq"), "lat", "lon",
                       F.col("datetime").alias("point_time"))
    write_gpx_documents(gpx_documents(pts, with_time=True), f"{output_dir}/gpx")
    fused.select("walk_id", "datetime", "Bx", "By").write.mode("overwrite").partitionBy("walk_id") \
        .option("header", True).csv(f"{output_dir}/magnetometer")
    best_clock_offset(sensors).write.mode("overwrite").option("header", True).csv(f"{output_dir}/offsets")
    return fused


# ---------------------------------------------------------------- smoothing and export

def track_cleanup(gpx_files: DataFrame, sensors: DataFrame) -> DataFrame:
    """Kalman-smoothed tracks with raw and smoothed lengths and the smoothed GPX document.

    Each GPS point takes the clock-corrected phone magnetometer means of its
    4-second bucket; points without them get a prediction but no update.
    """
    pts = gpx_ingest(gpx_files)
    offsets = best_clock_offset(sensors)
    ph = phone_buckets(sensors, offsets).select("walk_id", "bucket", "Bx", "By")
    pts = pts.withColumn("bucket", bucket_of_micros(F.unix_micros("point_time"))).join(
        ph, ["walk_id", "bucket"], "left")
    smoothed = kalman_smooth_chunked(pts.select("walk_id", "seq", "point_time", *GPS_STATE), ["walk_id"], "seq",
                                     GPS_STATE, GPS_TRANSITION, _diag_sq(GPS_OBS_STD), _diag_sq(GPS_TRANS_STD))
    raw_len = path_length(pts).withColumnRenamed("length_m", "raw_length_m")
    sm_len = path_length(smoothed).select("walk_id", F.col("length_m").alias("smoothed_length_m"))
    docs = gpx_documents(smoothed.select("walk_id", "seq", "lat", "lon"), with_time=False)
    return raw_len.join(sm_len, "walk_id").join(docs, "walk_id")


def track_cleanup_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    return track_cleanup(_gpx(spark, base_dir), _sensors(spark, base_dir))


def gpx_export(points: DataFrame, with_time: bool = True) -> DataFrame:
    """One GPX document per walk from a point table."""
    return gpx_documents(points, "walk_id", with_time=with_time)


def gpx_export_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """The walks' own points written back out as GPX documents with timestamps."""
    return gpx_export(gpx_ingest(_gpx(spark, base_dir)), with_time=True)
