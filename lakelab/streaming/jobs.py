"""The streaming jobs.

Each ``*_stream`` function starts a query over ``source`` (a folder or glob
of files in ``fmt``), keeps its state under ``checkpoint``, publishes into
``target`` after every micro-batch, and returns the running query. The
``*_tables`` functions run one such job over a table's files until the input
is consumed and return the published result.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from lakelab.functions.text import hour_stamp
from lakelab.functions.time import floor_timestamp
from lakelab.plans.logs import access_log_ingest
from lakelab.plans.pagecounts import EXCLUDED_PREFIX, ENGLISH, MAIN_PAGE
from lakelab.plans.weather import observation_etl
from lakelab.session import prepare, scratch_path
from lakelab.sources import schemas
from lakelab.sources.files import with_source_file
from lakelab.sources.tables import stream_glob
from lakelab.streaming.publish import latest, merge_by_keys, run_until_idle

WINDOW_SECONDS = 600


def _read(spark: SparkSession, source: str, schema, fmt: str, files_per_batch: int | None, **options: str) -> DataFrame:
    prepare(spark)
    r = spark.readStream.schema(schema).format(fmt)
    if files_per_batch:
        r = r.option("maxFilesPerTrigger", files_per_batch)
    if fmt == "csv":
        r = r.option("header", False)
    if fmt == "text":
        r = r.option("lineSep", "\n")  # a carriage return belongs to its line
    return r.options(**options).load(source)


def _merge_sink(keys, finalize=None):
    def sink(batch: DataFrame, epoch: int, target: str):
        out = finalize(batch) if finalize else batch
        merge_by_keys(batch.sparkSession, out, target, epoch, keys)
    return sink


def _start(df: DataFrame, name: str, checkpoint: str, target: str, keys, finalize=None, mode: str = "update"):
    sink = _merge_sink(keys, finalize)
    return (df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).queryName(name)
            .foreachBatch(lambda b, e: sink(b, e, target)).start())


def _table_schema(spark: SparkSession, base_dir: str, name: str) -> T.StructType:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet").schema


def _run_on_table(spark, base_dir, table, starter, result_schema):
    prepare(spark)
    root = scratch_path(spark, f"stream-{table}")
    q = starter(spark, stream_glob(base_dir, table), f"{root}/checkpoint", f"{root}/result",
                _table_schema(spark, base_dir, table), "parquet")
    run_until_idle(q)
    return latest(spark, f"{root}/result", result_schema)


# ---------------------------------------------------------------- forum averages

def forum_averages_stream(spark, source, checkpoint, target, schema=schemas.COMMENTS, fmt="json",
                          files_per_batch=None):
    """Running comment count and mean score per forum; every row counts, however late."""
    s = _read(spark, source, schema, fmt, files_per_batch)
    agg = s.groupBy("subreddit").agg(F.count(F.lit(1)).alias("comment_count"),
                                     F.sum(F.col("score").cast("double")).alias("__sum"),
                                     F.count("score").alias("__n"))

    def finalize(b):
        return b.select("subreddit", "comment_count",
                        F.when(F.col("__n") > 0, F.col("__sum") / F.col("__n")).alias("average_score"))
    return _start(agg, "forum_averages", checkpoint, target, ["subreddit"], finalize)


def streaming_forum_averages_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    return _run_on_table(spark, base_dir, "comments", forum_averages_stream,
                         "subreddit string, comment_count bigint, average_score double")


# ---------------------------------------------------------------- host totals

def host_totals_stream(spark, source, checkpoint, target, schema=None, fmt="text", files_per_batch=None):
    """Running request count and bytes per host over log lines."""
    s = _read(spark, source, schema or T.StructType([T.StructField("value", T.StringType())]), fmt,
              files_per_batch)
    agg = access_log_ingest(s).groupBy("hostname").agg(F.count(F.lit(1)).alias("requests"),
                                                      F.sum("bytes").alias("total_bytes"))
    return _start(agg, "host_totals", checkpoint, target, ["hostname"])


def streaming_host_totals_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    return _run_on_table(spark, base_dir, "access_log", host_totals_stream,
                         "hostname string, requests bigint, total_bytes bigint")


# ---------------------------------------------------------------- hourly top pages

_TOP_STATE = T.StructType([T.StructField("top", T.LongType()), T.StructField("titles", T.StringType())])
_TOP_OUT = T.StructType([T.StructField("hour", T.StringType()), T.StructField("title", T.StringType()),
                         T.StructField("times_requested", T.LongType())])


def _update_hour(key, batches, state):
    """Per hour, keep the maximum views seen and how many rows of each title sit at it."""
    hour = key[0]
    if state.exists:
        top, titles = state.get
        counts = json.loads(titles)
    else:
        top, counts = None, {}
    for pdf in batches:
        if pdf.empty:
            continue
        m = int(pdf["times_requested"].max())
        at = pdf.loc[pdf["times_requested"] == m, "title"].value_counts()
        if top is None or m > top:
            top, counts = m, {}
        if m == top:
            for t, c in at.items():
                counts[t] = counts.get(t, 0) + int(c)
    state.update((top, json.dumps(counts, sort_keys=True)))
    rows = [(hour, t, top) for t, c in sorted(counts.items()) for _ in range(c)]
    yield pd.DataFrame(rows, columns=["hour", "title", "times_requested"])


def hourly_top_pages_stream(spark, source, checkpoint, target, schema=None, fmt="parquet", files_per_batch=None):
    """Per-hour top English titles over arriving dump rows (which carry ``file_name``).

    The state per hour is the maximum view count and the titles at it, so it
    stays as small as the ties; an hour updated by a batch replaces its rows
    in the published table. With ``fmt`` csv, ``source`` holds dump files as the batch job
    reads them: separated by spaces, without quoting, their hour in their path.
    """
    if fmt == "csv":
        s = with_source_file(_read(spark, source, schema or schemas.PAGECOUNTS, fmt, files_per_batch, sep=" ", quote="",
                                   escape="\u0000"))
    else:
        s = _read(spark, source, schema, fmt, files_per_batch)
    kept = s.select(hour_stamp(F.col("file_name")).alias("hour"), "language", "title", "times_requested").where(
        (F.col("language") == F.lit(ENGLISH)) & (F.col("title") != F.lit(MAIN_PAGE))
        & ~F.col("title").startswith(EXCLUDED_PREFIX) & F.col("times_requested").isNotNull())
    tops = kept.select("hour", "title", "times_requested").groupBy("hour").applyInPandasWithState(
        _update_hour, _TOP_OUT, _TOP_STATE, "update", GroupStateTimeout.NoTimeout)
    return _start(tops, "hourly_top_pages", checkpoint, target, ["hour"])


def streaming_hourly_top_pages_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    return _run_on_table(spark, base_dir, "pagecounts", hourly_top_pages_stream,
                         "hour string, title string, times_requested bigint")


# ---------------------------------------------------------------- observation cleaning

def observation_etl_stream(spark, source, checkpoint, target, schema=schemas.WEATHER_OBS, fmt="csv",
                           files_per_batch=None):
    """Canadian TMAX cleaning appended to a gzip JSON-lines file sink.

    The file sink records committed files in its own log, so each kept row
    is delivered exactly once, also across restarts.
    """
    s = _read(spark, source, schema, fmt, files_per_batch)
    return (observation_etl(s).writeStream.format("json").option("compression", "gzip")
            .option("checkpointLocation", checkpoint).outputMode("append").queryName("observation_etl")
            .start(target))


def streaming_observation_etl_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    prepare(spark)
    root = scratch_path(spark, "stream-weather_obs")
    q = observation_etl_stream(spark, stream_glob(base_dir, "weather_obs"), f"{root}/checkpoint", f"{root}/result",
                               _table_schema(spark, base_dir, "weather_obs"), "parquet")
    run_until_idle(q)
    return spark.read.schema("station string, date string, tmax double").json(f"{root}/result")


# ---------------------------------------------------------------- sensor windows

def sensor_window_means_stream(spark, source, checkpoint, target, schema=schemas.SYSINFO, fmt="csv",
                               files_per_batch=None, window_seconds: int = WINDOW_SECONDS):
    """Ten-minute mean temperature and CPU use per host; a repeated reading counts once, late ones too."""
    s = _read(spark, source, schema, fmt, files_per_batch)
    uniq = s.dropDuplicates(["host", "timestamp"])
    clean = uniq.select("host", floor_timestamp("timestamp", window_seconds).alias("window_start"),
                        F.when(~F.isnan("temperature"), F.col("temperature")).alias("t"),
                        F.when(~F.isnan("cpu_percent"), F.col("cpu_percent")).alias("c"))
    agg = clean.groupBy("host", "window_start").agg(F.count(F.lit(1)).alias("readings"),
                                                    F.avg("t").alias("mean_temperature"),
                                                    F.avg("c").alias("mean_cpu"))
    return _start(agg, "sensor_window_means", checkpoint, target, ["host", "window_start"])


def streaming_sensor_window_means_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    return _run_on_table(spark, base_dir, "sysinfo", sensor_window_means_stream,
                         "host string, window_start timestamp, readings bigint, mean_temperature double, "
                         "mean_cpu double")
