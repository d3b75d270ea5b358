import os
import tempfile

import pytest
from pyspark.sql import functions as F

from lakelab.plans import logs as L
from lakelab.plans import pagecounts as P
from lakelab.plans import upsert as U
from lakelab.plans import weather as W
from lakelab.sources.tables import read_table
from lakelab.streaming import jobs as J
from lakelab.streaming.publish import latest, run_until_idle
from tests.oracle import assert_same, rows


def _split_files(spark, base, table, parts):
    """Write a table as several shuffled Parquet files, to arrive as several micro-batches."""
    folder = tempfile.mkdtemp(prefix=f"lakelab-src-{table}-")
    df = read_table(spark, base, table).withColumn("__r", F.rand(7))
    df.repartition(parts, "__r").drop("__r").write.mode("overwrite").parquet(folder)
    return folder


def _same(a, b):
    assert rows(a.toPandas()) == rows(b.toPandas())


@pytest.mark.parametrize("scale", ["medium", "odd"])
def test_forum_averages_in_batches_with_restart(spark, request, scale):
    base = request.getfixturevalue(scale)
    src = _split_files(spark, base, "comments", 6)
    root = tempfile.mkdtemp(prefix="lakelab-stream-")
    schema = read_table(spark, base, "comments").schema
    q = J.forum_averages_stream(spark, src, f"{root}/ck", f"{root}/out", schema, "parquet", files_per_batch=2)
    q.processAllAvailable()
    q.stop()
    # restart from the checkpoint: nothing is counted twice
    q = J.forum_averages_stream(spark, src, f"{root}/ck", f"{root}/out", schema, "parquet", files_per_batch=2)
    run_until_idle(q)
    got = latest(spark, f"{root}/out").select("subreddit", "comment_count", "average_score")
    want = read_table(spark, base, "comments").groupBy("subreddit").agg(
        F.count(F.lit(1)).alias("comment_count"), F.avg("score").alias("average_score"))
    _same(got, want)


def test_host_totals_in_batches(spark, medium):
    src = _split_files(spark, medium, "access_log", 5)
    root = tempfile.mkdtemp(prefix="lakelab-stream-")
    q = J.host_totals_stream(spark, src, f"{root}/ck", f"{root}/out",
                             read_table(spark, medium, "access_log").schema, "parquet", files_per_batch=1)
    run_until_idle(q)
    _same(latest(spark, f"{root}/out"), L.host_totals(L.access_log_ingest_tables(spark, medium)))


@pytest.mark.parametrize("scale", ["medium", "odd"])
def test_hourly_top_pages_in_batches(spark, request, scale):
    base = request.getfixturevalue(scale)
    src = _split_files(spark, base, "pagecounts", 6)
    root = tempfile.mkdtemp(prefix="lakelab-stream-")
    q = J.hourly_top_pages_stream(spark, src, f"{root}/ck", f"{root}/out",
                                  read_table(spark, base, "pagecounts").schema, "parquet", files_per_batch=1)
    run_until_idle(q)
    _same(latest(spark, f"{root}/out"), P.hourly_top_pages_tables(spark, base))


def test_observation_etl_exactly_once(spark, odd):
    src = _split_files(spark, odd, "weather_obs", 4)
    root = tempfile.mkdtemp(prefix="lakelab-stream-")
    schema = read_table(spark, odd, "weather_obs").schema
    for _ in range(2):
        q = J.observation_etl_stream(spark, src, f"{root}/ck", f"{root}/out", schema, "parquet", files_per_batch=1)
        run_until_idle(q)
    got = spark.read.schema("station string, date string, tmax double").json(f"{root}/out")
    _same(got, W.observation_etl_tables(spark, odd))


def test_sensor_windows_count_repeats_once(spark, odd):
    src = _split_files(spark, odd, "sysinfo", 4)
    root = tempfile.mkdtemp(prefix="lakelab-stream-")
    q = J.sensor_window_means_stream(spark, src, f"{root}/ck", f"{root}/out",
                                     read_table(spark, odd, "sysinfo").schema, "parquet", files_per_batch=1)
    run_until_idle(q)
    got = latest(spark, f"{root}/out")
    from lakelab.plans.sensors import sysinfo_ingest_tables
    from lakelab.functions.time import floor_timestamp
    ing = sysinfo_ingest_tables(spark, odd)
    want = ing.groupBy("host", floor_timestamp("timestamp", 600).alias("window_start")).agg(
        F.count(F.lit(1)).alias("readings"), F.avg("temperature").alias("mean_temperature"),
        F.avg("cpu_percent").alias("mean_cpu"))
    _same(got, want)


@pytest.mark.parametrize("scale", ["medium", "odd"])
def test_latest_upsert_matches_sql(spark, request, scale):
    base = request.getfixturevalue(scale)
    assert_same(U.comments_latest_upsert_tables(spark, base), base, U.COMMENTS_LATEST_UPSERT_SQL)


def test_upsert_merge_is_order_free_and_idempotent(spark, odd):
    comments = read_table(spark, odd, "comments")
    parts = comments.randomSplit([0.3, 0.3, 0.4], seed=11)
    target = os.path.join(tempfile.mkdtemp(prefix="lakelab-upsert-"), "current")
    for i, p in enumerate(reversed(parts)):
        U.merge_batch(spark, target, p, i)
    U.merge_batch(spark, target, parts[0], len(parts))
    _same(U.current_table(spark, target), U.comments_latest_upsert(comments))
    U.compact(spark, target)
    U.merge_batch(spark, target, parts[1], len(parts) + 1)
    _same(U.current_table(spark, target), U.comments_latest_upsert(comments))


@pytest.mark.parametrize("order", [(3, "fold", 2, 1), (1, "fold", 3, "fold", 2, "fold"), (2, 3, "fold", 3, 1)])
def test_late_batches_survive_compaction(spark, odd, order):
    comments = read_table(spark, odd, "comments")
    parts = dict(enumerate(comments.randomSplit([0.3, 0.3, 0.4], seed=5), 1))
    target = os.path.join(tempfile.mkdtemp(prefix="lakelab-upsert-"), "current")
    for step in order:
        if step == "fold":
            U.compact(spark, target)
        else:
            U.merge_batch(spark, target, parts[step], step)
    _same(U.current_table(spark, target), U.comments_latest_upsert(comments))


def test_top_pages_from_dump_files(spark, tmp_out):
    """Dump files hold quotes and commas as ordinary characters; the batch job reads the same files."""
    hours = {"00": ['en "Quoted 5 1', "en A,B 5 1", "de X 99 1", "en Main_Page 50 1"], "01": ["en Special:Y 9 1", "en a\\b 3 1", "en C 2 1"]}
    for hour, lines in hours.items():
        with open(f"{tmp_out}/pagecounts-20160801-{hour}0000", "w", encoding="utf-8") as file:
            file.write("\n".join(lines) + "\n")
    root = tempfile.mkdtemp(prefix="lakelab-stream-")
    run_until_idle(J.hourly_top_pages_stream(spark, tmp_out, f"{root}/ck", f"{root}/out", fmt="csv", files_per_batch=1))
    got = latest(spark, f"{root}/out").select("hour", "title", "times_requested")
    assert sorted(map(tuple, got.collect())) == [("20160801-00", '"Quoted', 5), ("20160801-00", "A,B", 5), ("20160801-01", "a\\b", 3)]
    _same(got, P.hourly_top_pages(P.read_dump_files(spark, tmp_out)))


def test_carriage_returns_in_log_files(spark, tmp_out):
    # made-up log lines; the one with a trailing carriage return does not match the format
    line = 'h{} - - [01/Jan/2024:00:00:07 +0000] "GET /a HTTP/1.0" 200 5'
    with open(f"{tmp_out}/log.txt", "w", newline="") as file:
        file.write(line.format(1) + "\n" + line.format(2) + "\r\n" + line.format(1) + "\n")
    root = tempfile.mkdtemp(prefix="lakelab-stream-")
    run_until_idle(J.host_totals_stream(spark, tmp_out, f"{root}/ck", f"{root}/out"))
    assert [tuple(r) for r in latest(spark, f"{root}/out").select("hostname", "requests", "total_bytes").collect()] == [("h1", 2, 10)]
