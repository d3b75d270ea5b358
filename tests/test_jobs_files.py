"""File jobs: write inputs in the exchanged formats, run the job, read its output back."""

import glob
import gzip
import os

from pyspark.sql import functions as F

from lakelab.plans import comments as C
from lakelab.plans import pagecounts as P
from lakelab.plans import weather as W
from lakelab.sources.tables import read_table
from tests.oracle import rows


def test_forum_averages_job_round_trip(spark, odd, tmp_out):
    src = os.path.join(tmp_out, "comments")
    read_table(spark, odd, "comments").write.mode("overwrite").json(src)
    C.forum_averages_job(spark, src, os.path.join(tmp_out, "out"))
    by_name = spark.read.schema("subreddit string, average_score double").option("header", True) \
        .csv(os.path.join(tmp_out, "out", "by_name"))
    assert rows(by_name.toPandas()) == rows(C.forum_averages_tables(spark, odd).toPandas())
    names = [r.subreddit for r in by_name.collect()]
    assert names == sorted(names, key=lambda s: s.encode())
    by_score = spark.read.schema("subreddit string, average_score double").option("header", True) \
        .csv(os.path.join(tmp_out, "out", "by_score")).collect()
    scores = [r.average_score for r in by_score if r.average_score is not None]
    assert scores == sorted(scores, reverse=True)


def test_hourly_top_pages_job_reads_hour_from_path(spark, medium, tmp_out):
    pc = read_table(spark, medium, "pagecounts").where(
        ~F.col("title").contains(" "))
    src = os.path.join(tmp_out, "dumps")
    # one folder per hourly dump, named like the original files
    for name in [r.file_name for r in pc.select("file_name").distinct().limit(6).collect()]:
        part = pc.where((F.col("file_name") == name) & F.col("times_requested").isNotNull()).select(
            F.concat_ws(" ", "language", "title", F.col("times_requested").cast("string"),
                        F.coalesce(F.col("total_bytes"), F.lit(0)).cast("string")))
        part.coalesce(1).write.text(os.path.join(src, os.path.basename(name).replace(".gz", "")))
    result = P.hourly_top_pages_job(spark, os.path.join(src, "*"), os.path.join(tmp_out, "out")).collect()
    assert result and all(r.hour is not None for r in result)
    hours = [r.hour for r in result]
    assert hours == sorted(hours)


def test_observation_etl_job_writes_gzip(spark, odd, tmp_out):
    src = os.path.join(tmp_out, "obs")
    read_table(spark, odd, "weather_obs").write.mode("overwrite").csv(src)
    W.observation_etl_job(spark, src, os.path.join(tmp_out, "out"))
    files = glob.glob(os.path.join(tmp_out, "out", "*.json.gz"))
    assert files
    with gzip.open(files[0], "rt") as fh:
        fh.readline()
    got = spark.read.schema("station string, date string, tmax double").json(os.path.join(tmp_out, "out"))
    assert rows(got.toPandas()) == rows(W.observation_etl_tables(spark, odd).toPandas())


def test_access_log_job_reads_text(spark, odd, tmp_out):
    from lakelab.plans import logs as L
    src = os.path.join(tmp_out, "logs")
    read_table(spark, odd, "access_log").write.mode("overwrite").text(src)
    got = L.access_log_ingest_job(spark, src, os.path.join(tmp_out, "out"))
    back = spark.read.parquet(os.path.join(tmp_out, "out"))
    assert rows(back.toPandas()) == rows(L.access_log_ingest_tables(spark, odd).toPandas())
    assert got.count() == back.count()


def test_dump_titles_are_read_literally(spark, tmp_out):
    titles = ['"Heroes"', '"open', 'back\\slash', "a'b", 'x"y"z']
    spark.createDataFrame([(f"en {t} {k + 5} 7",) for k, t in enumerate(titles)], "value string").coalesce(1).write.text(
        os.path.join(tmp_out, "pagecounts-20160801-120000"))
    got = P.read_dump_files(spark, os.path.join(tmp_out, "*")).select("title", "times_requested", "total_bytes").collect()
    assert sorted(tuple(r) for r in got) == sorted((t, k + 5, 7) for k, t in enumerate(titles))
