"""Whether new authors stay: activity of each month's newcomers in the months after."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakelab.plans.comments import with_utc_date
from lakelab.plans.threads import NOBODY
from lakelab.sources.tables import read_table


def author_cohort_retention(comments: DataFrame) -> DataFrame:
    """Share of the authors who began in a month that still write in every later month.

    A cohort is the authors with their first comment in the same UTC month, in whichever
    forum. Each cohort has a row for every month up to the last one with a comment, also for
    months in which none of its authors wrote. Deleted authors and comments without a
    readable time are left out.
    """
    written = with_utc_date(comments).where(F.col("author") != NOBODY).select("author", F.trunc("date", "month").alias("month"))
    # an author's set holds months, not comments, so it stays small however much someone writes
    authors = written.groupBy("author").agg(F.min("month").alias("cohort_month"), F.collect_set("month").alias("months"))
    active = authors.select("cohort_month", F.explode("months").alias("month")).groupBy("cohort_month", "month").agg(
        F.count(F.lit(1)).alias("active"))
    # a cohort's months fit in one map, so the comments are shuffled only once
    found = active.groupBy("cohort_month").agg(F.map_from_entries(F.collect_list(F.struct("month", "active"))).alias("found"))
    last = written.agg(F.max("month")).scalar()
    months = found.withColumn("last", last).select("cohort_month", "found", F.explode(
        F.sequence("cohort_month", "last", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    return months.select(
        "cohort_month", F.months_between("month", "cohort_month").cast("int").alias("months_since"),
        F.col("found")[F.col("cohort_month")].alias("cohort_size"),
        F.coalesce(F.col("found")[F.col("month")], F.lit(0)).alias("active")).withColumn(
        "retention", F.col("active") / F.col("cohort_size"))


AUTHOR_COHORT_RETENTION_SQL = """
WITH written AS (
  SELECT DISTINCT author, date_trunc('month', DATE '1970-01-01'
    + CAST(floor(CAST(created_utc AS BIGINT) / 86400) AS INTEGER))::DATE AS month
  FROM comments WHERE regexp_full_match(created_utc, '-?[0-9]{1,18}') AND author <> '[deleted]'),
started AS (SELECT author, min(month) AS cohort_month FROM written GROUP BY author),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM started GROUP BY cohort_month),
months AS (
  SELECT cohort_month, cohort_size, unnest(generate_series(cohort_month, (SELECT max(month) FROM written), INTERVAL 1 MONTH))::DATE AS month
  FROM sizes),
found AS (SELECT cohort_month, month, count(*) AS active FROM written JOIN started USING (author) GROUP BY ALL)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_since, cohort_size,
       coalesce(active, 0) AS active, coalesce(active, 0) / cohort_size AS retention
FROM months LEFT JOIN found USING (cohort_month, month)
"""


def author_cohort_retention_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    return author_cohort_retention(read_table(spark, base_dir, "comments"))
