"""Hourly page-view dump jobs: top pages per hour, per-language totals, ingest and comparison.

Every row carries the path of the hourly dump it came from; the hour is the
first ``YYYYMMDD-HH`` stamp inside that path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakelab.functions.text import hour_stamp, hour_timestamp, percent_decoded
from lakelab.operators.relational import ordered_index, top_rows_per_group
from lakelab.sources import schemas
from lakelab.sources.files import read_csv, with_source_file, write_sorted
from lakelab.sources.tables import read_table

ENGLISH = "en"
MAIN_PAGE = "Main_Page"
EXCLUDED_PREFIX = "Special"


def _pagecounts(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "pagecounts")


def read_dump_files(spark: SparkSession, path: str) -> DataFrame:
    """Space-separated headerless dump files, each row tagged with its file path."""
    return with_source_file(read_csv(spark, path, schemas.PAGECOUNTS, header=False, sep=" ",
                                     quoted=False), "file_name")


def hourly_top_pages(pagecounts: DataFrame, language: str = ENGLISH, excluded_prefix: str = EXCLUDED_PREFIX,
                     main_page: str = MAIN_PAGE) -> DataFrame:
    """Per hour, every row at the maximum view count among the kept English titles.

    Kept: language exactly ``language``, title not ``main_page``, title not
    starting with ``excluded_prefix`` (case-sensitive), non-NULL views. Ties
    all stay; rows with a NULL hour form one group. Ordered by hour, title.
    """
    kept = pagecounts.select(hour_stamp(F.col("file_name")).alias("hour"), "language", "title",
                             "times_requested").where(
        (F.col("language") == F.lit(language)) & (F.col("title") != F.lit(main_page))
        & ~F.col("title").startswith(excluded_prefix) & F.col("times_requested").isNotNull())
    top = top_rows_per_group(kept, ["hour"], "times_requested")
    return top.select("hour", "title", "times_requested").orderBy("hour", "title")


HOURLY_TOP_PAGES_SQL = """
WITH f AS (
  SELECT NULLIF(regexp_extract(file_name, '([0-9]{8}-[0-9]{2})', 1), '') AS hour, title, times_requested
  FROM pagecounts
  WHERE language = 'en' AND title <> 'Main_Page' AND NOT starts_with(title, 'Special')
    AND times_requested IS NOT NULL),
m AS (SELECT hour, MAX(times_requested) AS mx FROM f GROUP BY hour)
SELECT f.hour, f.title, f.times_requested::BIGINT AS times_requested
FROM f JOIN m ON f.hour IS NOT DISTINCT FROM m.hour AND f.times_requested = m.mx
"""


def hourly_top_pages_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    return hourly_top_pages(_pagecounts(spark, base_dir))


def hourly_top_pages_job(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Read the dump files with the declared schema; write CSV sorted by hour, then title."""
    result = hourly_top_pages(read_dump_files(spark, input_dir))
    write_sorted(result, ["hour", "title"], output_dir, header=False)
    return result


def language_hourly_views(pagecounts: DataFrame) -> DataFrame:
    """Rows, total views and total bytes per hour and language."""
    return pagecounts.groupBy(hour_stamp(F.col("file_name")).alias("hour"), "language").agg(
        F.count(F.lit(1)).alias("pages"), F.sum("times_requested").alias("views"),
        F.sum("total_bytes").alias("bytes"))


LANGUAGE_HOURLY_VIEWS_SQL = """
SELECT NULLIF(regexp_extract(file_name, '([0-9]{8}-[0-9]{2})', 1), '') AS hour, language,
       COUNT(*)::BIGINT AS pages, SUM(times_requested)::BIGINT AS views, SUM(total_bytes)::BIGINT AS bytes
FROM pagecounts GROUP BY 1, 2
"""


def language_hourly_views_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    return language_hourly_views(_pagecounts(spark, base_dir))


def pagecounts_ingest(pagecounts: DataFrame) -> DataFrame:
    """Typed rows with ``hour`` as the UTC start of the hour named in the file path."""
    return pagecounts.select(hour_timestamp(F.col("file_name")).alias("hour"), "language", "title",
                             "times_requested", "total_bytes")


PAGECOUNTS_INGEST_SQL = """
SELECT try_strptime(regexp_extract(file_name, '([0-9]{8}-[0-9]{2})', 1), '%Y%m%d-%H') AS hour,
       language, title, times_requested, total_bytes
FROM pagecounts
"""


def pagecounts_ingest_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    return pagecounts_ingest(_pagecounts(spark, base_dir))


def pagecounts_ingest_job(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Read dump files, record each row's path, and write Parquet partitioned by hour."""
    result = pagecounts_ingest(read_dump_files(spark, input_dir))
    result.write.mode("overwrite").partitionBy("hour").parquet(output_dir)
    return result


def page_popularity_comparison(pagecounts: DataFrame, first_hour: str = "20160801-00",
                               second_hour: str = "20160801-01") -> DataFrame:
    """First-hour rows ranked by views, beside the same titles' views in the second hour.

    rank is the zero-based position by views (descending, NULL last), then
    title and language. It is computed inside chunks of equal views and title
    prefix plus running chunk counts, so no single task sorts the whole hour.
    views2 sums the second hour's rows of the same title in any language.
    """
    first = pagecounts.where(F.col("file_name").contains(first_hour)).select(
        "language", "title", F.col("times_requested").alias("views"))
    second = pagecounts.where(F.col("file_name").contains(second_hour)).groupBy("title").agg(
        F.sum("times_requested").alias("views2"))
    ranked = ordered_index(
        first,
        order=[F.col("views").desc_nulls_last(), F.col("title").asc(), F.col("language").asc()],
        chunks=[("__c_views", F.col("views"), False), ("__c_title", F.substring("title", 1, 2), True)],
        name="rank")
    return ranked.join(second, "title", "left").select("rank", "language", "title", "views", "views2")


PAGE_POPULARITY_COMPARISON_SQL = """
WITH f AS (SELECT language, title, times_requested AS views FROM pagecounts
           WHERE contains(file_name, '20160801-00')),
s AS (SELECT title, SUM(times_requested) AS views2 FROM pagecounts
      WHERE contains(file_name, '20160801-01') GROUP BY title)
SELECT (ROW_NUMBER() OVER (ORDER BY f.views DESC NULLS LAST, f.title, f.language) - 1)::BIGINT AS rank,
       f.language, f.title, f.views::BIGINT AS views, s.views2::BIGINT AS views2
FROM f LEFT JOIN s ON f.title = s.title
"""


def page_popularity_comparison_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    return page_popularity_comparison(_pagecounts(spark, base_dir))


def article_daily_views(pagecounts: DataFrame) -> DataFrame:
    """Views of every article per day, over all spellings of its title, beside the day before.

    Rows without a valid hour in their path are left out. An encoded and a plain title are
    one article; nothing else about titles is normalised.
    """
    day = F.to_date(hour_timestamp("file_name"))
    views = pagecounts.select(day.alias("day"), "language", "title", "times_requested").where("day IS NOT NULL").groupBy(
        "day", "language", "title").agg(F.sum("times_requested").alias("views"))  # decodes each title once a day
    views = views.groupBy("day", "language", percent_decoded("title").alias("article")).agg(
        F.coalesce(F.sum("views"), F.lit(0)).alias("views"))
    by_day = Window.partitionBy("language", "article").orderBy("day")
    return views.withColumn("previous_views", F.when(
        F.lag("day").over(by_day) == F.date_sub("day", 1), F.lag("views").over(by_day)))


def article_daily_views_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    return article_daily_views(_pagecounts(spark, base_dir))
