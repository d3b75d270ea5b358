"""Forum comment jobs: averages, top authors, word counts, daily activity and tests.

Input is the comment dump (one row per stored comment; verbatim repeats and
re-crawled versions of an id are separate rows unless a job says otherwise).
Forum names are compared exactly: case and digits matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakelab.functions.text import extract_rating, words
from lakelab.functions.time import (epoch_seconds_from_text, is_weekend, iso_week, iso_year,
                                    utc_date_from_epoch)
from lakelab.operators import hypothesis as H
from lakelab.operators.regression import linear_trend
from lakelab.operators.relational import equal_width_histogram, join_on_keys, shared_histogram, top_rows_per_group
from lakelab.session import checkpoint_root
from lakelab.sources import schemas
from lakelab.sources.files import read_json_lines, read_text_lines, write_csv, write_json, write_sorted
from lakelab.sources.tables import read_table

STUDY_START = "2012-01-01"
STUDY_END = "2013-12-31"


def _comments(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "comments")


# ---------------------------------------------------------------- averages

def forum_averages(comments: DataFrame) -> DataFrame:
    """Mean score per forum (NULL scores ignored; all-NULL forum gives NULL)."""
    return comments.groupBy("subreddit").agg(F.avg(F.col("score").cast("double")).alias("average_score"))


FORUM_AVERAGES_SQL = """
SELECT subreddit, AVG(score)::DOUBLE AS average_score FROM comments GROUP BY subreddit
"""


def forum_averages_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    return forum_averages(_comments(spark, base_dir))


def forum_averages_job(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Read JSON comment files with the declared schema; write the averages twice as CSV.

    ``output_dir/by_name`` is ordered by forum name, ``output_dir/by_score``
    by descending mean. Earlier output is overwritten.
    """
    result = forum_averages(read_json_lines(spark, input_dir, schemas.COMMENTS))
    write_sorted(result, [F.col("subreddit").asc()], f"{output_dir}/by_name", header=True)
    write_sorted(result, [F.col("average_score").desc(), F.col("subreddit").asc()],
                 f"{output_dir}/by_score", header=True)
    return result


def forum_score_summary(comments: DataFrame) -> DataFrame:
    """Count, mean, sample standard deviation, minimum and maximum score per forum."""
    s = F.col("score")
    return comments.groupBy("subreddit").agg(
        F.count(s).alias("n"), F.avg(s.cast("double")).alias("mean_score"),
        F.stddev_samp(s.cast("double")).alias("std_score"),
        F.min(s).alias("min_score"), F.max(s).alias("max_score"))


FORUM_SCORE_SUMMARY_SQL = """
SELECT subreddit, COUNT(score)::BIGINT AS n, AVG(score)::DOUBLE AS mean_score,
       STDDEV_SAMP(score)::DOUBLE AS std_score, MIN(score)::BIGINT AS min_score,
       MAX(score)::BIGINT AS max_score
FROM comments GROUP BY subreddit
"""


def forum_score_summary_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    return forum_score_summary(_comments(spark, base_dir))


# Rank accuracy of the approximate median: relative rank error 1 / accuracy.
MEDIAN_ACCURACY = 10_000


def approx_forum_median_score(comments: DataFrame, accuracy: int = MEDIAN_ACCURACY) -> DataFrame:
    """Approximate median score per forum with a bounded rank error (1 / accuracy of n).

    ``percentile_approx`` keeps a mergeable quantile sketch per forum, so even a
    forum holding a large share of all rows is summarised map-side; the value
    returned always occurs in the data.
    """
    s = F.col("score")
    return comments.where(s.isNotNull()).groupBy("subreddit").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(s, 0.5, accuracy).cast("long").alias("median_score"))


def approx_forum_median_score_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx_forum_median_score(_comments(spark, base_dir))


# ---------------------------------------------------------------- best author

def best_relative_author(comments: DataFrame, drop_nonpositive: bool = False) -> DataFrame:
    """Authors of each forum's top-scoring comments, with top score / mean score.

    Ties and verbatim repeats all appear. Forums with a mean of 0 or below keep
    their rows with a NULL ``rel_score``, or are left out with
    ``drop_nonpositive``. Ordered by forum, then author.
    """
    means = comments.groupBy("subreddit").agg(F.avg(F.col("score").cast("double")).alias("__avg"))
    if drop_nonpositive:
        means = means.where(F.col("__avg") > 0)
    top = top_rows_per_group(comments.select("subreddit", "author", "score"), ["subreddit"], "score")
    return join_on_keys(top, means, ["subreddit"]).select(
        "subreddit", "author",
        F.when(F.col("__avg") > 0, F.try_divide("score", "__avg")).alias("rel_score")).orderBy("subreddit", "author")


BEST_RELATIVE_AUTHOR_SQL = """
WITH s AS (SELECT subreddit, AVG(score) AS a, MAX(score) AS m FROM comments GROUP BY subreddit)
SELECT c.subreddit, c.author, (CASE WHEN s.a > 0 THEN s.m / s.a END)::DOUBLE AS rel_score
FROM comments c JOIN s ON c.subreddit = s.subreddit
WHERE c.score = s.m
"""


def best_relative_author_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    return best_relative_author(_comments(spark, base_dir))


def best_relative_author_job(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Read JSON comments with the declared schema; write JSON lines sorted by forum, then author."""
    result = best_relative_author(read_json_lines(spark, input_dir, schemas.COMMENTS))
    write_sorted(result, ["subreddit", "author"], output_dir, fmt="json")
    return result


# ---------------------------------------------------------------- words

def word_count(bodies: DataFrame, text_col: str = "body") -> DataFrame:
    """Occurrences of every lower-cased word; most frequent first, then by word.

    The explode feeds a partial aggregate in the same stage, so each task
    ships one row per distinct word it saw, not one per occurrence.
    """
    w = bodies.select(F.explode(words(F.col(text_col))).alias("word"))
    return w.groupBy("word").agg(F.count(F.lit(1)).alias("count")) \
        .orderBy(F.col("count").desc(), F.col("word").asc())


WORD_COUNT_SQL = """
SELECT word, COUNT(*)::BIGINT AS count
FROM (SELECT unnest(regexp_split_to_array(lower(body), '[!-/:-@\\[-`{-~\\t\\n\\x0B\\f\\r ]+')) AS word
      FROM comments WHERE body IS NOT NULL)
WHERE word <> ''
GROUP BY word
"""


def word_count_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    return word_count(_comments(spark, base_dir))


def word_count_job(spark: SparkSession, input_path: str, output_dir: str, text: bool = True) -> DataFrame:
    """Count words of plain text lines (or of JSON comment bodies) and write CSV in result order."""
    if text:
        src = read_text_lines(spark, input_path)
        result = word_count(src, "value")
    else:
        result = word_count(read_json_lines(spark, input_path, schemas.COMMENTS))
    write_csv(result, output_dir, header=False)
    return result


# ---------------------------------------------------------------- daily activity

def with_utc_date(comments: DataFrame) -> DataFrame:
    """Adds ``date``: the UTC calendar day of ``created_utc``; rows without an integer time are dropped."""
    secs = epoch_seconds_from_text(F.col("created_utc"))
    return comments.withColumn("__secs", secs).where(F.col("__secs").isNotNull()) \
        .withColumn("date", utc_date_from_epoch(F.col("__secs"))).drop("__secs")


def daily_comment_counts(comments: DataFrame) -> DataFrame:
    """Comments per forum per UTC day; days without comments are absent."""
    return with_utc_date(comments).groupBy("date", "subreddit").agg(
        F.count(F.lit(1)).alias("comment_count"))


DAILY_COMMENT_COUNTS_SQL = """
SELECT (DATE '1970-01-01' + CAST(floor(CAST(created_utc AS BIGINT) / 86400) AS INTEGER)) AS date,
       subreddit, COUNT(*)::BIGINT AS comment_count
FROM comments WHERE regexp_full_match(created_utc, '-?[0-9]{1,18}')
GROUP BY 1, 2
"""


def daily_comment_counts_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    return daily_comment_counts(_comments(spark, base_dir))


def daily_comment_counts_job(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Read JSON comments; write the daily counts as gzip-compressed JSON lines."""
    result = daily_comment_counts(read_json_lines(spark, input_dir, schemas.COMMENTS))
    write_json(result, output_dir, compression="gzip")
    return result


def study_daily_counts(comments: DataFrame) -> DataFrame:
    """Daily counts restricted to the 2012-2013 study period, with a weekend flag."""
    d = daily_comment_counts(comments)
    return d.where(F.col("date").between(F.lit(STUDY_START).cast("date"), F.lit(STUDY_END).cast("date"))) \
        .withColumn("is_weekend", is_weekend(F.col("date")))


def iso_week_comment_means(comments: DataFrame) -> DataFrame:
    """Mean daily count per forum, ISO year and week, and weekday/weekend part."""
    d = study_daily_counts(comments)
    return d.groupBy("subreddit", iso_year("date").alias("iso_year"), iso_week("date").alias("iso_week"),
                     "is_weekend").agg(F.count(F.lit(1)).alias("days"),
                                       F.avg(F.col("comment_count").cast("double")).alias("mean_count"))


_DAILY_2012_2013 = """
WITH d AS (
  SELECT (DATE '1970-01-01' + CAST(floor(CAST(created_utc AS BIGINT) / 86400) AS INTEGER)) AS date,
         subreddit, COUNT(*) AS comment_count
  FROM comments WHERE regexp_full_match(created_utc, '-?[0-9]{1,18}')
  GROUP BY 1, 2)
"""

ISO_WEEK_COMMENT_MEANS_SQL = _DAILY_2012_2013 + """
SELECT subreddit, isoyear(date)::INTEGER AS iso_year, week(date)::INTEGER AS iso_week,
       isodow(date) >= 6 AS is_weekend, COUNT(*)::BIGINT AS days, AVG(comment_count)::DOUBLE AS mean_count
FROM d WHERE date BETWEEN DATE '2012-01-01' AND DATE '2013-12-31'
GROUP BY 1, 2, 3, 4
"""


def iso_week_comment_means_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    return iso_week_comment_means(_comments(spark, base_dir))


def weekend_ttest_by_forum(comments: DataFrame) -> DataFrame:
    """Student's t-test of weekday against weekend daily counts, for every forum at once."""
    d = study_daily_counts(comments).withColumn(
        "part", F.when(F.col("is_weekend"), F.lit("weekend")).otherwise(F.lit("weekday")))
    t = H.student_t(d, ["subreddit"], "part", "comment_count", "weekday", "weekend")
    return t.select("subreddit", F.col("n1").alias("n_weekday"), F.col("n2").alias("n_weekend"),
                    F.col("mean1").alias("mean_weekday"), F.col("mean2").alias("mean_weekend"),
                    F.col("t").alias("t_statistic"), F.col("p").alias("p_value"))


def weekend_ttest_by_forum_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    return weekend_ttest_by_forum(_comments(spark, base_dir))


def weekend_normality_by_forum(comments: DataFrame) -> DataFrame:
    """D'Agostino-Pearson normality of weekday and of weekend daily counts, for every forum at once.

    The check that decides whether the weekday/weekend t-test is trustworthy;
    K^2 and p are NULL for parts with fewer than eight days or constant counts.
    """
    d = study_daily_counts(comments).withColumn(
        "part", F.when(F.col("is_weekend"), F.lit("weekend")).otherwise(F.lit("weekday")))
    k2 = H.normality_k2(d, ["subreddit", "part"], "comment_count")
    return k2.select("subreddit", "part", F.col("n").alias("days"), F.col("k2").alias("k2_statistic"),
                     F.col("p").alias("p_value"))


def weekend_normality_by_forum_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    return weekend_normality_by_forum(_comments(spark, base_dir))


def weekend_count_histogram(comments: DataFrame, bins: int = 49) -> DataFrame:
    """Histograms of every forum's daily counts on weekdays and on weekends, over the same bins."""
    return shared_histogram(study_daily_counts(comments), ["subreddit"], "comment_count", bins,
                            {"weekday_days": ~F.col("is_weekend"), "weekend_days": F.col("is_weekend")})


WEEKEND_COUNT_HISTOGRAM_SQL = _DAILY_2012_2013 + """,
s AS (SELECT *, isodow(date) >= 6 AS we FROM d WHERE date BETWEEN DATE '2012-01-01' AND DATE '2013-12-31'),
r AS (SELECT subreddit, MIN(comment_count) AS lo, MAX(comment_count) AS hi FROM s GROUP BY 1),
b AS (SELECT s.subreddit, s.we,
             CASE WHEN hi = lo THEN 0 ELSE LEAST((49 * (comment_count - lo)) // (hi - lo), 48) END AS bin
      FROM s JOIN r ON s.subreddit = r.subreddit),
g AS (SELECT subreddit, lo, hi, unnest(range(CASE WHEN hi = lo THEN 1 ELSE 49 END)) AS bin FROM r)
SELECT g.subreddit, g.bin::INTEGER AS bin, (lo + g.bin * (hi - lo) / 49.0)::DOUBLE AS bin_low,
       (lo + (g.bin + 1) * (hi - lo) / 49.0)::DOUBLE AS bin_high,
       COUNT(*) FILTER (WHERE NOT b.we)::BIGINT AS weekday_days, COUNT(*) FILTER (WHERE b.we)::BIGINT AS weekend_days
FROM g LEFT JOIN b ON g.subreddit = b.subreddit AND g.bin = b.bin GROUP BY g.subreddit, g.bin, lo, hi
"""


def weekend_count_histogram_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    return weekend_count_histogram(_comments(spark, base_dir))


def forum_hour_profile(comments: DataFrame) -> DataFrame:
    """Observed and expected comments per forum and UTC hour, with a test of whether forums differ in their hours.

    Every stored row with a whole number of epoch seconds counts.
    """
    hours = comments.select("subreddit", epoch_seconds_from_text("created_utc").alias("s")).where("s IS NOT NULL").select(
        "subreddit", F.floor(F.pmod("s", F.lit(86400)) / 3600).cast("int").alias("hour"))
    return H.chi_square_test(hours, [], "subreddit", "hour").select(
        "subreddit", "hour", "observed", "expected", F.col("chi2").alias("statistic"), "dof", F.col("p").alias("p_value"))


def forum_hour_profile_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    return forum_hour_profile(_comments(spark, base_dir))


def weekend_effect(comments: DataFrame, forum: str = "canada") -> DataFrame:
    """Twelve tests of weekday against weekend daily comment counts of one forum.

    The raw counts, their square roots and the weekly means (per ISO week and
    part) are stacked with a ``variant`` tag, so each test runs once over all
    three variants as a grouped aggregate.
    """
    d = study_daily_counts(comments.where(F.col("subreddit") == F.lit(forum)))
    checkpoint_root(comments.sparkSession)
    # Twelve tests read the daily counts, so they are stored once.
    d = d.withColumn("part", F.when(F.col("is_weekend"), F.lit("weekend")).otherwise(F.lit("weekday"))).checkpoint()
    raw = d.select(F.lit("raw").alias("variant"), "part", F.col("comment_count").cast("double").alias("v"))
    sq = d.select(F.lit("sqrt").alias("variant"), "part", F.sqrt(F.col("comment_count")).alias("v"))
    weekly = d.groupBy(iso_year("date").alias("y"), iso_week("date").alias("w"), "part").agg(
        F.avg(F.col("comment_count").cast("double")).alias("v")) \
        .select(F.lit("weekly").alias("variant"), "part", "v")
    samples = raw.unionByName(sq).unionByName(weekly)

    tt = H.student_t(samples, ["variant"], "part", "v", "weekday", "weekend") \
        .select("variant", F.lit("ttest").alias("kind"), F.col("t").alias("statistic"), F.col("p").alias("p_value"))
    norm = H.normality_k2(samples, ["variant", "part"], "v").select(
        "variant", F.concat(F.col("part"), F.lit("_normality")).alias("kind"),
        F.col("k2").alias("statistic"), F.col("p").alias("p_value"))
    lev = H.levene_median(samples, ["variant"], "part", "v").select(
        "variant", F.lit("levene").alias("kind"), F.col("f").alias("statistic"), F.col("p").alias("p_value"))
    ut = H.mann_whitney(samples.where(F.col("variant") == "weekly"), ["variant"], "part", "v",
                        "weekday", "weekend").select(
        "variant", F.lit("utest").alias("kind"), F.col("u1").alias("statistic"), F.col("p").alias("p_value"))
    wanted = {"raw": ["ttest", "weekday_normality", "weekend_normality", "levene"],
              "sqrt": ["weekday_normality", "weekend_normality", "levene"],
              "weekly": ["weekday_normality", "weekend_normality", "levene", "ttest", "utest"]}
    keep = F.lit(False)
    for variant, kinds in wanted.items():
        keep = keep | ((F.col("variant") == variant) & F.col("kind").isin(*kinds))
    allt = tt.unionByName(norm).unionByName(lev).unionByName(ut).where(keep)
    return allt.select(F.concat_ws("_", "variant", "kind").alias("test"),
                       F.col("statistic").cast("double").alias("statistic"),
                       F.col("p_value").cast("double").alias("p_value"))


def weekend_effect_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    return weekend_effect(_comments(spark, base_dir))


# ---------------------------------------------------------------- ratings

RATING_FORUM = "pupratings"
RATING_CUTOFF = 25.0


def ratings(comments: DataFrame, forum: str = RATING_FORUM, cutoff: float = RATING_CUTOFF) -> DataFrame:
    """(x, rating): epoch seconds and the numeric rating of a forum's comments, ratings below ``cutoff``."""
    r = comments.where(F.col("subreddit") == F.lit(forum)).select(
        epoch_seconds_from_text(F.col("created_utc")).cast("double").alias("x"),
        extract_rating(F.col("body")).alias("rating"))
    return r.where(F.col("rating").isNotNull() & (F.col("rating") < cutoff) & F.col("x").isNotNull())


def rating_trend(comments: DataFrame) -> DataFrame:
    """Least-squares trend of ratings over time: n, slope, intercept, r and the slope's p-value."""
    return linear_trend(ratings(comments), "x", "rating")


def rating_trend_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    return rating_trend(_comments(spark, base_dir))


def rating_residual_histogram(comments: DataFrame, bins: int = 10) -> DataFrame:
    """Ten-bin histogram of rating minus fitted rating; the fitted line is two numbers."""
    r = ratings(comments)
    fit = linear_trend(r, "x", "rating").first()
    if fit["slope"] is None:
        resid = r.select(F.lit(None).cast("double").alias("residual"))
    else:
        resid = r.select((F.col("rating") - (F.lit(fit["intercept"]) + F.lit(fit["slope"]) * F.col("x")))
                         .alias("residual"))
    return equal_width_histogram(resid, "residual", bins)


RATING_RESIDUAL_HISTOGRAM_SQL = """
WITH r AS (
  SELECT CAST(created_utc AS DOUBLE) AS x,
         TRY_CAST(NULLIF(regexp_extract(body, '([0-9]+(\\.[0-9]+)?)/10', 1), '') AS DOUBLE) AS rating
  FROM comments WHERE subreddit = 'pupratings' AND regexp_full_match(created_utc, '-?[0-9]{1,18}')),
k AS (SELECT * FROM r WHERE rating IS NOT NULL AND rating < 25),
f AS (SELECT regr_slope(rating, x) AS slope, regr_intercept(rating, x) AS icpt FROM k),
e AS (SELECT rating - (f.icpt + f.slope * x) AS res FROM k, f),
s AS (SELECT MIN(res) AS lo, MAX(res) AS hi, COUNT(*) AS n, (MAX(res) - MIN(res)) / 10.0 AS w FROM e),
b AS (SELECT CASE WHEN s.w > 0 THEN LEAST(CAST(floor((res - s.lo) / s.w) AS INTEGER), 9) ELSE 0 END AS bin
      FROM e, s),
g AS (SELECT CAST(i AS INTEGER) AS bin FROM range(10) t(i), s WHERE s.n > 0 AND (s.w > 0 OR i = 0))
SELECT g.bin::INTEGER AS bin, (s.lo + g.bin * s.w)::DOUBLE AS bin_low,
       (CASE WHEN s.w > 0 THEN s.lo + (g.bin + 1) * s.w ELSE s.hi END)::DOUBLE AS bin_high,
       (SELECT COUNT(*) FROM b WHERE b.bin = g.bin)::BIGINT AS count
FROM g, s
"""


def rating_residual_histogram_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    return rating_residual_histogram(_comments(spark, base_dir))
