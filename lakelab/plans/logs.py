"""Web server log jobs: parse request lines and correlate requests with bytes per host."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakelab.operators.relational import pearson_r
from lakelab.sources.files import read_text_lines
from lakelab.sources.tables import read_table

# ASCII whitespace; "non-whitespace" below means any other character.
_NS = r"[^ \t\n\x0B\f\r]"
# A request line: host, "- -", [timestamp zone], "METHOD path HTTP/d.d", status, bytes.
# The whole line must match: no leading space, no trailing CR, numeric bytes.
LOG_LINE_PATTERN = (rf"^({_NS}+) - - \[{_NS}+ [+-][0-9]+\] \"[A-Z]+ {_NS}+ HTTP/[0-9]\.[0-9]\" "
                    rf"[0-9]+ ([0-9]+)\z")
# The same line with its time and path as groups of their own: host, time, path, bytes.
_REQUEST_PATTERN = LOG_LINE_PATTERN.replace(rf"\[{_NS}+ [+-][0-9]+\]", rf"\[({_NS}+ [+-][0-9]+)\]").replace(
    rf" {_NS}+ HTTP", rf" ({_NS}+) HTTP")
IDLE_SECONDS = 30 * 60


def access_log_ingest(lines: DataFrame, value: str = "value") -> DataFrame:
    """(hostname, bytes) of every line matching the log format; other lines are dropped."""
    host = F.regexp_extract(F.col(value), LOG_LINE_PATTERN, 1)
    parsed = lines.select(host.alias("hostname"),
                          F.regexp_extract(F.col(value), LOG_LINE_PATTERN, 2).alias("__bytes"))
    return parsed.where(F.col("hostname") != "").select(
        "hostname", F.col("__bytes").try_cast("long").alias("bytes"))


_LOG_PATTERN_SQL = (r"'^([^ \t\n\x0B\f\r]+) - - \[[^ \t\n\x0B\f\r]+ [+-][0-9]+\] "
                    r"\"[A-Z]+ [^ \t\n\x0B\f\r]+ HTTP/[0-9]\.[0-9]\" [0-9]+ ([0-9]+)$'")

ACCESS_LOG_INGEST_SQL = f"""
SELECT regexp_extract(value, {_LOG_PATTERN_SQL}, 1) AS hostname,
       TRY_CAST(regexp_extract(value, {_LOG_PATTERN_SQL}, 2) AS BIGINT) AS bytes
FROM access_log WHERE regexp_matches(value, {_LOG_PATTERN_SQL})
"""


def access_log_ingest_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    return access_log_ingest(read_table(spark, base_dir, "access_log"))


def access_log_ingest_job(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Read log files as text lines, keep the matching request lines and write (hostname, bytes) as Parquet."""
    result = access_log_ingest(read_text_lines(spark, input_dir))
    result.write.mode("overwrite").parquet(output_dir)
    return result


def host_totals(requests: DataFrame) -> DataFrame:
    """Requests and total bytes per host."""
    return requests.groupBy("hostname").agg(F.count(F.lit(1)).alias("requests"),
                                            F.sum("bytes").alias("total_bytes"))


def log_correlation(lines: DataFrame) -> DataFrame:
    """Pearson r (and r^2) between requests and bytes per host, across hosts.

    Two aggregates in one plan: one per host, then one global row of moments.
    r is NULL with fewer than two hosts or a constant variable.
    """
    per_host = host_totals(access_log_ingest(lines)).select(
        F.col("requests").cast("double").alias("x"), F.col("total_bytes").cast("double").alias("y"))
    r = per_host.agg(F.count(F.lit(1)).alias("n_hosts"), pearson_r("x", "y").alias("r"))
    return r.select("n_hosts", "r", (F.col("r") * F.col("r")).alias("r2"))


LOG_CORRELATION_SQL = f"""
WITH p AS ({ACCESS_LOG_INGEST_SQL}),
h AS (SELECT hostname, COUNT(*)::DOUBLE AS x, SUM(bytes)::DOUBLE AS y FROM p GROUP BY hostname),
m AS (SELECT COUNT(*) AS n, regr_sxx(y, x) AS sxx, regr_syy(y, x) AS syy, regr_sxy(y, x) AS sxy FROM h)
SELECT n::BIGINT AS n_hosts,
       (CASE WHEN sxx > 0 AND syy > 0 THEN sxy / sqrt(sxx * syy) END)::DOUBLE AS r,
       (CASE WHEN sxx > 0 AND syy > 0 THEN (sxy / sqrt(sxx * syy)) ^ 2 END)::DOUBLE AS r2
FROM m
"""


def log_correlation_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    return log_correlation(read_table(spark, base_dir, "access_log"))


def log_correlation_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read log files as text lines, print r and r^2, and return the one-row result."""
    result = log_correlation(read_text_lines(spark, input_dir))
    row = result.first()
    print(f"r = {row['r']}\nr^2 = {row['r2']}")
    return result


def requests_with_time(lines: DataFrame, value: str = "value") -> DataFrame:
    """(hostname, time, path, bytes) of matching lines whose bracketed time is valid, in UTC."""
    hostname, time, path, size = (F.regexp_extract(F.col(value), _REQUEST_PATTERN, k) for k in range(1, 5))
    # The day of the month must have two digits, like the other numbers.
    time = F.when(time.rlike(r"^[0-9]{2}/[A-Z][a-z]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}$"),
                  F.try_to_timestamp(time, F.lit("dd/MMM/yyyy:HH:mm:ss Z")))
    return lines.select(hostname.alias("hostname"), time.alias("time"), path.alias("path"), size.try_cast("long").alias(
        "bytes")).where("hostname <> '' AND time IS NOT NULL")


def with_session_start(requests: DataFrame, idle_seconds: int = IDLE_SECONDS) -> DataFrame:
    """Adds ``session_start``, the time of the first request of each request's visit.

    A host's visit goes on while the next request comes at most ``idle_seconds`` later. A
    host's times are ordered day by day, so one busy host is spread over many tasks: each day
    finds its own visits, and only the ends of the days decide which of them continue.
    """
    day = F.to_date("time").alias("day")
    moments = requests.select("hostname", "time").distinct().withColumn("day", day)
    within = Window.partitionBy("hostname", "day").orderBy("time")
    idle = F.expr(f"INTERVAL {int(idle_seconds)} SECONDS")
    before = F.lag("time").over(within)
    opens = F.when(before.isNull() | (F.col("time") > before + idle), F.col("time"))
    moments = moments.withColumn("start", F.max(opens).over(within))  # the latest opening so far
    # One row for each host and day: does its first visit continue that of the day before, and since when?
    days = moments.groupBy("hostname", "day").agg(F.min("time").alias("first"), F.max("time").alias("last"),
                                                  F.max("start").alias("last_start"))
    by_day = Window.partitionBy("hostname").orderBy("day")
    continues = F.coalesce(F.col("first") <= F.lag("last").over(by_day) + idle, F.lit(False))
    days = days.withColumn("continues", continues)
    # The visit open at the end of a day began that day, unless the whole day continues an older one.
    whole = F.col("continues") & (F.col("last_start") == F.col("first"))
    carried = F.last(F.when(~whole, F.col("last_start")), ignorenulls=True).over(
        by_day.rowsBetween(Window.unboundedPreceding, -1))
    days = days.select("hostname", "day", "first", F.when(F.col("continues"), carried).alias("carried"))
    moments = moments.join(days, ["hostname", "day"]).select(
        "hostname", "time", F.when(F.col("start") == F.col("first"), F.coalesce("carried", "start")).otherwise(
            F.col("start")).alias("session_start"))
    return requests.join(moments, ["hostname", "time"])


def visitor_sessions(lines: DataFrame, idle_seconds: int = IDLE_SECONDS) -> DataFrame:
    """Visits of every host: first and last request, number of requests and bytes."""
    return with_session_start(requests_with_time(lines), idle_seconds).groupBy("hostname", "session_start").agg(
        F.max("time").alias("session_end"), F.count(F.lit(1)).alias("requests"), F.sum("bytes").alias("total_bytes"))


VISITOR_SESSIONS_SQL = r"""
WITH m AS (SELECT regexp_extract(value, '^([^ \t\n\x0B\f\r]+) - - \[([^ \t\n\x0B\f\r]+ [+-][0-9]+)\] \"[A-Z]+ ([^ \t\n\x0B\f\r]+) HTTP/[0-9]\.[0-9]\" [0-9]+ ([0-9]+)$',
                                  ['hostname', 'time', 'path', 'bytes']) AS r FROM access_log),
t AS (SELECT r.hostname, try_strptime(r.time, '%d/%b/%Y:%H:%M:%S %z') AS time, r.bytes::BIGINT AS bytes FROM m WHERE r.hostname <> ''),
g AS (SELECT *, COALESCE(time > LAG(time) OVER w + INTERVAL 30 MINUTE, TRUE)::INTEGER AS opens
      FROM t WHERE time IS NOT NULL WINDOW w AS (PARTITION BY hostname ORDER BY time)),
s AS (SELECT *, SUM(opens) OVER (PARTITION BY hostname ORDER BY time ROWS UNBOUNDED PRECEDING) AS visit FROM g)
SELECT hostname, MIN(time) AS session_start, MAX(time) AS session_end, COUNT(*)::BIGINT AS requests, SUM(bytes)::BIGINT AS total_bytes
FROM s GROUP BY hostname, visit
"""


def visitor_sessions_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    return visitor_sessions(read_table(spark, base_dir, "access_log"))


def landing_page_report(lines: DataFrame, idle_seconds: int = IDLE_SECONDS) -> DataFrame:
    """Per page: requests, visits with it, visits that begin and end with it, and visits to nothing else.

    Within a visit, requests of the same second are ordered by page.
    """
    pages = with_session_start(requests_with_time(lines), idle_seconds).groupBy(
        "hostname", "session_start", F.col("path").alias("page")).agg(
        F.count(F.lit(1)).alias("n"), F.min("time").alias("first"), F.max("time").alias("last"))
    visits = pages.groupBy("hostname", "session_start").agg(
        F.min(F.struct("first", "page")).page.alias("entry"), F.max(F.struct("last", "page")).page.alias("exit"),
        F.min("page").alias("least"), F.max("page").alias("greatest"))
    ends = visits.select(F.explode(F.array(
        F.struct(F.col("entry").alias("page"), F.lit(1).alias("entry"), F.lit(0).alias("exit"), (F.col("least") == F.col("greatest"))
                 .cast("int").alias("bounce")),
        F.struct(F.col("exit").alias("page"), F.lit(0).alias("entry"), F.lit(1).alias("exit"), F.lit(0).alias("bounce")))).alias("e"))
    none = F.lit(0)
    return pages.select("page", "n", F.lit(1).alias("visit"), none.alias("entry"), none.alias("exit"), none.alias("bounce")).union(
        ends.select("e.page", none.cast("long"), none, "e.entry", "e.exit", "e.bounce")).groupBy("page").agg(
        F.sum("n").alias("requests"), F.sum("visit").alias("visits"), F.sum("entry").alias("entries"),
        F.sum("exit").alias("exits"), F.sum("bounce").alias("bounces"))


def landing_page_report_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    return landing_page_report(read_table(spark, base_dir, "access_log"))
