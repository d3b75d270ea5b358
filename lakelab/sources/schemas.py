"""Declared schemas of the raw inputs.

Declaring a schema skips the inference pass over the data (a full extra scan
on JSON and CSV) and pins the column types, so a file with odd values cannot
change the result type of a job.
"""

from pyspark.sql import types as T

# Forum comment dump: the 21 fields of one JSON object per comment.
COMMENTS = T.StructType([
    T.StructField("archived", T.BooleanType()),
    T.StructField("author", T.StringType()),
    T.StructField("author_flair_css_class", T.StringType()),
    T.StructField("author_flair_text", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("controversiality", T.LongType()),
    T.StructField("created_utc", T.StringType()),
    T.StructField("distinguished", T.StringType()),
    T.StructField("downs", T.LongType()),
    T.StructField("edited", T.StringType()),
    T.StructField("gilded", T.LongType()),
    T.StructField("id", T.StringType()),
    T.StructField("link_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("parent_id", T.StringType()),
    T.StructField("retrieved_on", T.LongType()),
    T.StructField("score", T.LongType()),
    T.StructField("score_hidden", T.BooleanType()),
    T.StructField("subreddit", T.StringType()),
    T.StructField("subreddit_id", T.StringType()),
    T.StructField("ups", T.LongType()),
])

# Hourly page-view dump: space separated, no header; the hour is in the file path.
PAGECOUNTS = T.StructType([
    T.StructField("language", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("times_requested", T.LongType()),
    T.StructField("total_bytes", T.LongType()),
])

# Daily station observations: comma separated, no header.
WEATHER_OBS = T.StructType([
    T.StructField("station", T.StringType()),
    T.StructField("date", T.StringType()),
    T.StructField("observation", T.StringType()),
    T.StructField("value", T.IntegerType()),
    T.StructField("mflag", T.StringType()),
    T.StructField("qflag", T.StringType()),
    T.StructField("sflag", T.StringType()),
    T.StructField("obstime", T.StringType()),
])

# Machine sensor readings: CSV with a header row.
SYSINFO = T.StructType([
    T.StructField("host", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("temperature", T.DoubleType()),
    T.StructField("cpu_percent", T.DoubleType()),
    T.StructField("fan_rpm", T.DoubleType()),
    T.StructField("sys_load_1", T.DoubleType()),
    T.StructField("cpu_freq", T.DoubleType()),
])

# A/B test users: one JSON object per user.
SEARCHES = T.StructType([
    T.StructField("uid", T.LongType()),
    T.StructField("is_instructor", T.BooleanType()),
    T.StructField("login_count", T.LongType()),
    T.StructField("search_count", T.LongType()),
])

# Point table of the binned report: one JSON object per point.
XYZ = T.StructType([
    T.StructField("id", T.IntegerType()),
    T.StructField("x", T.FloatType()),
    T.StructField("y", T.FloatType()),
    T.StructField("z", T.FloatType()),
])

# Two-column point files of the dataset profile.
XY = T.StructType([
    T.StructField("x", T.DoubleType()),
    T.StructField("y", T.DoubleType()),
])
