"""GPX documents to point tables and back, with Spark's XML functions.

A document is parsed JVM-side by ``from_xml`` into nested arrays (tracks,
segments, points, in document order), so the parse runs inside the executors
like any other expression; points are then exploded with their positions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakelab.functions.time import parse_iso_timestamp

# Children are matched by element name; attributes carry a leading underscore.
GPX_SCHEMA = ("trk array<struct<trkseg: array<struct<trkpt: array<struct<"
              "_lat: string, _lon: string, ele: string, time: string>>>>>>")


def gpx_points(docs: DataFrame, doc_col: str = "gpx", key: str = "walk_id") -> DataFrame:
    """Every ``trkpt`` of every track and segment, in document order.

    Returns (key, segment, seq, lat, lon, ele, point_time): ``segment`` is the
    zero-based index of the point's ``trkseg`` within the document and ``seq``
    the zero-based position among all the document's points. A missing or
    unparseable ``ele`` or ``time`` gives NULL; times are converted to UTC.
    """
    parsed = docs.select(key, F.from_xml(F.col(doc_col), GPX_SCHEMA).alias("__d"))
    segs = F.flatten(F.transform(F.coalesce(F.col("__d.trk"), F.array()),
                                 lambda t: F.coalesce(t["trkseg"], F.array())))
    tagged = F.flatten(F.transform(segs, lambda s, i: F.transform(
        F.coalesce(s["trkpt"], F.array()), lambda p: F.struct(i.alias("segment"), p.alias("p")))))
    pts = parsed.select(key, F.posexplode(tagged).alias("seq", "__pt"))
    p = F.col("__pt.p")
    return pts.select(
        key, F.col("__pt.segment").cast("int").alias("segment"), F.col("seq").cast("long").alias("seq"),
        F.trim(p["_lat"]).try_cast("double").alias("lat"), F.trim(p["_lon"]).try_cast("double").alias("lon"),
        F.trim(p["ele"]).try_cast("double").alias("ele"), parse_iso_timestamp(p["time"]).alias("point_time"))


def read_gpx_files(spark: SparkSession, path: str) -> DataFrame:
    """A directory of GPX files, one document per file: (file_name, gpx)."""
    docs = spark.read.option("wholetext", True).text(path)
    return docs.select(F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("gpx"))


def gpx_documents(points: DataFrame, key: str = "walk_id", with_time: bool = False) -> DataFrame:
    """One GPX document per ``key`` from (key, seq, lat, lon[, point_time]) rows.

    Without times, coordinates carry 7 decimals; with times, 10 decimals, a
    ``time`` child in whole-second UTC ``Z`` form and the GPX 1.0 namespace.
    A document is built from the points of one walk only, so each collect
    holds what one input document held.
    """
    digits = 10 if with_time else 7
    fmt = f'<trkpt lat="%.{digits}f" lon="%.{digits}f">'
    line = F.format_string(fmt, F.col("lat"), F.col("lon"))
    if with_time:
        line = F.concat(line, F.coalesce(F.concat(F.lit("<time>"),
                                                  F.date_format("point_time", "yyyy-MM-dd'T'HH:mm:ss'Z'"),
                                                  F.lit("</time>")), F.lit("")), F.lit("</trkpt>"))
        head = '<?xml version="1.0" ?><gpx version="1.0" xmlns="http://www.topografix.com/GPX/1/0"><trk><trkseg>'
    else:
        line = F.concat(line, F.lit("</trkpt>"))
        head = '<?xml version="1.0" ?><gpx><trk><trkseg>'
    lines = points.select(key, "seq", line.alias("__line"))
    per = lines.groupBy(key).agg(F.sort_array(F.collect_list(F.struct("seq", "__line"))).alias("__pts"))
    return per.select(key, F.concat(F.lit(head), F.array_join(F.col("__pts.__line"), "\n"),
                                    F.lit("</trkseg></trk></gpx>\n")).alias("gpx"))


def write_gpx_documents(docs: DataFrame, path: str, key: str = "walk_id") -> None:
    """Write each document as its own text file, under ``path/<key>=<value>/``."""
    docs.repartition(key).write.mode("overwrite").partitionBy(key).text(path)
