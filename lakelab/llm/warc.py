"""WARC archives of web pages, written and read as splittable text.

Readers split an archive wherever the record magic occurs, also inside payloads. Every
such place is only a candidate: its header declares where the record ends, so it names
its successor's offset. Following successors from the start of a file reaches exactly the
true records. Runs of candidates that name each other are one step, and pointer jumping
covers the steps, so a file can be split over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from lakelab.llm.components import stored
from lakelab.session import prepare, scratch_path
from lakelab.sources.tables import read_table

MAGIC = "WARC/1.0\r\n"
GAP = "\r\n\r\n"
REVISIT_BYTES = 1000


def write_archive(pages: DataFrame, path: str, revisit_bytes: int = REVISIT_BYTES) -> None:
    """Write one record for every row of ``pages`` (page_id, url, html) to new archives under ``path``.

    Of pages with equal payloads of at least ``revisit_bytes``, that with the largest id
    becomes a response record; the others become revisit records without the payload. A
    null html is an empty payload, a null url an empty address. Line breaks in addresses are
    percent-encoded. Rows without an id are written as responses.
    """
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), F.coalesce("url", F.lit("")).alias("url"),
                         F.coalesce("html", F.lit("")).alias("html"))
    digests = pages.select("page_id", F.sha1(F.col("html").cast("binary")).alias("digest"),
                           F.octet_length("html").alias("size")).where(
        (F.col("size") >= revisit_bytes) & F.col("page_id").isNotNull())
    shared = digests.groupBy("digest").agg(F.max("page_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    # Written first: Spark then knows how small the table is and need not exchange the pages for the join
    revisits = stored(digests.join(shared, "digest").where("page_id < first").select("page_id", "first").distinct(),
                      "revisits")
    head = F.concat(
        F.lit(MAGIC + "WARC-Type: "), F.when(F.col("first").isNull(), "response").otherwise("revisit"),
        F.lit("\r\nWARC-Record-ID: <urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">"),
        F.coalesce(F.concat(F.lit("\r\nWARC-Refers-To: <urn:page:"), F.col("first").cast("string"), F.lit(">")), F.lit("")),
        F.lit("\r\nWARC-Target-URI: "), F.regexp_replace(F.regexp_replace("url", "\r", "%0D"), "\n", "%0A"),
        F.lit("\r\nWARC-Payload-Digest: sha1:"), F.sha1(F.col("html").cast("binary")),
        F.lit("\r\nContent-Type: application/http;msgtype=response\r\nContent-Length: "))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.octet_length("html").cast("string"), F.lit(GAP))
    body = F.when(F.col("first").isNull(), F.col("html")).otherwise("")
    pages.join(revisits, "page_id", "left").select(
        F.concat(head, (F.octet_length(http) + F.octet_length(body)).cast("string"), F.lit(GAP), http, body)
    ).write.option("lineSep", GAP).text(path)


def _header(block: Column, name: str) -> Column:
    return F.regexp_extract(block, rf"(?i)(?:^|\n){name}: *([^\r\n]*)", 1)


def _true_runs(runs: DataFrame) -> DataFrame:
    """The (file, start) of ``runs`` (file, start, exit) that a chain from the file's first record reaches."""
    jumps = stored(runs.select("file", "start", "exit", (F.col("start") == len(MAGIC)).alias("reached")), "runs")
    while True:
        ahead = jumps.select("file", F.col("start").alias("exit"), F.col("exit").alias("later"))
        marked = jumps.where("reached").select("file", F.col("exit").alias("start"), F.lit(True).alias("hit")).distinct()
        jumps = stored(jumps.join(ahead, ["file", "exit"], "left").join(marked, ["file", "start"], "left").select(
            "file", "start", F.coalesce("later", F.lit(-1)).alias("exit"),
            (F.col("reached") | F.coalesce("hit", F.lit(False))).alias("reached")), "runs")
        if jumps.where("exit >= 0").isEmpty():
            return jumps.where("reached").select("file", "start")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """(record_id, record_type, refers_to, uri, declared_digest, payload_size, payload) of every true record.

    ``path`` holds uncompressed archives whose records are HTTP responses. ``payload_size`` is
    the length that the HTTP header declares; a revisit's payload is empty. Text that looks
    like a record inside a payload stays part of the payload. A chain that breaks (a cut
    file) ends there.
    """
    scan = spark.read.option("lineSep", MAGIC).text(path)
    chunks = stored(scan.select("value", F.col("_metadata.file_path").alias("file"),
                                F.col("_metadata.file_block_start").alias("split"),
                                F.monotonically_increasing_id().alias("id")), "chunks")
    head = F.substring_index("value", GAP, 1)
    # A record's header, its block and two gaps lie before the next record's magic
    reach = F.octet_length(head) + 2 * len(GAP) + len(MAGIC) + _header(head, "Content-Length").try_cast("long")
    found = chunks.select("id", "file", "split", (F.octet_length("value") + len(MAGIC)).cast("long").alias("size"),
                          reach.alias("reach"))
    order = Window.partitionBy("file", "split").orderBy("id")
    before = found.groupBy("file", "split").agg(F.sum("size").alias("total")).select("file", "split", (
        F.sum("total").over(Window.partitionBy("file").orderBy("split")) - F.col("total")).alias("base"))
    found = found.withColumn("ahead", F.sum("size").over(order) - F.col("size")).join(before, ["file", "split"])
    found = found.select("id", "file", "split", (F.col("base") + F.col("ahead")).alias("start"),
                         (F.col("base") + F.col("ahead") + F.coalesce("reach", F.lit(-1 << 60))).alias("next"))
    found = stored(found.withColumn("linked", F.coalesce(F.col("next") == F.lead("start").over(order), F.lit(False))),
                   "candidates")
    targets = found.where("NOT linked AND next > 0").select("file", F.col("next").alias("start"),
                                                           F.lit(True).alias("target")).distinct()
    opened = F.coalesce("target", F.lit(False)) | ~F.coalesce(F.lag("linked").over(order), F.lit(False))
    found = found.join(targets, ["file", "start"], "left").withColumn("opens", opened.cast("int")).withColumn(
        "run", F.sum("opens").over(order))
    found = stored(found.drop("target", "opens"), "candidates")
    runs = found.groupBy("file", "split", "run").agg(F.min("start").alias("start"), F.max_by("next", "start").alias("exit"))
    true = _true_runs(runs).withColumn("sound", F.lit(True))
    runs = runs.join(true, ["file", "start"], "left").select("file", "split", "run", F.coalesce("sound", F.lit(False)).alias("sound"))
    judged = found.join(runs, ["file", "split", "run"])
    # Chunks that are no records belong to the payload of the record before them
    broken = judged.where("NOT sound AND start > 0").select("file").distinct()
    owner = F.last(F.when(F.col("sound"), F.col("id")), True).over(Window.partitionBy("file").orderBy("start"))
    owned = judged.join(broken, "file", "left_semi").select("id", "start", "sound", owner.alias("owner"))
    parts = owned.where("NOT sound AND owner IS NOT NULL").select("id", "start", "owner")
    parts = stored(parts.union(owned.join(parts.select(F.col("owner").alias("id")).distinct(), "id", "left_semi").select(
        "id", "start", F.col("id").alias("owner"))), "parts")
    whole = chunks.join(parts, "id").groupBy("owner").agg(F.array_sort(F.collect_list(F.struct("start", "value"))).alias("p"))
    odd = stored(parts.select("id").union(judged.where("NOT sound").select("id")).distinct(), "odd")
    records = chunks.join(odd, "id", "left_anti").select("value").union(
        whole.select(F.array_join("p.value", MAGIC).alias("value")))
    http = F.substring_index(F.substring_index("value", GAP, 2), GAP, -1)
    page = r"<urn:page:(-?[0-9]+)>"
    size = _header(http, "Content-Length").try_cast("long")
    kept = _header(head, "Content-Length").try_cast("long") - F.octet_length(http) - len(GAP)
    return records.select(
        F.regexp_extract(_header(head, "WARC-Record-ID"), page, 1).try_cast("long").alias("record_id"),
        _header(head, "WARC-Type").alias("record_type"),
        F.regexp_extract(_header(head, "WARC-Refers-To"), page, 1).try_cast("long").alias("refers_to"),
        _header(head, "WARC-Target-URI").alias("uri"),
        F.regexp_extract(_header(head, "WARC-Payload-Digest"), "sha1:(.*)", 1).alias("declared_digest"),
        size.alias("payload_size"),
        F.col("value").cast("binary").substr(F.octet_length(head) + F.octet_length(http) + 2 * len(GAP) + 1,
                                             kept.cast("int")).alias("payload"))


def archive_pages_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all web pages, read the archives back and list each record with its payload's size and digest."""
    prepare(spark)
    path = scratch_path(spark, "archive")
    write_archive(read_table(spark, folder, "pages"), path)
    records = read_archive(spark, path)
    response = F.col("record_type") == "response"
    return records.select(
        F.col("record_id").alias("page_id"), F.when(response, F.octet_length("payload").cast("long")).otherwise(
            F.col("payload_size")).alias("payload_bytes"),
        F.when(response, F.sha1("payload")).otherwise(F.col("declared_digest")).alias("payload_digest"),
        "record_type", "refers_to")
