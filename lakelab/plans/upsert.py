"""Keeping one current row per comment id while re-crawled versions keep arriving.

A crawler may store the same comment several times, later with a changed
score. The current version of an id is the one retrieved last; further ties
go to the larger score, then to the smaller body, author, subreddit and
creation time in byte order (NULLs last). This order is total and does not
depend on batch boundaries or arrival order, so merging is idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakelab.functions.time import epoch_seconds_from_text
from lakelab.sources.tables import read_table
from lakelab.streaming.publish import committed_epochs

CURRENT_COLUMNS = ["id", "subreddit", "author", "created_at", "retrieved_on", "score", "body"]


def _rank_key():
    """Smaller is better: later retrieval, larger score, then smaller text fields; NULLs last."""
    parts = []
    for c, desc in (("retrieved_on", True), ("score", True), ("body", False), ("author", False),
                    ("subreddit", False), ("created_utc", False)):
        parts.append(F.col(c).isNull())
        parts.append(-F.col(c) if desc else F.col(c))
    return F.struct(*parts)


def latest_versions(comments: DataFrame) -> DataFrame:
    """One row per id: its winning version, with ``created_at`` parsed from whole epoch seconds.

    ``min_by`` over the ranking key is a partial aggregate, so even an id with
    many stored versions is reduced map-side.
    """
    rows = comments.select("id", "subreddit", "author", "created_utc", "retrieved_on", "score", "body")
    best = rows.groupBy("id").agg(F.min_by(F.struct(*rows.columns), _rank_key()).alias("__w"))
    w = F.col("__w")
    return best.select("id", w["subreddit"].alias("subreddit"), w["author"].alias("author"),
                       F.timestamp_seconds(epoch_seconds_from_text(w["created_utc"])).alias("created_at"),
                       w["retrieved_on"].alias("retrieved_on"), w["score"].alias("score"),
                       w["body"].alias("body"), w["created_utc"].alias("created_utc"))


def comments_latest_upsert(comments: DataFrame) -> DataFrame:
    return latest_versions(comments).select(*CURRENT_COLUMNS)


COMMENTS_LATEST_UPSERT_SQL = """
WITH r AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY id ORDER BY retrieved_on DESC NULLS LAST, score DESC NULLS LAST,
                               body ASC NULLS LAST, author ASC NULLS LAST, subreddit ASC NULLS LAST,
                               created_utc ASC NULLS LAST) AS rn
  FROM comments)
SELECT id, subreddit, author,
       CASE WHEN regexp_full_match(created_utc, '-?[0-9]{1,18}')
            THEN make_timestamp(CAST(created_utc AS BIGINT) * 1000000) END AS created_at,
       retrieved_on, score, body
FROM r WHERE rn = 1
"""


def comments_latest_upsert_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    return comments_latest_upsert(read_table(spark, base_dir, "comments"))


def merge_batch(spark: SparkSession, target: str, batch: DataFrame, batch_id: int) -> None:
    """Merge one batch of stored comments into the current-version table at ``target``.

    The batch is reduced to its own winning version per id and written as
    ``target/batch=<id>``; the cost is proportional to the batch, not to the
    table. Writing the same batch id again overwrites the same folder with the
    same rows, and a stopped write leaves no commit marker, so a restart just
    runs it again. Because the winning order is total, the current table does
    not depend on batch boundaries or arrival order.
    """
    latest_versions(batch).drop("created_at").write.mode("overwrite").parquet(f"{target}/batch={batch_id}")


def current_table(spark: SparkSession, target: str) -> DataFrame:
    """The current version of every id: the newest compacted base plus every batch it does not hold."""
    parts = _parts(spark, target)[0]
    if not parts:
        return spark.createDataFrame([], "id string, subreddit string, author string, created_at timestamp, "
                                         "retrieved_on bigint, score bigint, body string")
    return latest_versions(spark.read.parquet(*parts)).select(*CURRENT_COLUMNS)


def _parts(spark: SparkSession, target: str) -> tuple[list[str], list[int], int]:
    """(folders that make up the table, batches they hold, number of the newest base or -1)."""
    bases = committed_epochs(spark, target, "base")
    base = bases[-1] if bases else -1
    folded = {r.batch for r in spark.read.parquet(f"{target}/folded={base}").collect()} if bases else set()
    batches = committed_epochs(spark, target, "batch")
    folders = [f"{target}/base={base}"] if bases else []
    return folders + [f"{target}/batch={b}" for b in batches if b not in folded], sorted(folded | set(batches)), base


def compact(spark: SparkSession, target: str) -> int:
    """Fold every merged batch into a new base; later reads scan one folder per id instead of many.

    The numbers of the batches in a base are written before the base itself, so
    a batch that arrives late, whatever its number, is read until a later base
    holds it. A stopped compaction leaves no committed base and is run again.
    Older folders are left in place. Returns the number of the newest base.
    """
    folders, held, base = _parts(spark, target)
    if not folders or folders == [f"{target}/base={base}"]:
        return base
    spark.createDataFrame([(b,) for b in held], "batch bigint").coalesce(1).write.mode("overwrite").parquet(
        f"{target}/folded={base + 1}")
    latest_versions(spark.read.parquet(*folders)).drop("created_at").write.mode("overwrite") \
        .parquet(f"{target}/base={base + 1}")
    return base + 1
