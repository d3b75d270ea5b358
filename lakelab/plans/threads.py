"""Who answers whom and who meets where: reply trees and forums with common authors.

Input is the comment dump. A comment is a distinct id, however often it is stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakelab.session import checkpoint_root
from lakelab.sources.tables import read_table

REPLY_PREFIX = "t1_"
NOBODY = "[deleted]"
SET_PART = 64


def reply_links(comments: DataFrame) -> DataFrame:
    """(id, parent): every comment with the id it replies to, NULL for comments that start a tree.

    If the stored rows of an id differ, the smallest ``parent_id`` counts.
    """
    links = comments.where("id IS NOT NULL").groupBy("id").agg(F.min("parent_id").alias("parent_id"))
    known = links.select(F.col("id").alias("parent"))
    named = F.when(F.col("parent_id").startswith(REPLY_PREFIX), F.substr("parent_id", F.lit(len(REPLY_PREFIX) + 1)))
    return links.select("id", named.alias("named")).join(known, F.col("named") == F.col("parent"), "left").select("id", "parent")


def roots_and_depths(links: DataFrame) -> DataFrame:
    """(id, root, depth) of every node of ``links`` (id, parent) that hangs on a root.

    Every open node points to an ancestor and knows how many steps lie between. In each
    round it takes over its ancestor's pointer, which doubles the distance, so a chain of a
    million replies needs twenty rounds. When a round settles no node, those left reply to each
    other in loops or hang below one; they are not returned.
    """
    checkpoint_root(links.sparkSession)
    root = F.col("parent").isNull()
    nodes = links.select("id", F.when(root, F.col("id")).otherwise(F.col("parent")).alias("up"),
                         F.when(root, 0).otherwise(1).cast("long").alias("depth"), root.alias("settled")).checkpoint()
    open_ = nodes.where("NOT settled").count()
    while open_:
        above = nodes.select(F.col("id").alias("up"), F.col("up").alias("next"), F.col("depth").alias("more"),
                             F.col("settled").alias("top"))
        moved = nodes.where("NOT settled").join(above, "up").select(
            "id", F.col("next").alias("up"), (F.col("depth") + F.col("more")).alias("depth"), F.col("top").alias("settled"))
        nodes = nodes.where("settled").union(moved).checkpoint()
        before, open_ = open_, nodes.where("NOT settled").count()
        if open_ == before:
            break
    return nodes.where("settled").select("id", F.col("up").alias("root"), "depth")


def reply_trees(comments: DataFrame) -> DataFrame:
    """Comments, deepest reply and number of different authors of every tree of replies."""
    trees = roots_and_depths(reply_links(comments))
    sizes = trees.groupBy("root").agg(F.count(F.lit(1)).alias("comments"), F.max("depth").alias("max_depth"))
    writers = comments.select("id", "author").distinct().join(trees, "id").select("root", "author").distinct()
    authors = writers.groupBy("root").agg(F.count("author").alias("authors"))
    return sizes.join(authors, "root").select(F.col("root").alias("root_id"), "comments", "max_depth", "authors")


def reply_trees_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    return reply_trees(read_table(spark, base_dir, "comments"))


def forum_members(comments: DataFrame) -> DataFrame:
    """(author, subreddit) of every author who wrote in a forum; deleted accounts are nobody."""
    return comments.where((F.col("author") != NOBODY) & F.col("subreddit").isNotNull()).select("author", "subreddit").distinct()


def forum_author_overlap(comments: DataFrame) -> DataFrame:
    """Forums with common authors: members of each, members of both, and their Jaccard similarity.

    Authors who write in the same forums are counted together before pairs are formed. The
    forums of a very active author are cut into parts, which different tasks pair with the rest.
    """
    members = forum_members(comments)
    size = members.groupBy("subreddit").agg(F.count(F.lit(1)).alias("authors"))
    sets = members.groupBy("author").agg(F.sort_array(F.collect_list("subreddit")).alias("forums")).where("size(forums) > 1")
    sets = sets.groupBy("forums").agg(F.count(F.lit(1)).alias("n"))
    parts = sets.withColumn("part", F.explode(F.sequence(F.lit(1), F.size("forums"), F.lit(SET_PART)))).repartition("forums", "part")
    firsts = parts.select("n", "forums", F.explode(F.slice("forums", F.col("part"), SET_PART)).alias("forum1"))
    pairs = firsts.select("n", "forum1", F.explode(F.filter("forums", lambda f: f > F.col("forum1"))).alias("forum2"))
    shared = pairs.groupBy("forum1", "forum2").agg(F.sum("n").alias("shared"))
    one, two = (size.select(F.col("subreddit").alias(f"forum{k}"), F.col("authors").alias(f"authors{k}")) for k in (1, 2))
    return shared.join(one, "forum1").join(two, "forum2").select(
        "forum1", "forum2", "authors1", "authors2", "shared",
        (F.col("shared") / (F.col("authors1") + F.col("authors2") - F.col("shared"))).alias("jaccard"))


FORUM_AUTHOR_OVERLAP_SQL = """
WITH m AS (SELECT DISTINCT author, subreddit FROM comments WHERE author <> '[deleted]'),
s AS (SELECT subreddit, COUNT(*) AS n FROM m GROUP BY 1),
p AS (SELECT a.subreddit AS forum1, b.subreddit AS forum2, COUNT(*) AS shared
      FROM m a JOIN m b ON a.author = b.author AND a.subreddit < b.subreddit GROUP BY 1, 2)
SELECT forum1, forum2, x.n::BIGINT AS authors1, y.n::BIGINT AS authors2, shared::BIGINT AS shared,
       (shared / (x.n + y.n - shared))::DOUBLE AS jaccard
FROM p JOIN s x ON forum1 = x.subreddit JOIN s y ON forum2 = y.subreddit
"""


def forum_author_overlap_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    return forum_author_overlap(read_table(spark, base_dir, "comments"))
