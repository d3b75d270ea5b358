"""From raw documents to packed training sequences.

``run`` applies the stages in order. Every stage takes the documents that the stage before
kept and returns documents with the same columns; the last one returns packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from lakelab.llm.components import stored
from lakelab.llm.mixing import labelled_domains, mix_to_targets
from lakelab.llm.ngram_join import similar_documents
from lakelab.llm.packing import default_tokenizer, pack_documents
from lakelab.llm.private_data import redact_private_data
from lakelab.llm.quality import judge_quality
from lakelab.session import prepare
from lakelab.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    prepare(spark)
    kept = judge_quality(docs).where("kept").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi").select(docs.columns)


def keep_first_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of every group of near copies, that with the smallest id."""
    prepare(spark)
    first = similar_documents(docs).where("doc_id = component_id").select("doc_id").distinct()
    return docs.join(first, "doc_id", "left_semi").select(docs.columns)


def redact(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without personal data and credentials in their texts; ``n_chars`` follows the text."""
    prepare(spark)
    return redact_private_data(docs).withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """As many copies of every document as the target shares of clean, poor and toxic words ask for."""
    prepare(spark)
    copies = mix_to_targets(docs, labelled_domains(docs, read_table(spark, folder, "labels")))
    copies = copies.where("copies > 0").select("key", "copies").distinct()  # equal rows have equal copies
    mixed = docs.withColumn("key", F.xxhash64("doc_id", "text")).join(copies, "key")
    return mixed.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of documents with their token ids and their places in sequences."""
    prepare(spark)
    return pack_documents(docs, default_tokenizer())


STAGES = [("quality rules", keep_good_documents), ("near duplicates", keep_first_copies), ("private data", redact),
          ("mixing", mix), ("packing", pack)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents; each result is written to the shared scratch folder."""
    prepare(spark)
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
