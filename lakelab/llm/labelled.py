"""Labelled texts for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from lakelab.llm.components import stored

HASHES = 1 << 40


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str) -> DataFrame:
    """``different_texts`` of all documents that ``labels`` (doc_id, ``label``) marks; null ids and labels are left out.

    Labels are gathered by hashes of the texts, so each text is exchanged once, and of equal texts only one is kept.
    """
    known = labels.where(F.col(label).isNotNull()).select("doc_id", label)
    texts = _keyed(docs).select("doc_id", "key", "text")
    marks = texts.select("doc_id", "key").join(known, "doc_id").groupBy("key", label).agg(
        F.count("*").alias("times"), F.min("doc_id").alias("doc_id"))
    marks = marks.groupBy("key").agg(F.min("doc_id").alias("doc_id"), _marks(label))
    found = texts.join(marks.hint("shuffle_hash"), ["doc_id", "key"])  # the small side is hashed, so texts need no sorting
    return _spread(found.groupBy("doc_id", "key").agg(F.first("text").alias("text"), F.first("marks").alias("marks")), label)


def different_texts(labelled: DataFrame, label: str) -> DataFrame:
    """(text, ``label``, times, earlier, half): a row for each label of every different text of ``labelled`` (text, ``label``).

    ``times`` counts the rows with that text and label, ``earlier`` holds the labels of the text's rows
    before this one, and ``half`` deals the texts into 0 and 1. Null texts are left out.
    """
    rows = _keyed(labelled).groupBy("key", label).agg(F.count("*").alias("times"), F.first("text").alias("text"))
    return _spread(rows.groupBy("key").agg(F.first("text").alias("text"), _marks(label)), label)


def _keyed(docs: DataFrame) -> DataFrame:
    text = F.col("text").cast("string")
    return docs.where("text IS NOT NULL").withColumns({"text": text, "key": F.xxhash64(text)})


def _marks(label: str) -> Column:
    return F.array_sort(F.collect_list(F.struct(label, "times"))).alias("marks")


def _spread(rows: DataFrame, label: str) -> DataFrame:
    rows = rows.select("text", "marks", F.pmod("key", F.lit(2)).alias("half"), F.posexplode("marks").alias("place", "mark"))
    return stored(rows.select("text", f"mark.{label}", "mark.times", F.slice(f"marks.{label}", 1, F.col("place")).alias("earlier"),
                              "half"), "labelled")


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, sample: int) -> DataFrame:
    """(text, ``label``) of about ``sample`` documents that ``labels`` (doc_id, ``label``) marks, or of all if fewer.

    Documents are chosen by a hash of their ids before any text is read, so the chosen ids
    are few enough to go to every task and no text is exchanged. Rows with a null id or
    label are left out.
    """
    known = labels.where(F.col(label).isNotNull()).select("doc_id", label).join(docs.select("doc_id"), "doc_id", "left_semi")
    share = min(1.0, sample / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(HASHES)) < int(share * HASHES))
    return stored(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", label), "labelled")
