"""Removal of passages that an earlier document already holds.

Every window of ``length`` consecutive words gets a Rabin-Karp hash. Spark counts
in which blocks of documents each hash occurs; blocks are ranges of document ids,
so a hash that an earlier block holds marks a repeated passage. Overlapping
repeated windows merge into maximal intervals of words, which are removed.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession, functions as F

from lakelab.llm import blocks
from lakelab.llm.hashing import string_buffers, hash_spans, window_hashes, window_mask, word_spans
from lakelab.session import prepare
from lakelab.sources.tables import read_table

WINDOW_WORDS = 13
RESULT = "doc_id long, n_words long, n_removed long, removed binary, kept_text string"


def _windows(texts, length: int):
    """(bytes, word starts, word ends, first word of each text, window hashes, valid windows)."""
    data, offsets = string_buffers(texts)
    starts, ends, bounds = word_spans(data, offsets)
    words = hash_spans(data, starts, ends)
    keys = window_hashes(words, length)
    return data, starts, ends, bounds, keys, window_mask(bounds, length, len(keys))


def remove_repeated_passages(docs: DataFrame, length: int = WINDOW_WORDS) -> DataFrame:
    """(doc_id, n_words, n_removed, removed, kept_text) for every row of ``docs`` (doc_id, text, ...).

    A word goes if a window of ``length`` words covers it whose words also stand, in
    the same order, in a document with a smaller id. Windows are judged on the input,
    so a passage survives in exactly the document with the smallest id. ``removed``
    holds the removed intervals as little-endian 64-bit pairs (first word, word after
    the last); ``kept_text`` joins the remaining words by one space.

    Null and empty texts have no words. Texts shorter than a window keep all words.
    Rows with the same id never remove each other's words. Rows without an id keep all
    words and remove nothing. Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    total = blocks.text_bytes(docs)
    bits, n_blocks = blocks.bucket_bits(docs, total), blocks.block_count(docs, total)
    cuts = docs.where("doc_id IS NOT NULL").approxQuantile(
        "doc_id", [k / n_blocks for k in range(1, n_blocks)], 0.2 / n_blocks)
    splits = [-float("inf"), *(sorted(set(cuts)) or [0.0]), float("inf")]
    ranged = Bucketizer(splits=splits, inputCol="at", outputCol="range").transform(
        docs.withColumn("at", F.coalesce(F.col("doc_id").cast("double"), F.lit(0.0))))
    ranged = ranged.select("doc_id", "text", F.when(
        F.col("doc_id").isNull(), -1 - F.pmod(F.xxhash64("text"), F.lit(n_blocks))).otherwise(F.col("range"))
        .cast("long").alias("block"))

    def send(block: int, docs: pa.Table) -> pa.Table:
        *_, keys, valid = _windows(docs["text"] if block >= 0 else docs["text"][:0], length)
        return blocks.cut_by_bucket(block, blocks.distinct(keys[valid]), bits)

    def answer(rows: pa.Table) -> pa.Table:
        """To each block, those of its hashes that a block with smaller ids sent too."""
        rows = rows.sort_by("block")
        again = blocks.repeated(blocks.joined(rows["keys"], np.uint64))
        seen = np.zeros(len(again), bool)
        found = []
        for sent in rows["keys"].to_pylist():
            keys = np.frombuffer(sent, np.uint64)
            at = np.minimum(np.searchsorted(keys, again), len(keys) - 1)
            held = keys[at] == again
            found.append(again[held & seen].tobytes())
            seen |= held
        out = pa.table({"block": rows["block"], "keys": pa.array(found, pa.binary())})
        return out.filter(pa.array([len(k) > 0 for k in found], pa.bool_()))

    def finish(block: int, docs: pa.Table, answers: pa.Table) -> pa.Table:
        docs = docs.sort_by("doc_id")
        data, starts, ends, bounds, keys, valid = _windows(docs["text"], length)
        n = np.diff(bounds)
        gone = np.zeros(len(starts), bool)
        if block >= 0 and len(keys):
            ids = np.repeat(docs["doc_id"].to_numpy(), n)[:len(keys)]
            at = np.flatnonzero(valid)
            before = blocks.distinct(blocks.joined(answers["keys"], np.uint64))
            known = blocks.distinct(np.concatenate([before, blocks.repeated(keys[at])]))
            which, place = blocks.places(known, keys[at])
            at = at[which]
            first = np.zeros(len(known), np.int64)
            first[place[::-1]] = at[::-1]
            least = ids[first]
            least[np.searchsorted(known, before)] = np.iinfo(np.int64).min
            hit = least[place] < ids[at]
            edge = np.zeros(len(starts) + 1, np.int64)
            edge[at[hit]] += 1
            edge[at[hit] + length] -= 1
            gone = np.cumsum(edge[:-1]) > 0
        removed, kept = [], []
        for k in range(len(n)):
            a, b = bounds[k], bounds[k + 1]
            words = data[starts[a]:ends[b - 1]].tobytes().split() if b > a else []
            mask = gone[a:b]
            turns = np.flatnonzero(np.diff(mask, prepend=False, append=False)) if mask.any() else mask[:0]
            removed.append(turns.astype("<i8").tobytes())
            kept.append(b" ".join(compress(words, (~mask).tolist()) if len(turns) else words))
        counts = np.add.reduceat(np.append(gone, False).astype(np.int64), bounds[:-1]) * (n > 0)
        return pa.table({"doc_id": docs["doc_id"], "n_words": pa.array(n, pa.int64()),
                         "n_removed": pa.array(counts, pa.int64()), "removed": pa.array(removed, pa.binary()),
                         "kept_text": pa.array(kept, pa.binary()).cast(pa.string())})

    return blocks.with_answers(ranged, send, "bucket long, block long, keys binary",
                               answer, "block long, keys binary", finish, RESULT)


def repeated_passages_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its words, how many repeat a passage of an earlier document, and a digest of the rest."""
    prepare(spark)
    out = remove_repeated_passages(read_table(spark, folder, "documents"))
    return out.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256)
                      .alias("kept_sha256"))
