"""Packing documents into training sequences beside documents on the same subject.

Documents are dealt into shards, each with a BM25 inverted index over token ids. A
sequence starts from a seed document; the index returns the unused documents closest to
it, which fill the window. The last neighbour is cut where the window ends and its rest
stays available, so only a shard's last sequence can have padding.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from lakelab.llm.blocks import text_bytes
from lakelab.llm.tokens import word_tokenizer
from lakelab.session import prepare
from lakelab.sources.tables import read_table

WINDOW = 4096
END_ID = 2
SHARD_BYTES = 3 << 20
NEIGHBOURS = 24
K1, B = 1.2, 0.75


class _Index:
    """BM25 over token ids; documents are numbered in the order given."""

    def __init__(self, texts: list[np.ndarray]):
        sizes = np.array([len(t) for t in texts])
        owner = np.repeat(np.arange(len(texts), dtype=np.int64), sizes)
        keys, times = np.unique(np.concatenate(texts).astype(np.int64) * len(texts) + owner, return_counts=True)
        self.docs, terms = keys % len(texts), keys // len(texts)
        self.heads = np.searchsorted(terms, np.arange(int(terms[-1]) + 2))
        held = np.diff(self.heads)
        idf = np.log1p((len(texts) - held + 0.5) / (held + 0.5))
        norm = K1 * (1 - B + B * sizes / sizes.mean())
        self.weights = idf[terms] * times * (K1 + 1) / (times + norm[self.docs])
        order = np.argsort(self.docs, kind="stable")
        self.terms, self.own = terms[order], np.searchsorted(self.docs[order], np.arange(len(texts) + 1))

    def scores(self, doc: int) -> np.ndarray:
        """The BM25 score of every document for all terms of ``doc``."""
        terms = self.terms[self.own[doc]:self.own[doc + 1]]
        heads, n = self.heads[terms], self.heads[terms + 1] - self.heads[terms]
        at = np.arange(n.sum()) + np.repeat(heads - np.cumsum(n) + n, n)
        return np.bincount(self.docs[at], self.weights[at], minlength=len(self.own) - 1)


def pack_shard(texts: list[np.ndarray], window: int = WINDOW, ids: np.ndarray | None = None) -> list[tuple[int, int, int, int, int]]:
    """(document, start, length, sequence, offset) of pieces that cover every document once.

    Documents with equal ``ids`` are copies, which share a sequence only if no other document is left.
    """
    ids = np.arange(len(texts)) if ids is None else ids
    pieces, sequence = [], 0
    start = np.zeros(len(texts), np.int64)
    for k, text in enumerate(texts):
        while len(text) - start[k] >= window:
            pieces.append((k, int(start[k]), window, sequence, 0))
            start[k] += window
            sequence += 1
    left = np.array([len(t) for t in texts]) - start
    index = _Index(texts)
    for seed in np.argsort(-left, kind="stable"):
        if not left[seed]:
            continue
        filled, scores, met = 0, None, set()
        choice, only_copies = [seed], False
        while filled < window:
            for k in choice:
                n = int(min(left[k], window - filled))
                if n and (ids[k] not in met or only_copies):
                    met.add(ids[k])
                    pieces.append((int(k), int(start[k]), n, sequence, filled))
                    start[k] += n
                    left[k] -= n
                    filled += n
            if filled == window or not left.any():
                break
            scores = index.scores(seed) if scores is None else scores
            open_ = np.flatnonzero((left > 0) & ~np.isin(ids, list(met)))
            only_copies = not len(open_)
            open_ = np.flatnonzero(left) if only_copies else open_
            near = scores[open_]
            if len(open_) > NEIGHBOURS:
                part = np.argpartition(-near, NEIGHBOURS)[:NEIGHBOURS]
                open_, near = open_[part], near[part]
            choice = open_[np.argsort(-near, kind="stable")]
        sequence += 1
    return pieces


def pack_documents(docs: DataFrame, tokenizer: str, window: int = WINDOW, end_id: int = END_ID) -> DataFrame:
    """(doc_id, start, length, ids, doc_tokens, sequence_id, offset): a row for each piece of a document.

    A document is the ids that the tokenizer file gives its text, then ``end_id``; null and
    empty texts are ``end_id`` alone. Sequences hold at most ``window`` ids, pieces lie in
    them without gaps from offset 0, and every id lies in exactly one piece. ``ids`` are
    little-endian 32-bit numbers. Rows that repeat an id are packed one by one, in different
    sequences while other documents are left. ``docs``
    needs doc_id and text; other columns are ignored.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    total = text_bytes(docs)
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shards = max(min(parts, total // (1 << 18)), total // SHARD_BYTES) + 1

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, end = word_tokenizer(tokenizer), np.array([end_id], "<u2").tobytes()
        for batch in batches:
            ids = [words.encode(t) + end for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("shard"), pa.array(ids, pa.binary())],
                                             ["doc_id", "shard", "ids"])

    def packed(key: tuple, rows: pa.Table) -> pa.Table:
        texts = [np.frombuffer(i, "<u2") for i in rows["ids"].to_pylist()]
        same = rows["doc_id"].combine_chunks().dictionary_encode(null_encoding="encode").indices.to_numpy()
        which, start, length, sequence, offset = (np.array(c) for c in zip(*pack_shard(texts, window, same)))
        ids = [texts[k][s:s + n].astype("<u4").tobytes() for k, s, n in zip(which, start, length)]
        return pa.table({"doc_id": rows["doc_id"].take(pa.array(which)), "start": pa.array(start, pa.int64()),
                         "length": pa.array(length, pa.int64()), "ids": pa.array(ids, pa.binary()),
                         "doc_tokens": pa.array([len(texts[k]) for k in which], pa.int64()),
                         "sequence_id": pa.array((key[0].as_py() << 32) + sequence, pa.int64()),
                         "offset": pa.array(offset, pa.int64())})

    docs = docs.select("doc_id", F.col("text").cast("string").alias("text"),
                       F.pmod(F.xxhash64("doc_id", F.octet_length("text")), F.lit(shards)).alias("shard"))
    return (docs.mapInArrow(encoded, f"doc_id {kind}, shard long, ids binary").groupBy("shard").applyInArrow(
        packed, f"doc_id {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"))


def default_tokenizer() -> str:
    """The word-level BPE file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def pack_documents_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in the packed sequences, with a checksum of its ids."""
    prepare(spark)
    pieces = pack_documents(read_table(spark, folder, "documents"), default_tokenizer())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset")
