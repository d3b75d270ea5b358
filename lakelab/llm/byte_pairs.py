"""Byte-level BPE ids for whole corpora by replaying the vocabulary's merges.

Instead of merging one word after the other, a task lays the new words of many texts side by
side and indexes the places of every pair of neighbours that forms a token. The merges then
run once, in rank order, over the places of each pair; a merge looks anew only at the two
neighbours that it touches. Each different word is merged once, however often it occurs.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections import defaultdict
from collections.abc import Iterator
from functools import cached_property
from heapq import heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, functions as F

from lakelab.llm.blocks import by_batch
from lakelab.session import prepare
from lakelab.sources.tables import read_table

KEPT_WORDS = 200_000
# How the vocabulary's texts are split into words.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_find_words = regex.compile(WORDS).findall
_OPEN: dict[str, ByteEncoder] = {}


def read_ranks(path: str) -> dict[bytes, int]:
    """The tokens of a rank file and their ids, which are also the order of the merges."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


class Merges:
    """The pairs of neighbouring tokens that form a token, and the replay of their merges."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.stop = max(ranks.values()) + 1  # stands between words and merges with nothing
        pairs = {(ranks[token[:k]], ranks[token[k:]]): rank for token, rank in ranks.items()
                 for k in range(1, len(token)) if token[:k] in ranks and token[k:] in ranks}
        keys = np.array([left * (self.stop + 1) + right for left, right in pairs], np.int64)
        order = np.argsort(keys)
        self.keys = np.append(keys[order], np.iinfo(np.int64).max)
        self.formed = np.append(np.array(list(pairs.values()), np.int64)[order], -1)
        self.letters = np.array([ranks.get(bytes([b]), self.stop) for b in range(256)])

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The token that each pair forms, or -1."""
        key = left * (self.stop + 1) + right
        at = np.searchsorted(self.keys, key)
        return np.where(self.keys[at] == key, self.formed[at], -1)

    def replay(self, words: list[bytes]) -> list[bytes]:
        """The ids of each word after all merges, done over all words in rank order, as 32-bit numbers.

        ``places`` maps the rank of a pair to the places where its left half stands. Equal
        pairs that overlap merge from the left.
        """
        ends = np.cumsum([len(word) + 1 for word in words], dtype=np.int64)
        token = self.letters[np.frombuffer(b"\0".join([*words, b""]), np.uint8)]
        token[ends - 1] = self.stop
        before, after = np.arange(-1, len(token) - 1), np.arange(1, len(token) + 1)
        pair = np.full(len(token), -1)  # what a place and its right neighbour form now
        places, waiting = defaultdict(list), []

        def enter(at: np.ndarray) -> None:
            """Look up the pairs that start at these places and enter them in the index."""
            ranks = pair[at] = self.rank(token[at], token[after[at]])
            order = np.argsort(ranks, kind="stable")
            order = order[np.searchsorted(ranks[order], 0):]
            ranks = ranks[order]
            cuts = [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist(), len(ranks)]
            for a, b in pairwise(cuts if len(ranks) else []):
                rank = int(ranks[a])
                if rank not in places:
                    heappush(waiting, rank)
                places[rank].append(at[order[a:b]])

        enter(np.arange(len(token) - 1))
        while waiting:
            rank = heappop(waiting)
            left = np.sort(np.concatenate(places.pop(rank)))
            left = left[pair[left] == rank]  # earlier merges took the others
            follows = np.append(False, after[left[:-1]] == left[1:])
            if follows.any():
                nth = np.arange(len(left))
                left = left[(nth - np.maximum.accumulate(np.where(follows, 0, nth))) % 2 == 0]
            gone = after[left]
            right = after[gone]
            token[left], token[gone], pair[gone], after[left], before[right] = rank, -1, -1, right, left
            earlier = before[left]
            enter(np.concatenate([earlier[earlier >= 0], left[token[right] != rank]]))
        kept = (token >= 0) & (token != self.stop)
        bounds = np.append(0, np.cumsum(kept)[ends - 1]) * 4 if len(words) else [0]
        ids = token[kept].astype("<u4").tobytes()
        return [ids[a:b] for a, b in pairwise(bounds)]


class ByteEncoder:
    """Encodes blocks of texts with one rank file, and keeps the ids of the words in use."""

    def __init__(self, path: str):
        self.ranks = read_ranks(path)
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.known: dict[str, bytes] = {}

    @cached_property
    def merges(self) -> Merges:
        return Merges(self.ranks)

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as little-endian 32-bit numbers; a null text has none."""
        words = [_find_words(text) if text else [] for text in texts]
        met = set().union(*words)
        if len(self.known) > KEPT_WORDS:
            self.known = {word: self.known[word] for word in met & self.known.keys()}
        new = {word: word.encode() for word in met - self.known.keys()}
        rest = [word for word, token in new.items() if token not in self.ranks]
        self.known |= {word: self.ranks[token].to_bytes(4, "little") for word, token in new.items() if token in self.ranks}
        self.known |= zip(rest, self.merges.replay([new[word] for word in rest]))
        return [b"".join(map(self.known.__getitem__, own)) for own in words]

    def decode(self, ids: bytes | None) -> bytes:
        return b"".join(map(self.tokens.__getitem__, array("I", ids or b"")))


def byte_encoder(path: str) -> ByteEncoder:
    """The encoder of this Python process for ``path``."""
    if path not in _OPEN:
        _OPEN[path] = ByteEncoder(path)
    return _OPEN[path]


def encode_bytes(docs: DataFrame, ranks: str) -> DataFrame:
    """(doc_id, ids) for every row of ``docs`` (doc_id, text, ...).

    ``ids`` are little-endian 32-bit numbers, those that the rank file ``ranks`` gives the
    text without special tokens; strings that look like special tokens are ordinary text.
    Null and empty texts have no ids. Repeated rows are encoded one by one; other columns
    are ignored. Nothing is shuffled.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def work(batch: pa.RecordBatch) -> pa.Table:
        ids = byte_encoder(ranks).encode(batch.column("text").to_pylist())
        return pa.table({"doc_id": batch.column("doc_id"), "ids": pa.array(ids, pa.binary())})

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return by_batch(batches, work)

    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        encoded, f"doc_id {kind}, ids binary")


def decode_bytes(encoded: DataFrame, ranks: str) -> DataFrame:
    """``encoded`` with a column ``decoded``: the bytes that its ``ids`` stand for, none if they are null.

    The bytes of a whole text are UTF-8; those of a part of its ids may end within a character.
    """
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema if f.name != "decoded"]

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = byte_encoder(ranks)
        for batch in batches:
            texts = pa.array([own.decode(ids) for ids in batch.column("ids").to_pylist()], pa.binary())
            yield batch.append_column("decoded", texts)

    return encoded.drop("decoded").mapInArrow(decoded, ", ".join([*fields, "decoded binary"]))


def default_ranks() -> str:
    """The multilingual byte-level rank file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def encode_bytes_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the number and a digest of its ids, and a digest of the text decoded from them."""
    prepare(spark)
    ranks = default_ranks()
    both = decode_bytes(encode_bytes(read_table(spark, folder, "documents"), ranks), ranks)
    return both.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                       F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
