"""Groups of documents whose sets of word shingles overlap by Jaccard similarity.

The search is a T-occurrence search: a partner of a document with n shingles must
stand in at least T = 0.8 n of the n inverted lists. The lists are divided by
length; the short ones are merged and counted, and only documents found often
enough there are probed in the long ones by binary search (DivideSkip).

To keep every inverted index small, documents first meet only those with which
they share one of their rarest shingles: two documents with T shingles in common
must share one of the n - T + 1 rarest. Shards are the connected groups of that
relation, so no link crosses a shard.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from lakelab.llm import blocks
from lakelab.llm.components import connected_components, stored
from lakelab.llm.hashing import hash_spans, mix, string_buffers, window_hashes, window_mask, word_spans
from lakelab.session import prepare
from lakelab.sources.tables import read_table

SHINGLE_WORDS = 5
PERCENT = 80
PIECE_DOCS = 1024
HUBS = 16
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def shingle_sets(texts: pa.ChunkedArray, width: int) -> list[np.ndarray]:
    """The distinct shingle hashes of every text, in order; a text of fewer words is one shingle."""
    data, offsets = string_buffers(texts)
    data = _LOWER[data]
    starts, ends, bounds = word_spans(data, offsets)
    words = hash_spans(data, starts, ends)
    keys = window_hashes(words, width)
    out = []
    for a, b in zip(bounds[:-1], bounds[1:]):
        if b - a >= width:
            out.append(blocks.distinct(keys[a:b - width + 1]))
        else:
            out.append(mix(window_hashes(words[a:b], b - a) + np.uint64(b - a)) if b > a else keys[:0])
    return out


def _alike(common: int, a: int, b: int, percent: int) -> bool:
    return 100 * common >= percent * (a + b - common)


def linked_groups(sets: list[np.ndarray], labels: np.ndarray, queries: np.ndarray, percent: int) -> np.ndarray:
    """Merge the groups in ``labels`` that a link between a query and any set joins; returns the new labels.

    ``queries`` marks the sets that are looked up in the index of all sets. Partners
    that already share the query's group need no test, since only groups are asked for.
    """
    n = len(sets)
    sizes = np.array([len(s) for s in sets])
    ends = np.cumsum(sizes)
    _, token = np.unique(np.concatenate(sets), return_inverse=True)
    count = np.bincount(token)
    lists = np.repeat(np.arange(n), sizes)[np.argsort(token, kind="stable")]
    head = np.cumsum(count) - count
    labels = labels.copy()
    for q in np.flatnonzero(queries):
        own = token[ends[q] - sizes[q]:ends[q]]
        need = -(-percent * sizes[q] // 100)
        shared = own[count[own] > 1]
        if len(shared) < need:
            continue
        shared = shared[np.argsort(count[shared], kind="stable")]
        aside = min(need - 1, int(need / (0.01 * math.log2(count[shared[-1]]) + 1)))
        short, long = shared[:len(shared) - aside], np.sort(shared[len(shared) - aside:])
        length = count[short]
        if not length.sum():
            continue
        at = np.arange(length.sum()) + np.repeat(head[short] - np.cumsum(length) + length, length)
        times = np.bincount(lists[at], minlength=n)
        near = np.flatnonzero((times >= need - aside) & (labels != labels[q]) & (100 * sizes >= percent * sizes[q])
                              & (100 * sizes[q] >= percent * sizes))
        for y in near[np.argsort(-times[near], kind="stable")]:
            if labels[y] == labels[q]:
                continue
            other = token[ends[y] - sizes[y]:ends[y]]
            probe = np.minimum(np.searchsorted(other, long), len(other) - 1)
            if _alike(int(times[y] + (other[probe] == long).sum()), int(sizes[q]), int(sizes[y]), percent):
                a, b = sorted((labels[q], labels[y]))
                labels[labels == b] = a
    return labels


def _searched(asked: DataFrame, index: DataFrame | None, percent: int) -> DataFrame:
    """(a, b): the documents of each piece with the label of their group after a search.

    Both tables have piece, id, keys and, unless every document is a group of its own, label. Documents of
    ``asked`` look for links to one another and to the documents of ``index``.
    """
    def search(asked: pa.Table, index: pa.Table | None = None) -> pa.Table:
        rows = pa.concat_tables([asked, index]) if index else asked
        sets = [np.frombuffer(k, np.uint64) for k in rows["keys"].to_pylist()]
        groups = rows["label" if "label" in rows.column_names else "id"].to_numpy()
        if len(asked):
            groups = linked_groups(sets, groups, np.arange(len(sets)) < len(asked), percent)
        return pa.table({"a": rows["id"], "b": pa.array(groups, pa.int64())})
    if index is None:
        return asked.groupBy("piece").applyInArrow(lambda rows: search(rows), "a long, b long")
    return asked.groupBy("piece").cogroup(index.groupBy("piece")).applyInArrow(search, "a long, b long")


def _shingled(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """(doc_id, n_shingles, signature, own, rare, keys): the last two only where a partner is possible.

    ``rare`` holds the rarest n - T + 1 shingles that other documents have too, ``own``
    counts the shingles that no other document has.
    """
    total = blocks.text_bytes(docs)
    bits = min(31, blocks.bucket_bits(docs, total))
    low = np.uint64(32 - bits)  # hashes are counted by their first 32 + bits bits; a chance match only adds a candidate
    docs = docs.withColumn("block", F.pmod(F.xxhash64("doc_id", F.octet_length("text")),
                                           F.lit(blocks.block_count(docs, total))))

    def coarse(sets: list[np.ndarray]) -> np.ndarray:
        return np.concatenate([*sets, np.zeros(0, np.uint64)]) >> low << low

    def send(block: int, docs: pa.Table) -> pa.Table:
        keys = np.sort(coarse(shingle_sets(docs["text"], width)))
        first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
        return blocks.cut_by_bucket(block, keys[first], bits, keys=(keys[first] >> low).astype(np.uint32),
                                    counts=np.diff(np.append(first, len(keys))).astype(np.uint32))

    def answer(rows: pa.Table) -> pa.Table:
        """To each block, those of its hashes that other blocks sent too, with the number of documents."""
        again = blocks.repeated(blocks.joined(rows["keys"], np.uint32))
        total, held = np.zeros(len(again), np.uint32), []
        for keys, counts in zip(rows["keys"].to_pylist(), rows["counts"].to_pylist()):
            keys = np.frombuffer(keys, np.uint32)
            at = np.minimum(np.searchsorted(keys, again), len(keys) - 1)
            held.append(keys[at] == again)
            total[held[-1]] += np.frombuffer(counts, np.uint32)[at[held[-1]]]
        return pa.table({"block": rows["block"], "bucket": rows["bucket"],
                         "keys": pa.array([again[h].tobytes() for h in held], pa.binary()),
                         "counts": pa.array([total[h].tobytes() for h in held], pa.binary())})

    def finish(block: int, docs: pa.Table, answers: pa.Table) -> pa.Table:
        sets = shingle_sets(docs["text"], width)
        sizes = np.array([len(s) for s in sets])
        keys = coarse(sets)
        found = [(np.frombuffer(k, np.uint32).astype(np.uint64) << low) | np.uint64(b << (64 - bits))
                 for k, b in zip(answers["keys"].to_pylist(), answers["bucket"].to_pylist())]
        found = np.concatenate([*found, keys[:0]])
        counts = blocks.joined(answers["counts"], np.uint32)[np.argsort(found)]
        found = np.sort(found)
        known = blocks.distinct(np.concatenate([found, blocks.repeated(keys)]))
        which, place = blocks.places(known, keys)
        number = np.bincount(place, minlength=len(known))
        number[np.searchsorted(known, found)] = counts
        held = np.ones(len(keys), np.int64)
        held[which] = number[place]
        ends = np.cumsum(sizes)
        out = {"signature": [], "own": [], "rare": [], "keys": []}
        for s, n, e in zip(sets, sizes, ends):
            by = held[e - n:e]
            own, first = int((by == 1).sum()), n - -(-percent * n // 100) + 1
            out["signature"].append(hashlib.blake2b(s.tobytes(), digest_size=16).digest() if n else None)
            out["own"].append(own)
            if not n or own >= first:
                out["rare"].append(None)
                out["keys"].append(None)
            else:
                order = np.lexsort((s >> low, by))[own:first]
                out["rare"].append((s[order] >> low << low).view(np.int64))
                out["keys"].append(s.tobytes())
        return pa.table({"doc_id": docs["doc_id"], "n_shingles": pa.array(sizes, pa.int64()),
                         "signature": pa.array(out["signature"], pa.binary()), "own": pa.array(out["own"], pa.int64()),
                         "rare": pa.array(out["rare"], pa.list_(pa.int64())), "keys": pa.array(out["keys"], pa.binary())})

    return blocks.with_answers(
        docs, send, "bucket long, block long, keys binary, counts binary",
        answer, "block long, bucket long, keys binary, counts binary",
        finish, "doc_id long, n_shingles long, signature binary, own long, rare array<long>, keys binary")


def similar_documents(docs: DataFrame, width: int = SHINGLE_WORDS, percent: int = PERCENT,
                      piece: int = PIECE_DOCS) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs`` (doc_id, text, ...).

    Words are compared with A-Z lower-cased. Two documents link when 100 x common
    shingles >= ``percent`` x all their shingles. ``component_id`` is the smallest id
    that links lead to, the document itself included. ``piece`` bounds the number of
    documents whose inverted index one task holds.

    A text of fewer than ``width`` words is one shingle. Texts without words, null
    texts and rows without an id link with nothing and keep their own id. Rows that
    repeat an id count as versions of one document. Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    found = stored(_shingled(docs, width, percent), "shingles")
    copies = found.where("doc_id IS NOT NULL AND keys IS NOT NULL").groupBy("signature").agg(F.min("doc_id").alias("id"))
    copies = stored(copies, "copies")
    sets = found.select("signature", F.col("doc_id").alias("id"), "own", "rare", "keys").join(
        copies, ["signature", "id"], "left_semi")
    rare = sets.select("id", F.explode("rare").alias("key"))
    shards = connected_components(
        rare.join(rare.groupBy("key").agg(F.min("id").alias("least"), F.count("*").alias("n")).where("n > 1"), "key")
        .select(F.col("id").alias("a"), F.col("least").alias("b")).distinct())
    shards = stored(shards, "shards")
    size = shards.groupBy("component").agg(F.count("*").alias("n"))
    small, large = size.where(F.col("n") <= piece // 2), size.where(F.col("n") > piece // 2)
    bins = (small.agg(F.sum("n")).first()[0] or 0) * 2 // piece + 1
    placed = shards.join(size, "component").select(
        F.col("node").alias("id"), "component",
        F.when(F.col("n") <= piece // 2, F.lit(0)).otherwise(F.ceil(F.col("n") * 2 / piece)).alias("pieces"))
    rows = sets.select("id", "own", "keys").join(placed, "id").withColumn(
        "piece", F.when(F.col("pieces") == 0, F.struct(F.lit(-1).cast("long").alias("shard"), F.pmod(
            F.xxhash64("component"), F.lit(bins)).alias("part"), F.lit(-1).cast("long").alias("block"))).otherwise(
            F.struct(F.col("component").alias("shard"), F.pmod(F.xxhash64("id"), "pieces").alias("part"),
                     F.lit(-1).cast("long").alias("block"))))
    if large.isEmpty():
        links = _searched(rows.select("piece", "id", "keys"), None, percent)
    else:
        links = _large_shards(stored(rows, "pieces"), piece, percent)
    groups = connected_components(links)
    groups = copies.join(groups, F.col("id") == F.col("node"), "left").select(
        "signature", F.coalesce("component", "id").alias("group"))
    return found.join(groups, "signature", "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("group", "doc_id")).alias("component_id"))


def _large_shards(rows: DataFrame, piece: int, percent: int) -> DataFrame:
    """Links of all shards where some are too large for one task.

    Each piece of a large shard also gets the shard's hubs, the documents with the
    fewest shingles of their own, which tie the pieces' groups together. Documents
    outside the shard's largest group then look for links in every piece. A document may
    stand in a piece twice; its rows have one label, so it is never compared with itself.
    """
    large = rows.where("pieces > 0")
    central = Window.partitionBy("component").orderBy("own", "id")
    hubs = large.select("component", "id", F.row_number().over(central).alias("place")).where(
        F.col("place") <= HUBS).drop("place")
    parts = large.select("component", "piece").distinct()
    extra = hubs.join(rows.select("id", "keys"), "id").join(parts, "component").select("piece", "id", "keys")
    first = stored(_searched(rows.select("piece", "id", "keys"), stored(extra, "hubs"), percent), "links")
    members = large.select("component", "id", "piece", "keys")
    groups = connected_components(first.join(members.select(F.col("id").alias("a")), "a", "left_semi"))
    groups = stored(groups.select(F.col("node").alias("id"), F.col("component").alias("label")).join(
        members.select("id", "component"), "id"), "groups")
    main = groups.groupBy("component", "label").agg(F.count("*").alias("n")).groupBy("component").agg(
        F.max(F.struct("n", "label")).alias("m")).select("component", F.col("m.label").alias("main"))
    rest = groups.join(main, "component").where("label <> main").select("component", "id", "label")
    count = rest.groupBy("component").agg(F.ceil(F.count("*") * 2 / piece).alias("blocks"))
    rest = stored(rest.join(count, "component").withColumn("block", F.pmod(F.xxhash64("id", F.lit(1)), "blocks")), "rest")
    meeting = F.struct("piece.shard", "piece.part", "block").alias("piece")
    asked = rest.join(members.select("id", "keys"), "id").join(parts, "component").select(meeting, "id", "label", "keys")
    index = members.join(groups.select("id", "label"), "id").join(
        rest.select("component", "block").distinct(), "component").select(meeting, "id", "label", "keys")
    return first.union(_searched(stored(asked, "queries"), index, percent))


def similar_documents_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its number of five-word shingles and the first document of its group of near copies."""
    prepare(spark)
    return similar_documents(read_table(spark, folder, "documents"))
