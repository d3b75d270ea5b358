"""Collocations: word sequences that occur together more often than their parts suggest.

The occurrences of frequent phrases form a relation in text order. For one block of documents
it is an array of phrase codes, with a zero between two occurrences that don't start at
adjacent words of one piece. Joining the relation with itself on piece and adjacent position
pairs each code with the next one and makes phrases that are one word longer. Spark counts
these over all blocks, every block keeps the occurrences of the frequent ones, and the
written result is the relation of the next length.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from lakelab.llm import blocks
from lakelab.llm.components import stored
from lakelab.llm.hashing import hash_spans, mix, string_buffers, word_spans
from lakelab.session import prepare
from lakelab.sources.tables import read_table

NO_LANGUAGE = "und"
RANKED_PARTS = 64
_PIECE_ENDS = np.zeros(256, bool)
_PIECE_ENDS[[*b".,;:!?", *range(10, 14)]] = True
_PHRASE = pa.struct([("key", pa.int64()), ("left", pa.int64()), ("right", pa.int64()), ("n", pa.int64()),
                     ("lang", pa.string()), ("word", pa.string())])
_RELATION = ("block long, size long, codes binary, keys binary, phrases array<struct<key long, left long, right long, n long, "
             "lang string, word string>>")


@dataclass
class _Occurrences:
    """One block's phrases of one length. Code c stands for ``keys[c - 1]``, and zero for a gap."""

    codes: np.ndarray
    keys: np.ndarray  # in order
    counts: np.ndarray
    left: np.ndarray  # keys of the phrase without its last word
    right: np.ndarray  # and without its first
    names: list[tuple[str, str]] | None = None  # language and word of each key, for single words


def _packed(codes: np.ndarray) -> bytes:
    """Codes by byte position, which compresses better: most high bytes are zero."""
    return codes.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _unpacked(codes: pa.ChunkedArray) -> np.ndarray:
    parts = [np.frombuffer(c, np.uint8).reshape(4, -1).T for c in codes.to_pylist()]
    return np.ascontiguousarray(np.concatenate(parts)).view("<u4").ravel().astype(np.int64)


def _hashes(words: list[str]) -> np.ndarray:
    data, offsets = string_buffers(pa.array(words, pa.string()))
    return hash_spans(data, offsets[:-1], offsets[1:])


def _single_words(docs: pa.Table) -> _Occurrences:
    """The words of a block of documents; each language has its own keys.

    The empty word occurs beside every word, so its count is the number of words of a language.
    """
    data, offsets = string_buffers(docs["text"])
    data = data + np.uint8(32) * ((data >= 65) & (data <= 90))
    data[_PIECE_ENDS[data]] = 10
    starts, ends, bounds = word_spans(data, offsets)
    text = np.repeat(np.arange(len(docs)), np.diff(bounds))
    langs, lang = np.unique(docs["lang"].to_numpy().astype(str), return_inverse=True)
    seeds = _hashes(langs.tolist())
    keys, first, codes = np.unique(mix(hash_spans(data, starts, ends) + seeds[lang[text]]), return_index=True,
                                   return_inverse=True)
    names = [(langs[lang[text[k]]], data[starts[k]:ends[k]].tobytes().decode()) for k in first]
    piece = np.append(0, np.cumsum(data == 10))[starts] + text
    place = np.arange(len(codes)) + np.cumsum(np.diff(piece, prepend=0) > 0)
    gapped = np.zeros(place[-1] + 1 if len(place) else 0, np.int64)
    gapped[place] = codes + 1
    counts = np.append(np.bincount(codes, minlength=len(keys)), np.bincount(lang[text], minlength=len(langs)))
    keys = np.append(keys, mix(seeds))
    return _ordered(_Occurrences(gapped, keys, counts, keys, keys, names + [(name, "") for name in langs]))


def _one_longer(rows: pa.Table) -> _Occurrences:
    """Each occurrence joined with the one that starts at the next word of its piece."""
    codes, keys = _unpacked(rows["codes"]), blocks.joined(rows["keys"], np.uint64)
    at = np.flatnonzero((codes[:-1] > 0) & (codes[1:] > 0))
    pairs, own, counts = np.unique(codes[at] << 32 | codes[at + 1], return_inverse=True, return_counts=True)
    left, right = keys[(pairs >> 32) - 1], keys[(pairs & 0xFFFFFFFF) - 1]
    longer = np.zeros(len(codes), np.int64)
    longer[at] = own + 1
    return _ordered(_Occurrences(longer, mix(left * np.uint64(3) + mix(right)), counts, left, right))


def _ordered(x: _Occurrences) -> _Occurrences:
    order = np.argsort(x.keys)
    code = np.zeros(len(order) + 1, np.int64)
    code[order + 1] = np.arange(1, len(order) + 1)
    return _Occurrences(code[x.codes], x.keys[order], x.counts[order], x.left[order], x.right[order],
                        x.names and [x.names[k] for k in order])


def _frequent(source: DataFrame, occurrences, least: int, size: int) -> DataFrame:
    """The relation of those phrases that occur at least ``least`` times in all blocks together.

    ``phrases`` lists each frequent phrase with its count, in the first block that holds it.
    ``size`` is the number of occurrences, which sets the number of hash ranges that count them.
    """
    parts = int(source.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bits = max(min(parts, size >> 14), size // blocks.BUCKET_KEYS).bit_length()

    def send(block: int, rows: pa.Table) -> pa.Table:
        own = occurrences(rows)
        return blocks.cut_by_bucket(block, own.keys, bits, keys=own.keys, counts=own.counts.astype(np.uint32))

    def answer(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("block")
        keys, counts = blocks.joined(rows["keys"], np.uint64), blocks.joined(rows["counts"], np.uint32)
        _, first, own = np.unique(keys, return_index=True, return_inverse=True)
        totals = np.bincount(own, counts).astype(np.int64)[own]
        new = np.zeros(len(keys), bool)
        new[first] = True
        ends = np.cumsum([len(sent) // 8 for sent in rows["keys"].to_pylist()])
        kept = [np.flatnonzero(part >= least) + end - len(part)
                for part, end in zip(np.split(totals, ends[:-1]), ends)]
        out = {name: pa.array([values[k].tobytes() for k in kept], pa.binary())
               for name, values in (("keys", keys), ("totals", totals), ("new", new))}
        return pa.table({"block": rows["block"]} | out).filter(pa.array([len(k) > 0 for k in kept], pa.bool_()))

    def finish(block: int, rows: pa.Table, answers: pa.Table) -> pa.Table:
        own = occurrences(rows)
        keys = blocks.joined(answers["keys"], np.uint64)
        order = np.argsort(keys)
        keys, totals = keys[order], blocks.joined(answers["totals"], np.int64)[order]
        at = np.searchsorted(own.keys, keys)
        code = np.zeros(len(own.keys) + 1, np.uint32)
        code[at + 1] = np.arange(1, len(keys) + 1)
        codes = code[own.codes]
        seen = codes > 0
        seen[1:] |= codes[:-1] > 0  # of several zeros, the first stays
        new = np.flatnonzero(blocks.joined(answers["new"], bool)[order])
        at = at[new]
        lang, word = zip(*[own.names[k] for k in at]) if own.names and len(at) else ([None] * len(at),) * 2
        columns = [keys[new].view(np.int64), own.left[at].view(np.int64), own.right[at].view(np.int64), totals[new], lang, word]
        phrases = pa.StructArray.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _PHRASE)], fields=list(_PHRASE))
        return pa.table({"block": pa.array([block]), "size": pa.array([int(seen.sum())]),
                         "codes": pa.array([_packed(codes[seen])], pa.binary()),
                         "keys": pa.array([keys.tobytes()], pa.binary()),
                         "phrases": pa.ListArray.from_arrays([0, len(phrases)], phrases)})

    return stored(blocks.with_answers(source, send, "bucket long, block long, keys binary, counts binary", answer,
                                      "block long, keys binary, totals binary, new binary", finish, _RELATION), "phrases")


def mine_phrases(docs: DataFrame, least: int = 100, longest: int = 5, top: int = 2000, contained: int = 100) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the ``top`` phrases of each language in ``docs`` (text, lang, ...).

    Texts are lower-cased (A-Z) and cut into pieces at ``. , ; : ! ?`` and line ends, pieces
    into words at spaces and tabs. A phrase is 2 to ``longest`` words of one piece that occur
    ``a >= least`` times in a language; ``n`` is the language's number of words. Cut in two,
    its parts occur ``l`` and ``r`` times and it scores floor(1000 * a * n / (l * r)); the cut
    with the lowest score counts, the first of equal ones. A phrase inside a longer one
    goes if the longer one has at least ``contained`` percent of its occurrences. Ties are
    ordered by occurrences, then by the phrase in byte order.

    Null and empty texts have no words; documents without a language form the language
    ``und``. Repeated rows count as often as they are stored; other columns are ignored.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    docs = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit(NO_LANGUAGE)).alias("lang"), text.alias("text"),
                       *[F.col("doc_id")] * ("doc_id" in docs.columns))
    total = blocks.text_bytes(docs)
    block = F.pmod(F.xxhash64(*docs.columns), F.lit(blocks.block_count(docs, total)))
    relation = _frequent(docs.select("lang", "text", block.alias("block")), _single_words, least, total // 6)
    words = relation.select(F.inline("phrases"))
    totals = words.where("word = ''").select("lang", F.col("n").alias("total"))
    none = F.array().cast("array<decimal(19,0)>")
    shorter = stored(words.where("word <> ''").select(
        "key", "lang", F.col("word").alias("first"), F.col("word").alias("phrase"), "n", none.alias("heads"),
        none.alias("tails")), "words")
    found = []
    for size in range(2, longest + 1):
        held = relation.agg(F.sum("size")).first()[0] or 0
        relation = _frequent(relation.select("block", "codes", "keys"), _one_longer, least, held)
        left = shorter.select(F.col("key").alias("left"), "lang", "first", "heads", F.col("n").alias("n_left"))
        right = shorter.select(F.col("key").alias("right"), "phrase", "tails", F.col("n").alias("n_right"))
        longer = stored(relation.select(F.inline("phrases")).select("key", "left", "right", "n").join(left, "left").join(
            right, "right").select(
            "key", "left", "right", "lang", "first", F.concat_ws(" ", "first", "phrase").alias("phrase"), "n",
            F.array_append("heads", F.col("n_left").cast("decimal(19,0)")).alias("heads"),
            F.array_append("tails", F.col("n_right").cast("decimal(19,0)")).alias("tails")), "longer")
        around = longer.select(F.explode(F.array("left", "right")).alias("key"), F.col("n").alias("n_longer"))
        if found:
            inside = (found[-1]["key"] == around["key"]) & (100 * around["n_longer"] >= contained * found[-1]["n"])
            found[-1] = found[-1].join(around, inside, "left_anti")
        found.append(longer)
        shorter = longer
    cuts = F.expr("""array_min(transform(sequence(1, size(heads)), k -> struct(
        (1000BD * n * total) div (heads[k - 1] * tails[size(heads) - k]) AS score, k AS cut,
        CAST(heads[k - 1] AS LONG) AS l, CAST(tails[size(heads) - k] AS LONG) AS r)))""")
    columns = ["key", "lang", "phrase", "n", "heads", "tails"]
    scored = reduce(DataFrame.union, [f.select(columns) for f in found]).join(totals, "lang").withColumn("cut", cuts)
    scored = scored.select("lang", "phrase", F.col("n").alias("a"), "cut.l", "cut.r", F.col("total").alias("n"), "cut.score",
                           F.pmod("key", F.lit(RANKED_PARTS)).alias("part"))
    order = [F.desc("score"), F.desc("a"), "phrase"]
    for by in (["lang", "part"], ["lang"]):  # no task orders all phrases of a language
        scored = scored.withColumn("rank", F.row_number().over(Window.partitionBy(*by).orderBy(*order))).where(
            F.col("rank") <= top)
    return scored.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def mine_phrases_tables(spark: SparkSession, folder: str) -> DataFrame:
    """The most telling phrases of each language of the folder's documents."""
    prepare(spark)
    return mine_phrases(read_table(spark, folder, "documents"))
