"""Toxicity scores from a weighted lexicon that labelled texts teach.

Texts are folded first: lower case, look-alike letters of other alphabets and digits
that stand for letters become plain letters, everything that is not a letter becomes a
space. An Aho-Corasick automaton then finds all lexicon entries at word starts in one
pass, skips those inside exception phrases, and a logistic curve turns the summed
weights and their density into a score.
"""

from __future__ import annotations

import math
import sys
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, count
from statistics import NormalDist

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from lakelab.llm.blocks import distinct, slices
from lakelab.llm.labelled import labelled_sample
from lakelab.session import prepare
from lakelab.sources.tables import read_table

SAMPLE_TEXTS = 12_000
PREFIX = range(3, 13)
# Phrases in which a lexicon word is harmless.
EXCEPTIONS = ("trash can", "trash bin", "trash bag", "clown fish", "sore loser", "pond scum", "soap scum")
# Letters of other alphabets, then digits and signs, with the plain letters they stand for.
LOOK_ALIKES = {"а": "a", "е": "e", "о": "o", "р": "p", "с": "c", "у": "y", "х": "x", "і": "i", "ѕ": "s", "ј": "j",
               "ԁ": "d", "һ": "h", "ԛ": "q", "ԝ": "w", "к": "k", "м": "m", "т": "t", "в": "b", "н": "h",
               "α": "a", "ε": "e", "ο": "o", "ρ": "p", "ι": "i", "κ": "k", "ν": "v", "τ": "t", "υ": "u", "χ": "x",
               "ı": "i", "ɡ": "g", "ɑ": "a"}
SUBSTITUTES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s"}


def _fold_table() -> np.ndarray:
    table = np.full(sys.maxunicode + 1, 32, np.uint32)
    for code in range(0x3000):
        c = chr(code)
        if c.isalpha():
            table[code] = ord(c.lower()[0])
    table[0x3000:0xE000] = np.arange(0x3000, 0xE000)
    for c, plain in LOOK_ALIKES.items():
        table[[ord(c), ord(c.upper()[0])]] = ord(plain)
    for c, plain in SUBSTITUTES.items():
        table[ord(c)] = ord(plain)
    for k in range(26):  # full-width letters
        table[[0xFF21 + k, 0xFF41 + k]] = 97 + k
    table[[ord("l"), ord("L"), ord("|")]] = ord("i")  # l, i, 1 and | are hard to tell apart
    table[[0x200B, 0x200C, 0x200D, 0xAD]] = 0  # invisible characters are dropped
    return table


_FOLD = _fold_table()


def fold(text: str | None) -> str:
    """The folded text with a space before it; runs of other characters stay runs of spaces."""
    codes = _FOLD[np.frombuffer((" " + (text or "")).encode("utf-32-le", "replace"), np.uint32)]
    return codes[codes > 0].tobytes().decode("utf-32-le")


def fold_all(texts: pa.Array) -> tuple[str, np.ndarray]:
    """(all folded texts, one after the other; first character of each text plus the end)."""
    spaced = [" " + (t or "") for t in texts.to_pylist()]
    codes = _FOLD[np.frombuffer("".join(spaced).encode("utf-32-le", "replace"), np.uint32)]
    ends, dropped = np.cumsum([0, *map(len, spaced)]), np.flatnonzero(codes == 0)
    return np.delete(codes, dropped).tobytes().decode("utf-32-le"), ends - np.searchsorted(dropped, ends)


def _entry_counts(texts: pa.Array, marks: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """(word beginnings, for each the sums of ``marks`` over the texts that hold it); the empty one stands in every text."""
    words, longest = defaultdict(count().__next__), PREFIX.stop - 1
    held = [list(map(words.__getitem__, set(fold(t).split()))) for t in texts.to_pylist()]
    owner = np.repeat(np.arange(len(held)), list(map(len, held)))
    # Among sorted words, a beginning is new where it differs from that of the word before
    letters = np.array([*words], f"U{longest}")
    order = np.argsort(letters)
    codes = letters[order].view(np.uint32).reshape(-1, longest)
    new = codes != 0
    new[1:] &= np.cumprod(codes[1:] == codes[:-1], axis=1) == 0
    new[:, :PREFIX.start - 1] = False
    row, last = np.nonzero(new)
    entry = np.full(codes.shape, -1)
    entry[row, last] = np.arange(len(row))
    entry = np.where(codes != 0, np.maximum.accumulate(entry, axis=0), -1)
    entry[order] = entry.copy()
    found = entry[np.fromiter(chain.from_iterable(held), int), PREFIX.start - 1:]
    pairs = distinct((owner[:, None] * len(row) + found)[found >= 0])
    owner, which = np.divmod(pairs, max(1, len(row)))
    sums = [np.append(np.bincount(which, m[owner], len(row)), m.sum()) for m in marks.T]
    entries = (codes[row] * (np.arange(longest) <= last[:, None])).astype(np.uint32).view(letters.dtype).ravel()
    return pa.array(np.append(entries, "").astype(object), pa.string()), np.array(sums, np.int64)


def _association(toxic: Column, clean: Column, all_toxic: int, all_clean: int) -> Column:
    """The likelihood-ratio statistic (one degree of freedom) of a word beginning and toxicity."""
    texts, total = toxic + clean, all_toxic + all_clean
    cells = [(toxic, texts * all_toxic), (clean, texts * all_clean),
             (all_toxic - toxic, (total - texts) * all_toxic), (all_clean - clean, (total - texts) * all_clean)]
    return 2 * sum((F.when(seen > 0, seen * F.log(seen * total / expected)).otherwise(0.0) for seen, expected in cells),
                   F.lit(0.0))


def learn_lexicon(labelled: DataFrame, sample: int | None = SAMPLE_TEXTS, purity: float = 20.0, share: float = 0.03
                  ) -> dict[str, float]:
    """Word beginnings that mark toxic texts, with their log odds.

    ``labelled`` (text, toxic) is reduced to distinct texts, of which at most about ``sample``
    are read, chosen by hash, or all if it is None. A beginning enters the lexicon if it is ``purity`` times as
    frequent in toxic texts as in the others, and either stands in ``share`` of the toxic texts
    or is too often in them for chance, given how many beginnings are tried. So insults of
    rare languages enter too. Of beginnings that mark the same texts the longest is kept.
    """
    chosen = labelled.where(F.col("toxic").isNotNull()).withColumn("h", F.xxhash64("text"))
    if sample is not None:
        total = chosen.where("text IS NOT NULL").select("h").distinct().count()
        part = min(1.0, sample / max(total, 1))
        chosen = chosen.where(F.pmod(F.xxhash64("h"), F.lit(1_000_000)) < int(part * 1_000_000))
    chosen = chosen.groupBy("h").agg(F.max("toxic").alias("toxic"), F.first("text").alias("text"))
    marks = F.array(F.lit(1), (F.col("toxic") > 0).cast("int"))
    return learn_lexicons(chosen.select(F.col("text").cast("string").alias("text"), marks.alias("marks")), 1, purity, share)[0]


def learn_lexicons(texts: DataFrame, kinds: int, purity: float = 20.0, share: float = 0.03) -> list[dict[str, float]]:
    """A lexicon as ``learn_lexicon`` describes it for each of several kinds of texts, from one pass over ``texts``.

    ``texts`` has the columns text and marks. The first mark is 1 if the row counts as a text,
    the others are 1 if the text is of the first, second, ... kind, and 0 otherwise.
    """
    names = [f"n{k}" for k in range(kinds + 1)]

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            marks = np.array(batch.column("marks").to_pylist(), float)
            entries, counts = _entry_counts(batch.column("text"), marks)
            yield pa.RecordBatch.from_arrays([entries, *map(pa.array, counts)], ["entry", *names])

    counts = texts.mapInArrow(counted, f"entry string, {', '.join(f'{n} long' for n in names)}").groupBy("entry").agg(
        *(F.sum(n).alias(n) for n in names))
    counts = counts.where(" OR ".join(f"{n} >= 3" for n in names[1:])).persist()
    found = [_telling(counts.select("entry", F.col(n).alias("toxic"), (F.col("n0") - F.col(n)).alias("clean")).where(
        "toxic >= 3"), purity, share) for n in names[1:]]
    counts.unpersist()
    return found


def _telling(counts: DataFrame, purity: float, share: float) -> dict[str, float]:
    """The lexicon that follows from the numbers of toxic and clean texts of every word beginning."""
    whole = counts.where("entry = ''").first()
    if whole is None:
        return {}
    odds = F.log(((F.col("toxic") + 0.5) / (whole.toxic + 1)) / ((F.col("clean") + 0.5) / (whole.clean + 1)))
    by_chance = NormalDist().inv_cdf(1 - 0.005 / counts.count()) ** 2
    proven = _association(F.col("toxic"), F.col("clean"), whole.toxic, whole.clean) > by_chance
    rows = counts.where((F.col("entry") != "") & ((F.col("toxic") >= share * whole.toxic) | proven)
                        & (odds >= math.log(purity))).select("entry", "toxic", odds.alias("odds")).collect()
    lexicon: dict[str, tuple[int, float]] = {}
    for row in sorted(rows, key=lambda r: (len(r.entry), r.entry)):
        above = next((k for k in range(len(row.entry) - 1, 0, -1) if row.entry[:k] in lexicon), None)
        if above is not None:
            if row.toxic < 0.95 * lexicon[row.entry[:above]][0]:
                continue
            del lexicon[row.entry[:above]]
        lexicon[row.entry] = row.toxic, row.odds
    return {entry: odds for entry, (_, odds) in lexicon.items()}


def automaton(lexicon: dict[str, float], exceptions: tuple[str, ...] = EXCEPTIONS) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for entry, weight in lexicon.items():
        found.add_word(" " + entry, (len(entry) + 1, weight))
    for phrase in exceptions:
        found.add_word(fold(phrase), (len(fold(phrase)), None))
    found.make_automaton()
    return found


def evidence(text: str | None, matcher: ahocorasick.Automaton) -> tuple[float, float]:
    """(log of 1 + summed weights, log of 1 + summed weights per thousand characters)."""
    folded = fold(text)
    hits, spared = [], []
    if len(matcher):
        for end, (length, weight) in matcher.iter(folded):
            if weight is None:
                spared.append((end - length, end))
            else:
                hits.append((end - length, end, weight))
    total = sum(w for a, b, w in hits if not any(x <= a and b <= y for x, y in spared)) if spared else \
        sum(w for *_, w in hits)
    return math.log1p(total), math.log1p(1000 * total / max(200, len(folded)))


def _logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Coefficients of a slightly shrunk logistic regression, by Newton's method."""
    beta = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        gradient = x.T @ (p - y) + 0.1 * beta
        beta -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(beta)), gradient)
    return beta


def score_toxicity(docs: DataFrame, labelled: DataFrame, exceptions: tuple[str, ...] = EXCEPTIONS,
                   sample: int = SAMPLE_TEXTS) -> DataFrame:
    """(doc_id, score) for every row of ``docs`` (doc_id, text, ...), learnt from ``labelled`` (text, toxic, ...).

    Scores lie between 0 and 1 and depend on the text alone; null and empty texts get the
    score of a text without any lexicon entry. Without usable labels every score is 0.
    Fitting reads at most about ``sample`` distinct labelled texts.
    """
    lexicon = learn_lexicon(labelled, sample)

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = automaton(lexicon, exceptions)
        for batch in batches:
            values = [evidence(t, matcher) for t in batch.column("text").to_pylist()]
            a, b = zip(*values) if values else ((), ())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(a, pa.float64()), pa.array(b, pa.float64())],
                                             ["key", "a", "b"])

    part = labelled.where("toxic IS NOT NULL").select(F.col("toxic").cast("long").alias("key"), "text")
    share = min(1.0, sample / max(part.count(), 1))
    seen = part.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(share * 1_000_000)).mapInArrow(
        measured, "key long, a double, b double").groupBy("key", F.round("a", 2).alias("a"), F.round("b", 2).alias("b")
                                                          ).count().toPandas()
    if len(seen) and lexicon:
        x = np.repeat(np.column_stack([np.ones(len(seen)), seen["a"], seen["b"]]), seen["count"], axis=0)
        beta = [float(v) for v in _logistic(x, np.repeat(seen["key"].to_numpy() > 0, seen["count"]).astype(float))]
    else:
        beta = [-1000.0, 0.0, 0.0]
    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        measured, f"key {kind}, a double, b double")
    return scored.select(F.col("key").alias("doc_id"), (1 / (1 + F.exp(-(
        F.lit(beta[0]) + beta[1] * F.col("a") + beta[2] * F.col("b"))))).alias("score"))


def held_out(doc_id: str) -> Column:
    """Whether a document belongs to the third of all documents whose labels are only for testing."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1


def score_toxicity_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity score, learnt from the labels of the documents that are not held out."""
    prepare(spark)
    docs = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels").where(~held_out("doc_id")).select("doc_id", "toxic")
    scores = score_toxicity(docs, labelled_sample(docs, labels, "toxic", SAMPLE_TEXTS))
    return scores.select("doc_id", held_out("doc_id").alias("held_out"), "score",
                         (F.col("score") >= 0.7).cast("int").alias("predicted"))
