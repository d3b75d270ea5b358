"""A character n-gram language model per language, counted in Spark.

The symbols are the bytes of the UTF-8 text, all of them, so that every alphabet is told apart;
only digits count as one symbol. Case and marks stay apart because shouting, menus and symbol
spam differ from prose by little else.

Bad texts would teach a model that they are normal. So a first model of short n-grams is
counted over all texts, and the model proper over those that the first finds typical.
Probabilities follow modified Kneser-Ney smoothing with interpolation; a model is two
parallel arrays, the sorted n-gram codes and their log probabilities. Its size follows the
different n-grams of the corpus (some ten thousand a language in prose).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from lakelab.llm.blocks import by_batch
from lakelab.llm.components import stored
from lakelab.llm.hashing import string_buffers

ORDER = 4
FIRST_ORDER = 3
TYPICAL = 3.0
STRETCH = 128
PIECE = 1 << 18
BITS = 8
_PARTS = 64
_SYMBOL = np.arange(256, dtype=np.uint8)
_SYMBOL[48:58] = 48


def gram_codes(data: np.ndarray, offsets: np.ndarray, order: int = ORDER) -> tuple[np.ndarray, np.ndarray]:
    """(code of every run of ``order`` symbols, first run of each text plus the end)."""
    symbols = _SYMBOL[data].astype(np.uint32)
    n = max(0, len(symbols) - order + 1)
    codes = np.zeros(n, np.uint32)
    for k in range(order):
        codes = (codes << np.uint32(BITS)) | symbols[k:k + n]
    inside = np.ones(n, bool)
    for k in range(1, order):
        at = offsets[1:-1] - k
        inside[at[(at >= 0) & (at < n)]] = False
    return codes[inside], np.append(0, np.cumsum(inside))[np.minimum(offsets, n)]


def _counted(codes: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct codes in order with their (summed) counts."""
    if counts is None:
        codes = np.sort(codes)
    else:
        order = np.argsort(codes, kind="stable")
        codes, counts = codes[order], counts[order]
    first = np.flatnonzero(np.append(True, codes[1:] != codes[:-1])) if len(codes) else np.zeros(0, np.int64)
    sums = np.diff(np.append(first, len(codes))) if counts is None else \
        np.add.reduceat(counts, first) if len(first) else counts
    return codes[first], sums.astype(np.int64)


Choice = Callable[[str, np.ndarray, np.ndarray], np.ndarray]


def count_grams(docs: DataFrame, order: int = ORDER, chosen: Choice | None = None) -> DataFrame:
    """(lang, codes, counts): the corpus' n-gram counts, in up to 64 code ranges for each language.

    ``chosen`` may name the texts to count: it gets a language, bytes and offsets and returns a mask.

    Each task sums its own texts first, so a frequent n-gram is sent once a task.
    """
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, tuple[np.ndarray, np.ndarray]] = {}

        def add(batch: pa.RecordBatch) -> pa.Table:
            langs = np.array(batch.column("lang").fill_null("").to_pylist(), object)
            for lang in set(langs):
                texts = batch.column("text").filter(pa.array(langs == lang))
                if chosen:
                    texts = texts.filter(pa.array(chosen(lang, *string_buffers(texts))))
                new = _counted(gram_codes(*string_buffers(texts), order)[0])
                old = sums.get(lang, (new[0][:0], new[1][:0]))
                sums[lang] = _counted(*(np.concatenate(x) for x in zip(old, new)))
            return batch.schema.empty_table()
        for _ in by_batch(batches, add):
            pass
        for lang, (codes, counts) in sums.items():
            cuts = np.searchsorted(codes, np.arange(_PARTS + 1) * ((1 << BITS * order) // _PARTS))
            rows = [(lang, p, codes[a:b].tobytes(), counts[a:b].tobytes())
                    for p, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if b > a]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                list(zip(*rows)) or [[]] * 4, (pa.string(), pa.int64(), pa.binary(), pa.binary()))],
                ["lang", "part", "codes", "counts"])

    def merged(key: tuple, rows: pa.Table) -> pa.Table:
        codes, counts = _counted(np.frombuffer(b"".join(rows["codes"].to_pylist()), np.uint32),
                                 np.frombuffer(b"".join(rows["counts"].to_pylist()), np.int64))
        return pa.table({"lang": pa.array([key[0].as_py()]), "codes": pa.array([codes.tobytes()], pa.binary()),
                         "counts": pa.array([counts.tobytes()], pa.binary())})

    return (docs.select("lang", "text").mapInArrow(partial, "lang string, part long, codes binary, counts binary")
            .groupBy("lang", "part").applyInArrow(merged, "lang string, codes binary, counts binary"))


def kneser_ney(codes: np.ndarray, counts: np.ndarray, order: int = ORDER) -> np.ndarray:
    """Log probability of the last symbol of each n-gram given the others; ``codes`` sorted, all n-grams present."""
    tables = {order: (codes.astype(np.int64), counts)}
    for n in range(order - 1, 0, -1):  # a shorter n-gram counts the symbols it follows, not its occurrences
        tables[n] = _counted(tables[n + 1][0] & ((1 << BITS * n) - 1))
    lower = np.full(1, 1 / (1 << BITS))
    for n in range(1, order + 1):
        keys, number = tables[n]
        n1, n2, n3, n4 = (max(1, int((number == k).sum())) for k in (1, 2, 3, 4))
        y = n1 / (n1 + 2 * n2)
        steps = np.clip([0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3], 0, [0, 0.95, 1.9, 2.85])
        cut = steps[np.minimum(number, 3)]
        context = np.unique(keys >> BITS, return_inverse=True)[1]
        total, freed = np.bincount(context, number), np.bincount(context, cut)
        below = lower[np.searchsorted(tables[n - 1][0], keys & ((1 << BITS * (n - 1)) - 1))] if n > 1 else lower
        lower = (number - cut) / total[context] + np.maximum(freed, 1e-9)[context] / total[context] * below
    return np.log(lower)


Models = dict[str, tuple[np.ndarray, np.ndarray]]


def fit(docs: DataFrame, order: int = ORDER, chosen: Choice | None = None) -> Models:
    """The model of every language of ``docs`` (lang, text, ...): sorted codes and their log probabilities."""
    parts: dict[str, list] = {}
    for row in count_grams(docs, order, chosen).toLocalIterator():
        parts.setdefault(row.lang, []).append((np.frombuffer(row.codes, np.uint32), np.frombuffer(row.counts, np.int64)))
    models = {}
    for lang, found in parts.items():
        codes, counts = _counted(*(np.concatenate(x) for x in zip(*found)))
        models[lang] = codes, kneser_ney(codes, counts, order).astype(np.float32)
    return models


def bands(scores: DataFrame) -> DataFrame:
    """(of, middle, spread): median and median absolute deviation of ``log_perplexity`` for each ``lang``, null included."""
    middle = scores.groupBy(F.col("lang").alias("of")).agg(
        F.percentile_approx("log_perplexity", 0.5, 10000).alias("middle"))
    return scores.join(middle, F.col("lang").eqNullSafe(F.col("of"))).groupBy("of", "middle").agg(F.percentile_approx(
        F.abs(F.col("log_perplexity") - F.col("middle")), 0.5, 10000).alias("spread"))


def fit_typical(docs: DataFrame) -> Models:
    """The models of ``fit``, counted without the texts that stand out under a first model.

    Those lie more than TYPICAL times the median absolute deviation from their language's median.
    """
    first = fit(docs, FIRST_ORDER)
    empty = np.zeros(0, np.uint32), np.zeros(0, np.float32)

    def score(lang: str, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return -typical_log_probability(data, offsets, first.get(lang, empty), FIRST_ORDER)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def one(batch: pa.RecordBatch) -> pa.Table:
            langs = np.array(batch.column("lang").to_pylist(), object)
            out = np.full(len(langs), np.nan)
            for lang in set(langs):
                out[langs == lang] = score(lang, *string_buffers(batch.column("text").filter(pa.array(langs == lang))))
            return pa.table({"lang": batch.column("lang"), "log_perplexity": pa.array(out, mask=np.isnan(out))})
        return by_batch(batches, one)

    texts = docs.select(F.coalesce("lang", F.lit("")).alias("lang"), "text")
    found = bands(stored(texts.mapInArrow(scored, "lang string, log_perplexity double"), "first-scores"))
    limits = {r.of: (r.middle, TYPICAL * r.spread) for r in found.where("spread IS NOT NULL").toLocalIterator()}

    def typical(lang: str, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        middle, width = limits.get(lang, (0.0, np.inf))
        return np.abs(score(lang, data, offsets) - middle) <= width + 1e-9
    return fit(texts, ORDER, typical)


def _looked_up(codes: np.ndarray, known: np.ndarray, logs: np.ndarray) -> np.ndarray:
    """The log probability of every code; unknown codes get the smallest one.

    Each piece of the text has a table with a row for every beginning of an n-gram in it, so
    that only its different codes are searched for and the table stays small.
    """
    last = np.uint32((1 << BITS) - 1)
    out = np.empty(len(codes), np.float32)
    row = np.zeros(1 << BITS * (ORDER - 1), np.int32)
    for start in range(0, len(codes), PIECE):
        piece = codes[start:start + PIECE]
        own = _counted(piece)[0]
        at = np.minimum(np.searchsorted(known, own), len(known) - 1)
        begins = own >> np.uint32(BITS)
        place = np.cumsum(np.append(False, begins[1:] != begins[:-1]))
        row[begins] = place
        table = np.empty((place[-1] + 1, 1 << BITS), np.float32)
        table[place, own & last] = np.where(known[at] == own, logs[at], logs.min())
        out[start:start + PIECE] = table[row[piece >> np.uint32(BITS)], piece & last]
    return out


def typical_log_probability(data: np.ndarray, offsets: np.ndarray, model: tuple[np.ndarray, np.ndarray],
                            order: int = ORDER) -> np.ndarray:
    """Per text, the median over stretches of STRETCH symbols of their mean log probability.

    The median keeps a quotation in another language from marking a whole text. Texts
    shorter than an n-gram give NaN.
    """
    codes, bounds = gram_codes(data, offsets, order)
    known, logs = model
    if not len(codes) or not len(known):
        return np.full(len(offsets) - 1, np.nan)
    sums = np.append(0, np.cumsum(_looked_up(codes, known, logs), dtype=np.float64))
    parts = np.maximum(np.diff(bounds) // STRETCH, np.diff(bounds) > 0)  # a text's last stretch takes the rest
    owner = np.repeat(np.arange(len(parts)), parts)
    place = np.arange(len(owner)) - (np.cumsum(parts) - parts)[owner]
    starts = bounds[owner] + place * STRETCH
    ends = np.where(place == parts[owner] - 1, bounds[owner + 1], starts + STRETCH)
    means = (sums[ends] - sums[starts]) / (ends - starts)
    means = means[np.lexsort((means, owner))]
    first = np.cumsum(parts) - parts
    out = np.full(len(parts), np.nan)
    full = parts > 0
    out[full] = (means[(first + (parts - 1) // 2)[full]] + means[(first + parts // 2)[full]]) / 2
    return out
