"""Sampling rates that bring a corpus to target shares of soft domains.

A classifier learnt from labelled texts gives every document a probability for each
domain. Documents count towards all domains by those probabilities. Projected gradient
steps then find nonnegative rates, one for each document, whose expected domain totals of
words match the targets; only a few sums for each domain ever leave the tasks.
"""

from __future__ import annotations

from functools import cached_property
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, functions as F

from lakelab.llm.blocks import distinct, slices
from lakelab.llm.components import stored
from lakelab.llm.hashing import hash_parts, mix, string_buffers, word_spans
from lakelab.llm.labelled import different_texts, labelled_texts
from lakelab.llm.toxicity import fold_all, learn_lexicons
from lakelab.session import prepare
from lakelab.sources.tables import read_table

BINS = 1 << 16
SURPRISE = 6.0
STEPS = 80
TOLERANCE = 1e-4
# Shares of all words that the mixed corpus should have for each domain of the labels table.
TARGETS = {"clean": 0.97, "poor": 0.02, "toxic": 0.01}


def _bins(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, bin) of the different words, word beginnings and word ends of every text, and its number of words."""
    data, offsets = string_buffers(texts)
    starts, ends, bounds = word_spans(data, offsets)
    owner = np.repeat(np.arange(len(bounds) - 1, dtype=np.uint64), np.diff(bounds)) * np.uint64(BINS)
    spans = [(starts, ends), (starts, np.minimum(ends, starts + 5)), (np.maximum(starts, ends - 3), ends)]
    keys = distinct(np.concatenate([owner + (mix(h + np.uint64(k)) & np.uint64(BINS - 1))
                                    for k, h in enumerate(hash_parts(data, starts, ends, spans))])).view(np.int64)
    return keys // BINS, keys & (BINS - 1), np.diff(bounds)


def _lists(rows: np.ndarray) -> pa.Array:
    """Each row of a table of numbers as a list."""
    return pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * rows.shape[1], pa.int32()), pa.array(rows.ravel()))


def _table(lists: pa.Array, width: int) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


class DomainModel:
    """Posteriors of a text from the evidence of its words and a few figures of its form."""

    def __init__(self, weights: np.ndarray, lexicons: list[dict[str, float]]):
        self.weights, self.lexicons = weights, lexicons  # evidence for each domain and bin; telling words of rarer domains
        self.slopes, self.offsets = np.zeros((len(weights), 2 * len(weights) + 2 * len(lexicons) + 3)), np.zeros(len(weights))

    def features(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(evidence for each domain, length, variety and word length; number of words) of each text."""
        owner, bins, sizes = _bins(texts)
        found = [w[bins] for w in self.weights]
        columns = [np.bincount(owner, f, minlength=len(sizes)) / np.sqrt(sizes + 1) for f in found]
        first = np.flatnonzero(np.append(True, owner[1:] != owner[:-1])) if len(owner) else owner
        for f in found:
            columns.append(np.zeros(len(sizes)))
            if len(first):
                columns[-1][owner[first]] = np.maximum(0, np.maximum.reduceat(f, first))
        columns += self.telling_words(texts)
        held = np.maximum(sizes, 1)
        length = np.diff(string_buffers(texts)[1])
        columns += [np.log1p(sizes), np.bincount(owner, minlength=len(sizes)) / held, np.log1p(length / held)]
        return np.stack(columns, axis=1), sizes

    @cached_property
    def matcher(self) -> tuple[ahocorasick.Automaton, np.ndarray]:
        """An automaton that numbers the lexicons' entries, and each lexicon's weights of all entries."""
        entries = sorted(set().union(*self.lexicons))
        found = ahocorasick.Automaton()
        for k, entry in enumerate(entries):
            found.add_word(" " + entry, k)
        found.make_automaton()
        return found, np.array([[lexicon.get(e, 0.0) for e in entries] for lexicon in self.lexicons], float)

    def telling_words(self, texts: pa.Array) -> list[np.ndarray]:
        """For each lexicon, the summed weights of its words in every text, and their density."""
        matcher, weights = self.matcher
        folded, bounds = fold_all(texts)
        hits = np.fromiter(chain.from_iterable(matcher.iter(folded) if len(matcher) else ()), np.int64).reshape(-1, 2)
        owner = np.searchsorted(bounds, hits[:, 0], "right") - 1
        total = np.array([np.bincount(owner, w[hits[:, 1]], len(texts)) for w in weights]).reshape(-1, len(texts))
        return [*np.log1p(total), *np.log1p(1000 * total / np.maximum(200, np.diff(bounds)))]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        z = features @ self.slopes.T + self.offsets
        p = np.exp(z - z.max(axis=1, keepdims=True))
        return p / p.sum(axis=1, keepdims=True)


def learn_domains(labelled: DataFrame, domains: list[str]) -> DomainModel:
    """A model from all rows of ``labelled`` (text, domain), or of its ``different_texts``.

    Half of the rows give each word its evidence, and every domain but the largest a lexicon of
    telling words; on the other half, a logistic regression learns what the evidence is worth. Domains without labelled texts get no share of any text.
    """
    labelled = labelled.where(F.col("domain").isin(domains) & F.col("text").isNotNull())
    if "earlier" not in labelled.columns:
        labelled = different_texts(labelled, "domain")
    even, odd = labelled.where("half = 0"), labelled.where("half = 1")

    def counted(batches):
        total = np.zeros((len(domains), BINS + 1))
        for batch in slices(batches):
            label = np.array([domains.index(d) for d in batch.column("domain").to_pylist()], int)
            owner, bins, _ = _bins(batch.column("text"))
            times = batch.column("times").to_numpy()
            places = np.append(label[owner] * (BINS + 1) + bins, label * (BINS + 1) + BINS)
            total += np.bincount(places, np.append(times[owner], times), total.size).reshape(total.shape)
        d, b = np.nonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(d), pa.array(b), pa.array(total[d, b].astype(np.int64))], ["d", "bin", "n"])

    found = even.mapInArrow(counted, "d long, bin long, n long").groupBy("d", "bin").agg(
        F.sum("n").alias("n")).toPandas()
    total = np.zeros((len(domains), BINS + 1))
    total[found["d"].to_numpy(int), found["bin"].to_numpy(int)] = found["n"]
    number = total[:, BINS:] + 1
    present = (total[:, :BINS] + 0.1 * (total[:, :BINS].sum(axis=0) + 1) / number.sum()) / (number + 0.2)
    weights = np.log(present) - np.log(present).mean(axis=0)
    # Only bins that some domain holds far more or less often than chance allows carry evidence
    usual = total[:, :BINS].sum(axis=0) / number.sum()
    surprise = np.abs(total[:, :BINS] - number * usual) / np.sqrt(number * usual * (1 - np.minimum(usual, 0.999)) + 1)
    weights[:, surprise.max(axis=0) < SURPRISE] = 0
    rarer = np.argsort(-number[:, 0], kind="stable")[1:]
    leads = ~F.arrays_overlap("earlier", F.array(*map(F.lit, domains)))
    marks = F.array(leads.cast("int"), *((F.col("domain") == domains[k]).cast("int") for k in rarer))
    model = DomainModel(weights.astype(np.float32), learn_lexicons(even.select("text", marks.alias("marks")), len(rarer)))

    def described(batches):
        for batch in slices(batches):
            features, _ = model.features(batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("domain"), batch.column("times"), _lists(features)], ["domain", "times", "x"])

    rows = stored(odd.mapInArrow(described, "domain string, times long, x array<double>"), "features")
    seen = sorted(domains.index(r.domain) for r in rows.select("domain").distinct().collect())
    if seen:
        model.offsets = np.full(len(domains), -np.inf)
        model.offsets[seen] = 0
    if len(seen) > 1:
        label = F.array_position(F.array(*[F.lit(domains[k]) for k in seen]), F.col("domain")) - 1
        each = rows.withColumn("copy", F.explode(F.sequence(F.lit(1), "times")))
        fit = LogisticRegression(family="multinomial", regParam=1e-4, maxIter=60).fit(
            each.select(label.cast("double").alias("label"), array_to_vector("x").alias("features")))
        model.slopes[seen], model.offsets[seen] = fit.coefficientMatrix.toArray(), fit.interceptVector.toArray()
    return model


def _rates(p: np.ndarray, steps: list[tuple[float, np.ndarray]]) -> np.ndarray:
    """Rates after all projected steps so far; they follow from a document's probabilities alone."""
    before = rate = np.ones(len(p))
    for push, move in steps:
        before, rate = rate, np.maximum(0, rate + push * (rate - before) - p @ move)
    return rate


def fit_steps(rows: DataFrame, targets: np.ndarray) -> list[tuple[float, np.ndarray]]:
    """Projected gradient steps for ``rows`` (words, p) towards the ``targets``, shares of all words.

    Gradients are scaled by the inverse second moments of the probabilities, so rare domains
    move as fast as frequent ones and a whole step never overshoots. Steps gain momentum until
    one of them does harm; they end at the targets, or where even a plain step no longer helps.
    """
    size = len(targets)

    def summed(steps: list, second: bool = False):
        def part(batches):
            total, square = np.zeros(size), np.zeros((size, size))
            for batch in batches:
                p = _table(batch.column("p"), size)
                words = batch.column("words").to_numpy().astype(float)
                total += (words * _rates(p, steps)) @ p
                if second:
                    square += (p * words[:, None]).T @ p
            values = np.append(total, square if second else [])
            yield pa.RecordBatch.from_arrays([pa.array(range(len(values)), pa.int64()), pa.array(values)], ["k", "v"])
        found = rows.select("words", "p").mapInArrow(part, "k long, v double").groupBy("k").agg(F.sum("v")).collect()
        out = np.zeros(size * (size + 1 if second else 1))
        for k, v in found:
            out[k] = v
        return out

    start = summed([], True)
    words = start[:size].sum()
    if not words:
        return []
    scale = np.linalg.pinv(start[size:].reshape(size, size) / words + 1e-9 * np.eye(size))
    steps, run = [], 0
    before = gap = start[:size] / words - targets
    for _ in range(STEPS):
        if np.abs(gap).max() < TOLERANCE:
            break
        push = run / (run + 3)
        tried = [*steps, (push, scale @ (gap + push * (gap - before)))]
        new = summed(tried) / words - targets
        gain = 1 - (new @ scale @ new) / (gap @ scale @ gap)
        if gain > 0:
            steps, before, gap, run = tried, gap, new, run + 1
        elif run:
            run = 0
            continue
        if gain < 1e-3 and not run:
            break
    return steps


def mix_to_targets(docs: DataFrame, labelled: DataFrame, targets: dict[str, float] | None = None) -> DataFrame:
    """(doc_id, key, words, probabilities, rate, copies) for every row of ``docs`` (doc_id, text, ...).

    ``labelled`` (text, domain) teaches the domains named in ``targets``, whose values are the
    wanted shares of all words. ``rate`` is the document's expected number of copies;
    ``copies`` rounds it up or down by a hash of id and text, so totals are kept and a rerun
    gives the same corpus. ``key`` is that hash, xxhash64(doc_id, text). Null and empty texts hold no words and keep the rate that their
    probabilities give. Targets that no rates can reach are approached as far as possible.
    """
    targets = targets or TARGETS
    domains = list(targets)
    model = learn_domains(labelled, domains)
    kind = docs.schema["doc_id"].dataType.simpleString()

    def judged(batches):
        for batch in slices(batches):
            features, sizes = model.features(batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("key"), pa.array(sizes, pa.int64()),
                 _lists(model.probabilities(features))], ["doc_id", "key", "words", "p"])

    docs = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    docs = docs.withColumn("key", F.xxhash64("doc_id", "text"))
    rows = stored(docs.mapInArrow(judged, f"doc_id {kind}, key long, words long, p array<double>"), "domains")
    steps = fit_steps(rows, np.array([targets[d] for d in domains]))

    def rated(batches):
        for batch in batches:
            p = _table(batch.column("p"), len(domains))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(_rates(p, steps))], [*batch.schema.names, "rate"])

    rows = rows.mapInArrow(rated, f"doc_id {kind}, key long, words long, p array<double>, rate double")
    named = F.map_from_arrays(F.array(*map(F.lit, domains)), "p")
    by_hash = F.pmod("key", F.lit(1 << 30)) / (1 << 30)
    return rows.select("doc_id", "key", "words", named.alias("probabilities"), "rate",
                       F.floor(F.col("rate") + by_hash).alias("copies"))


def labelled_domains(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(text, domain) of all labelled documents: toxic, else poor or clean by quality."""
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "poor").when(F.col("quality") == 1, "clean")
    return labelled_texts(docs, labels.select("doc_id", domain.alias("domain")), "domain")


def mix_to_targets_tables(spark: SparkSession, folder: str) -> DataFrame:
    """How many copies of each document bring the corpus to its target shares of clean, poor and toxic words."""
    prepare(spark)
    docs = read_table(spark, folder, "documents")
    return mix_to_targets(docs, labelled_domains(docs, read_table(spark, folder, "labels")))
