"""Quality rules: counts that show boilerplate, and perplexity bands for each language."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from lakelab.llm import blocks, perplexity
from lakelab.llm.components import stored
from lakelab.llm.hashing import BLANK, hash_spans, mix, string_buffers, window_hashes, window_mask, word_spans
from lakelab.session import prepare
from lakelab.sources.tables import read_table

REPEAT_WORDS = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
BAND = 8.0
_SYMBOLS = np.zeros(256, bool)
_SYMBOLS[[ord(c) for c in "#*$%&|<>"]] = True


def _per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.append(0, np.cumsum(flags, dtype=np.int64))[offsets])


def text_counts(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of every text.

    ``n_repeat_words`` counts the words inside any window of REPEAT_WORDS words that the
    text holds at least twice, its first place included. ``n_dup_lines`` counts lines with
    a word that equal an earlier line of the text.
    """
    starts, ends, bounds = word_spans(data, offsets)
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(bounds))
    salt = mix(np.arange(1, len(offsets), dtype=np.uint64))
    windows = window_hashes(hash_spans(data, starts, ends), REPEAT_WORDS)
    at = np.flatnonzero(window_mask(bounds, REPEAT_WORDS, len(windows)))
    keys = mix(windows[at] + salt[owner[at]])
    twice = at[blocks.places(blocks.repeated(keys), keys)[0]]
    edge = np.zeros(len(starts) + 1, np.int64)
    edge[twice] += 1
    edge[twice + REPEAT_WORDS] -= 1

    breaks = np.flatnonzero(data == 10)
    line_starts = np.unique(np.concatenate([offsets[:-1], breaks + 1]))
    line_starts = line_starts[line_starts < len(data)]
    line_ends = np.append(line_starts[1:], len(data))[:len(line_starts)]
    line_ends = line_ends - (data[line_ends - 1] == 10)
    filled = np.append(0, np.cumsum(~BLANK[data], dtype=np.int64))
    worded = filled[line_ends] > filled[line_starts]
    line_starts, line_ends = line_starts[worded], line_ends[worded]
    line_owner = np.searchsorted(offsets, line_starts, "right") - 1
    _, first = np.unique(mix(hash_spans(data, line_starts, line_ends) + salt[line_owner]), return_index=True)
    n = len(offsets) - 1
    return {"n_words": np.diff(bounds), "word_chars": _per_text(~BLANK[data] & ((data & 0xC0) != 0x80), offsets),
            "n_symbols": _per_text(_SYMBOLS[data], offsets),
            "n_dup_lines": np.bincount(line_owner, minlength=n) - np.bincount(line_owner[first], minlength=n),
            "n_repeat_words": _per_text(np.cumsum(edge[:-1]) > 0, bounds)}


def judge_quality(docs: DataFrame, band: float = BAND) -> DataFrame:
    """Counts, perplexity and verdict for every row of ``docs`` (doc_id, text, lang, ...).

    A language model counted over the typical texts of ``docs`` gives each text a perplexity.
    Per language, texts whose log perplexity lies more than ``band`` times the median absolute
    deviation below or above the median are rejected: repetition and templates fall below,
    noise and foreign text above. ``base_failed`` marks texts of fewer than MIN_WORDS
    words or with over MAX_REPEATED_PERCENT % of words in repeated passages; they are
    rejected too.

    Null texts count as empty and fail. A null language is a language of its own. Texts
    of fewer than four bytes have no perplexity. Rows that repeat an id are judged
    one by one. Returns doc_id, the counts, lang, log_perplexity, base_failed, kept.
    """
    docs = docs.select("doc_id", F.col("lang").cast("string").alias("lang"), F.col("text").cast("string").alias("text"))
    models = perplexity.fit_typical(docs)
    empty = np.zeros(0, np.uint32), np.zeros(0, np.float32)  # for languages without any n-gram
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def one(batch: pa.RecordBatch) -> pa.Table:
            data, offsets = string_buffers(batch.column("text"))
            langs = np.array(batch.column("lang").fill_null("").to_pylist(), object)
            score = np.full(len(langs), np.nan)
            for lang in set(langs):
                own = langs == lang
                score[own] = -perplexity.typical_log_probability(
                    *string_buffers(batch.column("text").filter(pa.array(own))), models.get(lang, empty))
            counts = text_counts(data, offsets)
            return pa.table({"doc_id": batch.column("doc_id"), "lang": batch.column("lang"),
                             **{c: pa.array(counts[c], pa.int64()) for c in names},
                             "log_perplexity": pa.array(score, mask=np.isnan(score))})
        return blocks.by_batch(batches, one)

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = stored(docs.mapInArrow(measured, f"doc_id {kind}, lang string, {', '.join(f'{c} long' for c in names)}, "
                                            "log_perplexity double"), "quality")
    outside = F.abs(F.col("log_perplexity") - F.col("middle")) > band * F.greatest("spread", F.lit(0.01))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return (rows.join(perplexity.bands(rows), F.col("lang").eqNullSafe(F.col("of")), "left")
            .withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & ~F.coalesce(outside, F.lit(False)))
            .drop("of", "middle", "spread"))


def judge_quality_tables(spark: SparkSession, folder: str) -> DataFrame:
    """The quality verdict on every document, with the counts behind it."""
    prepare(spark)
    return judge_quality(read_table(spark, folder, "documents"))
