"""Text counts against direct counting, and the language model's probabilities and verdicts."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from lakelab.llm import perplexity
from lakelab.llm.hashing import string_buffers
from lakelab.llm.quality import judge_quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def direct_counts(text):
    words = WORD.findall(text or "")
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    windows = [tuple(words[k:k + 8]) for k in range(len(words) - 7)]
    number, covered = Counter(windows), set()
    for k, w in enumerate(windows):
        if number[w] > 1:
            covered.update(range(k, k + 8))
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)),
            len(covered))


def test_counts_match_direct_counting(spark):
    rng = random.Random(3)
    texts = [None, "", " \n\t", "a", "a\na\na", "\n\nx y\nx y\r\nx y", "é# <b>|\n€ é#", "w " * 40]
    for _ in range(60):
        line = " ".join(rng.choice(["a", "b", "ç", "d*"]) for _ in range(rng.randrange(12)))
        texts.append("\n".join(rng.choice([line, "b b", "", "a " * 9, "\tc"]) for _ in range(rng.randrange(8))))
    docs = spark.createDataFrame([(i, t, rng.choice(["en", None]), 1) for i, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, kept int")
    for row in judge_quality(docs).collect():
        want = direct_counts(texts[row.doc_id])
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == want, row
        assert row.base_failed == (want[0] < 20 or 100 * want[4] > 30 * want[0])
        assert not (row.base_failed and row.kept)
    assert judge_quality(docs.where("doc_id < 0")).count() == 0


def test_languages_without_any_n_gram_have_no_perplexity(spark):
    rows = [(1, "a quiet river under the old bridge " * 3, "en"), (2, None, "fo"), (3, "", "mt"), (4, "abc", None)]
    got = {r.doc_id: r for r in judge_quality(spark.createDataFrame(
        rows, "doc_id long, text string, lang string")).collect()}
    assert sorted(got) == [1, 2, 3, 4] and got[1].log_perplexity is not None
    assert all(got[i].log_perplexity is None and got[i].base_failed and not got[i].kept for i in (2, 3, 4))


def test_runs_cover_every_byte_of_every_alphabet():
    """The two non-Latin texts differ only in the first bytes of their characters."""
    texts = ["\u0430\u0431\u0432", "\u03f0\u03f1\u03f2", "abc", "", "a 12 b"]
    codes, bounds = perplexity.gram_codes(*string_buffers(pa.array(texts)))
    assert np.diff(bounds).tolist() == [max(0, len(t.encode()) - 3) for t in texts]
    assert not set(codes[bounds[0]:bounds[1]]) & set(codes[bounds[1]:bounds[2]])


def test_probabilities_of_a_context_sum_to_one():
    """Over seen continuations plus the share that smoothing leaves for unseen ones."""
    text = "the cat sat on the mat and the rat sat on the hat. " * 5 + "a dog ran to the bog"
    codes, counts = perplexity._counted(perplexity.gram_codes(*string_buffers(pa.array([text])))[0])
    p = np.exp(perplexity.kneser_ney(codes, counts))
    context = np.unique(codes >> perplexity.BITS, return_inverse=True)[1]
    sums = np.bincount(context, p)
    assert (p > 0).all() and (sums <= 1 + 1e-9).all() and sums.mean() > 0.5


def test_noise_is_rejected_and_prose_is_kept(spark):
    rng = random.Random(8)
    words = ["river", "stone", "under", "the", "a", "bridge", "walks", "old", "with", "green", "and", "quiet"]
    prose = [" ".join(rng.choice(words) for _ in range(80)) for _ in range(300)]
    noise = ["".join(rng.choice("zqxjkvw bpfg") for _ in range(400)) for _ in range(5)]
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(prose + noise)],
                                 "doc_id long, text string, lang string")
    kept = {r.doc_id: r.kept for r in judge_quality(docs).collect() if not r.base_failed}
    assert not any(kept.get(i, False) for i in range(300, 305))
    assert np.mean([kept[i] for i in kept if i < 300]) > 0.97


def test_shouting_and_symbol_spam_are_rejected_however_common(spark):
    """One text in ten is spam of the same kind, which a model counted over all texts would take for normal."""
    rng = random.Random(5)
    words = ["river", "stone", "under", "the", "a", "bridge", "walks", "old", "with", "green", "and", "quiet", "of", "morning"]

    def text(end=""):
        return " ".join(rng.choice(words) + end for _ in range(120))
    prose = [text() for _ in range(300)]
    spam = [text("!!").upper() for _ in range(15)] + [text("&&&") for _ in range(15)]
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(prose + spam)], "doc_id long, text string, lang string")
    rows = [r for r in judge_quality(docs).collect() if not r.base_failed]
    assert not any(r.kept for r in rows if r.doc_id >= 300)
    assert np.mean([r.kept for r in rows if r.doc_id < 300]) > 0.97
