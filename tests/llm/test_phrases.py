"""Phrases against counts of every word sequence of every piece."""

import re
from collections import Counter, defaultdict

import pytest

from lakelab.llm import blocks
from lakelab.llm.phrases import mine_phrases

SCHEMA = "doc_id long, text string, lang string, score string"


def brute_force(rows, least, longest, top, contained=100):
    times, n = defaultdict(Counter), Counter()
    for _, text, lang, _ in rows:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", text):
            words = re.findall("[^ \t]+", piece)
            n[lang] += len(words)
            for size in range(1, longest + 1):
                times[lang].update(tuple(words[k:k + size]) for k in range(len(words) - size + 1))
    out = []
    for lang, f in times.items():
        found = {p for p, a in f.items() if len(p) > 1 and a >= least}
        gone = {q[i:j] for q in found for i in range(len(q)) for j in range(i + 2, len(q) + 1)
                if j - i < len(q) and 100 * f[q] >= contained * f[q[i:j]]}
        rows = []
        for p in found - gone:
            score, _, l, r = min((1000 * f[p] * n[lang] // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            rows.append((-score, -f[p], " ".join(p).encode(), l, r))
        out += [(lang, k + 1, p.decode(), -a, l, r, n[lang], -s) for k, (s, a, p, l, r) in enumerate(sorted(rows)[:top])]
    return sorted(out)


@pytest.mark.parametrize("small_blocks", [False, True])
def test_documents(spark, small, monkeypatch, small_blocks):
    if small_blocks:
        monkeypatch.setattr(blocks, "BLOCK_BYTES", 9000)
    docs = spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "text", "lang", "source")
    got = mine_phrases(docs, 12, top=300).collect()
    assert sorted(map(tuple, got)) == brute_force(docs.collect(), 12, 5, 300) and len(got) > 100


def test_odd_texts(spark):
    texts = ["A b a b a b a b", "a b. a b\tA  b\x0bc", "", None, "  . ,", "Été  x Été  x", "solo", "a b a b a b a b",
             "x y z w v u " * 20, "x y z; y z w v u! z w"]
    rows = [(i, t, lang, "s") for lang in ("en", None, "und", "") for i, t in enumerate(texts)] + [(None, "a b c", None, "s")] * 3
    docs = spark.createDataFrame(rows, SCHEMA)
    for least, longest, contained in ((2, 5, 100), (3, 3, 100), (2, 4, 60)):
        got = mine_phrases(docs, least, longest, 50, contained)
        assert sorted(map(tuple, got.collect())) == brute_force(rows, least, longest, 50, contained)
    assert mine_phrases(docs.limit(0)).count() == 0
