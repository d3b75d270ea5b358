"""Groups of similar documents against a comparison of every pair."""

import random
import re

import pytest

from lakelab.llm.ngram_join import similar_documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text, width=5):
    words = WORD.findall("".join(c.lower() if c < "\x80" else c for c in text or ""))
    if 0 < len(words) < width:
        return {tuple(words)}
    return {tuple(words[k:k + width]) for k in range(len(words) - width + 1)}


def expected(rows, percent=80):
    sets = {i: shingles(t) for i, t in rows}
    least = {i: i for i in sets}

    def root(i):
        while least[i] != i:
            i = least[i]
        return i
    ids = sorted(sets)
    for k, a in enumerate(ids):
        for b in ids[k + 1:]:
            common = len(sets[a] & sets[b])
            if common and 100 * common >= percent * len(sets[a] | sets[b]):
                x, y = sorted((root(a), root(b)))
                least[y] = x
    return sorted((i, len(sets[i]), root(i)) for i in ids)


def mutated(rng, words, changes):
    words = list(words)
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"n{rng.randrange(10**6)}"
    return words


def corpus(rng):
    rows, i = [], 0
    passage = [f"p{k}" for k in range(40)]
    for size, copies in [(60, 40), (30, 12), (200, 25), (8, 6), (90, 3)]:
        base = [rng.choice(["It", "b", "c", "é"]) + str(rng.randrange(300)) for _ in range(size)]
        for _ in range(copies):
            rows.append((i, " ".join(mutated(rng, base, rng.randrange(0, max(2, size // 25))))))
            i += 1
    for _ in range(60):
        words = [f"u{rng.randrange(10**6)}" for _ in range(rng.randrange(1, 60))]
        rows.append((i, "\n".join(words + passage * rng.randrange(2))))
        i += 1
    rng.shuffle(rows)
    return rows + [(900, None), (901, " \t"), (902, "One two"), (903, "one\ttwo"), (904, "one"), (905, "É a"), (906, "é a")]


@pytest.mark.parametrize("piece", [1024, 16])
def test_matches_comparison_of_every_pair(spark, piece):
    rows = corpus(random.Random(5))
    docs = spark.createDataFrame([(t, i, 0) for i, t in rows], "text string, doc_id long, keys int")
    got = sorted((r.doc_id, r.n_shingles, r.component_id) for r in similar_documents(docs, piece=piece).collect())
    assert got == expected(rows)
    assert len({g[2] for g in got}) < len(got) - 50


def test_no_rows_and_rows_without_id(spark):
    docs = spark.createDataFrame([(None, "a b c d e f"), (None, "a b c d e f"), (3, "a b c d e f")],
                                 "doc_id long, text string")
    got = sorted(((r.doc_id, r.component_id) for r in similar_documents(docs).collect()), key=str)
    assert got == [(3, 3), (None, None), (None, None)]
    assert similar_documents(docs.where("doc_id = 0")).count() == 0
