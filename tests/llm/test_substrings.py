"""Repeated passages against a direct count of every word window."""

import random
import re

import pytest

from lakelab.llm.substrings import remove_repeated_passages

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected(rows, length):
    least, out = {}, []
    for i, text in rows:
        words = WORD.findall(text or "")
        for k in range(len(words) - length + 1 if i is not None else 0):
            window = tuple(words[k:k + length])
            least[window] = min(i, least.get(window, i))
    for i, text in rows:
        words = WORD.findall(text or "")
        gone = [False] * len(words)
        for k in range(len(words) - length + 1 if i is not None else 0):
            if least[tuple(words[k:k + length])] < i:
                gone[k:k + length] = [True] * length
        out.append((i, len(words), sum(gone), " ".join(w for w, g in zip(words, gone) if not g)))
    return sorted(out, key=str)


def result(spark, rows, length):
    docs = spark.createDataFrame([(t, i, "x") for i, t in rows], "text string, doc_id long, block string")
    return sorted([(r.doc_id, r.n_words, r.n_removed, r.kept_text)
                   for r in remove_repeated_passages(docs, length).collect()], key=str)


@pytest.mark.parametrize("length", [3, 13])
def test_matches_direct_count(spark, length):
    rng = random.Random(length)
    passage = " ".join(f"w{k}" for k in range(20))
    rows = []
    for i in range(80):
        words = [rng.choice(["a", "bé", "c", "d!", " e"]) for _ in range(rng.choice([0, 2, 12, 13, 40]))]
        if i % 4 == 0:
            words.insert(len(words) // 2, passage)
        rows.append((i, rng.choice([" ", "\n", "\t\x0b", "  "]).join(words)))
    rows += [(200, None), (201, ""), (7, passage), (7, passage), (None, passage), (-3, passage + " " + passage)]
    got = result(spark, rows, length)
    assert got == expected(rows, length)
    assert sum(r[2] for r in got) > 300


def test_one_very_long_text_and_a_very_long_word(spark):
    long = " ".join(f"v{k % 7001}" for k in range(150_000))
    rows = [(1, "x" * 700_000 + " tail"), (2, long), (3, long[len(long) // 2:])]
    got = result(spark, rows, 13)
    assert [r[1] for r in got] == [2, 150_000, len(long[len(long) // 2:].split())]
    assert got[1][2] == 0 and got[2][2] == got[2][1]


def test_no_rows(spark):
    assert result(spark, [], 13) == []
