"""Replayed merges against the tokenizer library, and the way back to the text."""

import random

import numpy as np
import pytest
import tiktoken

from lakelab.llm.byte_pairs import ByteEncoder, Merges, WORDS, decode_bytes, default_ranks, encode_bytes, read_ranks

ODD = ["", " ", "  ", "a  b   c", "a \n b\n\n  c \t", "It's we'LL they'd 'sx", "x" * 3000, "ab" * 2000 + "a", "\x1ca!\x1c!b\x1f",
       "\x85a\xa0b\u2003\u3000 c", "日本語テキスト ٣٤٥ ½", "\U0001f600\U0001f600 e\u0301 \u200b", "<|endoftext|> ok", " ." * 50, "\r\n\r\n ", "\x00\x00a"]


@pytest.fixture(scope="module")
def plain():
    return tiktoken.Encoding("plain", pat_str=WORDS, mergeable_ranks=read_ranks(default_ranks()), special_tokens={})


def test_ids_match_the_library(plain, spark, medium):
    texts = [r.text for r in spark.read.parquet(f"{medium}/documents.parquet").collect()] + ODD
    rng = random.Random(4)
    texts += ["".join(rng.choice("aaab '\n .é1😀") for _ in range(rng.randrange(60))) for _ in range(500)]
    got = ByteEncoder(default_ranks()).encode(texts)
    for text, ids in zip(texts, got):
        assert np.frombuffer(ids, "<u4").tolist() == plain.encode_ordinary(text or "")


def test_words_leave_the_memory(plain, monkeypatch):
    monkeypatch.setattr("lakelab.llm.byte_pairs.KEPT_WORDS", 3)
    own = ByteEncoder(default_ranks())
    for text in ["one two three four", "two five", "six two one", "one seven"]:
        assert np.frombuffer(own.encode([text])[0], "<u4").tolist() == plain.encode_ordinary(text)
    assert len(own.known) < 8


def test_equal_pairs_merge_from_the_left():
    ranks = {b"a": 0, b"b": 1, b"aa": 2, b"aab": 3}
    got = Merges(ranks).replay([b"aaab", b"", b"aaaa", b"aab", b"aaaaa"])
    assert [np.frombuffer(ids, "<u4").tolist() for ids in got] == [[2, 0, 1], [], [2, 2], [3], [2, 2, 0]]


def test_way_back(spark):
    rows = [(i, t, "x") for i, t in enumerate(ODD)] + [(None, "no id", "x"), (0, None, "x"), (0, None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    got = decode_bytes(encode_bytes(docs, default_ranks()), default_ranks()).collect()
    want = [(i, (t or "").encode()) for i, t, _ in rows]
    assert sorted(((r.doc_id, bytes(r.decoded)) for r in got), key=str) == sorted(want, key=str)
    assert encode_bytes(docs.limit(0), default_ranks()).count() == 0
