"""Packed sequences put back together, and token ids against the tokenizer itself."""

import random

import numpy as np
from tokenizers import Tokenizer

from lakelab.llm.packing import default_tokenizer, pack_documents, pack_shard
from lakelab.llm.tokens import word_tokenizer

ODD = [None, "", " ", "It's we've 'SAM' ..'s 12,5% été ΑΣ İx a b c <|endoftext|>x <|startoftext|>",
       "日本語 text\tmore\r\nlines", "😀😀 ok", "x" * 5000, "a_b-c's'll", "a\x1cb \x1f c\x1d\x1d d"]


def test_ids_match_the_tokenizer(medium, spark):
    texts = [r.text for r in spark.read.parquet(f"{medium}/documents.parquet").limit(150).collect()] + ODD
    plain, fast = Tokenizer.from_file(default_tokenizer()), word_tokenizer(default_tokenizer())
    for text in texts:
        assert np.frombuffer(fast.encode(text), "<u2").tolist() == plain.encode(text or "", add_special_tokens=False).ids


def test_every_id_lies_in_one_place(spark):
    rng = random.Random(2)
    subjects = [[f"{s}{k}" for k in "abcdefgh"] for s in ("tree", "ship", "star")]
    texts = [" ".join(rng.choice(rng.choice(subjects)) for _ in range(rng.randrange(400))) for _ in range(120)]
    rows = [(i, t) for i, t in enumerate(texts + ODD + ["word " * 20_000])] + [(3, "again"), (None, "no id")]
    pieces = pack_documents(spark.createDataFrame(rows, "doc_id long, text string"), default_tokenizer()).collect()
    plain = Tokenizer.from_file(default_tokenizer())
    back, sequences = {}, {}
    for p in pieces:
        assert len(p.ids) == 4 * p.length and p.length > 0
        back.setdefault((p.doc_id, p.doc_tokens), []).append((p.start, np.frombuffer(p.ids, "<u4").tolist()))
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    want = sorted(((i, plain.encode(t or "", add_special_tokens=False).ids + [2]) for i, t in rows), key=str)
    assert sorted(((k[0], [x for _, ids in sorted(v) for x in ids]) for k, v in back.items()), key=str) == want
    sizes = []
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        sizes.append(at)
    assert max(sizes) == 4096 and sum(s < 4096 for s in sizes) <= 2


def test_neighbours_share_the_subject(spark):
    rows = [(i, " ".join(f"{'oak' if i % 2 else 'sea'}{c}" for c in "abcdefghijklmnop" * 20)) for i in range(80)]
    pieces = pack_documents(spark.createDataFrame(rows, "doc_id long, text string"), default_tokenizer()).collect()
    together = {}
    for p in pieces:
        together.setdefault(p.sequence_id, set()).add(p.doc_id % 2)
    assert sum(len(s) == 1 for s in together.values()) >= len(together) - 2


def test_no_rows(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), default_tokenizer()).count() == 0


def test_copies_lie_in_different_sequences(spark):
    rows = [(i % 60, " ".join(f"{chr(97 + i % 60 % 26)}{c}" for c in "abcdefgh" * 40)) for i in range(120)]
    pieces = pack_documents(spark.createDataFrame(rows, "doc_id long, text string"), default_tokenizer()).collect()
    ids = {}
    for p in pieces:
        ids.setdefault(p.sequence_id, []).append((p.doc_id, p.start))
    twice = [s for s, own in ids.items() if len({d for d, _ in own}) < len(own)]
    assert len(twice) <= 2 < len(ids)


def test_neighbours_are_the_closest_by_bm25():
    """The first sequence holds the seed and then the documents with the highest scores, computed one by one."""
    rng = np.random.default_rng(1)
    texts = [rng.choice(300, rng.integers(200, 260), p=np.r_[np.full(100, 0.002), np.full(200, 0.004)]) for _ in range(50)]
    size = np.mean([len(t) for t in texts])
    held = {w: sum(w in t for t in texts) for w in range(300)}

    def score(a, b):
        total = 0
        for w in set(a.tolist()) & set(b.tolist()):
            n = (b == w).sum()
            total += np.log1p((50 - held[w] + 0.5) / (held[w] + 0.5)) * n * 2.2 / (n + 1.2 * (0.25 + 0.75 * len(b) / size))
        return total

    first = [k for k, _, _, sequence, _ in pack_shard(texts, 1500) if sequence == 0]
    best = sorted((k for k in range(50) if k != first[0]), key=lambda k: -score(texts[first[0]], texts[k]))
    assert first[1:] == best[:len(first) - 1] and len(first) > 5
