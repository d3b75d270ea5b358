"""Private spans against plain regular expressions. All addresses, numbers and keys are made up for the test."""

import random
import re

from lakelab.llm import components, private_data
from lakelab.llm.private_data import BASE, find_private_data, redact_private_data

PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def sound(kind, value):
    digits = [int(c) for c in value if c.isdigit()]
    if kind == "ip":
        return all(int(p) <= 255 for p in value.split("."))
    if kind == "card":
        doubled = [d if k % 2 == 0 else d * 2 - 9 * (d > 4) for k, d in enumerate(reversed(digits))]
        return 13 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def expected(text):
    return {k: [(m.start(), m.end()) for m in re.finditer(p, text or "") if sound(k, m[0])] for k, p in PLAIN.items()}


def test_checked_kinds_match_plain_patterns(spark):
    rng = random.Random(7)
    parts = ["a@b.c", "x.y+z@mail-1.example.com", "a@b", "@", "a@b.c_d@e.f", "1.2.3.4", "256.1.1.1", "001.02.3.255", "1.2.3.4.5.6.7.8",
             "4111 1111 1111 1111", "4111-1111-1111-1112", "+1 (555) 010-9999", "+49 30", "+", "é", "😀", "12", " ", "-", ".", "\n", "word"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(25))) for _ in range(400)]
    texts += [None, "", "7" * 60_000, "a." * 40_000, "x" * 60_000 + "@y.z", "1.2.3.4 " * 3000]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, row int")
    rows = {r.doc_id: r for r in find_private_data(docs).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        assert {k: [tuple(s) for s in rows[i][k]] for k in BASE} == expected(text), repr(text)[:300]


def test_credentials_are_redacted_and_prose_is_kept(spark):
    rng = random.Random(9)
    rows = []
    for i in range(300):
        key = "".join(rng.choice("0123456789abcdef") for _ in range(18))
        rows.append((i, rng.choice([f"so password={key} then", f'the token = "{key}{key}" is', "write to me.1@mail.example.com today",
                                    "an ordinary sentence of the year 1984", "Donaudampfschifffahrtsgesellschaft"]), "keep"))
    rows += [(900, None, None), (901, "", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans_ string")
    out = {r.doc_id: r for r in redact_private_data(docs).collect()}
    assert redact_private_data(docs).columns == docs.columns and len(out) == len(rows)
    for i, text, other in rows:
        want = re.sub(r"[0-9a-f]{18,}", "<secret>", text) if text else text
        want = want.replace("me.1@mail.example.com", "<email>") if want else want
        assert (out[i].text, out[i].spans_) == (want, other)
    assert find_private_data(docs.where("doc_id < 0")).count() == 0


def test_every_span_is_an_example(spark, monkeypatch):
    written = {}

    def stored(df, name):
        written[name] = components.stored(df, name)
        return written[name]
    monkeypatch.setattr(private_data, "stored", stored)
    docs = spark.range(400).selectExpr("id AS doc_id", "repeat(concat('password=abc', id, 'defghijk 10.0.', id, '.1 '), 40) AS text")
    assert find_private_data(docs).selectExpr("sum(size(secret))").first()[0] == 400 * 40
    proposed = written["candidates"].selectExpr("sum(size(email) + size(ip) + size(card) + size(phone) + size(secret))").first()[0]
    assert written["examples"].selectExpr("sum(weight)").first()[0] == proposed > 30_000
