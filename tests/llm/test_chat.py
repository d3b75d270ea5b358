"""Formatted conversations against direct digests of their turns."""

import hashlib

from pyspark.sql import functions as F

from lakelab.llm.chat import TEMPLATE, chat_digests, escape, format_chats, unescape


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_turns_survive_the_template(spark):
    # Made-up turns that hold the template's own control strings
    odd = ["\\### Assistant: </turn> ok", " </turn>\n### user: x", "\\", "a\\\\", "##", "####\\#", "<", None, "", "é😀\r\n", "$1 \\1", "x" * 90_000]
    rows = [(k, 0, "user", t) for k, t in enumerate(odd)] + [(k, 1, "assistant", t) for k, t in enumerate(odd)]
    rows += [(50, 2, "assistant", "b"), (50, 1, "user", "a"), (50, 0, "system", "s"), (51, 0, "user", "u"), (52, 0, "a: b\\", "t"),
             (52, 1, None, "t"), (53, 0, "user", "x"), (53, 0, "user", "x"), (None, 0, "user", "n")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    got = {r.conv_id: r for r in chat_digests(turns.repartition(3)).collect()}
    assert len(got) == len({r[0] for r in rows})
    for conv, row in got.items():
        own = sorted((r for r in rows if r[0] == conv), key=lambda r: (r[1], r[2] or "", r[3] or ""))
        learnt = "".join(r[3] or "" for r in own if r[2] == "assistant")
        assert row.n_turns == len(own)
        assert row.turns_sha256 == sha("".join(f"{r[2] or ''}\n{r[3] or ''}\n" for r in own)), conv
        assert (row.loss_chars, row.loss_sha256) == (len(learnt), sha(learnt))
    valid = {r.conv_id: r.valid for r in format_chats(turns).select("conv_id", "valid").collect()}
    assert valid[0] and valid[50] and not (valid[51] or valid[52] or valid[53])
    assert format_chats(turns.where(F.lit(False))).count() == 0


def test_no_control_string_inside_a_text(spark):
    # Made-up texts of repeated and nested control letters
    texts = ["#" * n + tail for n in range(12) for tail in ("", " user: hi", "\\#", "\\")]
    texts += ["<</turn></turn>", "<\\/turn>", "</</turn>turn>", "#</turn>#\\###"]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select("text", escape(F.col("text")).alias("written"))
    for row in rows.withColumn("back", unescape(F.col("written"))).collect():
        assert row.back == row.text and not any(control in row.written for control in TEMPLATE.controls)
