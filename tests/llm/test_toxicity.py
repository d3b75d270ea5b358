"""Toxicity scoring on made-up texts with mild insults."""

import random

from lakelab.llm.labelled import labelled_sample
from lakelab.llm.toxicity import evidence, automaton, fold, learn_lexicon, score_toxicity


def test_folding_undoes_disguises():
    # Cyrillic letters, digits, full-width letters and a zero-width space
    assert fold("Ѕtuріd") == fold("stupid") == fold("5tup1d") == fold("ｓｔｕｐｉｄ") == fold("stu​pid")
    assert fold(None) == " "


def test_exceptions_spare_their_words():
    matcher = automaton({"trash": 2.0, fold("clown").strip(): 1.5})
    assert evidence("Put it in the trash can", matcher) == (0.0, 0.0)
    assert evidence("you trash", matcher)[0] > 0
    assert evidence("a CL0WN, a clown fish", matcher)[0] == evidence("a clown!", matcher)[0]


def test_held_out_texts_are_told_apart(spark):
    rng = random.Random(4)
    plain, rude = [f"w{chr(97 + k)}ord" for k in range(20)], ["moron", "scum", "idiot"]
    rows = []
    for i in range(400):
        words = [rng.choice(plain) for _ in range(rng.randrange(5, 200))]
        toxic = int(i % 5 == 0)
        for _ in range(3 * toxic):
            words.insert(rng.randrange(len(words)), rng.choice(rude))
        rows.append((i, " ".join(words), toxic))
    rows += [(1000, None, None), (1001, "", None), (1002, "word " * 50_000 + "1d1ot " * 500, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    scores = {r.doc_id: r.score for r in score_toxicity(docs, docs.where("doc_id % 2 = 0")).collect()}
    assert len(scores) == len(rows) and all(0 <= s <= 1 for s in scores.values())
    assert all((scores[i] >= 0.7) == bool(t) for i, _, t in rows if i < 1000 and i % 2)
    assert scores[1000] == scores[1001] < 0.5 < scores[1002]
    assert [r.score for r in score_toxicity(docs.limit(2), docs.where("doc_id < 0")).collect()] == [0.0, 0.0]


def test_rare_insults_enter_the_lexicon(spark):
    """35 of 1,335 toxic texts use a made-up insult that no other text holds."""
    rows = [(f"text {i} you moron", 1) for i in range(1300)] + [(f"text {i} du blorfnik", 1) for i in range(35)]
    rows += [(f"text {i} you friend, du freund", 0) for i in range(3000)]
    lexicon = learn_lexicon(spark.createDataFrame(rows, "text string, toxic int"))
    assert {"moron", fold("blorfnik").strip()} == set(lexicon)


def test_sample_is_bounded_and_keeps_labels_with_their_texts(spark):
    docs = spark.range(2000).selectExpr("id AS doc_id", "concat('text ', id) AS text", "'x' AS toxic")
    labels = spark.range(0, 4000, 2).selectExpr("id AS doc_id", "IF(id % 10 = 0, NULL, id % 4) AS toxic")
    every = {r.text: r.toxic for r in labelled_sample(docs, labels, "toxic", 5000).collect()}
    assert every == {f"text {i}": i % 4 for i in range(0, 2000, 2) if i % 10}
    some = labelled_sample(docs, labels, "toxic", 200).collect()
    assert 120 < len(some) < 280 and all(every[r.text] == r.toxic for r in some)
    assert labelled_sample(docs, labels.where("doc_id < 0"), "toxic", 200).count() == 0
