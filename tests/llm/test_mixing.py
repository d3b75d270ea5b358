"""Mixed corpora reach their target shares."""

import random

import numpy as np

from lakelab.llm.labelled import different_texts, labelled_texts
from lakelab.llm.mixing import labelled_domains, learn_domains, mix_to_targets
from lakelab.llm.toxicity import fold, learn_lexicons


def corpus(spark):
    rng = random.Random(6)
    subjects = {"a": [f"apple{k}" for k in range(30)], "b": [f"boat{k}" for k in range(30)], "c": [f"cloud{k}" for k in range(30)]}
    rows = []
    for i in range(900):
        domain = rng.choices("abc", [0.7, 0.2, 0.1])[0]
        words = [rng.choice(subjects[domain] + ["and", "the"] * 9) for _ in range(rng.randrange(20, 80))]
        rows.append((i, " ".join(words), domain if i % 3 else None))
    return spark.createDataFrame(rows + [(5000, None, "a"), (5001, "", None), (None, "apple1", "x")],
                                 "doc_id long, text string, domain string")


def test_expected_totals_match_targets(spark):
    docs, targets = corpus(spark), {"a": 0.3, "b": 0.3, "c": 0.4}
    rows = mix_to_targets(docs, docs, targets).collect()
    assert len(rows) == 903 and all(r.rate >= 0 and abs(r.copies - r.rate) < 1 for r in rows)
    words = np.array([r.words for r in rows], float)
    p = np.array([[r.probabilities[d] for d in targets] for r in rows])
    for kept in (np.array([r.rate for r in rows]), np.array([r.copies for r in rows])):
        shares = (words * kept) @ p / words.sum()
        assert np.abs(shares - [0.3, 0.3, 0.4]).max() < (0.002 if kept.dtype == float else 0.06)
    truth = {r.doc_id: r.domain for r in docs.collect()}
    right = [max(r.probabilities, key=r.probabilities.get) == truth[r.doc_id] for r in rows if truth.get(r.doc_id) in targets and r.words]
    assert np.mean(right) > 0.95


def test_no_rows_and_no_labels(spark):
    docs = corpus(spark)
    assert mix_to_targets(docs.where("doc_id < 0"), docs, {"a": 1.0, "b": 0.0}).count() == 0
    rows = mix_to_targets(docs, docs.where("doc_id < 0"), {"a": 0.5, "b": 0.5}).collect()
    assert {r.copies for r in rows} == {1}


def test_every_labelled_text_teaches(spark):
    """Only 30 of 30,000 texts hold the made-up word of the rarer domain."""
    docs = spark.range(30_000).selectExpr("id AS doc_id", "concat(IF(id % 1000 = 0, 'blorfnik ', 'river '), id) AS text")
    labels = docs.selectExpr("doc_id", "IF(doc_id % 1000 = 0, 1, 0) AS toxic", "1 AS quality")
    labelled = labelled_domains(docs, labels)
    assert labelled.groupBy("domain").count().orderBy("domain").collect() == [("clean", 29_970), ("toxic", 30)]
    assert fold("blorfnik").strip() in learn_domains(labelled, ["clean", "toxic"]).lexicons[0]


def test_copies_count_with_all_their_labels(spark):
    """Equal texts are one text that keeps every label and its number of documents."""
    docs = spark.createDataFrame([(1, "a b"), (2, "a b"), (3, "a b"), (3, "a b"), (4, "c"), (5, None), (6, "d"), (None, "c")],
                                 "doc_id long, text string")
    labels = spark.createDataFrame([(1, "x"), (2, "y"), (3, "y"), (4, "x"), (5, "x"), (6, None), (None, "y")],
                                   "doc_id long, domain string")
    expected = [("a b", "x", 1, []), ("a b", "y", 3, ["x"]), ("c", "x", 1, [])]
    for rows in (labelled_texts(docs, labels, "domain"),
                 different_texts(docs.join(labels.where("domain IS NOT NULL"), "doc_id"), "domain")):
        assert sorted((r.text, r.domain, r.times, r.earlier) for r in rows.collect()) == expected


def test_one_pass_finds_the_lexicons_of_all_kinds(spark):
    """Two made-up words each mark one kind of texts."""
    rows = [(f"blorfnik {i}", [1, 1, 0]) for i in range(40)]
    rows += [(f"quuxly {i}", [1, 0, 1]) for i in range(40)] + [(f"river {i}", [1, 0, 0]) for i in range(3000)]
    found = learn_lexicons(spark.createDataFrame(rows, "text string, marks array<int>"), 2)
    assert [set(lexicon) for lexicon in found] == [{fold("blorfnik").strip()}, {fold("quuxly").strip()}]
