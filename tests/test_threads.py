"""Reply trees against a recursive walk, and common authors against SQL and all pairs."""

import random
from itertools import combinations

import pytest

from lakelab.plans import threads
from lakelab.sources.tables import read_table
from tests.oracle import assert_same


def walked(rows):
    """Trees by following every comment's parents one by one."""
    parents, authors = {}, {}
    for i, parent, author in rows:
        parents[i] = min(parents.get(i, parent), parent)
        authors.setdefault(i, set()).add(author)
    trees = {}
    for i in parents:
        at, depth, seen = i, 0, set()
        while at not in seen and parents[at].startswith("t1_") and parents[at][3:] in parents:
            seen.add(at)
            at, depth = parents[at][3:], depth + 1
        if at not in seen:
            trees.setdefault(at, []).append((depth, authors[i]))
    return sorted((root, len(t), max(d for d, _ in t), len(set().union(*(a for _, a in t)))) for root, t in trees.items())


@pytest.mark.parametrize("seed", range(3))
def test_random_forests_with_loops(spark, seed):
    # made-up comments: a long chain, a crowded parent, loops with replies below them
    rng = random.Random(seed)
    rows = [(f"c{k}", f"t1_c{k - 1}" if k else "t3_x", rng.choice("abc")) for k in range(150)]
    rows += [(f"h{k}", "t1_c3", f"u{k % 7}") for k in range(80)]
    rows += [(f"r{k}", f"t{rng.choice('1113')}_r{rng.randrange(130)}", rng.choice(["a", "[deleted]", "é"])) for k in range(120)]
    rows += [("self", "t1_self", "a"), ("p", "t1_q", "a"), ("q", "t1_p", "b"), ("below", "t1_q", "c"), ("lost", "t1_missing", "d")]
    rows += rng.choices(rows, k=40) + [("c9", "t1_zzz", "other"), ("c20", "t1_a", "early")]
    got = threads.reply_trees(spark.createDataFrame(rows, "id string, parent_id string, author string")).collect()
    assert sorted(map(tuple, got)) == walked(rows)


@pytest.mark.parametrize("scale", ["small", "odd"])
def test_trees_of_the_tables(spark, request, scale):
    df = read_table(spark, request.getfixturevalue(scale), "comments").select("id", "parent_id", "author")
    assert sorted(map(tuple, threads.reply_trees(df).collect())) == walked(df.collect())


@pytest.mark.parametrize("scale", ["medium", "odd"])
def test_overlap_matches_sql(spark, request, scale):
    base = request.getfixturevalue(scale)
    assert_same(threads.forum_author_overlap_tables(spark, base), base, threads.FORUM_AUTHOR_OVERLAP_SQL)


def test_very_active_author(spark, monkeypatch):
    monkeypatch.setattr(threads, "SET_PART", 3)
    forums = [f"f{k:02}" for k in range(31)]
    rows = [("busy", f) for f in forums] * 2 + [("b", f) for f in forums[:5]] + [("c", forums[2]), ("[deleted]", "x"), ("[deleted]", "f00")]
    got = threads.forum_author_overlap(spark.createDataFrame(rows, "author string, subreddit string")).collect()
    assert {(r.forum1, r.forum2): r.shared for r in got} == {
        (a, b): 1 + (b in forums[:5]) for a, b in combinations(forums, 2)}
