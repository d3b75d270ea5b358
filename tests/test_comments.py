import math

import pytest
from pyspark.sql import functions as F

from lakelab.plans import comments as C
from lakelab.sources.tables import read_table
from tests.oracle import assert_same, duck

SQL_CASES = [
    (C.forum_averages_tables, C.FORUM_AVERAGES_SQL),
    (C.forum_score_summary_tables, C.FORUM_SCORE_SUMMARY_SQL),
    (C.best_relative_author_tables, C.BEST_RELATIVE_AUTHOR_SQL),
    (C.word_count_tables, C.WORD_COUNT_SQL),
    (C.daily_comment_counts_tables, C.DAILY_COMMENT_COUNTS_SQL),
    (C.iso_week_comment_means_tables, C.ISO_WEEK_COMMENT_MEANS_SQL),
    (C.rating_residual_histogram_tables, C.RATING_RESIDUAL_HISTOGRAM_SQL),
    (C.weekend_count_histogram_tables, C.WEEKEND_COUNT_HISTOGRAM_SQL),
]


@pytest.mark.parametrize("query,sql", SQL_CASES, ids=[q.__name__ for q, _ in SQL_CASES])
@pytest.mark.parametrize("scale", ["medium", "odd"])
def test_matches_sql(spark, request, scale, query, sql):
    base = request.getfixturevalue(scale)
    assert_same(query(spark, base), base, sql)


def test_best_relative_author_known_answer(spark):
    rows = [("p", "a", 1), ("p", "b", 3), ("n", "c", -3), ("n", "d", 1), ("n", "e", 1)]
    df = spark.createDataFrame(rows, "subreddit string, author string, score long")
    got = sorted(C.best_relative_author(df).collect(), key=lambda r: (r[0], r[1]))
    assert [(r.subreddit, r.author) for r in got] == [("n", "d"), ("n", "e"), ("p", "b")]
    assert got[0].rel_score is None and got[2].rel_score == pytest.approx(1.5)
    kept = [(r.subreddit, r.author) for r in C.best_relative_author(df, drop_nonpositive=True).collect()]
    assert kept == [("p", "b")]


def test_word_split_known_answer(spark):
    df = spark.createDataFrame([("Don't a_b, DON",), (None,), ("[deleted]",)], "body string")
    got = {r.word: r["count"] for r in C.word_count(df).collect()}
    assert got == {"don": 2, "t": 1, "a": 1, "b": 1, "deleted": 1}


def test_word_count_is_ordered(spark, medium):
    got = C.word_count_tables(spark, medium).limit(50).collect()
    keys = [(-r["count"], r.word) for r in got]
    assert keys == sorted(keys)


def test_rating_extraction(spark):
    from lakelab.functions.text import extract_rating
    # made-up comment bodies for the test
    df = spark.createDataFrame([("13/10",), ("9.75/10 then 12/10",), ("5/100",), ("none",), ("12 /10",),
                                ("twelve/10",)], "b string")
    got = [r[0] for r in df.select(extract_rating("b")).collect()]
    assert got == [13.0, 9.75, 5.0, None, None, None]


def test_rating_trend_matches_numpy(spark, medium):
    import numpy as np
    got = C.rating_trend_tables(spark, medium).first()
    pts = C.ratings(read_table(spark, medium, "comments")).toPandas()
    slope, icpt = np.polyfit(pts.x, pts.rating, 1)
    assert got.n == len(pts)
    assert got.slope == pytest.approx(slope, rel=1e-6)
    assert got.intercept == pytest.approx(icpt, rel=1e-6)
    assert got.r_value == pytest.approx(np.corrcoef(pts.x, pts.rating)[0, 1], rel=1e-9)
    assert 0 <= got.p_value <= 1


def test_weekend_ttest_statistics(spark, medium):
    got = {r.subreddit: r for r in C.weekend_ttest_by_forum_tables(spark, medium).collect()}
    want = duck(medium, C._DAILY_2012_2013 + """
        SELECT subreddit, isodow(date) >= 6 AS wk, COUNT(*) AS n, AVG(comment_count) AS m,
               VAR_SAMP(comment_count) AS v
        FROM d WHERE date BETWEEN DATE '2012-01-01' AND DATE '2013-12-31' GROUP BY 1, 2""")
    for forum, g in want.groupby("subreddit"):
        r = got[forum]
        wd = g[~g.wk]
        we = g[g.wk]
        if len(wd) and len(we):
            n1, n2 = int(wd.n.iloc[0]), int(we.n.iloc[0])
            assert r.n_weekday == n1 and r.n_weekend == n2
            if n1 >= 2 and n2 >= 2:
                s2 = ((n1 - 1) * wd.v.iloc[0] + (n2 - 1) * we.v.iloc[0]) / (n1 + n2 - 2)
                if s2 > 0:
                    t = (wd.m.iloc[0] - we.m.iloc[0]) / math.sqrt(s2 * (1 / n1 + 1 / n2))
                    assert r.t_statistic == pytest.approx(t, rel=1e-9)
                    assert 0 <= r.p_value <= 1


def test_weekend_effect_has_twelve_tests(spark, medium):
    got = {r.test: r for r in C.weekend_effect_tables(spark, medium).collect()}
    assert set(got) == {"raw_ttest", "raw_weekday_normality", "raw_weekend_normality", "raw_levene",
                        "sqrt_weekday_normality", "sqrt_weekend_normality", "sqrt_levene",
                        "weekly_weekday_normality", "weekly_weekend_normality", "weekly_levene",
                        "weekly_ttest", "weekly_utest"}
    for r in got.values():
        assert r.p_value is None or 0 <= r.p_value <= 1


def test_approx_median_rank_error(spark, medium):
    got = C.approx_forum_median_score_tables(spark, medium).toPandas()
    scores = read_table(spark, medium, "comments").where(F.col("score").isNotNull()) \
        .select("subreddit", "score").toPandas()
    for r in got.itertuples():
        s = sorted(scores[scores.subreddit == r.subreddit].score)
        n = len(s)
        assert r.n == n
        target = math.ceil(n / 2)
        tol = max(1, 0.001 * n)
        ranks = [i + 1 for i, v in enumerate(s) if v == r.median_score]
        assert ranks and min(abs(k - target) for k in ranks) <= tol


def test_weekend_effect_statistics_by_hand(spark, medium):
    import numpy as np
    got = {r.test: r for r in C.weekend_effect_tables(spark, medium).collect()}
    d = C.study_daily_counts(read_table(spark, medium, "comments")).where(F.col("subreddit") == "canada") \
        .select("date", "comment_count", "is_weekend").toPandas()
    wd = d[~d.is_weekend].comment_count.to_numpy(float)
    we = d[d.is_weekend].comment_count.to_numpy(float)

    def t_stat(a, b):
        n1, n2 = len(a), len(b)
        s2 = ((n1 - 1) * a.var(ddof=1) + (n2 - 1) * b.var(ddof=1)) / (n1 + n2 - 2)
        return (a.mean() - b.mean()) / math.sqrt(s2 * (1 / n1 + 1 / n2))

    def levene(a, b):
        za, zb = np.abs(a - np.median(a)), np.abs(b - np.median(b))
        allz = np.concatenate([za, zb])
        n, k = len(allz), 2
        ssb = len(za) * (za.mean() - allz.mean()) ** 2 + len(zb) * (zb.mean() - allz.mean()) ** 2
        ssw = ((za - za.mean()) ** 2).sum() + ((zb - zb.mean()) ** 2).sum()
        return (ssb / (k - 1)) / (ssw / (n - k))

    assert got["raw_ttest"].statistic == pytest.approx(t_stat(wd, we), rel=1e-9)
    assert got["raw_levene"].statistic == pytest.approx(levene(wd, we), rel=1e-9)
    assert got["sqrt_levene"].statistic == pytest.approx(levene(np.sqrt(wd), np.sqrt(we)), rel=1e-9)
    iso = d.assign(y=[x.isocalendar()[0] for x in d.date], w=[x.isocalendar()[1] for x in d.date])
    weekly = iso.groupby(["y", "w", "is_weekend"]).comment_count.mean().reset_index()
    a = weekly[~weekly.is_weekend].comment_count.to_numpy(float)
    b = weekly[weekly.is_weekend].comment_count.to_numpy(float)
    assert got["weekly_ttest"].statistic == pytest.approx(t_stat(a, b), rel=1e-9)
    u = sum((x > y) + 0.5 * (x == y) for x in a for y in b)
    assert got["weekly_utest"].statistic == pytest.approx(u, rel=1e-12)


def test_histogram_edges_are_exact(spark):
    """Values on an edge open the next bin, also where a quotient of doubles would fall short."""
    from lakelab.operators.relational import shared_histogram
    rows = [("a", v, v % 2 == 0) for v in range(3, 3 + 49 * 7 + 1)] + [("b", 5, True), ("b", 5, False), (None, 10 ** 18, True),
                                                                   (None, -10 ** 18, False), ("c", None, True)]
    df = spark.createDataFrame(rows, "g string, v long, even boolean")
    got = {(r.g, r.bin): r for r in shared_histogram(df, ["g"], "v", 49, {"even": F.col("even"), "odd": ~F.col("even")}).collect()}
    assert len(got) == 49 + 1 + 49
    for k in range(49):
        inside = [v for g, v, _ in rows if g == "a" and ((v - 3) // 7 == k or k == 48 and v == 3 + 49 * 7)]
        assert (got["a", k].even, got["a", k].odd) == (sum(v % 2 == 0 for v in inside), sum(v % 2 for v in inside))
        assert (got["a", k].bin_low, got["a", k].bin_high) == (pytest.approx(3 + 7 * k), pytest.approx(10 + 7 * k))
    assert tuple(got["b", 0]) == ("b", 0, 5.0, 5.0, 1, 1)
    assert (got[None, 0].odd, got[None, 48].even) == (1, 1)


def test_forum_hours_by_hand(spark):
    # made-up comment times: forum x writes at 0 and 1 o'clock, y mostly at 1
    times = [("x", "0"), ("x", "3599"), ("x", "3600"), ("y", "90000"), ("y", "-82800"), ("y", "7199"), ("y", "86400"), ("y", "1.5"), ("y", "")]
    got = {(r.subreddit, r.hour): r for r in C.forum_hour_profile(spark.createDataFrame(times, "subreddit string, created_utc string")).collect()}
    assert {k: r.observed for k, r in got.items()} == {("x", 0): 2, ("x", 1): 1, ("y", 0): 1, ("y", 1): 3}
    assert got["x", 0].expected == pytest.approx(9 / 7)
    statistic = (5 / 7 - 0.5) ** 2 * (7 / 9 + 7 / 12 + 7 / 12 + 7 / 16)
    for r in got.values():
        assert (r.statistic, r.dof, r.p_value) == (pytest.approx(statistic), 1, pytest.approx(math.erfc(math.sqrt(statistic / 2))))
