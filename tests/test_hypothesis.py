import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from lakelab.plans import abtest as A
from tests.oracle import assert_same


@pytest.fixture(scope="module")
def two_samples(spark):
    rows = [("a", float(v)) for v in [1, 2, 3, 4, 5]] + [("b", float(v)) for v in [2, 4, 6, 8, 10]]
    return spark.createDataFrame(rows, "g string, v double").withColumn("key", F.lit(1))


@pytest.mark.parametrize("scale", ["medium", "odd"])
def test_contingency_matches_sql(spark, request, scale):
    base = request.getfixturevalue(scale)
    assert_same(A.ab_contingency_table_tables(spark, base), base, A.AB_CONTINGENCY_TABLE_SQL)


def test_ab_report_shape(spark, medium):
    rows = A.ab_report_tables(spark, medium).collect()
    assert {(r.population, r.test) for r in rows} == {(p, t) for p in A.POPULATIONS
                                                      for t in ("login_mannwhitney", "search_chi2")}
    for r in rows:
        assert r.p_value is None or 0 <= r.p_value <= 1


def test_ab_report_by_hand(spark, medium):
    from lakelab.sources.tables import read_table
    got = {(r.population, r.test): r for r in A.ab_report_tables(spark, medium).collect()}
    s = read_table(spark, medium, "searches").toPandas()
    s["new"] = s.uid % 2 == 1
    instructor = s.is_instructor.map(lambda v: bool(v) if v is not None and v == v else False)
    for pop, rows in (("all", s), ("instructors", s[instructor])):
        lc = rows[rows.login_count.notna()]
        a = lc[lc.new].login_count.to_numpy(float)
        b = lc[~lc.new].login_count.to_numpy(float)
        u1 = ((a[:, None] > b[None, :]).sum() + 0.5 * (a[:, None] == b[None, :]).sum())
        assert got[(pop, "login_mannwhitney")].statistic == pytest.approx(u1, rel=1e-12)
        cells = [((rows.new == n) & (rows.search_count > 0)).sum() if k else
                 ((rows.new == n) & (rows.search_count == 0)).sum() for n in (True, False) for k in (1, 0)]
        o = np.array(cells, float).reshape(2, 2)
        e = o.sum(1)[:, None] * o.sum(0)[None, :] / o.sum()
        chi2 = (np.maximum(np.abs(o - e) - 0.5, 0) ** 2 / e).sum()
        assert got[(pop, "search_chi2")].statistic == pytest.approx(chi2, rel=1e-9)
