"""Retention of new authors against SQL and on months worked out by hand."""

from datetime import date

import pytest

from lakelab.plans import cohorts
from tests.oracle import assert_same


@pytest.mark.parametrize("tables", ["medium", "odd"])
def test_matches_sql(spark, tables, request):
    base = request.getfixturevalue(tables)
    assert_same(cohorts.author_cohort_retention_tables(spark, base), base, cohorts.AUTHOR_COHORT_RETENTION_SQL)


def test_silent_months_are_listed_and_empty_cohorts_are_not(spark):
    # made-up authors; 1325376000 is 2012-01-01 00:00 UTC
    january, day = 1325376000, 86400
    rows = [("a", january), ("a", january), ("a", january + 95 * day), ("b", january + 30 * day), ("c", january + 31 * day),
            ("[deleted]", january - 400 * day), ("d", None), ("A", january + 31 * day - 1)]
    rows = [(author, None if at is None else str(at)) for author, at in rows] + [("e", "soon")]
    comments = spark.createDataFrame(rows, "author string, created_utc string")
    got = sorted(map(tuple, cohorts.author_cohort_retention(comments).collect()))
    first, second = date(2012, 1, 1), date(2012, 2, 1)
    assert got == [(first, 0, 3, 3, 1.0), (first, 1, 3, 0, 0.0), (first, 2, 3, 0, 0.0), (first, 3, 3, 1, 1 / 3),
                   (second, 0, 1, 1, 1.0), (second, 1, 1, 0, 0.0), (second, 2, 1, 0, 0.0)]
    assert cohorts.author_cohort_retention(comments.where("author = 'e'")).count() == 0
