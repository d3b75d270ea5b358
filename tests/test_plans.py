"""Plan shape: no row-at-a-time Python UDFs, filters and column pruning reach the scans."""

import re

import pytest

from lakelab.plans import abtest, comments, logs, pagecounts, sensors, walks, weather


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


QUERIES = [comments.forum_averages_tables, comments.best_relative_author_tables, comments.word_count_tables,
           comments.weekend_ttest_by_forum_tables, comments.rating_trend_tables,
           pagecounts.hourly_top_pages_tables, pagecounts.page_popularity_comparison_tables,
           weather.observation_etl_tables, weather.station_avg_tmax_tables, logs.log_correlation_tables,
           sensors.sysinfo_ingest_tables, walks.accel_bucket_means_tables, walks.best_clock_offset_tables,
           abtest.ab_report_tables]


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_no_row_at_a_time_python(spark, small, query):
    assert "BatchEvalPython" not in _plan(query(spark, small))


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_windows_are_partitioned_or_over_summaries(spark, small, query):
    plan = _plan(query(spark, small))
    # A window without partition columns would run in a single task; the only one allowed is the
    # running count over per-chunk summaries of an ordered index.
    for m in re.finditer(r"Window \[(.*?)\], \[\]", plan):
        assert "__n" in m.group(1), m.group(0)[:200]


def test_filters_and_columns_reach_the_scan(spark, small):
    plan = _plan(weather.observation_etl_tables(spark, small))
    assert "PushedFilters: [IsNull(qflag)" in plan or "IsNull(qflag)" in plan
    assert "StringStartsWith(station,CA)" in plan
    assert "ReadSchema: struct<station:string,date:string,observation:string,value:int,qflag:string>" in plan
    plan = _plan(comments.forum_averages_tables(spark, small))
    assert "ReadSchema: struct<subreddit:string,score:bigint>" in plan
    plan = _plan(pagecounts.hourly_top_pages_tables(spark, small))
    assert "EqualTo(language,en)" in plan


def test_grouped_results_combine_map_side(spark, small):
    plan = _plan(comments.forum_averages_tables(spark, small))
    assert "partial_avg" in plan
