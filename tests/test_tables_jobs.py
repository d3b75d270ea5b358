import pytest
from pyspark.sql import functions as F

from lakelab.plans import logs as L
from lakelab.plans import pagecounts as P
from lakelab.plans import weather as W
from tests.oracle import assert_same

SQL_CASES = [
    (P.hourly_top_pages_tables, P.HOURLY_TOP_PAGES_SQL),
    (P.language_hourly_views_tables, P.LANGUAGE_HOURLY_VIEWS_SQL),
    (P.pagecounts_ingest_tables, P.PAGECOUNTS_INGEST_SQL),
    (P.page_popularity_comparison_tables, P.PAGE_POPULARITY_COMPARISON_SQL),
    (W.observation_etl_tables, W.OBSERVATION_ETL_SQL),
    (W.monthly_precip_totals_tables, W.MONTHLY_PRECIP_TOTALS_SQL),
    (W.lowest_precip_station_tables, W.LOWEST_PRECIP_STATION_SQL),
    (W.precip_station_month_matrix_tables, W.PRECIP_STATION_MONTH_MATRIX_SQL),
    (W.precip_marginal_averages_tables, W.PRECIP_MARGINAL_AVERAGES_SQL),
    (W.quarterly_precip_totals_tables, W.QUARTERLY_PRECIP_TOTALS_SQL),
    (W.station_avg_tmax_tables, W.STATION_AVG_TMAX_SQL),
    (W.city_climate_tables, W.CITY_CLIMATE_SQL),
    (L.access_log_ingest_tables, L.ACCESS_LOG_INGEST_SQL),
    (L.log_correlation_tables, L.LOG_CORRELATION_SQL),
]


@pytest.mark.parametrize("query,sql", SQL_CASES, ids=[q.__name__ for q, _ in SQL_CASES])
@pytest.mark.parametrize("scale", ["medium", "odd"])
def test_matches_sql(spark, request, scale, query, sql):
    base = request.getfixturevalue(scale)
    assert_same(query(spark, base), base, sql)


def test_hourly_top_pages_known_answer(spark):
    rows = [("x/pagecounts-20160801-000000.gz", "en", t, v, 1)
            for t, v in [("A", 5), ("B", 5), ("Main_Page", 9), ("Special_relativity", 8), ("C", 4)]]
    rows.append(("x/pagecounts-20160801-000000.gz", "En", "D", 50, 1))
    df = spark.createDataFrame(rows, "file_name string, language string, title string, "
                                     "times_requested long, total_bytes long")
    got = [tuple(r) for r in P.hourly_top_pages(df).collect()]
    assert got == [("20160801-00", "A", 5), ("20160801-00", "B", 5)]


def test_log_line_parsing(spark):
    # made-up log lines for the test
    lines = ['h1.example.com - - [01/Jan/2024:00:00:07 +0000] "GET /a HTTP/1.0" 200 512',
             'h1.example.com - - [01/Jan/2024:00:00:07 +0000] "GET /a HTTP/1.0" 200 -',
             ' h1.example.com - - [01/Jan/2024:00:00:07 +0000] "GET /a HTTP/1.0" 200 512',
             'h1.example.com - - [01/Jan/2024:00:00:07 +0000] "GET /a HTTP/1.0" 200 512\r',
             'h2 - bob [01/Jan/2024:00:00:07 +0000] "GET /a HTTP/1.0" 200 512',
             'h2 - - [01/Jan/2024:00:00:07 +0000] "get /a HTTP/1.0" 200 512',
             'h3 - - [01/Jan/2024:00:00:07 -0800] "POST /b?q=1 HTTP/1.1" 404 0']
    df = spark.createDataFrame([(v,) for v in lines], "value string")
    got = [tuple(r) for r in L.access_log_ingest(df).collect()]
    assert got == [("h1.example.com", 512), ("h3", 0)]


def test_nearest_site_across_date_line_and_ties(spark):
    from lakelab.operators.spatial import nearest_site
    pts = spark.createDataFrame([(1, 0.0, 179.95), (2, 10.0, 0.0), (3, 89.9, 0.0)],
                                "city_id long, latitude double, longitude double")
    sites = spark.createDataFrame([("B", 0.0, -179.9), ("A", 0.0, 179.0), ("S2", 10.0, 1.0), ("S1", 10.0, -1.0),
                                   ("P", -45.0, 60.0)], "station string, latitude double, longitude double")
    got = {r.city_id: r.station for r in nearest_site(pts, sites, "city_id", "station").collect()}
    assert got == {1: "B", 2: "S1", 3: "S1"}


def test_haversine_known_answer(spark):
    from lakelab.functions.geo import haversine_m
    d = spark.range(1).select(haversine_m(F.lit(0.0), F.lit(0.0), F.lit(0.0), F.lit(1.0))).first()[0]
    assert d == pytest.approx(111194.93, abs=0.01)


def test_monthly_matrix(spark, medium, tmp_out):
    from lakelab.sources.tables import read_table
    monthly = W.monthly_precip_totals(read_table(spark, medium, "weather_obs"))
    m = W.station_month_matrix(monthly, "total_precipitation")
    assert m.columns == ["station"] + W.MONTHS
    assert m.count() == monthly.select("station").distinct().count()


def test_daily_views_of_all_spellings(spark):
    from datetime import date
    titles = {"Caf%C3%A9": "Café", "Caf%c3%a9": "Café", "Café": "Café", "%2541": "%41", "100%": "100%", "100%_x%41": "100%_x%41",
              "%C3": "%C3", "%C3%28": "%C3%28", "a%zz": "a%zz", "%E2%82%AC": "€", "a%00b": "a\0b", "%F0%9F%98%80!": "😀!", "": "", "é%41": "éA"}
    hour = "x/pagecounts-2016080{}-{}0000.gz"
    rows = [(hour.format(1, "23"), "en", t, 1, 0) for t in titles] + [(hour.format(2, "00"), "en", "Café", None, 0)]
    rows += [(hour.format(4, "00"), "en", "Caf%C3%A9", 7, 0), (hour.format(1, "24"), "en", "Café", 9, 0), ("x", "en", "Café", 9, 0),
             (hour.format(2, "00"), "En", "Café", 3, 0)]
    df = spark.createDataFrame(rows, "file_name string, language string, title string, times_requested long, total_bytes long")
    got = {(r.day.day, r.language, r.article): (r.views, r.previous_views) for r in P.article_daily_views(df).collect()}
    want = {(1, "en", a): (sum(b == a for b in titles.values()), None) for a in titles.values()}
    assert got == want | {(2, "en", "Café"): (0, 3), (4, "en", "Café"): (7, None), (2, "En", "Café"): (3, None)}


def test_daily_views_against_python(spark, medium):
    from collections import Counter
    from datetime import datetime, timedelta
    from urllib.parse import unquote_to_bytes
    import re

    def decoded(title):
        try:
            return title if re.search("%(?![0-9A-Fa-f]{2})", title) else unquote_to_bytes(title).decode()
        except UnicodeDecodeError:
            return title

    from lakelab.sources.tables import read_table
    views = Counter()
    for r in read_table(spark, medium, "pagecounts").collect():
        day = datetime.strptime(re.search("[0-9]{8}-[0-9]{2}", r.file_name)[0], "%Y%m%d-%H").date()
        views[day, r.language, decoded(r.title)] += r.times_requested or 0
    want = {(d, w, a, n, views.get((d - timedelta(1), w, a))) for (d, w, a), n in views.items()}
    assert {tuple(r) for r in P.article_daily_views_tables(spark, medium).collect()} == want
