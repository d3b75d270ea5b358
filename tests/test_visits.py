"""Visits and landing pages against a walk through each host's requests, and SQL."""

import random
from collections import Counter
from datetime import datetime, timedelta, timezone

from lakelab.plans import logs as L
from lakelab.sources.tables import read_table
from tests.oracle import assert_same


def line(host, time, path="/", size=1, zone="+0000"):
    return f'{host} - - [{time:%d/%b/%Y:%H:%M:%S} {zone}] "GET {path} HTTP/1.0" 200 {size}'


def walk(requests):
    """Lists of (time, path, bytes), one for each visit."""
    visits = []
    for host in {r[0] for r in requests}:
        own = sorted(r[1:] for r in requests if r[0] == host)
        for k, r in enumerate(own):
            if not k or r[0] - own[k - 1][0] > timedelta(minutes=30):
                visits.append((host, []))
            visits[-1][1].append(r)
    return visits


def made_up_requests():
    """A busy host over many days, visits across midnight, and gaps of exactly 30 minutes."""
    rng = random.Random(6)
    start, rows = datetime(2022, 2, 27, 1, tzinfo=timezone.utc), []
    for host, n, gaps in (("busy", 900, (1, 300, 1799, 1800)), ("rare", 300, (5, 1800, 1801, 90_000)), ("night", 40, (1800,)), ("one", 1, (0,))):
        time = start
        for _ in range(n):
            time += timedelta(seconds=rng.choice(gaps))
            rows += [(host, time, rng.choice("abcdé") + "?q=%20", rng.randrange(99))] * rng.choice((1, 1, 2))
    return rows


def test_visits_and_landing_pages(spark):
    rows = made_up_requests()
    lines = [line(h, t, p, b) for h, t, p, b in rows]
    lines += [line("busy", datetime(2022, 3, 1)).replace("01/Mar", x) for x in ("31/Feb", "1/Mar", "01/mar", "01/Maerz")]
    lines += ["", "busy - - nothing", line("busy", datetime(2022, 3, 1)) + "\r"]
    random.Random(1).shuffle(lines)
    df = spark.createDataFrame([(x,) for x in lines] + [(None,)], "value string").repartition(5)
    visits = walk(rows)
    want = sorted((h, v[0][0], v[-1][0], len(v), sum(b for *_, b in v)) for h, v in visits)
    got = [(r.hostname, r.session_start.astimezone(timezone.utc), r.session_end.astimezone(timezone.utc), r.requests, r.total_bytes)
           for r in L.visitor_sessions(df).collect()]
    assert sorted(got) == want
    counts = [Counter(p for _, v in visits for _, p, _ in v), Counter(p for _, v in visits for p in {p for _, p, _ in v}),
              Counter(v[0][1] for _, v in visits), Counter(v[-1][1] for _, v in visits),
              Counter(v[0][1] for _, v in visits if len({p for _, p, _ in v}) == 1)]
    assert sorted(map(tuple, L.landing_page_report(df).collect())) == sorted((p, *(c[p] for c in counts)) for p in counts[0])


def test_own_offset_of_each_line(spark):
    at = datetime(2022, 3, 1, 12)
    df = spark.createDataFrame([(line("h", at, zone="-0800"),), (line("h", at + timedelta(hours=8, minutes=30)),)], "value string")
    assert [(r.session_start.astimezone(timezone.utc).hour, r.requests) for r in L.visitor_sessions(df).collect()] == [(20, 2)]


def test_sessions_match_sql(spark, medium):
    assert_same(L.visitor_sessions_tables(spark, medium), medium, L.VISITOR_SESSIONS_SQL)


def test_totals_add_up(spark, odd):
    visits = L.visitor_sessions_tables(spark, odd).toPandas()
    pages = L.landing_page_report_tables(spark, odd).toPandas()
    n = L.requests_with_time(read_table(spark, odd, "access_log")).count()
    assert visits.requests.sum() == pages.requests.sum() == n and pages.entries.sum() == pages.exits.sum() == len(visits)
