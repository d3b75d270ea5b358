import math
import xml.etree.ElementTree as ET
from datetime import datetime, timezone

import pytest

from lakelab.plans import walks as W
from lakelab.sources.tables import read_table
from tests.oracle import assert_same


def _local(tag):
    return tag.rsplit("}", 1)[-1]


def _parse_time(text):
    if text is None:
        return None
    t = text.strip().replace("Z", "+00:00")
    try:
        return datetime.fromisoformat(t).astimezone(timezone.utc).replace(tzinfo=None)
    except ValueError:
        return None


def _brute_points(doc):
    root = ET.fromstring(doc)
    out = []
    seg_i = 0
    for trk in [e for e in root if _local(e.tag) == "trk"]:
        for seg in [e for e in trk if _local(e.tag) == "trkseg"]:
            for pt in [e for e in seg if _local(e.tag) == "trkpt"]:
                kids = {_local(c.tag): c.text for c in pt}
                ele = kids.get("ele")
                out.append((seg_i, float(pt.attrib["lat"]), float(pt.attrib["lon"]),
                            float(ele) if ele not in (None, "") else None, _parse_time(kids.get("time"))))
            seg_i += 1
    return out


@pytest.mark.parametrize("scale", ["medium", "odd"])
def test_gpx_ingest_matches_element_tree(spark, request, scale):
    base = request.getfixturevalue(scale)
    docs = read_table(spark, base, "gpx_files").toPandas()
    got = W.gpx_ingest_tables(spark, base).toPandas().sort_values(["walk_id", "seq"])
    for walk_id, doc in zip(docs.walk_id, docs.gpx):
        want = _brute_points(doc)
        g = got[got.walk_id == walk_id]
        assert list(g.seq) == list(range(len(want)))
        for (seg, lat, lon, ele, t), row in zip(want, g.itertuples()):
            assert row.segment == seg and row.lat == lat and row.lon == lon
            assert (ele is None and math.isnan(row.ele)) or row.ele == ele
            got_t = None if row.point_time is None or str(row.point_time) == "NaT" else row.point_time.to_pydatetime()
            assert got_t == t


@pytest.mark.parametrize("scale", ["medium", "odd"])
def test_track_length_matches_python(spark, request, scale):
    base = request.getfixturevalue(scale)
    docs = read_table(spark, base, "gpx_files").toPandas()
    got = {r.walk_id: r for r in W.track_length_tables(spark, base).collect()}
    for walk_id, doc in zip(docs.walk_id, docs.gpx):
        pts = _brute_points(doc)
        total = 0.0
        for (_, a1, o1, _, _), (_, a2, o2, _, _) in zip(pts, pts[1:]):
            p1, p2 = math.radians(a1), math.radians(a2)
            h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(o2 - o1) / 2) ** 2
            total += 2 * 6371000.0 * math.asin(math.sqrt(min(1.0, h)))
        assert got[walk_id].points == len(pts)
        assert got[walk_id].length_m == pytest.approx(total, rel=1e-9)


@pytest.mark.parametrize("scale", ["medium", "odd"])
def test_speed_profile_matches_python(spark, request, scale):
    base = request.getfixturevalue(scale)
    docs = read_table(spark, base, "gpx_files").toPandas()
    want = {}
    for walk_id, doc in zip(docs.walk_id, docs.gpx):
        pts = [p for p in _brute_points(doc) if p[4] is not None]
        for (_, a1, o1, _, t1), (_, a2, o2, _, t2) in zip(pts, pts[1:]):
            seconds = (t2 - t1).total_seconds()
            if seconds > 0:
                p1, p2 = math.radians(a1), math.radians(a2)
                h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(o2 - o1) / 2) ** 2
                bucket = round((t2 - datetime(1970, 1, 1)).total_seconds() / 4) * 4  # round() takes halves to even
                want.setdefault((walk_id, bucket), []).append(2 * 6371000.0 * math.asin(math.sqrt(h)) / seconds)
    got = W.walk_speed_profile_tables(spark, base).selectExpr("*", "unix_seconds(bucket) AS at").collect()
    assert len(got) == len(want) > 0
    for r in got:
        speeds = want[r.walk_id, r["at"]]
        assert r.n == len(speeds)
        assert (r.min_speed, r.mean_speed, r.max_speed) == pytest.approx(
            (min(speeds), sum(speeds) / len(speeds), max(speeds)), rel=1e-6, abs=1e-9)


def test_speeds_pass_over_unusable_points(spark):
    # made-up track: no time, no position, a repeated time, and a clock that goes back
    times = ["2020-01-01 00:00:00", None, "2020-01-01 00:00:01", "2020-01-01 00:00:02", "2020-01-01 00:00:02", "2020-01-01 00:00:00"]
    rows = [(1, k, t, 0.0, None if k == 2 else 0.001 * k) for k, t in enumerate(times)] + [(2, 0, times[0], 1.0, 1.0)]
    points = spark.createDataFrame(rows, "walk_id long, seq long, t string, lat double, lon double").selectExpr(
        "walk_id", "seq", "timestamp(t) AS point_time", "lat", "lon")
    (only,) = W.walk_speeds(points).collect()
    assert (only.walk_id, only.seq) == (1, 3) and only.speed == pytest.approx(math.radians(0.003) * 6371000 / 2)


@pytest.mark.parametrize("scale", ["medium", "odd"])
@pytest.mark.parametrize("query,sql", [(W.accel_bucket_means_tables, W.ACCEL_BUCKET_MEANS_SQL),
                                       (W.best_clock_offset_tables, W.BEST_CLOCK_OFFSET_SQL)],
                         ids=["accel_bucket_means", "best_clock_offset"])
def test_matches_sql(spark, request, scale, query, sql):
    base = request.getfixturevalue(scale)
    assert_same(query(spark, base), base, sql)


def test_rounding_halves_to_even(spark):
    from pyspark.sql import functions as F
    df = spark.createDataFrame([(2,), (6,), (10,), (-2,)], "s long")
    got = [r[0] for r in df.select(W.bucket_of_micros(F.col("s") * 1_000_000)).collect()]
    assert [int(t.replace(tzinfo=timezone.utc).timestamp()) for t in got] == [0, 8, 8, 0]


def test_planted_offset_is_recovered(spark):
    # made-up accelerometer and phone feeds with a planted 1.3 s clock offset
    import numpy as np
    rng = np.random.default_rng(0)
    start = 1_700_000_000
    signal = rng.normal(size=400)
    acc = [(1, "accl", datetime.fromtimestamp(start + i, timezone.utc).replace(tzinfo=None), None, float(signal[i]),
            None, None, None) for i in range(400)]
    phone = [(1, "phone", None, float(i - 1.3 + 0.5), None, float(signal[i]), 0.0, 0.0) for i in range(2, 398)]
    df = spark.createDataFrame(acc + phone, "walk_id long, source string, timestamp timestamp, elapsed double, "
                                            "x double, gFx double, Bx double, By double")
    got = W.best_clock_offset(df).first()
    # phone time of reading i is start + (i - 0.8) + offset, so the planted offset is 0.8 s
    assert got.best_offset == pytest.approx(0.8, abs=0.31)


def test_sync_and_cleanup_run(spark, medium):
    fused = W.sensor_sync_tables(spark, medium)
    assert set(fused.columns) == {"walk_id", "datetime", "lat", "lon", "Bx", "By"}
    assert fused.count() > 0
    clean = W.track_cleanup_tables(spark, medium).collect()
    assert clean and all(r.smoothed_length_m >= 0 and r.gpx.startswith("<?xml") for r in clean)
    docs = W.gpx_export_tables(spark, medium).collect()
    for d in docs:
        ET.fromstring(d.gpx.split("?>", 1)[1])


def test_gpx_export_round_trip(spark, odd):
    from pyspark.sql import functions as F

    from lakelab.sources.gpx import gpx_documents, gpx_points
    pts = W.gpx_ingest_tables(spark, odd).where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    docs = gpx_documents(pts, with_time=True)
    back = gpx_points(docs, "gpx", "walk_id")
    a = pts.select("walk_id", "lat", "lon", F.date_trunc("second", "point_time").alias("t")).toPandas()
    b = back.select("walk_id", "lat", "lon", F.col("point_time").alias("t")).toPandas()
    a = a.sort_values(["walk_id", "t", "lat", "lon"]).reset_index(drop=True)
    b = b.sort_values(["walk_id", "t", "lat", "lon"]).reset_index(drop=True)
    assert len(a) == len(b)
    assert (a.walk_id == b.walk_id).all()
    assert ((a.lat - b.lat).abs() < 1e-9).all() and ((a.lon - b.lon).abs() < 1e-9).all()
    assert ((a.t == b.t) | (a.t.isna() & b.t.isna())).all()
    plain = gpx_documents(pts, with_time=False).first().gpx
    assert "<time>" not in plain and 'lat="' in plain


def _round4(us):
    """Nearest multiple of 4 s in microseconds, halves to even (reference arithmetic for the test)."""
    w = 4_000_000
    q, r = divmod(us, w)
    if 2 * r > w or (2 * r == w and q % 2 == 1):
        q += 1
    return q * w


def test_sensor_sync_matches_pandas(spark, odd):
    import pandas as pd
    sensors = read_table(spark, odd, "walk_sensors").toPandas()
    offsets = {r.walk_id: r.best_offset for r in W.best_clock_offset_tables(spark, odd).collect()}
    pts = W.gpx_ingest_tables(spark, odd).toPandas()
    got = W.sensor_sync_tables(spark, odd).toPandas()

    def us(ts):
        t = pd.Timestamp(ts)
        if t.tzinfo is not None:
            t = t.tz_convert("UTC").tz_localize(None)
        return int(t.value // 1000)

    want = []
    for walk, g in sensors.groupby("walk_id"):
        off = offsets.get(walk)
        if off is None or pd.isna(off):
            continue
        acc = g[(g.source == "accl") & g.timestamp.notna() & g.x.notna()].copy()
        acc["b"] = [_round4(us(t)) for t in acc.timestamp]
        accm = acc.groupby("b").x.mean()
        start = min(accm.index)
        ph = g[(g.source == "phone") & g.elapsed.notna()].copy()
        ph["b"] = [_round4(start + int(round(e * 1e6)) + int(round(off * 10)) * 100_000) for e in ph.elapsed]
        phm = ph.groupby("b")[["gFx", "Bx", "By"]].mean()
        gp = pts[(pts.walk_id == walk) & pts.point_time.notna()].copy()
        gp["b"] = [_round4(us(t)) for t in gp.point_time]
        gpm = gp.groupby("b")[["lat", "lon"]].mean()
        for b in sorted(set(accm.index) & set(phm.index) & set(gpm.index)):
            row = (gpm.loc[b, "lat"], gpm.loc[b, "lon"], phm.loc[b, "Bx"], phm.loc[b, "By"], phm.loc[b, "gFx"], accm[b])
            if not any(pd.isna(v) for v in row):
                want.append((walk, b, row[0], row[1], row[2], row[3]))
    got_rows = sorted((r.walk_id, us(r.datetime), r.lat, r.lon, r.Bx, r.By) for r in got.itertuples())
    want = sorted(want)
    assert len(got_rows) == len(want)
    for a, b in zip(got_rows, want):
        assert a[:2] == b[:2]
        assert all(abs(x - y) < 1e-9 for x, y in zip(a[2:], b[2:]))
