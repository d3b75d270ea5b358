import datetime as dt


from lakelab.functions.text import hour_stamp, hour_timestamp
from lakelab.functions.time import epoch_seconds_from_text, is_weekend, iso_week, iso_year, utc_date_from_epoch


def test_iso_week_keys(spark):
    df = spark.createDataFrame([(dt.date(2012, 1, 1),), (dt.date(2013, 12, 31),), (dt.date(2012, 6, 16),)], "d date")
    got = [(r[0], r[1], r[2]) for r in df.select(iso_year("d"), iso_week("d"), is_weekend("d")).collect()]
    assert got == [(2011, 52, True), (2014, 1, False), (2012, 24, True)]


def test_epoch_text_and_utc_date(spark):
    # made-up epoch texts, including ones that are not whole seconds
    df = spark.createDataFrame([("1325376000",), ("1325462399",), ("12.5",), ("abc",), (None,), ("-1",)], "s string")
    got = [r[0] for r in df.select(utc_date_from_epoch(epoch_seconds_from_text("s"))).collect()]
    assert got == [dt.date(2012, 1, 1), dt.date(2012, 1, 1), None, None, None, dt.date(1969, 12, 31)]


def test_hour_from_path(spark):
    df = spark.createDataFrame([("a/pagecounts-20160801-230000.gz",), ("x/20160801-00/pagecounts-20160802-010000",),
                                ("no-stamp.gz",), ("dump-20161345-99.gz",)], "p string")
    rows = df.select(hour_stamp("p").alias("h"), hour_timestamp("p").alias("t")).collect()
    assert [r.h for r in rows] == ["20160801-23", "20160801-00", None, "20161345-99"]
    assert rows[0].t == dt.datetime(2016, 8, 1, 23, 0)
    assert rows[2].t is None and rows[3].t is None
