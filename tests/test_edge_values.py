"""Hand-computed results for rare but valid input."""

import datetime as dt

import numpy as np

from lakelab.functions.text import words
from lakelab.functions.time import parse_iso_timestamp
from lakelab.operators.kalman_scan import kalman_smooth_chunked
from lakelab.operators.smoothing import lowess_fit
from lakelab.sources.files import read_text_lines


def test_timestamps_with_long_fractions_and_short_offsets(spark):
    texts = {"2023-04-01T10:00:00.1234567Z": (10, 123456), "2023-04-01T10:00:00.123456789+02:00": (8, 123456),
             "2023-04-01T10:00:00+0200": (8, 0), "2023-04-01T10:00:00.5-07": (17, 500000), "2023-04-01T10:00:00": (10, 0)}
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r.t: r.at for r in df.select("t", parse_iso_timestamp("t").cast("string").alias("at")).collect()}
    for text, (hour, micros) in texts.items():
        assert dt.datetime.fromisoformat(got[text]) == dt.datetime(2023, 4, 1, hour, 0, 0, micros), text


def test_letters_are_lowered_one_by_one(spark):
    df = spark.createDataFrame([("\u039f\u0394\u039f\u03a3 \u0130x",)], "t string")
    assert df.select(words("t").alias("w")).first().w == ["\u03bf\u03b4\u03bf\u03c3", "ix"]


def test_carriage_returns_stay(spark, tmp_out):
    with open(f"{tmp_out}/log", "w", newline="") as file:
        file.write("a\r\nb\n")
    assert [r.value for r in read_text_lines(spark, tmp_out).collect()] == ["a\r", "b"]


def test_local_lines_do_not_depend_on_the_unit_of_x():
    rng = np.random.default_rng(2)
    x = np.sort(rng.uniform(0, 3000, 400))
    y = np.sin(x / 300) + 0.1 * rng.standard_normal(400)
    assert np.allclose(lowess_fit(x + 1.68e9, y, 0.07), lowess_fit(x, y, 0.07), atol=1e-5)
    assert np.allclose(lowess_fit(x + 1.68e9, 2 * x, 0.07), 2 * x, atol=1e-5)


def test_smoother_bridges_a_chunk_without_readings(spark):
    rows = [("h", s, float(s % 5)) for s in [*range(10), *range(35, 60)]]
    df = spark.createDataFrame(rows, "host string, seq long, v double")
    out = kalman_smooth_chunked(df, ["host"], "seq", ["v"], [[1.0]], [[1.0]], [[0.1]], chunk=8).orderBy("seq").collect()
    whole = kalman_smooth_chunked(df, ["host"], "seq", ["v"], [[1.0]], [[1.0]], [[0.1]], chunk=1000).orderBy("seq").collect()
    assert len(out) == len(rows) and np.allclose([r.v for r in out], [r.v for r in whole])
