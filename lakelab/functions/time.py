"""Time expressions: epoch parsing, calendar keys and nearest-multiple rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_seconds_from_text(text) -> Column:
    """Whole epoch seconds written as text; NULL unless the text is an integer."""
    c = _col(text)
    return F.when(c.rlike(r"^-?[0-9]{1,18}$"), c.try_cast("long"))


def utc_date_from_epoch(seconds) -> Column:
    """UTC calendar date of epoch seconds, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(_col(seconds) / F.lit(86400)).cast("int"))


def epoch_to_timestamp(seconds) -> Column:
    return F.timestamp_seconds(_col(seconds))


def epoch_seconds(ts) -> Column:
    """Fractional seconds since 1970 of a timestamp."""
    return F.unix_micros(_col(ts)) / F.lit(1e6)


def is_weekend(date) -> Column:
    """Saturday or Sunday (``dayofweek`` is 1 for Sunday and 7 for Saturday)."""
    return F.dayofweek(_col(date)).isin(1, 7)


def iso_year(date) -> Column:
    """ISO-8601 week-numbering year."""
    return F.extract(F.lit("YEAROFWEEK"), _col(date)).cast("int")


def iso_week(date) -> Column:
    """ISO-8601 week number."""
    return F.weekofyear(_col(date)).cast("int")


def round_micros(micros, width_micros: int) -> Column:
    """Nearest multiple of ``width_micros``; exact halves go to the even multiple.

    Integer arithmetic throughout, so no value moves across a bucket edge
    through floating-point error.
    """
    m = _col(micros)
    w = F.lit(int(width_micros)).cast("long")
    r = F.pmod(m, w)
    q = ((m - r) / w).cast("long")
    up = (r * 2 > w) | ((r * 2 == w) & (F.pmod(q, F.lit(2)) == 1))
    return (q + F.when(up, 1).otherwise(0)) * w


def round_timestamp(ts, width_seconds: float) -> Column:
    """Timestamp rounded to the nearest multiple of ``width_seconds`` since the epoch."""
    width = int(round(width_seconds * MICROS_PER_SECOND))
    return F.timestamp_micros(round_micros(F.unix_micros(_col(ts)), width))


def floor_timestamp(ts, width_seconds: float) -> Column:
    """Timestamp floored to a multiple of ``width_seconds`` since the epoch."""
    width = int(round(width_seconds * MICROS_PER_SECOND))
    m = F.unix_micros(_col(ts))
    return F.timestamp_micros(m - F.pmod(m, F.lit(width).cast("long")))


def parse_iso_timestamp(text) -> Column:
    """ISO-8601 text with 'Z' or a numeric offset (+02:00, +0200 or +02) to a UTC timestamp.

    Fractional seconds are kept to the microsecond. NULL when the text does not parse.
    """
    c = F.regexp_replace(F.trim(_col(text)), r"(\.[0-9]{6})[0-9]+", "$1")
    c = F.regexp_replace(c, r"(:[0-9]{2}(?:\.[0-9]+)?[+-][0-9]{2})(?::?([0-9]{2}))?$", "$1:$2")
    c = F.regexp_replace(c, ":$", ":00")
    return F.coalesce(
        F.try_to_timestamp(c, F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSS][.SSSSS][.SSSS][.SSS][.SS][.S]XXX")),
        F.try_to_timestamp(c, F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSS][.SSSSS][.SSSS][.SSS][.SS][.S]")),
    )
