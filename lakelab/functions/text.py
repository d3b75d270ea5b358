"""Text expressions: ratings, hour stamps in paths, word splitting, log lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A rating is the first ASCII number (digits, optionally a decimal part)
# immediately followed by "/10". There is no end boundary: "5/100" reads as 5.
RATING_PATTERN = r"([0-9]+(\.[0-9]+)?)/10"

# The hour stamp of an hourly dump: eight digits, a dash, two digits.
HOUR_STAMP_PATTERN = r"([0-9]{8}-[0-9]{2})"

# Word separators: runs of ASCII punctuation and ASCII whitespace. Java's
# \p{Punct} is exactly the 32 ASCII punctuation characters and \s is
# [ \t\n\x0B\f\r], so every other character (accents, CJK, emoji, non-ASCII
# spaces) stays inside words.
WORD_SEPARATORS = r"[\p{Punct}\s]+"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def extract_rating(text) -> Column:
    """The first ``<number>/10`` rating in ``text`` as a double, NULL when absent."""
    return F.regexp_extract(_col(text), RATING_PATTERN, 1).try_cast("double")


def hour_stamp(path) -> Column:
    """The first ``YYYYMMDD-HH`` anywhere in ``path`` as text, NULL when there is none."""
    return F.nullif(F.regexp_extract(_col(path), HOUR_STAMP_PATTERN, 1), F.lit(""))


def hour_timestamp(path) -> Column:
    """The hour stamp of ``path`` as the UTC timestamp at the start of that hour.

    NULL when the path has no stamp or the digits are not a valid date and hour.
    """
    return F.try_to_timestamp(hour_stamp(path), F.lit("yyyyMMdd-HH"))


def words(text) -> Column:
    """Lower-cased words of ``text`` as an array, empty strings removed.

    Every letter is lower-cased by itself: a final sigma is an ordinary one, and a dotted I one letter.
    """
    parts = F.split(F.lower(F.translate(_col(text), "\u0130\u03a3", "i\u03c3")), WORD_SEPARATORS)
    return F.filter(parts, lambda w: w != F.lit(""))


def percent_decoded(text) -> Column:
    """``text`` with every ``%`` and two hex digits replaced by that byte, read as UTF-8, once only.

    A text with another ``%``, or whose bytes are not valid UTF-8, stays as it is.
    """
    text = _col(text)
    # The hex digits of the whole result: those of the escapes themselves, and of all bytes between them.
    parts = F.split(text, "%")
    bytes_ = F.unhex(F.concat(F.hex(F.encode(F.element_at(parts, 1), "UTF-8")), F.array_join(F.transform(
        F.slice(parts, 2, F.size(parts)), lambda p: F.concat(F.substring(p, 1, 2), F.hex(F.encode(p.substr(F.lit(3), F.length(p)), "UTF-8")))), "")))
    escaped = text.contains("%") & ~text.rlike("%(?![0-9A-Fa-f]{2})")
    return F.when(escaped, F.coalesce(F.try_validate_utf8(bytes_.cast("string")), text)).otherwise(text)
