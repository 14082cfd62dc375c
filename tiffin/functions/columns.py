"""Scalar column expressions shared by the jobs.

All are built-in Spark expressions, so they stay inside whole-stage code
generation; none of them is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Raw review label spellings, after trimming spaces and lower-casing, that mean liked / not liked.
LIKED_TOKENS = ["yes", "true", "1", "liked"]
NOT_LIKED_TOKENS = ["no", "false", "0", "not liked"]

#: Value written for a missing weather or traffic level.
UNKNOWN = "Unknown"

# ISO local date-time: date, a space or 'T', hours and minutes, optional seconds
# and an optional fraction of a second; no zone.
_ISO_LOCAL_DATE_TIME = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?\z"


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_csv_path(path) -> Column:
    """True for a path whose name ends in '.csv'."""
    return col_(path).endswith(".csv")


def parse_local_timestamp(c) -> Column:
    """Parse ISO local date-time text into timestamp_ntz; anything else gives NULL.

    Day-first dates, hour 24, 'n/a', empty text and NULL never fail the job.
    """
    text = col_(c)
    normalized = F.regexp_replace(text, "T", " ")
    return F.when(text.rlike(_ISO_LOCAL_DATE_TIME), normalized.try_cast("timestamp_ntz"))


def date_key(date_col) -> Column:
    """The date as the integer yyyyMMdd."""
    d = col_(date_col)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def date_of_key(key_col) -> Column:
    """The date that a yyyyMMdd integer stands for."""
    k = col_(key_col)
    return F.make_date((k / 10000).cast("int"), (k % 10000 / 100).cast("int"), k % 100)


def day_name(date_col) -> Column:
    """Full English weekday name, e.g. 'Monday'."""
    return F.date_format(col_(date_col), "EEEE")


def is_weekend(date_col) -> Column:
    """True on Saturday and Sunday (Spark numbers Sunday 1 and Saturday 7)."""
    return F.dayofweek(col_(date_col)).isin(1, 7)


def primary_cuisine(c) -> Column:
    """Text before the first comma, trimmed of spaces; NULL stays NULL."""
    return F.trim(F.substring_index(col_(c), ",", 1))


def clean_text(c) -> Column:
    """Strip leading and trailing spaces (U+0020 only) and lower-case."""
    return F.lower(F.trim(col_(c)))


def parse_liked(c) -> Column:
    """Map a free-form label to 1, 0 or NULL."""
    token = F.lower(F.trim(col_(c).cast("string")))
    return (F.when(token.isin(*LIKED_TOKENS), F.lit(1))
            .when(token.isin(*NOT_LIKED_TOKENS), F.lit(0))
            .otherwise(F.lit(None)).cast("int"))


def round_half_up(c, places: int = 1) -> Column:
    """Round half up (not banker's rounding) to a number of decimal places."""
    return F.round(col_(c), places)


def utc_date(ts) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col_(ts)) / F.lit(86_400_000_000)).cast("int"))


def seeded_hash(seed: str, *cols) -> Column:
    """A repeatable 60-bit hash of the key columns for a named seed.

    The first 15 hex digits of md5('seed:key') read as a bigint. It depends only
    on the row's key, never on partitioning or row order.
    """
    parts = [F.coalesce(col_(c).cast("string"), F.lit("\u0000")) for c in cols]
    text = F.concat_ws(":", F.lit(str(seed)), *parts)
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("bigint")
