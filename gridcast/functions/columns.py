"""Scalar column expressions.

Everything here returns a :class:`pyspark.sql.Column` built from Spark's own
functions, so expressions stay inside whole-stage code generation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = dt.datetime(1970, 1, 1)


def ts_literal(value) -> Column:
    """A TIMESTAMP_NTZ literal from a ``datetime`` or ``'YYYY-MM-DD[ HH:MM[:SS]]'`` text."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    elif isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    return F.lit(value).cast("timestamp_ntz")


def as_datetime(value) -> dt.datetime:
    if isinstance(value, str):
        return dt.datetime.fromisoformat(value)
    if isinstance(value, dt.datetime):
        return value
    return dt.datetime(value.year, value.month, value.day)


def round_half_up(col, digits: int) -> Column:
    """Round half up at ``digits`` decimals: ``floor(x * 10^d + 0.5) / 10^d``.

    Spark's ``round`` and ``bround`` disagree with other engines on binary
    ties; this form gives the same answer everywhere it is written.
    """
    c = F.col(col) if isinstance(col, str) else col
    scale = float(10 ** digits)
    return F.floor(c * F.lit(scale) + F.lit(0.5)) / F.lit(scale)


def nan_to_null(col) -> Column:
    """Map NaN to NULL so that aggregates skip it and comparisons stay false."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def is_number(col) -> Column:
    """True when a double is neither NULL nor NaN."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNotNull() & ~F.isnan(c)


def floor_to_bucket(col, minutes: int = 15) -> Column:
    """Floor a TIMESTAMP_NTZ to the start of its ``minutes``-wide bucket (aligned to midnight).

    Plain interval arithmetic: NULL stays NULL (a ``window`` expression would drop the row),
    and no session time zone is involved.  ``minutes`` must divide a day.
    """
    c = F.col(col) if isinstance(col, str) else col
    offset = (F.hour(c) * 60 + F.minute(c)) % F.lit(minutes)
    return c - F.make_dt_interval(F.lit(0), F.lit(0), offset, F.extract(F.lit("SECOND"), c))


def calendar_columns(time_col: str = "timestamp", bucket_minutes: int = 15) -> list[Column]:
    """Hour, minute, weekday (Monday 0), weekend flag and slot of day, as ints."""
    t = F.col(time_col)
    hour = F.hour(t)
    minute = F.minute(t)
    dow = F.weekday(t)
    return [
        hour.cast("int").alias("hour"),
        minute.cast("int").alias("minute"),
        dow.cast("int").alias("dayofweek"),
        F.when(dow >= 5, 1).otherwise(0).cast("int").alias("is_weekend"),
        ((hour * 60 + minute) / F.lit(bucket_minutes)).cast("int").alias("time_slot_of_day"),
    ]


def slot_of_day(col, bucket_minutes: int = 15) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return ((F.hour(c) * 60 + F.minute(c)) / F.lit(bucket_minutes)).cast("int")


def ntz_to_instant(col) -> Column:
    """TIMESTAMP_NTZ -> TIMESTAMP read as UTC, independent of the session time zone.

    Watermarks need TIMESTAMP; the shift is an exact interval, so no zone rule applies.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.timestamp_seconds(F.lit(0)) + (c - F.lit(_EPOCH).cast("timestamp_ntz"))


def instant_to_ntz(col) -> Column:
    """Inverse of :func:`ntz_to_instant`."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lit(_EPOCH).cast("timestamp_ntz") + (c - F.timestamp_seconds(F.lit(0)))


# Accepted request time layouts: date and time with seconds (space or 'T'), or without seconds.
_TIME_LAYOUTS = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z",
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\z",
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}\z",
)


def trim_blanks(col) -> Column:
    """Strip leading and trailing blanks (spaces and tabs)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, r"^[ \t]+|[ \t]+\z", "")


def parse_request_time(col) -> Column:
    """Parse a request time text into TIMESTAMP_NTZ, or NULL when it is not valid.

    Valid after trimming blanks: ``YYYY-MM-DD HH:MM:SS``, ``YYYY-MM-DDTHH:MM:SS`` or
    ``YYYY-MM-DD HH:MM`` with ASCII digits naming a real date and time.  The
    parts are checked with plain comparisons, so nothing throws under ANSI mode
    and nothing depends on the session time zone.
    """
    s = trim_blanks(col)
    shape_ok = s.rlike(_TIME_LAYOUTS[0]) | s.rlike(_TIME_LAYOUTS[1]) | s.rlike(_TIME_LAYOUTS[2])
    y = F.substring(s, 1, 4).try_cast("int")
    mo = F.substring(s, 6, 2).try_cast("int")
    d = F.substring(s, 9, 2).try_cast("int")
    h = F.substring(s, 12, 2).try_cast("int")
    mi = F.substring(s, 15, 2).try_cast("int")
    sec = F.when(F.length(s) == 19, F.substring(s, 18, 2).try_cast("int")).otherwise(F.lit(0))
    month_ok = mo.between(1, 12) & (y >= 1)
    first = F.make_date(
        F.when(month_ok, y).otherwise(F.lit(2000)),
        F.when(month_ok, mo).otherwise(F.lit(1)),
        F.lit(1),
    )
    day_ok = (d >= 1) & (d <= F.dayofmonth(F.last_day(first)))
    time_ok = h.between(0, 23) & mi.between(0, 59) & sec.between(0, 59)
    ok = shape_ok & month_ok & day_ok & time_ok
    return F.when(
        ok,
        F.make_timestamp_ntz(
            F.when(ok, y), F.when(ok, mo), F.when(ok, d), F.when(ok, h), F.when(ok, mi),
            F.when(ok, sec).cast("decimal(16,6)"),
        ),
    )
