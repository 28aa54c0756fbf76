"""Parsing date text and whole-day arithmetic on zone-less timestamps."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000

# Birth dates: 'yyyy-MM-dd' or 'yyyy-MM-dd HH:mm:ss'.
ISO_DOB_PATTERN = r"^(\d{4})-(\d{2})-(\d{2})(?: (\d{2}):(\d{2}):(\d{2}))?$"
# Birth dates written 'a/b/yyyy': month first, day first only when a > 12.
SLASH_DOB_PATTERN = r"^(\d{1,2})/(\d{1,2})/(\d{4})$"


def ts_literal(value: dt.datetime) -> Column:
    """A zone-less timestamp literal."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def _group(col: Column, pattern: str, idx: int) -> Column:
    return F.regexp_extract(col, pattern, idx)


def _int_group(col: Column, pattern: str, idx: int, default: int | None = None) -> Column:
    text = _group(col, pattern, idx)
    value = F.when(text != "", text.cast("int"))
    return value if default is None else F.coalesce(value, F.lit(default))


def _make_ts(y: Column, mo: Column, d: Column, h: Column, mi: Column, s: Column) -> Column:
    # try_ variant: an impossible date such as 30 February gives NULL instead of failing.
    return F.try_make_timestamp_ntz(y, mo, d, h, mi, s)


# Each accepted stamp layout: a strict shape check and the datetime pattern that reads it.
STAMP_LAYOUTS = (
    (r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}$", "yyyy-MM-dd HH:mm:ss.SSS"),
    (r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$", "yyyy-MM-dd HH:mm:ss"),
    (r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}$", "yyyy-MM-dd'T'HH:mm:ss"),
    (r"^\d{4}-\d{2}-\d{2}$", "yyyy-MM-dd"),
)


def parse_stamp(col: Column) -> Column:
    """Parse creation/change text into ``timestamp_ntz``; anything else is NULL.

    Each value is matched on its own, so layouts may mix within a column.  The
    shape check makes the layouts exact; the parse rejects impossible dates.
    The session time zone is UTC, so the cast keeps the wall-clock time.
    """
    expr = None
    for shape, pattern in STAMP_LAYOUTS:
        parsed = F.try_to_timestamp(col, F.lit(pattern))
        expr = F.when(col.rlike(shape), parsed) if expr is None else expr.when(col.rlike(shape), parsed)
    return expr.cast("timestamp_ntz")


# A full time of day after the date, with up to six decimals and no zone.
EXACT_TIME = r"\A\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?\z"


def parse_exact_time(col: Column) -> Column:
    """Read text as ``timestamp_ntz``; text that is no real date and time is an error.

    Empty text is NULL.  The cast knows no time zone, so a time inside a
    daylight-saving gap is kept as well.
    """
    time = F.when(col.rlike(EXACT_TIME), col.try_cast("timestamp_ntz"))
    refused = F.raise_error(F.concat(F.lit("not a date and time: '"), col, F.lit("'"))).cast("timestamp_ntz")
    return F.when(col.isNull() | (col == ""), F.lit(None).cast("timestamp_ntz")).when(time.isNotNull(), time).otherwise(refused)


def stamp_layout(col: Column) -> Column:
    """Datetime pattern of the stamp layout a text value is written in, or NULL."""
    expr = None
    for shape, pattern in STAMP_LAYOUTS:
        expr = (F.when(col.rlike(shape), F.lit(pattern)) if expr is None
                else expr.when(col.rlike(shape), F.lit(pattern)))
    return expr


def parse_dob(col: Column) -> Column:
    """Parse a birth date written 'yyyy-MM-dd', 'yyyy-MM-dd HH:mm:ss' or 'a/b/yyyy'."""
    iso = _make_ts(
        _int_group(col, ISO_DOB_PATTERN, 1),
        _int_group(col, ISO_DOB_PATTERN, 2),
        _int_group(col, ISO_DOB_PATTERN, 3),
        _int_group(col, ISO_DOB_PATTERN, 4, 0),
        _int_group(col, ISO_DOB_PATTERN, 5, 0),
        _int_group(col, ISO_DOB_PATTERN, 6, 0).cast("decimal(16,6)"),
    )
    a = _int_group(col, SLASH_DOB_PATTERN, 1)
    b = _int_group(col, SLASH_DOB_PATTERN, 2)
    year = _int_group(col, SLASH_DOB_PATTERN, 3)
    day_first = a > 12
    slash = _make_ts(
        year,
        F.when(day_first, b).otherwise(a),
        F.when(day_first, a).otherwise(b),
        F.lit(0), F.lit(0), F.lit(0).cast("decimal(16,6)"),
    )
    return (F.when(col.rlike(ISO_DOB_PATTERN), iso)
             .when(col.rlike(SLASH_DOB_PATTERN), slash)).cast("date")


def whole_days(earlier: Column, later: Column) -> Column:
    """Floor of (later - earlier) in 24-hour periods, as bigint.

    Integer floor division of the microsecond difference: 30.75 days gives
    30 and six hours in the future gives -1.  Calendar days play no part.
    """
    micros = F.timestamp_diff("MICROSECOND", earlier, later)
    day = F.lit(MICROS_PER_DAY)
    return ((micros - F.pmod(micros, day)) / day).cast("bigint")


def age_years(birth: Column, as_of: dt.datetime) -> Column:
    """Completed years at ``as_of``; a 29 February birthday advances on 1 March."""
    before_birthday = (F.lit(as_of.month * 100 + as_of.day)
                       < F.month(birth) * 100 + F.dayofmonth(birth))
    return (F.lit(as_of.year) - F.year(birth) - F.when(before_birthday, 1).otherwise(0)).cast("int")
