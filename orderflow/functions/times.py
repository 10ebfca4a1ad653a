"""Column functions for the packed dates and times found in the change records and event log.

All of them are built-in expressions, so they stay inside whole-stage code generation.
Time arithmetic is done on epoch microseconds, which makes it exact and independent of the
session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def event_timestamp(event_date, event_time) -> Column:
    """Join an event date and time into a UTC timestamp.

    The date is ``yyyyMMdd`` or ``yyyy-MM-dd``; the time is ``HH:MM:SS`` or a digit string
    ``HHMMSS`` whose leading zeros may be missing. Null when either part is null, malformed or
    names an impossible date or time (month 0, hour 25, minute 60).
    """
    d, t = _c(event_date), _c(event_time)
    date8 = (F.when(d.rlike(r"^\d{8}$"), d)
             .when(d.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.regexp_replace(d, "-", "")))
    time6 = (F.when(t.rlike(r"^\d{1,6}$"), F.lpad(t, 6, "0"))
             .when(t.rlike(r"^\d{2}:\d{2}:\d{2}$"), F.regexp_replace(t, ":", "")))
    return F.try_to_timestamp(F.concat(date8, time6), F.lit("yyyyMMddHHmmss"))


def decode_packed_date(packed) -> Column:
    """Decode an ``MMDDYYYY`` integer whose leading zero was lost (3012026 is 2026-03-01).

    Null when null, negative, longer than eight digits or not a real date.
    """
    p = _c(packed)
    ok = p.isNotNull() & (p >= 0) & (p <= 99_999_999)
    return F.when(ok, F.try_to_date(F.lpad(p.cast("string"), 8, "0"), "MMddyyyy"))


def decode_order_date(packed) -> Column:
    """Decode an order date packed in either form the order system writes, told apart by length.

    Seven or eight digits are ``MMDDYYYY``, up to five are ``yyDDD``: a year from 2000 and the day of the year
    (26060 is 2026-03-01). Leading zeros may be lost. Null for anything else and for impossible dates.
    """
    p = _c(packed)
    year, day = 2000 + F.floor(p / 1000), p % 1000
    date = F.date_add(F.make_date(year.cast("int"), F.lit(1), F.lit(1)), (day - 1).cast("int"))
    return (F.when((p >= 1_000_000) & (p <= 99_999_999), decode_packed_date(p))
            .when((p >= 0) & (p <= 99_999) & (day >= 1) & (F.year(date) == year), date))


def micros(ts) -> Column:
    """Epoch microseconds of a timestamp."""
    return F.unix_micros(_c(ts))


def elapsed_micros(start, end) -> Column:
    """``end - start`` in microseconds (null if either is null)."""
    return micros(end) - micros(start)


def floor_to_seconds(ts, seconds: int) -> Column:
    """Floor a timestamp to a multiple of ``seconds`` since 1970-01-01 UTC."""
    width = seconds * MICROS_PER_SECOND
    m = micros(ts)
    return F.timestamp_micros(m - F.pmod(m, F.lit(width)))


def five_minute_bucket(ts) -> Column:
    """Timestamp floored to a 5-minute multiple since the epoch."""
    return floor_to_seconds(ts, 300)


def minute_of(ts) -> Column:
    """Timestamp floored to the minute."""
    return floor_to_seconds(ts, 60)


def utc_date(ts) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session zone."""
    return F.date_from_unix_date(F.floor(micros(ts) / MICROS_PER_DAY).cast("int"))


def utc_hour(ts) -> Column:
    """Hour of day (0-23) of a timestamp in UTC."""
    return F.floor(F.pmod(micros(ts), F.lit(MICROS_PER_DAY)) / (3600 * MICROS_PER_SECOND)).cast("int")


def whole_minutes(start, end) -> Column:
    """Whole minutes from ``start`` to ``end``, truncated toward zero."""
    d = elapsed_micros(start, end)
    return (F.signum(d) * F.floor(F.abs(d) / MICROS_PER_MINUTE)).cast("bigint")


def whole_hours(start, end) -> Column:
    """Whole hours from ``start`` to ``end``, truncated toward zero (negative if end is earlier)."""
    d = elapsed_micros(start, end)
    return (F.signum(d) * F.floor(F.abs(d) / (60 * MICROS_PER_MINUTE))).cast("bigint")


def plus_minutes(ts, minutes) -> Column:
    """Timestamp plus a number of minutes."""
    return F.timestamp_micros(micros(ts) + _c(minutes).cast("bigint") * MICROS_PER_MINUTE)


def format_utc(ts, pattern: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Format a timestamp as UTC wall-clock text (the jobs run with a UTC session zone)."""
    return F.date_format(_c(ts), pattern)


def parse_iso_timestamp(text) -> Column:
    """ISO 8601 text (with zone, e.g. ``2026-03-31T18:40:01.871Z``) to a timestamp; null if not."""
    t = _c(text)
    return F.when(t.rlike(r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}"), F.try_to_timestamp(t))


def epoch_or_iso_timestamp(text) -> Column:
    """A time given as ISO 8601 text, epoch seconds or epoch milliseconds.

    Digit strings at or above 10^11 are milliseconds, smaller ones seconds.
    """
    t = F.trim(_c(text))
    number = F.when(t.rlike(r"^\d{1,20}(\.\d+)?$"), t.try_cast("decimal(38,6)"))
    from_number = (F.when(number >= F.lit(100_000_000_000),
                          F.timestamp_micros((number * 1000).try_cast("bigint")))
                   .otherwise(F.timestamp_micros((number * MICROS_PER_SECOND).try_cast("bigint"))))
    return F.when(number.isNotNull(), from_number).otherwise(parse_iso_timestamp(t))
