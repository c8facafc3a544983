"""Time expressions that give the same answer in every session time zone.

Spark converts between instants (``TIMESTAMP``) and wall-clock values
(``TIMESTAMP_NTZ``) through the session zone. These helpers avoid that:
instants are turned into UTC wall clock by microsecond arithmetic, and other
zones are reached with ``convert_timezone`` from an explicit ``'UTC'`` source.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _strict(text: Column, parsed: Column, what: str) -> Column:
    """``parsed``, but stop the job when non-NULL text does not parse, whatever the ANSI setting."""
    bad = F.concat(F.lit(f"malformed {what}: "), text.cast("string"))
    return F.when(text.isNotNull() & parsed.isNull(), F.raise_error(bad)).otherwise(parsed)


def parse_instant(text: Column | str) -> Column:
    """ISO-8601 text to an instant, honouring ``Z`` or ``+hh:mm`` offsets.

    Strict: malformed text stops the job rather than turning into NULL.
    NULL stays NULL.
    """
    t = _col(text)
    return _strict(t, t.try_cast("timestamp"), "timestamp")


def utc_wall_clock(instant: Column | str) -> Column:
    """An instant shown as UTC wall-clock time (``TIMESTAMP_NTZ``)."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(_col(instant)), F.expr(_EPOCH_NTZ))


def wall_clock_in(instant: Column | str, zone: str) -> Column:
    """An instant as wall-clock time in ``zone`` (``TIMESTAMP_NTZ``)."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_wall_clock(instant))


def parse_wall_clock(text: Column | str) -> Column:
    """``YYYY-MM-DD HH:MM:SS`` text with no zone to ``TIMESTAMP_NTZ``; strict, as ``parse_instant``."""
    t = _col(text)
    return _strict(t, t.try_cast("timestamp_ntz"), "wall-clock time")


def minute_index(wall: Column | str) -> Column:
    """Minutes since 1970-01-01 00:00 of a wall-clock value, seconds dropped."""
    w = _col(wall)
    days = F.datediff(F.to_date(w), F.lit("1970-01-01").cast("date")).cast("bigint")
    return days * 1440 + F.hour(w) * 60 + F.minute(w)


def minute_boundaries_between(start: Column | str, end: Column | str) -> Column:
    """Minute boundaries crossed from ``start`` to ``end``.

    Both ends are truncated to the minute first, so 10:00:59 to 10:01:01
    counts as 1 even though only two seconds pass.
    """
    return minute_index(end) - minute_index(start)


def epoch_seconds_ntz(wall: Column | str) -> Column:
    """Seconds since 1970-01-01 00:00 of a wall-clock value, as double."""
    w = _col(wall)
    days = F.datediff(F.to_date(w), F.lit("1970-01-01").cast("date")).cast("double")
    return (
        days * 86400.0
        + F.hour(w) * 3600.0
        + F.minute(w) * 60.0
        + F.date_part(F.lit("SECOND"), w).cast("double")
    )


def whole_minutes_between(start: Column | str, end: Column | str) -> Column:
    """Whole minutes elapsed from ``start`` to ``end``, rounded down."""
    return F.floor((epoch_seconds_ntz(end) - epoch_seconds_ntz(start)) / 60.0).cast("bigint")


def shift_hours(wall: Column | str, hours: int) -> Column:
    """Wall-clock value moved by a whole number of hours (negative moves back)."""
    return _col(wall) + F.make_dt_interval(F.lit(0), F.lit(hours))
