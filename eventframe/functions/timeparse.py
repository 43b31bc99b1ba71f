"""Strict parsing of event-time text and zone-free time arithmetic.

Every job in the library reads event times the same way: the text, with
surrounding white space removed, must read ``YYYY-MM-DD HH:MM:SS`` with an
optional 1 to 6 digit fraction and either a space or ``T`` between date and
time, and it must name a real calendar date and time.  Anything else parses to
NULL instead of failing the job.  Times are read as UTC whatever the session
time zone is.

All helpers return Catalyst expressions, so parsing runs inside whole-stage
code generation next to the scan.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shape of a valid event time, surrounding white space allowed.  Group 1 is the
# time without that white space.  Hours, minutes and seconds are range-checked
# here; the month and day are checked by the cast, which rejects dates such as
# February 30.
EVENT_TIME_PATTERN = (
    r"^\s*(\d{4}-\d{2}-\d{2}[ T](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?)\s*$"
)

MICROS_PER_SECOND = 1_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_utc_time(text: Column | str) -> Column:
    """Parse event-time text as a UTC ``TIMESTAMP``; NULL when invalid.

    One regular-expression pass strips the white space and checks the shape;
    a ``Z`` suffix pins the cast to UTC so the session time zone never
    matters.  A string that does not match extracts as ``''`` and the cast of
    ``'Z'`` yields NULL.
    """
    core = F.regexp_extract(_col(text), EVENT_TIME_PATTERN, 1)
    return F.concat(core, F.lit("Z")).try_cast("timestamp")


def micros(ts: Column | str, zone_free: bool = False) -> Column:
    """Microseconds since 1970-01-01 00:00, as a BIGINT.

    For a ``TIMESTAMP`` this is the instant since the UTC epoch.  For a
    ``TIMESTAMP_NTZ`` (``zone_free=True``) it is the wall-clock distance from
    the zone-free epoch: the wall-clock fields are rebuilt as a UTC instant,
    because ``timestamp_diff`` and casts would pass through the session zone
    and shift wall times that fall in a daylight-saving gap there.
    """
    c = _col(ts)
    if zone_free:
        as_utc = F.make_timestamp(
            F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.minute(c), F.date_part(F.lit("SECOND"), c), F.lit("UTC")
        )
        return F.unix_micros(as_utc)
    return F.unix_micros(c)


def from_micros(us: Column | str, zone_free: bool = False) -> Column:
    """Inverse of :func:`micros`; the zone-free form is built from its fields."""
    u = _col(us)
    if not zone_free:
        return F.timestamp_micros(u)
    day_us = 86_400 * MICROS_PER_SECOND
    days = F.floor(u / F.lit(day_us))
    rest = u - days * F.lit(day_us)
    date = F.date_from_unix_date(days.cast("int"))
    seconds = (F.pmod(rest, F.lit(60 * MICROS_PER_SECOND)) / F.lit(MICROS_PER_SECOND)).cast("decimal(8,6)")
    return F.make_timestamp_ntz(
        F.year(date),
        F.month(date),
        F.dayofmonth(date),
        F.floor(rest / F.lit(3600 * MICROS_PER_SECOND)).cast("int"),
        F.pmod(F.floor(rest / F.lit(60 * MICROS_PER_SECOND)), F.lit(60)).cast("int"),
        seconds,
    )


def floor_to(ts: Column | str, seconds: int, zone_free: bool = False) -> Column:
    """Start of the epoch-aligned bucket of ``seconds`` holding ``ts``.

    Used for UTC hours and days of instants and for wall-clock hours of
    zone-free times; unlike ``date_trunc`` it never consults the session zone.
    """
    width = seconds * MICROS_PER_SECOND
    us = micros(ts, zone_free)
    return from_micros(us - F.pmod(us, F.lit(width)), zone_free)


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of an instant, independent of the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / (86_400 * MICROS_PER_SECOND)).cast("int"))


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """``later - earlier`` in seconds, as a DOUBLE with microsecond precision."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(float(MICROS_PER_SECOND))
