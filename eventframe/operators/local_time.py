"""Wall-clock times recorded with an IANA zone name.

A zone-free ``TIMESTAMP_NTZ`` is the wall clock a device showed.  Turning it
into an instant needs the device's zone: the instant at which clocks in that
zone show the wall time.  Java's rules decide the edge cases: a wall time
skipped by a daylight-saving jump moves forward by the length of the jump, and
one that occurs twice takes the earlier offset.
"""

from __future__ import annotations

import zoneinfo
from functools import lru_cache

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from eventframe.functions.timeparse import micros


@lru_cache(maxsize=1)
def known_zones() -> tuple[str, ...]:
    """Region ids of the IANA time zone database that Java can convert too (plus ``UTC``), exact case."""
    java = SparkSession.active().sparkContext._jvm.java.time.ZoneId.getAvailableZoneIds()
    return tuple(sorted(zoneinfo.available_timezones() & set(java) | {"UTC"}))


def wall_clock_to_instant(local_time: Column | str, zone: Column | str) -> Column:
    """The UTC instant of ``local_time`` in ``zone``; NULL for NULL input or an unknown zone.

    ``zone`` must be a region id of the time zone database, matched with its
    case; anything else gives NULL rather than failing the job.  The
    conversion never consults the session time zone: ``convert_timezone``
    maps the wall clock to UTC wall clock, which is then read as an instant.
    """
    lt = F.col(local_time) if isinstance(local_time, str) else local_time
    z = F.col(zone) if isinstance(zone, str) else zone
    utc_wall = F.convert_timezone(z, F.lit("UTC"), lt)
    instant = F.timestamp_micros(micros(utc_wall, zone_free=True))
    return F.when(lt.isNotNull() & z.isin(*known_zones()), instant)
