"""Clock and time-zone helpers for HHMM integers and local wall-clock texts."""

from __future__ import annotations

import zoneinfo

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Zone names, for sessions whose JVM can't be asked; offsets such as "+05:00" aren't among them.
VALID_ZONES = sorted(zoneinfo.available_timezones() - {"Factory", "localtime", "posixrules"} | {"UTC"})


def known_zones(spark=None) -> list[str]:
    """The zone names that the session's JVM knows; others would make Spark fail."""
    jvm = getattr(spark, "_jvm", None) if spark is not None else None
    return VALID_ZONES if jvm is None else sorted(jvm.java.time.ZoneId.getAvailableZoneIds())


def valid_zone(zone: Column, zones: list[str] | None = None) -> Column:
    """The zone name when it is a known IANA zone, else NULL."""
    return F.when(zone.isin(zones or VALID_ZONES), zone)


def hhmm_to_hour(hhmm: Column) -> Column:
    """Hour of an HHMM clock by truncating division: 5 -> 0, 1459 -> 14, 2400 -> 24."""
    return F.floor(hhmm / 100).cast("int")


def hhmm_to_minutes(hhmm: Column) -> Column:
    """Minutes since midnight of an HHMM clock; 2400 gives 1440."""
    return (F.floor(hhmm / 100) * 60 + F.pmod(hhmm, F.lit(100))).cast("int")


def elapsed_minutes(dep_hhmm: Column, arr_hhmm: Column) -> Column:
    """Minutes from one HHMM clock to another, plus 1440 when the arrival clock is earlier."""
    diff = hhmm_to_minutes(arr_hhmm) - hhmm_to_minutes(dep_hhmm)
    return F.when(diff < 0, diff + 1440).otherwise(diff)


def wall_clock(text: Column) -> Column:
    """The wall-clock time written in an ISO text, ignoring any offset; junk gives NULL.

    The result is a session-zone timestamp whose fields are the written ones, so the
    session must run in UTC (see ``delaycast.session.use_utc``).
    """
    head = F.regexp_extract(F.trim(text), r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})", 0)
    return F.try_to_timestamp(F.regexp_replace(head, "T", " "), F.lit("yyyy-MM-dd HH:mm:ss"))


def to_hhmm(ts: Column) -> Column:
    """HHMM integer of a timestamp's clock."""
    return (F.hour(ts) * 100 + F.minute(ts)).cast("int")


def local_to_utc(text: Column, zone: Column, zones: list[str] | None = None) -> Column:
    """Read ``text`` as wall-clock time in ``zone`` and return the UTC instant.

    Bad text or an unknown zone gives NULL.
    """
    wall = wall_clock(text)
    good_zone = valid_zone(zone, zones)
    return F.when(wall.isNotNull() & good_zone.isNotNull(),
                  F.to_utc_timestamp(wall, F.coalesce(good_zone, F.lit("UTC"))))


def valid_hhmm(text: Column) -> Column:
    """An HHMM integer 0-2400 with minutes below 60 written as digits, else NULL."""
    t = F.trim(text)
    value = F.when(t.rlike(r"^\d{1,4}$"), t.cast("int"))
    return F.when((value <= 2400) & (F.pmod(value, F.lit(100)) < 60), value)
