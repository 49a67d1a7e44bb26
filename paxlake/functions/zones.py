"""Airport time zone resolution, and local time, weekday and season expressions."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from paxlake.functions.times import to_utc_ntz
from paxlake.schema import HOME_ZONE

MAX_OFFSET_HOURS = 18
SEASONS = ("Winter", "Spring", "Summer", "Autumn")

# IANA IDs missing from Java's zone list, mapped to supported equivalents.
_LEGACY_ZONES = {
    "EST": "-05:00",
    "GMT+0": "GMT",
    "GMT-0": "GMT",
    "HST": "-10:00",
    "MST": "-07:00",
    "ROC": "Asia/Taipei",
}


@cache
def zone_ids() -> tuple[str, ...]:
    """Return the IANA time zone IDs this JVM supports. Any other name would fail the whole Spark job."""
    jvm_ids = (
        SparkSession.active()._jvm.java.time.ZoneId.getAvailableZoneIds().toString()
    )
    iana_ids = [
        name
        for name in jvm_ids.strip("[]").split(", ")
        if not name.startswith("SystemV/")
    ]
    return tuple(sorted({*iana_ids, *_LEGACY_ZONES}))


def zone_source(name: Column, offset: Column) -> Column:
    """Return the source of an airport's time zone: ``name`` if valid, else ``offset`` if valid, else ``default``."""
    valid_ids = F.split(F.lit(" ".join(zone_ids())), " ")
    return (
        F.when(F.array_contains(valid_ids, name), "name")
        .when(offset.between(-MAX_OFFSET_HOURS, MAX_OFFSET_HOURS), "offset")
        .otherwise("default")
    )


def resolve_zone(name: Column, offset: Column, default: str = HOME_ZONE) -> Column:
    """Return a time zone ID that Spark accepts, even for invalid airport data; see :func:`zone_source`.

    Validating a name scans the full zone list, so apply this to the airport lookup table before any join.
    """
    source = zone_source(name, offset)
    legacy_mappings = [
        F.when(name == legacy_id, replacement)
        for legacy_id, replacement in _LEGACY_ZONES.items()
    ]
    minutes = F.round(F.abs(offset) * 60).try_cast("int")
    sign = F.when(offset < 0, "-").otherwise("+")
    return (
        F.when(source == "name", F.coalesce(*legacy_mappings, name))
        .when(
            source == "offset",
            F.format_string("%s%02d:%02d", sign, F.floor(minutes / 60), minutes % 60),
        )
        .otherwise(default)
    )


def to_local_time(timestamp: Column | str, zone: Column) -> Column:
    """Convert a timestamp to wall-clock time in ``zone``, as a ``timestamp_ntz``."""
    return to_utc_ntz(F.from_utc_timestamp(timestamp, zone))


def day_of_week(local_time: Column | str) -> Column:
    """Return the weekday of a wall-clock time, from 1 for Sunday to 7 for Saturday."""
    return F.dayofweek(local_time)


def season(local_time: Column | str) -> Column:
    """Return the northern meteorological season of a wall-clock time; winter is December to February."""
    return F.get(
        F.lit(list(SEASONS)), F.floor(F.month(local_time) % 12 / 3).cast("int")
    )
