"""Enrichment with attributes from the airport directory.

The lookup joins have no broadcast hint. Spark broadcasts the directory if it fits within
``spark.sql.autoBroadcastJoinThreshold``; otherwise it shuffles and splits the hub airport's skewed partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paxlake.functions.zones import (
    day_of_week,
    resolve_zone,
    to_local_time,
    zone_source,
)
from paxlake.schema import EVENT_TIME, HOME_ZONE

ROLE_ATTRIBUTES = ("country", "timezone", "airport_id", "altitude", "city")
COUNTRY = ("country",)

_AIRPORT_COLUMN_BY_ATTRIBUTE = {"timezone": "utc_offset"}


def build_airport_lookup(
    airports: DataFrame, role: str, attributes: Sequence[str] = ROLE_ATTRIBUTES
) -> DataFrame:
    """Build a lookup with one row per IATA code, as ``<role>_airport`` and ``<role>_<attribute>`` columns.

    Duplicate codes resolve to the lowest ``airport_id``, so joining to the lookup never causes fan-out.
    """
    attribute_cols = [
        F.min_by(_AIRPORT_COLUMN_BY_ATTRIBUTE.get(name, name), "airport_id").alias(
            f"{role}_{name}"
        )
        for name in attributes
    ]
    valid_airports = airports.filter(
        F.col("iata").isNotNull() & F.col("airport_id").isNotNull()
    )
    return valid_airports.groupBy(F.col("iata").alias(f"{role}_airport")).agg(
        *attribute_cols
    )


def join_origin(
    df: DataFrame, airports: DataFrame, attributes: Sequence[str] = ROLE_ATTRIBUTES
) -> DataFrame:
    """Add attributes of ``origin_airport``; they are null for a null or unmatched code."""
    return _join_airport_lookup(df, airports, "origin", attributes)


def join_destination(
    df: DataFrame, airports: DataFrame, attributes: Sequence[str] = ROLE_ATTRIBUTES
) -> DataFrame:
    """Add attributes of ``destination_airport``; they are null for a null or unmatched code."""
    return _join_airport_lookup(df, airports, "destination", attributes)


def enrich_flights(
    flights: DataFrame, airports: DataFrame, attributes: Sequence[str] = ROLE_ATTRIBUTES
) -> DataFrame:
    """Add origin and destination airport attributes to every row."""
    return join_destination(
        join_origin(flights, airports, attributes), airports, attributes
    )


def with_time_zones(airports: DataFrame, default: str = HOME_ZONE) -> DataFrame:
    """Add the resolved time ``zone`` and its ``zone_source`` to every airport."""
    zone_name = F.col("zone_name")
    utc_offset = F.col("utc_offset")
    return airports.withColumns(
        {
            "zone": resolve_zone(zone_name, utc_offset, default),
            "zone_source": zone_source(zone_name, utc_offset),
        }
    )


def join_origin_zone(
    df: DataFrame, airports: DataFrame, default: str = HOME_ZONE
) -> DataFrame:
    """Add ``origin_zone`` and ``origin_zone_source``, which are never null."""
    joined = join_origin(
        df, with_time_zones(airports, default), ("zone", "zone_source")
    )
    return joined.fillna({"origin_zone": default, "origin_zone_source": "default"})


def local_event_times(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Return the local time and day of week of each booking event at each of its origin airports."""
    events = (
        flights.filter(F.col(EVENT_TIME).isNotNull())
        .select("origin_airport", EVENT_TIME)
        .distinct()
    )
    local_events = join_origin_zone(events, airports).select(
        *events.columns,
        F.col("origin_zone_source").alias("zone_source"),
        to_local_time(EVENT_TIME, F.col("origin_zone")).alias("local_datetime"),
    )
    return local_events.withColumn("day_of_week", day_of_week("local_datetime"))


def _join_airport_lookup(
    df: DataFrame, airports: DataFrame, role: str, attributes: Sequence[str]
) -> DataFrame:
    joined = df.join(
        build_airport_lookup(airports, role, attributes), f"{role}_airport", "left"
    )
    return joined.select(*df.columns, *(f"{role}_{name}" for name in attributes))
