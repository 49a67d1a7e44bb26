"""Connections, journeys and overlapping bookings, derived from each customer's confirmed legs in departure order.

Shared customer ids, such as an agency's, are treated like any other. They can cause heavy data skew,
so every scan goes through :func:`paxlake.operators.ordered.apply_ordered_scan`.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paxlake.functions.times import DAY, HOUR, MINUTE, elapsed_time
from paxlake.operators.filters import filter_valid_flight_times
from paxlake.operators.ordered import Scan, apply_ordered_scan, latest, total
from paxlake.operators.versions import get_customer_legs
from paxlake.schema import LEG, PASSENGER_LEG, ROUTE, Silver

MAX_LAYOVER = DAY
TIGHT_LAYOVER = HOUR

_LEG_SORT_COLUMNS = ("departure", *ROUTE)


def hub_connections(
    silver: Silver,
    max_layover: timedelta = MAX_LAYOVER,
    tight_layover: timedelta = TIGHT_LAYOVER,
) -> DataFrame:
    """Count total, tight and interline passenger connections per airport, with the mean layover."""
    legs = _get_flown_legs(silver, "operating_airline")
    flagged_legs = apply_ordered_scan(
        legs, ["crid"], lambda df, scan: _flag_connections(df, scan, max_layover)
    )
    layover = F.col("layover_minutes")
    is_interline = F.col("operating_airline") != F.col("previous.operating_airline")
    by_hub = flagged_legs.filter("connects").groupBy(
        F.col("origin_airport").alias("airport")
    )
    return by_hub.agg(
        F.count("*").alias("num_connections"),
        F.count_if(layover < tight_layover / MINUTE).alias("num_tight"),
        F.count_if(is_interline).alias("num_interline"),
        F.avg(layover).alias("avg_layover_minutes"),
    )


def build_journeys(silver: Silver, max_layover: timedelta = MAX_LAYOVER) -> DataFrame:
    """Sessionize each customer's connecting legs into one row per journey, from true origin to final destination."""

    def sessionize_legs(legs: DataFrame, scan: Scan) -> DataFrame:
        is_journey_start = (~F.col("connects")).cast("int")
        with_journey_counts = scan(
            _flag_connections(legs, scan, max_layover),
            _LEG_SORT_COLUMNS,
            earlier=total(is_journey_start),
        )
        return with_journey_counts.groupBy(
            "crid", (F.col("earlier") + is_journey_start).alias("journey_number")
        ).agg(
            F.min_by("origin_airport", "departure").alias("journey_origin"),
            F.max_by("destination_airport", "departure").alias("journey_destination"),
            F.min("departure").alias("departure"),
            F.max("arrival").alias("arrival"),
            F.count("*").cast("int").alias("num_legs"),
        )

    return apply_ordered_scan(_get_flown_legs(silver), ["crid"], sessionize_legs)


def journey_markets(silver: Silver, max_layover: timedelta = MAX_LAYOVER) -> DataFrame:
    """Aggregate journeys by origin-destination (O&D) market."""
    by_market = build_journeys(silver, max_layover).groupBy(
        "journey_origin", "journey_destination"
    )
    return by_market.agg(
        F.count("*").alias("num_journeys"),
        F.count_if(F.col("num_legs") == 1).alias("num_direct"),
        F.max("num_legs").alias("max_legs"),
        F.avg(elapsed_time("departure", "arrival", HOUR)).alias("avg_hours"),
    )


def overlapping_bookings(silver: Silver) -> DataFrame:
    """Return confirmed legs that overlap other confirmed legs of the same customer, with the overlap count.

    Uses a sweep line to avoid a self-join. A leg's overlap count is the number of takeoffs before its landing,
    minus its own, minus the landings at or before its takeoff. One pass over the events yields both counts.
    """
    is_takeoff = F.col("is_takeoff")
    takeoff = F.struct(F.col("departure").alias("at"), F.lit(True).alias("is_takeoff"))
    landing = F.struct(F.col("arrival").alias("at"), F.lit(False).alias("is_takeoff"))
    legs = filter_valid_flight_times(get_customer_legs(silver, "arrival_date"))
    events = legs.select(
        *PASSENGER_LEG, "arrival_date", F.inline(F.array(takeoff, landing))
    )

    def count_overlaps(df: DataFrame, scan: Scan) -> DataFrame:
        # Landings sort before takeoffs at the same timestamp, so back-to-back legs do not overlap.
        running_counts = scan(
            df,
            ["at", "is_takeoff", *LEG],
            takeoffs=total(is_takeoff.cast("int")),
            landings=total((~is_takeoff).cast("int")),
        )
        overlap_term = F.when(is_takeoff, -F.col("landings")).otherwise(
            F.col("takeoffs") - 1
        )
        return running_counts.groupBy(*PASSENGER_LEG, "arrival_date").agg(
            F.sum(overlap_term).alias("num_overlaps")
        )

    return apply_ordered_scan(events, ["crid"], count_overlaps).filter(
        F.col("num_overlaps") > 0
    )


def _get_flown_legs(silver: Silver, *columns: str) -> DataFrame:
    legs = filter_valid_flight_times(
        get_customer_legs(silver, "arrival_date", *columns).dropna(subset=ROUTE)
    )
    return legs.select("crid", *ROUTE, "departure", "arrival", *columns)


def _flag_connections(legs: DataFrame, scan: Scan, max_layover: timedelta) -> DataFrame:
    """Add the ``previous`` leg, ``layover_minutes`` and a ``connects`` flag marking connections from that leg."""
    with_previous = scan(
        legs,
        _LEG_SORT_COLUMNS,
        previous=latest(F.struct(*legs.drop("crid", "departure").columns)),
    )
    layover = elapsed_time("previous.arrival", "departure", MINUTE)
    is_connection = (
        (F.col("origin_airport") == F.col("previous.destination_airport"))
        & (F.col("destination_airport") != F.col("previous.origin_airport"))
        & layover.between(0, max_layover / MINUTE)
    )
    return with_previous.withColumns(
        {"layover_minutes": layover, "connects": is_connection.eqNullSafe(True)}
    )
