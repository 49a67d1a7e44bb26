"""Detection of stale, retimed and rebooked legs.

The feed does not link an old leg to its replacement: a retimed flight simply appears with its new
departure time, and a passenger who changes to another day cancels one leg and books another.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paxlake.functions.times import DAY, HOUR, MINUTE, elapsed_time, utc_date
from paxlake.functions.values import (
    has_envelope_key,
    has_plausible_age,
    has_status,
    has_customer_id,
    is_non_empty,
)
from paxlake.operators.dedupe import dedupe_by_key
from paxlake.operators.filters import filter_valid_departure
from paxlake.operators.joins import join_summary, filter_by_keys
from paxlake.operators.ordered import Scan, apply_ordered_scan, latest
from paxlake.operators.skew import measure_skew
from paxlake.operators.versions import get_confirmed_legs, newest, versions
from paxlake.schema import (
    CANCELLED,
    ENVELOPE_KEY,
    EVENT_TIME,
    LEG,
    PASSENGER_LEG,
    ROUTE,
    STATUSES,
    Silver,
)
from paxlake.sources.scratch import materialize

REBOOKING_PERIOD = 7 * DAY
# Maximum difference in years between one person's reported ages, after allowing for the time between bookings.
MAX_AGE_SPREAD = 3


def find_stale_legs(silver: Silver) -> DataFrame:
    """Return passenger-legs that are still confirmed but missing from the passenger's latest envelope."""
    stale_legs = _find_stale_passenger_legs(silver, _get_confirmed_legs(silver))
    return stale_legs.select(
        *PASSENGER_LEG,
        "uci",
        "confirmed_at",
        F.col(EVENT_TIME).alias("last_envelope_at"),
    )


def find_retimed_legs(silver: Silver) -> DataFrame:
    """Return stale legs that were moved to another departure time, which double-counts their passenger.

    The replacement leg must be on the same route in the passenger's latest envelope, have first appeared in that
    booking after the old leg was last confirmed, and be currently confirmed. If several match, the one with the
    nearest departure is used.
    """
    confirmed_legs = materialize(_get_confirmed_legs(silver), "confirmed")
    stale_legs = materialize(
        filter_valid_departure(_find_stale_passenger_legs(silver, confirmed_legs)),
        "stale",
    )
    join_keys = ["uci", *ENVELOPE_KEY, *ROUTE]
    # Only passengers with a stale leg can have been retimed, so rebuild the version history for them alone.
    affected = silver._replace(
        passengers=filter_by_keys(
            silver.passengers.filter(is_non_empty("uci")), stale_legs, ["uci"]
        )
    )
    versions_by_leg = versions(
        affected, identity="uci", skew=measure_skew(silver)
    ).groupBy("uci", *LEG)
    replacements = (
        filter_by_keys(confirmed_legs, stale_legs, join_keys)
        .select("uci", *LEG, *ENVELOPE_KEY)
        .distinct()
    )
    replacements = replacements.join(
        versions_by_leg.agg(F.min(EVENT_TIME).alias("booked_at")), ["uci", *LEG]
    )
    replacements = filter_valid_departure(replacements).withColumnsRenamed(
        {"departure_date": "new_departure_date", "departure": "new_departure"}
    )
    candidates = stale_legs.join(replacements, join_keys).filter(
        F.col("booked_at") > F.col("confirmed_at")
    )
    shift_minutes = elapsed_time("departure", "new_departure", MINUTE)
    retimed_legs = candidates.select(
        *PASSENGER_LEG,
        "new_departure_date",
        shift_minutes.alias("shift_minutes"),
        F.abs(shift_minutes).alias("distance"),
    )
    return dedupe_by_key(
        retimed_legs, PASSENGER_LEG, ["distance", "shift_minutes"], lowest=True
    ).drop("distance")


def rebooking_rates(silver: Silver, period: timedelta = REBOOKING_PERIOD) -> DataFrame:
    """Count customers' cancelled legs per route, and how many were followed by a new booking on the same route.

    A leg's cancellation time is that of its current version. The new leg must be live now (confirmed, waitlisted or
    requested), and have become live at the cancellation or at most ``period`` after it. A single scan in descending
    time order finds it, avoiding a self-join. For a shared customer ID, such as an agency's, each ``uci`` is treated
    as a separate traveller.
    """
    routed_silver = Silver(
        _resolve_travellers(silver.passengers), silver.flights.dropna(subset=ROUTE)
    )
    is_live = F.col("booking_status").isin(
        *(status for status in STATUSES if status != CANCELLED)
    )
    latest_legs = newest(
        versions(
            routed_silver,
            "booking_status",
            identity="traveller",
            skew=measure_skew(silver),
        ),
        F.min(F.when(is_live, F.col(EVENT_TIME))).alias("booked_at"),
        keys=["traveller", *LEG],
    )
    event_time = F.when(is_live, F.col("booked_at")).otherwise(F.col(EVENT_TIME))
    events = latest_legs.filter(is_live | has_status(CANCELLED))
    events = events.select(
        "traveller", *ROUTE, event_time.alias("at"), is_live.alias("is_live")
    )

    def add_next_booking(df: DataFrame, scan: Scan) -> DataFrame:
        booked_at = F.when(F.col("is_live"), F.col("at"))
        return scan(
            df, ["at", "is_live"], descending=True, next_booking=latest(booked_at)
        )

    with_next_booking = apply_ordered_scan(
        events, ["traveller", *ROUTE], add_next_booking
    )
    hours_to_rebook = elapsed_time("at", "next_booking", HOUR)
    hours_within_period = F.when(hours_to_rebook <= period / HOUR, hours_to_rebook)
    cancellations_by_route = with_next_booking.filter("NOT is_live").groupBy(*ROUTE)
    return cancellations_by_route.agg(
        F.count("*").alias("num_cancelled"),
        F.count(hours_within_period).alias("num_rebooked"),
        (F.count(hours_within_period) / F.count("*")).alias("rebooking_rate"),
        F.avg(hours_within_period).alias("avg_hours"),
    )


def _resolve_travellers(passengers: DataFrame) -> DataFrame:
    """Add a ``traveller`` key identifying one person to customer rows, dropping rows that cannot be resolved.

    A customer ID is considered shared if it has two passengers in one envelope, or ages inconsistent with one person.
    """
    customers = passengers.filter(has_customer_id() & has_envelope_key())
    birth_year = F.when(
        has_plausible_age(), F.year(utc_date(EVENT_TIME)) - F.col("age")
    )
    envelope_stats = customers.groupBy("crid", *ENVELOPE_KEY).agg(
        (F.min("uci") != F.max("uci")).alias("is_party"),
        F.min(birth_year).alias("eldest"),
        F.max(birth_year).alias("youngest"),
    )
    is_shared = F.bool_or("is_party") | (
        F.max("youngest") - F.min("eldest") > MAX_AGE_SPREAD
    )
    shared_ids = (
        envelope_stats.groupBy("crid")
        .agg(is_shared.alias("is_shared"))
        .filter("is_shared")
    )
    identifiable = join_summary(customers, shared_ids, ["crid"], "left").filter(
        F.isnull("is_shared") | is_non_empty("uci")
    )
    return identifiable.withColumn(
        "traveller",
        F.to_json(F.array("crid", F.when(F.col("is_shared"), F.col("uci")))),
    )


def _get_confirmed_legs(silver: Silver) -> DataFrame:
    return get_confirmed_legs(silver, "uci", *ENVELOPE_KEY).filter(is_non_empty("uci"))


def _find_stale_passenger_legs(silver: Silver, confirmed_legs: DataFrame) -> DataFrame:
    """Return stale passenger-legs with their ``uci``, ``confirmed_at`` and the key of that uci's latest envelope."""
    passenger_envelopes = silver.passengers.filter(
        is_non_empty("uci") & has_envelope_key()
    ).select("uci", *ENVELOPE_KEY)
    envelopes_with_legs = silver.flights.select(*ENVELOPE_KEY).distinct().hint("merge")
    latest_envelopes = newest(
        join_summary(passenger_envelopes, envelopes_with_legs, ENVELOPE_KEY),
        keys=["uci"],
    )

    confirmed_legs = confirmed_legs.withColumnsRenamed(
        {"envelop_number": "confirmed_in", EVENT_TIME: "confirmed_at"}
    )
    has_newer_envelope = (F.col("confirmed_at") != F.col(EVENT_TIME)) | (
        F.col("confirmed_in") != F.col("envelop_number")
    )
    candidates = join_summary(confirmed_legs, latest_envelopes, ["uci"]).filter(
        has_newer_envelope
    )
    return candidates.join(
        _get_envelope_legs(silver),
        F.struct(*ENVELOPE_KEY, *LEG) == F.col("listed"),
        "anti",
    )


def _get_envelope_legs(silver: Silver) -> DataFrame:
    """Return each envelope's distinct legs as a struct join key.

    Nulls compare equal inside a struct, and unlike null-safe keys, it lets the join reuse the ``distinct`` shuffle.
    """
    return (
        silver.flights.select(F.struct(*ENVELOPE_KEY, *LEG).alias("listed"))
        .distinct()
        .hint("merge")
    )
