"""Demand analytics: booking curves, cancellation rates, waitlist clearance and booking spikes."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paxlake.functions.times import (
    DAY,
    HOUR,
    elapsed_time,
    parse_flight_time,
    shift_timestamp,
    utc_date,
)
from paxlake.functions.values import has_status
from paxlake.operators.aggregates import count_by_day
from paxlake.operators.enrich import COUNTRY, join_origin
from paxlake.operators.filters import filter_valid_departure
from paxlake.operators.joins import join_null_safe
from paxlake.operators.ordered import value_at_rank, compute_value_ranks
from paxlake.operators.versions import (
    UNCONFIRMED,
    get_first_bookings,
    oldest,
    get_booking_outcomes,
    get_version_order,
    versions,
)
from paxlake.schema import (
    CANCELLED,
    CONFIRMED,
    EVENT_TIME,
    PASSENGER_LEG,
    REPORT_YEAR,
    ROUTE,
    WAITLISTED,
    Silver,
)
from paxlake.sources.scratch import materialize

CHECKPOINT_DAYS = (180, 90, 60, 30, 14, 7, 1, 0)

# Exclusive upper bound of each lead-time band, in days before departure.
LEAD_BANDS = {"after": 0, "week": 7, "month": 30, "quarter": 90}


def compute_booking_curve(
    silver: Silver, checkpoints: Sequence[int] = CHECKPOINT_DAYS
) -> DataFrame:
    """Count the known and confirmed passenger-legs per route as of each checkpoint, in days before departure."""
    history = filter_valid_departure(versions(silver))
    version_key = F.struct(*get_version_order(history))
    checkpoint_states = [
        F.max(
            F.when(
                F.col(EVENT_TIME) <= shift_timestamp("departure", -days * DAY),
                version_key,
            )
        )[UNCONFIRMED]
        for days in checkpoints
    ]
    leg_states = history.groupBy(*PASSENGER_LEG).agg(
        F.map_from_arrays(F.lit(list(checkpoints)), F.array(*checkpoint_states)).alias(
            "states"
        )
    )
    snapshots = leg_states.select(
        *ROUTE, F.explode("states").alias("days_before", UNCONFIRMED)
    )
    return snapshots.groupBy(*ROUTE, "days_before").agg(
        F.count(UNCONFIRMED).alias("num_known"),
        F.count_if(~F.col(UNCONFIRMED)).alias("num_confirmed"),
    )


def cancellation_rates(silver: Silver) -> DataFrame:
    """Compute the share of passenger-legs that end up cancelled, by initial booking class and lead-time band."""
    lead_days = elapsed_time(
        EVENT_TIME, parse_flight_time(F.col("departure_date")), DAY
    )
    band = F.when(F.col("lead").isNull(), "unknown")
    for name, upper_bound in LEAD_BANDS.items():
        band = band.when(F.col("lead") < upper_bound, name)
    outcomes = get_booking_outcomes(silver, "booking_class").withColumn(
        "lead", lead_days
    )
    counts = outcomes.groupBy(
        "booking_class", band.otherwise("longer").alias("lead_band")
    ).agg(
        F.count("*").alias("num_booked"),
        F.count_if(F.col("current_status") == CANCELLED).alias("num_cancelled"),
    )
    return counts.withColumn(
        "cancellation_rate", F.col("num_cancelled") / F.col("num_booked")
    )


def waitlist_clearance(silver: Silver) -> DataFrame:
    """Count waitlisted and cleared passenger-legs per airline and class, with the exact median wait time."""
    group_keys = ("operating_airline", "booking_class")
    envelope_order = F.struct(EVENT_TIME, "envelop_number")
    waitlisted = oldest(
        versions(silver.where_flights(has_status(WAITLISTED)), *group_keys)
    )
    confirmations = versions(silver.where_flights(has_status(CONFIRMED))).select(
        *PASSENGER_LEG, envelope_order.alias("confirmation")
    )
    # Confirmed versions sort first within an envelope, so only a later envelope can clear a waitlisted leg.
    cleared_at = F.when(
        F.col("confirmation") > envelope_order, F.col("confirmation")[EVENT_TIME]
    )
    by_leg = join_null_safe(waitlisted, confirmations, PASSENGER_LEG, "left").groupBy(
        *PASSENGER_LEG, *group_keys
    )
    wait_times = by_leg.agg(
        F.min(elapsed_time(EVENT_TIME, cleared_at, HOUR)).alias("hours")
    )
    wait_times = materialize(wait_times.select(*group_keys, "hours"), "waits")

    median_rank = (F.col("num_values") + 1) / 2
    median = (
        value_at_rank("hours", F.floor(median_rank))
        + value_at_rank("hours", F.ceil(median_rank))
    ) / 2
    medians = (
        compute_value_ranks(wait_times, group_keys, "hours")
        .groupBy(*group_keys)
        .agg(median.alias("median_hours"))
    )
    counts = wait_times.groupBy(*group_keys).agg(
        F.count("*").alias("num_waitlisted"), F.count("hours").alias("num_cleared")
    )
    return join_null_safe(counts, medians, group_keys, "left")


def booking_spikes(
    silver: Silver,
    airports: DataFrame,
    year: int = REPORT_YEAR,
    baseline_days: int = 28,
    min_bookings: int = 10,
    spike_factor: float = 3,
) -> DataFrame:
    """Count new passenger-legs per origin country and day, flagging spikes relative to the trailing median."""
    first_day = date(year, 1, 1)
    last_day = date(year, 12, 31)
    bookings = join_origin(get_first_bookings(silver), airports, COUNTRY).dropna(
        subset="origin_country"
    )
    daily_counts = count_by_day(
        bookings,
        "origin_country",
        utc_date("booked_at"),
        first_day - baseline_days * DAY,
        last_day,
    )

    baseline_window = (
        Window.partitionBy("origin_country")
        .orderBy("day")
        .rowsBetween(-baseline_days, -1)
    )
    with_baseline = daily_counts.withColumn(
        "baseline", F.percentile("count", 0.5).over(baseline_window)
    )
    count = F.col("count")
    return with_baseline.filter(F.col("day") >= first_day).select(
        "origin_country",
        F.col("day").alias("event_date"),
        count.alias("num_new"),
        "baseline",
        ((count >= min_bookings) & (count > spike_factor * F.col("baseline"))).alias(
            "is_spike"
        ),
    )
