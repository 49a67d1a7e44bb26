"""Booking change analytics over the version history of each passenger-leg in the change log."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paxlake.functions.times import (
    HOUR,
    elapsed_time,
    month_label,
    months_since_epoch,
    utc_date,
)
from paxlake.operators.aggregates import passenger_count, share_of_group
from paxlake.operators.enrich import COUNTRY, join_destination
from paxlake.operators.ordered import Scan, latest, total
from paxlake.operators.versions import (
    ALL_FIELDS,
    UNCONFIRMED,
    scan_version_histories,
    newest,
    get_version_order,
)
from paxlake.plans.gold import GoldRules, get_versions_in_scope
from paxlake.schema import EVENT_TIME, LEG, PASSENGER_LEG, Silver

TRACKED_ATTRIBUTES = ("operating_airline", "booking_class", "aircraft_type")


def status_intervals(silver: Silver) -> DataFrame:
    """Collapse consecutive versions with the same status into SCD Type 2 rows, each valid until the next starts."""

    def build_intervals(history: DataFrame, scan: Scan) -> DataFrame:
        version_order = get_version_order(history)
        status = F.struct("booking_status")
        is_run_start = (~F.col("previous").eqNullSafe(status)).cast("int")
        with_run_counts = scan(
            scan(history, version_order, previous=latest(status)),
            version_order,
            earlier_runs=total(is_run_start),
        )
        run_number = (
            (F.col("earlier_runs") + is_run_start).cast("int").alias("run_number")
        )
        runs = with_run_counts.groupBy(
            *PASSENGER_LEG, run_number, "booking_status"
        ).agg(F.min(EVENT_TIME).alias("valid_from"), F.count("*").alias("num_versions"))
        return scan(
            runs, ["run_number"], descending=True, valid_to=latest(F.col("valid_from"))
        )

    return scan_version_histories(silver, ALL_FIELDS, build_intervals).select(
        *PASSENGER_LEG,
        "run_number",
        "booking_status",
        "valid_from",
        "valid_to",
        "num_versions",
    )


def status_transitions(silver: Silver) -> DataFrame:
    """Compute the count, share and mean elapsed hours of each status transition, including self-transitions."""

    def with_previous(history: DataFrame, scan: Scan) -> DataFrame:
        return scan(
            history,
            get_version_order(history),
            previous=latest(F.struct("booking_status", EVENT_TIME)),
        )

    transitions = scan_version_histories(silver, ALL_FIELDS, with_previous).filter(
        F.col("previous").isNotNull()
    )
    transition_stats = transitions.groupBy(
        F.col("previous.booking_status").alias("from_status"),
        F.col("booking_status").alias("to_status"),
    ).agg(
        F.count("*").alias("num_steps"),
        F.avg(elapsed_time(f"previous.{EVENT_TIME}", EVENT_TIME, HOUR)).alias(
            "avg_hours"
        ),
    )
    share = share_of_group("num_steps", "from_status").alias("share")
    return transition_stats.select(
        "from_status", "to_status", "num_steps", share, "avg_hours"
    )


def daily_net_bookings(silver: Silver) -> DataFrame:
    """Count confirmed seats gained and lost per origin airport and day, with the running balance."""
    is_confirmed = ~F.col(UNCONFIRMED)

    def filter_confirmation_changes(history: DataFrame, scan: Scan) -> DataFrame:
        with_previous = scan(
            history, get_version_order(history), was_confirmed=latest(is_confirmed)
        )
        return with_previous.filter(
            is_confirmed != F.coalesce("was_confirmed", F.lit(False))
        )

    by_origin_date = scan_version_histories(
        silver, (), filter_confirmation_changes
    ).groupBy("origin_airport", utc_date(EVENT_TIME).alias("event_date"))
    daily_counts = by_origin_date.agg(
        F.count_if(is_confirmed).alias("num_gained"),
        F.count_if(~is_confirmed).alias("num_lost"),
    )
    cumulative_window = Window.partitionBy("origin_airport").orderBy("event_date")
    return daily_counts.withColumn(
        "balance",
        F.sum(F.col("num_gained") - F.col("num_lost")).over(cumulative_window),
    )


def leg_attribute_changes(
    silver: Silver, attributes: Sequence[str] = TRACKED_ATTRIBUTES
) -> DataFrame:
    """Count changes to each string attribute by old and new value, skipping versions where it is null."""

    def with_old_values(history: DataFrame, scan: Scan) -> DataFrame:
        return scan(
            history,
            get_version_order(history),
            **{f"old_{name}": latest(F.col(name)) for name in attributes},
        )

    change_structs = [
        F.struct(
            F.lit(name).alias("attribute"),
            F.col(f"old_{name}").alias("old_value"),
            F.col(name).alias("new_value"),
        )
        for name in attributes
    ]
    changes = scan_version_histories(silver, ALL_FIELDS, with_old_values).select(
        *PASSENGER_LEG, F.inline(F.array(*change_structs))
    )
    change_keys = ("attribute", "old_value", "new_value")
    per_leg = (
        changes.filter(F.col("old_value") != F.col("new_value"))
        .groupBy(*PASSENGER_LEG, *change_keys)
        .count()
    )
    return per_leg.groupBy(*change_keys).agg(
        F.sum("count").alias("num_changes"), F.count("*").alias("num_passenger_legs")
    )


def build_month_end_snapshots(
    silver: Silver, airports: DataFrame, rules: GoldRules = GoldRules()
) -> DataFrame:
    """Count gold passengers and legs per destination country as of each month end.

    The history is read once: each month's latest version is forward-filled until the next month with a version.
    """
    rules = replace(rules, whole_end_day=True)
    history = get_versions_in_scope(silver, airports, rules)
    month_end_versions = newest(
        history.withColumn("month", months_since_epoch(utc_date(EVENT_TIME))),
        keys=(*rules.keys, "month"),
    )

    next_change_month = F.lead("month").over(
        Window.partitionBy(*rules.keys).orderBy("month")
    )
    intervals = month_end_versions.withColumn(
        "last_month",
        F.coalesce(next_change_month - 1, months_since_epoch(F.lit(rules.end))),
    )
    monthly_seats = intervals.filter(rules.is_wanted()).select(
        *LEG, F.explode(F.sequence("month", "last_month")).alias("month")
    )
    legs = join_destination(
        monthly_seats.groupBy("month", *LEG).agg(passenger_count()), airports, COUNTRY
    )
    return legs.groupBy(
        month_label(F.col("month")).alias("snapshot_month"), "destination_country"
    ).agg(
        F.sum("num_passengers").alias("num_passengers"), F.count("*").alias("num_legs")
    )
