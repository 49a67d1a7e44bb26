"""Confirmed traffic metrics for all airlines: demographics, market share, distance, weight and peak load."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paxlake.functions.geo import great_circle_km
from paxlake.functions.times import (
    DAY,
    utc_midnight,
    shift_timestamp,
    utc_date,
    utc_month,
)
from paxlake.functions.values import has_valid_weight
from paxlake.operators.aggregates import (
    age_band_aggregates,
    mean_age,
    passenger_count,
    share_of_group,
)
from paxlake.operators.enrich import COUNTRY, enrich_flights
from paxlake.operators.filters import filter_valid_departure, filter_valid_flight_times
from paxlake.operators.joins import join_null_safe
from paxlake.operators.versions import get_confirmed_legs
from paxlake.schema import LEG, REPORT_YEAR, ROUTE, Silver
from paxlake.sources.scratch import materialize


def age_bands_by_route(silver: Silver) -> DataFrame:
    """Return adult, child and unknown-age counts and the average age per airline and route."""
    confirmed_legs = get_confirmed_legs(silver, "operating_airline", "age")
    num_unknown_age = F.count_if(F.col("age").isNull()).alias("num_unknown_age")
    return confirmed_legs.groupBy("operating_airline", *ROUTE).agg(
        passenger_count(), *age_band_aggregates(), num_unknown_age, mean_age()
    )


def compute_carrier_country_shares(silver: Silver, airports: DataFrame) -> DataFrame:
    """Return each airline's passenger count, codeshare passenger count and market share per country pair."""
    market_keys = ("origin_country", "destination_country")
    confirmed_legs = enrich_flights(
        get_confirmed_legs(silver, "operating_airline", "codeshare_agreement"),
        airports,
        COUNTRY,
    )
    carrier_counts = confirmed_legs.groupBy(*market_keys, "operating_airline").agg(
        passenger_count(), F.count("codeshare_agreement").alias("num_codeshare")
    )
    return carrier_counts.withColumn(
        "share", share_of_group("num_passengers", *market_keys)
    )


def compute_passenger_kilometres(silver: Silver, airports: DataFrame) -> DataFrame:
    """Return booked great-circle passenger-kilometres per airline, aircraft type and departure month."""
    fleet_keys = ("operating_airline", "aircraft_type")
    with_coordinates = enrich_flights(
        filter_valid_departure(get_confirmed_legs(silver, *fleet_keys)),
        airports,
        ("latitude", "longitude"),
    )
    distance_km = great_circle_km(
        F.col("origin_latitude"),
        F.col("origin_longitude"),
        F.col("destination_latitude"),
        F.col("destination_longitude"),
    )
    by_month = with_coordinates.withColumn("km", distance_km).groupBy(
        *fleet_keys, utc_month("departure").alias("departure_month")
    )
    return by_month.agg(
        passenger_count(),
        F.count_if(F.col("km").isNull()).alias("num_unmeasured"),
        F.zeroifnull(F.sum("km")).alias("passenger_km"),
    )


def estimate_leg_passenger_weight(silver: Silver) -> DataFrame:
    """Estimate the total passenger weight on each leg.

    Missing or invalid weights are imputed with the mean for the passenger type, falling back to the overall mean.
    """
    valid_weight = F.when(has_valid_weight(), F.col("weight"))
    by_type = get_confirmed_legs(silver, "passenger_type", "weight").groupBy(
        *LEG, "passenger_type"
    )
    weight_stats = materialize(
        by_type.agg(
            passenger_count(),
            F.count(valid_weight).alias("num_weighed"),
            F.sum(valid_weight).alias("kilos"),
        ),
        "weights",
    )

    mean_weight = F.try_divide(F.sum("kilos"), F.sum("num_weighed"))
    type_means = weight_stats.groupBy("passenger_type").agg(
        mean_weight.alias("type_mean")
    )
    num_missing = F.col("num_passengers") - F.col("num_weighed")
    imputed_weight = F.when(num_missing == 0, 0).otherwise(
        num_missing * F.coalesce("type_mean", weight_stats.agg(mean_weight).scalar())
    )
    imputed_stats = join_null_safe(
        weight_stats, type_means, ["passenger_type"]
    ).withColumn("estimate", imputed_weight)
    return imputed_stats.groupBy(*LEG).agg(
        F.sum("num_passengers").alias("num_passengers"),
        F.sum(num_missing).alias("num_estimated"),
        F.sum(F.zeroifnull("kilos") + F.col("estimate")).alias("total_weight"),
    )


def compute_peak_airborne_passengers(
    silver: Silver, year: int = REPORT_YEAR
) -> DataFrame:
    """Return the peak number of concurrently airborne passengers, and its time, per airline and UTC day.

    Flights are split at midnight, so each day's running total is independent and covers at most one row per second.
    """
    confirmed_legs = get_confirmed_legs(silver, "operating_airline", "arrival_date")
    flights = filter_valid_flight_times(
        confirmed_legs.groupBy(
            "operating_airline", "departure_date", "arrival_date"
        ).count()
    )
    first_day = F.greatest(utc_date("departure"), F.lit(date(year, 1, 1)))
    last_day = F.least(utc_date("arrival"), F.lit(date(year, 12, 31)))
    flight_days = flights.filter(first_day <= last_day).withColumn(
        "flight_date", F.explode(F.sequence(first_day, last_day))
    )

    day_start = utc_midnight(F.col("flight_date"))
    start_event = F.struct(
        F.greatest("departure", day_start).alias("at"), F.col("count").alias("step")
    )
    end_event = F.struct(
        F.least("arrival", shift_timestamp(day_start, DAY)).alias("at"),
        (-F.col("count")).alias("step"),
    )
    group_keys = ("operating_airline", "flight_date")
    deltas = flight_days.filter(F.col("arrival") > day_start).select(
        *group_keys, F.inline(F.array(start_event, end_event))
    )
    net_deltas = deltas.groupBy(*group_keys, "at").agg(F.sum("step").alias("step"))

    running_totals = net_deltas.withColumn(
        "airborne", F.sum("step").over(Window.partitionBy(*group_keys).orderBy("at"))
    )
    return running_totals.groupBy(*group_keys).agg(
        F.max("airborne").alias("peak_passengers"),
        F.min_by("at", F.struct(-F.col("airborne"), "at")).alias("peak_at"),
    )
