"""Aggregate reports on the gold table. Each row counts as one passenger, so a person on two legs counts twice."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paxlake.functions.times import parse_flight_time
from paxlake.functions.values import has_customer_id
from paxlake.functions.zones import day_of_week, season, to_local_time
from paxlake.operators.aggregates import (
    age_band_aggregates,
    mean_age,
    passenger_count,
    share_of_group,
)
from paxlake.operators.filters import filter_known_age
from paxlake.schema import ADULT_AGE, ENVELOPE_KEY, HOME_ZONE, LEG

MIN_GROUP_SIZE = 10

_COUNTRY = "destination_country"
_REPORT_DIMENSIONS = (_COUNTRY, "day_of_week", "season")


def country_stats(gold: DataFrame, adult_age: int = ADULT_AGE) -> DataFrame:
    """Compute adult and child counts and average age per destination country, excluding unknown ages."""
    return (
        filter_known_age(gold)
        .groupBy(_COUNTRY)
        .agg(*age_band_aggregates(adult_age), mean_age())
    )


def passenger_report(gold: DataFrame, adult_age: int = ADULT_AGE) -> DataFrame:
    """Compute passenger counts and age statistics per destination country, weekday and season."""
    return (
        _with_season(gold)
        .groupBy(*_REPORT_DIMENSIONS)
        .agg(passenger_count(), *age_band_aggregates(adult_age), mean_age())
    )


def passengers_per_leg(gold: DataFrame) -> DataFrame:
    """Count unique passengers per leg. Gold has one row per passenger-leg, so no distinct count is needed."""
    return gold.groupBy(*LEG, _COUNTRY).agg(passenger_count())


def passengers_by_country(gold: DataFrame) -> DataFrame:
    return gold.groupBy(_COUNTRY).agg(passenger_count())


def passengers_by_weekday(gold: DataFrame) -> DataFrame:
    return gold.groupBy("day_of_week").agg(passenger_count())


def passengers_by_season(gold: DataFrame) -> DataFrame:
    return _with_season(gold).groupBy("season").agg(passenger_count())


def departure_report(gold: DataFrame, zone: str = HOME_ZONE) -> DataFrame:
    """Count passengers and legs per destination country, departure weekday and departure season."""
    local_departure = to_local_time(
        parse_flight_time(F.col("departure_date")), F.lit(zone)
    )
    legs = passengers_per_leg(gold).withColumn("local_datetime", local_departure)
    enriched_df = _with_season(legs).withColumn(
        "day_of_week", day_of_week("local_datetime")
    )
    return enriched_df.groupBy(*_REPORT_DIMENSIONS).agg(
        F.sum("num_passengers").alias("num_passengers"), F.count("*").alias("num_legs")
    )


def report_subtotals(gold: DataFrame) -> DataFrame:
    """Count passengers and distinct customers per country, weekday and season, including all subtotals.

    ``subtotal_level`` is the grouping ID, a bitmask of the rolled-up dimensions (4 = country, 2 = weekday,
    1 = season). It distinguishes a subtotal row from a row with a null country.
    """
    cube = _with_season(gold).cube(*_REPORT_DIMENSIONS)
    totals = cube.agg(
        F.grouping_id().cast("int").alias("subtotal_level"),
        passenger_count(),
        F.count_distinct(F.when(has_customer_id(), F.col("crid"))).alias(
            "num_customers"
        ),
    )
    return totals.select(
        "subtotal_level", *_REPORT_DIMENSIONS, "num_passengers", "num_customers"
    )


def top_countries(gold: DataFrame, top: int = 5) -> DataFrame:
    """Return the top destination countries and their passenger share per season and weekday.

    Null countries are excluded from both the ranking and the share's denominator.
    """
    partition_cols = ("season", "day_of_week")
    counts = (
        _with_season(gold)
        .filter(F.col(_COUNTRY).isNotNull())
        .groupBy(*_REPORT_DIMENSIONS)
        .agg(passenger_count())
    )
    rank_window = Window.partitionBy(*partition_cols).orderBy(
        F.desc("num_passengers"), _COUNTRY
    )
    ranked = counts.select(
        *partition_cols,
        F.row_number().over(rank_window).alias("country_rank"),
        _COUNTRY,
        "num_passengers",
        share_of_group("num_passengers", *partition_cols).alias("share"),
    )
    return ranked.filter(F.col("country_rank") <= top)


def party_composition(gold: DataFrame, adult_age: int = ADULT_AGE) -> DataFrame:
    """Count parties and passengers per destination country and party type. A party shares an envelope and a leg."""
    parties = gold.groupBy(*ENVELOPE_KEY, *LEG, _COUNTRY).agg(
        passenger_count(), *age_band_aggregates(adult_age)
    )
    party_size = F.col("num_passengers")
    num_adults = F.col("num_adults")
    num_children = F.col("num_children")
    party_type = (
        F.when(party_size >= MIN_GROUP_SIZE, "group")
        .when(num_adults + num_children < party_size, "unknown")
        .when(num_adults == 0, "children_only")
        .when(num_children > 0, "family")
        .when(party_size == 1, "solo")
        .otherwise("adults")
    )
    return parties.groupBy(_COUNTRY, party_type.alias("party_type")).agg(
        F.count("*").alias("num_parties"), F.sum(party_size).alias("num_passengers")
    )


def _with_season(df: DataFrame) -> DataFrame:
    return df.withColumn("season", season("local_datetime"))


REPORTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    report.__name__: report
    for report in (
        country_stats,
        passenger_report,
        passengers_per_leg,
        passengers_by_country,
        passengers_by_weekday,
        passengers_by_season,
        departure_report,
        report_subtotals,
        top_countries,
        party_composition,
    )
}
