"""Row filters. They compare plain columns with literals to allow predicate pushdown to the Parquet scan."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paxlake.functions.times import (
    DAY,
    utc_midnight,
    parse_flight_time,
    shift_timestamp,
)
from paxlake.schema import CONFIRMED, EVENT_TIME, HOME_AIRLINE, HOME_COUNTRY


def in_event_date_range(start: date, end: date, whole_end_day: bool = True) -> Column:
    """Return whether the booking event time (not the departure time) is within a UTC date range.

    If ``whole_end_day`` is false, the inclusive upper bound is midnight at the start of ``end``.
    """
    event_time = F.col(EVENT_TIME)
    before_end = (
        event_time < shift_timestamp(utc_midnight(end), DAY)
        if whole_end_day
        else event_time <= utc_midnight(end)
    )
    return (event_time >= utc_midnight(start)) & before_end


def filter_event_dates(
    df: DataFrame, start: date, end: date, whole_end_day: bool = True
) -> DataFrame:
    return df.filter(in_event_date_range(start, end, whole_end_day))


def filter_carrier_origin(
    df: DataFrame, airline: str = HOME_AIRLINE, country: str = HOME_COUNTRY
) -> DataFrame:
    """Keep legs operated by ``airline`` that depart from ``country``, using exact string matching."""
    return df.filter(
        (F.col("operating_airline") == airline) & (F.col("origin_country") == country)
    )


def filter_status(df: DataFrame, status: str = CONFIRMED) -> DataFrame:
    return df.filter(F.col("booking_status") == status)


def filter_known_age(df: DataFrame) -> DataFrame:
    return df.filter(F.col("age").isNotNull())


def filter_valid_departure(df: DataFrame) -> DataFrame:
    """Keep rows with a parseable departure date and add it as the ``departure`` timestamp."""
    parsed = df.withColumn("departure", parse_flight_time(F.col("departure_date")))
    return parsed.filter(F.col("departure").isNotNull())


def filter_valid_flight_times(df: DataFrame) -> DataFrame:
    """Keep rows whose arrival is after their departure, adding ``departure`` and ``arrival`` timestamps."""
    parsed = filter_valid_departure(df).withColumn(
        "arrival", parse_flight_time(F.col("arrival_date"))
    )
    return parsed.filter(F.col("arrival") > F.col("departure"))
