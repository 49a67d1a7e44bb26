"""Entry points that run a single operator on a dataset folder, to inspect one step of a job."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paxlake.functions import times, zones
from paxlake.operators import (
    aggregates,
    dedupe,
    enrich,
    filters,
    flatten,
    joins,
    versions,
)
from paxlake.operators.enrich import COUNTRY
from paxlake.operators.versions import ALL_FIELDS
from paxlake.schema import (
    ENVELOPE_KEY,
    EVENT_TIME,
    HOME_ZONE,
    LEG,
    PASSENGER_LEG,
    REPORT_YEAR,
)
from paxlake.sources.dataset import Dataset
from paxlake.sources.scratch import new_scratch_uri
from paxlake.sources.tables import overwrite_table
from paxlake.specs import load_spec


def travel_records(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the deduplicated, still nested travel records and return a summary of each with its copy count."""
    records = dedupe.dedupe_rows(
        flatten.travel_records(_load_bronze(spark, folder)), count_as="num_copies"
    )
    stored_df = overwrite_table(
        records, output or new_scratch_uri(spark, "travelrecord")
    )
    return flatten.get_envelope_sizes(stored_df, "num_copies")


def flatten_passengers(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per passenger of each input envelope."""
    return flatten.flatten_passengers(_load_bronze(spark, folder))


def flatten_flights(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per flight leg of each input envelope."""
    return flatten.flatten_flights(_load_bronze(spark, folder))


def apply_transform_spec(
    spark: SparkSession, folder: str, spec: Mapping | None = None
) -> DataFrame:
    """Apply a transform spec to the booking events. The default spec yields one row per passenger and route."""
    spec = load_spec("passenger_routes") if spec is None else spec
    return flatten.apply_transform_spec(Dataset(spark, folder).booking_events, spec)


def explode_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Explode the passenger and product arrays of each input record, keeping the source field names."""
    events = Dataset(spark, folder).booking_events
    exploded_df = flatten.explode_paths(
        events, load_spec("passenger_routes")["explodes"]
    )
    return exploded_df.select(
        "record_id", "passenger.*", "product.bookingStatus", "product.flight.*"
    )


def project_spec(spark: SparkSession, folder: str) -> DataFrame:
    """Return one summary row per input record, computed from a list of SQL expressions."""
    return flatten.project_spec(
        Dataset(spark, folder).booking_events, load_spec("record_summary")["select"]
    )


def parse_event_time(spark: SparkSession, folder: str) -> DataFrame:
    """Return the parsed event time and detected timestamp format of each input record."""
    raw_timestamp = F.col("timestamp")
    return Dataset(spark, folder).booking_events.select(
        "record_id",
        times.detect_event_time_format(raw_timestamp).alias("time_form"),
        times.parse_event_time(raw_timestamp).alias(EVENT_TIME),
    )


def resolve_zone(spark: SparkSession, folder: str) -> DataFrame:
    """Return the departure time zone of each leg and the source it was resolved from."""
    dataset = Dataset(spark, folder)
    return enrich.join_origin_zone(
        dataset.flights.select(*LEG).distinct(), dataset.airports
    )


def to_local_time(spark: SparkSession, folder: str) -> DataFrame:
    """Convert the departure time of each leg to the time zone of its origin airport."""
    departure = times.parse_flight_time(F.col("departure_date"))
    local_time = zones.to_local_time(departure, F.col("origin_zone"))
    return resolve_zone(spark, folder).select(*LEG, local_time.alias("local_departure"))


def day_of_week(spark: SparkSession, folder: str) -> DataFrame:
    """Return the day of the week, in the home time zone, of each envelope in the flight history."""
    envelopes = Dataset(spark, folder).flights.select(*ENVELOPE_KEY).distinct()
    local_time = zones.to_local_time(EVENT_TIME, F.lit(HOME_ZONE))
    return envelopes.withColumn("day_of_week", zones.day_of_week(local_time))


def local_event_times(spark: SparkSession, folder: str) -> DataFrame:
    """Return the local time and day of the week of each booking event at its origin airport, in any country."""
    dataset = Dataset(spark, folder)
    return enrich.local_event_times(dataset.flights, dataset.airports)


def airport_role(spark: SparkSession, folder: str) -> DataFrame:
    """Return the origin airport lookup, with one row per listed airport code that has departing flights."""
    dataset = Dataset(spark, folder)
    return joins.filter_by_keys(
        enrich.build_airport_lookup(dataset.airports, "origin"),
        dataset.flights,
        ["origin_airport"],
    )


def join_origin(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich each flight row with the attributes of its origin airport."""
    dataset = Dataset(spark, folder)
    return enrich.join_origin(dataset.flights, dataset.airports)


def join_destination(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich each flight row with the attributes of its destination airport."""
    dataset = Dataset(spark, folder)
    return enrich.join_destination(dataset.flights, dataset.airports)


def enrich_flights(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich each flight row with the country, time offset, id, altitude and city of both airports."""
    dataset = Dataset(spark, folder)
    return enrich.enrich_flights(dataset.flights, dataset.airports)


def join_passenger_legs(spark: SparkSession, folder: str) -> DataFrame:
    """Join each passenger to every leg in the same envelope."""
    dataset = Dataset(spark, folder)
    return joins.join_passenger_legs(dataset.flights, dataset.passengers)


def filter_event_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Return the flight rows whose booking event falls in the report year."""
    flights = Dataset(spark, folder).flights
    return filters.filter_event_dates(
        flights, date(REPORT_YEAR, 1, 1), date(REPORT_YEAR, 12, 31)
    )


def filter_carrier_origin(spark: SparkSession, folder: str) -> DataFrame:
    """Return the flight rows operated by the home airline and departing from its home country."""
    dataset = Dataset(spark, folder)
    return filters.filter_carrier_origin(
        enrich.join_origin(dataset.flights, dataset.airports, COUNTRY)
    )


def filter_status(spark: SparkSession, folder: str) -> DataFrame:
    """Return the confirmed flight rows."""
    return filters.filter_status(Dataset(spark, folder).flights)


def filter_known_age(spark: SparkSession, folder: str) -> DataFrame:
    """Return the passenger rows with a known age."""
    return filters.filter_known_age(Dataset(spark, folder).passengers)


def dedupe_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the passenger rows with exact duplicates removed."""
    return dedupe.dedupe_rows(Dataset(spark, folder).passengers)


def rank_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the versions of each passenger-leg, newest first."""
    ranked_df = versions.rank_versions(Dataset(spark, folder).silver)
    return ranked_df.select(
        *PASSENGER_LEG,
        "version_rank",
        *ENVELOPE_KEY,
        "booking_status",
        "operating_airline",
        "age",
    )


def dedupe_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest version and version count of each passenger-leg, regardless of status."""
    history = versions.versions(Dataset(spark, folder).silver, *ALL_FIELDS)
    latest_df = versions.newest(history, F.count("*").alias("num_versions"))
    detail_columns = (
        "booking_status",
        "booking_class",
        "operating_airline",
        "age",
        "uci",
    )
    return latest_df.select(
        *PASSENGER_LEG, *ENVELOPE_KEY, *detail_columns, "num_versions"
    )


def latest_confirmed(spark: SparkSession, folder: str) -> DataFrame:
    """Return the passenger-legs whose latest version is confirmed, across all dates and airlines."""
    return versions.get_confirmed_legs(
        Dataset(spark, folder).silver, *ENVELOPE_KEY, "age"
    )


def age_band_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count adults and children per declared passenger type, to expose mismatches between type and age."""
    return aggregates.count_by_age_band(
        Dataset(spark, folder).passengers, ["passenger_type"]
    )


def average_age(spark: SparkSession, folder: str) -> DataFrame:
    """Return the average age of confirmed passengers per destination airport."""
    confirmed_df = versions.get_confirmed_legs(Dataset(spark, folder).silver, "age")
    return aggregates.average_age(confirmed_df, ["destination_airport"])


def _load_bronze(spark: SparkSession, folder: str) -> DataFrame:
    return flatten.with_event_time(Dataset(spark, folder).booking_events)
