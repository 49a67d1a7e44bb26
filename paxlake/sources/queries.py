"""Queries that run the readers and writers on a dataset. Files are written under ``output`` or to scratch space."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paxlake.operators.flatten import (
    flatten_flights,
    flatten_passengers,
    with_event_time,
)
from paxlake.sources import airports, bookings, tables, typed_csv
from paxlake.sources.archive import restore_booking_files, restore_text_file
from paxlake.sources.dataset import Dataset
from paxlake.sources.scratch import new_scratch_uri
from paxlake.specs import load_spec

ALREADY_LOADED_SQL = """
SELECT
    date_format(timestampadd(SECOND, unix_seconds(bronze.formatted_timestamp), TIMESTAMP_NTZ '1970-01-01'),
                'yyyy-MM') AS event_month,
    count(*) AS num_records,
    count(bronze.event.DataElement.travelrecord.envelopNumber, bronze.formatted_timestamp) AS num_keyed,
    count(loaded.envelop_number) AS num_already_loaded
FROM bronze
LEFT JOIN (SELECT DISTINCT envelop_number, formatted_timestamp FROM flights) AS loaded
    ON loaded.envelop_number = bronze.event.DataElement.travelrecord.envelopNumber
    AND loaded.formatted_timestamp = bronze.formatted_timestamp
GROUP BY 1
"""


def read_bookings(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Parse the raw booking files and describe each line, without persisting the result."""
    uri = restore_booking_files(Dataset(spark, dataset_dir).booking_lines)
    return bookings.describe_lines(bookings.read_bookings(spark, uri))


def read_airports(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Read the headerless airport file into a typed DataFrame."""
    return airports.read_airports(
        spark, restore_text_file(Dataset(spark, dataset_dir).airport_lines)
    )


def read_typed_csv(
    spark: SparkSession, dataset_dir: str, output: str | None = None
) -> DataFrame:
    """Export the passenger rows as headerless CSV and read them back losslessly."""
    uri = output or new_scratch_uri(spark, "csv")
    typed_csv.write_typed_csv(Dataset(spark, dataset_dir).passengers, uri)
    return typed_csv.read_typed_csv(spark, uri, load_spec("passenger_columns"))


def read_table(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Read the silver flights table, inferring the schema from its files."""
    return tables.read_table(spark, Dataset(spark, dataset_dir).uri("silver_flights"))


def overwrite_table(
    spark: SparkSession, dataset_dir: str, output: str | None = None
) -> DataFrame:
    """Write the flight history, then overwrite it with the flight rows from the delivered events."""
    dataset = Dataset(spark, dataset_dir)
    uri = output or new_scratch_uri(spark, "flights")
    tables.overwrite_table(dataset.flights, uri)
    return tables.overwrite_table(
        flatten_flights(with_event_time(dataset.booking_events)), uri
    )


def append_table(
    spark: SparkSession, dataset_dir: str, output: str | None = None
) -> DataFrame:
    """Write the passenger history, then append the passenger rows from the delivered events."""
    dataset = Dataset(spark, dataset_dir)
    uri = output or new_scratch_uri(spark, "passengers")
    tables.append_table(dataset.passengers, uri)
    return tables.append_table(
        flatten_passengers(with_event_time(dataset.booking_events)), uri
    )


def query_layer(
    spark: SparkSession,
    dataset_dir: str,
    output: str | None = None,
    sql: str = ALREADY_LOADED_SQL,
) -> DataFrame:
    """Write the ``bronze`` and ``flights`` tables and query them. The default SQL counts already loaded bronze rows."""
    dataset = Dataset(spark, dataset_dir)
    root_uri = output or new_scratch_uri(spark, "layers")
    bronze_uri = f"{root_uri}/bronze"
    flights_uri = f"{root_uri}/flights"
    tables.run_concurrently(
        spark,
        lambda: tables.overwrite_table(
            with_event_time(dataset.booking_events), bronze_uri
        ),
        lambda: tables.overwrite_table(dataset.flights, flights_uri),
    )
    return tables.query_layer(spark, sql, bronze=bronze_uri, flights=flights_uri)
