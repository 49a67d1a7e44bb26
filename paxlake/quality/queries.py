"""Data quality queries on a dataset folder. Quarantined rows are written under ``output`` or to scratch space."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paxlake.operators.aggregates import union_with_label
from paxlake.quality import deliveries, lines, silver
from paxlake.sources.dataset import Dataset
from paxlake.sources.scratch import new_scratch_uri
from paxlake.sources.tables import run_concurrently


def quarantine_booking_lines(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the valid raw lines, quarantine the rest with a reason, and return each line's verdict."""
    uri = output or new_scratch_uri(spark, "lines")
    accepted_df, quarantined_df = lines.quarantine_lines(
        Dataset(spark, folder).booking_lines, uri
    )
    columns = ("line_id", "file_name", "verdict")
    return accepted_df.select(*columns).union(quarantined_df.select(*columns))


def infer_booking_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Return the fields and types observed in the raw booking files, and when each first appeared."""
    return lines.build_field_inventory(Dataset(spark, folder).booking_lines)


def validate_silver_rows(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Quarantine silver rows whose values would distort the reports, and count the failures per rule."""
    dataset = Dataset(spark, folder)
    quarantine_root = output or new_scratch_uri(spark, "quarantine")
    passenger_results, flight_results = run_concurrently(
        spark,
        lambda: silver.validate_rows(
            dataset.passengers,
            silver.passenger_rules(),
            f"{quarantine_root}/passengers",
        ),
        lambda: silver.validate_rows(
            dataset.flights, silver.flight_rules(), f"{quarantine_root}/flights"
        ),
    )
    return union_with_label(
        "table_name", {"passengers": passenger_results, "flights": flight_results}
    )


def silver_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the string columns of both silver tables."""
    tables = Dataset(spark, folder).silver._asdict()
    return union_with_label(
        "table_name",
        {name: silver.profile_text_columns(df) for name, df in tables.items()},
    )


def envelope_key_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find the envelope keys for which joining passengers to legs drops rows or mixes two bookings."""
    return silver.audit_envelope_keys(Dataset(spark, folder).silver)


def unknown_airport_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Find the airport codes in use that the directory cannot resolve cleanly, with affected flight row counts."""
    dataset = Dataset(spark, folder)
    return silver.find_unknown_airport_codes(dataset.flights, dataset.airports)


def gold_row_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows remaining after each stage from silver to gold."""
    dataset = Dataset(spark, folder)
    return silver.gold_row_funnel(dataset.silver, dataset.airports)


def delivery_lateness(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily feed health metrics: envelope arrival delays and redelivery counts."""
    return deliveries.delivery_lateness(Dataset(spark, folder).booking_events)
