"""Entry points that run each streaming job over all available data in a dataset folder.

Most jobs receive their input in two increments with a restart in between, to simulate scheduled
runs. Tables and checkpoints are written under ``output``, or to scratch space by default.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paxlake.functions.times import utc_midnight, utc_date
from paxlake.operators.aggregates import count_rows_by_table
from paxlake.operators.flatten import get_envelope_sizes
from paxlake.schema import DELIVERY_SCHEMA, EVENT_TIME, REPORT_YEAR
from paxlake.sources.archive import LandingFolder, split_by_file
from paxlake.sources.dataset import Dataset
from paxlake.sources.scratch import new_scratch_uri
from paxlake.sources.tables import append_table, run_concurrently
from paxlake.streaming.activity import (
    BookingSessions,
    CancellationAlerts,
    HourlyActivity,
)
from paxlake.streaming.feeds import (
    BATCH_BYTES,
    append_in_order,
    stream_booking_lines,
    stream_table,
)
from paxlake.streaming.ingest import (
    EnvelopeDeduplicator,
    FileIngest,
    LateEnvelopeRouter,
    PassengerLegJoin,
)
from paxlake.streaming.job import StreamJob
from paxlake.streaming.status import CurrentStatus, LiveCountryStats

RESTART_DAY = date(REPORT_YEAR, 7, 1)


def stream_ingest_files(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Ingest booking files into bronze and silver as they land, and return row counts per event date."""
    job = FileIngest(spark, _root(spark, output))
    landing = LandingFolder(spark)
    for lines in split_by_file(Dataset(spark, folder).booking_lines):
        landing.land(lines)
        job.catch_up(stream_booking_lines(spark, landing.uri))

    bronze, passengers, flights = (
        table.read().withColumn("event_date", utc_date(EVENT_TIME))
        for table in (job.bronze, job.passengers, job.flights)
    )
    return count_rows_by_table(
        ["event_date"],
        num_lines=bronze,
        num_corrupt=bronze.filter("is_corrupt"),
        num_passenger_rows=passengers,
        num_flight_rows=flights,
    )


def stream_dedupe_envelopes(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Deduplicate redelivered envelopes and return the size of each distinct envelope."""
    job = EnvelopeDeduplicator(spark, _root(spark, output))
    _replay_with_restart(job, "landed_at", Dataset(spark, folder).booking_events)
    return get_envelope_sizes(job.read())


def stream_join_passenger_legs(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Join the passenger and flight streams as rows are appended to both silver tables."""
    dataset = Dataset(spark, folder)
    job = PassengerLegJoin(spark, _root(spark, output))
    _replay_with_restart(
        job,
        EVENT_TIME,
        dataset.passengers.select(*job.PASSENGER_COLUMNS),
        dataset.flights.select(*job.FLIGHT_COLUMNS),
    )
    return job.read()


def stream_late_envelopes(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Route envelopes that lag far behind the feed's high-water mark to the late table, and return them."""
    job = LateEnvelopeRouter(spark, _root(spark, output))
    append_in_landing_order = partial(append_in_order, order=("landed_at", "record_id"))
    _replay_with_restart(
        job,
        "landed_at",
        Dataset(spark, folder).booking_events,
        append=append_in_landing_order,
        batch_bytes=batch_bytes,
    )
    return job.late.read().select("record_id", "landed_at", EVENT_TIME, "high_mark")


def stream_current_status(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Incrementally maintain a table with the current status of each passenger-leg."""
    job = CurrentStatus(spark, _root(spark, output))
    _replay_with_restart(job, "landed_at", Dataset(spark, folder).booking_events)
    return job.read()


def stream_country_stats(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Incrementally maintain the country statistics, accounting for cancellations."""
    dataset = Dataset(spark, folder)
    job = LiveCountryStats(spark, _root(spark, output), dataset.airports)
    _replay_with_restart(job, "landed_at", dataset.booking_events)
    return job.read()


def stream_hourly_activity(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Aggregate booking activity per event-time hour, origin country and status."""
    dataset = Dataset(spark, folder)
    job = HourlyActivity(spark, _root(spark, output), dataset.airports)
    job.catch_up(_stream_deliveries(dataset))
    return job.read()


def stream_cancellation_alerts(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Detect cancellation spikes per origin airport over sliding 24-hour windows."""
    job = CancellationAlerts(spark, _root(spark, output))
    job.catch_up(_stream_deliveries(Dataset(spark, folder)))
    return job.read()


def stream_booking_sessions(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Sessionize each customer's booking changes."""
    job = BookingSessions(spark, _root(spark, output))
    job.catch_up(_stream_deliveries(Dataset(spark, folder)))
    return job.read()


def _root(spark: SparkSession, output: str | None) -> str:
    return output or new_scratch_uri(spark, "stream")


def _stream_deliveries(dataset: Dataset) -> DataFrame:
    return stream_table(dataset.spark, dataset.uri("booking_events"), DELIVERY_SCHEMA)


def _replay_with_restart(
    job: StreamJob,
    time_column: str,
    *tables: DataFrame,
    append: Callable = append_table,
    batch_bytes: int = BATCH_BYTES,
) -> None:
    """Run a job on the rows before ``RESTART_DAY``, then restart it on the remaining rows."""
    sources_by_uri = {new_scratch_uri(job.spark, "feed"): df for df in tables}
    is_before_restart = (F.col(time_column) < utc_midnight(RESTART_DAY)).eqNullSafe(
        True
    )
    for predicate in (is_before_restart, ~is_before_restart):
        run_concurrently(
            job.spark,
            *(
                partial(append, df.filter(predicate), uri)
                for uri, df in sources_by_uri.items()
            ),
        )
        job.catch_up(
            *(
                stream_table(job.spark, uri, df.schema, batch_bytes)
                for uri, df in sources_by_uri.items()
            )
        )
