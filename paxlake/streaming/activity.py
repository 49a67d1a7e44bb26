"""Streaming event-time aggregations of booking activity. Late records update the existing result rows."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from paxlake.functions.times import (
    MINUTE,
    to_micros,
    month_label,
    months_since_epoch,
    shift_timestamp,
    utc_date,
    utc_month,
)
from paxlake.functions.values import has_status, has_customer_id
from paxlake.operators.aggregates import union_with_label
from paxlake.operators.enrich import COUNTRY, join_origin
from paxlake.operators.flatten import flatten_flights, with_event_time
from paxlake.operators.joins import join_summary
from paxlake.operators.ordered import Scan, apply_ordered_scan, greatest
from paxlake.schema import CANCELLED, CONFIRMED, EVENT_TIME, PASSENGER_LIST, WAITLISTED
from paxlake.sources.keyed import KeyedTable
from paxlake.sources.parquet_table import MONTH_COLUMN, MonthPartitioning
from paxlake.sources.scratch import materialize
from paxlake.streaming.job import StreamJob


class HourlyActivity(StreamJob):
    """Counts the flight rows in a delivery stream per UTC hour, origin country and status."""

    def __init__(self, spark: SparkSession, uri: str, airports: DataFrame):
        super().__init__(spark, uri)
        self.airports = airports
        schema = StructType.fromDDL(
            "window_start timestamp, origin_country string, "
            "num_legs long, num_confirmed long, num_cancelled long, num_waitlisted long"
        )
        keys = ["window_start", "origin_country"]
        self._table = KeyedTable(
            spark,
            f"{uri}/hours",
            keys,
            schema,
            MonthPartitioning.of_instant("window_start"),
        )

    def read(self) -> DataFrame:
        return self._table.read()

    def _writer(self, deliveries: DataFrame) -> DataStreamWriter:
        legs = join_origin(
            flatten_flights(with_event_time(deliveries)), self.airports, COUNTRY
        )
        hourly_counts = legs.groupBy(
            F.window(EVENT_TIME, "1 hour"), "origin_country"
        ).agg(
            F.count("*").alias("num_legs"),
            *(
                F.count_if(has_status(status)).alias(f"num_{status.lower()}")
                for status in (CONFIRMED, CANCELLED, WAITLISTED)
            ),
        )
        return self._upserting(_with_window_start(hourly_counts), self._table)


class CancellationAlerts(StreamJob):
    """Detects spikes in cancelled seats per origin airport over sliding event-time windows."""

    def __init__(
        self,
        spark: SparkSession,
        uri: str,
        length: str = "24 hours",
        slide: str = "6 hours",
    ):
        super().__init__(spark, uri)
        self.length = length
        self.slide = slide
        schema = StructType.fromDDL(
            "origin_airport string, window_start timestamp, num_seats long, num_cancelled long"
        )
        keys = ["origin_airport", "window_start"]
        self._table = KeyedTable(
            spark,
            f"{uri}/windows",
            keys,
            schema,
            MonthPartitioning.of_instant("window_start"),
        )

    def read(self, min_cancelled: int = 4, min_share: float = 0.25) -> DataFrame:
        """Return the windows that currently meet both thresholds. Late confirmed seats can retract an alert."""
        num_cancelled = F.col("num_cancelled")
        return self._table.read().filter(
            (num_cancelled >= min_cancelled)
            & (num_cancelled >= min_share * F.col("num_seats"))
        )

    def _writer(self, deliveries: DataFrame) -> DataStreamWriter:
        records = with_event_time(deliveries).withColumn(
            "seats", F.zeroifnull(F.array_size(PASSENGER_LIST))
        )
        legs = flatten_flights(records, keep=["seats"]).dropna(subset="origin_airport")
        window_counts = legs.groupBy(
            "origin_airport", F.window(EVENT_TIME, self.length, self.slide)
        ).agg(
            F.sum("seats").alias("num_seats"),
            F.sum(F.when(has_status(CANCELLED), F.col("seats")).otherwise(0)).alias(
                "num_cancelled"
            ),
        )
        return self._upserting(
            _with_window_start(window_counts).filter(F.col("num_cancelled") > 0),
            self._table,
        )


class BookingSessions(StreamJob):
    """Sessionizes each customer's booking changes. Inactivity longer than ``gap`` ends a session.

    Spark's session windows need a watermark to close. This job instead merges each batch with its customers'
    stored sessions, so an arbitrarily late record can still merge two sessions. A session is written to every
    month partition it overlaps, so a batch only reads the partitions within one gap of its own events.
    """

    def __init__(self, spark: SparkSession, uri: str, gap: timedelta = 30 * MINUTE):
        super().__init__(spark, uri)
        self.gap = gap
        schema = StructType.fromDDL(
            "crid string, session_start timestamp, session_end timestamp, num_records long"
        )
        keys = ["crid", "session_start", "month"]
        partitioning = MonthPartitioning(MONTH_COLUMN, F.col("month"))
        self._table = KeyedTable(
            spark, f"{uri}/sessions", keys, schema.add("month", "string"), partitioning
        )

    def read(self) -> DataFrame:
        return (
            self._table.read()
            .filter(F.col("month") == utc_month("session_start"))
            .drop("month")
        )

    def _writer(self, deliveries: DataFrame) -> DataStreamWriter:
        customer_id = F.explode(F.array_distinct(f"{PASSENGER_LIST}.crid")).alias(
            "crid"
        )
        events = (
            with_event_time(deliveries)
            .dropna(subset=EVENT_TIME)
            .select(customer_id, EVENT_TIME)
        )
        return self._per_batch(events.filter(has_customer_id()), self._absorb)

    def _absorb(self, events: DataFrame, batch_id: int) -> None:
        if batch_id < self._table.next_version():
            return
        # Events in the same gap-sized time bucket always share a session, so pre-aggregate them into one interval.
        buckets = events.groupBy(
            "crid",
            F.floor(F.unix_micros(EVENT_TIME) / to_micros(self.gap)).alias("stretch"),
        )
        new_intervals = buckets.agg(
            F.min(EVENT_TIME).alias("session_start"),
            F.max(EVENT_TIME).alias("session_end"),
            F.count("*").alias("num_records"),
        )
        new_intervals = materialize(new_intervals.drop("stretch"), "stretches")
        intervals = union_with_label(
            "is_stored",
            {True: self._sessions_near(new_intervals), False: new_intervals},
        )
        changes = apply_ordered_scan(intervals, ["crid"], self._changes)
        changes_by_month = changes.withColumn(
            "month", _explode_months("session_start", "session_end")
        )
        self._table.upsert(changes_by_month, F.col("_is_absorbed"), batch_id)

    def _sessions_near(self, new_intervals: DataFrame) -> DataFrame:
        """Return the stored sessions within one gap of the time range of new events, per customer and month."""
        bounds = new_intervals.withColumns(
            {
                "since": shift_timestamp("session_start", -self.gap),
                "until": shift_timestamp("session_end", self.gap),
            }
        )
        bounds = bounds.withColumn("month", _explode_months("since", "until")).groupBy(
            "crid", "month"
        )
        bounds = materialize(
            bounds.agg(F.min("since").alias("since"), F.max("until").alias("until")),
            "reach",
        )
        stored = self._table.look_up(
            bounds, MonthPartitioning(MONTH_COLUMN, F.col("month")).found_in(bounds)
        )
        overlapping = join_summary(stored, bounds, ["crid", "month"]).filter(
            "session_end >= since AND session_start <= until"
        )
        return overlapping.select(*new_intervals.columns).distinct()

    def _changes(self, intervals: DataFrame, scan: Scan) -> DataFrame:
        """Return new or updated sessions to upsert, and stored sessions to delete because they merged into an earlier one."""
        order = ["session_start", "is_stored"]
        start = F.col("session_start")
        with_max_end = scan(intervals, order, reach=greatest(F.col("session_end")))
        new_session_start = F.when(
            F.col("reach").isNull() | (start > shift_timestamp("reach", self.gap)),
            start,
        )
        sessionized = scan(
            with_max_end, order, opened=greatest(new_session_start)
        ).withColumn("opened", F.coalesce(new_session_start, "opened"))

        sessions = sessionized.groupBy(
            "crid", F.col("opened").alias("session_start")
        ).agg(
            F.max("session_end").alias("session_end"),
            F.sum("num_records").alias("num_records"),
            F.bool_and("is_stored").alias("is_stored"),
        )
        upserts = sessions.filter(~F.col("is_stored")).drop("is_stored")
        deletes = sessionized.filter(
            F.col("is_stored") & (start != F.col("opened"))
        ).select(*upserts.columns)
        return union_with_label("_is_absorbed", {False: upserts, True: deletes})


def _explode_months(start_column: str, end_column: str) -> Column:
    """Generate one row per UTC month between two timestamp columns, inclusive."""
    return F.explode(
        F.transform(
            F.sequence(
                *(
                    months_since_epoch(utc_date(column))
                    for column in (start_column, end_column)
                )
            ),
            month_label,
        )
    )


def _with_window_start(df: DataFrame) -> DataFrame:
    return df.withColumn("window", F.col("window.start")).withColumnRenamed(
        "window", "window_start"
    )
