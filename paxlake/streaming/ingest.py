"""Streaming ingestion jobs: file loading, deduplication, stream-stream joins and late-data routing."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from paxlake.functions.times import DAY, shift_timestamp
from paxlake.functions.values import has_envelope_key
from paxlake.operators.flatten import travel_records, with_event_time
from paxlake.operators.joins import join_passenger_legs, filter_by_keys
from paxlake.operators.ordered import apply_ordered_scan, greatest
from paxlake.operators.skew import measure_skew
from paxlake.plans.layers import FeedFormat, create_lake_for_feed
from paxlake.schema import (
    DELIVERY_SCHEMA,
    ENVELOPE_KEY,
    EVENT_TIME,
    LEG,
    TRAVEL_RECORDS_SCHEMA,
    Silver,
    silver_schema,
)
from paxlake.sources.parquet_table import (
    MonthPartitioning,
    ParquetTable,
    IdempotencyKey,
)
from paxlake.sources.scratch import materialize
from paxlake.sources.tables import read_table, run_concurrently
from paxlake.streaming.job import StreamJob

# Compact a month partition once it has this many small files.
MAX_SMALL_FILES = 32


class FileIngest(StreamJob):
    """Appends a stream of booking lines to the lake at ``uri``, preserving data written by other loads."""

    def __init__(self, spark: SparkSession, uri: str, feed: FeedFormat = FeedFormat()):
        super().__init__(spark, uri)
        self.feed = feed
        lake = create_lake_for_feed(spark, uri, feed)
        self.bronze = lake.bronze_history
        self.passengers = lake.passengers
        self.flights = lake.flights

    def _writer(self, lines: DataFrame) -> DataStreamWriter:
        return self._per_batch(self.feed.decode(lines), self._store)

    def _store(self, decoded: DataFrame, batch_id: int) -> None:
        bronze = materialize(decoded, "bronze")
        writes = zip(
            (self.bronze, self.passengers, self.flights),
            (bronze, *self.feed.flatten(bronze)),
        )
        run_concurrently(
            self.spark,
            *(
                partial(_append_and_compact, table, rows, self._receipt(batch_id))
                for table, rows in writes
            ),
        )


class EnvelopeDeduplicator(StreamJob):
    """Deduplicates the envelopes in a delivery stream, however late they are redelivered. Null keys are dropped.

    The state store holds a SHA-256 digest per envelope instead of its arrays. A ``horizon`` such as
    ``"90 days"`` bounds the state by evicting each digest that long after the envelope's landing time.
    """

    # Streaming deduplication has no map-side step, so deduplicate in salt buckets first to limit skew from hot keys.
    LANES = 64

    def __init__(self, spark: SparkSession, uri: str, horizon: str | None = None):
        super().__init__(spark, uri)
        self.horizon = horizon

    def read(self) -> DataFrame:
        """Return the deduplicated travel records written so far."""
        return read_table(self.spark, f"{self.uri}/envelopes", TRAVEL_RECORDS_SCHEMA)

    def _writer(self, deliveries: DataFrame) -> DataStreamWriter:
        records = travel_records(
            with_event_time(deliveries), keep=["record_id", "landed_at"]
        )
        content = F.struct(
            F.unix_micros(EVENT_TIME), "envelopNumber", "passengersList", "productsList"
        )
        digest = F.unhex(F.sha2(F.to_json(content), 256))
        salt = F.pmod(F.hash("record_id"), F.lit(self.LANES))
        salted = records.dropna(subset=["envelopNumber", EVENT_TIME]).withColumns(
            {"digest": digest, "lane": salt}
        )

        deduplicate = DataFrame.dropDuplicates
        if self.horizon:
            salted = salted.withWatermark("landed_at", self.horizon)
            deduplicate = DataFrame.dropDuplicatesWithinWatermark
        deduplicated = deduplicate(
            deduplicate(salted, ["digest", "lane"]), ["digest"]
        ).select(*TRAVEL_RECORDS_SCHEMA.names)
        return deduplicated.writeStream.format("parquet").option(
            "path", f"{self.uri}/envelopes"
        )


class PassengerLegJoin(StreamJob):
    """Joins a passenger stream with a flight stream on the envelope key, regardless of which side arrives first.

    Both sides are stored in tables partitioned by event month instead of in the state store. Each micro-batch is
    joined with its matching partitions using the skew-aware batch join, which splits a large envelope across tasks.
    """

    PASSENGER_COLUMNS = (*ENVELOPE_KEY, "crid", "age")
    FLIGHT_COLUMNS = (*ENVELOPE_KEY, *LEG, "booking_status")

    def __init__(self, spark: SparkSession, uri: str):
        super().__init__(spark, uri)
        self._sides = [
            ParquetTable(
                spark,
                f"{uri}/{name}",
                silver_schema(*columns),
                MonthPartitioning.of_instant(),
            )
            for name, columns in zip(
                Silver._fields, (self.PASSENGER_COLUMNS, self.FLIGHT_COLUMNS)
            )
        ]
        joined_schema = silver_schema(
            *dict.fromkeys(self.PASSENGER_COLUMNS + self.FLIGHT_COLUMNS)
        )
        self._pairs = ParquetTable(spark, f"{uri}/pairs", joined_schema)

    def read(self) -> DataFrame:
        """Return the joined rows written so far."""
        return self._pairs.read()

    def _writer(self, passengers: DataFrame, flights: DataFrame) -> DataStreamWriter:
        tagged_passengers = passengers.select(
            *self.PASSENGER_COLUMNS, F.lit(True).alias("is_passenger")
        )
        tagged_flights = flights.select(
            *self.FLIGHT_COLUMNS, F.lit(False).alias("is_passenger")
        )
        return self._per_batch(
            tagged_passengers.unionByName(
                tagged_flights, allowMissingColumns=True
            ).filter(has_envelope_key()),
            self._pair,
        )

    def _pair(self, rows: DataFrame, batch_id: int) -> None:
        rows = materialize(rows, "batch")
        idempotency_key = self._receipt(batch_id)
        incoming = Silver(
            rows.filter("is_passenger").select(*self.PASSENGER_COLUMNS),
            rows.filter("NOT is_passenger").select(*self.FLIGHT_COLUMNS),
        )
        months = MonthPartitioning.of_instant().found_in(rows)
        stored = Silver(*(table.read(months) for table in self._sides))
        skew = measure_skew(stored.union(incoming))
        legs = filter_by_keys(
            stored.flights, incoming.passengers, ENVELOPE_KEY
        ).unionByName(incoming.flights)
        matched_passengers = filter_by_keys(
            stored.passengers, incoming.flights, ENVELOPE_KEY
        )
        joined = join_passenger_legs(legs, incoming.passengers, skew).union(
            join_passenger_legs(incoming.flights, matched_passengers, skew)
        )

        # Write the join output first: once either side's table contains the batch, a replay cannot reproduce it.
        _append_and_compact(self._pairs, joined, idempotency_key)
        run_concurrently(
            self.spark,
            *(
                partial(_append_and_compact, table, new_rows, idempotency_key)
                for table, new_rows in zip(self._sides, incoming)
            ),
        )


class LateEnvelopeRouter(StreamJob):
    """Routes deliveries more than ``max_lag`` behind the high-water mark to the ``late`` table, and the rest to ``main``.

    A record's ``high_mark`` is the maximum event time of the records that landed before it, excluding
    those whose event time is after their own landing time. Batches must arrive in landing order; an
    out-of-order batch fails the job before it is written. See :func:`paxlake.streaming.feeds.append_in_order`.
    """

    def __init__(self, spark: SparkSession, uri: str, max_lag: timedelta = DAY):
        super().__init__(spark, uri)
        self.max_lag = max_lag
        output_schema = (
            StructType([*DELIVERY_SCHEMA])
            .add(EVENT_TIME, "timestamp")
            .add("high_mark", "timestamp")
        )
        self.main = ParquetTable(spark, f"{uri}/main", output_schema)
        self.late = ParquetTable(spark, f"{uri}/late", output_schema)
        progress_schema = StructType.fromDDL(
            "landed_at timestamp, newest_event timestamp, high_mark timestamp"
        )
        self._progress = ParquetTable(spark, f"{uri}/progress", progress_schema)

    def _writer(self, deliveries: DataFrame) -> DataStreamWriter:
        return self._per_batch(with_event_time(deliveries), self._route)

    def _route(self, records: DataFrame, batch_id: int) -> None:
        idempotency_key = self._receipt(batch_id)
        progress = self._progress.read()
        if self._progress.has_stored(idempotency_key):
            return
        records = materialize(records, "batch")
        if not records.filter(
            F.col("landed_at") < progress.select("landed_at").scalar()
        ).isEmpty():
            raise ValueError(
                f"batch {batch_id} holds records that landed before some of an earlier batch"
            )

        high_marks = materialize(
            self._high_marks(records.dropna(subset="landed_at"), progress), "marks"
        )
        with_high_mark = records.join(high_marks, "landed_at", "left").select(
            *self.main.schema.names
        )
        is_late = (
            F.col(EVENT_TIME) < shift_timestamp("high_mark", -self.max_lag)
        ).eqNullSafe(True)
        run_concurrently(
            self.spark,
            partial(
                _append_and_compact,
                self.late,
                with_high_mark.filter(is_late),
                idempotency_key,
            ),
            partial(
                _append_and_compact,
                self.main,
                with_high_mark.filter(~is_late),
                idempotency_key,
            ),
        )
        self._progress.replace(
            high_marks.orderBy(F.desc("landed_at")).limit(1), receipt=idempotency_key
        )

    @staticmethod
    def _high_marks(records: DataFrame, progress: DataFrame) -> DataFrame:
        """Return the high-water mark at each landing time in the batch and at the last landing time before it."""
        valid_event_time = F.when(
            F.col(EVENT_TIME) <= F.col("landed_at"), F.col(EVENT_TIME)
        )
        # Records with the same landing time may span two batches and must not affect each other's high-water mark.
        previous_mark = progress.select(
            shift_timestamp("landed_at", -timedelta.resolution), "high_mark"
        )
        events = (
            progress.drop("high_mark")
            .union(previous_mark)
            .union(records.select("landed_at", valid_event_time))
        )
        max_event_times = events.groupBy("landed_at").agg(
            F.max("newest_event").alias("newest_event")
        )
        return apply_ordered_scan(
            max_event_times.withColumn("feed", F.lit(0)),
            ["feed"],
            lambda rows, scan: scan(
                rows, ["landed_at"], high_mark=greatest(F.col("newest_event"))
            ),
        ).drop("feed")


def _append_and_compact(
    table: ParquetTable, rows: DataFrame, receipt: IdempotencyKey
) -> None:
    """Append a batch idempotently, then compact so that a long-running stream does not accumulate small files."""
    table.append(rows, receipt)
    table.compact(min_files=MAX_SMALL_FILES, months=table.last_months())
