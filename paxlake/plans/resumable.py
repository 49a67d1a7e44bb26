"""Resumable, exactly-once file ingestion from a landing directory."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice
from typing import NamedTuple
from urllib.parse import unquote
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from paxlake.plans.layers import FeedFormat, create_lake_for_feed
from paxlake.schema import Silver
from paxlake.sources.bookings import list_booking_files
from paxlake.sources.filesystem import escape_glob
from paxlake.sources.parquet_table import ParquetTable, IdempotencyKey
from paxlake.sources.scratch import materialize

_WRITER = "file-loader"
_FILE_LIST_SCHEMA = StructType().add("file_path", "string")
_MAX_SMALL_FILES = 32


class Batch(NamedTuple):
    receipt: IdempotencyKey
    bronze: DataFrame
    silver: Silver


class FileLoader:
    """Appends new booking files to a lake in batches, preserving data written by other loads.

    Each batch claims its files, then stages its bronze, passenger and flight rows, which stay invisible to readers.
    Closing the batch commits all three tables and records its files in the ledger. Completed steps are skipped
    on retry. The landing directory is listed once per run.
    """

    def __init__(
        self,
        spark: SparkSession,
        input_uri: str,
        output_uri: str,
        feed: FeedFormat = FeedFormat(),
        files_per_batch: int = 5_000,
    ):
        self.spark = spark
        self.input_uri = input_uri
        self.feed = feed
        self.files_per_batch = files_per_batch
        self._lake = create_lake_for_feed(spark, output_uri, feed)
        self._claim = ParquetTable(
            spark, f"{output_uri}/claimed_files", _FILE_LIST_SCHEMA
        )
        self._ledger = ParquetTable(
            spark, f"{output_uri}/loaded_files", _FILE_LIST_SCHEMA
        )
        self._waiting: Iterator[str] | None = None

    def run(self) -> int:
        """Resume any interrupted batch, load all new files and return the number of batches completed."""
        num_batches = 0
        while (batch := self.open_batch()) is not None:
            self.close_batch(batch)
            num_batches += 1
        return num_batches

    def open_batch(self) -> Batch | None:
        """Resume the unfinished batch or claim new files, and stage the bronze rows. Return ``None`` if idle."""
        if (idempotency_key := self._unfinished() or self._claim_files()) is None:
            return None
        paths = [
            escape_glob(unquote(row.file_path)) for row in self._claim.read().collect()
        ]
        bronze = self._lake.bronze_history.prepare(
            self.feed.decode(self.spark.read.text(paths)), idempotency_key
        )
        return Batch(idempotency_key, bronze, self.feed.flatten(bronze))

    def store_passengers(self, batch: Batch) -> None:
        self._lake.passengers.prepare(batch.silver.passengers, batch.receipt)

    def store_flights(self, batch: Batch) -> None:
        self._lake.flights.prepare(batch.silver.flights, batch.receipt)

    def close_batch(self, batch: Batch) -> None:
        self.store_passengers(batch)
        self.store_flights(batch)
        self._lake.append_silver(batch.silver, batch.receipt)
        self._lake.bronze_history.append(batch.bronze, batch.receipt)
        self._ledger.append(self._claim.read(), batch.receipt)
        self._ledger.compact(min_files=_MAX_SMALL_FILES)

    def loaded_files(self) -> DataFrame:
        """Return the ``file_path`` of every fully loaded file."""
        return self._ledger.read()

    def read_bronze(self) -> DataFrame:
        self._finish_closing()
        return self._lake.bronze_history.read()

    def read_silver(self) -> Silver:
        self._finish_closing()
        return self._lake.read_silver()

    def _unfinished(self) -> IdempotencyKey | None:
        claimed_batch_id = self._claim.last_batch(_WRITER)
        return (
            IdempotencyKey(_WRITER, claimed_batch_id)
            if claimed_batch_id not in (None, self._ledger.last_batch(_WRITER))
            else None
        )

    def _claim_files(self) -> IdempotencyKey | None:
        if self._waiting is None:
            pending_df = list_booking_files(self.spark, self.input_uri).join(
                self.loaded_files(), "file_path", "anti"
            )
            self._waiting = (
                row.file_path
                for row in materialize(pending_df, "waiting").toLocalIterator()
            )
        if not (paths := list(islice(self._waiting, self.files_per_batch))):
            self._waiting = None
            return None
        idempotency_key = IdempotencyKey(_WRITER, uuid4().hex)
        self._claim.replace(
            self.spark.createDataFrame(pa.table({"file_path": paths})).coalesce(1),
            receipt=idempotency_key,
        )
        return idempotency_key

    def _finish_closing(self) -> None:
        """Complete a batch that was interrupted after committing only some of its tables."""
        idempotency_key = self._unfinished()
        if idempotency_key and (
            self._lake.passengers.has_stored(idempotency_key)
            or self._lake.flights.has_stored(idempotency_key)
        ):
            self.close_batch(self.open_batch())
