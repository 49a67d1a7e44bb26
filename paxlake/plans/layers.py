"""Storage layers: bronze holds the raw envelopes and silver holds their flattened history."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from functools import cached_property, partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from paxlake.operators.dedupe import split_and_dedupe
from paxlake.operators.flatten import (
    FLIGHT_ROWS,
    PASSENGER_ROWS,
    flatten_envelopes,
    travel_records,
    with_event_time,
)
from paxlake.operators.joins import join_null_safe, filter_by_keys
from paxlake.schema import BOOKING_SCHEMA, ENVELOPE_KEY, EVENT_TIME, Silver
from paxlake.sources.airports import AIRPORT_COLUMNS
from paxlake.sources.bookings import decode_files, read_booking_lines
from paxlake.sources.filesystem import Folder
from paxlake.sources.parquet_table import (
    TARGET_FILE_BYTES,
    MonthPartitioning,
    ParquetTable,
    IdempotencyKey,
)
from paxlake.sources.tables import overwrite_table, run_concurrently
from paxlake.sources.typed_csv import ColumnSpec

_TRAVEL_RECORDS = "travelrecord"


class FeedFormat(NamedTuple):
    """Schema and specs for parsing and flattening input files. Extend the defaults to add fields to silver.

    With ``keep_unlisted``, the raw JSON is retained as ``line_json`` in bronze and as ``record_json`` in the
    travel records. A spec can then select any field, including those added to the feed later.
    """

    booking_schema: StructType = BOOKING_SCHEMA
    passenger_spec: Mapping = PASSENGER_ROWS
    flight_spec: Mapping = FLIGHT_ROWS
    airport_spec: ColumnSpec = AIRPORT_COLUMNS
    keep_unlisted: bool = False

    def decode(self, lines: DataFrame) -> DataFrame:
        """Parse a batch or streaming text scan of booking files into bronze rows."""
        return with_event_time(
            decode_files(lines, self.booking_schema, self.keep_unlisted)
        )

    def flatten(self, bronze: DataFrame) -> Silver:
        return flatten_envelopes(bronze, self.passenger_spec, self.flight_spec)

    def carrying(self, column: str) -> FeedFormat:
        """Return a copy of this format that passes a bronze column through to the passenger and flight rows."""
        specs = (self.passenger_spec, self.flight_spec)
        passenger_spec, flight_spec = (
            {**spec, "select": [*spec["select"], {"name": column}]} for spec in specs
        )
        return self._replace(passenger_spec=passenger_spec, flight_spec=flight_spec)


class Lake:
    """A data lake of plain Parquet tables under one root directory. Table directories are never nested.

    ``bronze`` holds the input of the latest batch load; resumable and streaming loads append to ``bronze_history``.
    All three load types append to the same ``passengers`` and ``flights`` tables, partitioned by event month.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.airports_uri = f"{self.root}/airports"
        self.bronze_uri = f"{self.root}/bronze"
        self.silver_uri = f"{self.root}/silver"
        self.seats_uri = f"{self.root}/seats"
        self.gold_uri = f"{self.root}/gold"
        self.reports_uri = f"{self.root}/reports"

    @cached_property
    def bronze_history(self) -> ParquetTable:
        return ParquetTable(self.spark, f"{self.root}/bronze_history")

    @cached_property
    def travel_records(self) -> ParquetTable:
        return ParquetTable(self.spark, f"{self.silver_uri}/{_TRAVEL_RECORDS}")

    @cached_property
    def passengers(self) -> ParquetTable:
        return ParquetTable(
            self.spark,
            f"{self.silver_uri}/passengers",
            months=MonthPartitioning.of_instant(),
        )

    @cached_property
    def flights(self) -> ParquetTable:
        return ParquetTable(
            self.spark,
            f"{self.silver_uri}/flights",
            months=MonthPartitioning.of_instant(),
        )

    def report_uri(self, name: str) -> str:
        return f"{self.reports_uri}/{name}"

    def overwrites(self, uri: str) -> bool:
        """Return whether a URI is inside a directory that is overwritten on every run."""
        overwritten_uris = (
            self.airports_uri,
            self.bronze_uri,
            self.travel_records.uri,
            self.gold_uri,
            self.reports_uri,
        )
        return any(
            Folder(self.spark, uri).is_within(Folder(self.spark, folder))
            for folder in overwritten_uris
        )

    def read_silver(
        self, months: Collection[str] | None = None, since: int = 0
    ) -> Silver:
        """Read the silver history, optionally limited to event ``months`` or to rows written ``since`` a version."""
        return Silver(
            self.passengers.read(months, since), self.flights.read(months, since)
        )

    def silver_version(self) -> int:
        """Return the latest version reached by both the passengers and flights tables."""
        return min(self.passengers.version(), self.flights.version())

    def tables_below(self, uri: str) -> list[ParquetTable]:
        return [
            ParquetTable(self.spark, f"{uri}/{name}")
            for name in Folder(self.spark, uri).glob("[!_.]*")
        ]

    def superseded(self) -> list[str]:
        """List files from earlier runs whose rows have been rewritten or replaced. They are safe to delete."""
        folders = (self.root, self.silver_uri, self.seats_uri, self.reports_uri)
        return [
            uri
            for folder in folders
            for table in self.tables_below(folder)
            for uri in table.superseded()
        ]

    def append_silver(
        self,
        silver: Silver,
        idempotency_key: IdempotencyKey | None = None,
        bulk: bool = False,
    ) -> None:
        run_concurrently(
            self.spark,
            partial(
                self.passengers.append, silver.passengers, idempotency_key, bulk=bulk
            ),
            partial(self.flights.append, silver.flights, idempotency_key, bulk=bulk),
        )


def create_lake_for_feed(spark: SparkSession, root: str, feed: FeedFormat) -> Lake:
    """Create a lake whose history tables read as empty DataFrames with the feed's schema until the first load."""
    lake = Lake(spark, root)
    bronze = feed.decode(spark.read.text([]))
    lake.bronze_history.schema = bronze.schema
    lake.passengers.schema, lake.flights.schema = (
        df.schema for df in feed.flatten(bronze)
    )
    return lake


def build_bronze(
    lake: Lake, input_uri: str, feed: FeedFormat = FeedFormat()
) -> DataFrame:
    """Overwrite bronze with the booking files in a directory, retaining corrupt lines and unparseable timestamps."""
    return overwrite_table(
        feed.decode(read_booking_lines(lake.spark, input_uri)), lake.bronze_uri
    )


def write_bronze(lake: Lake, envelopes: DataFrame) -> DataFrame:
    """Overwrite bronze with a batch of decoded envelopes, adding the event time column."""
    return overwrite_table(with_event_time(envelopes), lake.bronze_uri)


def load_silver(lake: Lake, bronze: DataFrame, feed: FeedFormat = FeedFormat()) -> None:
    """Load a bronze batch into silver, overwriting the travel records and appending the flattened rows."""
    run_concurrently(
        lake.spark,
        partial(lake.travel_records.replace, travel_records(bronze)),
        partial(lake.append_silver, feed.flatten(bronze)),
    )


def dedupe_layer(
    spark: SparkSession, uri: str, tables: Sequence[str] | None = None
) -> None:
    """Deduplicate the given tables in a layer, or all of its tables by default.

    Only month partitions with new rows since their last deduplication are read and rewritten.
    """
    run_concurrently(
        spark, *(table.deduplicate for table in _get_layer_tables(spark, uri, tables))
    )


def compact_layer(
    spark: SparkSession, uri: str, target_bytes: int = TARGET_FILE_BYTES
) -> None:
    """Compact the small files left by repeated loads in a layer's tables. The data is unchanged."""
    run_concurrently(
        spark,
        *(
            partial(table.compact, target_bytes)
            for table in _get_layer_tables(spark, uri)
        ),
    )


def merge_into_silver(lake: Lake, batch: Silver) -> None:
    """Append only the batch rows not already in silver, so that no duplicates are introduced.

    Unlike appending and then deduplicating, this rewrites no files and reads only the batch's month partitions.
    The merge is idempotent.
    """

    def merge(table: ParquetTable, df: DataFrame) -> None:
        unique_df, deduped_df = split_and_dedupe(df)
        new_df = unique_df.unionByName(deduped_df)
        if table.exists():
            existing_df = filter_by_keys(
                table.read(table.months.found_in(df)), df, ENVELOPE_KEY
            )
            new_df = join_null_safe(new_df, existing_df, existing_df.columns, "anti")
        table.append(new_df, distinct=True)

    run_concurrently(
        lake.spark,
        partial(merge, lake.passengers, batch.passengers),
        partial(merge, lake.flights, batch.flights),
    )


def _get_layer_tables(
    spark: SparkSession, uri: str, names: Sequence[str] | None = None
) -> list[ParquetTable]:
    """Return a layer's tables. History tables are partitioned by event month; travel records hold a single batch."""
    tables = []
    for name in Folder(spark, uri).glob("[!_.]*") if names is None else names:
        table = ParquetTable(
            spark,
            f"{uri}/{name}",
            months=None if name == _TRAVEL_RECORDS else MonthPartitioning.of_instant(),
        )
        if names is not None or table.exists():
            if (
                name not in (_TRAVEL_RECORDS, *Silver._fields)
                and EVENT_TIME not in table.read().columns
            ):
                table.months = None
            tables.append(table)
    return tables
