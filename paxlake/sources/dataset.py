"""Access to a dataset: a directory containing the feed's six tables as ``<name>.parquet``.

A data lake root is also a valid dataset. It has the silver and airports tables, but no pending deliveries.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from paxlake.schema import DELIVERY_SCHEMA, FLIGHTS_SCHEMA, PASSENGERS_SCHEMA, Silver
from paxlake.sources.airports import AIRPORT_COLUMNS
from paxlake.sources.filesystem import Folder
from paxlake.sources.parquet_table import MonthPartitioning, ParquetTable
from paxlake.sources.tables import read_table

_AIRPORTS_SCHEMA = ", ".join(
    f"{column['name']} {column['type']}" for column in AIRPORT_COLUMNS
)


@dataclass(frozen=True)
class Dataset:
    spark: SparkSession
    folder: str

    @property
    def passengers(self) -> DataFrame:
        """The passenger rows loaded so far, before cleaning."""
        return self._read_silver("passengers", PASSENGERS_SCHEMA)

    @property
    def flights(self) -> DataFrame:
        """The flight rows loaded so far, before cleaning."""
        return self._read_silver("flights", FLIGHTS_SCHEMA)

    @property
    def silver(self) -> Silver:
        return Silver(self.passengers, self.flights)

    @property
    def booking_events(self) -> DataFrame:
        """A delivery of decoded envelopes that has not been loaded yet."""
        return self._read("booking_events", DELIVERY_SCHEMA)

    @property
    def booking_lines(self) -> DataFrame:
        """A delivery of raw booking files that has not been loaded yet, one row per line."""
        return self._read(
            "booking_lines", "line_id bigint, file_name string, line_text string"
        )

    @property
    def airports(self) -> DataFrame:
        """The current airport reference table."""
        return self._read("airports", _AIRPORTS_SCHEMA)

    @property
    def airport_lines(self) -> DataFrame:
        """A newer version of the airport file, one row per line."""
        return self._read("airport_lines", "line_number bigint, line_text string")

    def silver_covering(self, months: Collection[str]) -> Silver:
        """Return silver tables covering at least these event months. In a lake, other partitions are pruned."""
        return Silver(
            self._read_silver("passengers", PASSENGERS_SCHEMA, months),
            self._read_silver("flights", FLIGHTS_SCHEMA, months),
        )

    def uri(self, table: str) -> str:
        relative_path = (
            table.replace("silver_", "silver/") if self._is_lake else f"{table}.parquet"
        )
        return f"{self.folder}/{relative_path}"

    @cached_property
    def _is_lake(self) -> bool:
        return Folder(self.spark, self.folder).exists("silver")

    def _read_silver(
        self, table: str, schema: StructType, months: Collection[str] | None = None
    ) -> DataFrame:
        if self._is_lake:
            return ParquetTable(
                self.spark,
                self.uri(f"silver_{table}"),
                schema,
                MonthPartitioning.of_instant(),
            ).read(months)
        return self._read(f"silver_{table}", schema)

    def _read(self, table: str, schema: StructType | str) -> DataFrame:
        return read_table(self.spark, self.uri(table), schema)
