"""Streaming jobs that track the latest version of each passenger-leg.

The state store holds that version, and each batch emits only the passenger-legs it updated. The latest
version is a max aggregate, so late, duplicate and out-of-order delivery does not affect the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from paxlake.operators.aggregates import age_band_aggregates
from paxlake.operators.enrich import COUNTRY, join_destination
from paxlake.operators.flatten import flatten_passenger_legs, with_event_time
from paxlake.operators.versions import (
    select_version_columns,
    newest,
    with_unconfirmed_flag,
)
from paxlake.plans.gold import GoldRules, filter_legs_in_scope
from paxlake.schema import ENVELOPE_KEY, LEG, PASSENGER_LEG, silver_schema
from paxlake.sources.keyed import KeyedTable
from paxlake.sources.parquet_table import MonthPartitioning, ParquetTable
from paxlake.streaming.job import StreamJob

_COUNTRY = "destination_country"
_SUM_COLUMNS = ("num_adults", "num_children", "age_sum")
_EXACT_SUM_TYPE = "decimal(38,0)"


class CurrentStatus(StreamJob):
    """Upserts the current status of each passenger-leg from a delivery stream into a table."""

    COLUMNS = (
        *PASSENGER_LEG,
        *ENVELOPE_KEY,
        "booking_status",
        "operating_airline",
        "age",
    )

    def __init__(self, spark: SparkSession, uri: str):
        super().__init__(spark, uri)
        schema = silver_schema(*self.COLUMNS)
        self._table = KeyedTable(
            spark,
            f"{uri}/status",
            PASSENGER_LEG,
            schema,
            MonthPartitioning.of_departure(),
        )

    def read(self) -> DataFrame:
        return self._table.read()

    def _writer(self, deliveries: DataFrame) -> DataStreamWriter:
        latest = newest(select_version_columns(_to_versions(deliveries), *self.COLUMNS))
        return self._upserting(latest.select(*self.COLUMNS), self._table)


class LiveCountryStats(StreamJob):
    """Incrementally maintains the gold country statistics, including retractions when a passenger cancels.

    Each batch subtracts its passenger-legs' previous contributions and adds their new ones, which avoids
    a full recomputation of gold. Only the departure-month partitions of those passenger-legs are read.
    """

    def __init__(
        self,
        spark: SparkSession,
        uri: str,
        airports: DataFrame,
        rules: GoldRules = GoldRules(),
    ):
        super().__init__(spark, uri)
        self.airports = airports
        self.rules = rules
        self._seat_schema = (
            silver_schema(*LEG, "age")
            .add(rules.identity, "string")
            .add(_COUNTRY, "string")
        )
        self._seats = KeyedTable(
            spark,
            f"{uri}/seats",
            rules.keys,
            self._seat_schema,
            MonthPartitioning.of_departure(),
        )
        statistics_ddl = f"{_COUNTRY} string, num_adults long, num_children long, age_sum {_EXACT_SUM_TYPE}, avg_age double"
        self._statistics = ParquetTable(
            spark, f"{uri}/country_stats", StructType.fromDDL(statistics_ddl)
        )

    def read(self) -> DataFrame:
        return self._statistics.read().drop("age_sum")

    def _writer(self, deliveries: DataFrame) -> DataStreamWriter:
        rules = self.rules
        in_scope = filter_legs_in_scope(
            rules.with_identity(_to_versions(deliveries)), self.airports, rules
        )
        latest = newest(
            select_version_columns(
                in_scope, "age", *rules.deciding_columns, keys=rules.keys
            ),
            keys=rules.keys,
        )
        return self._per_batch(latest, self._refresh).outputMode("update")

    def _refresh(self, latest: DataFrame, batch_id: int) -> None:
        is_eligible = self.rules.is_wanted() & F.col("age").isNotNull()
        with_country = join_destination(
            latest.withColumn("age", F.when(is_eligible, F.col("age"))),
            self.airports,
            COUNTRY,
        )
        self._upsert(
            self._seats, with_country.select(*self._seat_schema.names), batch_id
        )

        idempotency_key = self._receipt(batch_id)
        if self._statistics.has_stored(idempotency_key):
            return
        upserted = self._seats.read_upserted()
        retracted = self._seats.look_up(
            upserted, self._seats.months_upserted(), before=batch_id
        )
        partial_sums = (
            self._statistics.read()
            .drop("avg_age")
            .union(_aggregate_country_sums(upserted, 1))
            .union(_aggregate_country_sums(retracted, -1))
        )
        totals = partial_sums.groupBy(_COUNTRY).agg(
            *(F.sum(name).alias(name) for name in _SUM_COLUMNS)
        )
        num_passengers = F.col("num_adults") + F.col("num_children")
        statistics = totals.filter(num_passengers > 0).withColumn(
            "avg_age", F.col("age_sum").cast("double") / num_passengers
        )
        self._statistics.replace(statistics, receipt=idempotency_key)


def _to_versions(deliveries: DataFrame) -> DataFrame:
    return with_unconfirmed_flag(flatten_passenger_legs(with_event_time(deliveries)))


def _aggregate_country_sums(seats: DataFrame, sign: int) -> DataFrame:
    """Return per-country counts and age sums, multiplied by ``sign``. Ineligible seats have a null age and add nothing."""
    sums = seats.groupBy(_COUNTRY).agg(
        *age_band_aggregates(),
        F.sum(F.col("age").cast(_EXACT_SUM_TYPE)).alias("age_sum"),
    )
    return sums.withColumns({name: F.col(name) * sign for name in _SUM_COLUMNS})
