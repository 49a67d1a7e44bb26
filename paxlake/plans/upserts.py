"""Incremental updates to the stored gold table and the airport directory, without a full rebuild."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paxlake.operators.aggregates import passenger_count, union_with_label
from paxlake.operators.dedupe import dedupe_by_key
from paxlake.operators.enrich import COUNTRY, build_airport_lookup
from paxlake.operators.versions import newest
from paxlake.plans.gold import (
    GoldRules,
    build_gold,
    get_current_passenger_legs,
    enrich_passenger_legs,
    select_gold,
)
from paxlake.schema import ENVELOPE_KEY, Silver
from paxlake.sources.airports import AIRPORT_FIELDS, read_airport_lines
from paxlake.sources.keyed import KeyedTable
from paxlake.sources.parquet_table import MonthPartitioning, ParquetTable
from paxlake.sources.scratch import materialize
from paxlake.sources.tables import overwrite_table, read_table


class GoldTable:
    """A gold table that upserts a batch by reading, shuffling and writing only the affected data.

    Passenger-legs that no longer qualify for gold keep their latest version as a tombstone, hidden from readers,
    so a late-arriving older version cannot restore a cancelled booking. Changing the rules or airports requires
    a rebuild.
    """

    def __init__(
        self,
        spark: SparkSession,
        uri: str,
        airports: DataFrame,
        rules: GoldRules = GoldRules(),
    ):
        self.airports = airports
        self.rules = rules
        self.seats = KeyedTable(
            spark, uri, rules.keys, months=MonthPartitioning.of_departure()
        )

    def read(self, departure_months: Collection[str] | None = None) -> DataFrame:
        return select_gold(self.seats.read(departure_months), self.rules)

    def rebuild(self, silver: Silver, version: int | None = None) -> None:
        self.seats.replace(
            get_current_passenger_legs(silver, self.airports, self.rules), version
        )

    def upsert(
        self,
        read_history: Callable[[list[str]], Silver],
        batch: Silver,
        version: int | None = None,
    ) -> DataFrame:
        """Upsert ``batch`` so that gold matches a full rebuild from the history and the batch.

        ``read_history`` reads the given event months, which may or may not include the batch already. It is needed
        because batch rows also join to earlier rows with the same envelope key. Returns the changed gold rows,
        with ``change`` set to insert, update or delete.
        """
        keys = self.rules.keys
        envelope_keys = batch.passengers.select(*ENVELOPE_KEY).union(
            batch.flights.select(*ENVELOPE_KEY)
        )
        envelope_keys = materialize(envelope_keys.dropna().distinct(), "envelopes")
        affected_months = sorted(
            set(MonthPartitioning.of_instant().found_in(envelope_keys))
            & set(self.rules.months)
        )
        matching_history = Silver(
            *(
                materialize(df.join(envelope_keys, [*ENVELOPE_KEY], "semi"))
                for df in read_history(affected_months)
            )
        )

        updates_df = materialize(
            get_current_passenger_legs(
                matching_history.union(batch), self.airports, self.rules
            ),
            "offered",
        )
        old_df = materialize(
            self.seats.look_up(
                updates_df, MonthPartitioning.of_departure().found_in(updates_df)
            ),
            "replaced",
        )
        new_df = newest(old_df.unionByName(updates_df), keys=keys)
        self.seats.upsert(new_df, version=version)

        changes_df = compare_by_key(
            select_gold(old_df, self.rules),
            select_gold(new_df, self.rules),
            keys,
            only_old="delete",
        )
        return changes_df.filter(F.col("change") != "unchanged")


def restate_gold(
    gold_uri: str, silver: Silver, airports: DataFrame, rules: GoldRules = GoldRules()
) -> DataFrame:
    """Restate the stored gold table to match a full rebuild with a new airport directory.

    Existing rows are only re-enriched. Silver is used only for home airports that have no rows in gold yet.
    Returns ``num_passengers`` per destination ``old_country`` and ``new_country``, with ``change`` set to
    insert, delete, moved or unchanged.
    """
    old_df = read_table(airports.sparkSession, gold_uri).drop(
        MonthPartitioning.of_departure().name
    )
    home_airports = build_airport_lookup(airports, "origin", COUNTRY).filter(
        F.col("origin_country") == rules.country
    )
    retained_df = old_df.join(home_airports, "origin_airport", "semi").drop(
        "destination_country"
    )
    new_origins = materialize(
        home_airports.join(
            old_df.select("origin_airport").distinct(), "origin_airport", "anti"
        ),
        "origins",
    )
    new_df = enrich_passenger_legs(retained_df, airports, rules).select(*old_df.columns)
    if not new_origins.isEmpty():
        flights = silver.flights.join(new_origins, "origin_airport", "semi")
        new_df = new_df.unionByName(
            build_gold(Silver(silver.passengers, flights), airports, rules)
        )
    new_df = materialize(new_df, "gold")

    is_new = F.col("is_new")
    country = F.col("destination_country")
    comparison = union_with_label("is_new", {False: old_df, True: new_df}).groupBy(
        *rules.keys
    )
    comparison = comparison.agg(
        F.when(F.bool_and(is_new), "insert")
        .when(~F.bool_or(is_new), "delete")
        .alias("change"),
        F.max(F.when(~is_new, country)).alias("old_country"),
        F.max(F.when(is_new, country)).alias("new_country"),
    )
    matched_change = F.when(
        F.col("old_country").eqNullSafe(F.col("new_country")), "unchanged"
    ).otherwise("moved")
    changes = comparison.groupBy(
        F.coalesce("change", matched_change).alias("change"),
        "old_country",
        "new_country",
    )
    changes = materialize(changes.agg(passenger_count()), "changes")
    overwrite_table(new_df, gold_uri)
    return changes


def upsert_airports(
    directory: ParquetTable, file_uri: str, quarantine_uri: str
) -> DataFrame:
    """Upsert a new version of the airport file into the stored directory.

    Lines are deduplicated by id, keeping the last. Lines without an id are quarantined, and stored
    entries missing from the file are retained. Returns the merged entries, with ``change`` set to insert,
    update, unchanged or absent.
    """
    lines = read_airport_lines(directory.spark, file_uri)
    has_id = F.col("airport_id").isNotNull()
    rejected_df = lines.filter(~has_id).select(
        "line_text", F.lit("no_airport_id").alias("reason")
    )
    overwrite_table(rejected_df, quarantine_uri)

    updates_df = dedupe_by_key(
        lines.filter(has_id).drop("line_text"), ["airport_id"], ["line_order"]
    )
    merged_df = compare_by_key(
        directory.read(), updates_df.select(*AIRPORT_FIELDS), ["airport_id"], "absent"
    )
    merged_df = materialize(merged_df, "airports")
    directory.replace(merged_df.drop("change"))
    return merged_df


def compare_by_key(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str], only_old: str
) -> DataFrame:
    """Diff two keyed tables and return one row per key, preferring the new row over the old.

    The ``change`` column is insert, update, unchanged, or ``only_old`` for a key missing from the new table.
    """
    row = F.struct(*old_df.columns)
    combined_df = old_df.select(*keys, row.alias("old")).unionByName(
        new_df.select(*keys, row.alias("new")), allowMissingColumns=True
    )
    paired_df = combined_df.groupBy(*keys).agg(
        F.max("old").alias("old"), F.max("new").alias("new")
    )
    change = (
        F.when(F.col("old").isNull(), "insert")
        .when(F.col("new").isNull(), only_old)
        .when(F.col("old") == F.col("new"), "unchanged")
        .otherwise("update")
    )
    diff_df = paired_df.select(
        F.coalesce("new", "old").alias("row"), change.alias("change")
    )
    return diff_df.select("row.*", "change")
