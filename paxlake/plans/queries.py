"""Entry points for running the layer jobs and gold reports on a dataset directory.

Jobs that persist data write under ``output``, which defaults to a scratch directory that lasts for the
lifetime of the Spark application. Their results are read back from the written data.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paxlake.functions.times import utc_midnight, parse_day, utc_date, utc_month
from paxlake.functions.values import has_customer_id
from paxlake.operators.aggregates import count_rows_by_table, union_with_label
from paxlake.operators.flatten import (
    apply_transform_spec,
    flatten_envelopes,
    flatten_passengers,
    with_event_time,
)
from paxlake.operators.joins import join_null_safe
from paxlake.plans import end_to_end, erasure, gold, layers, reports, upserts
from paxlake.plans.backfill import backfill
from paxlake.plans.gold import GoldRules
from paxlake.plans.layers import FeedFormat, Lake
from paxlake.plans.resumable import FileLoader
from paxlake.schema import (
    ENVELOPE_KEY,
    EVENT_TIME,
    PASSENGER_LEG,
    REPORT_YEAR,
    TRAVEL_RECORD,
    Silver,
    silver_schema,
)
from paxlake.sources.airports import read_airport_lookup
from paxlake.sources.archive import (
    restore_booking_files,
    restore_text_file,
    split_at_file,
    split_by_file,
)
from paxlake.sources.bookings import describe_lines
from paxlake.sources.dataset import Dataset
from paxlake.sources.parquet_table import (
    MONTH_COLUMN,
    TARGET_FILE_BYTES,
    MonthPartitioning,
    ParquetTable,
)
from paxlake.sources.scratch import materialize, new_scratch_uri
from paxlake.sources.tables import (
    append_table,
    overwrite_table,
    read_table,
    run_concurrently,
)
from paxlake.sources.typed_csv import ColumnSpec
from paxlake.specs import load_spec
from paxlake.streaming.feeds import stream_booking_lines
from paxlake.streaming.ingest import FileIngest

START_DATE = f"{REPORT_YEAR}-01-01"
END_DATE = f"{REPORT_YEAR}-12-31"
MIDYEAR = date(REPORT_YEAR, 7, 1)
SECOND_DELIVERY_FROM = f"bookings_{MIDYEAR:%Y-%m}"
BACKFILL_MONTHS = tuple(f"{REPORT_YEAR}-{month:02d}" for month in (4, 5, 6))
SALES_DETAILS = load_spec("sales_details")
AIRPORT_HEADINGS = load_spec("airport_headings")

_TABLE_AND_MONTH = ("table_name", MONTH_COLUMN)


def run_end_to_end(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    start_date: str = START_DATE,
    end_date: str = END_DATE,
) -> DataFrame:
    """Load the raw booking files on top of the silver history and return the persisted country statistics."""
    dataset = Dataset(spark, folder)
    lake = _lake(spark, output)
    bookings_uri, airports_uri, _ = run_concurrently(
        spark,
        lambda: restore_booking_files(dataset.booking_lines),
        lambda: restore_text_file(dataset.airport_lines),
        lambda: lake.append_silver(dataset.silver, bulk=True),
    )
    uris = (bookings_uri, airports_uri, lake.root)
    return end_to_end.run(
        spark, *uris, start_date, end_date, reports=["country_stats"]
    )["country_stats"]


def run_incremental(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Load the raw booking files in two incremental runs and return the persisted country statistics."""
    dataset = Dataset(spark, folder)
    lake = _lake(spark, output)
    lake.append_silver(dataset.silver, bulk=True)
    airports_uri = restore_text_file(dataset.airport_lines)
    for lines in split_by_file(dataset.booking_lines):
        uris = (restore_booking_files(lines), airports_uri, lake.root)
        results = end_to_end.run(
            spark,
            *uris,
            START_DATE,
            END_DATE,
            reports=["country_stats"],
            incremental=True,
        )
    return results["country_stats"]


def build_bronze(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Ingest the raw booking files into bronze and return a summary of each ingested line."""
    bookings_uri = restore_booking_files(Dataset(spark, folder).booking_lines)
    return describe_lines(
        layers.build_bronze(_lake(spark, output), bookings_uri), EVENT_TIME
    )


def load_silver(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Load the incoming events in two batches and return counts per silver table and event month."""
    dataset = Dataset(spark, folder)
    lake = _lake(spark, output)
    lake.append_silver(dataset.silver, bulk=True)
    is_first_batch = F.col("landed_at") < utc_midnight(MIDYEAR)
    for batch_filter in (is_first_batch, ~is_first_batch):
        layers.load_silver(
            lake, layers.write_bronze(lake, dataset.booking_events.filter(batch_filter))
        )

    tables = {
        "travelrecord": lake.travel_records.read().withColumnRenamed(
            "envelopNumber", "envelop_number"
        ),
        **lake.read_silver()._asdict(),
    }
    keys_df = union_with_label(
        "table_name", {name: df.select(*ENVELOPE_KEY) for name, df in tables.items()}
    )
    return keys_df.groupBy("table_name", utc_month(EVENT_TIME).alias(MONTH_COLUMN)).agg(
        F.count("*").alias("num_rows"),
        F.count_distinct("envelop_number").alias("num_envelope_numbers"),
    )


def clean_layer(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Deduplicate the silver tables and return daily row counts before and after."""
    lake = _lake(spark, output)
    lake.append_silver(Dataset(spark, folder).silver, bulk=True)

    def read_event_dates() -> DataFrame:
        event_date = utc_date(EVENT_TIME).alias("event_date")
        tables = lake.read_silver()._asdict()
        return union_with_label(
            "table_name", {name: df.select(event_date) for name, df in tables.items()}
        )

    keys = ["table_name", "event_date"]
    before = materialize(count_rows_by_table(keys, rows_before=read_event_dates()))
    layers.dedupe_layer(spark, lake.silver_uri)
    return join_null_safe(
        before, count_rows_by_table(keys, rows_after=read_event_dates()), keys
    )


def compact_silver(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    target_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Compact the small files left in silver by weekly loads and return row and file counts per month."""
    lake = _lake(spark, output)
    records = with_event_time(Dataset(spark, folder).booking_events)
    silver = (
        FeedFormat()
        .carrying("week")
        .flatten(records.withColumn("week", F.trunc(utc_date("landed_at"), "week")))
    )
    tables = zip((lake.passengers, lake.flights), silver)
    run_concurrently(
        spark, *(partial(table.append, df, split_by="week") for table, df in tables)
    )

    def aggregate_by_month(df: DataFrame, **aggs) -> DataFrame:
        grouped = df.groupBy(
            "table_name", MonthPartitioning.of_instant().value.alias(MONTH_COLUMN)
        )
        return grouped.agg(*(expr.alias(name) for name, expr in aggs.items()))

    weeks_df = union_with_label(
        "table_name",
        {name: df.select(EVENT_TIME, "week") for name, df in silver._asdict().items()},
    )
    before = materialize(
        aggregate_by_month(
            _read_silver_folders(lake), files_before=F.count_distinct("file_path")
        )
    )
    layers.compact_layer(spark, lake.silver_uri, target_bytes)
    after = aggregate_by_month(
        _read_silver_folders(lake),
        num_rows=F.count("*"),
        num_envelopes=F.count_distinct(*ENVELOPE_KEY),
        files_after=F.count_distinct("file_path"),
    )
    counts = aggregate_by_month(weeks_df, num_loads=F.count_distinct("week")).join(
        after, [*_TABLE_AND_MONTH]
    )
    return counts.join(before, [*_TABLE_AND_MONTH]).select(
        *counts.columns[:-1], "files_before", "files_after"
    )


def share_silver(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Append batch, resumable and streaming loads to plain Parquet silver and count rows as an external reader."""
    dataset = Dataset(spark, folder)
    lake = _lake(spark, output)
    early_files_uri, late_files_uri, *_ = run_concurrently(
        spark,
        *(
            partial(restore_booking_files, lines)
            for lines in split_at_file(dataset.booking_lines, SECOND_DELIVERY_FROM)
        ),
        *(
            partial(append_table, df, f"{lake.silver_uri}/{name}")
            for name, df in dataset.silver._asdict().items()
        ),
    )
    layers.load_silver(lake, layers.write_bronze(lake, dataset.booking_events))
    FileLoader(spark, early_files_uri, lake.root).run()
    FileIngest(spark, lake.root).catch_up(stream_booking_lines(spark, late_files_uri))

    def count_by_month(count_col: str) -> DataFrame:
        grouped = _read_silver_folders(lake).groupBy(
            "table_name", utc_month(EVENT_TIME).alias(MONTH_COLUMN)
        )
        return grouped.agg(F.count("*").alias(count_col))

    loaded_counts = materialize(count_by_month("rows_loaded"))
    layers.dedupe_layer(spark, lake.silver_uri)
    return join_null_safe(
        loaded_counts, count_by_month("rows_cleaned"), _TABLE_AND_MONTH
    )


def keep_unlisted_fields(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    spec: Mapping = SALES_DETAILS,
) -> DataFrame:
    """Load two batches with their raw JSON retained, then extract fields not declared in the schema from bronze."""
    lake = _lake(spark, output)
    feed = FeedFormat(keep_unlisted=True)
    for lines in split_at_file(
        Dataset(spark, folder).booking_lines, SECOND_DELIVERY_FROM
    ):
        bronze = layers.build_bronze(lake, restore_booking_files(lines), feed)
        run_concurrently(
            spark,
            partial(lake.bronze_history.append, bronze),
            partial(layers.load_silver, lake, bronze, feed),
        )
    return apply_transform_spec(
        lake.bronze_history.read().filter(F.col(TRAVEL_RECORD).isNotNull()), spec
    )


def erase_customers(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    active_since: date = MIDYEAR,
) -> DataFrame:
    """Erase customers with no activity since a cutoff date from all layers and return monthly before/after counts."""
    dataset = Dataset(spark, folder)
    lake = _lake(spark, output)
    run_concurrently(
        spark,
        lambda: layers.write_bronze(lake, dataset.booking_events),
        lambda: lake.append_silver(dataset.silver, bulk=True),
        lambda: overwrite_table(_build_dataset_gold(dataset), lake.gold_uri),
    )

    def aggregate_by_month(**aggs) -> DataFrame:
        tables = {
            "bronze": flatten_passengers(read_table(spark, lake.bronze_uri)),
            "passengers": lake.passengers.read(),
            "gold": read_table(spark, lake.gold_uri),
        }
        passengers = union_with_label(
            "table_name",
            {name: df.select(EVENT_TIME, "crid") for name, df in tables.items()},
        )
        grouped = passengers.groupBy(
            "table_name", utc_month(EVENT_TIME).alias(MONTH_COLUMN)
        )
        return grouped.agg(*(expr.alias(name) for name, expr in aggs.items()))

    before = materialize(aggregate_by_month(rows_before=F.count("*")))
    erasure.erase_customers(
        lake, erasure.find_expired_customers(lake, active_since), dataset.airports
    )
    after = aggregate_by_month(
        rows_after=F.count("*"),
        customers_after=F.count_distinct(F.when(has_customer_id(), F.col("crid"))),
    )
    return join_null_safe(before, after, _TABLE_AND_MONTH, "full").fillna(0)


def merge_batches(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Merge the incoming events into deduplicated silver twice and return the flights with an ``is_new`` flag."""
    dataset = Dataset(spark, folder)
    lake = _lake(spark, output)
    layers.merge_into_silver(lake, dataset.silver)
    batch = flatten_envelopes(with_event_time(dataset.booking_events))
    existing_files = lake.flights.files()
    first_merge_version = lake.flights.version() + 1
    layers.merge_into_silver(lake, batch)
    layers.merge_into_silver(lake, batch)
    existing_df = lake.flights.read_files(existing_files)
    new_df = lake.flights.read(since=first_merge_version)
    return union_with_label("is_new", {False: existing_df, True: new_df}).select(
        *existing_df.columns, "is_new"
    )


def resume_stopped_run(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Interrupt a load between its two silver writes, rerun it twice and return row counts per source file."""
    bookings_uri = restore_booking_files(Dataset(spark, folder).booking_lines)
    output = output or new_scratch_uri(spark, "lake")
    feed = FeedFormat().carrying("file_name")
    interrupted_loader = FileLoader(spark, bookings_uri, output, feed)
    if (batch := interrupted_loader.open_batch()) is not None:
        interrupted_loader.store_passengers(batch)

    resumed_loader = FileLoader(spark, bookings_uri, output, feed)
    resumed_loader.run()
    resumed_loader.run()
    silver = resumed_loader.read_silver()
    return count_rows_by_table(
        ["file_name"],
        num_lines=resumed_loader.read_bronze(),
        num_passenger_rows=silver.passengers,
        num_flight_rows=silver.flights,
    )


def backfill_month_partitions(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    months: Sequence[str] = BACKFILL_MONTHS,
) -> DataFrame:
    """Write passengers partitioned by month, backfill ``months`` from incoming events and return monthly counts."""
    dataset = Dataset(spark, folder)
    table = ParquetTable(
        spark,
        output or new_scratch_uri(spark, "passengers"),
        months=MonthPartitioning.of_instant(),
    )
    table.append(dataset.passengers)
    before = materialize(
        table.read()
        .withColumn(*table.months)
        .groupBy(MONTH_COLUMN)
        .agg(F.count("*").alias("rows_before"))
    )
    backfill(table, flatten_passengers(with_event_time(dataset.booking_events)), months)
    grouped = table.read().withColumn(*table.months).groupBy(MONTH_COLUMN)
    after = grouped.agg(
        F.count("*").alias("rows_after"), F.count_distinct("crid").alias("num_crids")
    )
    return before.join(after, MONTH_COLUMN, "right").fillna({"rows_before": 0})


def upsert_gold(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write gold, upsert the incoming events and return the resulting inserts, updates and deletes."""
    dataset = Dataset(spark, folder)
    table = upserts.GoldTable(
        spark, output or new_scratch_uri(spark, "gold"), dataset.airports
    )
    table.rebuild(dataset.silver)
    changes = table.upsert(
        dataset.silver_covering,
        flatten_envelopes(with_event_time(dataset.booking_events)),
    )
    return changes.select(
        *PASSENGER_LEG, "change", "age", "destination_country", *ENVELOPE_KEY
    )


def upsert_airports(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Upsert the new airport file into the airport lookup table and return each row with its change type."""
    dataset = Dataset(spark, folder)
    output = output or new_scratch_uri(spark, "airports")
    airports_table = ParquetTable(spark, f"{output}/directory")
    airports_table.replace(dataset.airports)
    return upserts.upsert_airports(
        airports_table, restore_text_file(dataset.airport_lines), f"{output}/quarantine"
    )


def restate_gold(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    columns: ColumnSpec = AIRPORT_HEADINGS,
) -> DataFrame:
    """Restate gold from a new airport file with custom column names and count passengers whose country changed."""
    dataset = Dataset(spark, folder)
    lake = _lake(spark, output)
    new_airports = materialize(
        read_airport_lookup(spark, restore_text_file(dataset.airport_lines), columns),
        "airports",
    )
    overwrite_table(_build_dataset_gold(dataset), lake.gold_uri)
    return upserts.restate_gold(
        lake.gold_uri, dataset.silver_covering(GoldRules().months), new_airports
    )


def build_gold(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    start_date: str = START_DATE,
    end_date: str = END_DATE,
) -> DataFrame:
    """Write the gold table of confirmed passengers on the home airline's legs departing from its home country."""
    rules = GoldRules(parse_day(start_date), parse_day(end_date))
    return overwrite_table(
        _build_dataset_gold(Dataset(spark, folder), rules),
        _lake(spark, output).gold_uri,
    )


def build_gold_corrected(spark: SparkSession, folder: str) -> DataFrame:
    """Build gold with the full end day, a uci fallback for missing crids, and transferred legs excluded."""
    return _build_dataset_gold(Dataset(spark, folder), GoldRules().corrected())


def gold_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Return the eleven gold columns, using the departure time in each origin airport's time zone."""
    return _build_dataset_gold(
        Dataset(spark, folder), GoldRules(zone=None, time_basis="departure")
    )


def country_stats(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write adult and child counts and average age per destination country."""
    return _publish_report(spark, folder, output, "country_stats")


def passenger_report(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the main report: passenger counts and age statistics per destination country, weekday and season."""
    return _publish_report(spark, folder, output, "passenger_report")


def passengers_per_leg(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the number of unique confirmed passengers per leg."""
    return _publish_report(spark, folder, output, "passengers_per_leg")


def passengers_by_country(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write passenger counts per destination country."""
    return _publish_report(spark, folder, output, "passengers_by_country")


def passengers_by_weekday(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write passenger counts per local weekday of the booking event."""
    return _publish_report(spark, folder, output, "passengers_by_weekday")


def passengers_by_season(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write passenger counts per season of the booking event."""
    return _publish_report(spark, folder, output, "passengers_by_season")


def departure_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return the main report's breakdown by departure time instead of booking event time."""
    return reports.departure_report(_build_dataset_gold(Dataset(spark, folder)))


def report_subtotals(spark: SparkSession, folder: str) -> DataFrame:
    """Count passengers and distinct customers per country, weekday and season, including all subtotals."""
    return reports.report_subtotals(_build_dataset_gold(Dataset(spark, folder)))


def top_countries(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five destination countries by passenger count per season and weekday."""
    return reports.top_countries(_build_dataset_gold(Dataset(spark, folder)))


def party_composition(spark: SparkSession, folder: str) -> DataFrame:
    """Count solo travellers, families, groups and unaccompanied children per destination country."""
    return reports.party_composition(_build_dataset_gold(Dataset(spark, folder)))


def _lake(spark: SparkSession, output: str | None) -> Lake:
    return Lake(spark, output or new_scratch_uri(spark, "lake"))


def _read_silver_folders(lake: Lake) -> DataFrame:
    """Read each flattened silver row's envelope key and file path as plain Parquet, like an external reader."""
    key_schema = silver_schema(*ENVELOPE_KEY)
    tables = {
        name: read_table(lake.spark, f"{lake.silver_uri}/{name}", key_schema)
        for name in Silver._fields
    }
    return union_with_label(
        "table_name",
        {
            name: df.select(*key_schema.names, "_metadata.file_path")
            for name, df in tables.items()
        },
    )


def _build_dataset_gold(dataset: Dataset, rules: GoldRules = GoldRules()) -> DataFrame:
    return gold.build_gold(
        dataset.silver_covering(rules.months), dataset.airports, rules
    )


def _publish_report(
    spark: SparkSession, folder: str, output: str | None, report_name: str
) -> DataFrame:
    return end_to_end.publish_reports(
        _lake(spark, output), _build_dataset_gold(Dataset(spark, folder)), [report_name]
    )[report_name]
