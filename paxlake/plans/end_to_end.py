"""End-to-end batch pipeline, from booking files and the airport file to published reports."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import replace
from functools import partial
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paxlake.functions.times import parse_day
from paxlake.functions.zones import zone_ids
from paxlake.operators.dedupe import dedupe_rows
from paxlake.operators.enrich import COUNTRY, build_airport_lookup
from paxlake.operators.flatten import travel_records, validate_transform_spec
from paxlake.plans.gold import GoldRules, build_gold
from paxlake.plans.layers import (
    FeedFormat,
    Lake,
    dedupe_layer,
    load_silver,
    merge_into_silver,
)
from paxlake.plans.reports import REPORTS
from paxlake.plans.upserts import GoldTable
from paxlake.sources.airports import read_airport_lookup
from paxlake.sources.bookings import read_booking_lines
from paxlake.sources.parquet_table import (
    MonthPartitioning,
    ParquetTable,
    IdempotencyKey,
)
from paxlake.sources.tables import overwrite_table, run_concurrently

log = logging.getLogger(__name__)

_GOLD_WRITER = "incremental-run"


def run(
    spark: SparkSession,
    input_uri: str,
    airports_uri: str,
    output_uri: str,
    start_date: str,
    end_date: str,
    rules: GoldRules = GoldRules(),
    reports: Sequence[str] = tuple(REPORTS),
    feed: FeedFormat = FeedFormat(),
    incremental: bool = False,
) -> dict[str, DataFrame]:
    """Load a folder of booking files into the lake at ``output_uri``, and overwrite gold and the reports.

    The dates, as ``YYYY-MM-DD``, override those in ``rules``. Invalid arguments and missing inputs are
    rejected before anything is written. Silver retains and deduplicates the data from earlier runs, so
    rerunning on the same files is idempotent, even after a failure.

    By default, the event months affected by the batch are deduplicated and the reporting months are rejoined.
    An ``incremental`` run gives the same results, but rewrites no history, joins only the envelopes in the
    batch, and partitions gold by departure month so that only changed partitions are overwritten.

    Returns the published reports, keyed by name.
    """
    lake = Lake(spark, output_uri)
    rules = replace(rules, start=parse_day(start_date), end=parse_day(end_date))
    _validate_arguments(lake, (input_uri, airports_uri), rules, reports, feed)
    airport_lookup = read_airport_lookup(spark, airports_uri, feed.airport_spec)
    bookings = feed.decode(read_booking_lines(spark, input_uri))

    log.info("Storing %s as bronze", input_uri)
    airports, bronze = run_concurrently(
        spark,
        partial(overwrite_table, airport_lookup, lake.airports_uri),
        partial(overwrite_table, bookings, lake.bronze_uri),
    )
    log.info("Adding the delivery to silver")
    if incremental:
        lake.travel_records.replace(dedupe_rows(travel_records(bronze)))
        merge_into_silver(lake, feed.flatten(bronze))
    else:
        load_silver(lake, bronze, feed)
        dedupe_layer(spark, lake.silver_uri)

    log.info("Building gold from the events of %s to %s", rules.start, rules.end)
    if incremental:
        gold = _refresh_gold(lake, airports, rules)
    else:
        gold = overwrite_table(
            build_gold(lake.read_silver(rules.months), airports, rules), lake.gold_uri
        )
    log.info("Publishing %s", ", ".join(reports))
    return publish_reports(lake, gold, reports)


def publish_reports(
    lake: Lake, gold: DataFrame, names: Sequence[str]
) -> dict[str, DataFrame]:
    """Overwrite each named report in its own folder and return the written tables, keyed by name."""
    write_tasks = {
        name: partial(overwrite_table, REPORTS[name](gold), lake.report_uri(name))
        for name in names
    }
    return dict(zip(write_tasks, run_concurrently(lake.spark, *write_tasks.values())))


def _validate_arguments(
    lake: Lake,
    input_uris: Sequence[str],
    rules: GoldRules,
    reports: Sequence[str],
    feed: FeedFormat,
) -> None:
    if conflicting_uris := [uri for uri in input_uris if lake.overwrites(uri)]:
        raise ValueError(f"the run would overwrite its own input {conflicting_uris}")
    if unknown_reports := sorted(set(reports) - set(REPORTS)):
        raise ValueError(
            f"unknown reports {unknown_reports}; choose from {sorted(REPORTS)}"
        )
    if rules.zone not in (None, *zone_ids()):
        raise ValueError(f"unknown time zone {rules.zone!r}")
    validate_transform_spec(feed.passenger_spec)
    validate_transform_spec(feed.flight_spec)


def _refresh_gold(lake: Lake, airports: DataFrame, rules: GoldRules) -> DataFrame:
    """Refresh and return gold by upserting all unprocessed silver versions, including those of interrupted runs.

    The upsert table is named by a fingerprint of the rules and the airport data they use, so changing
    either triggers a rebuild into a new table.
    """
    origin_lookup = build_airport_lookup(
        airports,
        "origin",
        COUNTRY if rules.zone else (*COUNTRY, "timezone", "zone_name"),
    )
    lookup_hash = origin_lookup.agg(
        F.bit_xor(F.xxhash64(F.to_json(F.struct("*"))))
    ).first()[0]
    fingerprint = sha256(f"{rules} {lookup_hash}".encode()).hexdigest()[:16]
    upsert_table = GoldTable(
        lake.spark, f"{lake.seats_uri}/{fingerprint}", airports, rules
    )

    next_version = upsert_table.seats.next_version()
    silver_version = lake.silver_version()
    if next_version:
        upsert_table.upsert(
            lake.read_silver,
            lake.read_silver(rules.months, since=next_version),
            silver_version,
        )
    else:
        upsert_table.rebuild(lake.read_silver(rules.months), silver_version)

    gold = ParquetTable(
        lake.spark, lake.gold_uri, months=MonthPartitioning.of_departure()
    )
    was_up_to_date = (
        gold.last_batch(_GOLD_WRITER) == f"{fingerprint}-{next_version - 1}"
    )
    changed_months = upsert_table.seats.months_upserted() if was_up_to_date else None
    gold.replace(
        upsert_table.read(changed_months),
        changed_months,
        IdempotencyKey(_GOLD_WRITER, f"{fingerprint}-{silver_version}"),
    )
    return gold.read()
