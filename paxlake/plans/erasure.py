"""Erase customer data from a lake, on request or when its retention period expires."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paxlake.functions.times import utc_midnight
from paxlake.functions.values import has_customer_id, is_non_empty
from paxlake.operators.joins import join_summary
from paxlake.plans.gold import GoldRules, build_gold
from paxlake.plans.layers import Lake
from paxlake.schema import EVENT_TIME, LINE_JSON, PASSENGER_LIST, RECORD_JSON
from paxlake.sources.filesystem import Folder
from paxlake.sources.journal import STAGED
from paxlake.sources.parquet_table import ParquetTable
from paxlake.sources.scratch import materialize
from paxlake.sources.tables import overwrite_table, run_concurrently


def find_expired_customers(lake: Lake, active_since: date) -> DataFrame:
    """Return the ``crid`` of customers with no passenger record, flat or nested, on or after ``active_since`` (UTC)."""
    last_seen = (
        _read_passenger_records(lake)
        .filter(has_customer_id())
        .groupBy("crid")
        .agg(F.max(EVENT_TIME).alias(EVENT_TIME))
    )
    return last_seen.filter(
        ~(F.col(EVENT_TIME) >= utc_midnight(active_since)).eqNullSafe(True)
    ).select("crid")


def erase_customers(
    lake: Lake,
    customers: DataFrame,
    airports: DataFrame,
    rules: GoldRules = GoldRules(),
) -> list[str]:
    """Delete the passenger rows and array elements of any number of ``customers`` (``crid``), and rebuild gold.

    Passengers without a customer id are also deleted if their ``uci`` is linked to one of these customers. Envelopes
    are kept, but their raw JSON is set to null if a passenger is removed. Corrupt lines have no customer id and are
    not searched.

    Pending ids are persisted in the lake until the erasure finishes, so the next call resumes an interrupted one.
    Returns the paths of superseded files and uncommitted writes left by earlier runs. The library does not delete
    these, and the erasure is only complete once the caller has done so.
    """
    crids = customers.select("crid").filter(has_customer_id())
    linked_ids = (
        _read_passenger_records(lake)
        .filter(is_non_empty("uci"))
        .join(crids, "crid", "semi")
        .select("crid", "uci")
    )
    pending_table = ParquetTable(lake.spark, f"{lake.root}/erasing")
    pending_table.append(
        linked_ids.unionByName(crids, allowMissingColumns=True).distinct()
    )
    erasure_keys = pending_table.read()

    def erase_passenger_rows() -> None:
        if months := lake.passengers.months.found_in(
            _filter_by_erasure_keys(lake.passengers.read(), erasure_keys, "semi")
        ):
            lake.passengers.rewrite(
                lambda df: _filter_by_erasure_keys(df, erasure_keys, "anti"), months
            )

    nested_tasks = (
        partial(_erase_elements, table, path, erasure_keys)
        for table, path in _get_nested_tables(lake)
    )
    run_concurrently(lake.spark, erase_passenger_rows, *nested_tasks)
    # Truncate the seat tables; the next incremental run rebuilds them.
    for seats_table in lake.tables_below(lake.seats_uri):
        seats_table.replace(seats_table.read().limit(0))
    overwrite_table(
        build_gold(lake.read_silver(rules.months), airports, rules), lake.gold_uri
    )
    pending_table.replace(erasure_keys.limit(0))
    root = Folder(lake.spark, lake.root)
    staged_paths = [
        f"{lake.root}/{name}"
        for table_glob in ("*", "*/*")
        for name in root.glob(f"{table_glob}/{STAGED}-*")
    ]
    return lake.superseded() + staged_paths


def _get_nested_tables(lake: Lake) -> list[tuple[ParquetTable, str]]:
    """Return the existing tables that contain a passenger array, each with the array's column path."""
    tables = [
        (ParquetTable(lake.spark, lake.bronze_uri), PASSENGER_LIST),
        (lake.bronze_history, PASSENGER_LIST),
        (lake.travel_records, "passengersList"),
    ]
    return [(table, path) for table, path in tables if table.exists()]


def _read_passenger_records(lake: Lake) -> DataFrame:
    passengers = lake.passengers.read().select("crid", "uci", EVENT_TIME)
    for table, path in _get_nested_tables(lake):
        exploded_df = table.read().select(F.explode(path).alias("person"), EVENT_TIME)
        passengers = passengers.union(
            exploded_df.select("person.crid", "person.uci", EVENT_TIME)
        )
    return passengers


def _filter_by_erasure_keys(
    passengers: DataFrame, doomed: DataFrame, how: str
) -> DataFrame:
    """Return the passengers that match the erasure keys in ``doomed`` (``semi``) or those that do not (``anti``)."""
    identified_df = passengers.filter(has_customer_id()).join(
        doomed.select("crid").distinct(), "crid", how
    )
    anonymous_df = passengers.filter(~has_customer_id()).join(
        doomed.select("uci").distinct(), "uci", how
    )
    return identified_df.unionByName(anonymous_df).select(*passengers.columns)


def _erase_elements(table: ParquetTable, path: str, doomed: DataFrame) -> None:
    """Remove the passengers that match the erasure keys in ``doomed`` from the array at ``path``.

    Records have no primary key, but identical id arrays have the same positions removed, so a hash
    of the id array serves as the join key.
    """
    ids = F.transform(
        path,
        lambda passenger: F.struct(
            passenger["crid"].alias("crid"), passenger["uci"].alias("uci")
        ),
    )
    join_key = F.sha2(F.to_json(ids), 256).alias("party")
    passengers = (
        table.read()
        .select(join_key, F.posexplode(ids).alias("place", "person"))
        .select("party", "place", "person.*")
    )
    deletions_df = (
        _filter_by_erasure_keys(passengers, doomed, "semi")
        .groupBy("party")
        .agg(F.collect_set("place").alias("places"))
    )
    deletions_df = materialize(deletions_df, "losses")

    def apply_deletions(records: DataFrame) -> DataFrame:
        is_unaffected = F.col("places").isNull()
        column, _, field = path.partition(".")
        filtered_array = F.filter(
            path, lambda _, index: ~F.array_contains("places", index)
        )
        pii_columns = [
            name for name in (column, LINE_JSON, RECORD_JSON) if name in records.columns
        ]
        updates = {name: F.when(is_unaffected, F.col(name)) for name in pii_columns}
        updates[column] = updates[column].otherwise(
            F.col(column).withField(field, filtered_array) if field else filtered_array
        )
        joined_df = join_summary(
            records.select("*", join_key), deletions_df, ["party"], "left"
        )
        return joined_df.withColumns(updates).select(*records.columns)

    if not deletions_df.isEmpty():
        table.rewrite(apply_deletions)
