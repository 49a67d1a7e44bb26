"""Physical plan tests for filter pushdown, column pruning, shuffles, broadcast joins and skew handling."""

import re

import pytest
from pyspark.sql import functions as F

from paxlake.operators.flatten import flatten_flights, with_event_time
from paxlake.operators.joins import join_passenger_legs, join_summary
from paxlake.operators.versions import (
    ALL_FIELDS,
    get_confirmed_legs,
    rank_versions,
    versions,
)
from paxlake.plans.gold import build_gold
from paxlake.schema import EVENT_TIME, Silver
from paxlake.sources.dataset import Dataset
from paxlake.sources.scratch import materialize
from tests.compare import assert_rows, get_physical_plan, collect_sorted_rows
from tests.rows import at, envelope, leg, person, create_silver_tables


@pytest.fixture
def data(spark, small_data, settings) -> Dataset:
    settings({"spark.sql.maxMetadataStringLength": "2000"})
    return Dataset(spark, small_data)


@pytest.fixture
def small_partitions(settings):
    """Lower the AQE partition size and skew thresholds to a few kilobytes and disable automatic broadcast joins."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        }
    )


def get_table_scan(df, table_name: str) -> str:
    (scan,) = (
        line
        for line in get_physical_plan(df).splitlines()
        if "FileScan" in line and table_name in line
    )
    return scan


def test_gold_pushes_down_filters_and_prunes_columns(data):
    gold_df = build_gold(data.silver, data.airports)
    flights_scan = get_table_scan(gold_df, "silver_flights")
    passengers_scan = get_table_scan(gold_df, "silver_passengers")
    assert "EqualTo(operating_airline,KL)" in flights_scan
    for scan in (flights_scan, passengers_scan):
        assert (
            "GreaterThanOrEqual(formatted_timestamp" in scan
            and "LessThanOrEqual(formatted_timestamp" in scan
        )
        assert not re.search("aircraft_type|arrival_date|category|weight", scan)


def test_flatten_flights_prunes_passenger_array_and_does_not_shuffle(data):
    plan = get_physical_plan(flatten_flights(with_event_time(data.booking_events)))
    assert "passengersList" not in plan and "Exchange" not in plan


def test_broadcasts_only_airports_and_only_below_threshold(data, settings):
    gold_df = build_gold(data.silver, data.airports)
    assert sorted(
        re.findall(r"BroadcastHashJoin \[(\w+)", get_physical_plan(gold_df))
    ) == ["destination_airport", "origin_airport"]
    expected = collect_sorted_rows(gold_df)

    settings({"spark.sql.autoBroadcastJoinThreshold": "1"})
    gold_df = build_gold(data.silver, data.airports)
    assert "Broadcast" not in get_physical_plan(gold_df)
    assert_rows(gold_df, expected)


def test_unskewed_join_shuffles_each_side_once_and_matches_skew_join(
    spark, awkward_data, request
):
    silver = Dataset(spark, awkward_data).silver
    unskewed_df = versions(silver, *ALL_FIELDS)
    assert get_physical_plan(unskewed_df).count("Exchange") == 2
    request.getfixturevalue("tiny_groups")
    assert_rows(versions(silver, *ALL_FIELDS), unskewed_df)


def test_rank_versions_runs_one_eager_query(spark, data):
    status_store = spark._jsparkSession.sharedState().statusStore()

    def get_last_execution_id() -> int:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return status_store.executionsList().last().executionId()

    spark.range(1).collect()
    baseline_id = get_last_execution_id()
    rank_versions(data.silver)
    assert get_last_execution_id() == baseline_id + 1


@pytest.mark.parametrize(
    ("passengers", "legs", "different"),
    [(2_000, 2_000, 2_000), (3_000, 500, 1), (40, 30_000, 7)],
)
def test_skewed_envelope_join_is_distributed_across_tasks(
    spark, passengers, legs, different
):
    def create_skewed_df(num_rows: int, column: str):
        key_cols = [
            F.floor(F.col("id") / num_rows).alias("envelop_number"),
            F.lit(at("2019-03-01")).alias(EVENT_TIME),
        ]
        return materialize(
            spark.range(num_rows + 1).select(
                *key_cols, (F.col("id") % different).alias(column)
            )
        )

    joined_df = join_passenger_legs(
        create_skewed_df(legs, "leg"), create_skewed_df(passengers, "person")
    )
    rows_per_task = [
        task["count"]
        for task in joined_df.select(F.spark_partition_id().alias("task"))
        .groupBy("task")
        .count()
        .collect()
    ]
    assert sum(rows_per_task) == passengers * legs + 1
    assert max(rows_per_task) < sum(rows_per_task) / 3


def test_duplicates_on_both_sides_do_not_cause_join_explosion(spark):
    silver = create_silver_tables(
        spark, [envelope(1, "2019-03-01T10:00", [person("a")], [leg()])]
    )
    copy_index = F.explode(F.sequence(F.lit(1), F.lit(200_000)))
    duplicated_silver = Silver(
        *(df.withColumn("copy", copy_index).drop("copy") for df in silver)
    )
    confirmed_df = get_confirmed_legs(duplicated_silver)
    assert "_lane" in get_physical_plan(confirmed_df)
    assert_rows(confirmed_df, get_confirmed_legs(silver))


def test_join_summary_splits_skewed_partition(spark, small_partitions):
    skewed_df = spark.range(0, 90_000, 1, 8).withColumn(
        "key", F.when(F.col("id") % 3 > 0, F.col("id")).otherwise(0)
    )
    joined_df = join_summary(skewed_df, skewed_df.groupBy("key").count(), ["key"])
    assert len(collect_sorted_rows(joined_df)) == 90_000
    assert "skew=true" in get_physical_plan(joined_df)
