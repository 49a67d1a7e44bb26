"""Tests for shuffle volume and rows per task. All booking data is synthetic."""

from collections.abc import Callable
from uuid import uuid4

import pytest
from pyspark.sql import functions as F

from paxlake.analytics.replacements import find_retimed_legs, find_stale_legs
from paxlake.catalog import discover_queries, get_reference_sql
from paxlake.operators import dedupe
from paxlake.operators.skew import MAX_GROUP_ROWS_KEY, JOIN_ROWS_PER_TASK_KEY
from paxlake.operators.versions import (
    get_first_bookings,
    build_version_histories,
    newest,
)
from paxlake.plans import end_to_end
from paxlake.plans.layers import Lake, dedupe_layer, merge_into_silver
from paxlake.sources.dataset import Dataset
from paxlake.sources.parquet_table import ParquetTable
from tests.compare import assert_matches_sql, assert_rows, collect_sorted_rows
from tests.rows import (
    AIRPORTS,
    DEPARTURE,
    airport_line,
    at,
    envelope,
    leg,
    person,
    create_silver_tables,
    write_dataset,
    write_json_lines,
)

NUM_BOOKINGS = 20_000


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory) -> Dataset:
    """Create single-passenger, single-leg bookings dated before the report year. The first ten are duplicated."""
    envelope_numbers = [*range(NUM_BOOKINGS), *range(10)]
    keys = [
        {"envelop_number": n, "formatted_timestamp": at(f"2018-{n % 7 + 1:02d}-01")}
        for n in envelope_numbers
    ]
    route = {
        "departure_date": DEPARTURE,
        "origin_airport": "AMS",
        "destination_airport": "JFK",
    }
    data_dir = write_dataset(
        tmp_path_factory.mktemp("bookings"),
        silver_passengers=[key | person(f"c{key['envelop_number']}") for key in keys],
        silver_flights=[key | route | {"booking_status": "CONFIRMED"} for key in keys],
        airports=AIRPORTS,
    )
    return Dataset(spark, data_dir)


@pytest.fixture(scope="module", params=["wide envelope", "busy leg"])
def crowded(request, tmp_path_factory) -> str:
    """Write bookings spread over many legs, plus one skewed key with too many rows for a single task."""
    bookings = [([f"c{i}"], [f"D{i % 500}"]) for i in range(NUM_BOOKINGS)]
    if request.param == "wide envelope":
        bookings.insert(
            NUM_BOOKINGS // 2, ([f"c{i % 40 * 500}" for i in range(5_000)], ["D0"])
        )
    else:
        bookings += [(["c0"], ["D0"])] * 5_000
    return write_bookings(tmp_path_factory.mktemp("crowded"), bookings)


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))


def write_bookings(data_dir, bookings: list[tuple[list[str], list[str]]]) -> str:
    """Write a dataset with one envelope per (customers, destinations) pair. Every third booking is cancelled."""
    passengers, flights = [], []
    for envelope_number, (customers, destinations) in enumerate(bookings):
        key = {
            "envelop_number": envelope_number,
            "formatted_timestamp": at(f"2018-{envelope_number % 7 + 1:02d}-01"),
        }
        status = "CONFIRMED" if envelope_number % 3 else "CANCELLED"
        flight = key | {
            "departure_date": DEPARTURE,
            "origin_airport": "AMS",
            "booking_status": status,
        }
        passengers += [
            key | person(customer) | {"age": envelope_number % 90}
            for customer in customers
        ]
        flights += [
            flight | {"destination_airport": destination}
            for destination in destinations
        ]
    return write_dataset(
        data_dir,
        silver_passengers=passengers,
        silver_flights=flights,
        airports=AIRPORTS,
    )


def collect_stage_metrics(spark, action: Callable[[], object]) -> list:
    """Run the action and return the metrics of its stages."""
    sc, job_tag = spark.sparkContext, uuid4().hex
    sc.addJobTag(job_tag)
    try:
        action()
    finally:
        sc.removeJobTag(job_tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(job_tag)
    )
    return [
        jvm_sc.statusStore().lastStageAttempt(stage_id)
        for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}
    ]


def count_shuffled_rows(spark, action: Callable[[], object]) -> int:
    return sum(
        stage.shuffleWriteRecords() for stage in collect_stage_metrics(spark, action)
    )


def measure_rows_per_task(spark, action: Callable[[], object]) -> list[float]:
    """Return mean shuffle rows read per task for each stage reading at least NUM_BOOKINGS rows, in stage order."""
    large_stages = (
        stage
        for stage in collect_stage_metrics(spark, action)
        if stage.shuffleReadRecords() >= NUM_BOOKINGS
    )
    return [
        stage.shuffleReadRecords() / stage.numTasks()
        for stage in sorted(large_stages, key=lambda s: s.stageId())
    ]


def test_migration_and_dedupe_shuffle_about_one_hash_per_row(spark, data, lake):
    data.flights.write.parquet(lake.flights.uri)
    assert (
        NUM_BOOKINGS
        <= count_shuffled_rows(spark, lambda: dedupe_layer(spark, lake.silver_uri))
        < 1.1 * NUM_BOOKINGS
    )
    assert_rows(lake.flights.read(), data.flights.distinct())
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


def test_dedupe_keeps_distinct_rows_on_hash_or_bitmap_collision(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(dedupe, "_BITMAP_WORDS", 1)
    # Spark skips nulls when hashing, so the first two rows collide.
    rows = [
        ("a", None),
        (None, "a"),
        (None, None),
        *((str(i), "b") for i in range(300)),
    ]
    table = ParquetTable(spark, str(tmp_path))
    table.append(
        spark.createDataFrame(rows + rows[2:20], "`odd.name` string, count string")
    )
    table.deduplicate()
    assert_rows(table.read(), rows)


def test_merge_groups_only_duplicate_rows(spark, data, lake, monkeypatch):
    input_counts = []
    original_dedupe_rows = dedupe.dedupe_rows
    monkeypatch.setattr(
        dedupe,
        "dedupe_rows",
        lambda df: input_counts.append(df.count()) or original_dedupe_rows(df),
    )
    for _ in range(2):
        merge_into_silver(lake, data.silver)
    assert input_counts == [20] * 4
    for stored_df, source_df in zip(lake.read_silver(), data.silver):
        assert_rows(stored_df, source_df.distinct())


def test_run_dedupes_history_without_shuffling_full_rows(spark, data, lake, tmp_path):
    lake.append_silver(data.silver)
    late_envelopes = [
        envelope(-month, f"2018-{month:02d}-02T10:00", [person("a")], [leg()])
        for month in range(1, 8)
    ]
    write_json_lines(tmp_path / "landing" / "late.json", late_envelopes)
    write_json_lines(
        tmp_path / "airports.dat", [airport_line(airport) for airport in AIRPORTS]
    )
    run_args = (
        str(tmp_path / "landing"),
        str(tmp_path / "airports.dat"),
        lake.root,
        "2019-01-01",
        "2019-12-31",
    )
    assert (
        count_shuffled_rows(spark, lambda: end_to_end.run(spark, *run_args, reports=[]))
        < 2.2 * NUM_BOOKINGS
    )
    assert [df.count() for df in lake.read_silver()] == [NUM_BOOKINGS + 7] * 2


def test_run_on_dataset_loads_history_without_extra_shuffle(spark, data, lake):
    query = discover_queries()["run_end_to_end"]
    assert (
        count_shuffled_rows(spark, lambda: query(spark, data.folder, lake.root))
        < 2.2 * NUM_BOOKINGS
    )
    for stored_df, source_df in zip(lake.read_silver(), data.silver):
        assert_rows(stored_df, source_df.distinct())


def test_bulk_load_partitions_by_month_without_shuffle_or_sort(spark, data, lake):
    stages = collect_stage_metrics(
        spark, lambda: lake.append_silver(data.silver, bulk=True)
    )
    assert {
        (stage.shuffleWriteRecords(), stage.peakExecutionMemory()) for stage in stages
    } == {(0, 0)}
    assert_rows(lake.passengers.read(), data.passengers)
    assert_rows(
        lake.flights.read(["2018-03"]), data.flights.filter("envelop_number % 7 = 2")
    )
    assert not spark.catalog.listTables("global_temp", "rows_*")


def test_bulk_load_does_not_unpersist_cached_input(data, lake):
    cached_df = data.flights.limit(5).cache()
    lake.flights.append(cached_df, bulk=True)
    assert cached_df.storageLevel.useMemory
    cached_df.unpersist()


def test_find_retimed_legs_rejoins_only_passengers_with_stale_legs(spark, data):
    retimed_envelope = envelope(
        NUM_BOOKINGS,
        "2019-01-01T10:00",
        [person("c50")],
        [leg(departure="2019-08-01T11:00:00Z")],
    )
    silver = data.silver.union(create_silver_tables(spark, [retimed_envelope]))
    expected = [("c50", DEPARTURE, "AMS", "JFK", "2019-08-01T11:00:00Z", 60.0)]
    num_shuffled = count_shuffled_rows(
        spark, lambda: assert_rows(find_retimed_legs(silver), expected)
    )
    assert (
        num_shuffled
        < count_shuffled_rows(
            spark, lambda: collect_sorted_rows(find_stale_legs(silver))
        )
        + 2 * NUM_BOOKINGS
    )


@pytest.mark.parametrize(
    "name",
    [
        "predict_cancellation",
        "traveller_profiles",
        "booking_spikes",
        "age_bands_by_route",
        "average_age",
        "cancellation_rates",
        "latest_confirmed",
        "approx_lead_time_quantiles",
        "cohort_retention",
    ],
)
def test_join_parallelism_scales_with_row_count(spark, data, settings, name):
    query = discover_queries()[name]
    expected = collect_sorted_rows(query(spark, data.folder))
    settings({JOIN_ROWS_PER_TASK_KEY: "2000"})
    stages = collect_stage_metrics(
        spark, lambda: assert_rows(query(spark, data.folder), expected)
    )
    join_stage = max(stages, key=lambda stage: stage.shuffleReadRecords())
    assert join_stage.shuffleReadRecords() >= 2 * NUM_BOOKINGS
    assert join_stage.shuffleReadRecords() / join_stage.numTasks() < 2_500


@pytest.mark.parametrize(
    "name",
    [
        "traveller_profiles",
        "booking_spikes",
        "age_bands_by_route",
        "average_age",
        "cancellation_rates",
        "approx_lead_time_quantiles",
        "latest_confirmed",
        "cohort_retention",
    ],
)
def test_aggregation_parallelism_matches_join_parallelism(spark, data, settings, name):
    query = discover_queries()[name]
    expected = collect_sorted_rows(query(spark, data.folder))
    settings({JOIN_ROWS_PER_TASK_KEY: "2000"})
    stages = collect_stage_metrics(
        spark, lambda: assert_rows(query(spark, data.folder), expected)
    )
    large_stages = (
        stage for stage in stages if stage.shuffleReadRecords() >= NUM_BOOKINGS
    )
    join_stage, agg_stage, *_ = sorted(large_stages, key=lambda stage: stage.stageId())
    assert agg_stage.numTasks() == join_stage.numTasks() > NUM_BOOKINGS / 2_000


def test_hot_leg_that_fits_in_one_task_does_not_disable_repartitioning(data, settings):
    settings({JOIN_ROWS_PER_TASK_KEY: "30000", MAX_GROUP_ROWS_KEY: "2000"})
    customer_id = (F.col("envelop_number") % 1_000).cast("string")
    histories_df = build_version_histories(
        data.silver._replace(passengers=data.passengers.withColumn("crid", customer_id))
    )
    assert (
        histories_df.select("crid", F.spark_partition_id()).distinct().count() == 1_000
    )


def test_skewed_version_history_is_partially_aggregated_before_shuffle(
    spark, data, settings
):
    settings({JOIN_ROWS_PER_TASK_KEY: "2000", MAX_GROUP_ROWS_KEY: "2000"})
    silver = data.silver._replace(
        passengers=data.passengers.withColumn("crid", F.lit("agency"))
    )
    counts_df = newest(
        build_version_histories(silver), F.count("*").alias("num_versions")
    ).select("crid", "num_versions")
    assert (
        count_shuffled_rows(
            spark, lambda: assert_rows(counts_df, [("agency", NUM_BOOKINGS)])
        )
        < 2.1 * NUM_BOOKINGS
    )


@pytest.mark.parametrize(
    ("name", "later_groupings"),
    [("average_age", 0), ("cancellation_rates", 0), ("traveller_profiles", 2)],
)
def test_version_aggregation_bounds_rows_per_task_under_skew(
    spark, crowded, settings, name, later_groupings
):
    settings({JOIN_ROWS_PER_TASK_KEY: "3000", MAX_GROUP_ROWS_KEY: "3000"})
    query = discover_queries()[name]
    result_df = query(spark, crowded)
    rows_per_task = measure_rows_per_task(
        spark, lambda: assert_matches_sql(result_df, crowded, get_reference_sql(query))
    )
    assert max(rows_per_task[: len(rows_per_task) - later_groupings]) < 3_500


def test_aggregation_parallelism_scales_with_join_fan_out(spark, tmp_path, settings):
    destinations = [f"D{stop}" for stop in range(10)]
    data_dir = write_bookings(
        tmp_path,
        [
            ([f"c{party}-{seat}" for seat in range(40)], destinations)
            for party in range(150)
        ],
    )
    settings({JOIN_ROWS_PER_TASK_KEY: "2000", MAX_GROUP_ROWS_KEY: "2000"})
    query = discover_queries()["latest_confirmed"]
    result_df = query(spark, data_dir)
    assert (
        max(
            measure_rows_per_task(
                spark,
                lambda: assert_matches_sql(
                    result_df, data_dir, get_reference_sql(query)
                ),
            )
        )
        < 2_500
    )


def test_lead_time_query_bounds_rows_per_task_under_skew(spark, crowded, settings):
    query = discover_queries()["approx_lead_time_quantiles"]
    silver = Dataset(spark, crowded).silver
    expected_quantiles = collect_sorted_rows(query(spark, crowded))
    expected_bookings = collect_sorted_rows(get_first_bookings(silver))
    settings({JOIN_ROWS_PER_TASK_KEY: "3000", MAX_GROUP_ROWS_KEY: "3000"})
    result_df = query(spark, crowded)
    assert (
        max(
            measure_rows_per_task(
                spark, lambda: assert_rows(result_df, expected_quantiles)
            )
        )
        < 3_500
    )
    assert_rows(get_first_bookings(silver), expected_bookings)


def test_cohort_retention_parallelism_scales_with_row_count(spark, data, settings):
    settings({JOIN_ROWS_PER_TASK_KEY: "2000"})
    query = discover_queries()["cohort_retention"]
    result_df = query(spark, data.folder)
    assert (
        max(
            measure_rows_per_task(
                spark,
                lambda: assert_matches_sql(
                    result_df, data.folder, get_reference_sql(query)
                ),
            )
        )
        < 2_500
    )


def test_cohort_retention_does_not_shuffle_skewed_customer_to_one_task(
    spark, tmp_path, settings
):
    data_dir = write_bookings(
        tmp_path, [(["agency"], [f"D{i}"]) for i in range(NUM_BOOKINGS)]
    )
    settings({JOIN_ROWS_PER_TASK_KEY: "2000"})
    result_df = discover_queries()["cohort_retention"](spark, data_dir)
    expected = [("2018-01", month_offset, 1, 1, 1.0) for month_offset in range(7)]
    # Both tables, the join output and the salted stage each shuffle one row per booking; few rows remain to shuffle by customer.
    assert (
        count_shuffled_rows(spark, lambda: assert_rows(result_df, expected))
        < 4.1 * NUM_BOOKINGS
    )
