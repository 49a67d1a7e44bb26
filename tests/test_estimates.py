"""Test the approximate queries against exact results."""

import math
from collections import defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from paxlake.analytics import estimates, queries
from paxlake.schema import Silver
from paxlake.sources.dataset import Dataset
from tests.compare import assert_rows, collect_sorted_rows, collect_sql_rows
from tests.rows import (
    AIRPORTS,
    envelope,
    create_table_df,
    leg,
    person,
    create_silver_tables,
)


@pytest.fixture(params=["large_data", "awkward_data"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def assert_errors_within_tolerance(errors_and_sizes):
    errors_and_sizes = list(errors_and_sizes)
    assert all(error <= max(0.15 * size, 4) for error, size in errors_and_sizes)
    assert sum(
        error <= max(0.05 * size, 2) for error, size in errors_and_sizes
    ) >= 0.95 * len(errors_and_sizes)


def assert_heavy_hitter_routes(result_df, exact_counts: dict):
    total = sum(exact_counts.values())
    approx_counts = {
        (origin, destination): count
        for origin, destination, count in collect_sorted_rows(result_df)
    }
    assert {
        route for route, count in exact_counts.items() if count >= 0.002 * total
    } <= approx_counts.keys()
    for route, count in approx_counts.items():
        assert exact_counts[route] >= 0.0015 * total
        assert abs(count - exact_counts[route]) <= 0.0005 * total


def assert_overlaps(result_df, customers_by_country: dict):
    overlaps = {row[:2]: row[2:] for row in collect_sorted_rows(result_df)}
    assert overlaps.keys() == set(combinations(sorted(customers_by_country), 2))
    assert all(
        0 <= approx_intersection <= approx_union
        for approx_union, approx_intersection in overlaps.values()
    )
    errors = []
    for (a, b), (approx_union, approx_intersection) in overlaps.items():
        union = len(customers_by_country[a] | customers_by_country[b])
        intersection = len(customers_by_country[a] & customers_by_country[b])
        errors.append(
            (
                max(abs(approx_union - union), abs(approx_intersection - intersection)),
                union,
            )
        )
    assert_errors_within_tolerance(errors)


def test_unique_customers(spark, folder):
    sql = """SELECT destination_country, period, count(DISTINCT crid) FROM (
                 SELECT *, unnest([strftime(formatted_timestamp, '%Y-%m'), strftime(formatted_timestamp, '%Y'), 'all'])
                     AS period
                 FROM versions WHERE crid <> '') GROUP BY ALL"""
    exact_counts = {row[:2]: row[2] for row in collect_sql_rows(folder, sql)}
    approx_counts = {
        row[:2]: row[2]
        for row in collect_sorted_rows(queries.approx_unique_passengers(spark, folder))
    }
    assert approx_counts.keys() == exact_counts.keys()
    assert_errors_within_tolerance(
        (abs(approx_counts[key] - count), count) for key, count in exact_counts.items()
    )


def test_lead_time_quantiles(spark, folder):
    sql = """SELECT origin_airport, list_sort(list(epoch(departure - formatted_timestamp) / 86400))
             FROM first_versions WHERE departure IS NOT NULL GROUP BY ALL"""
    lead_times = dict(collect_sql_rows(folder, sql))
    rows = collect_sorted_rows(queries.approx_lead_time_quantiles(spark, folder))
    assert {row[0]: row[1] for row in rows} == {
        airport: len(days) for airport, days in lead_times.items()
    }
    for airport, count, *values in rows:
        assert values == sorted(values)
        for quantile, value in zip((0.5, 0.9, 0.99), values):
            min_rank = max(math.floor((quantile - 0.005) * count), 1)
            max_rank = min(math.ceil((quantile + 0.005) * count) + 1, count)
            assert (
                lead_times[airport][min_rank - 1] - 1e-9
                <= value
                <= lead_times[airport][max_rank - 1] + 1e-9
            )


def test_heavy_hitter_routes(spark, folder):
    sql = """SELECT origin_airport, destination_airport, count(*) FROM flight_rows
             WHERE origin_airport IS NOT NULL AND destination_airport IS NOT NULL GROUP BY ALL"""
    assert_heavy_hitter_routes(
        queries.approx_heavy_routes(spark, folder),
        {row[:2]: row[2] for row in collect_sql_rows(folder, sql)},
    )


def test_heavy_hitter_routes_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = F.col("id")
    destination = (
        F.when(row_id % 500 < 40, row_id % 500)
        .when(row_id % 700 == 99, -1)
        .otherwise(row_id)
    )
    flights_df = spark.range(300_000).select(F.lit("AMS"), destination.cast("string"))
    flights_df = flights_df.toDF("origin_airport", "destination_airport")
    exact_counts = {
        row[:2]: row[2]
        for row in collect_sorted_rows(flights_df.groupBy(*flights_df.columns).count())
    }
    assert_heavy_hitter_routes(
        estimates.find_heavy_hitter_routes(flights_df), exact_counts
    )


def test_country_overlap(spark, folder):
    customers_by_country = defaultdict(set)
    sql = "SELECT destination_country, crid FROM confirmed WHERE crid <> '' AND destination_country IS NOT NULL"
    for country, crid in collect_sql_rows(folder, sql):
        customers_by_country[country].add(crid)
    assert_overlaps(queries.approx_country_overlap(spark, folder), customers_by_country)


def test_country_overlap_when_cardinality_exceeds_sketch_capacity(spark):
    customers_by_country = {
        "United States": range(90_000),
        "India": range(60_000, 120_000),
    }
    envelopes = [
        envelope(
            number,
            "2019-03-01T10:00",
            [person(str(crid)) for crid in crids],
            [leg(route)],
        )
        for number, (route, crids) in enumerate(
            zip(("AMS-JFK", "AMS-DEL"), customers_by_country.values())
        )
    ]
    result_df = estimates.estimate_country_overlap(
        create_silver_tables(spark, envelopes),
        create_table_df(spark, "airports", AIRPORTS),
    )
    assert_overlaps(
        result_df,
        {country: set(crids) for country, crids in customers_by_country.items()},
    )


def test_sampled_country_stats(spark, folder):
    exact_counts = dict(
        collect_sql_rows(
            folder, "SELECT destination_country, count(*) FROM gold GROUP BY ALL"
        )
    )
    sampled_stats = {
        row[0]: row[1:]
        for row in collect_sorted_rows(queries.sampled_country_stats(spark, folder))
    }
    assert sampled_stats.keys() <= exact_counts.keys()
    for country, exact_count in exact_counts.items():
        sample_count, estimate = sampled_stats.get(country, (0, 0))
        assert sample_count <= exact_count and estimate == 10 * sample_count
        assert abs(estimate - exact_count) <= 15 * math.sqrt(exact_count) + 30


def test_sampling_is_independent_of_row_order(spark, small_data):
    dataset = Dataset(spark, small_data)
    shuffled_silver = Silver(*(df.repartition(7) for df in dataset.silver))
    expected_df = queries.sampled_country_stats(spark, small_data)
    assert_rows(
        estimates.estimate_country_stats(shuffled_silver, dataset.airports), expected_df
    )
