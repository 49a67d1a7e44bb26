"""Test the catalog queries against their reference SQL."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from paxlake.catalog import discover_queries, get_reference_sql
from paxlake.operators.skew import MAX_GROUP_ROWS_KEY
from tests.compare import assert_matches_sql, get_physical_plan

QUERIES = discover_queries()
QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if get_reference_sql(query)]

ORDERED_SCANS = [
    "rank_versions",
    "status_intervals",
    "status_transitions",
    "daily_net_bookings",
    "leg_attribute_changes",
    "waitlist_clearance",
    "hub_connections",
    "journey_markets",
    "overlapping_bookings",
    "rebooking_rates",
    "delivery_lateness",
    "stream_booking_sessions",
    "stream_late_envelopes",
]

EMPTY_INPUT_ROW_COUNTS = {
    "validate_silver_rows": 9,
    "silver_column_profile": 13,
    "gold_row_funnel": 8,
}


@pytest.fixture(scope="class")
def checks(request, check):
    """Submit ``check`` for each query selected in the test class and yield the futures by query name.

    Small queries underutilize Spark, so they run concurrently.
    """
    query_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.cls is request.cls
    ]
    pool = ThreadPoolExecutor(5)
    yield {name: pool.submit(check, QUERIES[name]) for name in query_names}
    pool.shutdown(cancel_futures=True)


def make_sql_checker(spark, dataset_dir):
    return lambda query: assert_matches_sql(
        query(spark, dataset_dir), dataset_dir, get_reference_sql(query)
    )


class TestOnSampleData:
    @pytest.fixture(scope="class")
    @classmethod
    def check(cls, spark, small_data):
        return make_sql_checker(spark, small_data)

    @pytest.mark.parametrize("name", QUERIES_WITH_SQL)
    def test_matches_reference_sql(self, checks, name):
        checks[name].result()


class TestOnAwkwardData:
    @pytest.fixture(scope="class")
    @classmethod
    def check(cls, spark, awkward_data):
        return make_sql_checker(spark, awkward_data)

    @pytest.mark.parametrize("name", QUERIES_WITH_SQL)
    def test_matches_reference_sql(self, checks, name):
        checks[name].result()


class TestWithGroupsSplitOverTasks:
    @pytest.fixture(scope="class")
    @classmethod
    def check(cls, spark, awkward_data):
        spark.conf.set(MAX_GROUP_ROWS_KEY, "3")
        yield make_sql_checker(spark, awkward_data)
        spark.conf.unset(MAX_GROUP_ROWS_KEY)

    @pytest.mark.parametrize("name", ORDERED_SCANS)
    def test_matches_reference_sql(self, checks, name):
        checks[name].result()


class TestOnEmptyTables:
    @pytest.fixture(scope="class")
    @classmethod
    def check(cls, spark, empty_data):
        def run_query(query):
            result_df = query(spark, empty_data)
            return get_physical_plan(result_df), result_df.collect()

        return run_query

    @pytest.mark.parametrize("name", QUERIES)
    def test_runs_without_cross_joins_or_python_udfs(self, checks, name):
        plan, rows = checks[name].result()
        assert len(rows) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
        assert not re.search(
            "CartesianProduct|NestedLoopJoin|Python|InArrow|InPandas", plan
        )
