"""Route network construction and shortest-path searches by leg count and arrival time."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paxlake.functions.times import MINUTE, utc_midnight, shift_timestamp
from paxlake.operators.aggregates import passenger_count
from paxlake.operators.dedupe import dedupe_by_key
from paxlake.operators.enrich import enrich_flights
from paxlake.operators.filters import filter_valid_flight_times
from paxlake.operators.versions import get_confirmed_legs
from paxlake.schema import HOME_COUNTRY, ROUTE, Silver
from paxlake.sources.scratch import materialize

MIN_CONNECTION_TIME = 45 * MINUTE


def build_booked_routes(silver: Silver, airports: DataFrame) -> DataFrame:
    """Count confirmed passengers per route between two different known airports, and materialize the result."""
    without_self_loops = silver.where_flights(
        F.col("origin_airport") != F.col("destination_airport")
    )
    routes = (
        get_confirmed_legs(without_self_loops).groupBy(*ROUTE).agg(passenger_count())
    )
    return materialize(_filter_known_airports(routes, airports), "routes")


def find_fewest_legs(routes: DataFrame, home_country: str = HOME_COUNTRY) -> DataFrame:
    """Find the fewest legs from each home airport to every reachable airport, breaking ties by lowest first-stop code."""
    direct_routes = routes.filter(F.col("origin_country") == home_country).select(
        F.col("origin_airport").alias("start_airport"),
        F.col("destination_airport").alias("airport"),
        F.lit(1).alias("num_legs"),
        F.col("destination_airport").alias("first_stop"),
    )

    def extend_paths(frontier: DataFrame) -> DataFrame:
        next_legs = frontier.join(routes, F.col("airport") == F.col("origin_airport"))
        extended = next_legs.withColumns(
            {"airport": F.col("destination_airport"), "num_legs": F.col("num_legs") + 1}
        )
        return extended.filter(F.col("airport") != F.col("start_airport"))

    return _find_shortest_paths(
        direct_routes,
        ["start_airport", "airport"],
        ["num_legs", "first_stop"],
        extend_paths,
    )


def earliest_arrival(
    flights: DataFrame,
    airports: DataFrame,
    start: date,
    home_country: str = HOME_COUNTRY,
    min_connection: timedelta = MIN_CONNECTION_TIME,
) -> DataFrame:
    """Find the earliest arrival time at each foreign airport, leaving the home country on or after ``start``."""
    valid_flights = filter_valid_flight_times(
        flights.select(*ROUTE, "departure_date", "arrival_date").distinct()
    )
    timetable = _filter_known_airports(
        valid_flights.filter(F.col("departure") >= utc_midnight(start)), airports
    ).select(
        "origin_airport",
        F.col("destination_airport").alias("airport"),
        "departure",
        F.col("arrival").alias("earliest_arrival"),
        F.col("origin_country").eqNullSafe(home_country).alias("leaves_home"),
        F.col("destination_country").eqNullSafe(home_country).alias("lands_home"),
    )
    # A trip may start with any flight out of the home country, so flights into it can never improve a path.
    timetable = materialize(timetable.filter(~F.col("lands_home")), "timetable")

    def extend_paths(frontier: DataFrame) -> DataFrame:
        ready_times = frontier.select(
            "airport", shift_timestamp("earliest_arrival", min_connection)
        ).toDF("origin_airport", "ready")
        return timetable.join(ready_times, "origin_airport").filter(
            F.col("departure") >= F.col("ready")
        )

    direct_flights = timetable.filter("leaves_home").select(
        "airport", "earliest_arrival"
    )
    return _find_shortest_paths(
        direct_flights, ["airport"], ["earliest_arrival"], extend_paths
    )


def _find_shortest_paths(
    initial_paths: DataFrame,
    keys: Sequence[str],
    cost_cols: Sequence[str],
    extend_paths: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return the lowest-cost path per key. Each iteration extends only the paths that the previous one improved."""
    iteration = 0
    candidates = initial_paths.withColumn("step", F.lit(0))
    while True:
        best_paths = materialize(
            dedupe_by_key(candidates, keys, [*cost_cols, "step"], lowest=True), "paths"
        )
        frontier = best_paths.filter(F.col("step") == iteration)
        if frontier.isEmpty():
            return best_paths.drop("step")
        iteration += 1
        candidates = best_paths.unionByName(
            extend_paths(frontier).select(
                *initial_paths.columns, F.lit(iteration).alias("step")
            )
        )


def _filter_known_airports(df: DataFrame, airports: DataFrame) -> DataFrame:
    id_cols = ("origin_airport_id", "destination_airport_id")
    return (
        enrich_flights(df, airports, ("country", "airport_id"))
        .dropna(subset=id_cols)
        .drop(*id_cols)
    )
