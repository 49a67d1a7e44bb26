"""Query entry points that run the graph analyses on a dataset folder."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from paxlake.graphs import communities, components, network, rank
from paxlake.schema import REPORT_YEAR
from paxlake.sources.dataset import Dataset


def passenger_identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster customer IDs that belong to one person, linking IDs that share a booked passenger."""
    return components.find_identity_clusters(Dataset(spark, folder).passengers)


def travel_circles(spark: SparkSession, folder: str) -> DataFrame:
    """Group customers connected by shared bookings, such as households and colleagues."""
    return components.find_travel_circles(Dataset(spark, folder).passengers)


def reconstruct_bookings(spark: SparkSession, folder: str) -> DataFrame:
    """Reconstruct bookings from envelopes, with their size, number of changes and lifetime."""
    return components.reconstruct_bookings(Dataset(spark, folder).passengers)


def airport_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Score airports by PageRank in the passenger flow network."""
    return rank.compute_airport_pagerank(_load_routes(spark, folder))


def airport_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Detect communities of airports that mostly exchange passengers with each other."""
    return communities.detect_airport_communities(_load_routes(spark, folder))


def fewest_legs(spark: SparkSession, folder: str) -> DataFrame:
    """Find the fewest legs from each home airport to every airport reachable over booked routes."""
    return network.find_fewest_legs(_load_routes(spark, folder))


def earliest_arrival(
    spark: SparkSession, folder: str, start: date = date(REPORT_YEAR, 7, 1)
) -> DataFrame:
    """Find the earliest arrival at each foreign airport from the home country, using flights seen in bookings."""
    dataset = Dataset(spark, folder)
    return network.earliest_arrival(dataset.flights, dataset.airports, start)


def _load_routes(spark: SparkSession, folder: str) -> DataFrame:
    dataset = Dataset(spark, folder)
    return network.build_booked_routes(dataset.silver, dataset.airports)
