"""Query entry points that run the analyses on a dataset folder. Tables are written to ``output`` or scratch space."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paxlake.analytics import (
    customers,
    demand,
    estimates,
    history,
    journeys,
    replacements,
    traffic,
)
from paxlake.sources.dataset import Dataset
from paxlake.sources.scratch import new_scratch_uri
from paxlake.sources.tables import overwrite_table


def status_intervals(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the change log as an SCD Type 2 table with the validity interval of each status."""
    intervals = history.status_intervals(Dataset(spark, folder).silver)
    return overwrite_table(
        intervals, output or new_scratch_uri(spark, "status_intervals")
    )


def status_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the frequency and mean elapsed time of each booking status transition."""
    return history.status_transitions(Dataset(spark, folder).silver)


def daily_net_bookings(spark: SparkSession, folder: str) -> DataFrame:
    """Count confirmed seats gained and lost per origin airport and day, with the running balance."""
    return history.daily_net_bookings(Dataset(spark, folder).silver)


def leg_attribute_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Count changes of operating airline, booking class and aircraft type between consecutive versions."""
    return history.leg_attribute_changes(Dataset(spark, folder).silver)


def stale_legs(spark: SparkSession, folder: str) -> DataFrame:
    """Find legs that are still confirmed but missing from the passenger's latest envelope."""
    return replacements.find_stale_legs(Dataset(spark, folder).silver)


def retimed_legs(spark: SparkSession, folder: str) -> DataFrame:
    """Find stale legs that were rescheduled, with the change in departure time."""
    return replacements.find_retimed_legs(Dataset(spark, folder).silver)


def rebooking_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute how many cancelled legs the same customer rebooks within a week, per route."""
    return replacements.rebooking_rates(Dataset(spark, folder).silver)


def month_end_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Count confirmed passengers per destination country as of each month end in the report year."""
    dataset = Dataset(spark, folder)
    return history.build_month_end_snapshots(dataset.silver, dataset.airports)


def booking_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Count confirmed bookings per route at fixed numbers of days before departure."""
    return demand.compute_booking_curve(Dataset(spark, folder).silver)


def cancellation_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the cancellation rate by booking class and lead time."""
    return demand.cancellation_rates(Dataset(spark, folder).silver)


def waitlist_clearance(spark: SparkSession, folder: str) -> DataFrame:
    """Count waitlisted and cleared passengers per airline and class, with the median wait time."""
    return demand.waitlist_clearance(Dataset(spark, folder).silver)


def booking_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Count daily new bookings per origin country and flag spikes relative to the trailing median."""
    dataset = Dataset(spark, folder)
    return demand.booking_spikes(dataset.silver, dataset.airports)


def age_bands_by_route(spark: SparkSession, folder: str) -> DataFrame:
    """Compute adult and child counts and the average age of confirmed passengers per airline and route."""
    return traffic.age_bands_by_route(Dataset(spark, folder).silver)


def carrier_country_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each airline's market share and codeshare traffic per country pair."""
    dataset = Dataset(spark, folder)
    return traffic.compute_carrier_country_shares(dataset.silver, dataset.airports)


def passenger_kilometres(spark: SparkSession, folder: str) -> DataFrame:
    """Compute booked passenger-kilometres per airline, aircraft type and departure month."""
    dataset = Dataset(spark, folder)
    return traffic.compute_passenger_kilometres(dataset.silver, dataset.airports)


def leg_passenger_weight(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the passenger weight on each leg, imputing missing weights from similar passengers."""
    return traffic.estimate_leg_passenger_weight(Dataset(spark, folder).silver)


def peak_airborne_passengers(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the peak number of confirmed passengers airborne at once, per airline and day of the report year."""
    return traffic.compute_peak_airborne_passengers(Dataset(spark, folder).silver)


def hub_connections(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize transfer passengers and their layovers per airport."""
    return journeys.hub_connections(Dataset(spark, folder).silver)


def journey_markets(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize legs into journeys and aggregate demand by origin-destination (O&D) market."""
    return journeys.journey_markets(Dataset(spark, folder).silver)


def overlapping_bookings(spark: SparkSession, folder: str) -> DataFrame:
    """Find customers confirmed on overlapping flights, which suggests double bookings or shared ids."""
    return journeys.overlapping_bookings(Dataset(spark, folder).silver)


def traveller_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Build one profile per customer: activity, cancellations, countries and favourite destination."""
    dataset = Dataset(spark, folder)
    return customers.traveller_profiles(dataset.silver, dataset.airports)


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the share of each monthly cohort of new customers that books again in later months."""
    return customers.cohort_retention(Dataset(spark, folder).silver)


def destination_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Mine association rules between the destination countries that customers fly to."""
    dataset = Dataset(spark, folder)
    return customers.mine_destination_rules(dataset.silver, dataset.airports)


def approx_unique_passengers(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write HyperLogLog sketches per country and month, then estimate monthly, yearly and total distinct customers."""
    dataset = Dataset(spark, folder)
    sketches = estimates.build_monthly_customer_sketches(
        dataset.silver, dataset.airports
    )
    return estimates.estimate_unique_customers(
        overwrite_table(sketches, output or new_scratch_uri(spark, "sketches"))
    )


def approx_lead_time_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median and upper percentiles of booking lead time per origin airport."""
    return estimates.estimate_lead_time_quantiles(Dataset(spark, folder).silver)


def approx_heavy_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Find the heavy-hitter routes in the booking traffic, with estimated row counts."""
    return estimates.find_heavy_hitter_routes(Dataset(spark, folder).flights)


def approx_country_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of customers shared by each pair of destination countries."""
    dataset = Dataset(spark, folder)
    return estimates.estimate_country_overlap(dataset.silver, dataset.airports)


def sampled_country_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate passengers per destination country from a 10% sample of passenger-legs."""
    dataset = Dataset(spark, folder)
    return estimates.estimate_country_stats(dataset.silver, dataset.airports)
