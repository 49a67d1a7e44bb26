"""Entry points that train and apply each model on a dataset folder."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from paxlake.models import (
    age,
    anomalies,
    cancellation,
    destinations,
    forecast,
    segments,
)
from paxlake.schema import REPORT_YEAR
from paxlake.sources.dataset import Dataset

TRAINING_CUTOFF = date(REPORT_YEAR, 9, 1)
FORECAST_START = date(REPORT_YEAR, 11, 4)


def predict_cancellation(
    spark: SparkSession, folder: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the cancellation probability of each newly booked passenger-leg from earlier bookings."""
    return cancellation.predict_cancellation(Dataset(spark, folder).silver, cutoff)


def impute_age(
    spark: SparkSession, folder: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict an age for every distinct passenger row."""
    return age.impute_age(Dataset(spark, folder).passengers, cutoff)


def forecast_demand(
    spark: SparkSession, folder: str, start: date = FORECAST_START
) -> DataFrame:
    """Forecast daily departing passengers per origin country over a four-week horizon."""
    dataset = Dataset(spark, folder)
    return forecast.forecast_demand(dataset.silver, dataset.airports, start)


def segment_travellers(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster customers into five segments by travel volume, cancellations, airline loyalty and age."""
    return segments.segment_travellers(Dataset(spark, folder).silver)


def recommend_destinations(
    spark: SparkSession, folder: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Recommend five new destination countries per customer, based on where similar customers fly."""
    dataset = Dataset(spark, folder)
    return destinations.recommend_destinations(dataset.silver, dataset.airports, cutoff)


def unusual_bookings(spark: SparkSession, folder: str) -> DataFrame:
    """Score envelopes for anomalies in their passengers, itinerary and change history."""
    dataset = Dataset(spark, folder)
    return anomalies.score_booking_anomalies(dataset.silver, dataset.airports)
