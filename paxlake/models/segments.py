"""Customer segmentation by travel volume, cancellations, airline loyalty and age."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paxlake.functions.values import has_plausible_age, has_status, has_customer_id
from paxlake.models.layout import repartition_deterministically
from paxlake.operators.versions import newest, versions
from paxlake.schema import CANCELLED, HOME_AIRLINE, Silver
from paxlake.sources.scratch import materialize

# Fitted parameters are rounded to this many decimals because further digits depend on summation order.
_DECIMALS = 8


def segment_travellers(
    silver: Silver, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Return the four features and the k-means ``segment`` of each customer with a plausible age.

    Segments are numbered in ascending order of their centroid's travel volume.
    """
    customers = materialize(_build_customer_features(silver), "traits")
    features = [
        F.log("num_legs"),
        F.col("cancelled_share"),
        F.col("kl_share"),
        F.col("avg_age"),
    ]
    num_customers, *feature_stats = customers.agg(
        F.count("*"),
        *(F.array(F.avg(feature), F.stddev_pop(feature)) for feature in features),
    ).first()
    if not num_customers:
        return customers.withColumn("segment", F.lit(0))

    scaled = [
        _standardise(feature, *stats) for feature, stats in zip(features, feature_stats)
    ]
    training_df = repartition_deterministically(customers, ["crid"], num_customers)
    vectors = training_df.select(array_to_vector(F.array(*scaled)).alias("features"))
    # The block solver fails when there are fewer distinct points than segments.
    model = KMeans(k=num_segments, seed=seed, tol=0.01, solver="row").fit(vectors)
    centroids = sorted(
        centroid.round(_DECIMALS).tolist() for centroid in model.clusterCenters()
    )

    distances = F.array(
        *(
            sum((value - coord) ** 2 for value, coord in zip(scaled, centroid))
            for centroid in centroids
        )
    )
    nearest = F.array_position("distances", F.array_min("distances")) - 1
    return customers.withColumn("distances", distances).select(
        *customers.columns, nearest.cast("int").alias("segment")
    )


def _build_customer_features(silver: Silver) -> DataFrame:
    legs = newest(
        versions(
            silver.where_passengers(has_customer_id()),
            "age",
            "booking_status",
            "operating_airline",
        )
    )
    customers = legs.groupBy("crid").agg(
        F.count("*").alias("num_legs"),
        (F.count_if(has_status(CANCELLED)) / F.count("*")).alias("cancelled_share"),
        (F.count_if(F.col("operating_airline") == HOME_AIRLINE) / F.count("*")).alias(
            "kl_share"
        ),
        F.avg(F.when(has_plausible_age(), F.col("age"))).alias("avg_age"),
    )
    return customers.dropna(subset="avg_age")


def _standardise(feature: Column, mean: float, stddev: float) -> Column:
    mean = round(mean, _DECIMALS)
    stddev = round(stddev, _DECIMALS)
    return (feature - mean) / stddev if stddev else F.lit(0.0)
