"""Cancellation probability model for newly booked passenger-legs."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paxlake.functions.times import DAY, elapsed_time, utc_midnight, parse_flight_time
from paxlake.functions.values import has_status, has_customer_id
from paxlake.models.layout import repartition_deterministically
from paxlake.operators.versions import get_booking_outcomes
from paxlake.schema import CANCELLED, EVENT_TIME, PASSENGER_LEG, Silver
from paxlake.sources.scratch import materialize

FEATURES = ("booking_class", "booking_status", "lead_band")

_NUM_HASHED_FEATURES = 1 << 12
_REG_PARAM = 1e-3


def predict_cancellation(silver: Silver, cutoff: date) -> DataFrame:
    """Train on customer legs first booked before ``cutoff`` and score those booked on or after it.

    The logistic regression uses features from the first envelope only: booking class, booking status and
    binned lead time. Legs that were already cancelled in their first envelope are excluded.
    """
    examples = materialize(_build_training_examples(silver), "examples")
    is_training = F.col(EVENT_TIME) < utc_midnight(cutoff)
    # Collapse identical examples into one weighted row so training cost does not grow with booking volume.
    weighted_examples = materialize(
        examples.filter(is_training).groupBy(*FEATURES, "is_cancelled").count(), "cells"
    )
    scored = _fit_and_score(weighted_examples, examples.filter(~is_training))
    return scored.select(*PASSENGER_LEG, "is_cancelled", "cancel_probability")


def _build_training_examples(silver: Silver) -> DataFrame:
    outcomes = get_booking_outcomes(
        silver.where_passengers(has_customer_id()), "booking_class"
    )
    lead_days = elapsed_time(
        EVENT_TIME, parse_flight_time(F.col("departure_date")), DAY
    )
    features = {
        "booking_class": F.col("booking_class"),
        "booking_status": F.col("booking_status"),
        "lead_band": F.floor(F.log2(lead_days + 1)),
    }
    return outcomes.filter(~has_status(CANCELLED)).select(
        *PASSENGER_LEG,
        EVENT_TIME,
        F.col("current_status").eqNullSafe(CANCELLED).alias("is_cancelled"),
        *(
            F.coalesce(features[name].cast("string"), F.lit("unknown")).alias(name)
            for name in FEATURES
        ),
    )


def _fit_and_score(weighted_examples: DataFrame, scoring_df: DataFrame) -> DataFrame:
    num_rows, num_cancelled = weighted_examples.agg(
        F.count("*"), F.count_if("is_cancelled")
    ).first()
    if num_cancelled in (0, num_rows):
        # The training set is empty or has a single class, so fall back to a smoothed constant probability.
        return scoring_df.withColumn(
            "cancel_probability", F.lit((num_cancelled + 1) / (num_rows + 2))
        )

    hasher = FeatureHasher(
        numFeatures=_NUM_HASHED_FEATURES, inputCols=list(FEATURES), outputCol="features"
    )
    training_df = repartition_deterministically(
        weighted_examples, [*FEATURES, "is_cancelled"], num_rows
    )
    regression = LogisticRegression(
        weightCol="count", regParam=_REG_PARAM, standardization=False, maxIter=30
    )
    model = regression.fit(
        hasher.transform(training_df).withColumn(
            "label", F.col("is_cancelled").cast("double")
        )
    )
    # Round off floating-point noise that depends on task completion order.
    probability = F.round(vector_to_array(F.col("probability"))[1], 6)
    return model.transform(hasher.transform(scoring_df)).withColumn(
        "cancel_probability", probability
    )
