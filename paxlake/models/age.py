"""Age imputation, so that passenger rows with a missing age can still be included in reports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paxlake.functions.times import utc_midnight
from paxlake.functions.values import has_plausible_age, has_valid_weight
from paxlake.operators.dedupe import dedupe_rows
from paxlake.operators.joins import join_null_safe
from paxlake.schema import EVENT_TIME
from paxlake.sources.scratch import materialize

# Used only when the training data contains no valid ages.
FALLBACK_AGE = 40.0

_FEATURE_COLUMNS = ("passenger_type", "weight_band", "category")


def impute_age(
    passengers: DataFrame, cutoff: date, min_examples: int = 10
) -> DataFrame:
    """Return deduplicated passenger rows with a ``predicted_age``, trained on the rows before ``cutoff``.

    The prediction is the median age of passengers with the same type, weight band and category, since the
    median minimises the absolute error. If a group has fewer than ``min_examples`` rows, trailing features are
    dropped until it has enough. An exact median needs one count per distinct age, and there are at most 121.
    """
    # Log-scale bands are narrow for children, whose weight is a strong predictor of age, and wide for adults.
    weight_band = F.when(has_valid_weight(), F.floor(F.log("weight") * 4))
    df = dedupe_rows(passengers).withColumn("weight_band", weight_band)
    training_df = df.filter(
        has_plausible_age() & (F.col(EVENT_TIME) < utc_midnight(cutoff))
    )
    medians = training_df.rollup(*_FEATURE_COLUMNS).agg(
        (len(_FEATURE_COLUMNS) - F.bit_count(F.grouping_id())).alias("depth"),
        F.count("*").alias("examples"),
        F.median("age").alias("median"),
    )
    medians = materialize(
        medians.filter((F.col("examples") >= min_examples) | (F.col("depth") == 0)),
        "ages",
    )

    median_cols = []
    for depth in range(len(_FEATURE_COLUMNS), 0, -1):
        join_keys = _FEATURE_COLUMNS[:depth]
        median_col = f"median_{depth}"
        group_medians = medians.filter(F.col("depth") == depth).select(
            *join_keys, F.col("median").alias(median_col)
        )
        df = join_null_safe(df, group_medians, join_keys, "left")
        median_cols.append(median_col)
    global_median = medians.filter(F.col("depth") == 0).select("median").scalar()
    return df.select(
        *passengers.columns,
        F.coalesce(*median_cols, global_median, F.lit(FALLBACK_AGE)).alias(
            "predicted_age"
        ),
    )
