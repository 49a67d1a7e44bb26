"""Delivery health metrics for the booking feed."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paxlake.functions.times import DAY, SECOND, elapsed_time, utc_date
from paxlake.functions.values import has_envelope_key
from paxlake.operators.flatten import with_event_time
from paxlake.operators.ordered import value_at_rank, compute_value_ranks
from paxlake.schema import ENVELOPE_KEY, ENVELOPE_NUMBER, EVENT_TIME

_DAY = "landed_date"


def delivery_lateness(deliveries: DataFrame, late_after: timedelta = DAY) -> DataFrame:
    """Count redelivered, untimed, early and late records, and compute the exact p95 delay, per landing date."""
    records = with_event_time(deliveries).select(
        utc_date("landed_at").alias(_DAY),
        F.col(ENVELOPE_NUMBER).alias("envelop_number"),
        EVENT_TIME,
        elapsed_time(EVENT_TIME, "landed_at", SECOND).alias("delay"),
    )
    delay = F.col("delay")
    counts = records.groupBy(_DAY).agg(
        F.count("*").alias("num_records"),
        F.count_if(has_envelope_key()).alias("num_keyed"),
        F.count_if(delay.isNull()).alias("num_untimed"),
        F.count_if(delay < 0).alias("num_early"),
        F.count_if(delay > late_after / SECOND).alias("num_late"),
    )
    # Each key has one first delivery, on its earliest landing date; all other keyed records are redeliveries.
    first_landing_dates = (
        records.filter(has_envelope_key())
        .groupBy(*ENVELOPE_KEY)
        .agg(F.min(_DAY).alias(_DAY))
    )
    first_delivery_counts = first_landing_dates.groupBy(_DAY).agg(
        F.count("*").alias("num_first")
    )
    p95 = value_at_rank("delay", F.ceil(F.col("num_values") * 95 / 100))
    percentiles = (
        compute_value_ranks(records, [_DAY], "delay")
        .groupBy(_DAY)
        .agg(p95.alias("p95_delay"))
    )

    daily_stats = counts.join(first_delivery_counts, _DAY, "left").join(
        percentiles, _DAY, "left"
    )
    num_redelivered = (F.col("num_keyed") - F.zeroifnull("num_first")).alias(
        "num_redelivered"
    )
    return daily_stats.select(
        _DAY,
        "num_records",
        num_redelivered,
        "num_untimed",
        "num_early",
        "num_late",
        "p95_delay",
    )
