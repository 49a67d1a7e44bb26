"""Booking anomaly scores for review by revenue integrity staff."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paxlake.functions.times import DAY, elapsed_time, parse_flight_time, utc_date
from paxlake.functions.values import (
    has_envelope_key,
    has_status,
    has_customer_id,
    is_non_empty,
)
from paxlake.operators.dedupe import dedupe_rows
from paxlake.operators.enrich import COUNTRY, enrich_flights
from paxlake.operators.joins import join_summary
from paxlake.schema import (
    ADULT_AGE,
    CANCELLED,
    ENVELOPE_KEY,
    EVENT_TIME,
    FLIGHT_FIELDS,
    LEG,
    MAX_AGE,
    Silver,
)
from paxlake.sources.scratch import materialize

# A signal is reported as a reason only if its tail probability is at most 1 / 2**5.
MIN_REASON_BITS = 5
MAX_REASONS = 3

# Signals are binned on a log2 scale, with this many bands per doubling, to bound the histogram size.
_BANDS_PER_DOUBLING = 4


def score_booking_anomalies(silver: Silver, airports: DataFrame) -> DataFrame:
    """Compute an anomaly score for every envelope, including those without passengers or legs.

    Each signal contributes the surprisal of its upper tail probability, e.g. 10 bits for 1 in 1,024.
    ``score`` is the sum over all signals, and ``reasons`` lists the top contributors to guide review.
    This is outlier detection by empirical tail probabilities (Li et al., 2022), which is unsupervised
    and deterministic.
    """
    envelopes = materialize(compute_envelope_signals(silver, airports), "signals")
    signal_names = envelopes.drop(*ENVELOPE_KEY).columns
    bands = {
        name: F.floor(F.log2(F.col(name) + 1) * _BANDS_PER_DOUBLING)
        for name in signal_names
    }

    surprisals = {name: F.col("surprises")[name][band] for name, band in bands.items()}
    signals = F.array(
        *(
            F.struct(value.alias("bits"), F.lit(name).alias("name"))
            for name, value in surprisals.items()
        )
    )
    scored = envelopes.withColumn(
        "surprises", _build_surprisal_lookup(envelopes, bands)
    ).withColumn("signals", signals)
    top_signals = F.sort_array(
        F.filter("signals", lambda signal: signal["bits"] >= MIN_REASON_BITS), asc=False
    )
    return scored.select(
        *ENVELOPE_KEY,
        "num_passengers",
        "num_legs",
        F.aggregate("signals.bits", F.lit(0.0), lambda acc, x: acc + x).alias("score"),
        F.array_join(F.slice(top_signals["name"], 1, MAX_REASONS), ",").alias(
            "reasons"
        ),
    )


def compute_envelope_signals(silver: Silver, airports: DataFrame) -> DataFrame:
    """Compute passenger, itinerary and change signals per envelope. Higher values are always more anomalous."""
    passengers, flights = (table.filter(has_envelope_key()) for table in silver)
    signals = _compute_passenger_signals(dedupe_rows(passengers)).join(
        _compute_itinerary_signals(flights, airports), [*ENVELOPE_KEY], "full"
    )
    missing_flags = {
        f"no_{entity}": F.isnull(f"num_{entity}").cast("long")
        for entity in ("passengers", "legs")
    }
    return signals.withColumns(missing_flags).fillna(0)


def _build_surprisal_lookup(envelopes: DataFrame, bands: dict[str, Column]) -> Column:
    """Build a signal -> band -> surprisal (bits) map as a scalar subquery. Each signal has at most 256 bands."""
    signal_window = Window.partitionBy("signal")
    tail_probability = F.sum("count").over(
        signal_window.orderBy(F.desc("band"))
    ) / F.sum("count").over(signal_window)
    unpivoted = envelopes.withColumns(bands).unpivot([], list(bands), "signal", "band")
    histogram = (
        unpivoted.groupBy("signal", "band")
        .count()
        .withColumn("bits", -F.log2(tail_probability))
    )
    per_signal = histogram.groupBy("signal").agg(
        _collect_map("band", "bits").alias("bands")
    )
    return per_signal.agg(_collect_map("signal", "bands")).scalar()


def _collect_map(key: str, value: str) -> Column:
    return F.map_from_entries(F.collect_list(F.struct(key, value)))


def _compute_passenger_signals(passengers: DataFrame) -> DataFrame:
    passenger_events = (
        passengers.filter(is_non_empty("uci")).select("uci", *ENVELOPE_KEY).distinct()
    )
    daily_counts = passenger_events.groupBy("uci", utc_date(EVENT_TIME)).count()
    change_counts = daily_counts.groupBy("uci").agg(
        F.sum("count").alias("sent"), F.max("count").alias("sent_in_a_day")
    )

    age = F.col("age")
    is_child_fare = F.col("passenger_type").isin("CHD", "INF")
    by_envelope = join_summary(
        passengers, change_counts.hint("merge"), ["uci"], "left"
    ).groupBy(*ENVELOPE_KEY)
    return by_envelope.agg(
        F.count("*").alias("num_passengers"),
        F.count_if(~has_customer_id()).alias("anonymous_passengers"),
        F.count_if(~age.between(0, MAX_AGE)).alias("impossible_ages"),
        F.count_if(is_child_fare & (age >= ADULT_AGE)).alias("adults_on_child_fares"),
        F.when(F.count_if(age < ADULT_AGE) == F.count("*"), F.count("*"))
        .otherwise(0)
        .alias("children_alone"),
        F.zeroifnull(F.max("sent")).alias("booking_changes"),
        F.zeroifnull(F.max("sent_in_a_day")).alias("changes_in_a_day"),
    )


def _compute_itinerary_signals(flights: DataFrame, airports: DataFrame) -> DataFrame:
    departure, arrival = (
        parse_flight_time(F.col(name)) for name in ("departure_date", "arrival_date")
    )
    has_unknown_airport = (
        F.col("origin_country").isNull() | F.col("destination_country").isNull()
    )
    flight_hash = F.xxhash64(*FLIGHT_FIELDS)
    legs = flights.groupBy(*ENVELOPE_KEY, *LEG).agg(
        (F.min(flight_hash) != F.max(flight_hash)).alias("is_listed_twice"),
        F.bool_or(has_status(CANCELLED)).alias("is_cancelled"),
        F.bool_or(~(arrival > departure).eqNullSafe(True)).alias("is_mistimed"),
    )
    enriched = enrich_flights(legs, airports, COUNTRY).withColumn(
        "lead", elapsed_time(EVENT_TIME, departure, DAY)
    )
    return enriched.groupBy(*ENVELOPE_KEY).agg(
        F.count("*").alias("num_legs"),
        F.count_if("is_listed_twice").alias("repeated_legs"),
        F.count_if("is_cancelled").alias("cancelled_legs"),
        F.count_if(has_unknown_airport).alias("unknown_airports"),
        F.count_if("is_mistimed").alias("impossible_times"),
        F.greatest(F.max("lead"), F.lit(0.0)).alias("days_ahead"),
        F.greatest(-F.max("lead"), F.lit(0.0)).alias("days_after_travel"),
    )
