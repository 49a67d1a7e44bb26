"""Approximate aggregations using sketches and sampling, for queries whose exact result needs a large shuffle."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paxlake.functions.times import DAY, elapsed_time, utc_month
from paxlake.functions.values import has_customer_id
from paxlake.operators.enrich import COUNTRY, join_destination
from paxlake.operators.filters import filter_valid_departure
from paxlake.operators.joins import join_distinct_passenger_legs
from paxlake.operators.versions import get_customer_legs, get_first_bookings
from paxlake.plans.gold import GoldRules, build_gold
from paxlake.schema import ENVELOPE_KEY, EVENT_TIME, ROUTE, Silver
from paxlake.sources.scratch import materialize

# 2**14 registers or hashes per sketch give a standard error of 0.8%.
SKETCH_BITS = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000

# Shard routes across this many sketches so that no single task has to merge every partial sketch.
NUM_ROUTE_SKETCHES = 32

_COUNTRY_COLUMN = "destination_country"


def build_monthly_customer_sketches(silver: Silver, airports: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog ``sketch`` of customer ids per destination country and event month."""
    customers = silver.passengers.filter(has_customer_id()).select(
        *ENVELOPE_KEY, "crid"
    )
    countries = join_destination(silver.flights, airports, COUNTRY).select(
        *ENVELOPE_KEY, _COUNTRY_COLUMN
    )
    customer_countries = join_distinct_passenger_legs(countries, customers)
    by_country_month = customer_countries.groupBy(
        _COUNTRY_COLUMN, utc_month(EVENT_TIME).alias("month")
    )
    return by_country_month.agg(F.hll_sketch_agg("crid", SKETCH_BITS).alias("sketch"))


def estimate_unique_customers(sketches: DataFrame) -> DataFrame:
    """Merge monthly sketches to estimate distinct customers per country by month, by year and overall (``all``)."""
    periods = F.array("month", F.regexp_replace("month", r"-\d\d$", ""), F.lit("all"))
    by_country_period = sketches.withColumn("period", F.explode(periods)).groupBy(
        _COUNTRY_COLUMN, "period"
    )
    return by_country_period.agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_customers")
    )


def estimate_lead_time_quantiles(silver: Silver) -> DataFrame:
    """Estimate the 50th, 90th and 99th percentiles of booking lead time in days, per origin airport."""
    percentiles = (50, 90, 99)
    lead_days = elapsed_time("booked_at", "departure", DAY)
    by_origin = filter_valid_departure(get_first_bookings(silver)).groupBy(
        "origin_airport"
    )
    summary = by_origin.agg(
        F.count("*").alias("num_passenger_legs"),
        F.percentile_approx(
            lead_days,
            [percentile / 100 for percentile in percentiles],
            QUANTILE_ACCURACY,
        ).alias("days"),
    )
    quantile_columns = {
        f"p{percentile}_days": F.col("days")[i]
        for i, percentile in enumerate(percentiles)
    }
    return summary.withColumns(quantile_columns).drop("days")


def find_heavy_hitter_routes(
    flights: DataFrame, min_share: float = 0.002, max_error: float = 0.00025
) -> DataFrame:
    """Find routes with at least ``min_share`` of the flight rows, in a single pass without shuffling input rows.

    The error of each count is at most ``max_error`` times the total row count, so routes with a share as low as
    ``min_share - 2 * max_error`` may also be returned.
    """
    # The error of a frequent-items sketch that tracks n items is at most 3.5 / n of the row count.
    max_items_tracked = math.ceil(3.5 / max_error)
    cutoff = min_share - max_error
    routes = flights.dropna(subset=ROUTE).select(
        F.to_json(F.array(*ROUTE)).alias("route")
    )
    top_k = F.call_function(
        "approx_top_k",
        F.col("route"),
        F.lit(math.ceil(1 / (cutoff - max_error))),
        F.lit(max_items_tracked),
    )
    shard_id = F.pmod(F.hash("route"), F.lit(NUM_ROUTE_SKETCHES))
    shard_summaries = routes.groupBy(shard_id).agg(
        top_k.alias("top"), F.count("*").alias("rows")
    )
    summary = shard_summaries.agg(
        F.flatten(F.collect_list("top")).alias("top"), F.sum("rows").alias("num_rows")
    )
    heavy_hitters = summary.select("num_rows", F.inline("top")).filter(
        F.col("count") >= cutoff * F.col("num_rows")
    )
    airport_codes = F.from_json("item", "array<string>")
    return heavy_hitters.select(
        *(airport_codes[i].alias(name) for i, name in enumerate(ROUTE)),
        F.col("count").alias("approx_rows"),
    )


def estimate_country_overlap(silver: Silver, airports: DataFrame) -> DataFrame:
    """Estimate the size of the customer union and intersection for each pair of destination countries.

    Customers are first aggregated into one theta sketch per country, so the self-join involves only sketches,
    whose number is bounded by the airport lookup table.
    """
    customer_legs = join_destination(
        get_customer_legs(silver), airports, COUNTRY
    ).dropna(subset=_COUNTRY_COLUMN)
    per_country = customer_legs.groupBy(_COUNTRY_COLUMN).agg(
        F.theta_sketch_agg("crid", SKETCH_BITS).alias("sketch")
    )
    sketches = materialize(per_country, "audiences")

    countries = sketches.agg(F.collect_list(_COUNTRY_COLUMN)).scalar()
    candidate_pairs = (
        sketches.toDF("country_a", "a")
        .withColumn("names", countries)
        .withColumn("country_b", F.explode("names"))
    )
    pairs = candidate_pairs.filter(F.col("country_a") < F.col("country_b")).join(
        sketches.toDF("country_b", "b"), "country_b"
    )
    union_size = F.theta_sketch_estimate(F.theta_union("a", "b", SKETCH_BITS))
    intersection_size = F.theta_sketch_estimate(F.theta_intersection("a", "b"))
    return pairs.withColumn("approx_either", union_size).select(
        "country_a",
        "country_b",
        "approx_either",
        F.least(intersection_size, "approx_either").alias("approx_both"),
    )


def estimate_country_stats(
    silver: Silver,
    airports: DataFrame,
    sampling_factor: int = 10,
    rules: GoldRules = GoldRules(),
) -> DataFrame:
    """Estimate gold passenger counts per destination country from a ``1 / sampling_factor`` sample of passenger-legs.

    Sampling by key hash is deterministic and keeps every version of a sampled passenger-leg.
    Spark pushes the key filter down below the shuffle that selects the latest version.
    """
    sample = build_gold(silver, airports, rules).filter(
        F.pmod(F.xxhash64(*rules.keys), F.lit(sampling_factor)) == 0
    )
    sample_counts = sample.groupBy(_COUNTRY_COLUMN).agg(
        F.count("*").alias("num_sampled")
    )
    return sample_counts.withColumn(
        "approx_passengers", F.col("num_sampled") * sampling_factor
    )
