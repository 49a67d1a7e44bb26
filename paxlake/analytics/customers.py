"""Customer analytics across bookings, for passengers that have a customer id."""

from __future__ import annotations

import math

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paxlake.functions.times import month_label, months_since_epoch, utc_date
from paxlake.functions.values import has_status, has_customer_id
from paxlake.operators.enrich import COUNTRY, join_destination
from paxlake.operators.skew import measure_skew, repartition_by_customer
from paxlake.operators.versions import (
    get_customer_legs,
    get_first_bookings,
    build_version_histories,
    newest,
    oldest_and_newest,
)
from paxlake.schema import CANCELLED, CONFIRMED, EVENT_TIME, HOME_COUNTRY, Silver
from paxlake.sources.scratch import materialize

# PrefixSpan keeps mining a popular country's projected database distributed until it has fewer items than this.
MAX_ITEMS_PER_TASK = 1_000_000


def traveller_profiles(silver: Silver, airports: DataFrame) -> DataFrame:
    """Return one row per customer with their activity period, leg and country counts, and favourite destination."""
    history = build_version_histories(
        silver.where_passengers(has_customer_id()),
        "booking_status",
        shorten=oldest_and_newest,
    )
    legs = newest(history, F.min(EVENT_TIME).alias("booked_at"))
    destination_stats = legs.groupBy("crid", "destination_airport").agg(
        F.min("booked_at").alias("first_seen"),
        F.max(EVENT_TIME).alias("last_seen"),
        F.count("*").alias("num_legs"),
        F.count_if(has_status(CONFIRMED)).alias("num_confirmed"),
        F.count_if(has_status(CANCELLED)).alias("num_cancelled"),
    )
    is_visited = (F.col("num_confirmed") > 0) & F.col("destination_airport").isNotNull()
    favourite_sort_key = F.when(
        is_visited, F.struct(-F.col("num_confirmed"), "destination_airport")
    )
    # collect_set avoids the extra shuffle of a distinct count, and the airport lookup table bounds the set size.
    countries = F.collect_set(F.when(is_visited, F.col("destination_country")))
    by_customer = join_destination(destination_stats, airports, COUNTRY).groupBy("crid")
    return by_customer.agg(
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        *(
            F.sum(name).alias(name)
            for name in ("num_legs", "num_confirmed", "num_cancelled")
        ),
        F.size(countries).cast("long").alias("num_countries"),
        F.min_by("destination_airport", favourite_sort_key).alias(
            "favourite_destination"
        ),
    )


def cohort_retention(silver: Silver) -> DataFrame:
    """Compute the share of each monthly cohort of new customers that books a new leg in each later month."""
    customer_silver = silver.where_passengers(has_customer_id())
    skew = measure_skew(customer_silver, legs=True)
    bookings = get_first_bookings(customer_silver, skew)
    booking_months = repartition_by_customer(
        bookings, skew, months_since_epoch(utc_date("booked_at")).alias("month")
    )
    customers = booking_months.groupBy("crid").agg(
        F.collect_set("month").alias("months")
    )
    active_months = customers.select(
        F.array_min("months").alias("cohort"), F.explode("months").alias("month")
    )
    cohort_counts = active_months.groupBy("cohort", "month").agg(
        F.count("*").alias("num_customers")
    )
    cohort_size = F.max("num_customers").over(Window.partitionBy("cohort"))
    return cohort_counts.select(
        month_label(F.col("cohort")).alias("cohort_month"),
        (F.col("month") - F.col("cohort")).alias("months_later"),
        "num_customers",
        cohort_size.alias("cohort_size"),
        (F.col("num_customers") / cohort_size).alias("retention"),
    )


def get_customer_visits(
    silver: Silver, airports: DataFrame, home_country: str = HOME_COUNTRY
) -> DataFrame:
    """Return customers' confirmed legs to a known foreign ``country``, with the confirmation time."""
    enriched_legs = join_destination(
        get_customer_legs(silver, EVENT_TIME), airports, COUNTRY
    )
    country = F.col("destination_country")
    return enriched_legs.filter(country != home_country).select(
        "crid", country.alias("country"), EVENT_TIME
    )


def baskets(visits: DataFrame) -> DataFrame:
    """Collect each customer's distinct ``countries`` into a sorted array, bounded by the airport lookup table."""
    return visits.groupBy("crid").agg(
        F.sort_array(F.collect_set("country")).alias("countries")
    )


def mine_destination_rules(
    silver: Silver,
    airports: DataFrame,
    min_customers: int = 3,
    support_denominator: int = 500,
) -> DataFrame:
    """Mine association rules from one or two antecedent destination countries to a ``consequent`` country.

    An itemset is frequent if it occurs in at least ``min_customers`` baskets and ``1 / support_denominator`` of all baskets.
    """
    customer_baskets = materialize(
        baskets(get_customer_visits(silver, airports)).select("countries"), "baskets"
    )
    num_baskets = customer_baskets.count()
    min_count = max(min_customers, math.ceil(num_baskets / support_denominator))
    # Subtract 0.5 so that floating-point rounding of the support fraction cannot raise the threshold.
    itemsets = find_frequent_itemsets(
        customer_baskets,
        (min_count - 0.5) / num_baskets if num_baskets >= min_count else 1.0,
        max_size=3,
    )
    itemsets = materialize(itemsets.filter(F.col("support") >= min_count), "sets")

    rules = itemsets.filter(F.size("countries") > 1).withColumn(
        "consequent", F.explode("countries")
    )
    rules = rules.select(
        F.array_remove("countries", F.col("consequent")).alias("given"),
        "consequent",
        "support",
    )
    antecedents = itemsets.toDF("given", "given_support")
    consequents = itemsets.filter(F.size("countries") == 1).select(
        F.get("countries", 0).alias("consequent"),
        F.col("support").alias("consequent_support"),
    )
    confidence = F.col("support") / F.col("given_support")
    return (
        rules.join(antecedents, "given")
        .join(consequents, "consequent")
        .select(
            F.get("given", 0).alias("country_a"),
            F.get("given", 1).alias("country_b"),
            "consequent",
            F.col("support").alias("num_customers"),
            confidence.alias("confidence"),
            (confidence * num_baskets / F.col("consequent_support")).alias("lift"),
        )
    )


def find_frequent_itemsets(
    sorted_baskets: DataFrame, min_share: float, max_size: int
) -> DataFrame:
    """Return the frequent itemsets of ``countries`` with their ``support`` counts.

    The subsets of a sorted array are its subsequences, so PrefixSpan can mine them. Unlike FP-growth it can
    cap the itemset size; without a cap, a few agencies that book every destination make every itemset frequent.
    """
    sequences = sorted_baskets.select(
        F.transform("countries", lambda country: F.array(country)).alias("sequence")
    )
    prefix_span = PrefixSpan(
        minSupport=min_share,
        maxPatternLength=max_size,
        maxLocalProjDBSize=MAX_ITEMS_PER_TASK,
    )
    patterns = prefix_span.findFrequentSequentialPatterns(sequences)
    return patterns.select(
        F.flatten("sequence").alias("countries"), F.col("freq").alias("support")
    )
