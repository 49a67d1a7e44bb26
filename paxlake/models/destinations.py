"""Destination country recommendations using item-based collaborative filtering."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paxlake.analytics.customers import (
    baskets,
    find_frequent_itemsets,
    get_customer_visits,
)
from paxlake.functions.times import utc_midnight
from paxlake.schema import EVENT_TIME, Silver
from paxlake.sources.scratch import materialize

# Weight of the global popularity prior in a country's affinities, as a co-occurrence pseudo-count.
_POPULARITY_WEIGHT = 50

# Affinities are scaled to integers so that their sums do not depend on summation order.
_AFFINITY_SCALE = 10**12


def recommend_destinations(
    silver: Silver, airports: DataFrame, cutoff: date, top_k: int = 5
) -> DataFrame:
    """Recommend the ``top_k`` unvisited countries for each customer, based on visits before ``cutoff``.

    A candidate's score is the sum of its co-occurrence affinities with the customer's visited countries.
    Customers with the same basket of countries get the same results, so each distinct basket is scored once.
    """
    past_visits = get_customer_visits(silver, airports).filter(
        F.col(EVENT_TIME) < utc_midnight(cutoff)
    )
    customer_baskets = materialize(baskets(past_visits), "baskets")
    affinities = materialize(_compute_affinities(customer_baskets), "affinities")

    basket_items = (
        customer_baskets.select("countries")
        .distinct()
        .withColumn("visited", F.explode("countries"))
    )
    basket_affinities = (
        basket_items.join(affinities, "visited")
        .groupBy("countries")
        .agg(F.collect_list("votes").alias("ballots"))
    )
    candidates = affinities.agg(F.sort_array(F.collect_list("visited"))).scalar()

    def score_candidate(candidate, index):
        score = F.aggregate(
            "ballots", F.lit(0).cast("long"), lambda acc, vector: acc + vector[index]
        )
        return F.struct((-score).alias("order"), candidate.alias("country"))

    ranking = F.sort_array(F.transform("candidates", score_candidate))["country"]
    recommendations = basket_affinities.withColumn("candidates", candidates).select(
        "countries",
        F.slice(F.array_except(ranking, "countries"), 1, top_k).alias("picks"),
    )
    exploded = customer_baskets.join(
        materialize(recommendations, "picks"), "countries"
    ).select("crid", F.posexplode("picks"))
    return exploded.select(
        "crid", (F.col("pos") + 1).alias("pick_rank"), F.col("col").alias("country")
    )


def _compute_affinities(customer_baskets: DataFrame) -> DataFrame:
    """Compute each ``visited`` country's affinity vector (``votes``) over all countries, ordered by name.

    The table size is bounded by the number of countries in the airport directory.
    """
    itemsets = materialize(
        find_frequent_itemsets(customer_baskets, min_share=0.0, max_size=2), "sets"
    )
    singletons = itemsets.filter(F.size("countries") == 1).select(
        F.get("countries", 0).alias("visited"), "support"
    )
    popularity = singletons.agg(F.collect_list(F.struct("visited", "support"))).scalar()
    cross_product = singletons.select("visited", popularity.alias("all")).select(
        "visited", F.inline("all").alias("candidate", "visitors")
    )
    pairs = cross_product.withColumn(
        "countries", F.sort_array(F.array("visited", "candidate"))
    )
    pair_support = F.zeroifnull("support")
    visited_window = Window.partitionBy("visited")
    prior = (
        _POPULARITY_WEIGHT * F.col("visitors") / F.sum("visitors").over(visited_window)
    )
    affinity = (pair_support + prior) / (
        F.sum(pair_support).over(visited_window) + _POPULARITY_WEIGHT
    )
    scored_pairs = pairs.join(itemsets, "countries", "left").withColumn(
        "vote", F.floor(affinity * _AFFINITY_SCALE)
    )
    sorted_affinities = F.sort_array(F.collect_list(F.struct("candidate", "vote")))
    return scored_pairs.groupBy("visited").agg(sorted_affinities["vote"].alias("votes"))
