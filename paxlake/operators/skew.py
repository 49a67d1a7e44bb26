"""Sample-based detection of skewed keys, whose groups are too large for one task.

The results only affect how rows are partitioned, so estimates are sufficient.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paxlake.functions.values import has_envelope_key
from paxlake.schema import ENVELOPE_KEY, LEG, PASSENGER_LEG, Silver

MAX_GROUP_ROWS_KEY = "spark.paxlake.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 25_000
JOIN_ROWS_PER_TASK_KEY = "spark.paxlake.pairingRowsPerTask"
DEFAULT_JOIN_ROWS_PER_TASK = 1_200_000

# Expected number of sampled rows for a group at the size limit.
_TARGET_SAMPLE_ROWS = 400
# Emitting a joined pair is far cheaper than sorting a row, so a task may emit this many per row of its size limit.
_PAIRS_PER_ROW = 20
# Estimating join size needs independent samples of both tables. Spark adds the partition index to the seed,
# so the two seeds must be far apart.
_FLIGHTS_SEED = 1 << 32

PreAggregator = Callable[[DataFrame], DataFrame]


class SkewProfile(NamedTuple):
    """Skewed keys of the silver tables, as ``xxhash64`` hashes, and row count estimates."""

    many_passengers: list[
        int
    ]  # envelopes with excessive join fan-out and at least as many passenger as flight rows
    many_flights: list[int]  # the remaining envelopes with excessive join fan-out
    busy_legs: list[int]  # legs with too many flight rows
    num_rows: int  # estimated rows with an envelope key across both tables; 0 if within the group size limit
    max_leg_rows: (
        int  # estimated flight rows of the largest skewed leg; 0 if no leg is skewed
    )
    num_pairs: int  # estimated join output rows, including duplicates; 0 if small or if legs were not measured


def measure_skew(silver: Silver, legs: bool = False) -> SkewProfile:
    """Look for wide envelopes, and on request for busy ``legs``, in one pass over the keys of each table.

    There are at most as many of either as shuffle partitions; a further one is below a partition's average load.
    """
    max_group_rows = _get_max_group_rows(silver.flights)
    passengers, flights = (df.filter(has_envelope_key()) for df in silver)
    envelope_hash = F.xxhash64(*ENVELOPE_KEY)
    flight_keys = F.create_map(
        F.lit("flights"),
        envelope_hash,
        *([F.lit("leg"), F.xxhash64(*LEG)] if legs else []),
    )
    keys_df = _sample(passengers.select(*ENVELOPE_KEY)).select(
        F.lit("passengers").alias("kind"), envelope_hash.alias("key")
    )
    sampled_flights = _sample(
        flights.select(*ENVELOPE_KEY, *(LEG if legs else ())), _FLIGHTS_SEED
    )
    keys_df = keys_df.union(sampled_flights.select(F.explode(flight_keys)))

    kinds = ("passengers", "flights", "leg")
    counts = [
        (F.count_if(F.col("kind") == kind) / _share(keys_df)).alias(kind)
        for kind in kinds
    ]
    if legs:
        groups_df = (
            keys_df.groupBy("key")
            .agg(*counts)
            .withColumn("pairs", F.col("passengers") * F.col("flights"))
        )
        sizes_df = groups_df.rollup("key").agg(
            *(F.sum(name).alias(name) for name in (*kinds, "pairs"))
        )
    else:
        sizes_df = keys_df.rollup("key").agg(*counts, F.lit(0).alias("pairs"))
    # A join side missing from the sample may still have up to about 1 / sampling fraction rows.
    num_pairs = F.greatest("passengers", "flights") * F.greatest(
        F.least("passengers", "flights"), F.lit(1 / _share(keys_df))
    )
    load = F.greatest(num_pairs / _PAIRS_PER_ROW, *kinds)
    top_groups = (
        sizes_df.filter(load > max_group_rows)
        .orderBy(load.desc())
        .take(1 + (1 + legs) * get_shuffle_partitions(keys_df))
    )
    skewed_groups = [group for group in top_groups if group.key is not None]
    return SkewProfile(
        [
            group.key
            for group in skewed_groups
            if group.passengers and group.passengers >= group.flights
        ],
        [group.key for group in skewed_groups if group.flights > group.passengers],
        [group.key for group in skewed_groups if group.leg],
        sum(
            round(total.passengers + total.flights)
            for total in top_groups
            if total.key is None
        ),
        round(max((group.leg for group in skewed_groups), default=0)),
        sum(round(total.pairs) for total in top_groups if total.key is None),
    )


def find_skewed_keys(df: DataFrame, keys: Sequence[str]) -> list[int]:
    """Return the ``xxhash64`` key hashes of the groups that exceed ``spark.paxlake.maxGroupRows``.

    The result is capped at the number of shuffle partitions. Any further group is smaller than the
    average partition, so it does not need splitting.
    """
    counts_df = (
        _sample(df.select(*keys)).groupBy(F.xxhash64(*keys).alias("key")).count()
    )
    skewed_df = counts_df.filter(
        F.col("count") / _share(df) > _get_max_group_rows(df)
    ).orderBy(F.desc("count"))
    return [group.key for group in skewed_df.take(get_shuffle_partitions(df))]


def repartition_by_envelope(df: DataFrame, skew: SkewProfile) -> DataFrame:
    """Repartition one side of the passenger-leg join by envelope key, sized for the row count of both sides.

    Adaptive query execution would size tasks by compressed bytes, ignoring sort cost and join fan-out.
    """
    return _repartition_for_tasks(
        df, ENVELOPE_KEY, skew.num_rows / _get_rows_per_task(df)
    )


def repartition_by_passenger_leg(
    joined_df: DataFrame, skew: SkewProfile, pre_aggregate: PreAggregator | None = None
) -> DataFrame:
    """Repartition the joined rows by passenger-leg, sized for their estimated count.

    A skewed envelope, or a leg above the per-task row limit, could overload one partition. Its rows are first reduced
    to a few per passenger-leg by ``pre_aggregate``. Without ``pre_aggregate``, such input is returned unchanged.
    """
    skewed_envelopes = skew.many_passengers + skew.many_flights
    skewed_legs = (
        skew.busy_legs if skew.max_leg_rows > _get_rows_per_task(joined_df) else []
    )
    if skewed_envelopes or skewed_legs:
        if pre_aggregate is None:
            return joined_df
        is_skewed = F.xxhash64(*ENVELOPE_KEY).isin(skewed_envelopes) | F.xxhash64(
            *LEG
        ).isin(skewed_legs)
        joined_df = joined_df.filter(~is_skewed).unionByName(
            pre_aggregate(joined_df.filter(is_skewed))
        )
    return _repartition_for_tasks(
        joined_df, PASSENGER_LEG, _estimate_grouping_tasks(joined_df, skew)
    )


def repartition_by_customer(
    legs: DataFrame, skew: SkewProfile, *values: Column
) -> DataFrame:
    """Select ``crid`` and ``values`` from passenger-legs and repartition by customer, sized for the row count.

    Intended for set aggregations: a salted deduplication drops most duplicates first, so that no single
    task receives all legs of a hot key such as an agency.
    """
    num_tasks = _estimate_grouping_tasks(legs, skew)
    if num_tasks <= 1:
        return legs.select("crid", *values)
    salted_df = legs.select(
        "crid", *values, F.pmod(F.xxhash64(*LEG), math.ceil(num_tasks)).alias("_lane")
    )
    return _repartition_for_tasks(
        _repartition_for_tasks(salted_df, salted_df.columns, num_tasks)
        .distinct()
        .drop("_lane"),
        ["crid"],
        num_tasks,
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _estimate_grouping_tasks(df: DataFrame, skew: SkewProfile) -> float:
    """Return the join's task count, or more if large bookings make the join output exceed its input."""
    join_tasks, grouping_tasks = (
        count / _get_rows_per_task(df) for count in (skew.num_rows, skew.num_pairs)
    )
    # Cap the task count: duplicates inflate the estimate but are dropped before the join.
    return max(
        join_tasks,
        min(
            grouping_tasks, max(_PAIRS_PER_ROW * join_tasks, get_shuffle_partitions(df))
        ),
    )


def _repartition_for_tasks(
    df: DataFrame, keys: Sequence[str], num_tasks: float
) -> DataFrame:
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(math.ceil(num_tasks / num_cores) * num_cores, *keys)
        if num_tasks > 1
        else df
    )


def _get_rows_per_task(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(
            JOIN_ROWS_PER_TASK_KEY, str(DEFAULT_JOIN_ROWS_PER_TASK)
        )
    )


def _sample(df: DataFrame, seed: int = 0) -> DataFrame:
    return df.sample(_share(df), seed=seed)


def _share(df: DataFrame) -> float:
    return min(1.0, _TARGET_SAMPLE_ROWS / _get_max_group_rows(df))


def _get_max_group_rows(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(MAX_GROUP_ROWS_KEY, str(DEFAULT_MAX_GROUP_ROWS))
    )
