"""Joins between large tables, where both sides grow with the feed."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paxlake.functions.values import has_envelope_key
from paxlake.operators.dedupe import dedupe_rows
from paxlake.operators.skew import (
    SkewProfile,
    measure_skew,
    get_shuffle_partitions,
    repartition_by_envelope,
)
from paxlake.schema import ENVELOPE_KEY, Silver

# Maximum number of salt buckets per skewed envelope. The smaller side is replicated to every bucket.
_MAX_SALT_BUCKETS = 1024

_Transform = Callable[[DataFrame], DataFrame]


def join_passenger_legs(
    flights: DataFrame, passengers: DataFrame, skew: SkewProfile | None = None
) -> DataFrame:
    """Join passengers to legs on the envelope key. Rows without an envelope key are dropped.

    Neither side is ever broadcast. Skewed envelopes are salted across multiple tasks. Detecting them requires
    an extra scan of the keys, unless a ``skew`` profile of these rows, or of a superset, is provided.
    """
    return _pair(
        Silver(passengers, flights), skew, lambda rows: rows, lambda rows: rows
    )


def join_distinct_passenger_legs(
    flights: DataFrame, passengers: DataFrame, skew: SkewProfile | None = None
) -> DataFrame:
    """Return distinct passenger-leg pairs, deduplicating each side before the join to avoid fan-out.

    For non-skewed envelopes, deduplication reuses the join's shuffle and sort.
    """
    return _pair(
        Silver(passengers, flights), skew, _dedupe_within_envelopes, dedupe_rows
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an ``inner``, ``left``, ``full``, ``semi`` or ``anti`` join in which null keys match each other."""
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    ]
    joined = left.join(right.withColumnsRenamed(right_keys), conditions, how)
    if how == "full":
        joined = joined.withColumns(
            {key: F.coalesce(key, right_key) for key, right_key in right_keys.items()}
        )
    return joined.drop(*right_keys.values())


def join_summary(
    rows: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join each row to its key's single ``summary`` row, tolerating heavy skew (e.g. a third of rows on one key).

    A plain join would reuse the shuffle from the summary's aggregation, which prevents adaptive query execution (AQE)
    from splitting the hot key's partition. Null-safe keys force a new shuffle of the small summary, allowing the split.
    """
    return join_null_safe(rows, summary, keys, how)


def filter_by_keys(
    rows: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep the rows whose ``keys`` occur in ``keys_df``, using a null-safe semi join.

    Spark broadcasts the distinct keys if they are small enough, which avoids shuffling ``rows``.
    """
    return join_null_safe(rows, keys_df.select(*keys).distinct(), keys, "semi")


def _pair(
    silver: Silver,
    skew: SkewProfile | None,
    prepare_unskewed: _Transform,
    prepare_skewed: _Transform,
) -> DataFrame:
    skew = skew or measure_skew(silver)
    keyed_tables = [rows.filter(has_envelope_key()) for rows in silver]
    envelope_hash = F.xxhash64(*ENVELOPE_KEY)
    skewed_hashes = skew.many_passengers + skew.many_flights

    unskewed = (
        rows.filter(~envelope_hash.isin(skewed_hashes)) if skewed_hashes else rows
        for rows in keyed_tables
    )
    passengers, flights = (
        prepare_unskewed(repartition_by_envelope(rows, skew)) for rows in unskewed
    )
    pairs = passengers.hint("merge").join(flights, [*ENVELOPE_KEY])
    for hashes, larger_first in (
        (skew.many_passengers, keyed_tables),
        (skew.many_flights, keyed_tables[::-1]),
    ):
        if hashes:
            sides = (
                prepare_skewed(rows.filter(envelope_hash.isin(hashes)))
                for rows in larger_first
            )
            pairs = pairs.unionByName(_salted_join(*sides))
    return pairs


def _salted_join(larger: DataFrame, smaller: DataFrame) -> DataFrame:
    """Join with the larger side salted by row hash, so task retries are deterministic. Duplicates spread across buckets."""
    num_partitions = get_shuffle_partitions(larger)
    num_buckets = min(4 * num_partitions, _MAX_SALT_BUCKETS)
    join_keys = [*ENVELOPE_KEY, "_lane"]
    salt_offset = F.explode(
        F.sequence(F.lit(1), F.least("_copies", F.lit(num_buckets)))
    )
    with_offsets = dedupe_rows(larger, "_copies").withColumn("_share", salt_offset)
    salted = with_offsets.withColumns(
        {
            "_lane": (
                F.pmod(F.xxhash64(*larger.columns), num_buckets) + F.col("_share")
            )
            % num_buckets,
            "_copies": F.floor((F.col("_copies") - F.col("_share")) / num_buckets) + 1,
        }
    )
    replicated = smaller.withColumn(
        "_lane", F.explode(F.sequence(F.lit(0), F.lit(num_buckets - 1).cast("long")))
    )
    # Small inputs fan out to many rows here, so fix the partition count to prevent AQE from coalescing.
    pairs = (
        salted.repartition(num_partitions, *join_keys)
        .hint("merge")
        .join(replicated.repartition(num_partitions, *join_keys), join_keys)
    )
    return pairs.withColumn("_share", F.explode(F.sequence(F.lit(1), "_copies"))).drop(
        "_lane", "_share", "_copies"
    )


def _dedupe_within_envelopes(rows: DataFrame) -> DataFrame:
    envelope_window = Window.partitionBy(*ENVELOPE_KEY).orderBy(
        *rows.drop(*ENVELOPE_KEY).columns
    )
    is_first_occurrence = F.row_number().over(envelope_window) == F.rank().over(
        envelope_window
    )
    return (
        rows.withColumn("_is_first_copy", is_first_occurrence)
        .filter("_is_first_copy")
        .drop("_is_first_copy")
    )
