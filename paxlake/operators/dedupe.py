"""Deduplication by full row or by key. Duplicates are dropped map-side before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maximum number of 64-bit words in the bitmap of duplicate hashes, regardless of table size.
_BITMAP_WORDS = 1 << 20


def dedupe_rows(rows: DataFrame, count_as: str | None = None) -> DataFrame:
    """Drop exact duplicates, comparing nested columns too, and optionally add each row's occurrence count."""
    if count_as is None:
        return rows.distinct()
    return rows.groupBy(*rows.columns).agg(F.count("*").alias(count_as))


def split_and_dedupe(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the rows known to be unique, which are not shuffled, and the deduplicated remainder.

    Suited to tables with few duplicates that are cheap to scan three times. Only hashes are counted, and a bitmap flags
    the duplicated ones. Flagged rows are then compared in full, so false positives never cause data loss.
    """
    hashed = rows.withColumn("_hash", F.xxhash64("*"))
    word_index = F.pmod(F.shiftright("_hash", 6), F.lit(_BITMAP_WORDS))
    bit_mask = F.expr("shiftleft(1L, int(_hash & 63))")
    duplicate_hashes = hashed.groupBy("_hash").count().filter(F.col("count") > 1)
    bitmap = duplicate_hashes.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )

    joined = hashed.join(F.broadcast(bitmap), word_index == F.col("_word"), "left")
    is_flagged = F.zeroifnull("_bits").bitwiseAND(bit_mask) != 0
    unique, flagged = (
        joined.filter(condition).drop("_hash", "_word", "_bits")
        for condition in (~is_flagged, is_flagged)
    )
    return unique, dedupe_rows(flagged)


def dedupe_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    *aggregates: Column,
    lowest: bool = False,
) -> DataFrame:
    """Keep one row per key: the maximum by ``order``, or the minimum if ``lowest`` is set. Nulls sort first.

    The remaining columns break ties, so the result does not depend on partitioning.
    ``aggregates`` are additional aggregations computed over all rows of each key.
    """
    sort_cols = [
        name for name in dict.fromkeys([*order, *rows.columns]) if name not in keys
    ]
    agg_fn = F.min if lowest else F.max
    grouped = rows.groupBy(*keys).agg(
        agg_fn(F.struct(*sort_cols)).alias("_survivor"), *aggregates
    )
    aggregate_cols = grouped.columns[len(keys) + 1 :]
    return grouped.select("*", "_survivor.*").select(*rows.columns, *aggregate_cols)


def merge_batches(history: DataFrame, batch: DataFrame) -> DataFrame:
    """Union the history with a batch and deduplicate, so that the merge is idempotent."""
    return dedupe_rows(history.unionByName(batch))
