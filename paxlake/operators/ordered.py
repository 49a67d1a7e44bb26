"""Skew-tolerant ordered scans (row numbers, previous values, running totals).

A window sorts each group in one task, which fails when one key, such as an agency's customer id,
accounts for a large fraction of the table. Non-skewed groups still use a regular window. The few
skewed groups are range-partitioned into consecutive slices; each slice is scanned independently and
then combined with a one-row aggregate of the preceding slices. Both paths give the same result.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paxlake.operators.joins import join_null_safe
from paxlake.operators.skew import find_skewed_keys, get_shuffle_partitions
from paxlake.sources.scratch import materialize

_SLICE = "_slice"


class RunningAggregate(NamedTuple):
    """An aggregate over the preceding rows of a group, excluding the current row."""

    value: Column
    accumulate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    needs_order: bool = False


def total(value: Column) -> RunningAggregate:
    """Return the running sum of the preceding rows, or 0 if there are none."""
    return RunningAggregate(
        value, F.sum, lambda earlier, later: F.zeroifnull(earlier) + F.zeroifnull(later)
    )


def greatest(value: Column) -> RunningAggregate:
    """Return the running maximum of the preceding rows, or null if there are none."""
    return RunningAggregate(value, F.max, F.greatest)


def latest(value: Column) -> RunningAggregate:
    """Return the last non-null value of the preceding rows. Wrap ``value`` in a struct to emulate ``lag``."""
    return RunningAggregate(
        value,
        partial(F.last, ignorenulls=True),
        lambda earlier, later: F.coalesce(later, earlier),
        True,
    )


# scan(rows, order, descending=False, **folds) adds one column per running aggregate in folds.
Scan = Callable[..., DataFrame]


def apply_ordered_scan(
    rows: DataFrame,
    keys: Sequence[str],
    transform: Callable[[DataFrame, Scan], DataFrame],
    suspects: Column | bool = True,
) -> DataFrame:
    """Apply ``transform(rows, scan)``, which must process each group of ``keys`` independently.

    ``scan(rows, order, descending=False, **folds)`` adds the named running aggregates, ordered by the
    ``order`` columns with nulls lowest. Skew detection materializes the input. Set ``suspects`` to a
    condition on the keys to materialize only potentially skewed groups, or to ``False`` to skip detection.
    """
    window_scan = partial(_scan_single_window, keys)
    sliced_scan = partial(_scan_sliced, keys)
    if isinstance(suspects, Column):
        non_skewed_df = transform(rows.filter(~suspects.eqNullSafe(True)), window_scan)
        return non_skewed_df.unionByName(
            apply_ordered_scan(rows.filter(suspects), keys, transform)
        )
    if not suspects:
        return transform(rows, window_scan)

    rows = materialize(rows, "groups")
    skewed_hashes = find_skewed_keys(rows, keys)
    if not skewed_hashes:
        return transform(rows, window_scan)
    is_skewed = F.xxhash64(*keys).isin(skewed_hashes)
    return transform(rows.filter(~is_skewed), window_scan).unionByName(
        transform(rows.filter(is_skewed), sliced_scan)
    )


def compute_value_ranks(rows: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Return the distinct non-null values of each group with their rank ranges, for exact quantiles.

    Each value spans the 1-based ranks ``first_rank`` to ``last_rank`` out of ``num_values``. Spark's
    built-in exact percentile would hold all values of a group in memory.
    """

    def add_cumulative_counts(df: DataFrame, scan: Scan) -> DataFrame:
        counted_df = scan(df, [value], below=total(F.col("count")))
        return scan(counted_df, [value], descending=True, above=total(F.col("count")))

    histogram = rows.filter(F.col(value).isNotNull()).groupBy(*keys, value).count()
    last_rank = F.col("below") + F.col("count")
    return apply_ordered_scan(histogram, keys, add_cumulative_counts).select(
        *keys,
        value,
        (F.col("below") + 1).alias("first_rank"),
        last_rank.alias("last_rank"),
        (last_rank + F.col("above")).alias("num_values"),
    )


def value_at_rank(value: str, rank: Column) -> Column:
    """Return an aggregate over :func:`compute_value_ranks` output that selects the group's value at ``rank``."""
    return F.max(
        F.when(rank.between(F.col("first_rank"), F.col("last_rank")), F.col(value))
    )


def _scan_single_window(
    keys: Sequence[str],
    rows: DataFrame,
    order: Sequence[str],
    descending: bool = False,
    **folds: RunningAggregate,
) -> DataFrame:
    window = (
        Window.partitionBy(*keys)
        .orderBy(*_sort_columns(order, descending))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    null_value = F.lit(None)
    return rows.withColumns(
        {
            name: agg.combine(null_value, agg.accumulate(agg.value).over(window))
            for name, agg in folds.items()
        }
    )


def _scan_sliced(
    keys: Sequence[str],
    rows: DataFrame,
    order: Sequence[str],
    descending: bool = False,
    **folds: RunningAggregate,
) -> DataFrame:
    # Range boundaries are sampled, so materialize the slices to keep them consistent across both reads.
    partitioned_df = rows.repartitionByRange(
        4 * get_shuffle_partitions(rows), *keys, *_sort_columns(order, descending)
    )
    sliced_df = materialize(
        partitioned_df.withColumn(_SLICE, F.spark_partition_id()), "slices"
    )

    summary_df = sliced_df.groupBy(*keys, _SLICE).agg(
        *(
            _aggregate_slice(agg, order, descending).alias(name)
            for name, agg in folds.items()
        )
    )
    prefix_aggs = {
        f"_before_{name}": agg._replace(value=F.col(name))
        for name, agg in folds.items()
    }
    prefix_df = _scan_single_window(keys, summary_df, [_SLICE], **prefix_aggs).drop(
        *folds
    )

    # prefix_df is safe to broadcast: one row per slice and skewed group, a small multiple of the shuffle partitions.
    scanned_df = _scan_single_window(
        [*keys, _SLICE], sliced_df, order, descending, **folds
    )
    joined_df = join_null_safe(scanned_df, F.broadcast(prefix_df), [*keys, _SLICE])
    combined_columns = {
        name: agg.combine(F.col(f"_before_{name}"), F.col(name))
        for name, agg in folds.items()
    }
    return joined_df.withColumns(combined_columns).drop(_SLICE, *prefix_aggs)


def _aggregate_slice(
    agg: RunningAggregate, order: Sequence[str], descending: bool
) -> Column:
    if not agg.needs_order:
        return agg.accumulate(agg.value)
    last_by = F.min_by if descending else F.max_by
    return last_by(agg.value, F.when(agg.value.isNotNull(), F.struct(*order)))


def _sort_columns(order: Sequence[str], descending: bool) -> list[Column]:
    return [F.desc(name) if descending else F.asc(name) for name in order]
