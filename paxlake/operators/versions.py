"""Passenger-leg version histories and latest-version selection.

A version is a distinct pair of a passenger row and a flight row with the same envelope key. The newer
of two versions has the later event time. Ties are broken by the higher envelope number, then a status
other than CONFIRMED, then the greater value in the first column that differs, passenger columns first.

A leg is identified by its raw departure string and route. A rescheduled leg is therefore a different
leg, and a leg omitted from a later envelope keeps its last status.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paxlake.functions.values import has_status, has_customer_id
from paxlake.operators.dedupe import dedupe_by_key
from paxlake.operators.joins import join_distinct_passenger_legs
from paxlake.operators.ordered import Scan, apply_ordered_scan, total
from paxlake.operators.skew import (
    PreAggregator,
    SkewProfile,
    measure_skew,
    repartition_by_passenger_leg,
)
from paxlake.schema import (
    CONFIRMED,
    ENVELOPE_KEY,
    EVENT_TIME,
    FLIGHT_FIELDS,
    LEG,
    PASSENGER_FIELDS,
    PASSENGER_LEG,
    Silver,
)

UNCONFIRMED = "is_unconfirmed"
ALL_FIELDS = (*PASSENGER_FIELDS, *FLIGHT_FIELDS)

_VERSION_ORDER_COLUMNS = (EVENT_TIME, "envelop_number", UNCONFIRMED, *ALL_FIELDS)


def with_unconfirmed_flag(rows: DataFrame) -> DataFrame:
    return rows.withColumn(UNCONFIRMED, ~has_status(CONFIRMED))


def get_version_order(
    rows: DataFrame, keys: Collection[str] = PASSENGER_LEG
) -> list[str]:
    """Return the columns of ``rows`` that sort the versions of a key from oldest to newest."""
    return [
        name
        for name in _VERSION_ORDER_COLUMNS
        if name in rows.columns and name not in keys
    ]


def versions(
    silver: Silver,
    *columns: str,
    identity: str = "crid",
    skew: SkewProfile | None = None,
) -> DataFrame:
    """Return the versions with their keys, ``is_unconfirmed`` and at least the given ``columns``.

    Only those columns and the ones that precede them in the version order are read. Versions that
    match on all of these are deduplicated, so pass ``ALL_FIELDS`` to count versions.
    For ``skew``, see :func:`paxlake.operators.joins.join_passenger_legs`.
    """
    passenger_columns = dict.fromkeys(
        [*_get_ordering_prefix(PASSENGER_FIELDS, columns), identity]
    )
    flight_columns = dict.fromkeys(
        [*_get_ordering_prefix(FLIGHT_FIELDS, columns), *LEG, UNCONFIRMED]
    )
    flights = with_unconfirmed_flag(silver.flights).select(
        *ENVELOPE_KEY, *flight_columns
    )
    return join_distinct_passenger_legs(
        flights, silver.passengers.select(*ENVELOPE_KEY, *passenger_columns), skew
    )


def build_version_histories(
    silver: Silver,
    *columns: str,
    shorten: PreAggregator | None = None,
    skew: SkewProfile | None = None,
) -> DataFrame:
    """Return :func:`versions` partitioned by passenger-leg, so that task size does not grow with the input.

    A passenger-leg's envelopes are joined in different tasks, so partial aggregation before the shuffle costs an extra
    sort and removes few rows. It is only needed for histories that may be too large for one task. ``shorten`` reduces
    those to the versions the caller needs, such as :func:`newest`. Without it, any such history disables repartitioning
    and all histories are partially aggregated. If given, ``skew`` must have been measured with ``legs=True``.
    """
    skew = skew or measure_skew(silver, legs=True)
    return repartition_by_passenger_leg(
        versions(silver, *columns, skew=skew), skew, shorten
    )


def select_version_columns(
    joined_df: DataFrame, *columns: str, keys: Sequence[str] = PASSENGER_LEG
) -> DataFrame:
    """Project already joined versions to ``keys``, ``columns`` and the columns that precede them in version order."""
    return joined_df.select(
        *keys,
        *_get_ordering_prefix(
            get_version_order(joined_df, keys), (UNCONFIRMED, *columns)
        ),
    )


def newest(
    rows: DataFrame, *summaries: Column, keys: Sequence[str] = PASSENGER_LEG
) -> DataFrame:
    """Return the latest version per key, with optional aggregates over all of the key's versions."""
    return dedupe_by_key(rows, keys, get_version_order(rows, keys), *summaries)


def oldest(
    rows: DataFrame, *summaries: Column, keys: Sequence[str] = PASSENGER_LEG
) -> DataFrame:
    """Return the earliest version per key, with optional aggregates over all of the key's versions."""
    return dedupe_by_key(
        rows, keys, get_version_order(rows, keys), *summaries, lowest=True
    )


def oldest_and_newest(rows: DataFrame) -> DataFrame:
    """Return two rows per passenger-leg: its earliest and latest versions, which may be identical."""
    version = F.struct(*get_version_order(rows))
    min_max_df = rows.groupBy(*PASSENGER_LEG).agg(
        F.array(F.min(version), F.max(version)).alias("_ends")
    )
    return min_max_df.select(*PASSENGER_LEG, F.inline("_ends"))


def latest_confirmed(rows: DataFrame) -> DataFrame:
    """Return the latest version of each passenger-leg, keeping it only if it is CONFIRMED."""
    return newest(rows).filter(~F.col(UNCONFIRMED)).drop(UNCONFIRMED)


def get_confirmed_legs(silver: Silver, *columns: str) -> DataFrame:
    """Return the currently confirmed passenger-legs, with ``columns`` from their latest version."""
    return latest_confirmed(
        build_version_histories(silver, *columns, shorten=newest)
    ).select(*PASSENGER_LEG, *columns)


def get_customer_legs(silver: Silver, *columns: str) -> DataFrame:
    """Return :func:`get_confirmed_legs` for passengers with a customer id."""
    return get_confirmed_legs(silver.where_passengers(has_customer_id()), *columns)


def get_first_bookings(silver: Silver, skew: SkewProfile | None = None) -> DataFrame:
    """Return each passenger-leg with ``booked_at``, the event time of its earliest version."""
    history = build_version_histories(silver, shorten=oldest, skew=skew)
    return history.groupBy(*PASSENGER_LEG).agg(F.min(EVENT_TIME).alias("booked_at"))


def get_booking_outcomes(silver: Silver, *columns: str) -> DataFrame:
    """Return the earliest version of each passenger-leg, with ``current_status`` from its latest version."""
    history = build_version_histories(
        silver, "booking_status", *columns, shorten=oldest_and_newest
    )
    return oldest(
        history,
        F.max(F.struct(*get_version_order(history)))["booking_status"].alias(
            "current_status"
        ),
    )


def scan_version_histories(
    silver: Silver,
    columns: Sequence[str],
    transform: Callable[[DataFrame, Scan], DataFrame],
) -> DataFrame:
    """Run ordered scans over the versions of each passenger-leg; see :func:`apply_ordered_scan`."""
    skew = measure_skew(silver, legs=True)
    return apply_ordered_scan(
        versions(silver, *columns, skew=skew),
        PASSENGER_LEG,
        transform,
        _may_have_skewed_history(skew),
    )


def rank_versions(silver: Silver) -> DataFrame:
    """Return all versions with a 1-based ``version_rank`` within each passenger-leg, newest first."""

    def count_newer_versions(history: DataFrame, scan: Scan) -> DataFrame:
        return scan(
            history, get_version_order(history), descending=True, newer=total(F.lit(1))
        )

    counted_df = scan_version_histories(silver, ALL_FIELDS, count_newer_versions)
    return counted_df.withColumn("version_rank", (F.col("newer") + 1).cast("int")).drop(
        "newer"
    )


def _may_have_skewed_history(skew: SkewProfile) -> Column | bool:
    """Which passenger-legs may have too many versions for one task: those of a busy leg, or any of a wide envelope."""
    if skew.many_passengers or skew.many_flights:
        return True
    return F.xxhash64(*LEG).isin(skew.busy_legs) if skew.busy_legs else False


def _get_ordering_prefix(
    fields: Sequence[str], required: Collection[str]
) -> Sequence[str]:
    """Return the prefix of ``fields`` up to and including the last one in ``required``."""
    return fields[
        : max(
            (index + 1 for index, name in enumerate(fields) if name in required),
            default=0,
        )
    ]
