"""Gold layer: confirmed passengers on the home airline's legs departing from its home country."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paxlake.functions.times import list_months, parse_flight_time
from paxlake.functions.values import has_status
from paxlake.functions.zones import day_of_week, to_local_time
from paxlake.operators.enrich import (
    COUNTRY,
    join_destination,
    join_origin,
    join_origin_zone,
)
from paxlake.operators.filters import filter_carrier_origin, filter_event_dates
from paxlake.operators.skew import measure_skew
from paxlake.operators.versions import UNCONFIRMED, newest, versions
from paxlake.schema import (
    CONFIRMED,
    ENVELOPE_KEY,
    EVENT_TIME,
    HOME_AIRLINE,
    HOME_COUNTRY,
    HOME_ZONE,
    LEG,
    REPORT_YEAR,
    Silver,
)
from paxlake.sources.tables import run_concurrently

GOLD_COLUMNS = (
    "crid",
    "age",
    *LEG,
    "origin_country",
    "destination_country",
    "day_of_week",
    "local_datetime",
    *ENVELOPE_KEY,
)


@dataclass(frozen=True)
class GoldRules:
    """Filter criteria and time zone settings for the gold table.

    Attributes:
        start, end: UTC date range of the booking events to include. Gold is a snapshot as of the end of the range.
        whole_end_day: Include the whole ``end`` day rather than only its first instant.
        identify_by_uci: Fall back to the uci when the crid is missing, using a ``passenger_id``
            column. Otherwise, passengers without a crid collapse into one row per leg.
        follow_handovers: Select the latest version before filtering by airline, so that a leg transferred
            to another airline is excluded instead of retaining its last version under ``airline``.
        zone: Time zone of ``local_datetime``; ``None`` uses the origin airport's time zone.
        time_basis: Whether ``local_datetime`` is derived from the booking ``event`` or the ``departure``.
    """

    start: date = date(REPORT_YEAR, 1, 1)
    end: date = date(REPORT_YEAR, 12, 31)
    airline: str = HOME_AIRLINE
    country: str = HOME_COUNTRY
    status: str = CONFIRMED
    whole_end_day: bool = False
    identify_by_uci: bool = False
    follow_handovers: bool = False
    zone: str | None = HOME_ZONE
    time_basis: Literal["event", "departure"] = "event"

    def __post_init__(self) -> None:
        if self.start > self.end:
            raise ValueError(
                f"the start date {self.start} lies after the end date {self.end}"
            )
        if self.time_basis not in ("event", "departure"):
            raise ValueError(
                f"time_basis must be 'event' or 'departure', got {self.time_basis!r}"
            )

    @property
    def identity(self) -> str:
        return "passenger_id" if self.identify_by_uci else "crid"

    @property
    def months(self) -> list[str]:
        """Event months covered by the date range."""
        return list_months(self.start, self.end)

    @property
    def keys(self) -> tuple[str, ...]:
        """Primary key columns of the gold table."""
        return (self.identity, *LEG)

    @property
    def deciding_columns(self) -> tuple[str, ...]:
        """Silver columns required by :meth:`is_wanted`. Every version already has a confirmation flag."""
        status_cols = () if self.status == CONFIRMED else ("booking_status",)
        return (
            (*status_cols, "operating_airline")
            if self.follow_handovers
            else status_cols
        )

    def is_wanted(self) -> Column:
        """Return a predicate for whether a passenger-leg's latest in-scope version qualifies for gold."""
        status_matches = (
            ~F.col(UNCONFIRMED) if self.status == CONFIRMED else has_status(self.status)
        )
        return (
            status_matches & F.col("operating_airline").eqNullSafe(self.airline)
            if self.follow_handovers
            else status_matches
        )

    def with_identity(self, df: DataFrame) -> DataFrame:
        return (
            df.withColumn(self.identity, F.coalesce("crid", "uci"))
            if self.identify_by_uci
            else df
        )

    def corrected(self) -> GoldRules:
        """Return a copy of these rules that fixes the three known inaccuracies in the legacy figures."""
        return replace(
            self, whole_end_day=True, identify_by_uci=True, follow_handovers=True
        )


def build_gold(
    silver: Silver, airports: DataFrame, rules: GoldRules = GoldRules()
) -> DataFrame:
    """Return one row per in-scope passenger-leg whose latest version has the required status."""
    return select_gold(get_current_passenger_legs(silver, airports, rules), rules)


def get_current_passenger_legs(
    silver: Silver, airports: DataFrame, rules: GoldRules
) -> DataFrame:
    """Return the latest version of each in-scope passenger-leg, in any status, with countries and local time."""
    passenger_cols = ("age", "crid") if rules.identify_by_uci else ("age",)
    history = get_versions_in_scope(silver, airports, rules, *passenger_cols)
    return enrich_passenger_legs(newest(history, keys=rules.keys), airports, rules)


def enrich_passenger_legs(
    passenger_legs: DataFrame, airports: DataFrame, rules: GoldRules
) -> DataFrame:
    """Add country and local time columns to passenger-legs already filtered to home-country departures."""
    enriched_df = join_destination(passenger_legs, airports, COUNTRY)
    return _with_local_time(
        enriched_df.withColumn("origin_country", F.lit(rules.country)), airports, rules
    )


def select_gold(passenger_legs: DataFrame, rules: GoldRules) -> DataFrame:
    """Filter the output of :func:`get_current_passenger_legs` to qualifying rows and select the gold columns."""
    return select_gold_columns(passenger_legs.filter(rules.is_wanted()), rules.identity)


def get_versions_in_scope(
    silver: Silver, airports: DataFrame, rules: GoldRules, *columns: str
) -> DataFrame:
    """Return the candidate versions for gold. Silver is filtered first to avoid shuffling out-of-scope rows."""
    date_filtered = Silver(
        *(
            filter_event_dates(df, rules.start, rules.end, rules.whole_end_day)
            for df in silver
        )
    )
    in_scope, skew = run_concurrently(
        airports.sparkSession,
        lambda: Silver(
            rules.with_identity(date_filtered.passengers),
            filter_legs_in_scope(silver.flights, airports, rules),
        ),
        lambda: measure_skew(date_filtered),
    )
    return versions(
        in_scope, *columns, *rules.deciding_columns, identity=rules.identity, skew=skew
    )


def filter_legs_in_scope(
    legs: DataFrame, airports: DataFrame, rules: GoldRules
) -> DataFrame:
    """Filter flight rows or versions to those in scope for gold, adding ``origin_country``."""
    date_filtered = filter_event_dates(
        legs, rules.start, rules.end, rules.whole_end_day
    )
    enriched_df = join_origin(date_filtered, airports, COUNTRY)
    if rules.follow_handovers:
        return enriched_df.filter(F.col("origin_country") == rules.country)
    return filter_carrier_origin(enriched_df, rules.airline, rules.country)


def select_gold_columns(df: DataFrame, id_col: str = "crid") -> DataFrame:
    """Select the gold columns, with the passenger identifier first."""
    return df.select(*dict.fromkeys([id_col, *GOLD_COLUMNS]))


def _with_local_time(df: DataFrame, airports: DataFrame, rules: GoldRules) -> DataFrame:
    if rules.zone is None:
        df = join_origin_zone(df, airports)
        zone = F.col("origin_zone")
    else:
        zone = F.lit(rules.zone)
    use_event_time = rules.time_basis == "event"
    timestamp = (
        F.col(EVENT_TIME)
        if use_event_time
        else parse_flight_time(F.col("departure_date"))
    )
    localized_df = df.withColumn("local_datetime", to_local_time(timestamp, zone))
    return localized_df.withColumn("day_of_week", day_of_week("local_datetime"))
