"""Multi-week forecast of daily departing passengers per origin country."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paxlake.functions.times import DAY, utc_date
from paxlake.operators.aggregates import count_by_day
from paxlake.operators.enrich import COUNTRY, join_origin
from paxlake.operators.filters import filter_valid_departure
from paxlake.operators.versions import get_confirmed_legs
from paxlake.schema import Silver
from paxlake.sources.scratch import materialize

LOOKBACK_WEEKS = (1, 2, 4, 8, 13, 26)

# Weight, in passengers per weekday, that shrinks a country's weekly seasonality towards the pooled estimate.
_POOLED_WEIGHT = 1_000
_WEEK = 7 * DAY
_COUNTRY_COLUMN = "origin_country"


def forecast_demand(
    silver: Silver, airports: DataFrame, start: date, weeks: int = 4
) -> DataFrame:
    """Return daily forecasts and actual counts from ``start`` onwards, fitting on earlier days only.

    A forecast is a country's recent mean level times its weekly seasonal index, so forecasts are additive
    across days and countries. A long lookback smooths noise while a short one tracks trends; the lookback
    is selected by backtesting on the weeks before ``start``.
    """
    backtest_start = start - weeks * _WEEK
    departures = join_origin(
        filter_valid_departure(get_confirmed_legs(silver)), airports, COUNTRY
    ).dropna(subset=_COUNTRY_COLUMN)
    first_day = backtest_start - max(LOOKBACK_WEEKS) * _WEEK
    last_day = start + weeks * _WEEK - DAY
    daily_counts = count_by_day(
        departures, _COUNTRY_COLUMN, utc_date("departure"), first_day, last_day
    )
    daily_counts = materialize(daily_counts.filter(F.col("first_day") < start), "daily")

    backtests = _forecast_by_lookback(
        daily_counts.filter(F.col("day") < start), backtest_start, LOOKBACK_WEEKS
    )
    errors = backtests.groupBy("lookback").agg(
        F.round(F.sum(F.abs(F.col("forecast") - F.col("count"))), 3).alias("error")
    )
    best = errors.orderBy("error", "lookback").first()
    return _forecast_by_lookback(
        daily_counts, start, [best.lookback if best else 1]
    ).select(
        _COUNTRY_COLUMN,
        F.col("day").alias("flight_date"),
        F.col("count").alias("actual_passengers"),
        F.col("forecast").alias("forecast_passengers"),
    )


def _forecast_by_lookback(
    daily_counts: DataFrame, start: date, lookbacks: Sequence[int]
) -> DataFrame:
    """Compute a ``forecast`` per ``lookback`` for each day from ``start``. Expects one row per country and day."""
    training_count = F.when(F.col("day") < start, F.col("count"))
    weekday = F.dayofweek("day")

    def sum_passengers_by(*partition_cols):
        return F.sum(training_count).over(Window.partitionBy(*partition_cols))

    total_passengers = daily_counts.agg(F.sum(training_count)).scalar()
    with_pooled_index = daily_counts.withColumn(
        "everybody", total_passengers
    ).withColumn(
        "pooled", (sum_passengers_by(weekday) + 1) / (F.col("everybody") / 7 + 1)
    )
    seasonal_index = (
        sum_passengers_by(_COUNTRY_COLUMN, weekday) + _POOLED_WEIGHT * F.col("pooled")
    ) / (sum_passengers_by(_COUNTRY_COLUMN) / 7 + _POOLED_WEIGHT)
    candidates = with_pooled_index.withColumn("pattern", seasonal_index).withColumn(
        "lookback", F.explode(F.lit(list(lookbacks)))
    )

    in_lookback = F.datediff(F.lit(start), "day") <= 7 * F.col("lookback")
    level = F.avg(F.when(in_lookback, training_count / F.col("pattern"))).over(
        Window.partitionBy(_COUNTRY_COLUMN, "lookback")
    )
    return candidates.withColumn("forecast", level * F.col("pattern")).filter(
        F.col("day") >= start
    )
