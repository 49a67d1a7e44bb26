"""Aggregations shared by multiple reports."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paxlake.schema import ADULT_AGE


def passenger_count() -> Column:
    return F.count("*").alias("num_passengers")


def age_band_aggregates(adult_age: int = ADULT_AGE) -> list[Column]:
    """Return ``num_adults`` and ``num_children`` aggregates based on age only. Null ages count in neither."""
    age = F.col("age")
    return [
        F.count_if(age >= adult_age).alias("num_adults"),
        F.count_if(age < adult_age).alias("num_children"),
    ]


def mean_age() -> Column:
    return F.avg("age").alias("avg_age")


def count_by_age_band(
    df: DataFrame, group_cols: Sequence[str], adult_age: int = ADULT_AGE
) -> DataFrame:
    """Count adults and children per group."""
    return df.groupBy(*group_cols).agg(*age_band_aggregates(adult_age))


def average_age(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Average the non-null ages per group. A passenger on two legs is counted twice."""
    return df.groupBy(*group_cols).agg(mean_age())


def share_of_group(count_col: str, *group_cols: str) -> Column:
    """Return a count as a fraction of its group's total. Intended for pre-aggregated rows."""
    return F.col(count_col) / F.sum(count_col).over(Window.partitionBy(*group_cols))


def count_by_day(
    df: DataFrame, group_col: str, day: Column, start: date, end: date
) -> DataFrame:
    """Return the row ``count`` per group and ``day`` in a date range, filling missing days with zero.

    A group is included even if all its rows are outside the range; ``first_day`` is its earliest day overall.
    """
    counts = df.groupBy(group_col, day.alias("day")).count()
    in_range_entry = F.when(F.col("day").between(start, end), F.struct("day", "count"))
    groups = counts.groupBy(group_col).agg(
        F.min("day").alias("first_day"),
        F.map_from_entries(F.collect_list(in_range_entry)).alias("counts"),
    )
    date_spine = groups.withColumn(
        "day", F.explode(F.sequence(F.lit(start), F.lit(end)))
    )
    return date_spine.withColumn(
        "count", F.zeroifnull(F.try_element_at("counts", "day"))
    ).drop("counts")


def union_with_label(label_col: str, tables: Mapping[object, DataFrame]) -> DataFrame:
    """Union tables with the same columns, prepending a ``label_col`` column that holds each table's key."""
    labelled = (
        df.select(F.lit(key).alias(label_col), "*") for key, df in tables.items()
    )
    return reduce(DataFrame.unionByName, labelled)


def count_rows_by_table(group_cols: Sequence[str], **tables: DataFrame) -> DataFrame:
    """Count rows per group, with one output column per table. Uses a single shuffle and no join."""
    unioned = union_with_label(
        "_table", {name: df.select(*group_cols) for name, df in tables.items()}
    )
    return unioned.groupBy(*group_cols).agg(
        *(F.count_if(F.col("_table") == name).alias(name) for name in tables)
    )
