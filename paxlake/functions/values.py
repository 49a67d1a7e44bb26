"""Validation predicates for silver rows. They always evaluate to true or false, never null."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from paxlake.schema import EVENT_TIME, MAX_AGE


def has_envelope_key() -> Column:
    return F.col("envelop_number").isNotNull() & F.col(EVENT_TIME).isNotNull()


def has_status(status: str) -> Column:
    return F.col("booking_status").eqNullSafe(status)


def is_non_empty(col_name: str) -> Column:
    """Check that a string column is neither null nor empty."""
    return F.col(col_name).isNotNull() & (F.col(col_name) != "")


def has_customer_id() -> Column:
    return is_non_empty("crid")


def has_plausible_age() -> Column:
    return F.col("age").isNotNull() & F.col("age").between(0, MAX_AGE)


def has_valid_weight() -> Column:
    """Check that the weight is finite and positive. Spark sorts NaN above infinity, so NaN is rejected too."""
    weight = F.col("weight")
    return weight.isNotNull() & (weight > 0) & (weight < float("inf"))


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once.

    Inside lambda functions and conditional branches, Spark would otherwise recompute it at every reference.
    """
    return F.transform(F.array(value), lambda x: func(x))[0]
