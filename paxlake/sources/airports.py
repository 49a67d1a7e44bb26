"""Readers for the airport directory file: headerless CSV with ``\\N`` for null."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paxlake.operators.dedupe import dedupe_by_key
from paxlake.sources.typed_csv import ColumnSpec, read_csv_lines
from paxlake.specs import load_spec

# The 14 columns of the airport file, in file order.
AIRPORT_COLUMNS: ColumnSpec = load_spec("airport_columns")
AIRPORT_FIELDS = tuple(column["name"] for column in AIRPORT_COLUMNS)
NULL_MARKER = r"\N"

_REQUIRED_FIELDS = ("airport_id", "iata", "country")
# Alternative column names commonly used in airport datasets.
_COLUMN_ALIASES = {
    "id": "airport_id",
    "timezone": "utc_offset",
    "tz_database_time_zone": "zone_name",
}


def read_airport_lines(
    spark: SparkSession, uri: str, spec: ColumnSpec = AIRPORT_COLUMNS
) -> DataFrame:
    """Read one typed row per non-empty line, including its ``line_text`` and ``line_order``."""
    return read_csv_lines(spark, uri, spec, NULL_MARKER)


def read_airports(
    spark: SparkSession, uri: str, spec: ColumnSpec = AIRPORT_COLUMNS
) -> DataFrame:
    """Read one typed row per non-empty line, without deduplicating lines, ids or codes."""
    return read_airport_lines(spark, uri, spec).drop("line_text", "line_order")


def read_airport_lookup(
    spark: SparkSession, uri: str, spec: ColumnSpec = AIRPORT_COLUMNS
) -> DataFrame:
    """Read the file as a lookup table, deduplicated by id and IATA code, keeping the last line.

    ``spec`` may use its own column names and order. Columns are matched by name, ignoring case and punctuation
    (``Airport ID``), or by an ``alias`` in their entry. Raises ``ValueError`` if the id, code or country column is
    missing; other missing columns are filled with nulls.
    """
    names = [
        _normalize_column_name(column.get("alias", column["name"])) for column in spec
    ]
    if missing := [name for name in _REQUIRED_FIELDS if name not in names]:
        raise ValueError(
            f"the airport column list has no {' or '.join(missing)}; give its entry that name or alias"
        )
    if duplicates := sorted({name for name in names if names.count(name) > 1}):
        raise ValueError(
            f"the airport column list names {' and '.join(duplicates)} more than once"
        )
    lines = (
        read_airport_lines(spark, uri, spec)
        .drop("line_text")
        .toDF(*names, "line_order")
    )
    missing_optional = [
        column for column in AIRPORT_COLUMNS if column["name"] not in names
    ]
    null_columns = {
        column["name"]: F.lit(None).cast(column["type"]) for column in missing_optional
    }
    return (
        dedupe_by_key(lines, ["airport_id", "iata"], ["line_order"])
        .drop("line_order")
        .withColumns(null_columns)
    )


def _normalize_column_name(name: str) -> str:
    normalized = re.sub(r"\W+", "_", name.lower()).strip("_")
    return _COLUMN_ALIASES.get(normalized, normalized)
