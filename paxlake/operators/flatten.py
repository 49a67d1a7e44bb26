"""Flatten nested envelopes into rows using transform specs.

A spec is a JSON object with an optional ``explodes`` list of ``{"column", "alias"}`` and a
``select`` list of ``{"name"}`` or ``{"name", "alias"}``, where a name is any Spark SQL expression.
All transformations here are narrow (no shuffle) and support both batch and streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paxlake.functions.times import parse_event_time
from paxlake.functions.values import has_envelope_key
from paxlake.schema import EVENT_TIME, LINE_JSON, RECORD_JSON, TRAVEL_RECORD, Silver
from paxlake.specs import load_spec

Entries = Sequence[Mapping[str, str]]

PASSENGER_ROWS = load_spec("passenger_rows")
FLIGHT_ROWS = load_spec("flight_rows")


def with_event_time(envelopes: DataFrame) -> DataFrame:
    """Convert raw envelopes to bronze rows by adding the parsed event time."""
    return envelopes.withColumn(EVENT_TIME, parse_event_time(F.col("timestamp")))


def explode_paths(df: DataFrame, explodes: Entries) -> DataFrame:
    """Explode arrays in order. Sibling arrays yield a cross product; a null or empty array drops its row.

    A top-level array column is replaced by its exploded elements.
    """
    for entry in explodes:
        exploded = df.withColumn(entry["alias"], F.explode(entry["column"]))
        df = (
            exploded
            if entry["alias"] == entry["column"]
            else exploded.drop(entry["column"])
        )
    return df


def project_spec(df: DataFrame, select: Entries) -> DataFrame:
    """Select a list of SQL expressions, applying aliases where given."""
    return df.select(
        [
            (
                F.expr(item["name"]).alias(item["alias"])
                if "alias" in item
                else F.expr(item["name"])
            )
            for item in select
        ]
    )


def apply_transform_spec(
    df: DataFrame, spec: Mapping, keep: Sequence[str] = ()
) -> DataFrame:
    """Explode and project according to ``spec``, passing the ``keep`` columns through."""
    validate_transform_spec(spec)
    select = [*spec["select"], *({"name": name} for name in keep)]
    return project_spec(explode_paths(df, spec.get("explodes", ())), select)


def validate_transform_spec(spec: Mapping) -> None:
    """Raise ``ValueError`` if ``spec`` is not a well-formed transform spec."""
    if not isinstance(spec, Mapping) or not spec.get("select"):
        raise ValueError("a transform spec needs a non-empty 'select' list")
    for section, required in (("explodes", {"column", "alias"}), ("select", {"name"})):
        for entry in spec.get(section, ()):
            if not isinstance(entry, Mapping) or not required <= entry.keys():
                raise ValueError(
                    f"an entry of '{section}' needs {sorted(required)}, got {entry!r}"
                )


def travel_records(bronze: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select the travel record's fields as top-level columns, plus the event time. Arrays are not exploded.

    If bronze retains the raw JSON lines, the record's JSON string is included as well.
    """
    record_json = F.get_json_object(LINE_JSON, f"$.{TRAVEL_RECORD}").alias(RECORD_JSON)
    return bronze.select(
        f"{TRAVEL_RECORD}.*",
        EVENT_TIME,
        *keep,
        *([record_json] if LINE_JSON in bronze.columns else []),
    )


def flatten_passengers(bronze: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Flatten to one row per envelope and passenger."""
    return apply_transform_spec(bronze, PASSENGER_ROWS, keep)


def flatten_flights(bronze: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Flatten to one row per envelope and flight leg."""
    return apply_transform_spec(bronze, FLIGHT_ROWS, keep)


def flatten_envelopes(
    bronze: DataFrame,
    passenger_spec: Mapping = PASSENGER_ROWS,
    flight_spec: Mapping = FLIGHT_ROWS,
) -> Silver:
    """Flatten a bronze batch into the silver passenger and flight tables."""
    return Silver(
        apply_transform_spec(bronze, passenger_spec),
        apply_transform_spec(bronze, flight_spec),
    )


def flatten_passenger_legs(bronze: DataFrame) -> DataFrame:
    """Flatten to one row per envelope, passenger and leg without a join. Envelopes with no key are dropped."""
    flight_columns = [
        item for item in FLIGHT_ROWS["select"] if item not in PASSENGER_ROWS["select"]
    ]
    spec = {
        "explodes": PASSENGER_ROWS["explodes"] + FLIGHT_ROWS["explodes"],
        "select": PASSENGER_ROWS["select"] + flight_columns,
    }
    return apply_transform_spec(bronze, spec).filter(has_envelope_key())


def get_envelope_sizes(records: DataFrame, *keep: str) -> DataFrame:
    """Return the envelope key and array sizes of each travel record. A null array has a null size."""
    return records.select(
        F.col("envelopNumber").alias("envelop_number"),
        EVENT_TIME,
        F.array_size("passengersList").alias("num_passengers"),
        F.array_size("productsList").alias("num_legs"),
        *keep,
    )
