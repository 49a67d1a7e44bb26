"""Builders for small test inputs. All passengers, bookings and airports here are synthetic."""

import json
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from paxlake.operators.flatten import flatten_envelopes, with_event_time
from paxlake.schema import DELIVERY_SCHEMA, FLIGHTS_SCHEMA, PASSENGERS_SCHEMA
from paxlake.sources.airports import AIRPORT_COLUMNS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
}

ARROW_SCHEMAS = {
    "silver_passengers": to_arrow_schema(PASSENGERS_SCHEMA),
    "silver_flights": to_arrow_schema(FLIGHTS_SCHEMA),
    "booking_events": to_arrow_schema(DELIVERY_SCHEMA),
    "booking_lines": pa.schema(
        {"line_id": pa.int64(), "file_name": pa.string(), "line_text": pa.string()}
    ),
    "airports": pa.schema(
        {column["name"]: _ARROW_TYPES[column["type"]] for column in AIRPORT_COLUMNS}
    ),
    "airport_lines": pa.schema({"line_number": pa.int64(), "line_text": pa.string()}),
}

DEPARTURE = "2019-08-01T10:00:00Z"

AIRPORTS = [
    {
        "airport_id": 1,
        "iata": "AMS",
        "country": "Netherlands",
        "utc_offset": 1.0,
        "zone_name": "Europe/Amsterdam",
    },
    {"airport_id": 2, "iata": "RTM", "country": "Netherlands"},
    {
        "airport_id": 3,
        "iata": "JFK",
        "country": "United States",
        "utc_offset": -5.0,
        "zone_name": "America/New_York",
    },
    {
        "airport_id": 4,
        "iata": "DEL",
        "country": "India",
        "utc_offset": 5.5,
        "zone_name": "Asia/Kolkata",
    },
]


def at(text: str) -> datetime:
    """Parse a UTC timestamp as a naive datetime, matching what the comparison helpers return."""
    return datetime.fromisoformat(text)


def person(crid, age=30, **fields) -> dict:
    return {"crid": crid, "age": age, "uci": f"u-{crid}", **fields}


def leg(
    route="AMS-JFK",
    status="CONFIRMED",
    airline="KL",
    departure=DEPARTURE,
    arrival=None,
    **fields,
) -> dict:
    origin, destination = route.split("-")
    flight = {
        "operatingAirline": airline,
        "departureDate": departure,
        "arrivalDate": arrival,
        "originAirport": origin,
        "destinationAirport": destination,
    }
    return {"bookingStatus": status, "flight": flight, **fields}


def envelope(envelope_number, timestamp, passengers, legs, **fields) -> dict:
    record = {
        "envelopNumber": envelope_number,
        "passengersList": passengers,
        "productsList": legs,
    }
    return {
        "timestamp": timestamp,
        "event": {"DataElement": {"travelrecord": record}},
        **fields,
    }


def create_table_df(spark, table_name: str, rows: list[dict]):
    return spark.createDataFrame(pa.Table.from_pylist(rows, ARROW_SCHEMAS[table_name]))


def create_silver_tables(spark, envelopes: list[dict]):
    return flatten_envelopes(
        with_event_time(create_table_df(spark, "booking_events", envelopes))
    )


def write_rows(path: Path, table_name: str, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    # Write to a hidden file and rename it atomically so a running stream never reads a partial file.
    temp_path = path.with_name(f".{path.name}")
    pq.write_table(pa.Table.from_pylist(rows, ARROW_SCHEMAS[table_name]), temp_path)
    temp_path.rename(path)


def write_dataset(dataset_dir: Path, **tables: list[dict]) -> str:
    """Write a dataset directory and return its path. Tables that are not provided are written empty."""
    for table_name in ARROW_SCHEMAS:
        write_rows(
            dataset_dir / f"{table_name}.parquet",
            table_name,
            tables.get(table_name, []),
        )
    return str(dataset_dir)


def write_json_lines(path: Path, records: list) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    lines = [
        record if isinstance(record, str) else json.dumps(record) for record in records
    ]
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")


def airport_line(airport: dict) -> str:
    def format_csv_field(value) -> str:
        if value is None:
            return r"\N"
        return (
            '"' + value.replace('"', '""') + '"'
            if isinstance(value, str)
            else str(value)
        )

    return ",".join(
        format_csv_field(airport.get(column["name"])) for column in AIRPORT_COLUMNS
    )
