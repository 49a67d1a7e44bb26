"""Table schemas, column names and keys for the booking feed.

The feed is a change log. Each change to a booking emits an *envelope*, a full snapshot of its passengers
and flight legs. Joining the two lists produces *versions* of *passenger-legs*, and the latest
version of a passenger-leg determines whether that passenger is still booked on that flight.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

CONFIRMED = "CONFIRMED"
CANCELLED = "CANCELLED"
WAITLISTED = "WAITLISTED"
REQUESTED = "REQUESTED"
STATUSES = (CONFIRMED, CANCELLED, WAITLISTED, REQUESTED)

# Default airline, country, time zone and year for the reports.
HOME_AIRLINE = "KL"
HOME_COUNTRY = "Netherlands"
HOME_ZONE = "Europe/Amsterdam"
REPORT_YEAR = 2019

ADULT_AGE = 18
MAX_AGE = 120

EVENT_TIME = "formatted_timestamp"
ENVELOPE_KEY = ("envelop_number", EVENT_TIME)
ROUTE = ("origin_airport", "destination_airport")
LEG = ("departure_date", *ROUTE)
PASSENGER_LEG = ("crid", *LEG)

TRAVEL_RECORD = "event.DataElement.travelrecord"
ENVELOPE_NUMBER = f"{TRAVEL_RECORD}.envelopNumber"
PASSENGER_LIST = f"{TRAVEL_RECORD}.passengersList"
PRODUCT_LIST = f"{TRAVEL_RECORD}.productsList"

# Columns holding the full line and the full travel record as JSON, to preserve fields that are not in the schema.
LINE_JSON = "line_json"
RECORD_JSON = "record_json"

_TEXT = StringType()
_LONG = LongType()
_DOUBLE = DoubleType()
_INSTANT = TimestampType()


def _struct(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


# Raw envelope schema. Field names match the spelling used by the source feed.
_PASSENGER = _struct(
    age=_LONG,
    category=_TEXT,
    crid=_TEXT,
    passengerType=_TEXT,
    tattoo=_LONG,
    uci=_TEXT,
    weight=_DOUBLE,
)
_FLIGHT = _struct(
    operatingAirline=_TEXT,
    departureDate=_TEXT,
    arrivalDate=_TEXT,
    destinationAirport=_TEXT,
    originAirport=_TEXT,
)
_PRODUCT = _struct(
    aircraftType=_TEXT,
    bookingClass=_TEXT,
    bookingStatus=_TEXT,
    codeshareAgreement=_TEXT,
    flight=_FLIGHT,
)
_TRAVEL_RECORD = _struct(
    envelopNumber=_LONG,
    passengersList=ArrayType(_PASSENGER),
    productsList=ArrayType(_PRODUCT),
)
_EVENT = _struct(DataElement=_struct(travelrecord=_TRAVEL_RECORD))

BOOKING_SCHEMA = _struct(timestamp=_TEXT, event=_EVENT)
DELIVERY_SCHEMA = _struct(
    record_id=_LONG, landed_at=_INSTANT, timestamp=_TEXT, event=_EVENT
)

TRAVEL_RECORDS_SCHEMA = StructType([*_TRAVEL_RECORD, StructField(EVENT_TIME, _INSTANT)])
PASSENGERS_SCHEMA = _struct(
    envelop_number=_LONG,
    formatted_timestamp=_INSTANT,
    age=_LONG,
    category=_TEXT,
    crid=_TEXT,
    passenger_type=_TEXT,
    tattoo=_LONG,
    uci=_TEXT,
    weight=_DOUBLE,
)
FLIGHTS_SCHEMA = _struct(
    envelop_number=_LONG,
    formatted_timestamp=_INSTANT,
    aircraft_type=_TEXT,
    booking_class=_TEXT,
    booking_status=_TEXT,
    operating_airline=_TEXT,
    codeshare_agreement=_TEXT,
    departure_date=_TEXT,
    arrival_date=_TEXT,
    destination_airport=_TEXT,
    origin_airport=_TEXT,
)
PASSENGER_FIELDS = tuple(
    name for name in PASSENGERS_SCHEMA.names if name not in ENVELOPE_KEY
)
FLIGHT_FIELDS = tuple(name for name in FLIGHTS_SCHEMA.names if name not in ENVELOPE_KEY)


def silver_schema(*columns: str) -> StructType:
    """Build a schema from the given silver column names."""
    fields = {field.name: field for field in (*PASSENGERS_SCHEMA, *FLIGHTS_SCHEMA)}
    return StructType([fields[name] for name in columns])


class Silver(NamedTuple):
    """The flattened feed history: one row per envelope and passenger, and one per envelope and flight leg."""

    passengers: DataFrame
    flights: DataFrame

    def where_passengers(self, condition: Column) -> Silver:
        return self._replace(passengers=self.passengers.filter(condition))

    def where_flights(self, condition: Column) -> Silver:
        return self._replace(flights=self.flights.filter(condition))

    def union(self, other: Silver) -> Silver:
        return Silver(
            self.passengers.unionByName(other.passengers),
            self.flights.unionByName(other.flights),
        )
