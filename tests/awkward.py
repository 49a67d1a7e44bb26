"""A synthetic dataset with low-cardinality values, so that ties, nulls and boundary cases are frequent.

The corrupt lines and invalid values are intentional.
"""

import json
import random
from datetime import timedelta
from pathlib import Path

from tests.rows import airport_line, at, envelope, write_dataset

EVENT_TIMES = [
    at(text)
    for text in (
        "1969-12-31 23:59:59.5",
        "2018-12-31 23:59:59.999",
        "2019-01-01 00:00",
        "2019-02-28 23:30",
        "2019-03-31 01:00",
        "2019-05-31 22:30",
        "2019-06-30 23:45",
        "2019-07-01 00:15",
        "2019-07-01 00:45:00.001",
        "2019-07-25 10:00",
        "2019-08-01 10:00",
        "2019-10-27 00:30",
        "2019-11-03 09:30",
        "2019-12-31 00:00",
        "2019-12-31 00:00:00.001",
        "2020-01-01 00:00",
    )
]
INVALID_EVENT_TIMES = [
    None,
    "",
    "2019-02-30T10:00",
    "2019-03-01T24:00",
    "2019-03-01T10:00:00Z",
    " 2019-03-01 10:00",
]
FLIGHT_TIMES = [
    "2018-12-31T20:00:00Z",
    "2019-08-01T10:00:00Z",
    "2019-08-01T12:00:00Z",
    "2019-08-01T12:45:00Z",
    "2019-08-02T00:00:00Z",
    "2019-08-03T00:00:00Z",
    "2020-01-02T00:00:00Z",
]
INVALID_FLIGHT_TIMES = [None, "", "2019-08-01", "2019-02-29T10:00:00Z"]
AIRPORT_CODES = ["AMS"] * 5 + [
    "RTM",
    "EIN",
    "JFK",
    "JFK",
    "DEL",
    "NBO",
    "DUP",
    "NOC",
    "ZZZ",
    " ams",
    "",
    None,
]
CRIDS = ["agency"] * 4 + ["a", "b", "c", "d", "A", "é", "￿", "😀", "", None]

PASSENGER_VALUES = {
    "age": [None, -1, 0, 17, 18, 40, 120, 999, 2**62],
    "category": [None, "", "LEISURE", 'a,"b"\\\r\n', " \\N"],
    "crid": CRIDS,
    "passenger_type": [None, "ADT", "adt", "CHD"],
    "tattoo": [None, 1, 2],
    "uci": [None, "", *(f"u{number}" for number in range(25))],
    "weight": [None, -1.0, 0.0, 20.5, 80.0, 95.25],
}
PRODUCT_VALUES = {
    "aircraft_type": [None, "N12", "W44"],
    "booking_class": [None, "J", "Y"],
    "booking_status": ["CONFIRMED"] * 9
    + ["CANCELLED"] * 3
    + ["WAITLISTED"] * 2
    + ["confirmed", None],
    "operating_airline": ["KL"] * 4 + ["kl", "AF", None],
    "codeshare_agreement": [None, "", "JOINT"],
}

AIRPORT_FIELDS = (
    "airport_id",
    "iata",
    "country",
    "latitude",
    "longitude",
    "utc_offset",
    "zone_name",
)
AIRPORTS = [
    dict(zip(AIRPORT_FIELDS, values))
    for values in (
        (1, "AMS", "Netherlands", 52.3, 4.8, 1.0, "Europe/Amsterdam"),
        (2, "RTM", "Netherlands", None, 4.4, 99.0, None),
        (3, "EIN", "Netherlands", 51.4, 181.0, -3.51, "europe/amsterdam"),
        (4, "JFK", "United States", 40.6, -73.8, -5.0, "America/New_York"),
        (5, "DEL", 'India, "North"', 28.6, 77.1, 5.5, "5.5"),
        (6, "NBO", "Kenya", -90.0, 180.0, 18.0, "Outer/Unknown"),
        (8, "DUP", "Netherlands", 1.0, 1.0, 0.0, "UTC"),
        (7, "DUP", "netherlands", 2.0, 2.0, None, "+01:00"),
        (9, "NOC", None, 0.0, 0.0, 0.0, None),
        (10, None, "Netherlands", 0.0, 0.0, 1.0, None),
    )
]
EDGE_CASE_AIRPORT_LINES = [
    "",
    "  ",
    'new,"No id"',
    '11,"Short"',
    '12,"","",,"LNG",\\N,north,1e1,1.5,,"E"," padded ","a\\",b,extra',
    '4,"Renamed","","Canada","JFK"',
    '6,"Recoded","","Kenya","WIL"',
]
EDGE_CASE_BOOKING_LINES = [
    "",
    "   ",
    "\t",
    "plain text",
    "null",
    "{}",
    '[{"timestamp": "2019-03-01 10:00"}]',
    '{"timestamp": "2019-03-01 10:00"} and more',
    '{"timestamp": "2019-03-01 10:00"}{"timestamp": "2019-03-02 10:00"}',
    '{"timestamp": "2019-03-01 10:00"},1]',
    "{'timestamp': '2019-03-01 10:00'}",
    ' {"timestamp": "2019-03-01 10:00", "event": {"heartbeat": true}, "deep": [[1, [null]], {"a": 1.5}]} ',
    '{"timestamp": "2019-03-01 10:00", "event": {"DataElement": {"travelrecord": "none"}}}',
    '{"Timestamp": "2019-03-01 10:00", "event": [], "note": 1, "note": 1}',
    json.dumps(
        envelope(
            "7", "2019-03-01T10:00", [{"age": "41", "crid": "q"}, 5], {"flight": {}}
        )
    ),
    json.dumps(envelope("seven", "2019-03-01T10:00", "nobody", [{"flight": "none"}])),
    json.dumps(envelope(7.5, "2019-03-01T10:00", [{"age": "old"}], [None])),
    json.dumps(envelope(2**63, "2019-03-01T10:00", [{"age": [1]}], [[]])),
    json.dumps(envelope(True, "2019-03-01T10:00", [{}], [{}])),
]


def write_edge_case_dataset(folder: Path, seed: int = 0) -> str:
    rng = random.Random(seed)
    passengers, flights = [], []
    for _ in range(150):
        key = {
            "envelop_number": rng.choice([None, *range(8)]),
            "formatted_timestamp": rng.choice([None, *EVENT_TIMES]),
        }
        passengers += [key | _random_passenger(rng) for _ in range(rng.randrange(4))]
        flights += [key | _random_flight(rng) for _ in range(rng.randrange(6))]
    passengers += [
        row | {"weight": float(non_finite)}
        for non_finite in ("nan", "inf")
        for row in rng.sample(passengers, 5)
    ]

    lines = [json.dumps(_random_envelope(rng)) for _ in range(60)]
    lines += EDGE_CASE_BOOKING_LINES + rng.sample(lines, 5) + [lines[0][:40]]
    file_names = ["a.json", "b c+%é.json", "d.json.tmp"]
    file_lines = [(rng.choice(file_names[:2]), line) for line in lines] + [
        (file_names[2], lines[0]),
        ("blank.json", " "),
    ]

    deliveries = [_random_envelope(rng) for _ in range(150)]
    deliveries += rng.choices(deliveries, k=30)
    delays = [timedelta(hours=hours) for hours in (0, 24, 25)]
    airport_lines = [
        airport_line(airport) for airport in AIRPORTS[:-1]
    ] + EDGE_CASE_AIRPORT_LINES
    return write_dataset(
        folder,
        silver_passengers=[*passengers, *rng.choices(passengers, k=30), {}],
        silver_flights=[*flights, *rng.choices(flights, k=30), {}],
        booking_events=[
            delivery
            | {
                "record_id": record_id,
                "landed_at": rng.choice(EVENT_TIMES) + rng.choice(delays),
            }
            for record_id, delivery in enumerate(deliveries)
        ],
        booking_lines=[
            {"line_id": line_id, "file_name": name, "line_text": line}
            for line_id, (name, line) in enumerate(file_lines)
        ],
        airports=AIRPORTS,
        airport_lines=[
            {"line_number": number, "line_text": line}
            for number, line in enumerate(airport_lines)
        ],
    )


def _random_passenger(rng: random.Random) -> dict:
    return {name: rng.choice(values) for name, values in PASSENGER_VALUES.items()}


def _random_flight(rng: random.Random) -> dict:
    start = rng.randrange(len(FLIGHT_TIMES) - 1)
    times = FLIGHT_TIMES[start : start + 2]
    route = [("AMS", "JFK"), ("JFK", "DEL"), ("DEL", "AMS")][start % 3]
    if rng.random() < 0.15:
        times = rng.choices(FLIGHT_TIMES + INVALID_FLIGHT_TIMES, k=2)
    if rng.random() < 0.3:
        route = rng.choices(AIRPORT_CODES, k=2)
    leg_fields = zip(
        ("departure_date", "arrival_date", "origin_airport", "destination_airport"),
        (*times, *route),
    )
    return {name: rng.choice(values) for name, values in PRODUCT_VALUES.items()} | dict(
        leg_fields
    )


def _random_envelope(rng: random.Random) -> dict:
    def maybe_null(value):
        return value if rng.random() < 0.95 else None

    def to_camel_case(row: dict) -> dict:
        return {
            name[0] + name.title().replace("_", "")[1:]: value
            for name, value in row.items()
        }

    def random_product() -> dict:
        fields = to_camel_case(_random_flight(rng))
        product_fields = (
            "aircraftType",
            "bookingClass",
            "bookingStatus",
            "codeshareAgreement",
        )
        return {name: fields.pop(name) for name in product_fields} | {
            "flight": maybe_null(fields)
        }

    event_time = rng.choice(EVENT_TIMES)
    valid_timestamps = [
        event_time.isoformat("T", "milliseconds") + "Z",
        *(event_time.isoformat(sep, "minutes") for sep in "T "),
    ]
    payload = envelope(
        maybe_null(rng.randrange(8)),
        rng.choice(valid_timestamps if rng.random() < 0.9 else INVALID_EVENT_TIMES),
        maybe_null(
            [
                maybe_null(to_camel_case(_random_passenger(rng)))
                for _ in range(rng.randrange(5))
            ]
        ),
        maybe_null([maybe_null(random_product()) for _ in range(rng.randrange(5))]),
    )
    return payload | {"event": maybe_null(payload["event"])}
