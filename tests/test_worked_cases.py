"""Tests for analytics and data quality queries, using small synthetic datasets and hand-calculated results."""

import json
import math
from concurrent.futures import ThreadPoolExecutor
from datetime import date, timedelta

import pytest

from paxlake.catalog import discover_queries
from paxlake.schema import FLIGHT_FIELDS
from tests.compare import assert_rows
from tests.rows import AIRPORTS, DEPARTURE, at, envelope, leg, person, write_dataset

US, NL = "United States", "Netherlands"
SEAT_KEY = ("a", DEPARTURE, "AMS", "JFK")
AUGUST_2 = "2019-08-02T10:00:00Z"
NOVEMBER = "2019-11-01T10:00:00Z"
CASES = {}


def case(function):
    """Register a function that returns the input tables and expected rows for the query of the same name."""
    CASES[function.__name__] = function
    return function


def make_passenger(crid, age=30, **fields) -> dict:
    return {"crid": crid, "age": age, "uci": f"u-{crid}", **fields}


def flight(
    route="AMS-JFK", status="CONFIRMED", departure=DEPARTURE, airline="KL", **fields
) -> dict:
    route_fields = dict(
        zip(("origin_airport", "destination_airport"), route.split("-"))
    )
    return {
        **route_fields,
        "booking_status": status,
        "departure_date": departure,
        "operating_airline": airline,
        **fields,
    }


def make_timed_flight(
    route: str, departure_time: str, arrival_time: str, **fields
) -> dict:
    """Build a flight row in August 2019 from day-and-time strings such as ``01T10:00``."""
    return flight(
        route,
        departure=f"2019-08-{departure_time}:00Z",
        arrival_date=f"2019-08-{arrival_time}:00Z",
        **fields,
    )


def sent(*envelopes: tuple[str, list, list]) -> dict:
    """Build silver tables from (event time in 2019, passengers, flights) tuples, numbering envelopes from 1."""
    tables = {"silver_passengers": [], "silver_flights": [], "airports": AIRPORTS}
    for envelope_number, (event_time, passengers, flights) in enumerate(envelopes, 1):
        key = {
            "envelop_number": envelope_number,
            "formatted_timestamp": event_time and at(f"2019-{event_time}"),
        }
        tables["silver_passengers"] += [key | row for row in passengers]
        tables["silver_flights"] += [key | row for row in flights]
    return tables


def make_status_history(*updates: tuple[str, str], crid="a") -> list[tuple]:
    return [
        (event_time, [make_passenger(crid)], [flight(status=status)])
        for event_time, status in updates
    ]


STATUS_CHANGE_EVENTS = make_status_history(
    (
        "03-01 10:00",
        "CONFIRMED",
    ),
    ("03-01 12:00", "CONFIRMED"),
    ("03-02 12:00", "CANCELLED"),
    ("03-02 12:00", "CONFIRMED"),
)
# Layover edge cases: exactly 24 hours, 24 hours and 1 minute, zero duration, and an immediate return to the origin.
LAYOVER_EVENTS = [
    (
        "03-01",
        [make_passenger("a")],
        [
            make_timed_flight("RTM-AMS", "01T08:00", "01T09:00"),
            make_timed_flight("AMS-JFK", "02T09:00", "02T16:00"),
        ],
    ),
    (
        "03-01",
        [make_passenger("b")],
        [
            make_timed_flight("RTM-AMS", "01T08:00", "01T09:00"),
            make_timed_flight("AMS-JFK", "02T09:01", "02T16:01"),
        ],
    ),
    (
        "03-01",
        [make_passenger("c")],
        [
            make_timed_flight("RTM-AMS", "01T08:00", "01T09:00"),
            make_timed_flight("AMS-JFK", "01T09:00", "01T16:00", airline="DL"),
        ],
    ),
    (
        "03-01",
        [make_passenger("d")],
        [
            make_timed_flight("RTM-AMS", "01T08:00", "01T09:00"),
            make_timed_flight("AMS-RTM", "01T11:00", "01T12:00"),
        ],
    ),
]


@case
def status_intervals():
    changed_at = at("2019-03-02 12:00")
    return sent(*STATUS_CHANGE_EVENTS), [
        (*SEAT_KEY, 1, "CONFIRMED", at("2019-03-01 10:00"), changed_at, 2),
        (*SEAT_KEY, 2, "CANCELLED", changed_at, changed_at, 1),
        (*SEAT_KEY, 3, "CONFIRMED", changed_at, None, 1),
    ]


@case
def status_transitions():
    return sent(*STATUS_CHANGE_EVENTS), [
        ("CONFIRMED", "CONFIRMED", 1, 0.5, 2.0),
        ("CONFIRMED", "CANCELLED", 1, 0.5, 24.0),
        ("CANCELLED", "CONFIRMED", 1, 1.0, 0.0),
    ]


@case
def daily_net_bookings():
    never_confirmed = make_status_history(
        ("03-03", "WAITLISTED"), ("03-04", "CANCELLED"), crid="b"
    )
    return sent(*STATUS_CHANGE_EVENTS, *never_confirmed), [
        ("AMS", date(2019, 3, 1), 1, 0, 1),
        ("AMS", date(2019, 3, 2), 1, 1, 1),
    ]


@case
def leg_attribute_changes():
    versions = [
        (f"03-0{day}", [make_passenger("a")], [flight(booking_class=booking_class)])
        for day, booking_class in enumerate(["Y", None, "C", "Y", "C"], 1)
    ]
    return sent(*versions), [
        ("booking_class", "Y", "C", 2, 1),
        ("booking_class", "C", "Y", 1, 1),
    ]


@case
def stale_legs():
    tables = sent(
        ("03-01", [make_passenger("a")], [flight(), flight("JFK-AMS")]),
        ("03-05", [make_passenger("a")], [flight("JFK-AMS", "CANCELLED")]),
    )
    return tables, [(*SEAT_KEY, "u-a", at("2019-03-01"), at("2019-03-05"))]


@case
def retimed_legs():
    return sent(
        (
            "03-01",
            [make_passenger("a"), make_passenger("moved, then cancelled")],
            [flight()],
        ),
        (
            "03-02",
            [make_passenger("a"), make_passenger("moved, then cancelled")],
            [flight(departure=AUGUST_2)],
        ),
        (
            "03-03",
            [make_passenger("moved, then cancelled")],
            [flight(status="CANCELLED", departure=AUGUST_2)],
        ),
        (
            "03-01",
            [make_passenger("had both"), make_passenger("had both, cancelled")],
            [flight(), flight(departure=NOVEMBER)],
        ),
        ("03-02", [make_passenger("had both")], [flight(departure=NOVEMBER)]),
        (
            "03-02",
            [make_passenger("had both, cancelled")],
            [flight(status="CANCELLED", departure=NOVEMBER)],
        ),
    ), [(*SEAT_KEY, AUGUST_2, 24 * 60.0)]


@case
def rebooking_rates():
    def cancel_and_rebook(route, first, second, rebooked_at, status="CONFIRMED"):
        return ("03-01", [first], [flight(route, "CANCELLED")]), (
            rebooked_at,
            [second],
            [flight(route, status, NOVEMBER)],
        )

    return sent(
        (
            "03-01",
            [make_passenger("at once")],
            [flight(status="CANCELLED"), flight(departure=NOVEMBER)],
        ),
        *cancel_and_rebook(
            "AMS-JFK",
            make_passenger("in a week"),
            make_passenger("in a week", uci="new booking"),
            "03-08",
        ),
        *cancel_and_rebook(
            "AMS-JFK",
            make_passenger("too late"),
            make_passenger("too late"),
            "03-08 00:01",
        ),
        *cancel_and_rebook(
            "AMS-JFK",
            make_passenger("never live"),
            make_passenger("never live"),
            "03-02",
            "CANCELLED",
        ),
        (
            "02-01",
            [make_passenger("agency", uci="x"), make_passenger("agency", uci="y")],
            [flight("RTM-JFK")],
        ),
        *cancel_and_rebook(
            "AMS-DEL",
            make_passenger("agency", uci="one"),
            make_passenger("agency", uci="another"),
            "03-02",
        ),
        *cancel_and_rebook(
            "AMS-DEL",
            make_passenger("agency", uci="same"),
            make_passenger("agency", uci="same"),
            "03-03",
        ),
        *cancel_and_rebook(
            "RTM-DEL",
            make_passenger("family", 45, uci="parent"),
            make_passenger("family", 12, uci="child"),
            "03-02",
        ),
    ), [
        ("AMS", "JFK", 5, 2, 0.4, 84.0),
        ("AMS", "DEL", 2, 1, 0.5, 48.0),
        ("RTM", "DEL", 1, 0, 0.0, None),
    ]


@case
def reconstruct_bookings():
    lead_pax = make_passenger("a", tattoo=1)
    added_pax = make_passenger("b", tattoo=2)
    unrelated_pax = make_passenger("c", tattoo=1)
    tables = sent(
        ("03-01", [lead_pax, unrelated_pax], []),
        ("03-02", [lead_pax, added_pax], []),
        ("03-03", [added_pax], []),
    )
    return tables, [
        ("u-a", 2, 3, at("2019-03-01"), at("2019-03-03")),
        ("u-c", 1, 1, at("2019-03-01"), at("2019-03-01")),
    ]


@case
def month_end_snapshots():
    tables = sent(
        *make_status_history(
            ("09-30 23:59", "CONFIRMED"), ("11-01 00:00", "CANCELLED")
        ),
        *make_status_history(("12-31 12:00", "CONFIRMED"), crid="b"),
    )
    return tables, [(month, US, 1, 1) for month in ("2019-09", "2019-10", "2019-12")]


@case
def booking_curve():
    # Booked exactly 30 days before departure and cancelled one minute after the 7-day snapshot.
    tables = sent(
        *make_status_history(("07-02 10:00", "CONFIRMED"), ("07-25 10:01", "CANCELLED"))
    )
    counts_by_lead_days = {
        180: (0, 0),
        90: (0, 0),
        60: (0, 0),
        30: (1, 1),
        14: (1, 1),
        7: (1, 1),
        1: (1, 0),
        0: (1, 0),
    }
    return tables, [
        ("AMS", "JFK", lead_days, *counts)
        for lead_days, counts in counts_by_lead_days.items()
    ]


@case
def cancellation_rates():
    return sent(
        *make_status_history(("07-25 10:00", "CONFIRMED"), ("07-30", "CANCELLED")),
        *make_status_history(("07-20", "CONFIRMED"), crid="b"),
        *make_status_history(("08-01 10:00", "CONFIRMED"), crid="c"),
        *make_status_history(("08-01 10:01", "cancelled"), crid="d"),
        ("07-01", [make_passenger("e")], [flight(departure="soon", booking_class="Y")]),
    ), [
        (None, "month", 2, 1, 0.5),
        (None, "week", 1, 0, 0.0),
        (None, "after", 1, 0, 0.0),
        ("Y", "unknown", 1, 0, 0.0),
    ]


@case
def waitlist_clearance():
    cleared_histories = [
        make_status_history(
            ("03-01 00:00", "WAITLISTED"),
            (f"03-01 {hour:02d}:00", "CONFIRMED"),
            crid=str(hour),
        )
        for hour in (1, 2, 5, 20)
    ]
    downgraded_history = make_status_history(
        ("03-01", "CONFIRMED"), ("03-02", "WAITLISTED")
    )
    return sent(*sum(cleared_histories, downgraded_history)), [("KL", None, 5, 4, 3.5)]


@case
def booking_spikes():
    # Ten bookings a day from 1 to 15 March. The 28-day rolling median is 5 over 14 of those days and 10 over all 15.
    tables = sent(
        *(
            (
                f"03-{day:02d}",
                [make_passenger(f"{day}-{n}") for n in range(10)],
                [flight()],
            )
            for day in range(1, 16)
        )
    )
    baselines = {14: 5.0, **dict.fromkeys(range(15, 29), 10.0), 29: 5.0}
    return tables, [
        (
            NL,
            date(2019, 3, 1) + timedelta(offset),
            10 * (0 <= offset < 15),
            baselines.get(offset, 0.0),
            0 <= offset < 14,
        )
        for offset in range(-59, 306)
    ]


@case
def age_bands_by_route():
    tables = sent(
        (
            "03-01",
            [
                make_passenger("a", 18),
                make_passenger("b", 17),
                make_passenger("c", None),
            ],
            [flight()],
        ),
        ("03-01", [make_passenger("c", None)], [flight("AMS-DEL")]),
    )
    return tables, [
        ("KL", "AMS", "JFK", 3, 1, 1, 1, 17.5),
        ("KL", "AMS", "DEL", 1, 0, 0, 1, None),
    ]


@case
def carrier_country_shares():
    return sent(
        (
            "03-01",
            [make_passenger("a"), make_passenger("b"), make_passenger("c")],
            [flight()],
        ),
        (
            "03-01",
            [make_passenger("d")],
            [
                flight("RTM-JFK", airline="DL", codeshare_agreement=""),
                flight("AMS-ZZZ"),
            ],
        ),
    ), [
        (NL, US, "KL", 3, 0, 0.75),
        (NL, US, "DL", 1, 1, 0.25),
        (NL, None, "KL", 1, 0, 1.0),
    ]


@case
def passenger_kilometres():
    coordinates = [(0.0, 0.0), (0.0, 180.5), (90.0, 0.0)]
    airports = [
        airport | {"latitude": lat, "longitude": lon}
        for airport, (lat, lon) in zip(AIRPORTS, coordinates)
    ]
    tables = sent(
        (
            "03-01",
            [make_passenger("a"), make_passenger("b")],
            [flight(), flight("AMS-RTM"), flight(departure="soon")],
        )
    )
    return tables | {"airports": airports}, [
        ("KL", None, "2019-08", 4, 2, math.pi * 6371)
    ]


@case
def leg_passenger_weight():
    weights = [
        ("ADT", 70.0),
        ("ADT", 90.0),
        ("ADT", 0.0),
        ("CHD", 20.0),
        ("INF", math.nan),
    ]
    passengers = [
        make_passenger(str(i), passenger_type=pax_type, weight=weight)
        for i, (pax_type, weight) in enumerate(weights)
    ]
    return sent(("03-01", passengers, [flight()])), [
        (*SEAT_KEY[1:], 5, 2, 70 + 90 + 80 + 20 + 60.0)
    ]


@case
def peak_airborne_passengers():
    return sent(
        (
            "03-01",
            [make_passenger("a"), make_passenger("b")],
            [make_timed_flight("AMS-JFK", "01T08:00", "01T20:00")],
        ),
        (
            "03-01",
            [make_passenger("c")],
            [make_timed_flight("AMS-DEL", "01T20:00", "03T00:00")],
        ),
    ), [
        ("KL", date(2019, 8, 1), 2, at("2019-08-01 08:00")),
        ("KL", date(2019, 8, 2), 1, at("2019-08-02")),
    ]


@case
def hub_connections():
    return sent(*LAYOVER_EVENTS), [("AMS", 2, 1, 1, 720.0)]


@case
def journey_markets():
    return sent(*LAYOVER_EVENTS), [
        ("RTM", "JFK", 2, 0, 2, (32 + 8) / 2),
        ("RTM", "AMS", 2, 2, 1, 1.0),
        ("AMS", "JFK", 1, 1, 1, 7.0),
        ("AMS", "RTM", 1, 1, 1, 1.0),
    ]


@case
def overlapping_bookings():
    # The first flight arrives exactly when the second departs, which does not count as an overlap.
    flights = [
        make_timed_flight("RTM-AMS", "01T09:00", "01T10:00"),
        make_timed_flight("AMS-JFK", "01T10:00", "01T18:00"),
        make_timed_flight("AMS-DEL", "01T17:59", "02T02:00"),
    ]
    return sent(("03-01", [make_passenger("a"), make_passenger("")], flights)), [
        (*SEAT_KEY, "2019-08-01T18:00:00Z", 1),
        ("a", "2019-08-01T17:59:00Z", "AMS", "DEL", "2019-08-02T02:00:00Z", 1),
    ]


@case
def traveller_profiles():
    return sent(
        (
            "03-01",
            [make_passenger("a"), make_passenger(None)],
            [flight(), flight("AMS-DEL"), flight("AMS-ZZZ")],
        ),
        (
            "04-01",
            [make_passenger("a"), make_passenger("b")],
            [flight("RTM-JFK", "CANCELLED")],
        ),
    ), [
        ("a", at("2019-03-01"), at("2019-04-01"), 4, 3, 1, 2, "DEL"),
        ("b", at("2019-04-01"), at("2019-04-01"), 1, 0, 1, 0, None),
    ]


@case
def cohort_retention():
    return sent(
        ("01-31 23:59", [make_passenger("a"), make_passenger("b")], [flight()]),
        ("02-15", [make_passenger("b")], [flight(status="CANCELLED")]),
        ("03-01 00:00", [make_passenger("a")], [flight("AMS-DEL")]),
    ), [("2019-01", 0, 2, 2, 1.0), ("2019-01", 2, 1, 2, 0.5)]


@case
def destination_rules():
    return sent(
        (
            "03-01",
            [make_passenger(crid) for crid in "abc"],
            [flight(), flight("AMS-DEL")],
        ),
        ("03-01", [make_passenger("d")], [flight()]),
        ("03-01", [make_passenger("e"), make_passenger("f")], [flight("AMS-DEL")]),
        ("03-01", [make_passenger("homebound")], [flight("JFK-AMS")]),
    ), [(US, None, "India", 3, 3 / 4, 0.9), ("India", None, US, 3, 3 / 5, 0.9)]


def lines(*records, file_name="a.json", first=0) -> list[dict]:
    records = [
        record if isinstance(record, str) else json.dumps(record) for record in records
    ]
    return [
        {"line_id": line_id, "file_name": file_name, "line_text": text}
        for line_id, text in enumerate(records, first)
    ]


@case
def quarantine_booking_lines():
    event_time = "2019-03-01T10:00"
    # Keyed by expected validation result. Every line except "ok" is deliberately invalid.
    lines_by_result = {
        "blank": "  ",
        "malformed": '{"timestamp": ',
        "no_travel_record": {
            "timestamp": event_time,
            "event": {"DataElement": {"travelrecord": "{}"}},
        },
        "bad_time": envelope(None, "2019-02-30T10:00", [], []),
        "no_envelope_number": envelope(7.0, event_time, [person("a")], "no list"),
        "no_passengers": envelope("7", event_time, "[{}]", [leg()]),
        "no_legs": envelope(7, event_time, [None], []),
        "ok": envelope(7, event_time, [5], [None]),
    }
    tables = {
        "booking_lines": lines(*lines_by_result.values())
        + lines("", file_name="a.json.tmp", first=8)
    }
    return tables, [
        *(
            (line_id, "a.json", result)
            for line_id, result in enumerate(lines_by_result)
        ),
        (8, "a.json.tmp", "skipped_file"),
    ]


@case
def infer_booking_schema():
    deeply_nested_json = '{"d":' + "[" * 150 + "]" * 150 + "}"
    json_lines = [
        '{"timestamp":"2019-03-01 10:00","a":[1,"1",null,2.5e400,{"7:b":true}]}',
        r'{"a":[3],"a":[":\"",{"7:b":false}]}',
        deeply_nested_json,
        "[1]",
    ]
    event_time = at("2019-03-01 10:00")
    return {"booking_lines": lines(*json_lines)}, [
        ("timestamp", "string", 1, 1, event_time),
        ("a", "array", 3, 2, event_time),
        ("a[]", "number", 3, 2, event_time),
        ("a[]", "string", 2, 2, event_time),
        ("a[]", "null", 1, 1, event_time),
        ("a[]", "object", 2, 2, event_time),
        ("a[].7:b", "boolean", 2, 2, event_time),
        *(("d" + "[]" * depth, "array", 1, 1, None) for depth in range(150)),
    ]


@case
def validate_silver_rows():
    tables = sent(
        (
            "03-01",
            [make_passenger("a", 0), make_passenger("b", 120), make_passenger("", 121)],
            [
                make_timed_flight("AMS-JFK", "01T10:00", "01T10:00"),
                make_timed_flight("AMS-jfk", "01T10:00", "01T09:59"),
            ],
        ),
        (
            None,
            [make_passenger(None, None)],
            [flight("AMS-JFKX", "confirmed", "2019-02-30T10:00:00Z")],
        ),
    )
    passenger_violations = {"no_key": 1, "no_crid": 2, "no_age": 1, "age_range": 1}
    flight_violations = {
        "no_key": 1,
        "bad_code": 2,
        "bad_departure": 1,
        "arrival_first": 1,
        "bad_status": 1,
    }
    return tables, [
        ("passengers", rule, 4, count) for rule, count in passenger_violations.items()
    ] + [("flights", rule, 3, count) for rule, count in flight_violations.items()]


@case
def silver_column_profile():
    passengers = [
        {"crid": crid, "uci": uci}
        for crid, uci in [("b", ""), ("B", ""), ("川😀", None)]
    ]
    return {"silver_passengers": passengers}, [
        ("passengers", "crid", 3, 0, 0, 3, 2, "B", 1),
        ("passengers", "uci", 3, 1, 2, 1, 0, "", 2),
        *(
            ("passengers", column, 3, 3, 0, 0, None, None, None)
            for column in ("category", "passenger_type")
        ),
        *(
            ("flights", column, 0, 0, 0, 0, None, None, None)
            for column in FLIGHT_FIELDS
        ),
    ]


@case
def envelope_key_audit():
    event_time = at("2019-03-01")
    return sent(
        ("03-01", [], [flight(), flight()]),
        ("03-01", [make_passenger("a", tattoo=1), make_passenger("b", tattoo=1)], []),
        (
            "03-01",
            [make_passenger("a", tattoo=1), make_passenger("b", tattoo=1)],
            [flight()],
        ),
        (
            "03-01",
            [
                make_passenger("a"),
                make_passenger("b"),
                make_passenger("c", tattoo=1),
                make_passenger("d", tattoo=1, uci=None),
            ],
            [flight()],
        ),
    ), [
        (1, event_time, "no_passengers", 0, 1),
        (2, event_time, "no_flights", 2, 0),
        (3, event_time, "mixed_bookings", 2, 1),
    ]


@case
def unknown_airport_codes():
    airports = [
        *AIRPORTS,
        {"airport_id": 8, "iata": "DEL"},
        {"airport_id": 9, "iata": "SEA"},
    ]
    tables = sent(
        (
            "03-01",
            [],
            [
                flight("AMS-DEL"),
                flight("DEL-SEA"),
                flight(" ams -"),
                flight(" ams -JFK"),
            ],
        )
    )
    return tables | {"airports": airports}, [
        ("DEL", "ambiguous", None, 1, 1),
        ("SEA", "no_country", None, 0, 1),
        (" ams ", "misspelt", "AMS", 2, 0),
        ("", "unlisted", None, 0, 1),
    ]


@case
def gold_row_funnel():
    tables = sent(
        (
            "12-31 00:00",
            [make_passenger("a"), make_passenger("a"), make_passenger("b", None)],
            [flight()],
        ),
        ("12-31 00:01", [make_passenger("a")], [flight(status="CANCELLED")]),
        ("03-01", [make_passenger("c")], [flight(airline="AF"), flight("JFK-AMS")]),
        *make_status_history(
            ("01-01 00:00", "CONFIRMED"), ("03-01", "CANCELLED"), crid="d"
        ),
    )
    stages = "pairs versions in_range airline origin newest confirmed with_age".split()
    return tables, [
        (stage_number, stage, 9 - stage_number)
        for stage_number, stage in enumerate(stages, 1)
    ]


@case
def delivery_lateness():
    event_times = [
        "2019-03-01T10:00",
        "2019-03-01T10:00",
        "2019-03-01T09:59:59.500Z",
        "2019-03-02T10:01",
        "never",
    ]
    records = [
        envelope(
            1, event_time, [], [], record_id=record_id, landed_at=at("2019-03-02 10:00")
        )
        for record_id, event_time in enumerate(event_times)
    ]
    return {"booking_events": records}, [(date(2019, 3, 2), 5, 1, 1, 1, 1, 86400.5)]


@pytest.fixture(scope="module")
def checks(request, spark, tmp_path_factory):
    """Yield a future for each selected case. Cases run concurrently because small queries underutilize Spark."""
    base_dir = tmp_path_factory.mktemp("cases")

    def run_case(name: str) -> None:
        tables, expected = CASES[name]()
        assert_rows(
            discover_queries()[name](spark, write_dataset(base_dir / name, **tables)),
            expected,
        )

    pool = ThreadPoolExecutor(5)
    case_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    yield {name: pool.submit(run_case, name) for name in case_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", CASES)
def test_query_returns_expected_rows(checks, name):
    checks[name].result()
