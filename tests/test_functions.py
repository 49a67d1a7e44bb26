from datetime import date

import pytest
from pyspark.sql import functions as F

from paxlake.functions.geo import great_circle_km
from paxlake.functions.times import (
    detect_event_time_format,
    month_label,
    months_since_epoch,
    parse_day,
    parse_event_time,
    parse_flight_time,
    utc_date,
    utc_month,
)
from paxlake.functions.zones import (
    day_of_week,
    resolve_zone,
    season,
    to_local_time,
    zone_source,
)
from tests.compare import assert_rows
from tests.rows import at


@pytest.fixture
def column(spark):
    return F.col("text")


def create_text_df(spark, cases):
    return spark.createDataFrame([case[:1] for case in cases], "text string")


def test_parse_event_time_accepts_only_supported_formats(spark, column):
    valid_cases = [
        ("2019-03-01T10:00:05.123Z", "millis", at("2019-03-01 10:00:05.123")),
        ("2019-03-01T10:00:05.5Z", "millis", at("2019-03-01 10:00:05.500")),
        ("2019-03-10T02:30", "minute_t", at("2019-03-10 02:30")),
        ("2020-02-29 23:59", "minute_space", at("2020-02-29 23:59")),
        (None, "missing", None),
    ]
    malformed_inputs = [
        "",
        "2019-03-01",
        "2019-03-01T10:00:05Z",
        "2019-03-01T10:00:05.1234Z",
        "2019-03-01T10:00:05.123+01:00",
        "2019-03-01 10:00:05.123Z",
        "2019-03-01T10:00\n",
        " 2019-03-01T10:00",
        "2019-3-1T10:00",
        "2019-02-29T10:00",
        "2019-03-01T24:00",
        "2019-03-01T23:59:60.000Z",
        "２０１９-03-01T10:00",
    ]
    cases = valid_cases + [(text, "unreadable", None) for text in malformed_inputs]
    assert_rows(
        create_text_df(spark, cases).select(
            column, detect_event_time_format(column), parse_event_time(column)
        ),
        cases,
    )


def test_parse_flight_time_requires_seconds_and_z_suffix(spark, column):
    cases = [("2019-03-01T10:00:05Z", at("2019-03-01 10:00:05"))]
    cases += [
        (text, None)
        for text in (
            None,
            "2019-03-01T10:00Z",
            "2019-03-01T10:00:05.0Z",
            "2019-04-31T10:00:00Z",
        )
    ]
    assert_rows(
        create_text_df(spark, cases).select(column, parse_flight_time(column)), cases
    )


def test_dates_and_months_use_utc(spark, column):
    cases = [
        ("2019-01-01T00:00", date(2019, 1, 1), "2019-01", "2019-01"),
        ("2018-12-31T23:59:59.999Z", date(2018, 12, 31), "2018-12", "2018-12"),
        ("1969-12-31T23:59:59.999Z", date(1969, 12, 31), "1969-12", "1969-12"),
    ]
    event_time = parse_event_time(column)
    month_from_index = month_label(months_since_epoch(utc_date(event_time)))
    assert_rows(
        create_text_df(spark, cases).select(
            column, utc_date(event_time), utc_month(event_time), month_from_index
        ),
        cases,
    )


@pytest.mark.parametrize(
    "text", ["20190101", "2019-1-1", "2019-02-30", "2019-W01-1", "2019-01-01 ", ""]
)
def test_parse_day_rejects_invalid_dates(text):
    with pytest.raises(ValueError):
        parse_day(text)


def test_local_time_handles_daylight_saving(spark, column):
    cases = [
        ("2019-03-31T00:59", at("2019-03-31 01:59"), 1, "Spring"),
        ("2019-03-31T01:00", at("2019-03-31 03:00"), 1, "Spring"),
        ("2019-05-31T22:30", at("2019-06-01 00:30"), 7, "Summer"),
        ("2019-10-27T00:30", at("2019-10-27 02:30"), 1, "Autumn"),
        ("2019-10-27T01:30", at("2019-10-27 02:30"), 1, "Autumn"),
        ("2019-11-03T09:30", at("2019-11-03 10:30"), 1, "Autumn"),
        ("2019-11-30T23:00", at("2019-12-01 00:00"), 1, "Winter"),
        (None, None, None, None),
    ]
    local_time = to_local_time(parse_event_time(column), F.lit("Europe/Amsterdam"))
    assert_rows(
        create_text_df(spark, cases).select(
            column, local_time, day_of_week(local_time), season(local_time)
        ),
        cases,
    )


def test_invalid_time_zone_falls_back_to_offset_or_default(spark):
    cases = [
        ("Asia/Kathmandu", 0.0, "name", at("2019-07-01 17:45")),
        ("EST", None, "name", at("2019-07-01 07:00")),
        ("ROC", None, "name", at("2019-07-01 20:00")),
        ("GMT+0", 3.0, "name", at("2019-07-01 12:00")),
        ("GMT-0", None, "name", at("2019-07-01 12:00")),
        ("asia/kathmandu", -3.5, "offset", at("2019-07-01 08:30")),
        ("SystemV/AST4", -0.25, "offset", at("2019-07-01 11:45")),
        ("+05:00", 18.0, "offset", at("2019-07-02 06:00")),
        ("PST", 0.999, "offset", at("2019-07-01 13:00")),
        ("", 18.5, "default", at("2019-07-01 14:00")),
        ("5.5", float("nan"), "default", at("2019-07-01 14:00")),
        (None, -1e300, "default", at("2019-07-01 14:00")),
        (None, None, "default", at("2019-07-01 14:00")),
    ]
    name, offset = F.col("name"), F.col("offset")
    local_time = to_local_time(
        parse_event_time(F.lit("2019-07-01T12:00")), resolve_zone(name, offset)
    )
    zones_df = spark.createDataFrame(
        [case[:2] for case in cases], "name string, offset double"
    )
    assert_rows(
        zones_df.select(
            name,
            offset,
            zone_source(name, offset).alias("source"),
            local_time.alias("local"),
        ),
        cases,
    )


def test_great_circle_distance(spark):
    half_equator_km = 20015.086796020572
    cases = [
        (0.0, 0.0, 0.0, 180.0, half_equator_km),
        (0.0, 10.0, 90.0, -70.0, half_equator_km / 2),
        (52.0, 4.0, 52.0, 4.0, 0.0),
        (90.5, 0.0, 0.0, 0.0, None),
        (0.0, float("nan"), 0.0, 0.0, None),
        (0.0, 0.0, None, 0.0, None),
    ]
    points_df = spark.createDataFrame(
        [case[:4] for case in cases], "a double, b double, c double, d double"
    )
    assert_rows(points_df.withColumn("km", great_circle_km(*map(F.col, "abcd"))), cases)
