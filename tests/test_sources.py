import json
import random
from datetime import date
from pathlib import Path
from urllib.parse import urlparse

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from paxlake.schema import PASSENGER_LIST, TRAVEL_RECORD
from paxlake.sources.airports import (
    read_airport_lines,
    read_airports,
    read_airport_lookup,
)
from paxlake.sources.archive import restore_booking_files
from paxlake.sources.bookings import describe_lines, infer_schema, read_bookings
from paxlake.sources.scratch import materialize, scratch_scope
from paxlake.sources.tables import overwrite_table, query_layer
from paxlake.sources.typed_csv import read_typed_csv, schema_from_spec, write_typed_csv
from tests.compare import assert_rows
from tests.rows import at, envelope, create_table_df, leg, person, write_json_lines

EVENT_TIMESTAMP = "2019-03-01T10:00"


def is_json_object(line: str) -> bool:
    try:
        return isinstance(json.loads(line), dict)
    except ValueError:
        return False


class TestBookingFiles:
    def test_skips_temp_files_and_blank_lines(self, spark, tmp_path):
        write_json_lines(
            tmp_path / "a b.json",
            [envelope(1, EVENT_TIMESTAMP, [person("a"), None], []), "", "  "],
        )
        write_json_lines(
            tmp_path / "c.json.tmp", [envelope(2, EVENT_TIMESTAMP, [], [])]
        )
        assert_rows(
            describe_lines(read_bookings(spark, str(tmp_path))),
            [("a b.json", False, EVENT_TIMESTAMP, 1, 2, 0)],
        )

    def test_corrupt_line_keeps_raw_text_with_null_fields(self, spark, tmp_path):
        # Synthetic, deliberately malformed lines.
        bad_lines = [
            '{"timestamp": "x", "event": {',
            '{"timestamp": "x"} tail',
            "{}{}",
            "{},{}",
            "[{}]",
            "7",
            '""',
        ]
        bad_lines += [
            '{"a": NaN}',
            '{"a": 01}',
            r'{"timestamp": "\q"}',
            '{"event": {"a": [}}',
            '{},"checksum":1}',
        ]
        write_json_lines(tmp_path / "a.json", bad_lines)
        assert_rows(
            read_bookings(spark, str(tmp_path)),
            [("a.json", True, line, None, None) for line in bad_lines],
        )

    def test_corrupt_line_detection_matches_strict_json_parser(self, spark, tmp_path):
        # Fuzz the reader with substrings and random mutations of one synthetic booking.
        valid_json = json.dumps(
            envelope(1, EVENT_TIMESTAMP, [person("a"), None], [leg(bookingClass="Y")])
        )
        rng = random.Random(2)
        starts = [position for position, char in enumerate(valid_json) if char == "{"]
        lines = {
            valid_json[start : end + 1]
            for start in starts
            for end in range(start, len(valid_json))
        }
        for position in rng.choices(range(len(valid_json)), k=6_000):
            lines.add(
                valid_json[:position]
                + rng.choice(["", *"{}[]\",:\\\t0-e'"])
                + valid_json[position + rng.randrange(3) :]
            )
        write_json_lines(tmp_path / "a.json", sorted(lines))
        corrupt_df = (
            read_bookings(spark, str(tmp_path))
            .filter("is_corrupt")
            .select("corrupt_line")
        )
        assert_rows(corrupt_df, [(line,) for line in lines if not is_json_object(line)])

    def test_invalid_value_becomes_null_without_affecting_other_fields(
        self, spark, tmp_path
    ):
        passengers = [
            {"crid": "quoted", "age": "41", "weight": "80.5"},
            {"crid": "words", "age": "old", "weight": {"kg": 1}},
            "not a passenger",
            {"crid": "fraction", "age": 4.5, "weight": 20, "unlisted": [1]},
        ]
        write_json_lines(
            tmp_path / "a.json",
            [envelope("12", EVENT_TIMESTAMP, passengers, "not a list")],
        )
        bookings_df = read_bookings(spark, str(tmp_path))
        assert_rows(
            describe_lines(bookings_df),
            [("a.json", False, EVENT_TIMESTAMP, 12, 4, None)],
        )
        assert_rows(
            bookings_df.select(F.inline(PASSENGER_LIST)).select(
                "crid", "age", "weight"
            ),
            [
                ("quoted", 41, 80.5),
                ("words", None, None),
                (None, None, None),
                ("fraction", None, 20.0),
            ],
        )

    @pytest.mark.parametrize(
        "neighbours",
        ["", ',"n":1,"n":2', ',"productsList":5', ',"productsList":{},"n":1,"n":2'],
    )
    def test_parsed_values_are_independent_of_sibling_fields(
        self, spark, tmp_path, neighbours
    ):
        weights = {
            '"80f"': None,
            '"inf"': None,
            '"0x1p3"': None,
            '"8e1"': 80.0,
            "80.50": 80.5,
        }
        cases = {
            '"envelopNumber":7.0': (None, None, None),
            '"envelopNumber":"7","passengersList":"[{}]"': (7, None, None),
            r'"passengersList":[{"age":3},5,"{\"age\":4}",[],null]': (
                None,
                [3, *[None] * 4],
                [None] * 5,
            ),
            **{
                f'"passengersList":[{{"weight":{text}}}]': (None, [None], [value])
                for text, value in weights.items()
            },
        }
        lines = [
            '{"event":{"DataElement":{"travelrecord":{' + fields + neighbours + "}}}}"
            for fields in cases
        ]
        write_json_lines(tmp_path / "a.json", lines)
        records_df = read_bookings(spark, str(tmp_path)).select(f"{TRAVEL_RECORD}.*")
        assert_rows(
            records_df.select(
                "envelopNumber", "passengersList.age", "passengersList.weight"
            ),
            cases.values(),
        )

    def test_inferred_schema_preserves_extra_fields(self, spark, tmp_path):
        write_json_lines(
            tmp_path / "a.json",
            [
                envelope(
                    "1", EVENT_TIMESTAMP, [person("a", seat="3F")], [leg()], relay=True
                ),
                "text",
            ],
        )
        valid_df = read_bookings(
            spark, str(tmp_path), infer_schema(spark, str(tmp_path))
        ).filter("NOT is_corrupt")
        result_df = valid_df.select(
            "relay", f"{TRAVEL_RECORD}.envelopNumber", F.col(PASSENGER_LIST)[0]["seat"]
        )
        assert_rows(result_df, [(True, 1, "3F")])

    def test_restores_large_archived_file_with_multiple_tasks(self, spark, settings):
        settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
        lines = [
            {
                "line_id": n,
                "file_name": "big.json",
                "line_text": f'{{"timestamp": "{n}"}}',
            }
            for n in range(100)
        ]
        restored_df = read_bookings(
            spark, restore_booking_files(create_table_df(spark, "booking_lines", lines))
        )
        assert len(restored_df.inputFiles()) > 1
        assert_rows(
            restored_df.select("file_name", "timestamp"),
            [("big.json", str(n)) for n in range(100)],
        )


class TestCsv:
    def test_round_trip_preserves_values(self, spark, tmp_path):
        strings = [
            None,
            "",
            " ",
            " a ",
            r"\N",
            "null",
            "a,b",
            '"',
            '""',
            "\\",
            '\\"',
            "#",
            "川😀",
        ]
        strings += ["a\nb", "a\r\nb", "\r", "\0"]
        numbers = [None, float("nan"), float("inf"), -float("inf"), 0.1 + 0.2, 5e-324]
        timestamps = [
            None,
            at("2019-11-03 09:30:00.000001"),
            at("1500-01-01 00:00"),
            at("9999-12-31 23:59:59.999999"),
        ]
        rows = [{"a": text, "b": text} for text in strings] + [
            {"c": number} for number in numbers
        ]
        rows += [{"d": timestamp, "e": date(2019, 1, 2)} for timestamp in timestamps]
        column_types = {
            "a": pa.utf8(),
            "b": pa.utf8(),
            "c": pa.float64(),
            "d": pa.timestamp("us", "UTC"),
            "e": pa.date32(),
        }
        df = spark.createDataFrame(pa.Table.from_pylist(rows, pa.schema(column_types)))
        write_typed_csv(df, str(tmp_path / "csv"), rows_per_file=2)
        spec = [{"name": name, "type": dtype} for name, dtype in df.dtypes]
        assert_rows(read_typed_csv(spark, str(tmp_path / "csv"), spec), df)

    @pytest.mark.parametrize("kind", ["text", "", "array<int>", "a int, b int"])
    def test_rejects_unknown_column_type(self, spark, kind):
        with pytest.raises(ValueError, match="unknown column type"):
            schema_from_spec(
                [{"name": "id", "type": "integer"}, {"name": "other", "type": kind}]
            )

    def test_parses_malformed_airport_lines(self, spark, tmp_path):
        lines = ['1," Big, ""Old"" ","",\\N,"AMS",,52.3,east,1.5', "", "new"]
        lines += ['2,"a","b","c","d","e",1,2,3,4,f,g,h,i,extra']
        write_json_lines(tmp_path / "airports.dat", lines)
        assert_rows(
            read_airports(spark, str(tmp_path / "airports.dat")),
            [
                (1, ' Big, "Old" ', None, None, "AMS", None, 52.3, *[None] * 7),
                (None,) * 14,
                (2, "a", "b", "c", "d", "e", 1.0, 2.0, 3, 4.0, "f", "g", "h", "i"),
            ],
        )

    def test_non_decimal_coordinates_become_null(self, spark, tmp_path):
        cases = {
            **dict.fromkeys(["12f", "4d", "0x1p3", "inf", "nan", "-Infinity"]),
            "-.5": -0.5,
            "1E2": 100.0,
            "3.": 3.0,
        }
        write_json_lines(
            tmp_path / "airports.dat", [f"1,{text},,,,,{text}" for text in cases]
        )
        assert_rows(
            read_airports(spark, str(tmp_path / "airports.dat")).select(
                "name", "latitude"
            ),
            cases.items(),
        )

    def test_airport_lookup_supports_custom_column_spec(self, spark, tmp_path):
        uri = str(tmp_path / "airports.dat")
        write_json_lines(Path(uri), ["AMS,Netherlands,7"])
        spec = [
            {"name": "IATA", "type": "string"},
            {"name": "Land", "type": "string"},
            {"name": "Airport ID", "type": "int"},
        ]
        with pytest.raises(ValueError, match="has no country"):
            read_airport_lookup(spark, uri, spec)
        spec[1]["alias"] = "country"
        lookup_df = read_airport_lookup(spark, uri, spec).select(
            "airport_id", "iata", "country", "zone_name"
        )
        assert_rows(lookup_df, [(7, "AMS", "Netherlands", None)])

    def test_preserves_line_order_across_file_splits(self, spark, tmp_path, settings):
        settings({"spark.sql.files.maxPartitionBytes": "50"})
        write_json_lines(
            tmp_path / "airports.dat", [str(airport_id) for airport_id in range(100)]
        )
        lines_df = read_airport_lines(spark, str(tmp_path / "airports.dat"))
        assert [
            row.airport_id for row in lines_df.orderBy("line_order").collect()
        ] == list(range(100))


class TestQueryLayer:
    def test_runs_arbitrary_sql_without_overwriting_temp_views(self, spark, tmp_path):
        overwrite_table(spark.range(3), str(tmp_path / "layer"))
        spark.range(100).createOrReplaceTempView("layer")
        sql = "WITH odd AS (SELECT * FROM layer WHERE id % 2 = 1) SELECT id, '{braces}' FROM odd -- note"
        assert_rows(
            query_layer(spark, sql, layer=str(tmp_path / "layer")), [(1, "{braces}")]
        )
        assert spark.table("layer").count() == 100

    def test_rejects_invalid_table_name(self, spark):
        with pytest.raises(ValueError, match="table name"):
            query_layer(spark, "SELECT 1", **{"a` b": "anywhere"})


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3))
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(
        Path(checkpoint_dir.removeprefix("file:")).as_posix() in uri
        for uri in materialized_df.inputFiles()
    )
    assert materialized_df.count() == 3


def test_scratch_scope_deletes_only_tables_created_in_scope(spark):
    def files_exist(df) -> bool:
        return all(Path(urlparse(uri).path).exists() for uri in df.inputFiles())

    unscoped_df = materialize(spark.range(3))
    with scratch_scope(spark):
        scoped_df = materialize(spark.range(3))
        assert files_exist(scoped_df)
    assert (
        files_exist(unscoped_df)
        and not files_exist(scoped_df)
        and files_exist(materialize(spark.range(3)))
    )
