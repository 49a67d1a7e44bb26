import json
from datetime import date

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from paxlake.__main__ import main
from paxlake.operators.flatten import PASSENGER_ROWS, flatten_envelopes, with_event_time
from paxlake.plans import end_to_end, queries, reports
from paxlake.plans.backfill import backfill
from paxlake.plans.gold import GoldRules, build_gold
from paxlake.plans.layers import Lake, dedupe_layer, merge_into_silver
from paxlake.plans.resumable import FileLoader
from paxlake.plans.upserts import GoldTable, upsert_airports
from paxlake.schema import Silver
from paxlake.sources.dataset import Dataset
from paxlake.sources.parquet_table import MonthPartitioning, ParquetTable
from paxlake.sources.scratch import materialize
from tests.compare import assert_rows, collect_sorted_rows
from tests.rows import (
    AIRPORTS,
    airport_line,
    at,
    envelope,
    create_table_df,
    leg,
    person,
    create_silver_tables,
    write_json_lines,
)

YEAR_DATE_RANGE = ("2019-01-01", "2019-12-31")

FAMILY_ENVELOPE = envelope(
    1,
    "2019-03-01T10:00:00.000Z",
    [person("a", 40), person("b", 17)],
    [leg(), leg("JFK-AMS")],
)
EXAMPLE_ENVELOPES = [
    FAMILY_ENVELOPE,
    FAMILY_ENVELOPE,
    envelope(2, "2019-03-02T10:00", [person("c")], [leg("AMS-DEL")]),
    envelope(3, "2019-03-03 10:00", [person("c")], [leg("AMS-DEL", "CANCELLED")]),
    envelope(4, "2019-05-31T22:30", [person("d", 18)], [leg("RTM-DEL")]),
    envelope(5, "2019-12-31T12:00", [person("e", None)], [leg("AMS-ZZZ")]),
    envelope(6, "not-a-time", [person("f", 50)], [leg()]),
    envelope(
        7,
        "2019-10-27T00:30",
        [person(None, 20, uci="g"), person(None, 60, uci="h")],
        [leg()],
    ),
    envelope(8, "2019-04-01T08:00", [person("i", 33)], [leg()]),
    envelope(9, "2019-04-02T08:00", [person("i", 33)], [leg(airline="AF")]),
    envelope(10, "2019-04-03T08:00", [], [leg()]),
    envelope(11, "2020-01-05T08:00", [person("d", 18)], [leg("RTM-DEL", "CANCELLED")]),
]
CORRECTED_REPORT = [
    ("United States", 6, "Spring", 2, 1, 1, 28.5),
    ("United States", 1, "Autumn", 2, 2, 0, 40.0),
    ("India", 7, "Summer", 1, 1, 0, 18.0),
    (None, 3, "Winter", 1, 0, 0, None),
]


@pytest.fixture
def locations(tmp_path) -> tuple[str, str, str]:
    """Write the example inputs and return the bookings directory, airports file and lake root paths."""
    write_json_lines(tmp_path / "in" / "first.json", EXAMPLE_ENVELOPES[:3])
    write_json_lines(tmp_path / "in" / "second.json", EXAMPLE_ENVELOPES[3:])
    write_json_lines(
        tmp_path / "airports.dat", [airport_line(airport) for airport in AIRPORTS]
    )
    return str(tmp_path / "in"), str(tmp_path / "airports.dat"), str(tmp_path / "lake")


def build_run_args(locations) -> list[str]:
    flags = zip(
        ("--input", "--airports", "--output", "--start-date", "--end-date"),
        (*locations, *YEAR_DATE_RANGE),
    )
    return ["run", *(f"{flag}={value}" for flag, value in flags)]


class TestEndToEnd:
    @pytest.mark.parametrize("incremental", [False, True])
    def test_run_produces_expected_reports_and_is_idempotent(
        self, spark, locations, incremental
    ):
        report_names = ["passenger_report", "country_stats"]
        for _ in range(2):
            results = end_to_end.run(
                spark,
                *locations,
                *YEAR_DATE_RANGE,
                reports=report_names,
                incremental=incremental,
            )
            assert_rows(
                results["passenger_report"],
                [
                    ("United States", 6, "Spring", 2, 1, 1, 28.5),
                    ("United States", 2, "Spring", 1, 1, 0, 33.0),
                    ("United States", 1, "Autumn", 1, 1, 0, 60.0),
                    ("India", 7, "Summer", 1, 1, 0, 18.0),
                ],
            )
            assert_rows(
                results["country_stats"],
                [("United States", 3, 1, 37.5), ("India", 1, 0, 18.0)],
            )
            lake = Lake(spark, locations[2])
            assert [
                df.count() for df in (lake.travel_records.read(), *lake.read_silver())
            ] == [11, 12, 12]

    def test_later_batch_cancels_previously_loaded_booking(
        self, spark, locations, tmp_path
    ):
        end_to_end.run(spark, *locations, *YEAR_DATE_RANGE, reports=[])
        cancellation = envelope(
            12, "2019-06-05T08:00", [person("d", 18)], [leg("RTM-DEL", "CANCELLED")]
        )
        write_json_lines(tmp_path / "later" / "third.json", [cancellation])
        later_locations = (str(tmp_path / "later"), *locations[1:])
        results = end_to_end.run(
            spark, *later_locations, *YEAR_DATE_RANGE, reports=["passengers_by_country"]
        )
        assert_rows(results["passengers_by_country"], [("United States", 4)])

    @pytest.mark.parametrize("incremental", [False, True])
    @pytest.mark.parametrize("by_month", [False, True])
    def test_migrates_plain_parquet_history_in_place(
        self, spark, locations, capsys, incremental, by_month
    ):
        history = create_silver_tables(
            spark,
            [envelope(30, "2019-02-01T10:00", [person("earlier")], [leg("AMS-DEL")])],
        )
        for name, df in history._asdict().items():
            writer = (
                df.withColumn(*MonthPartitioning.of_instant()).write.partitionBy(
                    "event_month"
                )
                if by_month
                else df.write
            )
            writer.parquet(f"{locations[2]}/silver/{name}")
        results = end_to_end.run(
            spark,
            *locations,
            *YEAR_DATE_RANGE,
            reports=["passengers_by_country"],
            incremental=incremental,
        )
        assert_rows(
            results["passengers_by_country"], [("United States", 4), ("India", 2)]
        )

        main(["superseded", locations[2]])
        assert f"{locations[2]}/silver/flights/_retired/" in capsys.readouterr().out
        assert (
            spark.read.parquet(f"{locations[2]}/silver/flights")
            .filter("envelop_number = 30")
            .count()
            == 1
        )

    def test_incremental_run_recovers_interrupted_run_without_rewriting_silver(
        self, spark, locations
    ):
        def run_incremental():
            return end_to_end.run(
                spark,
                *locations,
                *YEAR_DATE_RANGE,
                reports=["passengers_by_country"],
                incremental=True,
            )

        run_incremental()
        lake = Lake(spark, locations[2])
        cancellation = envelope(
            12, "2019-06-05T08:00", [person("d", 18)], [leg("RTM-DEL", "CANCELLED")]
        )
        merge_into_silver(lake, create_silver_tables(spark, [cancellation]))
        late_envelope = envelope(1, "2019-03-01T10:00", [person("z")], [])
        lake.passengers.append(create_silver_tables(spark, [late_envelope]).passengers)

        assert_rows(*run_incremental().values(), [("United States", 5)])
        assert lake.passengers.superseded() == lake.flights.superseded() == []

    def test_incremental_run_applies_updated_rules_and_airports(
        self, spark, locations, tmp_path
    ):
        def run_report(rules):
            results = end_to_end.run(
                spark,
                *locations,
                *YEAR_DATE_RANGE,
                rules,
                ["passenger_report"],
                incremental=True,
            )
            return results["passenger_report"]

        run_report(GoldRules())
        assert_rows(run_report(GoldRules().corrected()), CORRECTED_REPORT)
        updated_lines = [
            airport_line(airport).replace("India", "Bharat") for airport in AIRPORTS
        ]
        write_json_lines(tmp_path / "airports.dat", updated_lines)
        assert {
            row[0] for row in collect_sorted_rows(run_report(GoldRules().corrected()))
        } == {"United States", "Bharat", None}

    def test_cli_propagates_inferred_field_to_silver(self, spark, locations, tmp_path):
        write_json_lines(
            tmp_path / "in" / "seated.json",
            [envelope(20, "2019-03-01T10:00", [person("s", seat="3F")], [])],
        )
        spec = PASSENGER_ROWS | {
            "select": [*PASSENGER_ROWS["select"], {"name": "passenger.seat"}]
        }
        (tmp_path / "spec.json").write_text(json.dumps(spec))
        options = [
            "--infer-schema",
            f"--passenger-spec={tmp_path / 'spec.json'}",
            "--reports",
            "country_stats",
        ]
        main([*build_run_args(locations), *options])
        passengers_df = Lake(spark, locations[2]).passengers.read()
        assert_rows(
            passengers_df.dropna(subset="seat").select("crid", "seat"), [("s", "3F")]
        )

    def test_cli_lists_and_runs_queries(self, spark, small_data, tmp_path, capsys):
        main(["list"])
        assert "passengers_by_weekday" in capsys.readouterr().out
        main(
            [
                "query",
                "passengers_by_weekday",
                f"--data={small_data}",
                f"--output={tmp_path / 'result'}",
            ]
        )
        assert spark.read.parquet(str(tmp_path / "result")).count() == 7
        with pytest.raises(SystemExit):
            main(["query", "no_such_query", f"--data={small_data}"])

    def test_cli_applies_corrected_rules(self, spark, locations, capsys):
        main([*build_run_args(locations), "--corrected"])
        assert len(capsys.readouterr().out.splitlines()) == len(reports.REPORTS)
        assert_rows(
            spark.read.parquet(f"{locations[2]}/reports/passenger_report"),
            CORRECTED_REPORT,
        )

    def test_predefined_queries_run_on_lake(self, spark, locations):
        results = end_to_end.run(
            spark, *locations, *YEAR_DATE_RANGE, reports=["top_countries"]
        )
        assert_rows(
            queries.top_countries(spark, locations[2]), results["top_countries"]
        )

    def test_refuses_to_overwrite_directory_containing_input(
        self, spark, locations, tmp_path
    ):
        airports_path = tmp_path / "lake" / "airports" / "airports.dat"
        write_json_lines(airports_path, [airport_line(AIRPORTS[0])])
        with pytest.raises(ValueError, match="its own input"):
            end_to_end.run(
                spark,
                locations[0],
                airports_path.as_uri(),
                locations[2],
                *YEAR_DATE_RANGE,
            )
        assert airports_path.exists()

    @pytest.mark.parametrize(
        "dates",
        [
            ("2019-1-1", "2019-12-31"),
            ("2019-01-01", "31/12/2019"),
            YEAR_DATE_RANGE[::-1],
        ],
    )
    def test_rejects_invalid_dates_before_writing(
        self, spark, locations, tmp_path, dates
    ):
        with pytest.raises(ValueError):
            end_to_end.run(spark, *locations, *dates)
        assert not (tmp_path / "lake").exists()

    @pytest.mark.parametrize(
        "options",
        [{"reports": ["unheard_of"]}, {"rules": GoldRules(zone="Outer/Unknown")}],
    )
    def test_rejects_invalid_options_before_writing(
        self, spark, locations, tmp_path, options
    ):
        with pytest.raises(ValueError):
            end_to_end.run(spark, *locations, *YEAR_DATE_RANGE, **options)
        assert not (tmp_path / "lake").exists()

    @pytest.mark.parametrize("missing", [0, 1], ids=["bookings", "airports"])
    def test_fails_on_missing_input_before_writing(
        self, spark, locations, tmp_path, missing
    ):
        uris = [
            f"{uri}.missing" if index == missing else uri
            for index, uri in enumerate(locations)
        ]
        with pytest.raises(AnalysisException):
            end_to_end.run(spark, *uris, *YEAR_DATE_RANGE)
        assert not (tmp_path / "lake").exists()


class TestGold:
    def test_applies_custom_airline_status_and_time_rules(self, spark):
        silver = create_silver_tables(spark, EXAMPLE_ENVELOPES)
        airports_df = create_table_df(spark, "airports", AIRPORTS)

        def build_with_rules(**overrides):
            return build_gold(silver, airports_df, GoldRules(**overrides)).select(
                "crid", "local_datetime"
            )

        assert_rows(
            build_with_rules(airline="AF", zone="UTC"), [("i", at("2019-04-02 08:00"))]
        )
        assert_rows(
            build_with_rules(status="CANCELLED", end=date(2019, 6, 1)),
            [("c", at("2019-03-03 11:00"))],
        )
        by_departure_df = build_with_rules(
            country="United States", zone=None, time_basis="departure"
        )
        assert_rows(by_departure_df, [(crid, at("2019-08-01 06:00")) for crid in "ab"])

    def test_result_is_independent_of_row_order_partitioning_and_duplicates(
        self, spark, awkward_data
    ):
        data = Dataset(spark, awkward_data)
        duplicated_silver = data.silver.union(data.silver)
        shuffled_silver = Silver(
            *(
                df.repartition(5).sortWithinPartitions(F.rand(1))
                for df in duplicated_silver
            )
        )
        assert_rows(
            build_gold(shuffled_silver, data.airports),
            build_gold(data.silver, data.airports),
        )

    def test_report_totals_reconcile_with_gold_row_count(self, spark, small_data):
        data = Dataset(spark, small_data)
        gold_df = materialize(build_gold(data.silver, data.airports))
        for name in reports.REPORTS.keys() - {
            "country_stats",
            "report_subtotals",
            "top_countries",
        }:
            assert (
                reports.REPORTS[name](gold_df).agg(F.sum("num_passengers")).first()[0]
                == gold_df.count()
            ), name

    @pytest.mark.parametrize(
        "rules",
        [GoldRules(), GoldRules().corrected()],
        ids=["established", "corrected"],
    )
    def test_upsert_matches_full_rebuild_and_is_idempotent(
        self, spark, awkward_data, tmp_path, rules
    ):
        data = Dataset(spark, awkward_data)
        batch = flatten_envelopes(with_event_time(data.booking_events))
        table = GoldTable(spark, str(tmp_path), data.airports, rules)
        table.rebuild(data.silver)
        assert_rows(table.read(), build_gold(data.silver, data.airports, rules))
        expected = collect_sorted_rows(
            build_gold(data.silver.union(batch), data.airports, rules)
        )

        changes_df = table.upsert(data.silver_covering, batch)
        assert {row.change for row in changes_df.collect()} == {
            "insert",
            "update",
            "delete",
        }
        assert_rows(table.read(), expected)
        assert table.upsert(lambda _: data.silver.union(batch), batch).isEmpty()
        assert_rows(table.read(), expected)

    def test_late_arriving_confirmation_does_not_override_cancellation(
        self, spark, tmp_path
    ):
        confirmation, cancellation = (
            create_silver_tables(spark, [event]) for event in EXAMPLE_ENVELOPES[2:4]
        )
        table = GoldTable(
            spark, str(tmp_path), create_table_df(spark, "airports", AIRPORTS)
        )
        table.rebuild(cancellation)
        assert table.upsert(lambda _: cancellation, confirmation).isEmpty()
        assert table.read().isEmpty()


class TestSilver:
    def test_dedupe_and_merge_keep_each_distinct_row_once(
        self, spark, awkward_data, tmp_path
    ):
        data = Dataset(spark, awkward_data)
        lake = Lake(spark, str(tmp_path))
        batch = flatten_envelopes(with_event_time(data.booking_events))
        lake.append_silver(data.silver)
        for _ in range(2):
            dedupe_layer(spark, lake.silver_uri)
            merge_into_silver(lake, batch)
            for stored_df, combined_df in zip(
                lake.read_silver(), data.silver.union(batch)
            ):
                assert_rows(stored_df, combined_df.distinct())

    def test_backfill_overwrites_only_target_month_partitions(self, spark, tmp_path):
        def create_passengers_df(*rows):
            records = [
                {"crid": crid, "formatted_timestamp": time and at(time)}
                for crid, time in rows
            ]
            return create_table_df(spark, "silver_passengers", records)

        def get_other_partition_mtimes():
            return {
                path: path.stat().st_mtime_ns
                for path in tmp_path.glob("event_month=*[3n]/*.parquet")
            }

        table = ParquetTable(
            spark, str(tmp_path), months=MonthPartitioning.of_instant()
        )
        table.append(
            create_passengers_df(
                *[("a", "2019-03-31 23:59"), ("b", "2019-04-01 00:00"), ("c", None)] * 2
            )
        )
        original_mtimes = get_other_partition_mtimes()
        backfill_df = create_passengers_df(
            ("d", "2019-03-02"), ("e", "2019-04-02"), ("f", "2019-05-02")
        )
        for _ in range(2):
            backfill(table, backfill_df, ["2019-04", "2019-05", "2019-06"])
            assert (
                "".join(sorted(row.crid for row in table.read().collect())) == "aabccef"
            )
        assert original_mtimes and get_other_partition_mtimes() == original_mtimes


class TestFileLoader:
    @pytest.mark.parametrize("steps_done", [0, 1, 2])
    def test_uncommitted_batch_is_invisible_and_resumed_by_next_run(
        self, spark, locations, tmp_path, steps_done
    ):
        bookings_path, _, lake_root = locations
        interrupted_loader = FileLoader(spark, bookings_path, lake_root)
        batch = interrupted_loader.open_batch()
        for step in (
            interrupted_loader.store_passengers,
            interrupted_loader.store_flights,
        )[:steps_done]:
            step(batch)
        assert all(
            df.isEmpty()
            for df in (
                interrupted_loader.read_bronze(),
                *interrupted_loader.read_silver(),
            )
        )

        write_json_lines(tmp_path / "in" / "landed-meanwhile.json", [FAMILY_ENVELOPE])
        restarted_loader = FileLoader(spark, bookings_path, lake_root)
        assert restarted_loader.run() == 2
        assert restarted_loader.run() == 0
        for stored_df, expected_df in zip(
            restarted_loader.read_silver(),
            create_silver_tables(spark, [*EXAMPLE_ENVELOPES, FAMILY_ENVELOPE]),
        ):
            assert_rows(stored_df, expected_df)

    def test_partially_committed_batch_is_completed_before_read(self, spark, locations):
        interrupted_loader = FileLoader(spark, locations[0], locations[2])
        batch = interrupted_loader.open_batch()
        Lake(spark, locations[2]).passengers.append(
            batch.silver.passengers, batch.receipt
        )
        restarted_loader = FileLoader(spark, locations[0], locations[2])
        for stored_df, expected_df in zip(
            restarted_loader.read_silver(),
            create_silver_tables(spark, EXAMPLE_ENVELOPES),
        ):
            assert_rows(stored_df, expected_df)
        assert restarted_loader.run() == 0

    def test_loads_all_files_across_batches_including_blank_files(
        self, spark, locations, tmp_path
    ):
        write_json_lines(tmp_path / "in" / "blank.json", ["  "])
        loader = FileLoader(spark, locations[0], locations[2], files_per_batch=2)
        assert loader.run() == 2
        assert loader.loaded_files().count() == 3
        assert loader.read_bronze().count() == len(EXAMPLE_ENVELOPES)


def test_upsert_airports_is_idempotent(spark, tmp_path):
    airports_table = ParquetTable(spark, str(tmp_path / "directory"))
    airports_table.replace(create_table_df(spark, "airports", AIRPORTS[:3]))
    incoming_airports = [
        AIRPORTS[0],
        AIRPORTS[1],
        AIRPORTS[1] | {"city": "Rotterdam"},
        AIRPORTS[3],
    ]
    write_json_lines(
        tmp_path / "airports.dat",
        [*map(airport_line, incoming_airports), "", 'new,"No id"'],
    )

    for expected in (
        ["unchanged", "update", "absent", "insert"],
        ["unchanged", "unchanged", "absent", "unchanged"],
    ):
        merged_df = upsert_airports(
            airports_table, str(tmp_path / "airports.dat"), str(tmp_path / "quarantine")
        )
        assert_rows(merged_df.select("airport_id", "change"), enumerate(expected, 1))
        assert_rows(airports_table.read(), merged_df.drop("change"))
    assert_rows(
        spark.read.parquet(str(tmp_path / "quarantine")),
        [('new,"No id"', "no_airport_id")],
    )
