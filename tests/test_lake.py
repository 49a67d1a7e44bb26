"""Test lake maintenance: mixed load modes, incremental processing, erasure and restatement. All data is synthetic."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

import paxlake
from paxlake.__main__ import main
from paxlake.catalog import prepend_shared_ctes
from paxlake.operators.flatten import PASSENGER_ROWS
from paxlake.plans import end_to_end, erasure, queries
from paxlake.plans.gold import GoldRules, build_gold
from paxlake.plans.layers import FeedFormat, Lake
from paxlake.plans.resumable import FileLoader
from paxlake.plans.upserts import restate_gold
from paxlake.sources import queries as source_queries
from paxlake.sources.tables import (
    append_table,
    overwrite_table,
    query_layer,
    read_table,
)
from paxlake.streaming.feeds import stream_booking_lines
from paxlake.streaming.ingest import FileIngest
from tests.compare import (
    assert_matches_sql,
    assert_rows,
    get_physical_plan,
    collect_sorted_rows,
)
from tests.rows import (
    AIRPORTS,
    airport_line,
    envelope,
    create_table_df,
    leg,
    person,
    create_silver_tables,
    write_json_lines,
)

YEAR_DATE_RANGE = ("2019-01-01", "2019-12-31")
MARCH_ENVELOPE = envelope(1, "2019-03-01T10:00", [person("a")], [leg()])
JUNE_ENVELOPE = envelope(
    2,
    "2019-06-01T10:00",
    [person("b")],
    [leg("RTM-DEL", departure="2019-10-01T10:00:00Z")],
)


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def land(tmp_path):
    """Return a function that writes envelopes to a new landing directory."""

    def write_landing_file(*envelopes) -> str:
        landing_dir = tmp_path / f"landing-{len(list(tmp_path.glob('landing-*')))}"
        write_json_lines(landing_dir / "bookings [1] 50%.json", list(envelopes))
        return str(landing_dir)

    return write_landing_file


@pytest.fixture
def run(spark, lake, land, tmp_path):
    """Return a function that loads envelopes into the lake and returns passenger counts by country."""

    def run_pipeline(*envelopes, airports=AIRPORTS, **options):
        write_json_lines(
            tmp_path / "airports.dat", [airport_line(airport) for airport in airports]
        )
        paths = (land(*envelopes), str(tmp_path / "airports.dat"), lake.root)
        return collect_sorted_rows(
            *end_to_end.run(
                spark,
                *paths,
                *YEAR_DATE_RANGE,
                reports=["passengers_by_country"],
                **options,
            ).values()
        )

    return run_pipeline


def test_batch_and_streaming_loads_share_lake_and_preserve_unlisted_fields(
    spark, lake, land, run
):
    channel_spec = {
        "name": "get_json_object(line_json, '$.channel')",
        "alias": "channel",
    }
    feed = FeedFormat(
        passenger_spec=PASSENGER_ROWS
        | {"select": [*PASSENGER_ROWS["select"], channel_spec]},
        keep_unlisted=True,
    )
    batch_dir = land(JUNE_ENVELOPE | {"channel": "desk"})
    stream_dir = land(JUNE_ENVELOPE | {"channel": "web"})
    run(MARCH_ENVELOPE, feed=feed)
    for _ in range(2):
        FileLoader(spark, batch_dir, lake.root, feed).run()
        FileIngest(spark, lake.root, feed).catch_up(
            stream_booking_lines(spark, stream_dir)
        )
        passengers_table = pq.read_table(
            lake.passengers.uri, columns=["crid", "channel"]
        )
        assert_rows(passengers_table, [("a", None), ("b", "desk"), ("b", "web")])
    assert "record_json" in lake.travel_records.read().columns
    assert run(MARCH_ENVELOPE, feed=feed) == [("India", 1), ("United States", 1)]


def test_schema_mismatch_fails_without_marking_files_loaded(spark, lake, land, run):
    run(MARCH_ENVELOPE)
    loader = FileLoader(
        spark, land(JUNE_ENVELOPE), lake.root, FeedFormat().carrying("file_name")
    )
    with pytest.raises(ValueError, match="cannot add"):
        loader.run()
    assert loader.loaded_files().isEmpty()
    assert FileLoader(spark, loader.input_uri, lake.root).run() == 1
    assert lake.flights.read().count() == 2


def test_silver_supports_direct_reads_and_appends(spark, lake, run):
    run(MARCH_ENVELOPE, incremental=True)
    for table, df in zip(
        (lake.passengers, lake.flights), create_silver_tables(spark, [JUNE_ENVELOPE])
    ):
        append_table(df, table.uri)
    months_df = query_layer(
        spark,
        "SELECT event_month, crid FROM passengers",
        passengers=lake.passengers.uri,
    )
    assert_rows(months_df, [("2019-03", "a"), ("2019-06", "b")])
    assert source_queries.read_table(spark, lake.root).count() == 2
    assert run(MARCH_ENVELOPE, incremental=True) == [("India", 1), ("United States", 1)]


@pytest.mark.parametrize("incremental", [False, True])
def test_load_does_not_rewrite_unaffected_month_partitions(lake, run, incremental):
    def list_first_booking_files() -> set[Path]:
        return {
            path
            for month in ("2019-03", "2019-08")
            for path in Path(lake.root).rglob(f"*month={month}/*.parquet")
        }

    run(MARCH_ENVELOPE, incremental=incremental)
    files_before = list_first_booking_files()
    renamed_airports = [airport | {"name": "Renamed"} for airport in AIRPORTS]
    assert run(JUNE_ENVELOPE, airports=renamed_airports, incremental=incremental) == [
        ("India", 1),
        ("United States", 1),
    ]
    assert list_first_booking_files() == files_before and len(files_before) == (
        4 if incremental else 2
    )


def test_gold_prunes_partitions_outside_reporting_period(spark, lake):
    lake.append_silver(
        create_silver_tables(
            spark, [MARCH_ENVELOPE, MARCH_ENVELOPE | {"timestamp": "2018-12-31T23:59"}]
        )
    )
    gold_df = build_gold(
        lake.read_silver(GoldRules().months),
        create_table_df(spark, "airports", AIRPORTS),
    )
    assert get_physical_plan(gold_df).count("PartitionFilters: [event_month") == 2
    assert [Path(uri).parent.name for uri in gold_df.inputFiles()] == [
        "event_month=2019-03"
    ] * 2


def test_compaction_of_weekly_loads_preserves_rows(spark, small_data):
    result_df = queries.compact_silver(spark, small_data)
    counts_sql = (
        Path(paxlake.__file__).parent / "plans" / "sql" / "compact_silver_counts.sql"
    ).read_text()
    assert_matches_sql(
        result_df.drop("files_before", "files_after"),
        small_data,
        prepend_shared_ctes(counts_sql),
    )
    assert all(
        row.files_before >= row.num_loads and row.files_after == 1
        for row in result_df.collect()
    )


def test_retrying_interrupted_erasure_removes_all_customer_data(
    spark, lake, run, tmp_path, monkeypatch, capsys
):
    passengers = [
        person("kept"),
        None,
        person("erased", uci="erased-uci"),
        person(None, uci="other"),
        person("kept"),
    ]
    envelope_without_crid = envelope(
        3, "2019-02-01T10:00", [person("", uci="erased-uci")], [leg()]
    )
    run(
        envelope(4, "2019-03-01T10:00", passengers, [leg()]),
        envelope_without_crid,
        feed=FeedFormat(keep_unlisted=True),
        incremental=True,
    )
    customers_df = overwrite_table(
        spark.createDataFrame([("erased",), (None,)], "crid string"),
        str(tmp_path / "customers"),
    )

    with monkeypatch.context() as patched, pytest.raises(ZeroDivisionError):
        patched.setattr(erasure, "_erase_elements", lambda *_: 1 / 0)
        erasure.erase_customers(
            lake, customers_df, read_table(spark, lake.airports_uri)
        )
    main(
        [
            "erase",
            lake.root,
            f"--customers={tmp_path / 'customers'}",
            f"--start-date={YEAR_DATE_RANGE[0]}",
            f"--end-date={YEAR_DATE_RANGE[1]}",
        ]
    )
    main(["compact", lake.root])

    assert capsys.readouterr().out == ""
    files = [path for path in Path(lake.root).rglob("[!.]*.parquet*")]
    assert files and not any(
        "erased" in str(pq.ParquetFile(path).read().to_pylist()) for path in files
    )
    uci_arrays_df = read_table(spark, lake.bronze_uri).select(
        "event.DataElement.travelrecord.passengersList.uci"
    )
    assert_rows(uci_arrays_df, [(["u-kept", None, "other", "u-kept"],), ([],)])
    assert run(
        JUNE_ENVELOPE, feed=FeedFormat(keep_unlisted=True), incremental=True
    ) == [("India", 1), ("United States", 2)]


def test_restated_gold_matches_full_rebuild(spark, lake):
    silver = create_silver_tables(
        spark,
        [
            MARCH_ENVELOPE,
            JUNE_ENVELOPE,
            envelope(3, "2019-06-01T10:00", [person("c")], [leg("DEL-AMS")]),
        ],
    )
    countries = ["Netherlands", "Belgium", "Canada", "Netherlands"]
    updated_airports_df = create_table_df(
        spark,
        "airports",
        [airport | {"country": name} for airport, name in zip(AIRPORTS, countries)],
    )
    overwrite_table(
        build_gold(silver, create_table_df(spark, "airports", AIRPORTS)), lake.gold_uri
    )

    expected_changes = [
        ("moved", "United States", "Canada", 1),
        ("delete", "India", None, 1),
        ("insert", None, "Netherlands", 1),
    ]
    assert_rows(
        restate_gold(lake.gold_uri, silver, updated_airports_df), expected_changes
    )
    assert_rows(
        read_table(spark, lake.gold_uri), build_gold(silver, updated_airports_df)
    )
    assert {
        row.change
        for row in restate_gold(lake.gold_uri, silver, updated_airports_df).collect()
    } == {"unchanged"}
