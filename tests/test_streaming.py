"""Tests for streaming jobs with out-of-order input, multiple micro-batches, restarts and replays."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from paxlake.catalog import get_reference_sql
from paxlake.operators.flatten import get_envelope_sizes
from paxlake.schema import (
    DELIVERY_SCHEMA,
    EVENT_TIME,
    FLIGHTS_SCHEMA,
    PASSENGERS_SCHEMA,
)
from paxlake.sources.dataset import Dataset
from paxlake.streaming import queries
from paxlake.streaming.activity import (
    BookingSessions,
    CancellationAlerts,
    HourlyActivity,
)
from paxlake.streaming.feeds import stream_booking_lines, stream_table
from paxlake.streaming.ingest import (
    EnvelopeDeduplicator,
    FileIngest,
    LateEnvelopeRouter,
    PassengerLegJoin,
)
from paxlake.streaming.job import STATE_SETTINGS
from paxlake.streaming.status import CurrentStatus, LiveCountryStats
from tests.compare import assert_matches_sql, assert_rows
from tests.rows import (
    AIRPORTS,
    at,
    envelope,
    create_table_df,
    leg,
    person,
    write_json_lines,
    write_rows,
)

SCHEMAS = {
    "booking_events": DELIVERY_SCHEMA,
    "silver_passengers": PASSENGERS_SCHEMA,
    "silver_flights": FLIGHTS_SCHEMA,
}


@pytest.fixture
def uri(tmp_path) -> str:
    return str(tmp_path / "job")


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that writes rows to a new file in a source directory and returns a stream over it."""

    def append_to_source(rows: list[dict], table_name: str = "booking_events"):
        source_dir = tmp_path / table_name
        write_rows(
            source_dir / f"{len(list(source_dir.glob('*')))}.parquet", table_name, rows
        )
        return stream_table(spark, str(source_dir), SCHEMAS[table_name])

    return append_to_source


@pytest.fixture
def forget_last_batch(tmp_path):
    """Return a function that simulates a crash between writing a batch and committing it to the checkpoint."""

    def delete_last_commit():
        commits_dir = tmp_path / "job" / "checkpoint" / "commits"
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)

    return delete_last_commit


def split_into_three_batches(data_dir: str, table_name: str) -> list[list[dict]]:
    rows = pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
    random.Random(5).shuffle(rows)
    return [rows[start::3] for start in range(3)]


@pytest.mark.parametrize(
    ("query", "job_type", "needs_airports"),
    [
        (queries.stream_dedupe_envelopes, EnvelopeDeduplicator, False),
        (queries.stream_current_status, CurrentStatus, False),
        (queries.stream_country_stats, LiveCountryStats, True),
        (queries.stream_hourly_activity, HourlyActivity, True),
        (queries.stream_cancellation_alerts, CancellationAlerts, False),
        (queries.stream_booking_sessions, BookingSessions, False),
    ],
)
def test_output_is_unaffected_by_input_order_restarts_and_replays(
    spark,
    awkward_data,
    uri,
    deliver,
    forget_last_batch,
    query,
    job_type,
    needs_airports,
):
    static_dfs = [Dataset(spark, awkward_data).airports] if needs_airports else []
    for batch_index, batch in enumerate(
        split_into_three_batches(awkward_data, "booking_events")
    ):
        job_type(spark, uri, *static_dfs).catch_up(deliver(batch))
        if batch_index == 1:
            forget_last_batch()
    result_df = job_type(spark, uri, *static_dfs).read()
    if job_type is EnvelopeDeduplicator:
        result_df = get_envelope_sizes(result_df)
    assert_matches_sql(result_df, awkward_data, get_reference_sql(query))


def test_join_matches_rows_regardless_of_arrival_order(
    spark, awkward_data, uri, deliver, forget_last_batch
):
    tables = ("silver_passengers", "silver_flights")
    for batch_index, batches in enumerate(
        zip(*(split_into_three_batches(awkward_data, table) for table in tables))
    ):
        PassengerLegJoin(spark, uri).catch_up(*map(deliver, batches, tables))
        if batch_index == 1:
            forget_last_batch()
    reference_sql = get_reference_sql(queries.stream_join_passenger_legs)
    assert_matches_sql(PassengerLegJoin(spark, uri).read(), awkward_data, reference_sql)


def test_late_routing_handles_landing_time_ties_across_batches(
    spark, awkward_data, uri, deliver, forget_last_batch
):
    records = (
        pq.read_table(f"{awkward_data}/booking_events.parquet")
        .sort_by("landed_at")
        .to_pylist()
    )
    tie_indices = [
        i
        for i in range(1, len(records))
        if records[i]["landed_at"] == records[i - 1]["landed_at"]
    ]
    first_split = tie_indices[len(tie_indices) // 4]
    second_split = tie_indices[len(tie_indices) // 2]
    for batch_index, batch in enumerate(
        (
            records[:first_split],
            records[first_split:second_split],
            records[second_split:],
        )
    ):
        LateEnvelopeRouter(spark, uri).catch_up(deliver(batch))
        if batch_index == 1:
            forget_last_batch()
    job = LateEnvelopeRouter(spark, uri)
    late_df = job.late.read().select("record_id", "landed_at", EVENT_TIME, "high_mark")
    assert_matches_sql(
        late_df, awkward_data, get_reference_sql(queries.stream_late_envelopes)
    )
    routed_df = job.main.read().union(job.late.read()).select("record_id")
    assert_rows(routed_df, [(record["record_id"],) for record in records])


def test_replayed_file_is_ingested_exactly_once(
    spark, tmp_path, uri, forget_last_batch
):
    booking = envelope(1, "2019-03-01T10:00", [person("a"), person("b")], [leg()])
    write_json_lines(tmp_path / "in" / "a.json", [booking, booking])
    FileIngest(spark, uri).catch_up(stream_booking_lines(spark, str(tmp_path / "in")))
    forget_last_batch()
    write_json_lines(tmp_path / "in" / "b.json", [booking])
    write_json_lines(tmp_path / "in" / "c.json.tmp", [booking])
    job = FileIngest(spark, uri)
    job.catch_up(stream_booking_lines(spark, str(tmp_path / "in")))
    assert [
        table.read().count() for table in (job.bronze, job.passengers, job.flights)
    ] == [3, 6, 3]


def test_country_stats_retract_cancelled_passengers(spark, uri, deliver):
    job = LiveCountryStats(spark, uri, create_table_df(spark, "airports", AIRPORTS))
    parent, child = person("a", 40), person("b", 10)
    steps = [
        (
            envelope(1, "2019-03-01T10:00", [parent, child], [leg()]),
            [("United States", 1, 1, 25.0)],
        ),
        (
            envelope(3, "2019-03-03T10:00", [child], [leg(status="CANCELLED")]),
            [("United States", 1, 0, 40.0)],
        ),
        (
            envelope(2, "2019-03-02T10:00", [child], [leg()]),
            [("United States", 1, 0, 40.0)],
        ),
        (envelope(4, "2019-03-04T10:00", [parent], [leg(status="CANCELLED")]), []),
    ]
    for event, expected in steps:
        job.catch_up(deliver([event]))
        assert_rows(job.read(), expected)


def test_late_record_merges_sessions_in_running_stream(spark, uri, deliver):
    def make_event(time_of_day: str) -> dict:
        return envelope(
            1, f"2019-03-01T{time_of_day}", [person("a"), person("a"), person("")], []
        )

    def make_session(start: str, end: str, record_count: int) -> tuple:
        return "a", at(f"2019-03-01 {start}"), at(f"2019-03-01 {end}"), record_count

    job = BookingSessions(spark, uri)
    query = job.start(
        deliver([make_event("10:00"), make_event("11:00")]), every="1 second"
    )
    try:
        query.processAllAvailable()
        assert_rows(
            job.read(),
            [make_session("10:00", "10:00", 1), make_session("11:00", "11:00", 1)],
        )
        deliver([make_event("10:30")])
        query.processAllAvailable()
        assert_rows(job.read(), [make_session("10:00", "11:00", 3)])
    finally:
        query.stop()


def test_alert_is_retracted_when_late_data_lowers_cancellation_rate(
    spark, uri, deliver
):
    def make_event(seat_count: int, status: str) -> dict:
        return envelope(
            1, "2019-03-01T06:00", [None] * seat_count, [leg(status=status)]
        )

    job = CancellationAlerts(spark, uri)
    job.catch_up(deliver([make_event(4, "CANCELLED"), make_event(12, "CONFIRMED")]))
    window_starts = (
        "2019-02-28 12:00",
        "2019-02-28 18:00",
        "2019-03-01 00:00",
        "2019-03-01 06:00",
    )
    assert_rows(job.read(), [("AMS", at(start), 16, 4) for start in window_starts])
    job.catch_up(deliver([make_event(1, "CONFIRMED")]))
    assert job.read().isEmpty()
    assert all(spark.conf.get(name, None) is None for name in STATE_SETTINGS)


def test_deduplication_state_expires_only_after_horizon(spark, uri, deliver):
    def make_event(envelope_number: int, landing_date: str) -> dict:
        return envelope(
            envelope_number,
            "2019-03-01T10:00",
            [],
            [],
            record_id=at(landing_date).toordinal(),
            landed_at=at(landing_date),
        )

    job = EnvelopeDeduplicator(spark, uri, horizon="30 days")
    job.catch_up(
        deliver(
            [
                make_event(1, "2019-03-01"),
                make_event(1, "2019-03-02"),
                make_event(2, "2019-09-01"),
            ]
        )
    )
    job.catch_up(deliver([make_event(1, "2019-09-20"), make_event(2, "2019-09-21")]))
    assert_rows(job.read().select("envelopNumber"), [(1,), (1,), (2,)])


@pytest.mark.parametrize(
    "job_type", [LiveCountryStats, BookingSessions, PassengerLegJoin]
)
def test_batch_reads_only_affected_month_partitions(spark, uri, deliver, job_type):
    def make_input_streams(day: str):
        if job_type is PassengerLegJoin:
            row = {"envelop_number": 1, "formatted_timestamp": at(day)}
            return deliver([row], "silver_passengers"), deliver([row], "silver_flights")
        return [
            deliver(
                [
                    envelope(
                        1,
                        f"{day}T10:00",
                        [person("a")],
                        [leg(departure=f"{day}T12:00:00Z")],
                    )
                ]
            )
        ]

    job = job_type(
        spark,
        uri,
        *(
            [create_table_df(spark, "airports", AIRPORTS)]
            if job_type is LiveCountryStats
            else []
        ),
    )
    job.catch_up(*make_input_streams("2019-03-15"))
    march_files = {
        path: path.read_bytes() for path in Path(uri).rglob("*month=2019-03/*.parquet")
    }
    for path in march_files:
        path.write_bytes(b"corrupted on purpose, so that reading it fails")
    job.catch_up(*make_input_streams("2019-06-15"))
    for path, content in march_files.items():
        path.write_bytes(content)
    assert march_files and len(rows := job.read().collect()) == (
        1 if job_type is LiveCountryStats else 2
    )
    assert job_type is not LiveCountryStats or rows[0].num_adults == 2


def test_session_can_span_month_partitions(spark, uri, deliver):
    job = BookingSessions(spark, uri)
    for event_times in (
        ["2019-04-01T00:10", "2019-03-31T23:20"],
        ["2019-03-31T23:45"],
        ["2019-04-01T00:40"],
    ):
        job.catch_up(
            deliver(
                [
                    envelope(1, event_time, [person("a")], [])
                    for event_time in event_times
                ]
            )
        )
    assert_rows(job.read(), [("a", at("2019-03-31 23:20"), at("2019-04-01 00:40"), 4)])


def test_late_routing_is_independent_of_batch_size(spark, awkward_data, uri, settings):
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "3",
        }
    )
    late_df = queries.stream_late_envelopes(spark, awkward_data, uri, batch_bytes=1)
    assert_matches_sql(
        late_df, awkward_data, get_reference_sql(queries.stream_late_envelopes)
    )
    assert len(list(Path(uri).glob("checkpoint/commits/[0-9]*"))) == 6


def test_router_fails_on_batch_out_of_landing_order(spark, uri, deliver):
    job = LateEnvelopeRouter(spark, uri)
    job.catch_up(
        deliver([envelope(1, "2019-03-05T10:00", [], [], landed_at=at("2019-03-06"))])
    )
    with pytest.raises(StreamingQueryException, match="landed before"):
        job.catch_up(
            deliver(
                [envelope(2, "2019-03-01T10:00", [], [], landed_at=at("2019-03-02"))]
            )
        )
    assert job.main.read().union(job.late.read()).count() == 1


def test_new_checkpoint_fails_instead_of_being_treated_as_replay(spark, uri, deliver):
    job = BookingSessions(spark, uri)
    job.catch_up(deliver([envelope(1, "2019-03-01T10:00", [person("a")], [])]))
    Path(uri, "checkpoint").rename(Path(uri, "lost-checkpoint"))
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        job.catch_up(deliver([envelope(2, "2019-03-02T10:00", [person("b")], [])]))


@pytest.mark.parametrize("chosen", [None, "3"])
def test_state_partitions_use_default_parallelism_unless_configured(
    spark, tmp_path, uri, deliver, settings, chosen
):
    settings({"spark.sql.shuffle.partitions": chosen})
    CancellationAlerts(spark, uri).catch_up(
        deliver([envelope(1, "2019-03-01T06:00", [], [leg()])])
    )
    partitions = list((tmp_path / "job" / "checkpoint" / "state" / "0").glob("[0-9]*"))
    assert len(partitions) == int(chosen or spark.sparkContext.defaultParallelism)
    assert spark.conf.get("spark.sql.shuffle.partitions", None) == chosen
