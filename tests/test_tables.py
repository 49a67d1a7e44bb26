"""Tests for table storage with failed writes, interrupted commits, replays and externally written files."""

import threading
import time
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from paxlake.sources.filesystem import Folder
from paxlake.sources.keyed import KeyedTable
from paxlake.sources.parquet_table import (
    MonthPartitioning,
    ParquetTable,
    IdempotencyKey,
)
from paxlake.sources.tables import overwrite_table, read_table
from tests.compare import assert_rows


def inject_row_failure(df):
    """Return a DataFrame that raises an error when the row with id 2 is evaluated."""
    return df.filter(F.assert_true(F.col("id") != 2).isNull())


def make_month_partitioning() -> MonthPartitioning:
    return MonthPartitioning(
        "month", F.format_string("2019-%02d", F.floor(F.col("id") / 10) % 12 + 1)
    )


def read_raw_parquet_ids(path) -> list[int]:
    """Return the sorted ids visible to a plain Parquet reader that bypasses paxlake."""
    return sorted(pq.read_table(path)["id"].to_pylist())


def write_external_parquet(path: Path, **columns) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns), path)


@pytest.fixture
def table(spark, tmp_path) -> ParquetTable:
    return ParquetTable(spark, str(tmp_path), months=make_month_partitioning())


def test_deduplicate_rewrites_only_partitions_with_new_rows(spark, table, tmp_path):
    table.append(spark.range(8, 12))
    table.append(spark.range(8, 12))
    table.deduplicate()
    january_files = [file for file in table.files() if file.month == "2019-01"]
    table.append(spark.range(11, 13))
    table.deduplicate()
    assert read_raw_parquet_ids(tmp_path) == [8, 9, 10, 11, 12]
    assert table.files()[:1] == january_files and not table.superseded()

    version = table.version()
    table.deduplicate()
    assert table.version() == version


def test_failed_write_preserves_existing_rows_and_removes_staged_files(
    spark, table, tmp_path
):
    table.append(spark.range(1))
    for write in (
        table.replace,
        table.append,
        lambda df: overwrite_table(df, table.uri),
    ):
        with pytest.raises(PySparkException):
            write(inject_row_failure(spark.range(50)))
        assert read_raw_parquet_ids(tmp_path) == [0] and not list(
            tmp_path.glob("_staged*")
        )
    assert_rows(
        overwrite_table(
            read_table(spark, table.uri).select((F.col("id") + 5).alias("id")),
            table.uri,
        ),
        [(5,)],
    )


@pytest.mark.parametrize("renames_done", range(6))
def test_interrupted_commit_does_not_lose_or_duplicate_rows(
    spark, table, tmp_path, monkeypatch, renames_done
):
    table.append(spark.range(8, 12).union(spark.range(8, 12)))
    original_rename = Folder.rename
    remaining_renames = iter(range(renames_done))

    def rename_or_interrupt(folder, source, target):
        if next(remaining_renames, None) is None:
            raise KeyboardInterrupt
        original_rename(folder, source, target)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Folder, "rename", rename_or_interrupt)
        table.deduplicate()
    # The first rename commits the journal entry.
    expected = sorted([8, 9, 10, 11] * (1 if renames_done else 2))
    assert_rows(table.read(), zip(expected))
    assert read_raw_parquet_ids(tmp_path) == expected


def test_commit_renames_files_in_parallel_and_recovers_from_failed_rename(
    spark, tmp_path, monkeypatch
):
    table = ParquetTable(spark, str(tmp_path / "wide"))
    table.append(spark.range(100, 140, numPartitions=20))
    original_rename, thread_ids = Folder.rename, set()

    def rename_with_delay_and_failure(folder, source, target):
        thread_ids.add(threading.get_ident())
        time.sleep(0.01)
        if "part-00020" in source:
            raise OSError("the store did not answer")
        original_rename(folder, source, target)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Folder, "rename", rename_with_delay_and_failure)
        table.replace(spark.range(40, numPartitions=40))
    assert len(thread_ids - {threading.get_ident()}) > 1
    assert_rows(read_table(spark, table.uri), zip(range(40)))


def test_append_is_idempotent_per_writer_and_batch(spark, table, tmp_path):
    for row_id, idempotency_key in [
        (1, IdempotencyKey("a", "0")),
        (2, IdempotencyKey("b", "0")),
        (1, IdempotencyKey("a", "0")),
        (3, IdempotencyKey("a", "1")),
    ]:
        table.append(spark.range(row_id, row_id + 1), idempotency_key)
        table.compact()
    assert read_raw_parquet_ids(tmp_path) == [1, 2, 3]


def test_rewrite_fails_on_concurrent_write(spark, table, tmp_path):
    def simulate_concurrent_append(df):
        ParquetTable(spark, table.uri, months=make_month_partitioning()).append(
            spark.range(1, 2)
        )
        return df

    table.append(spark.range(1))
    with pytest.raises(RuntimeError, match="another writer"):
        table.rewrite(simulate_concurrent_append)
    assert read_raw_parquet_ids(tmp_path) == [0, 1]


def test_external_files_are_read_and_imported_but_never_deleted(spark, table, tmp_path):
    write_external_parquet(tmp_path / "month=2019-01" / "old.parquet", id=[1])
    write_external_parquet(tmp_path / "000000_0", id=[11])
    assert_rows(table.read(["2019-02"]), [(11,)])
    assert table.superseded() == []
    table.append(spark.range(2, 3))
    write_external_parquet(tmp_path / "later.parquet", id=[12])
    assert_rows(table.read(), [(1,), (2,), (11,), (12,)])
    assert len(table.superseded()) == 2

    table.deduplicate()
    assert read_raw_parquet_ids(tmp_path) == [1, 2, 11, 12]
    assert sorted(read_raw_parquet_ids(uri) for uri in table.superseded()) == [
        [1],
        [11],
        [12],
    ]


def test_append_rejects_schema_mismatch_and_unknown_directories(spark, table, tmp_path):
    write_external_parquet(tmp_path / "old.parquet", id=[1])
    with pytest.raises(ValueError, match="cannot add"):
        table.append(spark.range(1).withColumn("extra", F.lit(1)))
    write_external_parquet(tmp_path / "backup" / "older.parquet", id=[2])
    with pytest.raises(ValueError, match="neither a Parquet file nor a partition"):
        table.append(spark.range(1))
    assert sorted(path.name for path in tmp_path.iterdir()) == ["backup", "old.parquet"]


def test_compaction_merges_small_files_to_target_size_and_is_idempotent(spark, table):
    def make_padded_df(id_offset, row_count):
        return spark.range(row_count).select(
            (F.col("id") % 10 + id_offset).alias("id"),
            F.sha1(F.col("id").cast("string")).alias("text"),
        )

    df = (
        make_padded_df(0, 4_000)
        .union(make_padded_df(10, 20))
        .union(make_padded_df(20, 1))
    )
    table.append(df.withColumn("load", F.substring("text", 1, 1)), split_by="load")
    files_before = table.files()
    table.compact(target_bytes=60_000)
    files_after = table.files()

    months = [file.month for file in files_after]
    assert (
        1 < months.count("2019-01") < 6
        and months.count("2019-02") == 1
        and files_after[-1] == files_before[-1]
    )
    assert_rows(table.read(), df)
    table.compact(target_bytes=60_000)
    assert table.files() == files_after


@pytest.mark.parametrize("max_parts", [1, 32])
def test_keyed_table_upserts_and_deletes_match_dict_semantics(
    spark, tmp_path, max_parts
):
    partitioning = MonthPartitioning(
        "month", F.when(F.col("key") == "a", "2019-01").otherwise("unknown")
    )
    table, expected = (
        KeyedTable(
            spark, str(tmp_path), ["key"], months=partitioning, max_parts=max_parts
        ),
        {},
    )
    batches = [
        {"a": 1, None: 2, "b": 3},
        {"a": None, None: 4},
        {"c": 5, "x": None},
        {"a": 6, "b": None},
        {None: None},
    ]
    for version, batch in enumerate(batches):
        changes_df, previous_state = (
            spark.createDataFrame(batch.items(), "key string, value int"),
            expected,
        )
        for _ in range(2):
            table.upsert(changes_df, delete=F.col("value").isNull(), version=version)
        expected = {
            key: value for key, value in (expected | batch).items() if value is not None
        }
        assert_rows(table.read(), expected.items())
        assert_rows(
            table.read_upserted(),
            [item for item in batch.items() if item[1] is not None],
        )
        replaced_df = table.look_up(changes_df, table.months_upserted(), before=version)
        assert_rows(
            replaced_df, [item for item in previous_state.items() if item[0] in batch]
        )
    with pytest.raises(ValueError, match="cannot write version 0"):
        table.upsert(changes_df, version=0)
