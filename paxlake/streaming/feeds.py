"""Streaming sources. Micro-batches are limited in bytes, which also bounds the data per key in a batch."""

from __future__ import annotations

import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from paxlake.sources.bookings import BOOKING_FILE_GLOB
from paxlake.sources.filesystem import Folder

BATCH_BYTES = 8 << 30


def stream_booking_lines(
    spark: SparkSession, uri: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream the lines of the ``*.json`` files in a landing folder."""
    return spark.readStream.option("maxBytesPerTrigger", batch_bytes).text(
        uri, pathGlobFilter=BOOKING_FILE_GLOB
    )


def stream_table(
    spark: SparkSession, uri: str, schema: StructType, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream an append-only Parquet table, oldest files first."""
    # Spark can only stream a single-file table if the path is a glob pattern.
    parent, _, name = uri.rstrip("/").rpartition("/")
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(f"{parent}/{{{name}}}")
    )


def append_in_order(rows: DataFrame, uri: str, order: Sequence[str]) -> None:
    """Append rows to a table so that :func:`stream_table` reads them in ``order``, regardless of batch size.

    The rows are range-partitioned into files whose modification times increase by one millisecond per file.
    """
    folder = Folder(rows.sparkSession, uri)
    existing_files = set(folder.glob("part-*"))
    rows.repartitionByRange(*order).write.parquet(uri, mode="append")
    new_files = sorted(
        set(folder.glob("part-*")) - existing_files,
        key=lambda name: int(name.split("-")[1]),
    )
    for mtime_ms, name in enumerate(new_files, time.time_ns() // 1_000_000):
        folder.set_modified(name, mtime_ms)
