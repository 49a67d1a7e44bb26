"""Helpers for running Python code on size-bounded batches and for materializing intermediate results."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from sys import getsizeof
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from paxlake.llm.text import encode_utf8
from paxlake.sources.scratch import materialize

Item = TypeVar("Item")

_BATCH_BYTES = 2 << 20
_SLICE_ROWS = 256
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def batch_by_size(
    items: Iterable[Item], size_fn: Callable[[Item], int], target_size: int
) -> Iterator[list[Item]]:
    """Group consecutive items into batches, yielding each once its total size reaches ``target_size``."""
    batch, batch_size = [], 0
    for item in items:
        batch.append(item)
        batch_size += size_fn(item)
        if batch_size >= target_size:
            yield batch
            batch, batch_size = [], 0
    if batch:
        yield batch


def map_rows(
    df: DataFrame, transform: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Stream each partition through ``transform``. Rows are transferred in Arrow batches of a few megabytes."""
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def transform_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in batch_by_size(
            transform(_iter_row_tuples(batches)),
            lambda row: sum(map(getsizeof, row)),
            _BATCH_BYTES,
        ):
            yield pa.record_batch(
                [pa.array(*column) for column in zip(zip(*rows), arrow_schema.types)],
                schema=arrow_schema,
            )

    return df.mapInArrow(transform_partition, schema)


def map_texts(
    text: Column | str, transform: Callable[[list[bytes]], Iterable], return_type: str
) -> Column:
    """Apply ``transform`` to a text column as an Arrow UDF, producing a column of ``return_type``.

    ``transform`` receives a few megabytes of UTF-8 encoded texts at a time and must return one value per text.
    """
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def transform_array(array: pa.Array) -> pa.Array:
        texts = (scalar.as_py() for scalar in array)
        return pa.array(
            [
                value
                for batch in batch_by_size(texts, len, _BATCH_BYTES)
                for value in transform(batch)
            ],
            arrow_type,
        )

    # Mark the UDF nondeterministic, or the optimiser duplicates it in every expression and filter that uses its result.
    return F.arrow_udf(transform_array, return_type).asNondeterministic()(
        encode_utf8(text)
    )


def materialize_and_release_shuffles(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared scratch directory and clean up the shuffle files used only to compute it."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df, label)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def _iter_row_tuples(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, batch.num_rows, _SLICE_ROWS):
            yield from zip(
                *(
                    column.to_pylist()
                    for column in batch.slice(start, _SLICE_ROWS).columns
                )
            )
