"""A merge-on-read table with one row per key. Upsert cost scales with the changes, not the table size."""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paxlake.operators.dedupe import dedupe_by_key
from paxlake.operators.joins import join_null_safe, filter_by_keys
from paxlake.sources.parquet_table import (
    MonthPartitioning,
    ParquetTable,
    IdempotencyKey,
)

_VERSION, _DELETED = "_version", "_deleted"
_WRITER = "upserts"


class KeyedTable:
    """Stores upserts as delta files next to each month partition's base files and merges them on read.

    The ``months`` partition value must be determined by ``keys``, which are compared null-safely. A partition with
    ``max_parts`` uncompacted upserts is compacted before the next upsert. The table's single writer assigns each
    write a version, and retrying the last write is idempotent.
    """

    def __init__(
        self,
        spark: SparkSession,
        uri: str,
        keys: Sequence[str],
        schema: StructType | None = None,
        months: MonthPartitioning | None = None,
        max_parts: int = 32,
    ):
        self.keys = list(keys)
        self.max_parts = max_parts
        storage_schema = (
            None
            if schema is None
            else StructType([*schema]).add(_VERSION, "long").add(_DELETED, "boolean")
        )
        self._stored = ParquetTable(spark, uri, storage_schema, months)

    def read(self, months: Collection[str] | None = None) -> DataFrame:
        """Return the current rows, optionally limited to ``months``. Only the delta rows are shuffled."""
        files = self._stored.files(months)
        base_df = self._stored.read_files([file for file in files if file.is_distinct])
        if not (delta_files := [file for file in files if not file.is_distinct]):
            return _drop_tombstones_and_metadata(base_df)
        delta_df = self._stored.read_files(delta_files)
        unchanged_df = join_null_safe(
            base_df, delta_df.select(*self.keys), self.keys, "anti"
        )
        is_single_upsert = len({file.version for file in delta_files}) == 1
        return _drop_tombstones_and_metadata(
            unchanged_df.unionByName(
                delta_df if is_single_upsert else self._newest(delta_df)
            )
        )

    def look_up(
        self,
        keys_df: DataFrame,
        months: Collection[str] | None,
        before: int | None = None,
    ) -> DataFrame:
        """Return the rows in ``months`` that match the key columns of ``keys_df``.

        Pass the last write's version as ``before`` to get the rows as they were before that write.
        """
        df = self._stored.read(months)
        if before is not None:
            df = df.filter(F.col(_VERSION) < before)
        return _drop_tombstones_and_metadata(
            self._newest(
                filter_by_keys(
                    df, keys_df, [key for key in self.keys if key in keys_df.columns]
                )
            )
        )

    def read_upserted(self) -> DataFrame:
        """Return the rows inserted or updated by the last upsert."""
        return _drop_tombstones_and_metadata(
            self._stored.read(self.months_upserted(), since=self._stored.version())
        )

    def months_upserted(self) -> list[str] | None:
        """Return the month partitions written by the last upsert."""
        return self._stored.last_months()

    def next_version(self) -> int:
        return int(self._stored.last_batch(_WRITER) or -1) + 1

    def replace(self, df: DataFrame, version: int | None = None) -> None:
        """Overwrite the table with ``df``, which must have one row per key."""
        version = self.next_version() if version is None else version
        self._stored.replace(
            _add_change_metadata(df, version),
            receipt=IdempotencyKey(_WRITER, str(version)),
            distinct=True,
        )

    def upsert(
        self, df: DataFrame, delete: Column | None = None, version: int | None = None
    ) -> None:
        """Upsert ``df``, which must have one row per key. Rows where ``delete`` is true delete their key instead.

        Columns whose names start with an underscore are not stored, but ``delete`` may reference them.
        """
        next_version = self.next_version()
        version = next_version if version is None else version
        if version < next_version - 1:
            raise ValueError(
                f"cannot write version {version} of {self._stored.uri} after {next_version - 1}"
            )
        if version >= next_version:
            self._settle_crowded_months()
            self._stored.append(
                _add_change_metadata(df, version, delete),
                IdempotencyKey(_WRITER, str(version)),
            )

    def _settle_crowded_months(self) -> None:
        files = self._stored.files(self.months_upserted())
        upserts = {(file.month, file.version) for file in files if not file.is_distinct}
        upsert_counts = Counter(month for month, _ in upserts)
        if months_to_compact := [
            month for month, count in upsert_counts.items() if count >= self.max_parts
        ]:
            months = months_to_compact if self._stored.months else None
            self._stored.rewrite(
                lambda df: self._newest(df).filter(~F.col(_DELETED)),
                months,
                distinct=True,
            )

    def _newest(self, df: DataFrame) -> DataFrame:
        return dedupe_by_key(df, self.keys, [_VERSION])


def _add_change_metadata(
    df: DataFrame, version: int, delete: Column | None = None
) -> DataFrame:
    data_columns = [name for name in df.columns if not name.startswith("_")]
    is_deleted = F.lit(False) if delete is None else delete.eqNullSafe(True)
    return df.select(
        *data_columns,
        F.lit(version).cast("long").alias(_VERSION),
        is_deleted.alias(_DELETED),
    )


def _drop_tombstones_and_metadata(df: DataFrame) -> DataFrame:
    return df.filter(~F.col(_DELETED)).drop(_VERSION, _DELETED)
