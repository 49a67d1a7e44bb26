"""Tables with crash-safe writes that remain readable by any Parquet reader."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Collection, Iterator, Sequence
from functools import reduce
from hashlib import sha256
from posixpath import basename
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paxlake.functions.times import utc_month
from paxlake.operators.dedupe import split_and_dedupe
from paxlake.schema import EVENT_TIME
from paxlake.session import rebind_with_settings, clone_session
from paxlake.sources.filesystem import Folder, escape_glob
from paxlake.sources.journal import RETIRED, JournalEntry, Journal

MONTH_COLUMN = "event_month"
UNKNOWN_MONTH = "unknown"
TARGET_FILE_BYTES = 128 << 20

# A file name encodes the version that added it and whether its rows are known to be unique across "distinct" files.
_DATA_FILE_PATTERN = re.compile(
    r"(?:\w+=(?P<month>[^/]+)/)?v(?P<version>\d+)-(?P<kind>rows|distinct)-\d+-\w+\.parquet"
)
_VISIBLE_FILE_GLOB = "[!_.]*"
# Each task keeps one writer open per month partition, and falls back to sorting its rows only above this limit.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "32"}


class MonthPartitioning(NamedTuple):
    """A partition spec with one partition per ``yyyy-MM`` value, plus one for rows with an unknown month."""

    name: str
    value: Column

    @classmethod
    def of_instant(cls, timestamp_col: str = EVENT_TIME) -> MonthPartitioning:
        return cls(
            MONTH_COLUMN, F.coalesce(utc_month(timestamp_col), F.lit(UNKNOWN_MONTH))
        )

    @classmethod
    def of_departure(cls) -> MonthPartitioning:
        month = F.regexp_substr(
            "departure_date", F.lit(r"^(19|20)\d\d-(0[1-9]|1[0-2])")
        )
        return cls("departure_month", F.coalesce(month, F.lit(UNKNOWN_MONTH)))

    def found_in(self, df: DataFrame) -> list[str]:
        """Return the sorted distinct months in ``df``. Their cardinality is low, so collecting them is safe."""
        return sorted(month for (month,) in df.select(self.value).distinct().collect())


class IdempotencyKey(NamedTuple):
    """Identifies a write that may be retried after a failure. A table records each writer's last batch."""

    writer: str
    batch: str


class DataFile(NamedTuple):
    path: str  # relative to the table root
    month: str | None
    version: int | None  # None for files written by an external tool
    is_distinct: bool


class ParquetTable:
    """A directory whose visible files contain exactly the table's rows, optionally partitioned by ``months``.

    Commits are atomic (see :mod:`paxlake.sources.journal`) and touch only the affected partitions.
    Parquet files written by external tools are also read, and are rewritten as managed files at the next cleanup.
    Anything else in the directory raises ``ValueError``, as does a schema mismatch.
    If ``schema`` is given, the table reads as empty before its first write.
    """

    def __init__(
        self,
        spark: SparkSession,
        uri: str,
        schema: StructType | None = None,
        months: MonthPartitioning | None = None,
    ):
        self.spark = spark
        self.uri = uri
        self.schema = schema
        self.months = months
        self._folder = Folder(spark, uri)
        self._journal = Journal(self._folder)

    def exists(self) -> bool:
        entry, files = self._state()
        return entry.version >= 0 or bool(files)

    def version(self) -> int:
        """Return the version of the latest commit. Versions start at 0."""
        return self._journal.latest().version

    def last_batch(self, writer: str) -> str | None:
        return self._journal.latest().receipts.get(writer)

    def has_stored(self, receipt: IdempotencyKey) -> bool:
        return self.last_batch(receipt.writer) == receipt.batch

    def last_months(self) -> list[str] | None:
        """Return the months that the latest commit added files to, or ``None`` if the table is unpartitioned."""
        return self._journal.latest().months if self.months else None

    def files(self, months: Collection[str] | None = None) -> list[DataFile]:
        return self._state(months)[1]

    def superseded(self) -> list[str]:
        """List the replaced files written by an earlier run or an external tool. Readers no longer use them."""
        return [f"{self.uri}/{name}" for name in self._folder.glob(f"{RETIRED}/*")]

    def read(self, months: Collection[str] | None = None, since: int = 0) -> DataFrame:
        """Read the table, optionally limited to ``months``. Files added before version ``since`` are skipped."""
        entry, files = self._state(months)
        if since:
            return self._scan(
                entry,
                [
                    file
                    for file in files
                    if file.version is None or file.version >= since
                ],
                months,
            )
        return self._scan(entry, files, months, whole_folders=True)

    def read_files(self, files: Sequence[DataFile]) -> DataFrame:
        return self._scan(self._journal.latest(), files)

    def append(
        self,
        df: DataFrame,
        receipt: IdempotencyKey | None = None,
        distinct: bool = False,
        split_by: str | None = None,
        bulk: bool = False,
    ) -> None:
        """Append ``df``, unless the write with the idempotency key ``receipt`` is already committed.

        ``distinct`` guarantees that the rows duplicate neither each other nor existing rows. Each value of the
        ``split_by`` column is written to separate files; the column itself is not stored. ``bulk`` skips the shuffle
        by month, so each task writes one file per month in its input. This suits rows read directly from a large table.
        """
        if receipt is None or not self.has_stored(receipt):
            schema = df.drop(split_by).schema if split_by else df.schema
            self._check_fit(schema)
            # Stage first, because df may read from the external files that _take_over replaces.
            staging_dir = self._stage(df, receipt, split_by, bulk)
            self._commit(
                staging_dir,
                schema,
                self._take_over(months=())[0],
                receipt=receipt,
                distinct=distinct,
            )

    def prepare(self, df: DataFrame, receipt: IdempotencyKey) -> DataFrame:
        """Stage ``df`` for an :meth:`append` with the same ``receipt`` and return the staged rows.

        This does the expensive write up front without making the rows visible to readers.
        """
        if self.has_stored(receipt):
            return df
        self._check_fit(df.schema)
        self._take_over(months=())
        staging_uri = f"{self.uri}/{self._stage(df, receipt)}"
        return (
            self.spark.read.schema(df.schema)
            .option("recursiveFileLookup", True)
            .parquet(f"{staging_uri}/*")
        )

    def replace(
        self,
        df: DataFrame,
        months: Collection[str] | None = None,
        receipt: IdempotencyKey | None = None,
        distinct: bool = False,
    ) -> None:
        """Overwrite the whole table regardless of its contents, or only ``months``, which must cover all of ``df``."""
        if months is None:
            entry = self._journal.latest()._replace(receipts={})
            replaced_paths = self._visible_paths()
        else:
            self._check_fit(df.schema)
            entry, files = self._take_over(months)
            replaced_paths = [file.path for file in files if file.month in months]
        self._commit(
            self._stage(df), df.schema, entry, replaced_paths, receipt, distinct
        )

    def rewrite(
        self,
        transform: Callable[[DataFrame], DataFrame],
        months: Collection[str] | None = None,
        distinct: bool = False,
    ) -> None:
        """Rewrite the table, or only ``months``, using ``transform``, which must not move rows between partitions."""
        entry, files = self._take_over(months)
        df = transform(self._scan(entry, files, months, whole_folders=True))
        replaced_paths = [
            file.path for file in files if months is None or file.month in months
        ]
        self._commit(
            self._stage(df), df.schema, entry, replaced_paths, distinct=distinct
        )

    def deduplicate(self) -> None:
        """Remove duplicate rows, skipping partitions with no appends since they were last deduplicated."""
        entry, files = self._take_over()
        if changed_months := {file.month for file in files if not file.is_distinct}:
            files = [file for file in files if file.month in changed_months]
            df = self._scan_to_copy(entry, files)
            unique_df, deduped_df = split_and_dedupe(df)
            staging_dir = self._stage_unshuffled(
                unique_df.unionByName(self._by_month(deduped_df))
            )
            self._commit(
                staging_dir,
                df.schema,
                entry,
                [file.path for file in files],
                distinct=True,
            )

    def compact(
        self,
        target_bytes: int = TARGET_FILE_BYTES,
        min_files: int = 2,
        months: Collection[str] | None = None,
    ) -> None:
        """Merge small files into files of up to ``target_bytes``.

        A file is small if it is under half the target size. Only partitions with at least ``min_files`` small files
        are compacted.
        """
        entry, files = self._take_over(months)
        # A merged file is smaller than the sum of its inputs, so it may qualify for another pass.
        while groups := list(self._merge_groups(files, target_bytes, min_files)):
            input_files = [file for group in groups for file in group]
            group_ids = [
                group_id for group_id, group in enumerate(groups) for _ in group
            ]
            plan = pa.table(
                {
                    "_file": [basename(file.path) for file in input_files],
                    "_group": group_ids,
                }
            )
            df = self.spark.read.schema(self._schema(entry)).parquet(
                *(f"{self.uri}/{file.path}" for file in input_files)
            )
            with_file_name_df = df.withColumn("_file", F.col("_metadata.file_name"))
            with_group_df = with_file_name_df.join(
                self.spark.createDataFrame(plan), "_file"
            )
            with self._journal.staging() as staging_dir:
                self._write(
                    with_group_df.drop("_file").repartition(len(groups), "_group"),
                    staging_dir,
                    "_group",
                )
            is_distinct = all(file.is_distinct for file in input_files)
            self._commit(
                staging_dir,
                df.schema,
                entry,
                [file.path for file in input_files],
                distinct=is_distinct,
            )
            entry, files = self._state(months)

    def _merge_groups(
        self, files: Sequence[DataFile], target_bytes: int, min_files: int
    ) -> Iterator[list[DataFile]]:
        files_by_month = defaultdict(list)
        for file in files:
            files_by_month[file.month].append(file)
        for month_files in (
            month_files
            for month_files in files_by_month.values()
            if len(month_files) >= min_files
        ):
            small_files = {
                file: size
                for file in month_files
                if (size := self._folder.size(file.path)) < target_bytes / 2
            }
            groups, remaining_bytes = [], 0
            for file, size in (
                small_files.items() if len(small_files) >= min_files else ()
            ):
                if size > remaining_bytes:
                    groups.append([])
                    remaining_bytes = target_bytes
                groups[-1].append(file)
                remaining_bytes -= size
            yield from (group for group in groups if len(group) > 1)

    def _visible_paths(self, months: Collection[str] | None = None) -> list[str]:
        """List the non-hidden paths in the table root and its partitions, pruning partitions outside ``months``."""

        def should_list(partition: str) -> bool:
            column, _, value = partition.partition("=")
            return (
                months is None
                or self.months is None
                or column != self.months.name
                or value in months
            )

        names = self._folder.glob(_VISIBLE_FILE_GLOB)
        paths = [name for name in names if "=" not in name]
        partitions = [name for name in names if "=" in name and should_list(name)]
        pattern = "{" + ",".join(map(escape_glob, partitions)) + "}"
        while partitions:
            names = self._folder.glob(f"{pattern}/{_VISIBLE_FILE_GLOB}")
            partitions = [name for name in names if "=" in basename(name)]
            paths += [name for name in names if "=" not in basename(name)]
            pattern += f"/{_VISIBLE_FILE_GLOB}=*"
        return paths

    def _state(
        self, months: Collection[str] | None = None
    ) -> tuple[JournalEntry, list[DataFile]]:
        entry, files = self._journal.latest(), []
        for path in self._visible_paths(months if entry.schema else None):
            if (match := _DATA_FILE_PATTERN.fullmatch(path)) and int(
                match["version"]
            ) <= entry.version:
                files.append(
                    DataFile(
                        path,
                        match["month"],
                        int(match["version"]),
                        match["kind"] == "distinct",
                    )
                )
            elif self._folder.is_file(path):
                files.append(DataFile(path, None, None, False))
            else:
                raise ValueError(
                    f"{self.uri} holds {path}, which is neither a Parquet file nor a partition"
                )
        return entry, files

    def _take_over(
        self, months: Collection[str] | None = None
    ) -> tuple[JournalEntry, list[DataFile]]:
        """Rewrite any external files as managed files and return the resulting table state."""
        entry, files = self._state(months)
        if not (external_files := [file for file in files if file.version is None]):
            return entry, files
        df = self._scan_to_copy(entry, external_files)
        self._commit(
            self._stage_unshuffled(df),
            df.schema,
            entry,
            [file.path for file in external_files],
        )
        return self._state(months)

    def _check_fit(self, incoming_schema: StructType) -> None:
        entry = self._journal.latest()
        self._check_columns(
            incoming_schema,
            (
                self._schema(entry)
                if entry.schema or not self.exists()
                else self.read().schema
            ),
        )

    def _schema(self, entry: JournalEntry) -> StructType | None:
        return StructType.fromJson(entry.schema) if entry.schema else self.schema

    def _check_columns(self, actual: StructType, expected: StructType | None) -> None:
        if expected is not None and {field.simpleString() for field in actual} != {
            field.simpleString() for field in expected
        }:
            raise ValueError(
                f"cannot add {actual.simpleString()} to {self.uri}, which holds {expected.simpleString()}"
            )

    def _scan(
        self,
        entry: JournalEntry,
        files: Sequence[DataFile],
        months: Collection[str] | None = None,
        whole_folders: bool = False,
    ) -> DataFrame:
        schema, external_dfs = self._schema(entry), []
        external_uris_by_layout = defaultdict(list)
        for file in (file for file in files if file.version is None):
            external_uris_by_layout[tuple(re.findall(r"([^/]+)=", file.path))].append(
                f"{self.uri}/{file.path}"
            )
        for uris in external_uris_by_layout.values():
            df = self.spark.read.options(basePath=self.uri, mergeSchema=True).parquet(
                *uris
            )
            df = df.drop(self.months.name) if self.months else df
            self._check_columns(df.schema, schema := schema or df.schema)
            external_dfs.append(
                df if months is None else df.filter(self.months.value.isin(*months))
            )
        if schema is None:
            raise FileNotFoundError(f"nothing has been written to {self.uri}")

        paths = [
            file.path
            for file in files
            if file.version is not None and (months is None or file.month in months)
        ]
        if self.months and whole_folders and not external_uris_by_layout:
            paths = sorted({path.partition("/")[0] for path in paths})
        read_schema = (
            StructType([*schema]).add(self.months.name, "string")
            if self.months
            else schema
        )
        managed = self.spark.read.schema(read_schema).options(
            **{"basePath": self.uri} if paths else {}
        )
        managed = managed.parquet(*(f"{self.uri}/{path}" for path in paths))
        if months is not None:
            managed = managed.filter(F.col(self.months.name).isin(*months))
        return reduce(
            DataFrame.unionByName,
            external_dfs,
            managed.drop(self.months.name) if self.months else managed,
        )

    def _scan_to_copy(
        self, entry: JournalEntry, files: Sequence[DataFile]
    ) -> DataFrame:
        """Read whole partitions or external files with concurrent writers enabled, so rewriting them avoids a sort."""
        spark = (
            clone_session(self.spark, _CONCURRENT_WRITER_SETTINGS)
            if self.months
            else self.spark
        )
        return ParquetTable(spark, self.uri, self.schema, self.months)._scan(
            entry, files, whole_folders=True
        )

    def _stage_unshuffled(self, df: DataFrame) -> str:
        with self._journal.staging() as staging_dir:
            self._write(df, staging_dir, None)
        return staging_dir

    def _stage(
        self,
        df: DataFrame,
        receipt: IdempotencyKey | None = None,
        split_by: str | None = None,
        bulk: bool = False,
    ) -> str:
        label = sha256(repr(receipt).encode()).hexdigest()[:32] if receipt else "rows"
        if receipt and (existing_dir := self._journal.find_staged(label)):
            return existing_dir
        with self._journal.staging(label) as staging_dir:
            self._write(
                (
                    rebind_with_settings(df, _CONCURRENT_WRITER_SETTINGS)
                    if bulk
                    else self._by_month(df)
                ),
                staging_dir,
                split_by,
            )
        return staging_dir

    def _by_month(self, df: DataFrame) -> DataFrame:
        """Rebalance by month, letting adaptive query execution coalesce small partitions and split skewed ones."""
        if self.months is None:
            return df
        return (
            df.withColumn(*self.months)
            .hint("rebalance", self.months.name)
            .drop(self.months.name)
        )

    def _write(self, df: DataFrame, staging_dir: str, split_by: str | None) -> None:
        partition_cols = [split_by] if split_by else []
        if self.months:
            df = df.withColumn(*self.months)
            partition_cols = [self.months.name, *partition_cols]
        writer = df.write.options(partitionOverwriteMode="static").partitionBy(
            *partition_cols
        )
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True).parquet(
            f"{self.uri}/{staging_dir}"
        )

    def _commit(
        self,
        staging_dir: str,
        schema: StructType,
        previous_entry: JournalEntry,
        replaced_paths: Sequence[str] = (),
        receipt: IdempotencyKey | None = None,
        distinct: bool = False,
    ) -> None:
        prefix = f"v{previous_entry.version + 1}-{'distinct' if distinct else 'rows'}"
        staged_paths = next(
            filter(
                None,
                (
                    self._folder.glob(f"{staging_dir}/{'*=*/' * depth}part-*")
                    for depth in range(3)
                ),
            ),
            [],
        )
        added = {
            path: (
                f"{path.split('/')[1]}/{prefix}-{index}"
                if self.months
                else f"{prefix}-{index}"
            )
            for index, path in enumerate(staged_paths)
        }
        receipts = previous_entry.receipts | dict([receipt] if receipt else [])
        months = sorted(
            {path.split("/")[0].partition("=")[2] for path in added.values()} - {""}
        )
        self._journal.commit(
            JournalEntry(
                previous_entry.version + 1, schema.jsonValue(), receipts, months
            ),
            staging_dir,
            added,
            replaced_paths,
        )
