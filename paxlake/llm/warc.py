"""Read and write WARC archives with deduplicated payloads, and resolve revisit records to their payloads."""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterator, Sequence
from datetime import UTC, datetime
from itertools import chain, groupby
from operator import itemgetter
from posixpath import basename
from uuid import uuid4

from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paxlake.llm.tasks import map_rows, materialize_and_release_shuffles
from paxlake.llm.text import encode_utf8
from paxlake.llm.warc_format import (
    RECORD_SCHEMA,
    WarcRecord,
    serialize_warcinfo,
    serialize_record,
    parse_records,
)
from paxlake.operators.joins import join_summary
from paxlake.sources.filesystem import Folder, TemporaryFolder

_ARCHIVE_GLOB = "*.{warc,warc.gz}"
_ARCHIVE_NAME_TEMPLATE = "part-{:06d}.warc.gz"
_RECORD_START = b"WARC/1."
_GZIP_MEMBER_LAST_BYTE = b"\0"
_HTML_HEADERS = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_GZIP_LEVEL = 3
_BUFFER_BYTES = 1 << 20


def pages_to_captures(pages: DataFrame) -> DataFrame:
    """Convert pages (``page_id``, ``url``, ``html``) to captures dated now. Null HTML becomes an empty payload."""
    return pages.select(
        F.col("page_id").cast("long"),
        "url",
        F.lit(_utc_now_iso()).alias("date"),
        F.format_string(_HTML_HEADERS, F.length(encode_utf8("html")))
        .cast("binary")
        .alias("http_headers"),
        encode_utf8("html").alias("payload"),
    )


def write_archives(
    captures: DataFrame, uri: str, min_revisit_bytes: int = 1000
) -> DataFrame:
    """Write one record per capture to ``*.warc.gz`` files, and return each ``file`` with its count of ``records``.

    Captures have ``page_id``, ``url``, ``date``, ``http_headers`` and ``payload``; extra columns are ignored.
    Among captures with identical payloads of at least ``min_revisit_bytes``, the one with the largest ``page_id``
    becomes the response and the rest become revisits. Null ids rank lowest, and only one of a set of duplicate rows
    becomes the response. All records get new ids and digests. Null payloads are treated as empty, and empty input
    produces no files.

    Originals are selected using only the headers. Spark's built-in writer produces one file per task on any file
    system the cluster can access. Files are staged and renamed once all are complete, so task retries are safe and
    a job that fails before then leaves no archives. Raises ``FileExistsError`` if the directory already contains
    archives. The returned counts are read lazily from the written files.
    """
    spark = captures.sparkSession
    if Folder(spark, uri).glob(_ARCHIVE_GLOB):
        raise FileExistsError(f"{uri} already holds archives")

    empty_bytes = F.lit(b"")
    captures = captures.select(
        "page_id",
        "url",
        F.coalesce("date", F.lit(_utc_now_iso())).alias("date"),
        F.coalesce("http_headers", empty_bytes).alias("http_headers"),
        F.coalesce("payload", empty_bytes).alias("payload"),
    )
    records = _deduplicate_payloads(
        captures.withColumn("payload_digest", F.sha1("payload")), min_revisit_bytes
    )
    _write_files(records.select(*WarcRecord._fields), uri)
    return (
        _read_gzip_records(spark, uri)
        .groupBy("file")
        .agg(F.count("*").alias("records"))
    )


def read_archives(spark: SparkSession, uri: str) -> DataFrame:
    """Read response and revisit records from a directory of archives. Files are streamed, so they can be any size.

    ``*.warc.gz`` files can be on any file system Spark supports. Spark would split an uncompressed ``*.warc`` file
    mid-record, so tasks open those directly, which requires a file system supported by ``pyarrow.fs``.
    """
    return _read_gzip_records(spark, uri).drop("file")


def resolve_revisits(
    records: DataFrame, inherited: Sequence[str] = ("payload",)
) -> DataFrame:
    """Return all records, filling each revisit's ``inherited`` columns from the response with the same payload digest.

    ``refers_to`` is that response's ``page_id`` (the largest if several match), and is null for responses.
    Unmatched revisits are kept, with nulls in those columns. Digests may use any algorithm. A response without a
    digest falls back to the SHA-1 of its ``payload``, if that column is present.
    """
    responses, revisits = (
        records.filter(F.col("record_type") == record_type)
        for record_type in ("response", "revisit")
    )
    if "payload" in records.columns:
        responses = responses.withColumn(
            "payload_digest", F.coalesce("payload_digest", F.sha1("payload"))
        )
    originals = responses.dropna(subset="payload_digest").groupBy("payload_digest")
    originals = originals.agg(
        F.max(F.struct(F.col("page_id").alias("refers_to"), *inherited)).alias(
            "original"
        )
    )
    resolved = join_summary(
        revisits.drop(*inherited),
        originals.select("payload_digest", "original.*"),
        ["payload_digest"],
        "left",
    )
    return responses.unionByName(resolved, allowMissingColumns=True)


def deduplicate_archives(
    spark: SparkSession, source: str, target: str, min_revisit_bytes: int = 1000
) -> DataFrame:
    """Rewrite archives, e.g. from several crawls, so that each large payload is stored only once across them.

    Raises ``ValueError`` before writing anything if a revisit has no matching response in ``source``.
    """
    captures = materialize_and_release_shuffles(
        resolve_revisits(read_archives(spark, source)), "captures"
    )
    if dangling := captures.filter(F.isnull("payload")).select("record_id").first():
        raise ValueError(
            f"no response in {source} has the payload of the revisit {dangling.record_id}"
        )
    return write_archives(captures, target, min_revisit_bytes)


def _deduplicate_payloads(captures: DataFrame, min_revisit_bytes: int) -> DataFrame:
    # Materialize the headers so that the random ids stay consistent between a response and its revisits.
    large_captures = captures.filter(F.length("payload") >= min_revisit_bytes)
    headers = materialize_and_release_shuffles(
        large_captures.drop("payload").withColumn("record_id", _generate_record_id()),
        "headers",
    )
    digest_groups = headers.groupBy("payload_digest").agg(
        F.max(F.struct("page_id", "url", "date", "record_id", "http_headers")).alias(
            "original"
        ),
        F.count("*").alias("captures"),
    )
    originals = materialize_and_release_shuffles(
        digest_groups.filter("captures > 1").drop("captures"), "originals"
    )

    standalone_captures = captures.join(originals, "payload_digest", "anti").withColumn(
        "record_id", _generate_record_id()
    )
    payloads = join_summary(
        large_captures.select("payload_digest", "payload"),
        originals,
        ["payload_digest"],
    ).distinct()
    responses = standalone_captures.unionByName(
        payloads.select("payload_digest", "payload", "original.*")
    )

    revisits = headers.join(originals, "payload_digest").filter(
        F.col("record_id") != F.col("original.record_id")
    )
    revisits = revisits.select(
        *headers.columns,
        F.lit("revisit").alias("record_type"),
        F.col("original.record_id").alias("original_id"),
        F.col("original.url").alias("original_url"),
        F.col("original.date").alias("original_date"),
    )
    return responses.withColumn("record_type", F.lit("response")).unionByName(
        revisits, allowMissingColumns=True
    )


def _generate_record_id() -> Column:
    return F.format_string("<urn:uuid:%s>", F.uuid())


def _utc_now_iso() -> str:
    return f"{datetime.now(UTC):%Y-%m-%dT%H:%M:%SZ}"


def _write_files(records: DataFrame, uri: str) -> None:
    """Write records to a staging directory as gzip members, then rename the part files into place.

    Spark's text writer passes bytes through unchanged, and its line separator restores each member's last byte.
    """
    spark = records.sparkSession
    members = map_rows(records, _encode_gzip_members, "member binary").select(
        F.col("member").cast("string")
    )
    staging_dir = TemporaryFolder(spark, uri)
    try:
        writer = members.write.option("maxRecordsPerFile", 0)
        writer.text(
            f"{staging_dir.uri}/parts",
            compression="none",
            lineSep=_GZIP_MEMBER_LAST_BYTE.decode(),
        )
        output_dir = Folder(spark, uri)
        parts = output_dir.glob(f"{basename(staging_dir.uri)}/parts/part-*")
        # The first task writes a file even if its partition is empty.
        non_empty_parts = [
            part for index, part in enumerate(parts) if index or output_dir.size(part)
        ]
        output_dir.rename_all(
            {
                part: _ARCHIVE_NAME_TEMPLATE.format(int(basename(part).split("-")[1]))
                for part in non_empty_parts
            }
        )
    finally:
        staging_dir.remove()


def _encode_gzip_members(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Encode a partition as one gzip member per record, so readers can seek to it. Omits each member's last byte."""
    if (first_row := next(rows, None)) is None:
        return
    warcinfo = serialize_warcinfo(
        f"<{uuid4().urn}>",
        _utc_now_iso(),
        _ARCHIVE_NAME_TEMPLATE.format(TaskContext.get().partitionId()),
    )
    for record in chain(
        [warcinfo],
        (serialize_record(WarcRecord(*row)) for row in chain([first_row], rows)),
    ):
        member = gzip.compress(record, _GZIP_LEVEL)
        # A member ends with the high byte of the record size. At 16 MiB or more, append an empty member to end in zero.
        if not member.endswith(_GZIP_MEMBER_LAST_BYTE):
            member += gzip.compress(b"")
        yield (member[:-1],)


def _read_gzip_records(spark: SparkSession, uri: str) -> DataFrame:
    """Read records from gzipped and uncompressed archives, along with their file name.

    Spark never splits a gzip file, so all of its chunks reach a single task in order.
    """
    schema = f"file string, {RECORD_SCHEMA}"
    chunks = spark.read.text(
        uri, lineSep=_RECORD_START.decode(), pathGlobFilter="*.warc.gz"
    )
    gzip_records = map_rows(
        chunks.select("_metadata.file_path", F.col("value").cast("binary")),
        _parse_chunks,
        schema,
    )
    uncompressed_files = (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.warc").load(uri)
    )
    return gzip_records.union(
        map_rows(uncompressed_files.select("_metadata.file_path"), _parse_files, schema)
    )


def _parse_chunks(rows: Iterator[tuple]) -> Iterator[tuple]:
    for uri, chunks in groupby(rows, itemgetter(0)):
        stream = io.BufferedReader(
            _ChunkStream(map(itemgetter(1), chunks)), _BUFFER_BYTES
        )
        yield from ((basename(uri), *record) for record in parse_records(stream))


def _parse_files(rows: Iterator[tuple]) -> Iterator[tuple]:
    for (uri,) in rows:
        fs, path = FileSystem.from_uri(uri)
        with fs.open_input_stream(path) as stream:
            yield from (
                (basename(uri), *record)
                for record in parse_records(io.BufferedReader(stream, _BUFFER_BYTES))
            )


class _ChunkStream(io.RawIOBase):
    """Reassembles a file from chunks split on the record start marker, which can also occur inside a payload."""

    def __init__(self, chunks: Iterator[bytes]):
        self._pieces = chunks
        self._rest = memoryview(next(chunks))

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        if not self._rest and (chunk := next(self._pieces, None)) is not None:
            self._rest = memoryview(_RECORD_START + chunk)
        size = min(len(buffer), len(self._rest))
        buffer[:size], self._rest = self._rest[:size], self._rest[size:]
        return size
