"""Test WARC round trips, file layout and third-party archives. All pages are synthetic."""

import gzip
import hashlib
import io
import random
import zlib
from base64 import b32encode
from collections import Counter

import pytest
from pyspark.sql import functions as F

from paxlake.llm import warc
from paxlake.llm.warc_format import parse_records
from tests.llm.corpora import make_df, random_text

SCHEMA = "page_id long, url string, html string"
LARGE, SMALL = "é" * 500, "x" * 999
HTML_WITH_WARC_DELIMITERS = (
    "<pre>\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\0</pre>" * 40
)


def build_raw_warc_record(record_type: str, block: bytes, *fields: str) -> bytes:
    header = "\r\n".join(
        [
            "WARC/1.0",
            f"warc-type: {record_type}",
            *fields,
            f"content-length: {len(block)}",
        ]
    )
    return header.encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write(spark, pages, archive_dir):
    return warc.write_archives(
        warc.pages_to_captures(make_df(spark, pages, SCHEMA)), str(archive_dir)
    )


def count_resolved_records(spark, archive_dir):
    records = warc.resolve_revisits(
        warc.read_archives(spark, str(archive_dir))
    ).collect()
    return Counter(
        (row.page_id, row.record_type, row.refers_to, row.payload) for row in records
    )


def test_pages_round_trip_and_large_duplicates_refer_to_highest_id(spark, tmp_path):
    cases = [
        (1, "http://a.example/", LARGE, "revisit", 9),
        (None, "http://a.example/", LARGE, "revisit", 9),
        (9, "http://b.example/\r\nWARC-Type: x", LARGE, "response", None),
        (2, None, SMALL, "response", None),
        (3, "", SMALL, "response", None),
        (4, "http://c.example/ü", None, "response", None),
        (5, "http://c.example/", "", "response", None),
        (6, "http://d.example/", HTML_WITH_WARC_DELIMITERS, "response", None),
        (6, "http://d.example/", HTML_WITH_WARC_DELIMITERS, "revisit", 6),
        (-7, "http://e.example/", random_text(0, 400_000), "response", None),
    ]
    archive_dir = tmp_path / "a folder"
    files_df = write(spark, [case[:3] for case in cases], archive_dir)

    assert sum(file.records for file in files_df.collect()) == len(cases)
    assert count_resolved_records(spark, archive_dir) == Counter(
        (page_id, record_type, refers_to, (html or "").encode())
        for page_id, _, html, record_type, refers_to in cases
    )


def test_writes_one_gzip_member_per_record_and_deduplicates_payloads(spark, tmp_path):
    files_df = write(
        spark,
        [(page_id, f"http://a.example/{page_id}", LARGE) for page_id in range(300)],
        tmp_path,
    )
    filenames = [file.file for file in files_df.collect()]
    assert sorted(path.name for path in tmp_path.iterdir()) == sorted(
        filenames + [f".{name}.crc" for name in filenames]
    )

    members = []
    for name in filenames:
        remaining = (tmp_path / name).read_bytes()
        assert b"WARC-Type: warcinfo" in gzip.decompress(remaining)[:40]
        assert f"WARC-Filename: {name}".encode() in gzip.decompress(remaining)
        while remaining:
            decompressor = zlib.decompressobj(wbits=31)
            members.append(decompressor.decompress(remaining))
            remaining = decompressor.unused_data
    assert all(
        member.startswith(b"WARC/1.1\r\n") and member.endswith(b"\r\n\r\n")
        for member in members
    )
    assert sum(LARGE.encode() in member for member in members) == 1

    records = list(parse_records(io.BytesIO(b"".join(members))))
    (response,) = (record for record in records if record.record_type == "response")
    assert len({record.record_id for record in records}) == 300
    assert {
        (record.original_id, record.original_url)
        for record in records
        if record is not response
    } == {(response.record_id, "http://a.example/299")}


def test_writes_archives_to_hadoop_only_filesystem(spark, tmp_path):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.crawls.link./store", tmp_path.as_uri()
    )
    archive_dir = "viewfs://crawls/store/archives"
    write(
        spark,
        [(1, "http://a.example/", LARGE), (2, "http://b.example/", LARGE)],
        archive_dir,
    )
    payload = LARGE.encode()
    assert count_resolved_records(spark, archive_dir) == Counter(
        [(1, "revisit", 2, payload), (2, "response", None, payload)]
    )


def test_binary_and_large_payloads_round_trip(spark, tmp_path):
    rng = random.Random(0)
    fragments = [b"WARC/1."[:length] for length in range(1, 8)] + [
        b"\0",
        b"\xff",
        b"\r\n",
    ]
    payloads = [
        b"".join(rng.choices(fragments, k=size)) for size in (1, 10, 1000, 100_000)
    ]
    payloads += [
        rng.randbytes(5000),
        bytes(range(256)) * 70_000,
        b"after one of over 16 MiB",
    ]
    rows = [
        (page_id, None, None, b"HTTP/1.1 200 OK\r\n\r\n", payload)
        for page_id, payload in enumerate(payloads)
    ]
    schema = (
        "page_id long, url string, date string, http_headers binary, payload binary"
    )
    warc.write_archives(make_df(spark, rows, schema, partitions=1), str(tmp_path))

    expected = Counter(
        (page_id, "response", None, payload) for page_id, payload in enumerate(payloads)
    )
    assert count_resolved_records(spark, tmp_path) == expected
    decompressed = io.BytesIO(
        b"".join(
            gzip.decompress(path.read_bytes()) for path in tmp_path.glob("*.warc.gz")
        )
    )
    assert Counter(record.payload for record in parse_records(decompressed)) == Counter(
        payloads
    )


def test_failed_job_leaves_no_partial_output_and_can_be_retried(spark, tmp_path):
    pages = [(page_id, "http://a.example/", "x") for page_id in range(30)]
    captures_df = warc.pages_to_captures(make_df(spark, pages, SCHEMA))
    failing_df = captures_df.withColumn(
        "url",
        F.when(F.col("page_id") == 7, F.raise_error("lost")).otherwise(F.col("url")),
    )
    with pytest.raises(Exception, match="lost"):
        warc.write_archives(failing_df, str(tmp_path))
    assert not count_resolved_records(spark, tmp_path)
    assert sum(file.records for file in write(spark, pages, tmp_path).collect()) == len(
        pages
    )


def test_deduplicates_third_party_archives_with_new_record_ids(spark, tmp_path):
    http_response = b"HTTP/1.1 200 OK\r\n\r\n" + LARGE.encode()
    fields = (
        "Content-Type: application/http;",
        " msgtype=response",
        "WARC-Record-ID: <urn:old>",
    )
    (tmp_path / "old").mkdir()
    for name in "ab":
        response = build_raw_warc_record(
            "response",
            http_response,
            f"WARC-Target-URI: http://{name}.example/",
            *fields,
        )
        (tmp_path / "old" / f"{name}.warc").write_bytes(
            build_raw_warc_record("request", b"GET /") + response
        )

    warc.deduplicate_archives(spark, str(tmp_path / "old"), str(tmp_path / "new"))
    assert count_resolved_records(spark, tmp_path / "new") == Counter(
        (None, record_type, None, LARGE.encode())
        for record_type in ("response", "revisit")
    )
    assert (
        warc.read_archives(spark, str(tmp_path / "new"))
        .filter("record_id = '<urn:old>'")
        .isEmpty()
    )


def test_resolves_revisits_with_sha256_or_missing_response_digest(spark, tmp_path):
    sha256_hash = hashlib.sha256(b"first")
    digest_field = "WARC-Payload-Digest:"
    records = [
        build_raw_warc_record(
            "response",
            b"first",
            f"{digest_field} SHA-256:{b32encode(sha256_hash.digest()).decode()}",
        ),
        build_raw_warc_record(
            "revisit", b"", f"{digest_field} sha256:{sha256_hash.hexdigest()}"
        ),
        build_raw_warc_record("response", b"second"),
        build_raw_warc_record(
            "revisit", b"", f"{digest_field} sha1:{hashlib.sha1(b'second').hexdigest()}"
        ),
    ]
    (tmp_path / "a.warc.gz").write_bytes(gzip.compress(b"".join(records)))
    assert count_resolved_records(spark, tmp_path) == Counter(
        (None, record_type, None, payload)
        for record_type in ("response", "revisit")
        for payload in (b"first", b"second")
    )


def test_orphaned_revisit_has_null_payload_and_fails_deduplication(spark, tmp_path):
    (tmp_path / "a.warc").write_bytes(
        build_raw_warc_record("revisit", b"", "WARC-Payload-Digest: sha1:" + "A" * 32)
    )
    assert count_resolved_records(spark, tmp_path) == Counter(
        [(None, "revisit", None, None)]
    )
    with pytest.raises(ValueError, match="no response"):
        warc.deduplicate_archives(spark, str(tmp_path), str(tmp_path / "new"))


def test_rejects_corrupt_archives():
    # Both archives are intentionally corrupt.
    for corrupt_archive in (
        build_raw_warc_record("response", b"x" * 50)[:-20],
        b"<html>",
    ):
        with pytest.raises(ValueError):
            list(parse_records(io.BytesIO(corrupt_archive)))


def test_does_not_overwrite_existing_archives(spark, tmp_path):
    (tmp_path / "a.warc").write_bytes(b"")
    with pytest.raises(FileExistsError):
        write(spark, [(1, "http://a.example/", "x")], tmp_path)


def test_empty_input_writes_no_files(spark, tmp_path):
    assert write(spark, [], tmp_path / "none").isEmpty()
    assert not count_resolved_records(spark, tmp_path / "none")
