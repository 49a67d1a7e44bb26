"""Partition a corpus into small index shards so that all occurrences of a window land in the same shard.

A full-text index of the whole corpus does not fit on one machine, and searching every shard with every text
takes quadratic time. The corpus is therefore partitioned by content:

1. A window's **anchor** is the minimum hash of its fixed-length substrings (a minimizer; Roberts et al.,
   2004). Identical windows have the same anchor, so a window with a unique anchor cannot be a duplicate.
2. Each repeated anchor is assigned a **bucket** (the ``home`` column): one of the text blocks it occurs in.
   Adjacent anchors tend to pick the same bucket, so a copied paragraph stays contiguous.
3. Consecutive windows in the same bucket form a **passage**. Identical passages are deduplicated and counted.
4. A bucket that is still skewed, for example by a common line in many different contexts, has its passages
   repartitioned with the whole window as the anchor.

Hashes are only used for partitioning. The index detects the duplicates, so collisions do not affect correctness.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paxlake.llm.tasks import map_rows, batch_by_size, materialize_and_release_shuffles
from paxlake.llm.text import content_hash, encode_utf8, word_codes

MAX_PASSAGES_PER_BUCKET = 256

Span = tuple[int, int]

_HASH_BASE = 0x9E3779B97F4A7C15
_INVERSE_HASH_BASE = pow(_HASH_BASE, -1, 2**64)
_WINDOW_BATCH_SIZE = 1 << 16
_BLOCK_MASK = (1 << 20) - 1


class TokenUnit(NamedTuple):
    """The unit of window length: how to split bytes into tokens, join them back and encode them as integers."""

    split: Callable[[bytes], Sequence]
    join: Callable[[Sequence], bytes]
    codes: Callable[[Sequence], np.ndarray]


BYTES = TokenUnit(bytes, bytes, lambda body: np.frombuffer(body, np.uint8))
WORDS = TokenUnit(bytes.split, b" ".join, word_codes)


class Passages(NamedTuple):
    """Candidate passages that may contain duplicates. Offsets and sizes are in tokens."""

    distinct: DataFrame  # home, passage, body, size, copies
    placements: DataFrame  # key (content hash of the text), offset, home, passage, size


def extract_candidate_passages(
    docs: DataFrame,
    unit: TokenUnit,
    window_size: int,
    max_per_bucket: int = MAX_PASSAGES_PER_BUCKET,
) -> Passages:
    """Extract passages so that each possibly duplicated ``text`` window is in one, and equal windows share a bucket."""
    if window_size < 1:
        raise ValueError("a window needs at least one symbol")
    half_window = (window_size + 1) // 2
    texts = docs.select(
        content_hash(encode_utf8()).alias("key"),
        encode_utf8().alias("body"),
        F.lit(1).alias("copies"),
    )
    coarse = _partition_passages(
        texts, unit, window_size, anchor_size=half_window, block_size=8 * window_size
    )

    bucket_counts = coarse.distinct.groupBy("home").count()
    skewed_buckets = materialize_and_release_shuffles(
        bucket_counts.filter(F.col("count") > max_per_bucket).select("home"), "crowded"
    )
    if skewed_buckets.isEmpty():
        return coarse
    skewed_passages = coarse.distinct.join(skewed_buckets, "home", "semi").select(
        F.col("passage").alias("key"), "body", "copies"
    )
    fine = _partition_passages(
        skewed_passages,
        unit,
        window_size,
        anchor_size=window_size,
        block_size=half_window,
    )

    inner_placements = fine.placements.toDF(
        "passage", "inner_offset", "inner_home", "inner_passage", "inner_size"
    )
    placements = coarse.placements.join(inner_placements, "passage").select(
        "key",
        F.col("offset") + F.col("inner_offset"),
        "inner_home",
        "inner_passage",
        "inner_size",
    )
    non_skewed = Passages(
        *(df.join(skewed_buckets, "home", "anti").select(df.columns) for df in coarse)
    )
    return Passages(
        non_skewed.distinct.union(fine.distinct),
        non_skewed.placements.union(placements),
    )


def search_shards(
    passages: Passages,
    search_fn: Callable[[list[bytes], list[int]], Iterable[tuple[int, int, int]]],
    shard_size: int,
) -> DataFrame:
    """Search shards of about ``shard_size`` tokens and map matches back to texts as (``key``, ``start``, ``end``).

    ``search_fn`` takes the bodies and copy counts of a shard's passages and returns (passage index, start, end) tuples.
    """

    def search_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        buckets = (list(bucket) for _, bucket in groupby(rows, itemgetter(0)))
        for shard in batch_by_size(
            buckets, lambda bucket: sum(map(itemgetter(3), bucket)), shard_size
        ):
            _, keys, bodies, _, copies = zip(
                *(row for bucket in shard for row in bucket)
            )
            yield from (
                (keys[index], start, end)
                for index, start, end in search_fn(list(bodies), list(copies))
            )

    by_bucket = passages.distinct.repartition("home").sortWithinPartitions("home")
    matches = materialize_and_release_shuffles(
        map_rows(by_bucket, search_partition, "passage binary, start int, end int"),
        "found",
    )
    span_columns = [
        (F.col("offset") + F.col(name)).alias(name) for name in ("start", "end")
    ]
    return passages.placements.join(matches, "passage").select("key", *span_columns)


def join_findings(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Return each document's ``doc_id``, ``body`` and sorted ``findings``, joined on the content hash of its text."""
    texts = docs.select(
        "doc_id", content_hash(encode_utf8()).alias("key"), encode_utf8().alias("body")
    )
    joined = texts.join(
        materialize_and_release_shuffles(
            _collect_by_key(findings, "findings"), "findings"
        ),
        "key",
        "left",
    )
    return joined.select(
        F.col("doc_id").cast("long"),
        "body",
        F.coalesce("findings", F.array()).alias("findings"),
    )


def merge_spans(spans: Iterable[Span]) -> list[Span]:
    """Merge overlapping and adjacent spans. End offsets are exclusive."""
    merged: list[Span] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def split_outside_spans(tokens: Sequence, spans: Sequence[Span]) -> list[Sequence]:
    """Return the non-empty slices of ``tokens`` outside ``spans``, which must already be merged."""
    boundaries = [0, *(boundary for span in spans for boundary in span), len(tokens)]
    return [
        tokens[start:end]
        for start, end in zip(boundaries[::2], boundaries[1::2])
        if start < end
    ]


def _partition_passages(
    texts: DataFrame,
    unit: TokenUnit,
    window_size: int,
    anchor_size: int,
    block_size: int,
) -> Passages:
    """Split texts (``key``, ``body``, ``copies``) into passages, bucketed by blocks of ``block_size`` windows."""

    def extract_anchor_runs(rows: Iterator[tuple]) -> Iterator[tuple]:
        for key, body, copies in rows:
            tokens = unit.split(body)
            for offset in range(0, len(tokens) - window_size + 1, _WINDOW_BATCH_SIZE):
                codes = unit.codes(
                    tokens[offset : offset + _WINDOW_BATCH_SIZE + window_size - 1]
                )
                anchors, starts, run_lengths, is_repeated = _find_anchor_runs(
                    codes, window_size, anchor_size
                )
                yield key, anchors, starts + offset, run_lengths, is_repeated | (
                    copies > 1
                )

    def slice_passages(rows: Iterator[tuple]) -> Iterator[tuple]:
        for key, body, copies, bucketed_runs in rows:
            tokens = unit.split(body)
            for start, end, bucket in _merge_adjacent_runs(
                bucketed_runs, longest=2 * block_size
            ):
                passage = tokens[start : end + window_size - 1]
                yield key, start, bucket, unit.join(passage), len(passage), copies

    runs = map_rows(
        texts,
        extract_anchor_runs,
        "key binary, anchor array<long>, start array<int>, windows array<int>, recurs array<boolean>",
    )
    runs = materialize_and_release_shuffles(
        runs.select(
            "key", F.inline(F.arrays_zip("anchor", "start", "windows", "recurs"))
        ),
        "anchors",
    )

    # Put the text hash in the high bits so that all anchors shared by two texts pick a bucket from the same text.
    block_index = F.floor(F.col("start") / block_size).bitwiseAND(_BLOCK_MASK)
    candidate_bucket = F.xxhash64("key").bitwiseAND(~_BLOCK_MASK).bitwiseOR(block_index)
    anchor_stats = runs.groupBy("anchor").agg(
        F.min(candidate_bucket).alias("home"),
        F.sum(F.col("recurs").cast("int") + 1).alias("sightings"),
    )
    anchor_buckets = materialize_and_release_shuffles(
        anchor_stats.filter("sightings > 1").drop("sightings"), "homes"
    )
    runs_by_text = materialize_and_release_shuffles(
        _collect_by_key(
            runs.join(anchor_buckets, "anchor").select(
                "key", "start", "windows", "home"
            ),
            "runs",
        ),
        "runs",
    )

    schema = "key binary, offset int, home long, body binary, size int, copies long"
    occurrences = materialize_and_release_shuffles(
        map_rows(texts.join(runs_by_text, "key"), slice_passages, schema).withColumn(
            "passage", content_hash("body")
        ),
        "cuts",
    )
    distinct_passages = occurrences.groupBy("home", "passage", "body", "size").agg(
        F.sum("copies").alias("copies")
    )
    return Passages(
        materialize_and_release_shuffles(distinct_passages, "passages"),
        occurrences.select("key", "offset", "home", "passage", "size"),
    )


def _collect_by_key(df: DataFrame, output_column: str) -> DataFrame:
    """Collect one sorted array per text. Duplicate texts add no entries, so its size is bounded by the text length."""
    return df.groupBy("key").agg(
        F.sort_array(F.collect_set(F.struct(*df.drop("key").columns))).alias(
            output_column
        )
    )


def _find_anchor_runs(
    codes: np.ndarray, window_size: int, anchor_size: int
) -> tuple[np.ndarray, ...]:
    """Group consecutive windows by anchor. Return each run's anchor, start, length and whether the anchor repeats in it."""
    hashes = _rolling_hashes(codes, anchor_size)
    hashes_per_window = window_size - anchor_size + 1
    min_hashes, width = hashes, 1
    while width < hashes_per_window:
        step = min(width, hashes_per_window - width)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        width = width + step

    is_boundary = np.ones(len(min_hashes) + 1, bool)
    np.not_equal(min_hashes[1:], min_hashes[:-1], out=is_boundary[1:-1])
    boundaries = np.flatnonzero(is_boundary).astype(np.int32)
    starts = boundaries[:-1]
    is_repeated = (hashes[hashes_per_window - 1 :] == min_hashes) & ~is_boundary[:-1]
    return (
        min_hashes[starts],
        starts,
        boundaries[1:] - starts,
        np.logical_or.reduceat(is_repeated, starts),
    )


def _rolling_hashes(codes: np.ndarray, size: int) -> np.ndarray:
    """Compute a polynomial hash of every ``size`` consecutive codes, using prefix sums modulo 2**64."""
    prefix_sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(
        codes * np.full(len(codes), _HASH_BASE, np.uint64).cumprod(),
        out=prefix_sums[1:],
    )
    window_sums = prefix_sums[size:] - prefix_sums[:-size]
    return (
        window_sums * np.full(len(window_sums), _INVERSE_HASH_BASE, np.uint64).cumprod()
    ).view(np.int64)


def _merge_adjacent_runs(
    runs: list[dict], longest: int
) -> Iterator[tuple[int, int, int]]:
    """Merge adjacent runs in the same bucket into (start, end, bucket) chunks of at most ``longest`` windows."""
    for bucket, group in groupby(runs, itemgetter("home")):
        for start, end in merge_spans(
            (run["start"], run["start"] + run["windows"]) for run in group
        ):
            yield from (
                (chunk_start, min(chunk_start + longest, end), bucket)
                for chunk_start in range(start, end, longest)
            )
