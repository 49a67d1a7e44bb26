"""Benchmark decontamination: detect exact and near-duplicate copies of benchmark items in a corpus."""

from __future__ import annotations

import math
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paxlake.llm.edit_lsh import (
    EditDistanceLSH,
    substring_edit_distance,
    walks_for_recall,
)
from paxlake.llm.passages import merge_spans
from paxlake.llm.tasks import map_rows, map_texts, materialize_and_release_shuffles
from paxlake.llm.text import content_hash, plain_words, encode_utf8, word_codes

_MAX_CHUNK_WORDS = 64
_BIGRAM_HASH_BITS = 20
_WINDOW_BATCH_SIZE = 512
_LEAKS_SCHEMA = "array<struct<item_id: long, edits: int, words: int>>"


@dataclass(frozen=True)
class LeakRules:
    """Configuration for leak detection.

    A passage is a leak if its word-level edit distance to an item is at most ``max_edit_share`` of the item's length,
    ignoring case and punctuation. Items over 64 words are split into equal chunks, and a match on any chunk is a leak.
    Items shorter than ``min_item_words`` are skipped because they would match by chance. Exact copies are always
    found; ``target_recall`` is the recall for copies with the maximum allowed number of edits.
    """

    max_edit_share: float = 0.2
    target_recall: float = 0.95
    min_item_words: int = 5
    seed: int = 0
    block_bytes: int = 1_000_000

    def __post_init__(self):
        if not 0 <= self.max_edit_share <= 0.3 or self.min_item_words < 2:
            raise ValueError(
                "items need at least two words, of which at most 30% may be edited"
            )

    def max_edits(self, num_words: int) -> int:
        return int(num_words * self.max_edit_share)


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Return each row's ``doc_id`` and the ``leaks`` of benchmark items (``item_id``, ``text``) found in its ``text``.

    ``leaks`` is a sorted array of ``item_id``, ``edits`` (exact edit distance) and ``words`` (item or chunk length).
    A sliding window of each item length is moved over the text and hashed with random-walk LSH (see
    :mod:`paxlake.llm.edit_lsh`). Windows that collide with an item are verified, so there are no false positives.

    The benchmark is broadcast in blocks of about ``rules.block_bytes``, and the corpus is scanned once per block. The
    corpus is never materialized: each pass stores only its leaks, which are joined back to the texts in the last pass.

    Null and empty texts never match, in either input. Null IDs and duplicate documents are preserved, and duplicate
    benchmark items are deduplicated. Extra columns are ignored.
    """
    return _add_leaks(docs.select("doc_id", "text"), benchmark, rules).select(
        "row.doc_id", "leaks"
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Drop the rows in which :func:`find_leaks` detects a leak, preserving all columns."""
    return (
        _add_leaks(docs, benchmark, rules).filter(F.size("leaks") == 0).select("row.*")
    )


def _add_leaks(docs: DataFrame, benchmark: DataFrame, rules: LeakRules) -> DataFrame:
    *earlier_blocks, last_block = _split_benchmark_blocks(benchmark, rules)
    rows = docs.select(F.struct("*").alias("row"))
    leaks = _search_block(last_block, rules)
    if earlier_blocks:
        rows = rows.withColumn("key", content_hash(encode_utf8("row.text")))
        rows = rows.join(_materialize_leaks(rows, earlier_blocks, rules), "key", "left")
        leaks = F.array_union(F.coalesce("leaks", F.array()), leaks)
    return rows.select("row", F.sort_array(leaks).alias("leaks"))


def _split_benchmark_blocks(benchmark: DataFrame, rules: LeakRules) -> list[DataFrame]:
    """Hash-partition the benchmark into blocks of chunks (``item_id``, normalized ``words``).

    Items are chunked first so that a long item is spread across blocks.
    """

    def chunk_items(rows: Iterator[tuple]) -> Iterator[tuple]:
        for item_id, text in rows:
            if len(words := plain_words(text)) >= rules.min_item_words:
                boundaries = (
                    np.linspace(
                        0, len(words), math.ceil(len(words) / _MAX_CHUNK_WORDS) + 1
                    )
                    .astype(int)
                    .tolist()
                )
                yield from (
                    (item_id, b" ".join(words[start:end]))
                    for start, end in pairwise(boundaries)
                )

    items = benchmark.select(F.col("item_id").cast("long"), encode_utf8().alias("body"))
    chunks = materialize_and_release_shuffles(
        map_rows(items, chunk_items, "item_id long, words binary").distinct(), "parts"
    )
    num_blocks = math.ceil(
        (chunks.agg(F.sum(F.length("words") + 8)).first()[0] or 1) / rules.block_bytes
    )
    return [
        chunks.filter(F.pmod(F.xxhash64("item_id", "words"), num_blocks) == block_id)
        for block_id in range(num_blocks)
    ]


def _materialize_leaks(
    rows: DataFrame, blocks: Sequence[DataFrame], rules: LeakRules
) -> DataFrame:
    """Materialize the ``leaks`` of each contaminated text, by ``key``.

    Runs a separate pass per block so that a task holds only one block in memory.
    """
    leaks_per_block = (
        materialize_and_release_shuffles(
            rows.select("key", F.explode(_search_block(block, rules)).alias("leak")),
            "leaks",
        )
        for block in blocks
    )
    return materialize_and_release_shuffles(
        reduce(DataFrame.union, leaks_per_block)
        .groupBy("key")
        .agg(F.collect_set("leak").alias("leaks")),
        "leaks",
    )


def _search_block(block: DataFrame, rules: LeakRules) -> Column:
    broadcast_index = block.sparkSession.sparkContext.broadcast(
        tuple(_index(block.collect(), rules))
    )
    return map_texts(
        "row.text",
        lambda texts: _ItemIndex(*broadcast_index.value).leaks(texts, rules),
        _LEAKS_SCHEMA,
    )


class _ItemIndex(NamedTuple):
    parts: list[tuple[int | None, list[bytes]]]  # (item ID, words) for each chunk
    tables: dict[
        int, tuple
    ]  # chunk length -> (LSH parameters, sorted hash keys, chunk index of each key)
    pair_lengths: (
        np.ndarray
    )  # bigram hash -> bitmask of the lengths of the chunks containing that bigram

    def leaks(self, texts: list[bytes], rules: LeakRules) -> list[list[tuple]]:
        tokenized = [plain_words(text) for text in texts]
        # Pad after each text so that no window spans two texts and results do not depend on neighbouring rows.
        padding = np.zeros(_MAX_CHUNK_WORDS, np.uint32)
        codes = np.concatenate(
            [segment for words in tokenized for segment in (word_codes(words), padding)]
        )
        text_offsets = list(
            accumulate((len(words) + len(padding) for words in tokenized), initial=0)
        )

        candidate_spans = defaultdict(list)
        for start, chunk_idx in self._collisions(codes, rules):
            text_idx, length = bisect_right(text_offsets, start) - 1, len(
                self.parts[chunk_idx][1]
            )
            offset = start - text_offsets[text_idx]
            margin = 2 * rules.max_edits(length)
            candidate_spans[text_idx, chunk_idx].append(
                (max(offset - margin, 0), offset + length + margin)
            )

        leaks_per_text = [set() for _ in tokenized]
        for (text_idx, chunk_idx), spans in candidate_spans.items():
            item_id, words = self.parts[chunk_idx]
            edits = min(
                substring_edit_distance(words, tokenized[text_idx][start:end])
                for start, end in merge_spans(spans)
            )
            if edits <= rules.max_edits(len(words)):
                leaks_per_text[text_idx].add((item_id, edits, len(words)))
        return list(map(list, leaks_per_text))

    def _collisions(
        self, codes: np.ndarray, rules: LeakRules
    ) -> Iterator[tuple[int, int]]:
        """Yield (window start, chunk index) for each window that shares an LSH key with a chunk."""
        length_masks = self.pair_lengths[_hash_bigrams(codes)]
        positions = np.flatnonzero(length_masks)
        length_masks = length_masks[positions]
        for length, (lsh_params, keys, chunk_indices) in self.tables.items():
            bigram_positions = positions[length_masks & np.uint64(1 << length - 1) != 0]
            starts = _find_candidate_windows(
                bigram_positions, length, rules.max_edits(length)
            )
            starts = starts[codes[starts] != 0]
            for offset in range(0, len(starts), _WINDOW_BATCH_SIZE):
                batch_starts = starts[offset : offset + _WINDOW_BATCH_SIZE]
                probe_keys = EditDistanceLSH(*lsh_params).keys(
                    sliding_window_view(codes, length)[batch_starts]
                )
                left = keys.searchsorted(probe_keys)
                hits = keys.take(left, mode="clip") == probe_keys
                left = left[hits]
                right = keys.searchsorted(probe_keys[hits], "right")
                window_starts = np.repeat(batch_starts[hits.nonzero()[0]], right - left)
                yield from set(
                    zip(
                        window_starts.tolist(),
                        chunk_indices[_concat_ranges(left, right)].tolist(),
                    )
                )


def _index(block: Sequence[tuple], rules: LeakRules) -> _ItemIndex:
    chunks = [(item_id, bytes(words).split()) for item_id, words in block]
    indices_by_length = defaultdict(list)
    for chunk_idx, (_, words) in enumerate(chunks):
        indices_by_length[len(words)].append(chunk_idx)

    index = _ItemIndex(chunks, {}, np.zeros(1 << _BIGRAM_HASH_BITS, np.uint64))
    for length, indices in indices_by_length.items():
        lsh = walks_for_recall(
            length, rules.max_edits(length), rules.target_recall, rules.seed
        )
        codes = np.stack([word_codes(chunks[chunk_idx][1]) for chunk_idx in indices])
        keys = lsh.keys(codes)
        chunk_indices = np.array(indices, np.int32)[keys.nonzero()[0]]
        keys = keys[keys != 0]
        order = np.argsort(keys)
        index.tables[length] = (tuple(lsh), keys[order], chunk_indices[order])
        index.pair_lengths[_hash_bigrams(codes)] |= np.uint64(1 << length - 1)
    return index


def _hash_bigrams(codes: np.ndarray) -> np.ndarray:
    return (codes[..., :-1] * np.uint32(0x9E3779B1) + codes[..., 1:]) >> (
        32 - _BIGRAM_HASH_BITS
    )


def _find_candidate_windows(
    bigram_positions: np.ndarray, length: int, max_edits: int
) -> np.ndarray:
    """Return the start offsets of candidate windows, given the positions of benchmark bigrams in the text.

    This q-gram count filter is lossless: each edit breaks at most two bigrams, so a window missing more than that
    cannot pass verification.
    """
    min_bigrams = length - 1 - 2 * max_edits
    last_positions = bigram_positions[min_bigrams - 1 :]
    min_starts = np.maximum(last_positions - (length - 2), 0)
    max_starts = bigram_positions[: len(last_positions)]
    is_valid = min_starts <= max_starts
    return np.unique(_concat_ranges(min_starts[is_valid], max_starts[is_valid] + 1))


def _concat_ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, end)`` into one array."""
    sizes = ends - starts
    return np.repeat(ends - np.cumsum(sizes), sizes) + np.arange(sizes.sum())
