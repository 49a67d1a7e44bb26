"""Remove long byte substrings duplicated anywhere in a corpus, using a run-length index per shard."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from paxlake.llm import passages
from paxlake.llm.passages import split_outside_spans, merge_spans
from paxlake.llm.run_length_index import RunLengthIndex
from paxlake.llm.tasks import map_rows


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = 200,
    shard_bytes: int = 300_000,
    max_per_home: int = passages.MAX_PASSAGES_PER_BUCKET,
) -> DataFrame:
    """Remove every byte that is part of a substring of ``min_bytes`` bytes occurring more than once in the corpus.

    Returns one row per input row: ``doc_id``, ``n_bytes``, the merged ``spans`` removed (``start`` and exclusive
    ``end``) and the ``kept`` bytes, which may split a multi-byte character. All occurrences are removed, including
    overlapping ones and repeats within one document. Matches never cross document boundaries. The result is exact
    regardless of shard or bucket size (see :mod:`paxlake.llm.passages`).

    A null text is treated as empty, and a text shorter than ``min_bytes`` is unchanged. Duplicate rows count as
    repeats. Ids are passed through, even if null or duplicated, and other columns are ignored.
    """

    def remove_spans(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, body, matches in rows:
            spans = merge_spans((match["start"], match["end"]) for match in matches)
            yield doc_id, len(body), spans, b"".join(split_outside_spans(body, spans))

    candidates = passages.extract_candidate_passages(
        docs, passages.BYTES, min_bytes, max_per_home
    )
    matches = passages.search_shards(
        candidates, partial(_find_repeated_spans, min_bytes), shard_bytes
    )
    return map_rows(
        passages.join_findings(docs, matches),
        remove_spans,
        "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary",
    )


def _find_repeated_spans(
    min_bytes: int, bodies: list[bytes], copies: list[int]
) -> Iterator[tuple[int, int, int]]:
    """Find the passage spans that repeat within a shard. Indexing a duplicated passage twice covers any copy count."""
    index = RunLengthIndex(
        bodies + [body for body, count in zip(bodies, copies) if count > 1]
    )
    is_match_start = (
        index.matching_statistics()[: index.ends[len(bodies) - 1] + 1] >= min_bytes
    )
    range_starts, range_ends = (
        np.flatnonzero(np.diff(is_match_start, prepend=False)).reshape(-1, 2).T
    )
    passage_indices = index.ends.searchsorted(range_starts)
    offsets = (index.ends - index.lengths)[passage_indices]
    return zip(
        passage_indices.tolist(),
        (range_starts - offsets).tolist(),
        (range_ends - offsets + min_bytes - 1).tolist(),
    )
