"""Remove long word sequences duplicated anywhere in a corpus, using a suffix automaton per reference shard."""

from __future__ import annotations

import pickle
from collections.abc import Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paxlake.llm import passages
from paxlake.llm.passages import Passages, Span, split_outside_spans, merge_spans
from paxlake.llm.suffix_automaton import SuffixAutomaton
from paxlake.llm.tasks import map_rows


def remove_repeated_words(
    docs: DataFrame,
    min_words: int = 35,
    shard_words: int = 25_000,
    broadcast_words: int = 150_000,
    max_per_home: int = passages.MAX_PASSAGES_PER_BUCKET,
) -> DataFrame:
    """Remove every word that is part of a sequence of ``min_words`` words occurring more than once in the corpus.

    The reference set is the corpus's own candidate passages (see :mod:`paxlake.llm.passages`). Automata for the
    most duplicated shards are broadcast, up to ``broadcast_words`` words at about 400 bytes of memory per word,
    and documents are streamed through them. The reference set grows with the corpus, so beyond that limit passages
    are shuffled to the task that builds their automaton instead. Both strategies give the same exact result.

    Returns one row per input row: ``doc_id``, ``n_words``, the merged ``spans`` removed (``start`` and exclusive
    ``end``, in words) and the ``kept`` words, joined by single spaces. Words are split on ASCII whitespace and
    compared without normalisation. All occurrences are removed, including repeats within one document.

    A null text has no words, and a text shorter than ``min_words`` keeps all its words. Duplicate rows count as
    repeats. Ids are passed through, even if null or duplicated, and other columns are ignored.
    """
    candidates = passages.extract_candidate_passages(
        docs, passages.WORDS, min_words, max_per_home
    )
    hot_buckets = F.broadcast(
        _select_hot_buckets(
            candidates.distinct, broadcast_words, shard_words, min_words
        )
    )
    broadcast_tables = _broadcast_automata(
        candidates.distinct.join(hot_buckets, "home")
    )

    cold_passages = Passages(
        candidates.distinct.join(hot_buckets, "home", "anti"), candidates.placements
    )
    cold_matches = passages.search_shards(
        cold_passages, partial(_search_shard, min_words), shard_words
    )
    hot_spans = candidates.placements.join(hot_buckets, "home").select(
        "key",
        F.col("offset").alias("start"),
        (F.col("offset") + F.col("size")).alias("end"),
        "shard",
    )

    def remove_spans(rows: Iterator[tuple]) -> Iterator[tuple]:
        automata = {
            shard: SuffixAutomaton(*tables)
            for shard, tables in broadcast_tables.value.items()
        }
        for doc_id, body, findings in rows:
            words, matches = body.split(), []
            for start, end, shard in map(dict.values, findings):
                if shard is None:
                    matches.append((start, end))
                else:
                    matches += _find_maximal_matches(
                        automata[shard], words[start:end], min_words, start
                    )
            spans = merge_spans(matches)
            yield doc_id, len(words), spans, b" ".join(
                map(b" ".join, split_outside_spans(words, spans))
            )

    deduplicated = map_rows(
        passages.join_findings(
            docs, cold_matches.unionByName(hot_spans, allowMissingColumns=True)
        ),
        remove_spans,
        "doc_id long, n_words long, spans array<struct<start: long, end: long>>, kept binary",
    )
    return deduplicated.withColumn("kept", F.col("kept").cast("string"))


def _select_hot_buckets(
    distinct_passages: DataFrame, max_words: int, shard_words: int, min_words: int
) -> DataFrame:
    """Select the most duplicated buckets that together fit in ``max_words``, and assign each a ``shard`` number."""
    bucket_stats = distinct_passages.groupBy("home").agg(
        F.sum("size").alias("size"), F.sum("copies").alias("copies")
    )
    shard_by_bucket, total_words = {}, 0
    for bucket, size, _ in bucket_stats.orderBy(F.desc("copies"), "home").take(
        max_words // min_words
    ):
        if total_words + size <= max_words:
            shard_by_bucket[bucket] = total_words // shard_words
            total_words += size
    columns = {
        "home": pa.array(shard_by_bucket.keys(), pa.int64()),
        "shard": pa.array(shard_by_bucket.values(), pa.int32()),
    }
    return distinct_passages.sparkSession.createDataFrame(pa.table(columns))


def _broadcast_automata(sharded_passages: DataFrame) -> Broadcast:
    """Build one automaton per ``shard`` on the executors, then collect and broadcast their tables."""

    def build_automata(rows: Iterator[tuple]) -> Iterator[tuple]:
        for shard, shard_passages in rows:
            bodies, copies = zip(*map(dict.values, shard_passages))
            yield shard, pickle.dumps(
                tuple(SuffixAutomaton.of(map(bytes.split, bodies), copies))
            )

    shards = sharded_passages.groupBy("shard").agg(
        F.collect_list(F.struct("body", "copies")).alias("members")
    )
    pickled_automata = map_rows(
        shards, build_automata, "shard int, tables binary"
    ).collect()
    return sharded_passages.sparkSession.sparkContext.broadcast(
        {shard: pickle.loads(tables) for shard, tables in pickled_automata}
    )


def _search_shard(
    min_words: int, bodies: list[bytes], copies: list[int]
) -> Iterator[tuple[int, int, int]]:
    sequences = [body.split() for body in bodies]
    automaton = SuffixAutomaton.of(sequences, copies)
    for index, words in enumerate(sequences):
        yield from (
            (index, *span)
            for span in _find_maximal_matches(automaton, words, min_words)
        )


def _find_maximal_matches(
    automaton: SuffixAutomaton, words: Sequence[bytes], min_words: int, offset: int = 0
) -> list[Span]:
    """Return the merged spans of matches of at least ``min_words``, where ``words`` starts at ``offset`` in its text."""
    match_lengths = enumerate(automaton.matching_statistics(words), offset + 1)
    return merge_spans(
        {
            end - length: end for end, length in match_lengths if length >= min_words
        }.items()
    )
