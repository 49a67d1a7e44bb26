"""Test byte- and word-level substring deduplication and their indexes against brute-force references."""

import hashlib
import random
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from paxlake.llm import passages, queries
from paxlake.llm.corpus import Corpus
from paxlake.llm.run_length_index import RunLengthIndex
from paxlake.llm.substring_dedup import remove_repeated_words
from paxlake.llm.suffix_array_dedup import remove_repeated_bytes
from paxlake.llm.suffix_automaton import SuffixAutomaton
from tests.llm.corpora import documents, random_text

shards = st.lists(
    st.lists(st.sampled_from(b"\0ab\xff"), max_size=40).map(bytes),
    min_size=1,
    max_size=5,
)


def reference_remove_repeats(sequences, window_size):
    """Yield each sequence's length, maximal removed spans and remaining symbols."""
    window_starts = [range(len(sequence) - window_size + 1) for sequence in sequences]
    counts = Counter(
        sequence[start : start + window_size]
        for sequence, starts in zip(sequences, window_starts)
        for start in starts
    )
    for sequence, starts in zip(sequences, window_starts):
        removed_mask = bytearray(len(sequence) + 1)
        for start in starts:
            if counts[sequence[start : start + window_size]] > 1:
                removed_mask[start : start + window_size] = b"\1" * window_size
        boundaries = [
            pos
            for pos in range(len(removed_mask))
            if removed_mask[pos] != removed_mask[pos - 1]
        ]
        remaining = [
            symbol
            for symbol, is_removed in zip(sequence, removed_mask)
            if not is_removed
        ]
        yield len(sequence), tuple(zip(boundaries[::2], boundaries[1::2])), remaining


def count_occurrences(strings, substring):
    return sum(
        string.startswith(substring, start)
        for string in strings
        for start in range(len(string) + 1)
    )


def make_corpus_with_repeats():
    """Return IDs and texts covering repeats within and across documents, plus edge cases such as nulls."""
    rng = random.Random(1)
    line = random_text("line", 9)
    story = random_text("story", 120).split()
    texts = [
        None,
        "",
        " \n\t",
        "short",
        "a" * 500,
        "ab " * 90,
        "é😀\0" * 30,
        "x y " * 3,
        random_text("long", 16_000),
    ]
    texts += [
        texts[-1][70_000:70_400],
        random_text("twice", 30),
        random_text("twice", 30),
        random_text("self", 20) + " - " + random_text("self", 20),
    ]
    texts += [
        random_text("spaced", 30),
        random_text("spaced", 30).replace(" ", "\x0b\n"),
        random_text("spaced", 30).upper(),
    ]
    texts += [
        f"{random_text(seed, 8, 30)} {line} {random_text(-seed, 8, 30)}"
        for seed in range(1, 40)
    ]
    texts += [
        " ".join(
            random_text(rng.random(), 1) if rng.random() < 0.04 else w for w in story
        )
        for _ in range(30)
    ]
    texts += [random_text(seed, 60, vocabulary=3) for seed in range(10)]
    ids = [None, None, *range(2, len(texts))]
    ids[11], ids[13] = ids[10], ids[12]
    return ids, texts


@given(shards)
def test_run_length_index_returns_longest_repeated_match(strings):
    expected = [
        max(
            (
                size
                for size in range(1, len(string) - start + 1)
                if count_occurrences(strings, string[start : start + size]) > 1
            ),
            default=0,
        )
        for string in strings
        for start in range(len(string) + 1)
    ]
    assert RunLengthIndex(strings).matching_statistics().tolist() == expected


def test_run_length_index_handles_multi_megabyte_shard():
    random_bytes = random.Random(0).randbytes(2_200_000)
    index = RunLengthIndex(
        [
            *(
                random_bytes[offset : offset + 1000]
                for offset in range(0, len(random_bytes), 1000)
            ),
            random_bytes[10:40],
        ]
    )
    assert index.matching_statistics()[10:30].tolist() == list(range(30, 10, -1))


def test_duplicates_add_few_runs_to_index():
    text = random_text(0, 300).encode()
    assert (
        len(RunLengthIndex([text] * 20).first_rows)
        <= len(RunLengthIndex([text]).first_rows) + 20
    )


@given(
    shards, st.lists(st.sampled_from(b"ab\xffz"), max_size=30).map(bytes), st.booleans()
)
def test_suffix_automaton_returns_longest_repeated_match(
    strings, text, duplicate_first
):
    automaton = SuffixAutomaton.of(strings, [1 + duplicate_first] + [1] * len(strings))
    indexed_strings = strings + strings[:duplicate_first]
    for query in (text, *strings):
        expected = [
            max(
                (
                    size
                    for size in range(1, end + 1)
                    if count_occurrences(indexed_strings, query[end - size : end]) > 1
                ),
                default=0,
            )
            for end in range(1, len(query) + 1)
        ]
        assert list(automaton.matching_statistics(query)) == expected


@pytest.mark.parametrize(
    "size, options", [(40, {}), (41, {"shard_bytes": 500, "max_per_home": 2})]
)
def test_remove_repeated_bytes_matches_reference(spark, size, options):
    ids, texts = make_corpus_with_repeats()
    actual = remove_repeated_bytes(
        documents(spark, texts, ids), size, **options
    ).collect()
    expected = reference_remove_repeats([(text or "").encode() for text in texts], size)
    assert Counter(
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.spans)), row.kept)
        for row in actual
    ) == Counter(
        (doc_id, length, spans, bytes(remaining))
        for doc_id, (length, spans, remaining) in zip(ids, expected)
    )


@pytest.mark.parametrize(
    "options",
    [
        {},
        {"broadcast_words": 0, "shard_words": 100},
        {"broadcast_words": 600, "shard_words": 200, "max_per_home": 2},
    ],
    ids=["all broadcast", "none broadcast", "some broadcast, crowded"],
)
def test_remove_repeated_words_matches_reference(spark, options):
    ids, texts = make_corpus_with_repeats()
    actual = remove_repeated_words(
        documents(spark, texts, ids), 10, **options
    ).collect()
    expected = reference_remove_repeats(
        [tuple((text or "").encode().split()) for text in texts], 10
    )
    assert Counter(
        (row.doc_id, row.n_words, tuple(map(tuple, row.spans)), row.kept)
        for row in actual
    ) == Counter(
        (doc_id, length, spans, b" ".join(remaining).decode())
        for doc_id, (length, spans, remaining) in zip(ids, expected)
    )


def test_boilerplate_line_does_not_cause_bucket_skew(spark):
    line = random_text("line", 12)
    docs_df = documents(
        spark,
        [
            f"{random_text(seed, 10)} {line} {random_text(-seed, 10)}"
            for seed in range(1, 3000)
        ],
    )
    bucket_counts_df = (
        passages.extract_candidate_passages(docs_df, passages.WORDS, 10)
        .distinct.groupBy("home")
        .count()
    )
    assert (
        max(bucket["count"] for bucket in bucket_counts_df.collect())
        <= passages.MAX_PASSAGES_PER_BUCKET
    )


@pytest.mark.parametrize("remove", [remove_repeated_bytes, remove_repeated_words])
def test_empty_input_returns_no_rows(spark, remove):
    assert remove(documents(spark, [])).collect() == []


def test_suffix_array_query_matches_reference_on_sample_corpus(spark, small_data):
    ids, texts = zip(
        *Corpus(spark, small_data).documents.select("doc_id", "text").collect()
    )
    expected = [
        (
            doc_id,
            length,
            length - len(remaining),
            len(spans),
            hashlib.sha256(bytes(remaining)).hexdigest(),
        )
        for doc_id, (length, spans, remaining) in zip(
            ids, reference_remove_repeats([text.encode() for text in texts], 200)
        )
    ]
    assert sorted(
        map(tuple, queries.suffix_array_dedup(spark, small_data).collect())
    ) == sorted(expected)
    assert any(row[2] for row in expected)
