"""Test benchmark decontamination against a reference edit distance implementation, using synthetic items."""

import random
from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from paxlake.llm import decontamination, queries
from paxlake.llm.corpus import Corpus
from paxlake.llm.decontamination import LeakRules, drop_contaminated, find_leaks
from paxlake.llm.edit_lsh import EditDistanceLSH, substring_edit_distance
from paxlake.sources.scratch import scratch_scope, new_scratch_uri
from tests.llm.corpora import collect_by_id, documents, make_df, random_text

ITEMS_SCHEMA = "item_id long, text string"


def reference_edit_distance(item, text):
    row = [0] * (len(text) + 1)
    for i, item_word in enumerate(item, 1):
        prev_row, row = row, [i]
        for j, text_word in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (text_word != item_word),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


def apply_random_edits(words, num_edits, rng):
    words = list(words)
    for _ in range(num_edits):
        pos, (num_deleted, num_inserted) = rng.randrange(len(words)), rng.choice(
            [(1, 1), (1, 0), (0, 1)]
        )
        words[pos : pos + num_deleted] = random_text(rng.random(), num_inserted).split()
    return " ".join(words)


@given(st.text("abc", min_size=1, max_size=70), st.text("abcd", max_size=90))
def test_bit_vector_edit_distance_matches_reference(item, text):
    assert substring_edit_distance(item, text) == reference_edit_distance(item, text)


def test_embedding_is_robust_to_shifted_input():
    words = np.random.default_rng(0).integers(1, 2**32, size=201, dtype=np.uint32)
    embeddings = EditDistanceLSH.draw(200, 100, np.random.default_rng(1)).embed(
        np.stack([words[:-1], words[1:]])
    )
    assert np.median((embeddings[..., 0] != embeddings[..., 1]).sum(axis=0)) < 20


def test_finds_edited_items_at_target_recall_without_false_positives(spark):
    rng = random.Random(0)
    items = [random_text(length, length).split() for length in range(10, 65, 3)]
    texts, expected = [], {}
    for item_id, words in enumerate(items):
        for num_edits in [
            0,
            1,
            *[len(words) // 5] * 20,
            len(words) // 5 + 2,
            len(words) // 2,
        ]:
            texts.append(
                f"{random_text(rng.random(), 15)} {apply_random_edits(words, num_edits, rng)} {random_text(rng.random(), 15)}"
            )
            if (distance := reference_edit_distance(words, texts[-1].split())) <= len(
                words
            ) // 5:
                expected[len(texts) - 1, item_id] = distance

    leaks_df = find_leaks(
        documents(spark, texts),
        make_df(spark, enumerate(map(" ".join, items)), ITEMS_SCHEMA),
    )
    actual = {
        (row.doc_id, leak.item_id): leak.edits
        for row in leaks_df.collect()
        for leak in row.leaks
    }
    assert actual.items() <= expected.items()
    assert all(pair in actual for pair, distance in expected.items() if distance == 0)
    assert len(actual) >= 0.95 * len(expected)


def test_handles_edge_cases_with_single_and_multiple_blocks(spark):
    question = random_text("question", 20)
    essay = random_text("essay", 200).split()
    items = [
        (1, question),
        (1, question),
        (None, question),
        (2, " ".join(essay)),
        (3, None),
        (4, "?!"),
        (5, "yes"),
    ]
    question_leaks = [(None, 0, 20), (1, 0, 20)]
    cases = [
        (0, f"“{question.upper().replace(' ', ', ')}”", question_leaks),
        (None, f"{random_text(0, 100_000)} {question}", question_leaks),
        (2, " ".join(question.split()[2:]), [(None, 2, 20), (1, 2, 20)]),
        (3, " ".join(essay[140:]), [(2, 0, 50)]),
        (4, " ".join(question.split()[:10]), []),
        (5, " ".join(question.split()[10:]), []),
        (6, "yes", []),
        (6, "yes", []),
        (7, None, []),
        (8, "", []),
    ]
    ids, texts, _ = zip(*cases)
    docs_df = documents(spark, texts, ids)
    benchmark_df = make_df(spark, items, ITEMS_SCHEMA)

    for rules, partitions in ((LeakRules(), 1), (LeakRules(block_bytes=500), 10)):
        actual = find_leaks(
            docs_df.repartition(partitions).sortWithinPartitions("doc_id"),
            benchmark_df,
            rules,
        ).collect()
        assert Counter((row.doc_id, *row.leaks) for row in actual) == Counter(
            (case[0], *case[2]) for case in cases
        )
        clean_df = drop_contaminated(docs_df, benchmark_df, rules)
        assert Counter(clean_df.collect()) == Counter(
            documents(spark, texts[4:], ids[4:]).collect()
        )


def test_splits_long_item_across_blocks_without_materializing_corpus(
    spark, monkeypatch
):
    block_sizes = []
    original_index = decontamination._index

    def index_spy(block, rules):
        block_sizes.append(sum(len(words) for _, words in block))
        return original_index(block, rules)

    monkeypatch.setattr(decontamination, "_index", index_spy)
    book = random_text("book", 6400).split()
    texts = [
        " ".join(book),
        " ".join(book[640:704]),
        *(random_text(seed, 20_000) for seed in range(30)),
    ]
    benchmark_df = make_df(spark, [(7, texts[0])], ITEMS_SCHEMA)
    with scratch_scope(spark):
        actual = find_leaks(
            documents(spark, texts), benchmark_df, LeakRules(block_bytes=10_000)
        ).collect()
        scratch_dir = Path(urlparse(new_scratch_uri(spark, "unused")).path).parent
        stored_bytes = sum(
            path.stat().st_size for path in scratch_dir.rglob("*.parquet")
        )

    assert {row.doc_id: row.leaks for row in actual if row.leaks} == {
        0: [(7, 0, 64)],
        1: [(7, 0, 64)],
    }
    assert len(block_sizes) == 4 and max(block_sizes) < 15_000
    assert 0 < stored_bytes < sum(map(len, texts)) / 20


def test_handles_empty_inputs(spark):
    assert find_leaks(
        documents(spark, ["text"]), make_df(spark, [], ITEMS_SCHEMA)
    ).collect() == [(0, [])]
    assert (
        find_leaks(
            documents(spark, []),
            make_df(spark, [(0, random_text(0, 20))], ITEMS_SCHEMA),
        ).collect()
        == []
    )


def test_query_finds_all_exact_substring_matches(spark, medium_data):
    corpus = Corpus(spark, medium_data)
    items = corpus.benchmark.collect()
    rows_by_id = collect_by_id(queries.benchmark_decontamination(spark, medium_data))
    exact_matches = {
        doc.doc_id: {str(item.item_id) for item in items if item.text in doc.text}
        for doc in corpus.documents.collect()
    }
    assert all(
        item_ids <= set(rows_by_id[doc_id].item_ids.split(","))
        for doc_id, item_ids in exact_matches.items()
    )
    assert (
        0
        < sum(row.contaminated for row in rows_by_id.values())
        <= 1.2 * sum(map(bool, exact_matches.values()))
    )
