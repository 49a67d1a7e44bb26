"""Test SimHash near-duplicate grouping against a brute-force all-pairs comparison."""

import random
import re
from collections import Counter

import pytest
from xxhash import xxh64_intdigest

from paxlake.llm import queries
from paxlake.llm.corpus import Corpus
from paxlake.llm.hamming_join import find_spanning_edges
from paxlake.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from paxlake.llm.tasks import materialize_and_release_shuffles
from tests.llm.corpora import documents, make_df, random_text

ALL_BITS = 2**64 - 1


def plain_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hash_counts = Counter(xxh64_intdigest(shingle.encode(), 42) for shingle in shingles)
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(n for h, n in hash_counts.items() if h >> bit & 1) > len(shingles)
    )


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components |= dict.fromkeys(components[b], components[a])
    return {node: min(members) for node, members in components.items()}


def find_near_duplicate_pairs(fingerprints: dict, max_distance):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if a < b
        and ((fingerprints[a] ^ fingerprints[b]) & ALL_BITS).bit_count() <= max_distance
    ]


@pytest.mark.parametrize(
    "distance, max_node_size", [(0, 8192), (1, 8192), (2, 8192), (2, 1), (3, 40)]
)
def test_trie_join_components_match_all_pairs_reference(spark, distance, max_node_size):
    rng = random.Random(distance)
    fingerprints = [
        0,
        ALL_BITS,
        1 << 63,
        *(rng.getrandbits(64) for _ in range(150)),
        *range(0, 900, 7),
    ]
    for _ in range(600):
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        )
    signed = {value - (value >> 63 << 64) for value in fingerprints}

    edges = find_spanning_edges(
        make_df(spark, zip(signed), "fingerprint long"), distance, max_node_size
    ).collect()
    assert reference_connected_components(
        signed, edges
    ) == reference_connected_components(
        signed, find_near_duplicate_pairs(dict(zip(signed, signed)), distance)
    )


def test_dense_cluster_yields_few_edges(spark):
    edges = find_spanning_edges(
        make_df(spark, zip(range(4096)), "fingerprint long"), 2
    ).collect()
    assert set(reference_connected_components(range(4096), edges).values()) == {0}
    assert len(edges) < 2 * 4096


def test_assigns_fingerprints_and_groups_to_edge_case_rows(spark):
    story = random_text(1, 3000)
    rows = [
        (5, None),
        (3, ""),
        (None, " \t"),
        (7, "One"),
        (8, "oNE\n"),
        (9, "É two"),
        (10, "é two"),
        (None, "no id"),
    ]
    rows += [
        (12, story),
        (12, story),
        (11, story + " more"),
        (13, random_text(2, 70_000, vocabulary=12)),
    ]
    expected_components = [3, 3, 3, 7, 7, 9, 10, None, 11, 11, 11, 13]
    ids, texts = zip(*rows)

    actual = find_near_duplicate_groups(documents(spark, texts, ids)).collect()
    assert Counter(
        (row.doc_id, row.fingerprint & ALL_BITS, row.component_id) for row in actual
    ) == Counter(zip(ids, map(plain_simhash, texts), expected_components))


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_deduplication_keeps_one_row_per_group(spark, settings, broadcast_limit):
    settings({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    story = random_text(1, 3000)
    rows = [
        (2, story),
        (2, story),
        (None, story),
        (4, story + " more"),
        (2, "same id"),
        (None, "no id"),
        (6, None),
        (7, ""),
    ]
    ids, texts = zip(*rows)
    docs_df = documents(spark, texts, ids)

    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert Counter(row[:2] for row in deduped_df.collect()) == Counter(
        [(2, story), (2, "same id"), (None, "no id"), (6, None)]
    )


def test_dropping_few_duplicates_does_not_shuffle_text(spark):
    deduped_df = drop_near_duplicates(
        materialize_and_release_shuffles(
            documents(spark, [random_text(seed % 20, 50) for seed in range(25)]),
            "documents",
        )
    )
    assert (
        "Exchange hashpartitioning"
        not in deduped_df._jdf.queryExecution().executedPlan().toString()
    )
    assert sorted(row.doc_id for row in deduped_df.collect()) == list(range(20))


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []


def test_query_matches_reference_on_sample_corpus(spark, small_data):
    fingerprints = {
        row.doc_id: plain_simhash(row.text)
        for row in Corpus(spark, small_data).documents.collect()
    }
    components = reference_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, 2)
    )
    expected = [
        (doc_id, f"{value:016x}", components[doc_id])
        for doc_id, value in fingerprints.items()
    ]
    assert sorted(
        map(tuple, queries.simhash_near_dedup(spark, small_data).collect())
    ) == sorted(expected)
