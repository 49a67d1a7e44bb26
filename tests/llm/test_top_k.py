"""Test top-k search against a brute-force reference that sorts all scores."""

import math
import random

import pytest
from pyspark.sql import functions as F

from paxlake.llm.top_k import quantize, top_k_search
from tests.llm.corpora import make_df

SCHEMA = "vec_id long, vector array<int>"


def reference_top_k(rows, k):
    valid_rows = [row for row in rows if None not in row]
    for query_idx, (query_id, query) in enumerate(valid_rows):
        if query_id % 3 == 0:
            candidates = valid_rows[:query_idx] + valid_rows[query_idx + 1 :]
            ranked = sorted(
                (-sum(x * y for x, y in zip(query, vector)), vec_id)
                for vec_id, vector in candidates
            )
            yield from (
                (query_id, rank, vec_id, -neg_score)
                for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
            )


def assert_matches_reference(spark, rows, k, block_rows=16):
    result_df = top_k_search(
        make_df(spark, rows, SCHEMA), F.col("vec_id") % 3 == 0, k, block_rows
    )
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "bigint"),
    ]
    assert sorted(map(tuple, result_df.collect())) == sorted(reference_top_k(rows, k))


@pytest.mark.parametrize(
    "largest", [1, 300, 500_000_000], ids=["many ties", "two passes", "beyond doubles"]
)
def test_histograms_locate_kth_score_across_tiles(spark, largest):
    rng = random.Random(largest)
    assert_matches_reference(
        spark,
        [
            (vec_id, [rng.randint(-largest, largest) for _ in range(6)])
            for vec_id in range(-20, 100)
        ],
        k=7,
    )


def test_handles_many_duplicate_vectors(spark):
    assert_matches_reference(
        spark,
        [
            (vec_id, [9, 9] if vec_id < 60 else [vec_id % 7, -vec_id % 5])
            for vec_id in range(180)
        ],
        k=5,
    )


def test_handles_edge_case_rows_and_fewer_than_k_candidates(spark):
    assert_matches_reference(
        spark,
        [
            (3, [1, 2]),
            (3, [1, 2]),
            (3, [5, -9]),
            (6, []),
            (7, [-4]),
            (None, [9, 9]),
            (9, None),
        ],
        k=20,
    )


@pytest.mark.parametrize(
    "rows", [[], [(0, [1])], [(1, [1]), (2, [1])], [(0, []), (3, [])]]
)
def test_handles_empty_and_minimal_inputs(spark, rows):
    assert_matches_reference(spark, rows, k=2)


def test_quantize_rounds_down_and_returns_null_for_invalid_vectors(spark):
    embeddings = [
        [0.5, -0.001, 0.0156],
        [],
        None,
        [1.0, None],
        [math.nan],
        [-math.inf],
        [1e30],
    ]
    embeddings_df = make_df(
        spark, enumerate(embeddings), "vec_id long, embedding array<float>"
    ).orderBy("vec_id")
    assert [
        row[0] for row in embeddings_df.select(quantize("embedding")).collect()
    ] == [[32, -1, 0], [], *[None] * 5]
