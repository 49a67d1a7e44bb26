"""Test temperature-based source mixing: exponent selection and weighted sampling."""

from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F

from paxlake.llm.mixing import mix_sources, find_mixing_exponent
from tests.llm.corpora import make_df, random_text

SCHEMA = "doc_id long, text string, source string, epoch string"
SIZES = np.array([10.0, 100.0, 10_000.0])
COUNTS = np.array([2.0, 1.0, 1.0])
TOTAL = SIZES @ COUNTS


def weights(exponent):
    unnormalized = np.repeat(SIZES, COUNTS.astype(int)) ** exponent
    return unnormalized / unnormalized.sum()


def make_skewed_rows():
    sources = ["web"] * 600 + ["books"] * 90 + [None] * 30 + [""] * 20
    return [
        (doc_id, random_text(doc_id, 5 + doc_id % 30), source, "old")
        for doc_id, source in enumerate(sources)
    ]


def group_by_source(mixture_df):
    by_source = defaultdict(list)
    for row in sorted(mixture_df.collect(), key=lambda row: row.token_offset):
        by_source[row.source].append(row)
    return by_source


def test_exponent_meets_target_entropy():
    source_weights = weights(
        find_mixing_exponent(SIZES, COUNTS, TOTAL, target_entropy=0.7, max_epochs=1000)
    )
    assert -(source_weights * np.log(source_weights)).sum() == pytest.approx(
        0.7 * np.log(4)
    )


def test_max_epochs_takes_precedence_over_target_entropy():
    source_weights = weights(
        find_mixing_exponent(SIZES, COUNTS, TOTAL, target_entropy=0.99, max_epochs=4)
    )
    assert source_weights[0] * TOTAL / SIZES[0] == pytest.approx(4)


def test_exponent_is_one_when_target_entropy_is_already_met():
    assert (
        find_mixing_exponent(SIZES, COUNTS, TOTAL, target_entropy=0.01, max_epochs=4)
        == 1
    )
    assert (
        find_mixing_exponent(SIZES[:1], np.ones(1), 10, target_entropy=1, max_epochs=4)
        == 1
    )


def test_raises_when_budget_requires_more_than_max_epochs():
    with pytest.raises(ValueError, match="cannot fill"):
        find_mixing_exponent(SIZES, COUNTS, 5 * TOTAL, target_entropy=0.5, max_epochs=4)


def test_each_source_fills_its_token_budget_epoch_by_epoch(spark):
    rows = make_skewed_rows()
    by_source = group_by_source(
        mix_sources(make_df(spark, rows, SCHEMA), token_budget=10_000, block_tokens=100)
    )

    assert sum(
        source_rows[0].weight for source_rows in by_source.values()
    ) == pytest.approx(1)
    for source, source_rows in by_source.items():
        end_offsets = list(accumulate(row.n_tokens for row in source_rows))
        assert [row.token_offset for row in source_rows] == [0, *end_offsets[:-1]]
        assert (
            source_rows[-1].token_offset - 1
            < source_rows[0].weight * 10_000
            < end_offsets[-1] + 1
        )
        assert all(0 <= row.position < 1 for row in source_rows)

        source_doc_ids = sorted(row[0] for row in rows if row[2] == source)
        epochs = [
            [row.doc_id for row in source_rows if row.epoch == epoch]
            for epoch in range(source_rows[-1].epoch + 1)
        ]
        assert len(epochs) <= 4 and all(
            sorted(epoch) == source_doc_ids for epoch in epochs[:-1]
        )
        assert len(set(epochs[-1])) == len(epochs[-1]) and len(
            set(map(tuple, epochs))
        ) == len(epochs)
    assert len(by_source["web"]) < 600 and len(by_source[None]) > 30


def test_mixture_depends_on_seed_but_not_row_order_or_partitioning(spark, request):
    def collect_mixture(rows, partitions, seed):
        docs_df = make_df(spark, rows, SCHEMA, partitions)
        return sorted(
            mix_sources(
                docs_df, columns=["doc_id"], block_tokens=200, seed=seed
            ).collect()
        )

    baseline = collect_mixture(make_skewed_rows(), 1, seed=0)
    assert baseline != collect_mixture(make_skewed_rows(), 1, seed=1)
    request.getfixturevalue("tiny_groups")
    assert baseline == collect_mixture(make_skewed_rows()[::-1], 5, seed=0)


def test_keeps_edge_case_rows_and_drops_blank_text(spark):
    valid_rows = [
        (None, "a b", "web", "old"),
        (1, "c", "web", "old"),
        (1, "c", "web", "old"),
        (2, random_text(0, 50_000), "web", "old"),
    ]
    docs_df = make_df(
        spark, [*valid_rows, (3, None, "web", "old"), (4, " ", "blank", "old")], SCHEMA
    )
    mixture_df = mix_sources(docs_df)
    assert Counter(
        mixture_df.select("doc_id", "text", "epoch", "weight").collect()
    ) == Counter((*row[:2], 0, 1.0) for row in valid_rows)
    assert mixture_df.first()["odd.name"] == "odd.name"


def test_accepts_token_count_column(spark):
    docs_df = make_df(spark, [(7, "a", "web", "old")], SCHEMA)
    assert mix_sources(docs_df, tokens=F.col("doc_id") * 2).first().n_tokens == 14


def test_empty_input_returns_empty_mixture(spark):
    assert mix_sources(make_df(spark, [], SCHEMA)).collect() == []
