"""Exact top-k inner product search that finds each query's k-th score by histogram refinement.

Queries and candidates are split into blocks, and each tile (a query block paired with a candidate block) is scored
by matrix multiplication. Only histogram counts are shuffled, not the score matrices. Summed over all tiles, the counts
identify the bin containing a query's k-th score, and the next pass subdivides only that bin. Once the bin narrows to
a single value, a final pass selects the candidates that score at or above it.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paxlake.llm.tasks import materialize_and_release_shuffles
from paxlake.operators.skew import get_shuffle_partitions

_BIN_BITS = 8
_NUM_BINS = 1 << _BIN_BITS
_MAX_SQUARED_NORM = 2.0**61
_BLOCK_COMPONENTS = 1 << 20
_QUERY_BATCH_SIZE = 128


def quantize(embedding: Column | str, scale: int = 64) -> Column:
    """Quantize a vector to the integers ``floor(scale * x)``.

    Returns null if the vector is null, has a null or non-finite component, or has a norm so large (above about
    1.5e9 after scaling) that its inner products could overflow a long.
    """
    scaled = F.transform(embedding, lambda component: component.cast("double") * scale)
    return F.when(
        _squared_norm(scaled) < _MAX_SQUARED_NORM,
        F.transform(scaled, lambda x: F.floor(x).cast("int")),
    )


def top_k_search(
    vectors: DataFrame, is_query: Column, k: int = 20, block_rows: int = 4096
) -> DataFrame:
    """For each row matching ``is_query``, find the ``k`` other rows whose integer ``vector`` has the top inner product.

    Returns ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``. Ties are broken by the smaller ``vec_id``, and
    a query with fewer than ``k`` candidates returns all of them. Rows with a null ``vec_id`` or vector are excluded.
    Shorter vectors, including empty ones, are zero-padded. Duplicate rows are separate queries and candidates for
    each other. Extra columns are ignored. Vector norms must not exceed the limit enforced by :func:`quantize`.
    """
    if k < 1:
        raise ValueError("k must be positive")
    df = vectors.select(
        F.col("vec_id").cast("long"), "vector", is_query.alias("is_query")
    )
    # Materialize so that the generated row ids stay stable across tasks and repeated reads.
    df = materialize_and_release_shuffles(
        df.withColumn("row", F.monotonically_increasing_id()), "vectors"
    ).dropna(subset=["vec_id", "vector"])
    num_rows, num_queries, width, max_squared_norm = df.agg(
        F.count("*"),
        F.count_if("is_query"),
        F.max(F.size("vector")),
        F.max(_squared_norm(F.col("vector"))),
    ).first()
    if num_rows < 2 or not num_queries:
        return vectors.sparkSession.createDataFrame(
            [], "query_id long, rank int, vec_id long, score long"
        )

    k = min(k, num_rows - 1)
    block_rows = max(1, min(block_rows, _BLOCK_COMPONENTS // max(width, 1)))
    grid = {
        "query_block": math.ceil(num_queries / block_rows),
        "candidate_block": math.ceil(num_rows / block_rows),
    }
    candidates = materialize_and_release_shuffles(
        _group_into_blocks(df.drop("is_query"), "candidate_block", grid, "candidates"),
        "candidates",
    )

    # Inner products are bounded by the largest squared norm, and doubles represent integers below 2**53 exactly.
    remaining_bits = math.ceil(max_squared_norm * 1.001).bit_length() + 1
    number_type = np.float64 if remaining_bits <= 53 else np.int64
    queries = (
        df.filter("is_query")
        .drop("is_query")
        .withColumn("floor", F.lit(-(1 << remaining_bits - 1)).cast("long"))
    )

    def scan_tiles(reduce: Callable, schema: str) -> DataFrame:
        tiles = _replicate_blocks(
            _group_into_blocks(queries, "query_block", grid, "queries"), grid
        ).join(_replicate_blocks(candidates, grid), [*grid])
        return tiles.mapInArrow(
            partial(_score_tiles, width, number_type, reduce), schema
        )

    while remaining_bits:
        remaining_bits = max(remaining_bits - _BIN_BITS, 0)
        bin_counts = scan_tiles(
            partial(_build_score_histograms, k, remaining_bits),
            "row long, bin long, count long",
        )
        new_floor = F.col("floor") + F.shiftleft("bin", remaining_bits)
        queries = materialize_and_release_shuffles(
            queries.join(_find_kth_bins(bin_counts, k), "row")
            .withColumn("floor", new_floor)
            .drop("bin"),
            "queries",
        )

    hits = scan_tiles(
        partial(_select_top_candidates, k),
        "row long, query_id long, vec_id long, score long",
    )
    rank = F.row_number().over(
        Window.partitionBy("row").orderBy(F.desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _squared_norm(vector: Column) -> Column:
    return F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + F.pow(x, 2))


def _group_into_blocks(
    df: DataFrame, axis: str, grid: dict[str, int], output_col: str
) -> DataFrame:
    block_id = F.pmod(F.xxhash64("row"), grid[axis]).cast("int")
    return df.groupBy(block_id.alias(axis)).agg(
        F.collect_list(F.struct(*df.columns)).alias(output_col)
    )


def _replicate_blocks(blocks: DataFrame, grid: dict[str, int]) -> DataFrame:
    """Replicate each block once per tile. Tiles are small but compute-heavy, so partitions must not be coalesced."""
    (other_axis,) = grid.keys() - blocks.columns
    replicated = blocks.withColumn(
        other_axis, F.explode(F.sequence(F.lit(0), F.lit(grid[other_axis] - 1)))
    )
    return replicated.repartition(
        min(math.prod(grid.values()), get_shuffle_partitions(blocks)), *grid
    ).hint("merge")


def _find_kth_bins(bin_counts: DataFrame, k: int) -> DataFrame:
    """For each query ``row``, return the highest ``bin`` with at least ``k`` scores in or above it."""
    histograms = bin_counts.groupBy("row", "bin").agg(F.sum("count").alias("count"))
    cumulative_count = F.sum("count").over(
        Window.partitionBy("row").orderBy(F.desc("bin"))
    )
    eligible_bins = histograms.withColumn("reached", cumulative_count).filter(
        F.col("reached") >= k
    )
    return eligible_bins.groupBy("row").agg(F.max("bin").alias("bin"))


def _score_tiles(
    width: int, number_type: type, reduce: Callable, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Score each tile in batches of queries, passing ``reduce`` the scores minus their query's ``floor``."""
    for batch in batches:
        for query_block, candidate_block in zip(batch["queries"], batch["candidates"]):
            candidates = _unpack_block(
                candidate_block.values.sort(by="vec_id"), width, number_type
            )
            for start in range(0, len(query_block), _QUERY_BATCH_SIZE):
                queries = _unpack_block(
                    query_block.values.slice(start, _QUERY_BATCH_SIZE),
                    width,
                    number_type,
                )
                excess = (queries["vector"] @ candidates["vector"].T).astype(
                    np.int64
                ) - queries["floor"][:, None]
                excess[queries["row"][:, None] == candidates["row"]] = -1
                yield pa.record_batch(reduce(queries, candidates, excess))


def _unpack_block(
    block: pa.StructArray, width: int, number_type: type
) -> dict[str, np.ndarray]:
    vectors = block.field("vector")
    matrix = np.zeros((len(block), width), number_type)
    matrix[np.arange(width) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten().to_numpy()
    )
    return {
        name: block.field(name).to_numpy()
        for name in block.type.names
        if name != "vector"
    } | {"vector": matrix}


def _build_score_histograms(
    k: int, bin_bits: int, queries: dict, candidates: dict, excess: np.ndarray
) -> dict:
    """Build each query's score histogram, using extra underflow and overflow bins.

    Bins below the tile's local top k cannot affect the result and are dropped.
    """
    flat_bins = np.clip(excess >> bin_bits, -1, _NUM_BINS) + (
        1 + (_NUM_BINS + 2) * np.arange(len(excess))[:, None]
    )
    counts = np.bincount(
        flat_bins.ravel(), minlength=len(excess) * (_NUM_BINS + 2)
    ).reshape(len(excess), -1)[:, 1:]
    counts_above = counts.sum(axis=1, keepdims=True) - counts.cumsum(axis=1)
    query_idx, bin_idx = np.nonzero((counts > 0) & (counts_above < k))
    return {
        "row": queries["row"][query_idx],
        "bin": bin_idx,
        "count": counts[query_idx, bin_idx],
    }


def _select_top_candidates(
    k: int, queries: dict, candidates: dict, excess: np.ndarray
) -> dict:
    """Select candidates above the k-th score, plus the first k that tie with it. Candidates must be sorted by id."""
    ties = excess == 0
    query_idx, candidate_idx = np.nonzero(
        (excess > 0) | ties & (ties.cumsum(axis=1, dtype=np.int32) <= k)
    )
    return {
        "row": queries["row"][query_idx],
        "query_id": queries["vec_id"][query_idx],
        "vec_id": candidates["vec_id"][candidate_idx],
        "score": excess[query_idx, candidate_idx] + queries["floor"][query_idx],
    }
