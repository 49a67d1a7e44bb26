"""Hamming-distance similarity join for 64-bit fingerprints, implemented as a self-join of their binary trie.

Trie nodes are traversed in pairs. Each pair tracks the Hamming distance between its two prefixes and is pruned
once that exceeds the budget. Spark joins expand the top of the trie one byte at a time until both nodes of a pair
are small; a single task then traverses the pair bit by bit. This handles skew, since a dense cluster of
fingerprints is split further before it is assigned to tasks.

Nearly all work is in the upper levels, where the trie is full, so a tighter budget applies there. By the pigeonhole
principle, one half of two fingerprints has at most half of their differing bits, so two tries are built, one with
each half as the prefix.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paxlake.llm.tasks import materialize_and_release_shuffles
from paxlake.operators.joins import join_null_safe, filter_by_keys

_BITS, _HALF, _STRIDE = 64, 32, 8
_SUBTRIE_BATCH_SIZE = 32
_NODE_PAIR_BATCH_SIZE = 1 << 17


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, max_node_size: int = 8192
) -> DataFrame:
    """Return edges (``a``, ``b``) that span each cluster of distinct ``fingerprint`` values.

    The edges have the same connected components as the graph of all pairs within Hamming distance ``max_distance``.
    Each task reduces its matches to one edge per fingerprint, which avoids emitting every pair in a cluster.
    """
    if not 0 <= max_distance < _BITS:
        raise ValueError(f"the distance must lie between 0 and {_BITS - 1}")
    fingerprint = F.col("fingerprint")
    keys = fingerprints.select(
        F.posexplode(F.array(fingerprint, _swap_halves(fingerprint))).alias(
            "trie", "key"
        )
    )
    root = F.lit(0).cast("long")
    frontier = fingerprints.sparkSession.range(2, numPartitions=1).select(
        F.col("id").cast("int").alias("trie"),
        root.alias("a"),
        root.alias("b"),
        F.lit(0).alias("errors"),
    )

    subtrie_pair_dfs = []
    for depth in range(_STRIDE, _BITS + 1, _STRIDE):
        keys_with_node = keys.withColumn("node", _key_prefix("key", depth))
        nodes = materialize_and_release_shuffles(
            keys_with_node.groupBy("trie", "node").agg(
                (F.count("*") > max_node_size).alias("is_large")
            ),
            "nodes",
        )
        pairs = materialize_and_release_shuffles(
            _expand_frontier(frontier, nodes, depth, max_distance), "pairs"
        )

        small_node_keys = join_null_safe(
            keys_with_node, nodes.filter("is_large"), ["trie", "node"], "anti"
        )
        subtries = small_node_keys.groupBy("trie", "node").agg(F.collect_list("key"))
        small_pairs = pairs.filter("NOT is_large").withColumn("depth", F.lit(depth))
        for side in ("a", "b"):
            small_pairs = small_pairs.join(
                subtries.toDF("trie", side, f"keys_{side}"), ["trie", side]
            )
        subtrie_pair_dfs.append(
            small_pairs.select("trie", "depth", "errors", "keys_a", "keys_b")
        )

        frontier = pairs.filter("is_large").drop("is_large")
        if frontier.isEmpty():
            break
        frontier_nodes = frontier.select(
            "trie", F.explode(F.array("a", "b")).alias("node")
        )
        keys = materialize_and_release_shuffles(
            filter_by_keys(keys_with_node, frontier_nodes, ["trie", "node"]).drop(
                "node"
            ),
            "keys",
        )

    return reduce(DataFrame.union, subtrie_pair_dfs).mapInArrow(
        partial(_join_subtries, max_distance), "a long, b long"
    )


def _swap_halves(key: Column) -> Column:
    return F.shiftleft(key, _HALF).bitwiseOR(F.shiftrightunsigned(key, _HALF))


def _key_prefix(key_col: str, depth: int) -> Column:
    """Mask a key to its leading ``depth`` bits, which identify its trie node at that depth."""
    return F.col(key_col).bitwiseAND(
        F.lit(-(1 << _BITS - depth) if depth else 0).cast("long")
    )


def _distance_budget(trie: int, depth: int, max_distance: int) -> int:
    """Return the maximum prefix distance at ``depth``. Matches pruned early in one trie are found in the other."""
    return (max_distance - trie) // 2 if depth <= _HALF else max_distance


def _expand_frontier(
    frontier: DataFrame, nodes: DataFrame, depth: int, max_distance: int
) -> DataFrame:
    """Expand the frontier by one stride, keeping the node pairs that stay within the distance budget."""
    budget = F.lit([_distance_budget(trie, depth, max_distance) for trie in (0, 1)])[
        F.col("trie")
    ]
    flip_masks = [
        mask for mask in range(1 << _STRIDE) if mask.bit_count() <= max_distance
    ]
    children = nodes.select(
        "trie", _key_prefix("node", depth - _STRIDE).alias("a"), "node", "is_large"
    )
    candidates = frontier.join(children, ["trie", "a"]).withColumn(
        "flip", F.explode(F.lit(flip_masks).cast("array<long>"))
    )

    node_b = (
        F.col("node")
        .bitwiseXOR(F.col("a"))
        .bitwiseXOR(F.col("b"))
        .bitwiseXOR(F.shiftleft("flip", _BITS - depth))
    )
    prefix_distance = F.col("errors") + F.bit_count("flip")
    is_symmetric_duplicate = (F.col("errors") == 0) & (node_b < F.col("node"))
    pairs = candidates.filter(
        (prefix_distance <= budget) & ~is_symmetric_duplicate
    ).select(
        "trie",
        F.col("node").alias("a"),
        node_b.alias("b"),
        prefix_distance.alias("errors"),
        "is_large",
    )
    pairs = pairs.join(nodes.toDF("trie", "b", "partner_is_large"), ["trie", "b"])
    return pairs.select(
        "trie",
        "a",
        "b",
        "errors",
        (F.col("is_large") | F.col("partner_is_large")).alias("is_large"),
    )


def _join_subtries(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        levels = np.column_stack([batch["trie"], batch["depth"]])
        for trie, depth in np.unique(levels, axis=0).tolist():
            row_indices = np.flatnonzero((levels == (trie, depth)).all(axis=1))
            for start in range(0, len(row_indices), _SUBTRIE_BATCH_SIZE):
                subtries = batch.take(row_indices[start : start + _SUBTRIE_BATCH_SIZE])
                edges = np.empty((2, 0), np.uint64)
                for new_edges in _traverse_subtries(
                    subtries, trie, depth, max_distance
                ):
                    edges = _reduce_to_star_edges(np.hstack([edges, new_edges]))
                if trie:
                    edges = edges << _HALF | edges >> _HALF
                yield pa.record_batch(list(edges.view(np.int64)), ["a", "b"])


def _traverse_subtries(
    subtries: pa.RecordBatch, trie: int, depth: int, max_distance: int
) -> Iterator[np.ndarray]:
    """Yield the key pairs within ``max_distance`` under the given node pairs.

    A node is represented as a range of sorted keys, which each successive bit splits in two.
    """
    nodes = [
        np.sort(node.values.to_numpy().view(np.uint64))
        for col_name in ("keys_a", "keys_b")
        for node in subtries[col_name]
    ]
    keys = np.concatenate(nodes)
    offsets = np.cumsum([0, *map(len, nodes)])
    (start_a, start_b), (end_a, end_b) = offsets[:-1].reshape(2, -1), offsets[
        1:
    ].reshape(2, -1)
    stack = [
        (
            depth,
            np.stack([start_a, end_a, start_b, end_b, subtries["errors"].to_numpy()]),
        )
    ]

    while stack:
        depth, pairs = stack.pop()
        is_leaf_pair = (pairs[1] - pairs[0] == 1) & (pairs[3] - pairs[2] == 1)
        leaf_keys = keys[pairs[:, is_leaf_pair][[0, 2]]]
        distances = np.bitwise_count(leaf_keys[0] ^ leaf_keys[1])
        if (is_match := (distances > 0) & (distances <= max_distance)).any():
            yield leaf_keys[:, is_match]
        if is_leaf_pair.all():
            continue

        start_a, end_a, start_b, end_b, prefix_distances = pairs[:, ~is_leaf_pair]
        cumulative_ones = np.append(
            0, np.cumsum(keys >> (_BITS - 1 - depth) & 1, dtype=np.int64)
        )
        splits_a = (
            start_a,
            end_a - (cumulative_ones[end_a] - cumulative_ones[start_a]),
            end_a,
        )
        splits_b = (
            start_b,
            end_b - (cumulative_ones[end_b] - cumulative_ones[start_b]),
            end_b,
        )
        children = []
        for bit_a, bit_b in np.ndindex(2, 2):
            child = np.stack(
                [
                    *splits_a[bit_a : bit_a + 2],
                    *splits_b[bit_b : bit_b + 2],
                    prefix_distances + (bit_a != bit_b),
                ]
            )
            is_nonempty = (child[0] < child[1]) & (child[2] < child[3])
            is_symmetric_duplicate = (prefix_distances == 0) & (bit_a > bit_b)
            children.append(
                child[
                    :,
                    is_nonempty
                    & ~is_symmetric_duplicate
                    & (child[4] <= _distance_budget(trie, depth + 1, max_distance)),
                ]
            )
        child_pairs = np.hstack(children)
        stack += [
            (depth + 1, child_pairs[:, start : start + _NODE_PAIR_BATCH_SIZE])
            for start in range(0, child_pairs.shape[1], _NODE_PAIR_BATCH_SIZE)
        ]


def _reduce_to_star_edges(edges: np.ndarray) -> np.ndarray:
    """Return an edge from each key to the minimum key in its connected component, omitting self-loops."""
    keys, endpoints = np.unique(edges, return_inverse=True)
    roots = np.arange(len(keys))
    while (endpoint_roots := roots[endpoints]).size and (
        endpoint_roots[0] != endpoint_roots[1]
    ).any():
        np.minimum.at(roots, endpoint_roots.max(axis=0), endpoint_roots.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return np.stack([keys, keys[roots]])[:, keys != keys[roots]]
