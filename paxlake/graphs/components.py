"""Connected components, used to group customers and reconstruct bookings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paxlake.functions.values import has_envelope_key, has_customer_id, is_non_empty
from paxlake.operators.joins import join_summary
from paxlake.schema import ENVELOPE_KEY, EVENT_TIME
from paxlake.sources.scratch import materialize

# With a fixed hash, a hub and its neighbours contract in two passes; changing the salt keeps long chains shrinking.
_PASSES_PER_HASH = 3


def find_identity_clusters(passengers: DataFrame) -> DataFrame:
    """Cluster customer IDs that belong to one person, linking IDs that share a booked passenger (``uci``)."""
    customers = passengers.filter(has_customer_id())
    edges = _build_star_edges(
        customers.filter(is_non_empty("uci")).select("uci", "crid").distinct(),
        ["uci"],
        "crid",
    )
    return _label_components(customers.select("crid").distinct(), edges, "cluster")


def find_travel_circles(passengers: DataFrame) -> DataFrame:
    """Group customers that are transitively connected by shared envelopes, such as households and colleagues."""
    members = _get_envelope_members(passengers, "crid")
    customers = members.groupBy("crid").agg(F.count("*").alias("num_envelopes"))
    return _label_components(
        customers, _build_star_edges(members, ENVELOPE_KEY, "crid"), "circle"
    )


def reconstruct_bookings(passengers: DataFrame) -> DataFrame:
    """Return one row per booking by grouping envelopes that are transitively connected by shared ucis.

    The feed has no booking ID, so ``booking_id`` is the booking's smallest uci. Passengers added or removed later
    are included. If two passengers have the same position (``tattoo``) under one envelope key, two bookings collide
    on that key. It creates no edges, and counts as an envelope of each booking that has a passenger in it.
    """
    members = _get_envelope_members(passengers, "uci")
    by_position = (
        passengers.filter(has_envelope_key())
        .dropna(subset="tattoo")
        .groupBy(*ENVELOPE_KEY, "tattoo")
    )
    colliding_keys = (
        by_position.agg((F.min("uci") != F.max("uci")).alias("is_shared"))
        .filter("is_shared")
        .select(*ENVELOPE_KEY)
    )
    unambiguous_members = join_summary(
        members, colliding_keys.distinct(), ENVELOPE_KEY, "anti"
    )
    labelled = _add_representatives(
        members, _build_star_edges(unambiguous_members, ENVELOPE_KEY, "uci"), "uci"
    )
    bookings = labelled.groupBy("leader").agg(
        F.min("uci").alias("booking_id"),
        F.count_distinct("uci").alias("num_passengers"),
        F.count_distinct(*ENVELOPE_KEY).alias("num_envelopes"),
        F.min(EVENT_TIME).alias("booked_at"),
        F.max(EVENT_TIME).alias("last_changed_at"),
    )
    return bookings.drop("leader")


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of the undirected edges (``a``, ``b``) to its component's representative, ``leader``.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each node merges into the node with the
    lowest hash among itself and its neighbours, which shrinks the graph by a constant factor per pass,
    regardless of its diameter. No task has to hold a whole component or all neighbours of a node.
    """
    levels = []
    edges = materialize(_normalize_edges(edges), "edges")
    while not levels or not edges.isEmpty():
        representatives = materialize(
            _select_representatives(edges, salt=len(levels) // _PASSES_PER_HASH),
            "leaders",
        )
        for endpoint in ("a", "b"):
            edges = (
                edges.join(representatives, F.col(endpoint) == F.col("node"))
                .withColumn(endpoint, F.col("leader"))
                .select("a", "b")
            )
        edges = materialize(_normalize_edges(edges), "edges")
        levels.append(representatives)

    labels = levels.pop()
    for level in reversed(levels):
        joined = level.join(labels.toDF("leader", "final"), "leader", "left")
        labels = joined.select("node", F.coalesce("final", "leader").alias("leader"))
    return labels


def _normalize_edges(edges: DataFrame) -> DataFrame:
    without_self_loops = edges.filter(F.col("a") != F.col("b"))
    return without_self_loops.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()


def _select_representatives(edges: DataFrame, salt: int) -> DataFrame:
    min_hash_endpoint = F.least(
        *(
            F.struct(F.xxhash64(F.lit(salt), endpoint), F.col(endpoint).alias("node"))
            for endpoint in ("a", "b")
        )
    )
    candidates = edges.select(
        min_hash_endpoint.alias("offer"), F.explode(F.array("a", "b")).alias("node")
    )
    return candidates.groupBy("node").agg(F.min("offer")["node"].alias("leader"))


def _get_envelope_members(passengers: DataFrame, node_col: str) -> DataFrame:
    return (
        passengers.filter(is_non_empty(node_col) & has_envelope_key())
        .select(*ENVELOPE_KEY, node_col)
        .distinct()
    )


def _build_star_edges(
    members: DataFrame, group_keys: Sequence[str], node_col: str
) -> DataFrame:
    """Link each node to the smallest node in its group, which connects the group without generating all pairs."""
    group_bounds = members.groupBy(*group_keys).agg(
        F.min(node_col).alias("b"), F.max(node_col).alias("largest")
    )
    multi_node_groups = group_bounds.filter(F.col("b") != F.col("largest"))
    return join_summary(members, multi_node_groups, group_keys).select(
        F.col(node_col).alias("a"), "b"
    )


def _add_representatives(df: DataFrame, edges: DataFrame, node_col: str) -> DataFrame:
    """Add ``leader``, the component representative of each row's node. An isolated node represents itself."""
    labelled = df.join(
        connected_components(edges).withColumnRenamed("node", node_col),
        node_col,
        "left",
    )
    return labelled.withColumn("leader", F.coalesce("leader", node_col))


def _label_components(customers: DataFrame, edges: DataFrame, prefix: str) -> DataFrame:
    """Add ``<prefix>_id``, the smallest crid in each customer's component, and ``<prefix>_size``."""
    labelled = materialize(_add_representatives(customers, edges, "crid"), "members")
    component_stats = labelled.groupBy("leader").agg(
        F.min("crid").alias(f"{prefix}_id"), F.count("*").alias(f"{prefix}_size")
    )
    joined = join_summary(labelled, component_stats, ["leader"])
    return joined.select(
        "crid", f"{prefix}_id", f"{prefix}_size", *customers.drop("crid").columns
    )
