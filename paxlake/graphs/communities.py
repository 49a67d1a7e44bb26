"""Community detection: groups of airports that mostly exchange passengers with each other."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paxlake.schema import ROUTE
from paxlake.sources.scratch import materialize


def detect_airport_communities(routes: DataFrame, min_gain: float = 0.001) -> DataFrame:
    """Detect communities in the undirected passenger network by greedy modularity maximisation.

    Each airport starts in its own community. In each iteration, many communities merge in parallel into
    the neighbour with the highest modularity gain, and the graph is contracted. Only neighbours merge, so
    communities are connected. Iteration stops when the total gain of all proposed merges is at most
    ``min_gain``. Gains use exact counts and ties are broken by airport code, so the result is deterministic.
    """
    directed_edges = routes.select(*ROUTE, "num_passengers").toDF("a", "b", "weight")
    edges = materialize(
        _sum_edge_weights(
            directed_edges.union(directed_edges.select("b", "a", "weight"))
        ),
        "links",
    )
    airport_totals = (
        edges.groupBy("a").agg(F.sum("weight")).toDF("airport", "num_passengers")
    )
    assignments = airport_totals.withColumn("community", F.col("airport"))
    total_volume = _sum_column(edges, "weight")

    while total_volume:
        proposals = materialize(
            _flag_accepted_merges(_propose_merges(edges, total_volume), total_volume),
            "proposals",
        )
        if _sum_column(proposals, "gain") <= min_gain:
            break
        merges = proposals.filter("is_accepted").select("a", "b")
        edges = materialize(
            _sum_edge_weights(_relabel(_relabel(edges, "a", merges), "b", merges)),
            "links",
        )
        assignments = _relabel(assignments, "community", merges)

    # Window partition size is bounded by the number of airports.
    min_airport_code = F.min("airport").over(Window.partitionBy("community"))
    return assignments.select(
        "airport", "num_passengers", min_airport_code.alias("community_id")
    )


def _propose_merges(edges: DataFrame, total_volume: int) -> DataFrame:
    """Pair each community ``a`` with its highest-gain neighbour ``b``, keeping the pair only if ``b`` is larger."""
    # Edges are stored in both directions, and a community's degree is bounded by the number of airports.
    volumes = {
        f"volume_{endpoint}": F.sum("weight").over(Window.partitionBy(endpoint))
        for endpoint in ("b", "a")
    }
    with_volumes = edges.withColumns(volumes).filter(F.col("a") != F.col("b"))
    candidates = with_volumes.withColumn(
        "gain", _modularity_gain(F.col("volume_b"), total_volume)
    ).filter(F.col("gain") > 0)
    size_a, size_b = (
        F.struct(f"volume_{endpoint}", F.xxhash64(endpoint), endpoint)
        for endpoint in ("a", "b")
    )
    gain_rank = F.row_number().over(
        Window.partitionBy("a").orderBy(F.desc("gain"), size_b.desc())
    )
    return (
        candidates.withColumn("preference", gain_rank)
        .filter(F.col("preference") == 1)
        .filter(size_b > size_a)
    )


def _flag_accepted_merges(proposals: DataFrame, total_volume: int) -> DataFrame:
    """Add ``is_accepted``, marking the proposals that can be applied together while each increases modularity.

    A community that is the target of a proposal does not move. Merges into it are ordered by edge weight
    relative to volume, highest first, and accepted while the gain stays positive given the volume of earlier ones.
    """
    endpoints = proposals.withColumn("named", F.explode(F.array("a", "b")))
    flagged = endpoints.withColumn(
        "may_move", F.count("*").over(Window.partitionBy("named")) == 1
    )
    merge_window = Window.partitionBy("b", "may_move").orderBy(
        (F.col("weight") / F.col("volume_a")).desc(), "a"
    )
    cumulative_volume = (
        F.col("volume_b") + F.sum("volume_a").over(merge_window) - F.col("volume_a")
    )
    is_accepted = F.col("may_move") & (
        _modularity_gain(cumulative_volume, total_volume) > 0
    )
    return flagged.filter(F.col("named") == F.col("a")).select(
        "a", "b", "gain", is_accepted.alias("is_accepted")
    )


def _modularity_gain(target_volume: Column, total_volume: int) -> Column:
    """Return the modularity gain from merging community ``a`` into a target it is connected to by ``weight``."""
    return (
        2
        * (F.col("weight") - F.col("volume_a") * (target_volume / total_volume))
        / total_volume
    )


def _relabel(df: DataFrame, column: str, merges: DataFrame) -> DataFrame:
    joined = df.join(merges.toDF(column, "host"), column, "left")
    return joined.withColumn(column, F.coalesce("host", column)).drop("host")


def _sum_edge_weights(edges: DataFrame) -> DataFrame:
    return edges.groupBy("a", "b").agg(F.sum("weight").alias("weight"))


def _sum_column(df: DataFrame, column: str) -> float:
    return df.agg(F.sum(column)).first()[0] or 0
