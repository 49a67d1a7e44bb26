"""Test the graph jobs against single-machine reference implementations."""

import heapq
import random
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations, pairwise

import numpy as np
import pytest

from paxlake.graphs import communities, network, queries, rank
from paxlake.graphs.components import find_identity_clusters
from tests.compare import assert_rows, collect_sorted_rows, collect_sql_rows
from tests.rows import at, create_table_df

ROUTES_SQL = "SELECT origin_airport, destination_airport, num_passengers, origin_country FROM routes"


@pytest.fixture(params=["small_data", "awkward_data"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def spread_out(settings):
    settings(
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )


def create_routes_df(spark, routes):
    schema = "origin_airport string, destination_airport string, num_passengers long, origin_country string"
    return spark.createDataFrame(routes, schema)


def compute_connected_components(memberships) -> dict:
    """Map each member to its connected component, given (group, member) pairs. A None group adds no edges."""
    components, first_member_by_group = {}, {}
    for group, member in memberships:
        member_component = components.setdefault(member, {member})
        group_component = (
            components[first_member_by_group.setdefault(group, member)]
            if group is not None
            else member_component
        )
        if group_component is not member_component:
            group_component |= member_component
            components.update(dict.fromkeys(member_component, group_component))
    return components


def build_weight_matrix(routes) -> tuple[list, np.ndarray]:
    codes = sorted({code for route in routes for code in route[:2]})
    weights = np.zeros((len(codes), len(codes)))
    for origin, destination, num_passengers, _ in routes:
        weights[codes.index(origin), codes.index(destination)] = num_passengers
    return codes, weights


class TestComponents:
    def test_identity_clusters(self, spark, folder):
        clusters = compute_connected_components(
            collect_sql_rows(
                folder,
                "SELECT nullif(uci, ''), crid FROM passenger_rows WHERE crid <> ''",
            )
        )
        expected = [
            (crid, min(cluster), len(cluster)) for crid, cluster in clusters.items()
        ]
        assert_rows(queries.passenger_identity_clusters(spark, folder), expected)

    def test_travel_circles(self, spark, folder):
        sql = """SELECT DISTINCT envelop_number || '@' || formatted_timestamp AS envelope, crid
                 FROM passenger_rows WHERE crid <> '' AND envelope IS NOT NULL"""
        memberships = collect_sql_rows(folder, sql)
        envelope_counts = Counter(crid for _, crid in memberships)
        circles = compute_connected_components(memberships)
        expected = [
            (crid, min(circle), len(circle), envelope_counts[crid])
            for crid, circle in circles.items()
        ]
        assert_rows(queries.travel_circles(spark, folder), expected)

    def test_reconstruct_bookings(self, spark, folder):
        sql = """SELECT DISTINCT envelop_number, formatted_timestamp, uci FROM passenger_rows
                 WHERE uci <> '' AND envelop_number IS NOT NULL AND formatted_timestamp IS NOT NULL"""
        memberships = [
            ((event_time, number), uci)
            for number, event_time, uci in collect_sql_rows(folder, sql)
        ]
        sql = """SELECT formatted_timestamp, envelop_number FROM passenger_rows WHERE tattoo IS NOT NULL
                 GROUP BY formatted_timestamp, envelop_number, tattoo HAVING count(DISTINCT uci) > 1"""
        ambiguous_keys = set(collect_sql_rows(folder, sql))
        components = compute_connected_components(
            (None if key in ambiguous_keys else key, uci) for key, uci in memberships
        )
        envelope_keys = defaultdict(set)
        for key, uci in memberships:
            envelope_keys[min(components[uci])].add(key)
        expected = [
            (uci, len(components[uci]), len(keys), min(keys)[0], max(keys)[0])
            for uci, keys in envelope_keys.items()
        ]
        assert_rows(queries.reconstruct_bookings(spark, folder), expected)

    def test_long_chain_forms_single_cluster(self, spark):
        crids = [f"c{i:03d}" for i in range(300)]
        rows = [
            {"uci": pair[0], "crid": crid} for pair in pairwise(crids) for crid in pair
        ]
        assert_rows(
            find_identity_clusters(create_table_df(spark, "silver_passengers", rows)),
            [(crid, "c000", 300) for crid in crids],
        )


class TestRank:
    def check(self, result_df, routes):
        codes, weights = build_weight_matrix(routes)
        out_weights = weights.sum(axis=1, keepdims=True)
        transition_matrix = np.where(
            out_weights > 0, weights / np.maximum(out_weights, 1), 1 / len(codes)
        )
        scores = np.linalg.solve(
            np.eye(len(codes)) - 0.85 * transition_matrix.T,
            np.full(len(codes), 0.15 / len(codes)),
        )
        assert_rows(
            result_df,
            zip(codes, scores.tolist(), weights.sum(axis=0).astype(int).tolist()),
        )

    def test_matches_exact_pagerank(self, spark, folder):
        self.check(
            queries.airport_rank(spark, folder), collect_sql_rows(folder, ROUTES_SQL)
        )

    def test_matches_exact_pagerank_on_multiple_partitions_without_broadcast(
        self, spark, small_data, spread_out
    ):
        self.check(
            queries.airport_rank(spark, small_data),
            collect_sql_rows(small_data, ROUTES_SQL),
        )

    def test_long_cycle_with_source_and_dangling_node(self, spark):
        cycle = [f"A{i:02d}" for i in range(14)]
        routes = [(a, b, 3, None) for a, b in pairwise(["SRC", *cycle, cycle[0]])] + [
            ("A05", "END", 1, None)
        ]
        self.check(
            rank.compute_airport_pagerank(create_routes_df(spark, routes)), routes
        )


class TestPaths:
    def breadth_first(self, routes):
        adjacency = defaultdict(list)
        for origin, destination, *_ in sorted(routes):
            adjacency[origin].append(destination)
        for source in {
            origin for origin, *_, country in routes if country == "Netherlands"
        }:
            queue = [(stop, 1, stop) for stop in adjacency[source]]
            visited = {source, *adjacency[source]}
            for airport, num_legs, first_stop in queue:
                yield source, airport, num_legs, first_stop
                queue += [
                    (stop, num_legs + 1, first_stop)
                    for stop in adjacency[airport]
                    if stop not in visited
                ]
                visited.update(adjacency[airport])

    def test_fewest_legs(self, spark, folder):
        assert_rows(
            queries.fewest_legs(spark, folder),
            self.breadth_first(collect_sql_rows(folder, ROUTES_SQL)),
        )

    def test_fewest_legs_on_cycle(self, spark):
        routes = [
            (a, b, 1, "Netherlands" if a == "A" else None)
            for a, b in pairwise("ABCDEFGHIJKLA")
        ]
        assert_rows(
            network.find_fewest_legs(create_routes_df(spark, routes)),
            self.breadth_first(routes),
        )

    def test_earliest_arrival(self, spark, folder):
        sql = """SELECT DISTINCT origin_airport, origin_country, departure, destination_airport,
                        coalesce(destination_country, ''), arrival
                 FROM located_flights WHERE is_listed AND arrival > departure"""
        flights = collect_sql_rows(folder, sql)
        heap = sorted(
            (arrival, airport, country)
            for _, origin_country, departure, airport, country, arrival in flights
            if origin_country == "Netherlands" and departure >= at("2019-07-01")
        )
        earliest_arrivals = {}
        while heap:
            time, current_airport, current_country = heapq.heappop(heap)
            if current_airport not in earliest_arrivals:
                earliest_arrivals[current_airport] = (time, current_country)
                for origin, _, departure, airport, country, arrival in flights:
                    if origin == current_airport and departure >= time + timedelta(
                        minutes=45
                    ):
                        heapq.heappush(heap, (arrival, airport, country))
        expected = [
            (airport, time)
            for airport, (time, country) in earliest_arrivals.items()
            if country != "Netherlands"
        ]
        assert_rows(queries.earliest_arrival(spark, folder), expected)


class TestCommunities:
    def modularity_of_lawful_split(self, result_df, routes) -> float:
        codes, weights = build_weight_matrix(routes)
        weights += weights.T
        rows = sorted(collect_sorted_rows(result_df))
        assert [row[:2] for row in rows] == list(zip(codes, weights.sum(axis=1)))

        labels = {code: label for code, _, label in rows}
        intra_community_links = [
            ((a, b), code)
            for a, b, *_ in routes
            if labels[a] == labels[b]
            for code in (a, b)
        ]
        components = compute_connected_components(
            intra_community_links + [(None, code) for code in codes]
        )
        assert labels == {code: min(members) for code, members in components.items()}

        membership = np.array(
            [
                [labels[code] == label for label in set(labels.values())]
                for code in codes
            ]
        )
        weight_fractions = membership.T @ weights @ membership / weights.sum()
        modularity_matrix = weight_fractions - np.outer(
            weight_fractions.sum(axis=0), weight_fractions.sum(axis=0)
        )
        assert 2 * np.triu(modularity_matrix, 1).max() <= 0.001
        return modularity_matrix.trace()

    def test_route_network_meets_modularity_threshold(self, spark, medium_data):
        result_df = queries.airport_communities(spark, medium_data)
        assert (
            self.modularity_of_lawful_split(
                result_df, collect_sql_rows(medium_data, ROUTES_SQL)
            )
            >= 0.3
        )

    def test_edge_case_routes_yield_valid_communities(self, spark, awkward_data):
        result_df = queries.airport_communities(spark, awkward_data)
        assert (
            self.modularity_of_lawful_split(
                result_df, collect_sql_rows(awkward_data, ROUTES_SQL)
            )
            >= -0.001
        )

    @pytest.mark.parametrize("seed", [0, 1])
    def test_detects_ring_of_cliques_regardless_of_row_order(self, spark, seed):
        routes = [
            (f"{clique}{a}", f"{clique}{b}", 5, None)
            for clique in "ABCD"
            for a, b in combinations(range(4), 2)
        ]
        routes += [(f"{a}3", f"{b}0", 4, None) for a, b in pairwise("ABCDA")]
        random.Random(seed).shuffle(routes)
        communities_df = communities.detect_airport_communities(
            create_routes_df(spark, routes)
        )
        assert all(
            label == f"{code[0]}0"
            for code, _, label in collect_sorted_rows(communities_df)
        )


def test_communities_are_independent_of_partitioning(spark, small_data, request):
    expected = collect_sorted_rows(queries.airport_communities(spark, small_data))
    request.getfixturevalue("spread_out")
    assert_rows(queries.airport_communities(spark, small_data), expected)
