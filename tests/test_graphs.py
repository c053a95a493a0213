"""Tests for graph algorithms against pure Python, on a graph with a hub, a long chain, cliques and random edges."""

import itertools
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tests.support.results import run_sql_definition, to_sorted_tuples
from wayfold.operators.communities import detect_communities
from wayfold.operators.graph import (
    connected_components,
    shortest_path_lengths,
    page_rank,
    propagate_labels,
)
from wayfold.plans.network.paths import city_from_contacts
from wayfold.plans.network.structure import contact_communities, contact_influence


@pytest.fixture(scope="module")
def edges():
    rng = random.Random(4)
    chain = itertools.pairwise(rng.sample(range(1000, 1300), 300))
    hub = ((50, node) for node in range(60, 200, 3))
    cliques = (
        pair
        for start in (0, 10, 20)
        for pair in itertools.combinations(range(start, start + 6), 2)
    )
    random_edges = (rng.sample(range(60, 200), 2) for _ in range(120))
    return sorted(
        {
            tuple(sorted(pair))
            for pair in (*chain, *hub, *cliques, *random_edges, (5, 10))
        }
    )


def create_edges_df(session, pairs):
    return session.createDataFrame(pa.table(list(zip(*pairs)), ["one", "other"]))


def build_adjacency(edges):
    adjacency = defaultdict(set)
    for src, dst in edges:
        adjacency[src].add(dst)
        adjacency[dst].add(src)
    return dict(adjacency)


def compute_hop_distances(source, adjacency):
    hops, queue = {source: 0}, [source]
    for node in queue:
        for neighbour in adjacency.get(node, set()) - hops.keys():
            hops[neighbour] = hops[node] + 1
            queue.append(neighbour)
    return hops


def most_common_label(labels):
    return min(Counter(labels).items(), key=lambda item: (-item[1], item[0]))


def propagate_seed_labels(seeds, adjacency):
    labelled = {node: (label, 0, 0) for node, label in seeds}
    for step in itertools.count(1):
        neighbour_labels = {
            node: [labelled[n][0] for n in neighbours if n in labelled]
            for node, neighbours in adjacency.items()
        }
        new_labels = {
            node: most_common_label(labels)
            for node, labels in neighbour_labels.items()
            if labels and node not in labelled
        }
        if not new_labels:
            return labelled
        labelled |= {
            node: (label, step, votes) for node, (label, votes) in new_labels.items()
        }


def assert_page_rank(result_df, directed_edges):
    nodes = sorted({node for edge in directed_edges for node in edge})
    link_matrix = np.zeros((len(nodes), len(nodes)))
    for src, dst in directed_edges:
        link_matrix[nodes.index(dst), nodes.index(src)] = 1
    weights = np.where(link_matrix.any(axis=0), link_matrix, 1)
    expected = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * weights / weights.sum(axis=0),
        np.full(len(nodes), 0.15),
    )
    rows = to_sorted_tuples(result_df)
    assert [(node, in_degree) for node, _, in_degree in rows] == list(
        zip(nodes, link_matrix.sum(axis=1))
    )
    np.testing.assert_allclose([score for _, score, _ in rows], expected, rtol=0.01)


def compute_modularity(labels, edges):
    volumes = Counter(labels[node] for edge in edges for node in edge)
    internal_edge_count = sum(labels[src] == labels[dst] for src, dst in edges)
    return internal_edge_count / len(edges) - sum(
        (volume / (2 * len(edges))) ** 2 for volume in volumes.values()
    )


def assert_communities(rows, edges):
    adjacency = build_adjacency(edges)
    members = defaultdict(set)
    for node, _, community_id, _ in rows:
        members[community_id].add(node)
    assert rows == sorted(
        (n, len(adjacency[n]), min(group), len(group))
        for group in members.values()
        for n in group
    )
    assert all(
        group <= compute_hop_distances(community_id, adjacency).keys()
        for community_id, group in members.items()
    )

    baseline_labels = {node: node for node in adjacency}
    for _ in range(5):
        baseline_labels = {
            node: most_common_label(baseline_labels[n] for n in (node, *neighbours))[0]
            for node, neighbours in adjacency.items()
        }
    assert compute_modularity(
        {node: community_id for node, _, community_id, _ in rows}, edges
    ) >= compute_modularity(baseline_labels, edges)


def test_connected_components_converge_on_long_chains(spark, edges):
    adjacency = build_adjacency(edges)
    components = {
        node: compute_hop_distances(node, adjacency) for node in sorted(adjacency)
    }
    expected = [
        (node, min(component), len(component)) for node, component in components.items()
    ]
    assert (
        to_sorted_tuples(connected_components(create_edges_df(spark, edges)))
        == expected
    )


@pytest.mark.parametrize("depth", [1, 3, 4, 5])
def test_shortest_path_lengths_match_bfs_up_to_max_depth(spark, edges, depth):
    adjacency = build_adjacency(edges)
    pairs = list(
        itertools.combinations([0, 7, 12, 50, *range(60, 90), *range(1000, 1030)], 2)
    )
    hops = [
        compute_hop_distances(src, adjacency).get(dst, depth + 1) for src, dst in pairs
    ]
    expected = [
        (*pair, length if length <= depth else None)
        for pair, length in zip(pairs, hops)
    ]
    assert (
        to_sorted_tuples(
            shortest_path_lengths(
                create_edges_df(spark, edges), create_edges_df(spark, pairs), depth
            )
        )
        == expected
    )


def test_page_rank_is_within_one_percent_despite_slow_convergence(cramped, edges):
    directed_edges = [
        *edges,
        *((node, 2000) for node in range(2002, 2100)),
        (2000, 2001),
        (2001, 2000),
    ]
    assert_page_rank(
        page_rank(create_edges_df(cramped, directed_edges)), directed_edges
    )


def test_contact_influence_matches_page_rank_of_message_graph(spark, awkward_tables):
    edges_query = "SELECT DISTINCT message_from, message_to FROM result WHERE message_from <> message_to"
    assert_page_rank(
        contact_influence(spark, awkward_tables),
        to_sorted_tuples(
            run_sql_definition("flat_events", awkward_tables, edges_query)
        ),
    )


def test_labels_propagate_by_majority_vote_without_reassignment(spark, edges):
    seeds = [(0, "b"), (1, "a"), (61, "c"), (62, "c"), (63, "a"), (5000, "z")]
    result_df = propagate_labels(
        create_edges_df(spark, edges),
        create_edges_df(spark, seeds).toDF("node", "label"),
    )
    assert to_sorted_tuples(result_df) == sorted(
        (node, *assignment)
        for node, assignment in propagate_seed_labels(
            seeds, build_adjacency(edges)
        ).items()
    )


def test_infers_zone_from_contacts_for_users_without_location(spark, awkward_tables):
    adjacency = build_adjacency(
        to_sorted_tuples(
            run_sql_definition("contact_pairs", awkward_tables), "u1", "u2"
        )
    )
    labelled = propagate_seed_labels(
        to_sorted_tuples(
            run_sql_definition("last_location", awkward_tables), "user_id", "zone_id"
        ),
        adjacency,
    )
    expected = [
        (user, *labelled.get(user, [None] * 3))
        for user in sorted({*adjacency, *labelled})
    ]
    assert to_sorted_tuples(city_from_contacts(spark, awkward_tables)) == expected


def test_communities_meet_label_propagation_baseline_and_are_deterministic(
    spark, cramped, edges
):
    rows = to_sorted_tuples(detect_communities(create_edges_df(spark, edges)))
    assert_communities(rows, edges)
    assert [community_id for node, _, community_id, _ in rows if node < 30] == [
        0
    ] * 6 + [10] * 6 + [20] * 6
    assert (
        to_sorted_tuples(detect_communities(create_edges_df(cramped, edges[::-1])))
        == rows
    )


def test_contacts_are_divided_into_communities(spark, awkward_tables):
    contacts = to_sorted_tuples(
        run_sql_definition("contact_pairs", awkward_tables), "u1", "u2"
    )
    assert_communities(
        to_sorted_tuples(contact_communities(spark, awkward_tables)), contacts
    )


def test_shortest_paths_avoid_expanding_hub_neighbourhoods(spark):
    """Use a chain of 50 hubs with 2,000 leaves each, where a BFS from every leaf would produce 200 million rows."""
    leaves_df = spark.range(50, 100_050).selectExpr("id", "id % 50 AS hub")
    edges_df = leaves_df.union(spark.range(49).selectExpr("id", "id + 1"))
    pairs_df = spark.range(50, 50_050).selectExpr(
        "id AS one", "id + 50 + (id DIV 50) % 4 AS other"
    )
    assert to_sorted_tuples(
        shortest_path_lengths(edges_df, pairs_df, 4).groupBy("hops").count()
    ) == [
        (None, 13_250),
        (2, 12_500),
        (3, 12_250),
        (4, 12_000),
    ]
