"""Graph algorithms implemented as iterative joins.

An edge list is a two-column DataFrame holding the endpoints of distinct edges. Each pass is materialized to shared
storage, so query plans stay short and a lost executor costs at most one pass. Messages to a node are combined
map-side, and joins on high-degree nodes produce only one row per edge, so no step enumerates pairs of neighbours.
"""

from __future__ import annotations

import itertools
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, expr, lit

from wayfold.operators.overlap import with_shared_count
from wayfold.operators.skew import KeySalter, two_sided_salted_join
from wayfold.operators.totals import sum_by_key
from wayfold.sources.workspace import drop_materialized, materialize

_PAGE_RANK_ITERATIONS_PER_PASS = 8


def to_bidirectional_edges(edges: DataFrame) -> DataFrame:
    """Return a `node, neighbour` row for each direction of each edge."""
    both_directions = "inline(array((one AS node, other AS neighbour), (other AS node, one AS neighbour)))"
    return edges.toDF("one", "other").selectExpr(both_directions)


def assign_group_ids(labels: DataFrame) -> DataFrame:
    """Replace `label` with `group_id`, the smallest `node` with that label, and add `group_size`."""
    groups = labels.groupBy("label").agg(
        expr("min(node) AS group_id"), expr("count(*) AS group_size")
    )
    return labels.join(materialize(groups), "label").drop("label")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the connected component of each node in an undirected graph as `node, group_id, group_size`.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node merges into the node with the lowest
    hash within two hops. A star contracts in one pass, and even a long chain shrinks by a constant factor per pass.
    """
    arcs = materialize(to_bidirectional_edges(edges))
    mappings = []
    for seed in itertools.count():
        min_hash_label = expr(f"min_by(label, xxhash64({seed}, label)) AS label")
        candidates = arcs.selectExpr("node", "explode(array(node, neighbour)) AS label")
        neighbour_labels = materialize(
            candidates.groupBy("node").agg(min_hash_label).toDF("neighbour", "label")
        )
        mapping = materialize(
            arcs.join(neighbour_labels, "neighbour").groupBy("node").agg(min_hash_label)
        )
        mappings.append(mapping)
        previous_arcs = arcs
        arcs = materialize(_contract_edges(arcs, mapping))
        drop_materialized(previous_arcs, neighbour_labels)
        if arcs.isEmpty():
            break

    labels = mappings[-1]
    for previous_mapping in reversed(mappings[:-1]):
        joined = previous_mapping.join(labels.toDF("label", "later"), "label", "left")
        labels = joined.selectExpr("node", "coalesce(later, label) AS label")
    labels = materialize(labels)
    drop_materialized(arcs, *mappings)
    return assign_group_ids(labels)


def _contract_edges(arcs: DataFrame, labels: DataFrame) -> DataFrame:
    """Replace each endpoint with its label, dropping self-loops and duplicate arcs."""
    return (
        arcs.join(labels.selectExpr("node", "label AS own_label"), "node")
        .join(
            labels.selectExpr("node AS neighbour", "label AS other_label"), "neighbour"
        )
        .selectExpr("own_label AS node", "other_label AS neighbour")
        .filter("node != neighbour")
        .distinct()
    )


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 0.01
) -> DataFrame:
    """Return `node, score, in_degree` for a directed graph. Scores average 1 and are accurate to within `tolerance`.

    Rank redistributed from dangling nodes scales all scores equally, so it is omitted from the iterations and
    restored by normalising. In the exact solution, every score exceeds the node's incoming contributions by the
    same amount. Once those residuals agree within the tolerance, the scores are provably within it too.
    """
    edges = materialize(edges.toDF("node", "target"))
    endpoints = [
        edges.selectExpr("node", "1 AS out_degree"),
        edges.selectExpr("target AS node", "1 AS in_degree"),
    ]
    nodes = materialize(sum_by_key(endpoints, ["node"]))
    weighted_edges = edges.join(nodes, "node").selectExpr(
        "node", "target", f"{damping}D / out_degree AS share"
    )
    # Zero-weight self-loops keep nodes without incoming edges in every iteration's result.
    transitions = materialize(
        weighted_edges.union(nodes.selectExpr("node", "node", "0D"))
    )
    salter = KeySalter(transitions, ["node"])
    base_score = (
        1
        - damping
        + damping
        * (nodes.selectExpr("avg(if(out_degree = 0, 1D, 0D))").first()[0] or 0)
    )

    def update_scores(scores: DataFrame) -> DataFrame:
        return (
            salter.look_up(transitions, scores.selectExpr("node", "score"))
            .groupBy(expr("target AS receiver"))
            .agg(
                expr(f"{base_score}D + sum(score * share)"),
                expr("max(if(node = target, score, NULL))"),
            )
            .toDF("node", "score", "former")
        )

    scores, converged = nodes.selectExpr("node", "1D AS score"), False
    while not converged:
        previous_scores = scores
        for _ in range(_PAGE_RANK_ITERATIONS_PER_PASS):
            scores = update_scores(scores)
        scores, residual = materialize(scores), f"former - score + {base_score}D"
        drop_materialized(previous_scores)
        converged = scores.selectExpr(
            f"count(*) = 0 OR max({residual}) <= {1 + tolerance}D * min({residual})"
        ).first()[0]
    normalised = col("score") / scores.agg(avg("score")).scalar()
    return nodes.join(scores, "node").select(
        "node", normalised.alias("score"), "in_degree"
    )


def propagate_labels(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """Propagate seed labels breadth-first and return `node, label, steps, votes` for every reachable node.

    In each step, every unlabelled node with labelled neighbours permanently takes their most frequent label, with
    ties going to the smallest. Only the frontier labelled in the previous step can have unlabelled neighbours.
    """
    frontier = materialize(
        seeds.selectExpr("node", "label", "0 AS steps", "0L AS votes")
    )
    visited = [frontier]
    remaining_arcs = to_bidirectional_edges(edges)
    for step in itertools.count(1):
        previous_arcs = remaining_arcs
        remaining_arcs = materialize(remaining_arcs.join(frontier, "node", "left_anti"))
        drop_materialized(previous_arcs)
        votes = remaining_arcs.join(
            frontier.selectExpr("node AS neighbour", "label"), "neighbour"
        )
        frontier = materialize(
            select_majority_label(votes).withColumn("steps", lit(step))
        )
        if frontier.isEmpty():
            return reduce(DataFrame.unionByName, visited)
        visited.append(frontier)


def select_majority_label(
    votes: DataFrame, *extra_keys: str, weight: str = "1"
) -> DataFrame:
    """Return the `label` with the most `votes` per `node` and `extra_keys`. Ties go to the smallest label."""
    vote_counts = votes.groupBy(*extra_keys, "node", "label").agg(
        expr(f"sum({weight}) AS count")
    )
    top_labels = vote_counts.groupBy(*extra_keys, "node").agg(
        expr("min(struct(-count AS lack, label)) AS winner")
    )
    return top_labels.selectExpr(
        *extra_keys, "node", "winner.label", "-winner.lack AS votes"
    )


def shortest_path_lengths(
    edges: DataFrame, pairs: DataFrame, max_depth: int
) -> DataFrame:
    """Add `hops`, the shortest path length, to distinct node pairs (two columns); null if it exceeds `max_depth`.

    Runs a bidirectional search, dropping pairs as they are resolved. Each pair's frontier holds pairs of nodes reached
    from its two endpoints. A path is found when two such nodes have a common neighbour, which is checked once however
    many searches share them. Otherwise the lower-degree node is expanded, so hubs are expanded only as a last resort.
    """
    pair_columns = pairs.columns
    frontier_columns = ["here", "there"]
    pairs = materialize(pairs)
    arcs = materialize(to_bidirectional_edges(edges))
    degrees = materialize(arcs.groupBy("node").count())
    resolved = [
        materialize(
            pairs.join(arcs.toDF(*pair_columns), pair_columns, "left_semi").selectExpr(
                *pair_columns, "1 AS hops"
            )
        )
    ]
    frontier = pairs.select(*pair_columns, *pair_columns).toDF(
        *pair_columns, *frontier_columns
    )
    for hops in range(2, max_depth + 1):
        previous_frontier = frontier
        unresolved = frontier.join(resolved[-1], pair_columns, "left_anti")
        frontier = materialize(
            unresolved if hops == 2 else _expand_frontier(unresolved, arcs, degrees)
        )
        drop_materialized(previous_frontier)
        connected = with_shared_count(
            frontier.select(*frontier_columns).distinct(), arcs, "bridges"
        ).filter("bridges > 0")
        resolved.append(
            materialize(
                frontier.join(connected, frontier_columns)
                .selectExpr(*pair_columns, f"{hops} AS hops")
                .distinct()
            )
        )
    drop_materialized(frontier, arcs, degrees)
    return pairs.join(
        reduce(DataFrame.union, resolved).filter(f"hops <= {max_depth}"),
        pair_columns,
        "left",
    )


def _expand_frontier(
    frontier: DataFrame, arcs: DataFrame, degrees: DataFrame
) -> DataFrame:
    """Replace the lower-degree node of each frontier pair with each of its neighbours, and deduplicate."""
    pair_columns = frontier.columns[:2]
    with_degrees = frontier.join(degrees.toDF("here", "own"), "here").join(
        degrees.toDF("there", "opposite"), "there"
    )
    direction_exprs = (
        "if(own <= opposite, here, there) AS node",
        "if(own <= opposite, there, here) AS goal",
    )
    expanded = two_sided_salted_join(
        arcs,
        materialize(with_degrees.selectExpr(*pair_columns, *direction_exprs)),
        ["node"],
    )
    return expanded.selectExpr(
        *pair_columns,
        "least(neighbour, goal) AS here",
        "greatest(neighbour, goal) AS there",
    ).distinct()
