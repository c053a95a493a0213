"""Community detection on an undirected graph: label propagation followed by modularity optimisation.

Two variants of label propagation (Raghavan, Albert and Kumara, 2007) run together. One is unweighted; the other
down-weights votes from high-degree nodes so that a hub's label cannot dominate the graph. The better result is then
refined with single-node moves (Blondel et al., 2008) until the remaining modularity gain is within tolerance.
Every iteration uses all edges and all sums are integers, so the result is deterministic.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from wayfold.operators.graph import (
    to_bidirectional_edges,
    select_majority_label,
    assign_group_ids,
)
from wayfold.operators.skew import KeySalter
from wayfold.sources.workspace import drop_materialized, materialize

_INITIAL_PROPAGATION_ROUNDS = 5


def detect_communities(edges: DataFrame, tolerance: float = 0.001) -> DataFrame:
    """Return `node, degree, group_id, group_size`. Labels follow edges, so no community spans multiple components.

    Stops once the modularity gains of all nodes' best moves sum to at most `tolerance`.
    """
    arcs = materialize(to_bidirectional_edges(edges))
    arc_count = arcs.count()
    degrees = materialize(arcs.groupBy("node").agg(expr("count(*) AS degree")))
    voters = arcs.union(degrees.selectExpr("node", "node")).toDF("node", "voter")
    salter = KeySalter(voters, ["voter"])

    def evaluate_labels(labels: DataFrame) -> tuple[int, int, DataFrame]:
        moves = materialize(_find_best_moves(labels, voters, salter, arc_count))
        return (
            *moves.selectExpr(
                "coalesce(sum(worth), 0)", "coalesce(sum(gain), 0)"
            ).first(),
            moves,
        )

    initial_labels = materialize(
        _propagate_labels(voters, degrees, salter).join(degrees, "node")
    )
    initial_results = [
        evaluate_labels(initial_labels.filter(f"equal_votes = {equal_votes}"))
        for equal_votes in (True, False)
    ]
    modularity, potential_gain, state = max(
        initial_results, key=lambda result: result[0]
    )
    # Simultaneous moves can cancel out, so each iteration applies a sample, which shrinks if modularity drops.
    sample_fraction = 0.7
    for iteration in itertools.count():
        if potential_gain <= tolerance * arc_count**2:
            return assign_group_ids(state.select("node", "degree", "label"))
        should_move = f"gain > 0 AND xxhash64({iteration}, node) / pow(2, 64) + 0.5 < {sample_fraction}D"
        candidate = evaluate_labels(
            state.selectExpr(
                "node", "degree", f"if({should_move}, choice, label) AS label"
            )
        )
        if candidate[0] > modularity:
            drop_materialized(state)
            (modularity, potential_gain, state), sample_fraction = candidate, min(
                2 * sample_fraction, 0.7
            )
        else:
            drop_materialized(candidate[2])
            sample_fraction = (
                sample_fraction / 2
                if candidate[0] < modularity
                else min(2 * sample_fraction, 0.7)
            )


def _propagate_labels(
    voters: DataFrame, degrees: DataFrame, salter: KeySalter
) -> DataFrame:
    """Run both propagation variants and return `equal_votes, node, label`. Each node also votes on its own label."""
    voter_degrees = materialize(salter.look_up(voters, degrees.toDF("voter", "degree")))
    labels = degrees.selectExpr(
        "explode(array(true, false)) AS equal_votes", "node", "node AS label"
    )
    for _ in range(_INITIAL_PROPAGATION_ROUNDS):
        votes = salter.look_up(
            voter_degrees, labels.selectExpr("equal_votes", "node AS voter", "label")
        )
        labels = select_majority_label(
            votes, "equal_votes", weight="if(equal_votes, 1, ceil(1e6 / sqrt(degree)))"
        )
    return labels


def _find_best_moves(
    labels: DataFrame, voters: DataFrame, salter: KeySalter, arc_count: int
) -> DataFrame:
    """Return `node, degree, label` with `worth`, the best target label (`choice`) and the `gain` of moving to it.

    `worth` is the node's contribution to modularity. Both `worth` and `gain` are scaled by `arc_count` squared.
    """
    votes = salter.look_up(
        voters, labels.selectExpr("node AS voter", "label AS choice")
    )
    edge_counts = votes.groupBy("node", "choice").agg(
        expr("CAST(count_if(node != voter) AS DECIMAL(15)) AS ties")
    )
    volumes = labels.groupBy(expr("label AS choice")).agg(
        expr("CAST(sum(degree) AS DECIMAL(15)) AS volume")
    )
    score_expr = f"{arc_count} * ties - degree * (volume - if(choice = label, degree, 0)) AS appeal"
    candidates = edge_counts.join(
        labels.select("node", "degree", "label"), "node"
    ).join(volumes, "choice")
    scores = (
        candidates.selectExpr("*", score_expr)
        .groupBy("node", "degree", "label")
        .agg(
            expr("max(if(choice = label, appeal, NULL)) AS present"),
            expr("max(struct(appeal, choice)) AS best"),
        )
    )
    output_exprs = (
        "present - degree * degree AS worth",
        "2 * (best.appeal - present) AS gain",
        "best.choice",
    )
    return scores.selectExpr("node", "degree", "label", *output_exprs)
