"""PageRank as iterative joins, with a guaranteed relative error bound.

The ranks are proportional to the scores x that solve x = 1 + Ax, where A holds the damped
transition probabilities. Power iteration alone converges slowly. After every few steps the latest
iterates are therefore combined so that their residuals cancel (reduced rank extrapolation;
Sidi, 2008), which roughly halves the number of steps on clustered graphs.
"""

from itertools import product
from math import log

import numpy as np
from pyspark.sql import DataFrame

from tillhouse.frames import project, aggregate_by, union
from tillhouse.operators.keyed import join_skewed
from tillhouse.sinks.scratch import materialize, materialize_measured

_STEPS_PER_PASS = 10
_EXTRAPOLATION_STEPS = range(4, _STEPS_PER_PASS + 1)
# Power iteration always converges. Extrapolation occasionally does not, so it is disabled after this many passes.
_EXTRAPOLATION_PASSES = 5
_MAX_PASSES = 200


def compute_pagerank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float,
    tolerance: float,
    hub_degree: int = 100_000,
) -> DataFrame:
    """Return ``(node, share)`` for ``(source, target, weight)`` edges, with each share accurate to ``tolerance``.

    A residual of at most e(1 + x/L) at every node puts x within 2e of the solution, where L bounds
    the mean length of the walks that reach a node.

    Each step needs one shuffle, because its output is already partitioned for the next join. If any
    node has more than ``hub_degree`` edges, each step adds a second shuffle so that Spark can split
    the skewed partitions.
    """
    transitions, graph_stats = materialize_measured(
        _build_transitions(nodes, edges, damping),
        nodes="count_if(chance IS NULL)",
        has_hub=f"any(degree > {hub_degree})",
    )
    scores = project(transitions.filter("chance IS NULL"), "node", x0="1D")
    if not graph_stats["nodes"]:
        return scores.toDF("node", "share")
    walk_length = 2 * (
        log(graph_stats["nodes"] / (1 - damping)) / -log(damping) + 1 / (1 - damping)
    )
    for pass_index in range(_MAX_PASSES):
        iterates = materialize(
            _run_power_iterations(
                transitions, scores.select("node", "x0"), graph_stats["has_hub"]
            )
        )
        weights = (
            _solve_extrapolation_weights(iterates)
            if pass_index < _EXTRAPOLATION_PASSES
            else {_STEPS_PER_PASS: 1.0}
        )
        scores = project(
            iterates,
            "node",
            x0=" + ".join(f"{weight}D * x{step}" for step, weight in weights.items()),
            before=" + ".join(
                f"{weight}D * x{step - 1}" for step, weight in weights.items()
            ),
        )
        residual = f"max(abs(x0 - before) / (1 + abs(before) / {walk_length}D))"
        pass_stats = aggregate_by(scores, residual=residual, total="sum(x0)").first()
        if pass_stats.residual <= tolerance / 5:
            return project(scores, "node", share=f"x0 / {pass_stats.total}D")
    raise ArithmeticError(
        f"the ranks did not settle to within {tolerance} at a damping of {damping}"
    )


def _build_transitions(nodes: DataFrame, edges: DataFrame, damping: float) -> DataFrame:
    """Return each edge with its damped transition probability, ``chance``.

    Each node also gets a self-loop with a null ``chance``, which carries its earlier iterates forward.
    """
    source_stats = aggregate_by(edges, "source", total="sum(weight)", degree="count(*)")
    outgoing = join_skewed(edges, source_stats, ["source"])
    transitions = project(
        outgoing,
        "target",
        "degree",
        node="source",
        chance=f"{damping}D * weight / total",
    )
    return union(transitions, project(nodes, "node", target="node"))


def _run_power_iterations(
    transitions: DataFrame, scores: DataFrame, has_hub: bool
) -> DataFrame:
    """Iterate from ``x0`` and return the scores after step n as ``x<n>``, for each n that extrapolation needs."""
    for step in range(1, _STEPS_PER_PASS + 1):
        hinted_scores = scores.hint("merge")
        joined = (
            join_skewed(transitions, hinted_scores, ["node"])
            if has_hub
            else transitions.join(hinted_scores, "node")
        )
        previous_iterates = {
            f"x{i}": f"max(IF(chance IS NULL, x{i}, NULL))"
            for i in range(_EXTRAPOLATION_STEPS[0] - 1, step)
        }
        next_iterate = {f"x{step}": f"1 + sum(coalesce(chance, 0) * x{step - 1})"}
        scores = aggregate_by(
            joined, "target AS node", **previous_iterates, **next_iterate
        )
    return scores


def _solve_extrapolation_weights(iterates: DataFrame) -> dict[int, float]:
    """Return per-step weights that sum to 1 and minimize the sum of squared residuals."""
    products = (
        f"sum((x{a} - x{a - 1}) * (x{b} - x{b - 1}) / scale)"
        for a, b in product(_EXTRAPOLATION_STEPS, repeat=2)
    )
    scaled = project(iterates, "*", scale=f"1 + abs(x{_STEPS_PER_PASS})")
    gram = np.reshape(
        scaled.selectExpr(*products).first(), (len(_EXTRAPOLATION_STEPS), -1)
    )
    # Regularize the diagonal to keep the system solvable once the iterates have converged.
    weights = np.linalg.solve(
        gram + np.diag(1e-12 * gram.diagonal() + 1e-30),
        np.ones(len(_EXTRAPOLATION_STEPS)),
    )
    return dict(
        zip(_EXTRAPOLATION_STEPS, (weights / weights.sum()).tolist(), strict=True)
    )
