"""Graph algorithms implemented as iterative joins. Each iteration is materialized to truncate lineage."""

from pyspark.sql import DataFrame

from tillhouse.frames import extend, project, aggregate_by, union
from tillhouse.operators.keyed import join_skewed
from tillhouse.sinks.scratch import materialize, materialize_measured


def ancestors(nodes: DataFrame) -> DataFrame:
    """Return the transitive closure ``(tree, node, ancestor, distance, is_root)`` of ``(tree, node, parent)`` rows.

    A node is its own ancestor at distance 0. Traversal stops at a missing parent or a cycle.
    Each iteration doubles the distance covered, so depth d takes log d iterations.
    """
    valid_parents = project(nodes, "tree", parent="node", is_root="false")
    flagged_nodes = extend(
        join_skewed(nodes, valid_parents, ["tree", "parent"], "left"),
        is_root="is_root IS NULL",
    )
    self_paths = project(
        flagged_nodes, "tree", "node", "is_root", ancestor="node", distance="0"
    )
    parent_edges = project(
        nodes.filter("parent != node"), "tree", "node", ancestor="parent", distance="1"
    )
    paths = union(
        self_paths,
        join_skewed(
            parent_edges, self_paths.drop("node", "distance"), ["tree", "ancestor"]
        ),
    )
    max_distance = 1
    while True:
        paths, metrics = materialize_measured(paths, farthest="max(distance)")
        if metrics["farthest"] != max_distance:
            return paths
        frontier = project(
            paths.filter(f"distance = {max_distance}"), "tree", "node", via="ancestor"
        )
        extensions = project(
            paths,
            "tree",
            "ancestor",
            "is_root",
            via="node",
            distance=f"distance + {max_distance}",
        )
        extended_paths = join_skewed(frontier, extensions, ["tree", "via"]).drop("via")
        paths = aggregate_by(
            union(paths, extended_paths),
            "tree",
            "node",
            "ancestor",
            "is_root",
            distance="min(distance)",
        )
        max_distance *= 2


def linked_groups(memberships: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for ``(node, mark)`` rows, treating nodes with the same ``mark`` as connected.

    The root is the minimum node of its connected component and has no row of its own. Nodes are linked
    to the minimum node of each ``mark`` rather than pairwise. ``memberships`` is read twice.
    """
    min_nodes = aggregate_by(memberships, "mark", root="min(node)")
    return connected_components(
        join_skewed(memberships, min_nodes, ["mark"])
        .filter("node != root")
        .select("node", "root")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root node to its component's minimum node, given ``(node, root)`` edges with ``root < node``.

    Alternates large-star and small-star (Kiveris et al., 2014) until every component is a star.
    """
    while True:
        edges = materialize(edges.distinct())
        endpoints = project(edges, "explode(array(node, root)) AS end", "root")
        min_neighbours, metrics = materialize_measured(
            aggregate_by(endpoints, "end", lowest="min(root)", degree="count(*)"),
            unsettled="count_if(lowest != end AND degree > 1)",
        )
        if not metrics["unsettled"]:
            return edges
        large_star_edges = (
            join_skewed(edges, project(min_neighbours, "lowest", root="end"), ["root"])
            .select("node", "lowest")
            .distinct()
        )
        edges_with_root = join_skewed(
            large_star_edges,
            aggregate_by(large_star_edges, "node", root="min(lowest)"),
            ["node"],
        )
        edges = project(
            edges_with_root, node="IF(lowest = root, node, lowest)", root="root"
        )
