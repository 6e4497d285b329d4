"""Graph algorithms over groups of nodes.

The input is a table with a unique ``group`` and an array of its distinct ``nodes``. Two nodes are
neighbours if they share a group, but pairwise edges are never built: values propagate from nodes to
groups and back, so an iteration processes one row per membership. Intermediate results are
materialized to shared storage, and joins on high-degree nodes are salted.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    avg,
    bit_xor,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode,
    expr,
    first,
    lit,
    size,
    transform,
    xxhash64,
)

from silverreel.operators.conform import union_with_label, union_all
from silverreel.operators.skew import (
    join_key_totals,
    find_hot_keys,
    materialize_sizes,
    salted_join,
)
from silverreel.workspace import materialize, materialize_with_metrics

_LEVELS_PER_UNION = 32
_STEPS_PER_CHECK = 4

# Scales the number of tasks and output files down as each contraction shrinks the graph.
_MEMBERS_PER_TASK = 10_000


class ConvergenceError(RuntimeError):
    """Raised when an iterative algorithm does not converge to the requested tolerance."""


def explode_memberships(groups: DataFrame) -> DataFrame:
    """Return one row per ``group`` and ``node``."""
    return groups.select("group", explode("nodes").alias("node"))


def node_degrees(groups: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``degree``, the number of groups it belongs to."""
    return explode_memberships(groups).groupBy("node").agg(count("*").alias("degree"))


def _iter_contractions(
    groups: DataFrame,
) -> Iterator[tuple[DataFrame, DataFrame | None]]:
    """Contract the graph by merging nodes into neighbours until no group has more than one node.

    Yields each level's ``node`` to ``leader`` mapping and its hot leader keys, which only occur if
    there are high-degree nodes. A leader's ID is its hash. Hashing a single 64-bit integer is a
    permutation, so IDs never collide and each level gets a new random node order.
    """
    groups, metrics = materialize_with_metrics(groups, members=F.sum(size("nodes")))
    while True:
        candidates = groups.select(
            array_min(transform("nodes", lambda node: xxhash64(node))).alias("low"),
            "nodes",
        )
        num_partitions = math.ceil((metrics["members"] or 1) / _MEMBERS_PER_TASK)
        leaders, hot_keys = materialize_sizes(
            candidates.select("low", explode("nodes").alias("node"))
            .groupBy("node")
            .agg(F.min("low").alias("leader"), count("*").alias("degree"))
            .coalesce(num_partitions),
            ["node"],
            "degree",
        )
        leader_counts = leaders.groupBy("leader").count().coalesce(num_partitions)
        yield leaders.select("node", "leader"), (
            None
            if hot_keys is None
            else find_hot_keys(leader_counts, ["leader"], "count")
        )
        groups, metrics = materialize_with_metrics(
            salted_join(explode_memberships(groups), leaders, ["node"], hot_keys)
            .groupBy("group")
            .agg(collect_set("leader").alias("nodes"))
            .filter(size("nodes") > 1)
            .coalesce(num_partitions),
            members=F.sum(size("nodes")),
        )
        if not metrics["rows"]:
            return


def connected_components(groups: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``component`` (the smallest node ID in it) and the component's ``size``.

    Uses randomised contraction (Bögeholz et al., ICDE 2020): each node merges into the neighbour
    with the lowest hash, and groups reduced to one node are dropped. Each level shrinks the graph by
    a constant factor, so even a long chain needs only a logarithmic number of levels.
    """
    node_type = groups.schema["nodes"].dataType.elementType
    levels = list(
        _iter_contractions(
            materialize(groups.withColumn("nodes", col("nodes").cast("array<bigint>")))
        )
    )

    # Traverse the levels in reverse, assigning each node its leader's root. A leader missing from the
    # next level is itself a root. IDs can repeat across levels, so the root key includes the level.
    roots = levels[-1][0].selectExpr(
        "node", f"{len(levels)} AS level", "leader AS root"
    )
    for level, (leaders, hot_keys) in reversed(list(enumerate(levels[:-1], 1))):
        roots = salted_join(
            leaders,
            roots.withColumnRenamed("node", "leader"),
            ["leader"],
            hot_keys,
            "left",
        ).selectExpr(
            "node",
            f"coalesce(level, {level}) AS level",
            "coalesce(root, leader) AS root",
        )
    roots = materialize(roots)
    components = roots.groupBy("level", "root").agg(
        F.min("node").alias("component"), count("*").alias("size")
    )
    return join_key_totals(roots, components, ["level", "root"], "size").select(
        col("node").cast(node_type), col("component").cast(node_type), "size"
    )


def distances_from_hub(groups: DataFrame, source: int | None = None) -> DataFrame:
    """Return each ``node`` with the ``source`` and its ``distance`` from it in hops (null if unreachable).

    The source defaults to the highest-degree node. Uses breadth-first search. A node's neighbours
    can only be in the same level or an adjacent one, so earlier levels are not rescanned.
    """
    groups = materialize(groups)
    nodes, hot_keys = materialize_sizes(node_degrees(groups), ["node"], "degree")
    if source is None and (hub := nodes.orderBy(desc("degree"), "node").first()):
        source = hub.node
    source_column = lit(source).cast(nodes.schema["node"].dataType)

    frontier = recently_visited = nodes.filter(col("node") == source_column).select(
        "node"
    )
    levels = []
    for distance in itertools.count():
        levels.append(frontier.withColumn("distance", lit(distance)))
        if len(levels) == _LEVELS_PER_UNION:
            levels = [materialize(union_all(levels))]
        frontier_groups = salted_join(
            explode_memberships(groups), frontier, ["node"], hot_keys, "semi"
        ).select("group")
        neighbours = (
            explode_memberships(groups.join(frontier_groups, "group", "semi"))
            .select("node")
            .distinct()
        )
        # An anti join would be pushed below the distinct, where a high-degree node is still a hot key.
        unvisited = neighbours.join(
            recently_visited.withColumn("seen", lit(True)), "node", "left"
        ).filter("seen IS NULL")
        next_frontier, metrics = materialize_with_metrics(unvisited.select("node"))
        if not metrics["rows"]:
            break
        frontier, recently_visited = next_frontier, frontier.union(next_frontier)
    return nodes.join(union_all(levels), "node", "left").select(
        "node", source_column.alias("source"), "distance"
    )


def _chebyshev_weights(damping: float) -> Iterator[float]:
    """Yield Chebyshev acceleration weights for an iteration with eigenvalues between 0 and ``damping``."""
    spectral_radius = damping / (2 - damping)
    weight = 2.0
    yield 1.0
    while True:
        weight = 1 / (1 - spectral_radius**2 * weight / 4)
        yield weight


def _inflow(flow_col: str, damping: float) -> Column:
    """Return the inflow from a group to each of its nodes: their mean flow, with leaves solved analytically.

    Only linking (non-leaf) nodes have a value in ``flow_col``. A leaf's implied flow is
    ``1 - damping + damping * inflow``.
    """
    group_window = Window.partitionBy("group")
    leaf_count = col("size") - count(flow_col).over(group_window)
    linking_flow = coalesce(F.sum(flow_col).over(group_window), lit(0.0))
    return ((1 - damping) * leaf_count + linking_flow) / (
        col("size") - damping * leaf_count
    )


def _solve_linking_flows(
    links: DataFrame,
    state: DataFrame,
    hot_keys: DataFrame | None,
    damping: float,
    tolerance: float,
    max_steps: int,
) -> DataFrame:
    """Solve for each linking node's ``flow`` (score divided by degree) to within the relative ``tolerance``.

    An unaccelerated step multiplies the maximum error by at most ``damping``, so the change in one
    step gives an upper bound on the remaining error.
    """
    relaxation_factor = 2 / (2 - damping)
    estimate = col("guess")
    previous_estimate = col("last_guess")
    inflow = _inflow("guess", damping)
    for step, weight in enumerate(
        itertools.islice(_chebyshev_weights(damping), max_steps), 1
    ):
        relaxed = estimate + relaxation_factor * (col("flow") - estimate)
        state = (
            salted_join(
                links, state.select("node", "guess", "last_guess"), ["node"], hot_keys
            )
            .withColumn("inflow", inflow)
            .groupBy("node")
            .agg(
                ((1 - damping + damping * F.sum("inflow")) / count("*")).alias("flow"),
                first("guess").alias("guess"),
                first("last_guess").alias("last_guess"),
            )
            .withColumns(
                {
                    "guess": previous_estimate + weight * (relaxed - previous_estimate),
                    "last_guess": estimate,
                }
            )
        )
        if step % _STEPS_PER_CHECK == 0:
            max_residual = F.max(F.abs(col("flow") - previous_estimate))
            state, metrics = materialize_with_metrics(
                state, moved=max_residual, least=F.min("flow")
            )
            error_bound = (metrics["moved"] or 0) * damping / (1 - damping)
            if error_bound <= tolerance * ((metrics["least"] or 0) - error_bound):
                return state.select("node", "flow")
    raise ConvergenceError(
        f"PageRank has not reached its tolerance after {max_steps} steps"
    )


def pagerank(
    groups: DataFrame,
    damping: float = 0.85,
    tolerance: float = 0.01,
    max_steps: int = 400,
) -> DataFrame:
    """Return each ``node`` with its ``degree`` and PageRank ``score`` for a node-group-node random walk.

    Scores have a mean of 1, and each is guaranteed to be within the relative ``tolerance`` of its exact value.

    Most nodes are *leaves*, which belong to a single group. Their scores are derived from the rest of
    that group, so only *linking* nodes (degree > 1) are iterated. The walk is reversible, which lets
    Chebyshev acceleration converge in about a third as many steps as power iteration.
    """
    groups = materialize(groups.select("group", "nodes", size("nodes").alias("size")))
    memberships = groups.select("group", "size", explode("nodes").alias("node"))
    nodes, hot_keys = materialize_sizes(node_degrees(groups), ["node"], "degree")
    linking_nodes = nodes.filter("degree > 1").select("node")
    links = materialize(
        salted_join(memberships, linking_nodes, ["node"], hot_keys, "semi")
    )
    initial_state = linking_nodes.withColumns(
        {"guess": lit(0.5), "last_guess": lit(0.5)}
    )
    # Tighten the tolerance because normalizing to a mean of 1 can double the error.
    flows = _solve_linking_flows(
        links, initial_state, hot_keys, damping, tolerance / (2 + tolerance), max_steps
    )
    scores, metrics = materialize_with_metrics(
        salted_join(memberships, flows, ["node"], hot_keys, "left")
        .withColumn("inflow", _inflow("flow", damping))
        .groupBy("node")
        .agg(
            count("*").alias("degree"),
            (1 - damping + damping * F.sum("inflow")).alias("score"),
        ),
        mean=avg("score"),
    )
    return scores.withColumn("score", col("score") / lit(metrics["mean"]))


def propagate_labels(edges: DataFrame) -> DataFrame:
    """Detect communities in a bipartite graph by label propagation (Raghavan et al., 2007).

    ``edges`` has columns ``left``, ``right`` and ``weight``. Each left node starts with its ID as its
    label. The sides then alternate, each node taking the label with the highest total weight among
    its neighbours (the smallest label on a tie), until no label changes. Convergence is guaranteed:
    each change either increases the intra-community weight, or preserves it and lowers a label.

    Returns ``side``, ``node``, ``label``, and the node's edge weight ``inside`` its community and in ``total``.
    """
    edges = materialize(edges)
    left, left_hot_keys = materialize_sizes(
        edges.groupBy("left").count(), ["left"], "count"
    )
    _, right_hot_keys = materialize_sizes(
        edges.groupBy("right").count(), ["right"], "count"
    )

    def update_labels(
        side: str, other_side: str, labels: DataFrame, hot_keys: DataFrame | None
    ) -> DataFrame:
        return (
            salted_join(
                edges, labels.select(other_side, "label"), [other_side], hot_keys
            )
            .groupBy(side, "label")
            .agg(F.sum("weight").alias("votes"))
            .groupBy(side)
            .agg(
                expr("min_by(label, struct(-votes, label)) AS label"),
                F.max("votes").alias("inside"),
                F.sum("votes").alias("total"),
            )
        )

    left = left.withColumn("label", col("left"))
    fingerprint = None
    while True:
        right = update_labels("right", "left", left, left_hot_keys)
        left, metrics = materialize_with_metrics(
            update_labels("left", "right", right, right_hot_keys),
            fingerprint=bit_xor(xxhash64("left", "label")),
        )
        if metrics["fingerprint"] == fingerprint:
            break
        fingerprint = metrics["fingerprint"]
    sides = {"left": left, "right": update_labels("right", "left", left, left_hot_keys)}
    return union_with_label(
        "side",
        {
            side: labels.withColumnRenamed(side, "node")
            for side, labels in sides.items()
        },
    )
