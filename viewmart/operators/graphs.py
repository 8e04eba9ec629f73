"""Graph algorithms implemented as iterative joins and aggregations.

A graph is a DataFrame of edges from ``node`` to ``peer``, with a ``weight`` where required.
Each iteration is materialized to shared scratch storage, so losing an executor costs at most one
iteration. No step collects a node's adjacency list, so node degree is unbounded. Per-node tables
are shuffled rather than broadcast unless they are very small.
"""

import itertools
import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    max_by,
    pmod,
    size,
    stack,
    struct,
    when,
    xxhash64,
)

from viewmart.operators.execution import union_all
from viewmart.operators.joins import RepeatedJoin, iterative_join
from viewmart.operators.skew import HotKeys, hash_bucket
from viewmart.storage.scratch import ScratchTable, materialize

_NODE_ID_BUCKETS = 16_384
# Percentage of nodes that may change community per sweep. At 100, pairs would oscillate forever.
_MOVABLE_NODE_PERCENT = 70
# A single sweep may show no gain simply because of which nodes were sampled to move.
_MAX_STALLED_SWEEPS = 2


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` linked to another with its ``component``, identified by one member.

    Each iteration assigns every node to the minimum-hash node among itself and its neighbours,
    then contracts those groups. Reseeding the hash each time shrinks the graph by a constant
    factor, even along a chain.
    See Bögeholz et al., "In-database connected component analysis" (2020).
    """
    contractions = []
    edges = materialize(_drop_self_loops(_symmetrize_edges(edges)).distinct())
    while not edges.isEmpty():
        seed = lit(len(contractions))
        node_key, peer_key = (
            struct(xxhash64(seed, c), col(c).alias("id")) for c in ("node", "peer")
        )
        representative = F.min(least(node_key, peer_key))["id"].alias("component")
        contractions.append(edges.groupBy("node").agg(representative))
        edges = materialize(
            _drop_self_loops(_contract_graph(edges, contractions[-1])).distinct()
        )
    return (
        _compose_contractions(contractions)
        if contractions
        else edges.toDF("node", "component")
    )


def hop_distances(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each ``node`` reachable from ``sources``, with its shortest distance in ``hops``.

    Search depth is unbounded. Chains are first compressed into weighted edges, so the search takes
    one iteration per junction rather than one per hop.
    """
    distances = ScratchTable(edges.sparkSession)
    frontier = distances.add(
        sources.select("node").distinct().withColumn("hops", lit(0))
    )
    edges_to_non_sources = iterative_join(
        _drop_self_loops(edges), frontier.selectExpr("node AS peer"), ["peer"], "anti"
    )
    with RepeatedJoin(
        _compress_chains(materialize(edges_to_non_sources.distinct())), "node"
    ) as graph:
        while not frontier.isEmpty():
            candidates = graph.join(frontier).selectExpr(
                "peer AS node", "hops + length AS offer"
            )
            frontier = distances.add(
                union_all([candidates, distances.read()])
                .groupBy("node")
                .agg(F.min("offer").alias("offer"), F.min("hops").alias("known"))
                .where("offer < known OR known IS NULL")
                .selectExpr("node", "offer AS hops")
            )
    return distances.read().groupBy("node").agg(F.min("hops").alias("hops"))


def page_rank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return the PageRank ``score`` of each ``node`` after ``iterations`` from a uniform start.

    Scores propagate in proportion to edge weights. Dangling nodes redistribute their scores
    uniformly, and the scores sum to one.

    Each iteration propagates the previous scores one step and adds a uniform teleport term. The
    result is therefore a weighted sum of the uniform distribution propagated 0, 1, 2, ... steps.
    The loop only propagates, avoiding a global aggregation between iterations, and the teleport
    terms are computed afterwards.
    """
    node_ids, edges = _assign_node_ids(edges)
    outflow = edges.groupBy("node").agg(F.sum("weight").alias("outflow"))
    transition_weight = (damping * col("weight") / col("outflow")).alias("share")
    edges_with_outflow = iterative_join(edges, outflow, ["node"])
    transitions = materialize(
        edges_with_outflow.select("node", "peer", transition_weight)
    )

    walks = ScratchTable(edges.sparkSession)
    distribution = walks.add(
        node_ids.select("node", lit(0).alias("steps"), lit(1.0).alias("mass"))
    )
    group_keys = [col("peer").alias("node"), (col("steps") + 1).alias("steps")]
    mass = F.sum(col("mass") * col("share")).alias("mass")
    with RepeatedJoin(transitions, "node") as graph:
        for _ in range(iterations):
            distribution = walks.add(
                graph.join(distribution).groupBy(*group_keys).agg(mass)
            )

    mass_by_step = dict(walks.read().groupBy("steps").sum("mass").collect())
    teleport_term = lit(_compute_teleport_terms(mass_by_step, iterations))[col("steps")]
    scores = (
        walks.read()
        .groupBy("node")
        .agg(F.sum(col("mass") * teleport_term).alias("score"))
    )
    return scores.join(node_ids.hint("merge"), "node").selectExpr(
        "name AS node", "score"
    )


def detect_communities(edges: DataFrame, tolerance: float = 1e-3) -> DataFrame:
    """Return each ``node`` with its ``community`` (the minimum member) and community ``size``.

    Uses the Louvain method, ignoring edge direction. See Blondel et al., "Fast unfolding of
    communities in large networks" (2008). Nodes move to the neighbouring community with the largest
    modularity gain, and communities are then contracted into the nodes of the next level. Sweeps
    and levels continue while the gain exceeds ``tolerance``. Modularity discounts the edges
    expected from node degree alone, so a hub doesn't pull the whole graph into one community.
    """
    node_ids, edges = _assign_node_ids(edges)
    edges = _symmetrize_edges(edges)
    levels, gain = [], math.inf
    while gain > tolerance:
        edges = _contract_graph(edges, levels[-1]) if levels else edges
        edges = materialize(
            edges.groupBy("node", "peer").agg(F.sum("weight").alias("weight"))
        )
        level, gain = _raise_modularity(edges, tolerance)
        levels.append(level)
    members = materialize(
        _compose_contractions(levels).join(node_ids.hint("merge"), "node")
    )
    communities = members.groupBy("component").agg(
        F.min("name").alias("community"), count("*").alias("size")
    )
    labeled_members = iterative_join(members, communities, ["component"])
    return labeled_members.selectExpr("name AS node", "community", "size")


def _compress_chains(edges: DataFrame) -> DataFrame:
    """Extend each edge back to the nearest junction and record the path ``length``.

    A shortest path never backtracks. If an edge's source has exactly one incoming edge other than
    its reverse, that incoming edge is its only possible predecessor. This holds for directed and
    bidirectional chains and for trees. Pointer doubling follows these predecessors in a
    logarithmic number of iterations.
    """
    in_neighbours = edges.groupBy(col("peer").alias("node")).agg(
        count("*").alias("ways"),
        array_distinct(array(F.min("node"), F.max("node"))).alias("sides"),
    )
    predecessors = array_remove("sides", col("peer"))
    predecessor_edge = when(
        (col("ways") <= 2) & (size(predecessors) == 1), array(predecessors[0], "node")
    )
    paths = iterative_join(edges, in_neighbours, ["node"]).select(
        array("node", "peer").alias("edge"),
        "node",
        lit(1).alias("length"),
        predecessor_edge.alias("before"),
    )
    prev_unresolved_count = math.inf
    while True:
        paths = materialize(paths)
        unresolved_paths = paths.where("before IS NOT NULL")
        resolved_paths = paths.where("before IS NULL")
        # Paths that never resolve originate in a cycle with no incoming edges.
        if (unresolved_count := unresolved_paths.count()) in (0, prev_unresolved_count):
            paths_by_endpoints = resolved_paths.groupBy(
                "node", col("edge")[1].alias("peer")
            )
            return materialize(paths_by_endpoints.agg(F.min("length").alias("length")))
        prev_unresolved_count = unresolved_count
        predecessor_paths = paths.toDF("before", "start", "more", "further")
        extended_paths = iterative_join(
            unresolved_paths, predecessor_paths, ["before"], "inner"
        )
        paths = resolved_paths.union(
            extended_paths.selectExpr("edge", "start", "length + more", "further")
        )


def _assign_node_ids(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return a mapping from ``name`` to integer ``node`` ID, and the edges using those IDs.

    Integer IDs make later shuffles and aggregations cheaper. The IDs depend only on the names,
    so results are independent of cluster size.
    """
    edges = materialize(edges)
    bucket = hash_bucket(["name"], _NODE_ID_BUCKETS)
    row_number = (
        F.row_number().over(Window.partitionBy(bucket).orderBy("name")).cast("bigint")
    )
    node_ids = materialize(
        edges.select(explode(array("node", "peer")).alias("name"))
        .distinct()
        .withColumn("node", row_number * _NODE_ID_BUCKETS + bucket)
    )
    return node_ids, materialize(_contract_graph(edges, node_ids))


def _compute_teleport_terms(
    mass_by_step: dict[int, float], iterations: int
) -> list[float]:
    """Return the per-node teleport terms, latest first, that make each iteration sum to one."""
    terms: list[float] = []
    for _ in range(iterations + 1):
        propagated_mass = sum(
            term * mass_by_step.get(steps, 0.0) for steps, term in enumerate(terms, 1)
        )
        terms.insert(0, (1 - propagated_mass) / mass_by_step.get(0, 1.0))
    return terms


def _raise_modularity(edges: DataFrame, tolerance: float) -> tuple[DataFrame, float]:
    """Run Louvain local-moving sweeps until modularity stops improving.

    Returns each node's ``component`` and the modularity gain over singleton communities.
    """
    degrees = edges.groupBy("node").agg(F.sum("weight").cast("double").alias("degree"))
    state = materialize(degrees.withColumn("component", col("node")))
    total_degree = state.agg(F.sum("degree")).first()[0] or 1.0
    peer_degrees = state.select(col("node").alias("peer"), "degree")
    edges_with_degree = materialize(
        iterative_join(_drop_self_loops(edges), peer_degrees, ["peer"])
    )

    is_current = col("stays")
    degree = col("degree")
    volume_without_node = col("volume") - when(is_current, degree).otherwise(0)
    gain = col("weight") - degree * volume_without_node / total_degree
    # Break ties in favour of the current community, then by hash.
    tie_breaker = when(is_current, 1e-6).otherwise(
        hash_bucket(["component"], 10**6) * 1e-12
    )
    best_community = max_by("component", gain + tie_breaker).alias("component")
    # Summed over all nodes, this equals the pre-sweep modularity up to an additive constant.
    modularity_term = (F.max(when(is_current, gain)) / total_degree).alias("standing")
    best_state = state
    best_gain = 0.0
    stalled_sweeps = 0
    with RepeatedJoin(edges_with_degree, "node") as graph:
        for sweep in itertools.count():
            volumes = state.groupBy("component").agg(F.sum("degree").alias("volume"))
            assignments = iterative_join(state, volumes, ["component"])
            candidate_moves = graph.join(
                assignments.drop("degree"), sized_like=state
            ).drop("node")
            is_movable = (
                pmod(xxhash64(lit(sweep), "peer"), lit(100)) < _MOVABLE_NODE_PERCENT
            )
            candidate_communities = (
                union_all(
                    [
                        candidate_moves.where(is_movable).withColumnRenamed(
                            "peer", "node"
                        ),
                        assignments,
                    ]
                )
                .groupBy("node", "degree", "component", "volume")
                .agg(
                    coalesce(F.sum("weight"), lit(0)).alias("weight"),
                    bool_or(col("weight").isNull()).alias("stays"),
                )
            )
            next_state = materialize(
                candidate_communities.groupBy("node", "degree").agg(
                    best_community, modularity_term
                )
            )
            if sweep:
                current_gain = next_state.agg(F.sum("standing")).first()[0] or 0.0
                stalled_sweeps = (
                    0 if current_gain > best_gain + tolerance else stalled_sweeps + 1
                )
                if current_gain > best_gain:
                    best_state, best_gain = state, current_gain
                if stalled_sweeps == _MAX_STALLED_SWEEPS:
                    return best_state.select("node", "component"), best_gain
            state = next_state.drop("standing")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    endpoints = stack(lit(2), "node", "peer", "peer", "node").alias("node", "peer")
    return edges.select(endpoints, *edges.drop("node", "peer").columns)


def _drop_self_loops(edges: DataFrame) -> DataFrame:
    return edges.where(col("node") != col("peer"))


def _contract_graph(edges: DataFrame, node_mapping: DataFrame) -> DataFrame:
    """Relabel both endpoints of each edge using the (old ID, new ID) rows of ``node_mapping``."""
    contracted_edges = edges
    for endpoint in ("node", "peer"):
        joined_df = iterative_join(
            contracted_edges,
            node_mapping.toDF(endpoint, "component"),
            [endpoint],
            "inner",
            HotKeys(edges, [endpoint]),
        )
        contracted_edges = joined_df.drop(endpoint).withColumnRenamed(
            "component", endpoint
        )
    return contracted_edges


def _compose_contractions(contractions: Sequence[DataFrame]) -> DataFrame:
    """Map each node to its final component, composing from the last (smallest) contraction."""
    final_mapping = contractions[-1]
    for contraction in reversed(contractions[:-1]):
        joined_df = iterative_join(
            contraction, final_mapping.toDF("component", "final"), ["component"]
        )
        final_mapping = materialize(
            joined_df.selectExpr("node", "coalesce(final, component) AS component")
        )
    return final_mapping
