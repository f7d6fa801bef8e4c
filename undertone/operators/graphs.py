"""Graph algorithms implemented with joins and aggregations.

Each iteration checkpoints its state to shared scratch storage, so losing an executor costs at most one iteration.
"""

from collections.abc import Iterator
from itertools import count, pairwise

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from undertone.functions.sql import named
from undertone.sources.workspace import checkpoint, materialize

# Approximate number of edges per shard. Sharding a node's edges avoids skew from high-degree nodes.
SHARD_EDGES = 50_000
_EDGES_PER_PARTITION = 1_000_000
# Approximate number of edges per batch when merging components locally before the shuffle.
LOT_EDGES = 200_000
# PageRank extrapolates after each cycle. If that stalls, it falls back to plain iteration, which always converges.
_STEPS_PER_CYCLE = 4
_EXTRAPOLATED_CYCLES = 12


class WeightedGraph:
    """A directed graph for message passing. Edges are unique ``source, target, weight`` rows.

    ``nodes`` holds the ``out_weight`` and ``out_degree`` of every source or target ``node``. Inside a
    ``with`` block the edges are cached and partitioned by source, so each step shuffles only values.
    """

    def __init__(self, edges: DataFrame):
        edges = materialize(edges)
        endpoints = "inline(array((source AS node, weight AS weight), (target AS node, NULL AS weight)))"
        self.nodes = materialize(
            edges.selectExpr(endpoints)
            .groupBy("node")
            .agg(*named(out_weight="sum(weight)", out_degree="count(weight)"))
        )
        hubs = self.nodes.where(f"out_degree >= {SHARD_EDGES}").selectExpr(
            "node AS source", "out_degree"
        )
        shard_expr = f"pmod(xxhash64(target), coalesce(out_degree, 0) DIV {SHARD_EDGES} + 1) AS shard"
        sharded_edges = edges.join(hubs, "source", "left").selectExpr(
            "source", "target", "weight", shard_expr
        )
        # Cached partitions are never coalesced or split, so derive the partition count from the graph size.
        n_edges = edges.count()
        cores = edges.sparkSession.sparkContext.defaultParallelism
        n_partitions = max(
            min(cores, n_edges // SHARD_EDGES + 1), n_edges // _EDGES_PER_PARTITION
        )
        self._edges = sharded_edges.repartition(n_partitions, "source", "shard")

    def __enter__(self) -> "WeightedGraph":
        self._edges.persist().count()
        return self

    def __exit__(self, *_exc_info) -> None:
        self._edges.unpersist()

    def step(self, state: DataFrame, message_expr: str) -> DataFrame:
        """Send ``message_expr``, evaluated on ``state``, along all edges and add the weighted sum as ``received``.

        ``state`` is ``nodes`` plus any extra columns. A node sends no message if the expression is null.
        """
        messages = state.selectExpr(
            "node AS source",
            f"{message_expr} AS sent",
            f"explode(sequence(0L, out_degree DIV {SHARD_EDGES})) AS shard",
        )
        flows = self._edges.join(
            messages.where("sent IS NOT NULL").hint("shuffle_hash"), ["source", "shard"]
        )
        passthrough_aggs = {
            name: f"max({name})" for name in state.columns if name != "node"
        }
        return checkpoint(
            state.unionByName(
                flows.selectExpr("target AS node", "weight * sent AS flow"),
                allowMissingColumns=True,
            )
            .groupBy("node")
            .agg(*named(**passthrough_aggs, received="coalesce(sum(flow), 0D)"))
        )


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 0.009
) -> DataFrame:
    """Return weighted PageRank as ``node, rank``, with mean 1 and each rank within ``tolerance`` of its limit.

    Teleportation and dangling nodes contribute the same base value to every node, and ranks are proportional to it.
    Dangling nodes can therefore be ignored, and the final normalization is exact. Once no value changes by more
    than a given fraction of the base in one step, that fraction bounds the relative error of every value.
    """
    base = 1 - damping
    iterates = [f"x{step}" for step in range(_STEPS_PER_CYCLE + 1)]
    deltas = [f"({after} - {before})" for before, after in pairwise(iterates)]
    shift_exprs = [f"{after} AS {before}" for before, after in pairwise(iterates)]
    with WeightedGraph(edges) as graph:
        state, estimate = graph.nodes, "1D"
        for cycle in count():
            state = state.selectExpr(
                *graph.nodes.columns, *(f"{estimate} AS {name}" for name in iterates)
            )
            for _ in deltas:
                state = graph.step(state, f"{iterates[-1]} / out_weight").selectExpr(
                    *graph.nodes.columns,
                    *shift_exprs,
                    f"{base}D + {damping}D * received AS {iterates[-1]}",
                )
            weights = (
                _compute_extrapolation_weights(state, deltas)
                if cycle < _EXTRAPOLATED_CYCLES
                else np.eye(len(deltas))[-1]
            )
            estimate = _weighted_sum_expr(weights, iterates[1:])
            max_delta, mean = state.selectExpr(
                f"max(abs({_weighted_sum_expr(weights, deltas)}))", f"avg({estimate})"
            ).first()
            if max_delta is None or max_delta <= base * tolerance / 2:
                return state.selectExpr("node", f"({estimate}) / {mean or 1}D AS rank")


def _compute_extrapolation_weights(state: DataFrame, deltas: list[str]) -> np.ndarray:
    """Return weights that sum to 1 and minimize the norm of the weighted sum of ``deltas``.

    Combining the iterates with these weights (reduced rank extrapolation) more than halves the number of steps.
    """
    products = state.selectExpr(
        *(f"coalesce(sum({a} * {b}), 0D)" for a in deltas for b in deltas)
    ).first()
    gram = np.reshape(products, (len(deltas), len(deltas)))
    weights = np.linalg.solve(
        gram / (gram.trace() or 1) + 1e-14 * np.eye(len(deltas)), np.ones(len(deltas))
    )
    return weights / weights.sum()


def _weighted_sum_expr(weights: np.ndarray, columns: list[str]) -> str:
    return " + ".join(
        f"{weight}D * {column}" for weight, column in zip(weights, columns)
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, component`` for the undirected edges ``a, b``. The component ID is an arbitrary member node.

    Uses randomized contraction: each iteration rehashes the nodes and merges each one into the lowest-hash node it is
    known to be connected to. This includes its neighbours, so the graph shrinks by a constant factor regardless of
    topology, and even long chains need few iterations (Bögeholz, Brand and Todor, "In-database Connected Component
    Analysis", ICDE 2020).
    """
    mappings = []
    edges = materialize(edges)
    for step in count():
        component_agg = named(
            component=f"min_by(leader, (xxhash64({step}, leader), leader))"
        )
        coalesced_edges = edges.coalesce(edges.count() // LOT_EDGES + 1)
        mapping = materialize(
            _find_local_components(coalesced_edges, step)
            .groupBy("node")
            .agg(*component_agg)
        )
        mappings.append(mapping)
        edges = materialize(
            edges.join(mapping.toDF("a", "new_a"), "a")
            .join(mapping.toDF("b", "new_b"), "b")
            .where("new_a != new_b")
            .selectExpr("least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b")
            .distinct()
        )
        if edges.isEmpty():
            break
    components = mappings.pop()
    for mapping in reversed(mappings):
        components = mapping.join(
            components.toDF("component", "final"), "component", "left"
        ).selectExpr("node", "coalesce(final, component) AS component")
    return components


def merge_components(leader: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return ``leader``, which maps each node to the lowest node in its component, after adding the edges ``a, b``."""
    while (leader[a] != leader[b]).any():
        np.minimum.at(
            leader, np.maximum(leader[a], leader[b]), np.minimum(leader[a], leader[b])
        )
        while (leader[leader] != leader).any():
            leader = leader[leader]
    return leader


def _coalesce_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= LOT_EDGES:
            yield pd.concat(buffer)
            buffer = []
    if buffer:
        yield pd.concat(buffer)


def _find_local_components(edges: DataFrame, seed: int) -> DataFrame:
    """Return ``node, leader``, where ``leader`` is the lowest-hash node connected to ``node`` within an edge batch."""

    def assign_leaders(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in _coalesce_batches(batches):
            hash_order = np.argsort(np.concatenate([batch.hash_a, batch.hash_b]))
            nodes = pd.Index(np.concatenate([batch.a, batch.b])[hash_order]).unique()
            leader = merge_components(
                np.arange(len(nodes)),
                nodes.get_indexer(batch.a),
                nodes.get_indexer(batch.b),
            )
            yield pd.DataFrame({"node": nodes, "leader": nodes[leader]})

    node_type = edges.schema["a"].dataType.simpleString()
    hashed_edges = edges.selectExpr(
        "a", "b", f"xxhash64({seed}, a) AS hash_a", f"xxhash64({seed}, b) AS hash_b"
    )
    return hashed_edges.mapInPandas(
        assign_leaders, f"node {node_type}, leader {node_type}"
    )


def find_tree_roots(nodes: DataFrame) -> DataFrame:
    """Replace ``parent`` (null for roots) with ``root`` and ``depth`` for each ``node`` in a forest.

    Pointer jumping doubles the distance covered in each iteration, so the iteration count is logarithmic in the depth.
    """
    state = materialize(
        nodes.selectExpr(
            "* EXCEPT (parent)",
            "coalesce(parent, node) AS root",
            "int(parent IS NOT NULL) AS depth",
            "parent IS NULL AS arrived",
        )
    )
    while not state.where("NOT arrived").isEmpty():
        ancestors = state.selectExpr("node AS root", "(root, depth, arrived) AS above")
        state = materialize(
            state.join(ancestors, "root").selectExpr(
                "* EXCEPT (root, depth, arrived, above)",
                "above.root",
                "depth + above.depth AS depth",
                "above.arrived",
            )
        )
    return state.drop("arrived")
