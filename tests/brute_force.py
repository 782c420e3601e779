"""Dense-matrix reference implementations for testing the distributed graph operators."""

from collections.abc import Mapping, Sequence

import numpy as np


def all_pairs_shortest_paths(
    costs: Mapping[tuple[int, int], float],
) -> dict[tuple[int, int], float]:
    """Return the shortest-path cost for each reachable pair of distinct nodes (Floyd-Warshall)."""
    nodes = sorted({node for edge in costs for node in edge})
    dist = np.array([[costs.get((src, dst), np.inf) for dst in nodes] for src in nodes])
    for via in range(len(nodes)):
        dist = np.minimum(dist, dist[:, [via]] + dist[[via], :])
    return {
        (nodes[i], nodes[j]): dist[i, j]
        for i, j in np.argwhere(dist < np.inf)
        if i != j
    }


def reference_pagerank(
    nodes: Sequence[int], weights: Mapping[tuple[int, int], int], damping: float = 0.85
) -> dict[int, float]:
    """Compute PageRank by raising the damped transition matrix to a high power."""
    transitions = np.array(
        [[weights.get((src, dst), 0) for dst in nodes] for src in nodes], float
    )
    transitions[transitions.sum(axis=1) == 0] = 1
    transitions = damping * transitions / transitions.sum(axis=1, keepdims=True) + (
        1 - damping
    ) / len(nodes)
    return dict(zip(nodes, np.linalg.matrix_power(transitions, 256)[0]))
