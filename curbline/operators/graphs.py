"""Iterative graph algorithms on edge DataFrames with ``src`` and ``dst`` columns.

Each iteration consists of joins and aggregations and is checkpointed to shared storage, so an
executor failure recomputes only part of one iteration and Spark picks the next join strategy from
actual sizes. All algorithms run until convergence.
"""

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    stack,
    when,
)

from curbline.operators.joins import broadcast_if_small, union_all
from curbline.operators.partitions import coalesce_if_small
from curbline.session import core_count
from curbline.storage import Folder, materialize, scratch_folder, new_temp_folder

_WALK_STEPS_PER_PASS = 10
# A path counts as improved only if its cost drops by more than floating-point rounding error.
_COST_IMPROVEMENT_RATIO = 1 - 1e-12


class _IterationCheckpointer:
    """Checkpoints each iteration's result and discards the previous checkpoint."""

    def __init__(self, spark: SparkSession, label: str):
        self._folder = Folder(spark, new_temp_folder(spark, label))
        self._count = 0

    def store(self, df: DataFrame) -> DataFrame:
        self._count += 1
        checkpoint = materialize(df, self._folder / f"pass-{self._count}")
        if self._count > 1:
            self._folder.discard(f"pass-{self._count - 1}")
        return checkpoint

    def store_and_measure(
        self, df: DataFrame, metric: Column
    ) -> tuple[DataFrame, float]:
        """Checkpoint an iteration and observe an aggregate metric during the write."""
        observation = Observation()
        checkpoint = self.store(df.observe(observation, metric.alias("measure")))
        return checkpoint, observation.get["measure"] or 0


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, identified by the component's minimum node ID.

    The minimum nodes themselves are omitted from the result.

    Uses the alternating large-star and small-star steps of Kiveris et al., "Connected Components
    in MapReduce and Beyond" (2014). The number of iterations is logarithmic in the longest chain's
    length. A high-degree node's neighbours are aggregated to their minimum, never collected. That
    minimum is materialized before it is joined back, so adaptive execution can split skewed keys.
    """
    spark = edges.sparkSession
    checkpointer = _IterationCheckpointer(spark, "components")
    oriented_edges = (
        coalesce_if_small(edges)
        .filter(col("src") != col("dst"))
        .select(greatest("src", "dst").alias("high"), least("src", "dst").alias("low"))
    )
    while not _is_star_forest(oriented_edges):
        with scratch_folder(spark, "stars") as scratch:
            large_stars = _large_star(
                oriented_edges, _min_neighbours(oriented_edges, scratch / "before")
            )
            small_stars = _small_star(
                large_stars, _min_neighbours(large_stars, scratch / "after")
            )
            oriented_edges = coalesce_if_small(checkpointer.store(small_stars))
    return oriented_edges.toDF("node", "component")


def _min_neighbours(edges: DataFrame, location: str) -> DataFrame:
    """Compute and materialize the minimum of each node's lower-ID neighbours."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("least"))
    return coalesce_if_small(materialize(min_neighbours, location))


def _large_star(edges: DataFrame, min_neighbours: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that node's minimum lower-ID neighbour, if any."""
    joined = edges.join(min_neighbours.toDF("low", "least"), "low", "left")
    return joined.select("high", coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame, min_neighbours: DataFrame) -> DataFrame:
    """Connect each node and its lower-ID neighbours to the minimum of those neighbours."""
    leaf = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    return (
        edges.join(min_neighbours, "high")
        .select(leaf, "least")
        .toDF("high", "low")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a lower-ID neighbour has exactly one edge."""
    endpoints = edges.unpivot([], ["high", "low"], "end", "node")
    has_extra_edges = bool_or(col("end") == "high") & (count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(has_extra_edges.alias("unsettled"))
        .filter("unsettled")
        .isEmpty()
    )


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Compute the minimum ``cost`` from each ``src`` to every other reachable node ``dst``.

    ``edges`` must have one positive ``cost`` per pair. Each iteration extends only the paths that
    improved in the previous one, and only along edges with no known cheaper indirect path.
    """
    spark = edges.sparkSession
    checkpointer = _IterationCheckpointer(spark, "paths")
    paths = edges.filter(col("src") != col("dst")).select(
        "src", "dst", "cost", lit(True).alias("improved"), lit(True).alias("is_edge")
    )
    is_cheaper = F.min("cost") < F.min("earlier") * _COST_IMPROVEMENT_RATIO
    is_improved = coalesce(is_cheaper, lit(True))
    best_path_aggs = (
        F.min("cost").alias("cost"),
        is_improved.alias("improved"),
        (bool_or("is_edge") & ~is_improved).alias("is_edge"),
    )
    num_improved = None
    while num_improved != 0:
        active_edges = (
            paths.filter("is_edge")
            .select("src", "dst", "cost")
            .toDF("via", "dst", "leg_cost")
        )
        # Each path fans out over a node's edges, so spread even a small frontier across all cores.
        frontier = paths.filter("improved").repartition(core_count(spark), "src")
        extended_paths = (
            frontier.withColumnRenamed("dst", "via")
            .join(broadcast_if_small(active_edges), "via")
            .filter(col("src") != col("dst"))
            .select("src", "dst", (col("cost") + col("leg_cost")).alias("cost"))
        )
        candidates = union_all(
            [paths.withColumn("earlier", col("cost")), extended_paths]
        )
        paths, num_improved = checkpointer.store_and_measure(
            candidates.groupBy("src", "dst").agg(*best_path_aggs), count_if("improved")
        )
    return paths.select("src", "dst", "cost")


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-7
) -> DataFrame:
    """Compute the weighted PageRank ``score`` (stationary probability) of each ``node``.

    With probability ``damping`` the random walk follows an edge, chosen by ``weight``. Otherwise,
    and always at a dangling node, it teleports to a random node. Stops when the L1 change in scores
    over a full iteration is within ``tolerance``.
    """
    checkpointer = _IterationCheckpointer(edges.sparkSession, "ranks")
    transitions = materialize(_transition_probabilities(nodes, edges, damping))
    scores = (
        transitions.filter(isnull("src")).select("dst", "chance").toDF("node", "score")
    )
    transitions = broadcast_if_small(transitions)
    join_cond = col("node").eqNullSafe(col("src"))
    new_score = F.sum(col("score") * col("chance"))
    delta = 1.0
    while delta > tolerance:
        previous_scores = scores.select("node", col("score").alias("earlier"))
        scores = coalesce_if_small(scores)
        for _ in range(_WALK_STEPS_PER_PASS):
            scores = (
                scores.join(transitions, join_cond)
                .groupBy("dst")
                .agg(new_score)
                .toDF("node", "score")
            )
        score_pairs = (
            union_all([scores, previous_scores])
            .groupBy("node")
            .agg(F.sum("score").alias("score"), F.sum("earlier").alias("earlier"))
        )
        l1_distance = F.sum(F.abs(col("score") - col("earlier")))
        scores, delta = checkpointer.store_and_measure(score_pairs, l1_distance)
    scores = scores.filter(isnotnull("node"))
    total_score = scores.agg(F.sum("score")).scalar()
    return scores.select("node", (col("score") / total_score).alias("score"))


def _transition_probabilities(
    nodes: DataFrame, edges: DataFrame, damping: float
) -> DataFrame:
    """Compute transition probabilities (``chance``), routing teleports through a null hub node.

    The hub needs two transitions per node instead of one per pair, and conserves total probability
    without a global sum after each step. Its self-loop has probability 0.5, which prevents
    oscillation in a graph of dangling nodes without changing the nodes' relative scores.
    """
    out_weights = edges.groupBy("src").agg(F.sum("weight").alias("total"))
    edge_transitions = edges.join(out_weights, "src").select(
        "src", "dst", (col("weight") / col("total") * damping).alias("chance")
    )
    node, hub = col("src"), lit(None)
    teleport_prob = when(isnull("total"), 1.0).otherwise(1 - damping)
    hub_to_node_prob = 0.5 / nodes.agg(count("*")).scalar()
    teleports = stack(
        lit(3),
        node,
        hub,
        teleport_prob,
        hub,
        node,
        col("share"),
        hub,
        hub,
        col("share"),
    )
    sources = (
        nodes.toDF("src")
        .join(out_weights, "src", "left")
        .withColumn("share", hub_to_node_prob)
    )
    return edge_transitions.union(sources.select(teleports))
