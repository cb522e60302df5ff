"""Weighted PageRank implemented with iterative joins."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from doseflow.operators.joins import lookup_join
from doseflow.session import shuffle_partitions, create_isolated_session
from doseflow.storage.scratch import discard, materialize

_EDGES_PER_TASK = 25_000

# Below sqrt(2) - 1, the error shrinks over two blocks even after a worst-case extrapolation.
_DECAY_PER_BLOCK = 0.4

_ITERATION_SETTINGS = {
    # Partitioning is based on the edge count and must not be replanned from size estimates that
    # grow with every join. The edges are shuffled once; after that, only the masses are shuffled.
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.maxSinglePartitionBytes": str(2**63 - 1),
    # Every iteration generates the same code, so stable class names let Spark compile it once.
    "spark.sql.codegen.useIdInClassName": "false",
}


def pagerank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Compute the PageRank `score` of every `node` in `nodes`. Scores sum to 1.

    `edges` has one row per `source` and `target`, with a positive `weight`. A dangling node
    distributes its score evenly to all nodes. The L1 error of the scores is below `tolerance`.

    Dangling nodes contribute uniformly, like the random jump, so they only rescale the result. It
    is therefore enough to iterate `mass = 1 + damping * inflow` and normalise once at the end, and
    each iteration needs one shuffle and no global sum.
    """
    if not 0 < damping < 1:
        raise ValueError("damping must lie between 0 and 1")
    spark = nodes.sparkSession
    session = create_isolated_session(spark, _ITERATION_SETTINGS)
    transitions = materialize(
        _build_transitions(nodes, edges, damping), "flows", reader=session
    )
    num_partitions = min(
        transitions.count() // _EDGES_PER_TASK + 1, shuffle_partitions(spark)
    )
    session.conf.set("spark.sql.shuffle.partitions", num_partitions)

    transitions = transitions.repartition(num_partitions, "node").persist()
    try:
        masses, total_mass = _iterate_until_converged(transitions, damping, tolerance)
    finally:
        transitions.unpersist()
    scores = masses.select("node", (col("mass") / total_mass).alias("score"))
    return materialize(scores, "scores", reader=spark)


def _build_transitions(nodes: DataFrame, edges: DataFrame, damping: float) -> DataFrame:
    """Compute the damped transition probability from each `node` to each `target`.

    Every node also gets a zero-weight self-loop, so nodes without incoming edges are not dropped.
    """
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("outgoing"))
    transitions = lookup_join(edges, out_weights, "source", spread_by="target").select(
        col("source").alias("node"),
        "target",
        (damping * col("weight") / col("outgoing")).alias("part"),
    )
    return transitions.unionByName(
        nodes.select("node", col("node").alias("target"), lit(0.0).alias("part"))
    )


def _iterate_until_converged(
    transitions: DataFrame, damping: float, tolerance: float
) -> tuple[DataFrame, float]:
    """Return the converged masses and their sum, truncating lineage after each block of steps.

    Each block scales the error by at most `decay`, so its change bounds the remaining error. Once
    two blocks give an estimate of the convergence rate, the remaining geometric series is added in
    one step (Aitken extrapolation), which roughly halves the number of iterations.
    """
    steps_per_block = math.ceil(math.log(_DECAY_PER_BLOCK, damping))
    decay = damping**steps_per_block
    target = col("target").alias("node")
    next_mass = (1 + F.sum(col("part") * col("mass"))).alias("mass")
    metrics = F.sum("mass").alias("total"), F.sum(F.abs("change")).alias("change")

    start_masses = transitions.select("node").distinct().withColumn("mass", lit(1.0))
    previous_change, checkpoint = None, start_masses
    while True:
        masses = start_masses
        for _ in range(steps_per_block):
            masses = (
                transitions.join(masses.hint("shuffle_hash"), "node")
                .groupBy(target)
                .agg(next_mass)
            )
        deltas = masses.join(
            start_masses.toDF("node", "start").hint("shuffle_hash"), "node"
        ).select("node", "mass", (col("mass") - col("start")).alias("change"))
        observation = Observation()
        masses = materialize(deltas.observe(observation, *metrics), "masses")
        discard(checkpoint)
        checkpoint = masses
        total_mass = observation.get["total"] or 0.0
        change = observation.get["change"] or 0.0
        if 2 * change * decay / (1 - decay) <= tolerance * total_mass:
            return masses, total_mass

        convergence_rate = (
            min(change / previous_change, decay) if previous_change else 0.0
        )
        previous_change = None if previous_change else change
        extrapolated = col("mass") + col("change") * (
            convergence_rate / (1 - convergence_rate)
        )
        start_masses = masses.select("node", extrapolated.alias("mass"))
