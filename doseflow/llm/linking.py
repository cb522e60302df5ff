"""Connected components, and salting helpers to spread a large bucket's comparisons across tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    explode,
    lit,
    pmod,
    sequence,
    try_divide,
    xxhash64,
)

from doseflow.llm.tasks import map_batches
from doseflow.operators.components import stars
from doseflow.operators.joins import lookup_join

_MAX_EDGES_PER_BATCH = 1 << 20


def find_local_components(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node in each node's connected component, given edges `src[i]`-`dst[i]`."""
    roots = np.arange(n_nodes)
    while (is_unmerged := roots[src] != roots[dst]).any():
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots


def _contract_partition_edges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def contract_edges(edges: list[np.ndarray]) -> pa.RecordBatch:
        nodes, endpoints = np.unique(np.hstack(edges), return_inverse=True)
        roots = nodes[find_local_components(len(nodes), *endpoints.reshape(2, -1))]
        return pa.record_batch({"node": nodes, "other": roots})

    edge_buffer: list[np.ndarray] = []
    for batch in batches:
        edge_buffer.append(
            np.stack([batch["node"].to_numpy(), batch["other"].to_numpy()])
        )
        if sum(chunk.shape[1] for chunk in edge_buffer) >= _MAX_EDGES_PER_BATCH:
            yield contract_edges(edge_buffer)
            edge_buffer = []
    if edge_buffer:
        yield contract_edges(edge_buffer)


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Return the `root` of each `node` connected to a smaller node by `edges` (`node`, `other`).

    Each task first contracts its edges locally, which saves most of the distributed iterations.
    """
    rebalanced_edges = edges.select("node", "other").hint("rebalance", "other")
    return stars(
        map_batches(
            rebalanced_edges, _contract_partition_edges, "node long, other long"
        ),
        "node",
        "other",
    )


def with_component_root(
    df: DataFrame, roots: DataFrame, spread_by: str = "node"
) -> DataFrame:
    """Add the `root` of each row's `node`, defaulting to itself if no smaller node is connected."""
    joined = lookup_join(df, roots, "node", spread_by=spread_by)
    return joined.withColumn("root", coalesce("root", "node"))


def salt_count(bucket_size: Column | str, rows_per_salt: int) -> Column:
    """Return the number of salts needed to split a bucket into groups of about `rows_per_salt`."""
    return ceil(try_divide(bucket_size, lit(rows_per_salt))).cast("int")


def node_salt(n_salts: Column) -> Column:
    """Return a deterministic salt derived from the hash of the row's `node`."""
    return pmod(xxhash64("node"), n_salts).cast("int")


def explode_salts(n_salts: Column) -> Column:
    """Return a generator column that replicates a row once per salt value."""
    return explode(sequence(lit(0), n_salts - 1))
