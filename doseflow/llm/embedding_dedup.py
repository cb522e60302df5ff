"""Near-duplicate detection for embeddings using multiprobe cross-polytope LSH.

See Andoni et al., "Practical and Optimal LSH for Angular Distance" (NeurIPS 2015). Each vector is
rotated by three rounds of random sign flips and fast Hadamard transforms, then hashed to the
nearest signed axis. Several such hashes are concatenated to form its home bucket in a hash table.
It also probes the buckets that differ in the lowest-margin hashes, so few tables are needed. Two
vectors form a candidate pair when the home bucket of one is a home or probe bucket of the other.
Candidates are verified by exact cosine similarity.

Identical vectors are deduplicated before hashing. Large buckets are salted and compared in tiles of
bounded size. Each tile returns one row per vector, with a match count and a component root, rather
than the matching pairs.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bool_or,
    coalesce,
    col,
    count,
    exists,
    forall,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    when,
)

from doseflow.llm.arrays import to_list_array
from doseflow.llm.linking import (
    explode_salts,
    salt_count,
    find_component_roots,
    find_local_components,
    node_salt,
    with_component_root,
)
from doseflow.llm.tasks import (
    content_hash,
    materialize_and_clean_shuffle,
    distribute_library,
)
from doseflow.operators.joins import lookup_join
from doseflow.storage.scratch import discard

_AXES = 64
_MAX_VALUES_PER_BATCH = 1 << 18
_BUCKET_KEYS = ["label", "dimensions", "bucket"]


def hadamard_transform(values: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform on axis 0, whose size must be a power of 2."""
    size = len(values)
    result = values / size**0.5
    for level in range(size.bit_length() - 1):
        low, high = result.reshape(1 << level, 2, -1).transpose(1, 0, 2)
        result = np.stack([low + high, low - high], axis=1)
    return result.reshape(values.shape)


def _normalize_rows(vectors: pa.ListArray) -> np.ndarray:
    """L2-normalize equal-length vectors in float64, scaling first to avoid overflow on squaring."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


@dataclass(frozen=True)
class CrossPolytopeIndex:
    """LSH index with `tables` hash tables, each keyed by `polytopes` concatenated 7-bit hashes.

    `probes` includes the home bucket. The defaults give 2^28 buckets per table and label, and over
    99% recall at cosine similarity 0.98 in any dimension.
    """

    tables: int = 8
    polytopes: int = 4
    probes: int = 4
    seed: int = 0

    def _rotated(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Rotate each vector once per table and polytope, and return the leading coordinates."""
        padded_dim = max(1 << (unit_vectors.shape[1] - 1).bit_length(), _AXES)
        signs_shape = 3, padded_dim, 1, self.tables, self.polytopes
        values = np.zeros((padded_dim, len(unit_vectors), 1, 1), np.float32)
        values[: unit_vectors.shape[1], :, 0, 0] = unit_vectors.T
        for signs in np.random.default_rng(self.seed).choice(
            np.float32([-1, 1]), signs_shape
        ):
            values = hadamard_transform(values * signs)
        return np.moveaxis(values[:_AXES], 0, -1)

    def _buckets(self, unit_vectors: np.ndarray) -> np.ndarray:
        rotated = self._rotated(unit_vectors)
        top_axes = np.argsort(-np.abs(rotated))[..., : self.probes]
        projections = np.take_along_axis(rotated, top_axes, -1)
        radix_powers = (2 * _AXES) ** np.arange(self.polytopes + 1)
        vertex_codes = (2 * top_axes + (projections < 0)) * radix_powers[:-1, None]
        home_buckets = vertex_codes[..., 0].sum(-1) + radix_powers[-1] * np.arange(
            self.tables
        )

        flat_shape = len(unit_vectors), self.tables, -1
        margins = (np.abs(projections[..., :1]) - np.abs(projections[..., 1:])).reshape(
            flat_shape
        )
        deltas = (vertex_codes[..., 1:] - vertex_codes[..., :1]).reshape(flat_shape)
        probe_deltas = np.take_along_axis(
            deltas, np.argsort(margins)[..., : self.probes - 1], -1
        )
        return np.concatenate(
            [home_buckets[..., None], home_buckets[..., None] + probe_deltas], axis=-1
        )

    def buckets(self, vectors: pa.ListArray) -> np.ndarray:
        """Return the home bucket followed by the probe buckets for each vector and hash table."""
        bucket_ids = np.empty((len(vectors), self.tables, self.probes), np.int64)
        dimensions = vectors.value_lengths().to_numpy()
        for dim in np.unique(dimensions):
            row_indices = np.flatnonzero(dimensions == dim)
            batch_size = max(
                _MAX_VALUES_PER_BATCH
                // (max(dim, _AXES) * self.tables * self.polytopes),
                1,
            )
            for batch_indices in np.split(
                row_indices, range(batch_size, len(row_indices), batch_size)
            ):
                bucket_ids[batch_indices] = self._buckets(
                    _normalize_rows(vectors.take(batch_indices))
                )
        return bucket_ids

    def verify(
        self, threshold: float, key: tuple[pa.Scalar, ...], tile: pa.Table
    ) -> pa.Table:
        """Verify a bucket's candidate pairs within one salt group or between two salt groups.

        A pair can collide in several buckets, so it is counted only in the one with the lowest ID.
        """
        bucket_id, low_salt, high_salt = (scalar.as_py() for scalar in key[-3:])
        buckets = tile["buckets"].combine_chunks().flatten().to_numpy()
        buckets = buckets.reshape(len(tile), self.tables, self.probes)
        salts, nodes, copy_counts = (
            tile[name].to_numpy() for name in ("lane", "node", "copies")
        )
        unit_vectors = _normalize_rows(tile["embedding"].combine_chunks())
        is_home_bucket = (buckets[:, :, 0] == bucket_id).any(axis=1)

        left = np.flatnonzero(salts == low_salt)
        right = np.flatnonzero(salts == high_salt)
        is_candidate = is_home_bucket[left, None] | is_home_bucket[right]
        is_match = is_candidate & (
            unit_vectors[left] @ unit_vectors[right].T >= threshold
        )
        src, dst = np.nonzero(
            np.triu(is_match, 1) if low_salt == high_salt else is_match
        )
        src, dst = left[src], right[dst]
        for table_buckets in buckets.transpose(1, 0, 2):
            if not len(src) or table_buckets.min() >= bucket_id:
                break
            is_new = ~(
                _probes_home_bucket(table_buckets, src, dst, bucket_id)
                | _probes_home_bucket(table_buckets, dst, src, bucket_id)
            )
            src, dst = src[is_new], dst[is_new]

        endpoints = np.concatenate([src, dst])
        neighbors = np.concatenate([dst, src])
        n_links = np.bincount(endpoints, copy_counts[neighbors], len(tile)).astype(
            np.int64
        )
        roots = nodes[find_local_components(len(tile), src, dst)]
        has_links = n_links > 0
        return pa.table(
            {
                "node": nodes[has_links],
                "other": roots[has_links],
                "n_links": n_links[has_links],
            }
        )


def _probes_home_bucket(
    table_buckets: np.ndarray,
    queries: np.ndarray,
    targets: np.ndarray,
    upper_bound: int,
) -> np.ndarray:
    """Check if each query shares or probes its target's home bucket with ID below `upper_bound`."""
    home_buckets = table_buckets[targets, :1]
    return (
        (table_buckets[queries] == home_buckets) & (home_buckets < upper_bound)
    ).any(axis=1)


def _is_valid_vector(vector: Column) -> Column:
    is_finite = forall(
        vector, lambda value: (F.abs(value) < float("inf")).eqNullSafe(True)
    )
    return is_finite & exists(vector, lambda value: value != 0)


def _deduplicate_vectors(keyed_df: DataFrame, index: CrossPolytopeIndex) -> DataFrame:
    @arrow_udf("array<long>")
    def compute_buckets(vectors: pa.Array) -> pa.Array:
        offsets = np.arange(len(vectors) + 1) * index.tables * index.probes
        return to_list_array(index.buckets(vectors).ravel(), offsets)

    distinct_df = keyed_df.filter(col("key").isNotNull()).groupBy(
        "key", "label", "embedding"
    )
    distinct_df = distinct_df.agg(
        count("*").alias("copies"), F.min("vec_id").alias("first_id")
    )
    new_columns = {
        "node": monotonically_increasing_id(),
        "dimensions": F.size("embedding"),
        "buckets": compute_buckets("embedding"),
    }
    return materialize_and_clean_shuffle(distinct_df.withColumns(new_columns), "points")


def _compare_bucket_tiles(
    distinct_df: DataFrame, index: CrossPolytopeIndex, threshold: float, lane_size: int
) -> DataFrame:
    """Verify the candidate pairs in each bucket, one tile at a time.

    Bucket sizes are computed from IDs alone, so vectors are replicated only to buckets that have
    candidate pairs.
    """
    probes_df = distinct_df.select(
        "node", *_BUCKET_KEYS[:2], posexplode("buckets").alias("pos", "bucket")
    )
    bucket_sizes_df = probes_df.groupBy(*_BUCKET_KEYS).agg(
        count("*").alias("members"),
        bool_or(col("pos") % index.probes == 0).alias("is_home"),
    )
    candidate_buckets_df = materialize_and_clean_shuffle(
        bucket_sizes_df.filter("members > 1 AND is_home").drop("is_home"), "buckets"
    )
    members_df = lookup_join(
        probes_df.drop("pos"),
        candidate_buckets_df,
        _BUCKET_KEYS,
        spread_by="node",
        how="inner",
    )
    members_df = members_df.join(
        distinct_df.select("node", "copies", "embedding", "buckets"), "node"
    )

    num_salts = salt_count("members", lane_size)
    salted_df = members_df.select(
        "*", node_salt(num_salts).alias("lane"), explode_salts(num_salts).alias("meets")
    )
    tiled_df = salted_df.withColumns(
        {"low": least("lane", "meets"), "high": greatest("lane", "meets")}
    )
    edges_df = tiled_df.groupBy(*_BUCKET_KEYS, "low", "high").applyInArrow(
        lambda key, tile: index.verify(threshold, key, tile),
        "node long, other long, n_links long",
    )
    return materialize_and_clean_shuffle(edges_df, "links")


def cluster_near_duplicate_vectors(
    vectors_df: DataFrame,
    threshold: float = 0.98,
    index: CrossPolytopeIndex = CrossPolytopeIndex(),
    lane_size: int = 400,
) -> DataFrame:
    """Assign each row of `vectors_df` (`vec_id`, `embedding`, `label`) to a near-duplicate cluster.

    Vectors with the same label and dimension match if their double-precision cosine similarity is
    at least `threshold`. `n_links` counts the other rows that match directly, `component_id` is the
    minimum ID in the connected component, and `kept` is true if that is the row's own ID.

    A row has no matches if its label is null, or if its vector is null, empty, all zeros or has a
    null or non-finite element. Duplicate rows match each other and get identical results. Null IDs
    sort last. Empty input returns no rows.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    distribute_library(vectors_df.sparkSession)
    is_valid = col("label").isNotNull() & _is_valid_vector(col("embedding"))
    dedup_key = when(is_valid, content_hash("label", "embedding")).alias("key")
    keyed_df = vectors_df.select("vec_id", "label", "embedding", dedup_key)

    distinct_df = _deduplicate_vectors(keyed_df, index)
    edges_df = _compare_bucket_tiles(distinct_df, index, threshold, lane_size)
    degrees_df = edges_df.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    components_df = with_component_root(
        distinct_df.select("key", "node", "copies", "first_id"),
        find_component_roots(edges_df),
    )
    components_df = materialize_and_clean_shuffle(
        components_df.join(degrees_df, "node", "left"), "classes"
    )
    discard(distinct_df, edges_df)

    min_ids_df = components_df.groupBy("root").agg(F.min("first_id").alias("smallest"))
    clusters_df = materialize_and_clean_shuffle(
        lookup_join(components_df, min_ids_df, "root", spread_by="node"), "classes"
    )
    joined_df = lookup_join(
        keyed_df.select("vec_id", "key"), clusters_df, "key", spread_by="vec_id"
    )
    n_links = coalesce("n_links", lit(0)) + coalesce(col("copies") - 1, lit(0))
    component_id = coalesce("smallest", "vec_id")
    return joined_df.select(
        "vec_id",
        n_links.alias("n_links"),
        component_id.cast("long").alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
    )
