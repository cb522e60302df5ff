"""Exact near-duplicate clustering using a vertically partitioned Jaccard similarity join.

See Rong et al., "Fast and Scalable Distributed Set Similarity Joins for Big Data Analytics" (ICDE
2017). The shingle hash space is range-partitioned into fragments, and each document's set is split
into matching segments. A pair's overlap is computed per fragment and then summed. The total overlap
and the two set sizes give the Jaccard similarity.

Candidate pairs are pruned with filters that introduce no false negatives:

- A document with too many shingles unique to it cannot match any other and is skipped.
- Documents with identical sets are deduplicated to a single representative.
- Prefix and positional filtering (Xiao et al., WWW 2008): matching sets share a shingle among the
  rarest fifth of each, early enough to still reach the required overlap. A widely quoted passage
  therefore generates no candidates.
- Sets that share a prefix shingle form a bucket and are first compared with a single anchor. After
  that, only pairs still in different clusters are compared, so a group of near-duplicates costs
  one comparison per member rather than one per pair.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bool_or,
    coalesce,
    col,
    count,
    least,
    lit,
    max_by,
    posexplode,
    size,
    struct,
    to_json,
    when,
)

from doseflow.llm.arrays import (
    arrays_to_list_array,
    to_list_array,
    lengths_to_offsets,
    window_hashes,
)
from doseflow.llm.linking import (
    explode_salts,
    salt_count,
    find_component_roots,
    node_salt,
    with_component_root,
)
from doseflow.llm.tasks import content_hash, materialize_and_clean_shuffle
from doseflow.llm.word_blocks import Block, WordBlocks
from doseflow.operators.joins import lookup_join
from doseflow.operators.keyed import keep_first
from doseflow.storage.large_rows import SMALL_ROW_GROUP_OPTIONS
from doseflow.storage.scratch import discard

_SHINGLE_SETS_SCHEMA = """doc_id long, row_key struct<high: long, low: long>, node long, n_shingles long,
    fingerprint binary, private int, prefix array<long>, segments array<array<long>>"""


@dataclass(frozen=True)
class JaccardJoin:
    """Matches sets of `width`-word shingles with a Jaccard similarity of at least `percent`%.

    `fragments` and `lane_size` only affect partitioning. Shingles are compared by 64-bit hashes.
    """

    width: int = 5
    percent: int = 80
    fragments: int = 8
    lane_size: int = 1000

    def _sets(self, block: Block) -> list[np.ndarray]:
        """Return the sorted, distinct shingle hashes of each document."""
        token_hashes = block.word_hashes[block.word_ids]
        shingle_hashes = window_hashes(token_hashes, self.width)
        shingle_sets = []
        for start, end in pairwise(block.offsets.tolist()):
            if end - start > self.width:
                shingles = np.sort(shingle_hashes[start : end - self.width + 1])
                shingle_sets.append(
                    shingles[np.append(True, shingles[1:] != shingles[:-1])]
                )
            else:
                shingle_sets.append(
                    window_hashes(token_hashes[start:end], max(end - start, 1))
                )
        return shingle_sets

    def count_shingles(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        shingles, doc_counts = np.unique(
            np.concatenate(self._sets(block)), return_counts=True
        )
        return shingles, doc_counts[:, None]

    def describe(self, block: Block, doc_freqs: np.ndarray) -> pa.RecordBatch:
        """Return each document's set size and, if it can match, fingerprint, prefix and segments.

        Shingles unique to a document are not stored, only counted in `private`.
        """
        shingle_sets = self._sets(block)
        sizes = [len(shingles) for shingles in shingle_sets]
        doc_freqs = doc_freqs[
            np.unique(np.concatenate(shingle_sets), return_inverse=True)[1]
        ]
        pivots = np.array(
            [(n << 64) // self.fragments for n in range(1, self.fragments)], np.uint64
        )
        fingerprints = []
        singleton_counts = []
        prefixes = []
        segments = []
        for shingles, freqs in zip(
            shingle_sets, np.split(doc_freqs, lengths_to_offsets(sizes)[1:-1])
        ):
            max_unmatched = len(shingles) * (100 - self.percent) // 100
            singleton_counts.append(np.count_nonzero(freqs == 1))
            if len(shingles) and singleton_counts[-1] <= max_unmatched:
                fingerprints.append(xxhash.xxh3_128_digest(shingles))
                rarest_first = np.argsort(freqs, kind="stable")
                prefixes.append(
                    shingles[rarest_first[singleton_counts[-1] : max_unmatched + 1]]
                )
                shared = shingles[freqs > 1]
                segments += np.split(shared, np.searchsorted(shared, pivots))
            else:
                fingerprints.append(None)
                prefixes.append(shingles[:0])
        segment_offsets = lengths_to_offsets(
            [self.fragments if fingerprint else 0 for fingerprint in fingerprints]
        )
        return pa.record_batch(
            {
                "doc_id": block.rows["doc_id"],
                "row_key": block.rows["row_key"],
                "node": block.first_row + np.arange(len(shingle_sets)),
                "n_shingles": sizes,
                "fingerprint": pa.array(fingerprints, pa.binary()),
                "private": np.int32(singleton_counts),
                "prefix": arrays_to_list_array(prefixes, np.int64),
                "segments": to_list_array(
                    arrays_to_list_array(segments, np.int64), segment_offsets
                ),
            }
        )

    def _suffices(self, overlap: Column, combined_size: Column) -> Column:
        return 100 * overlap >= self.percent * (combined_size - overlap)

    def _candidates(self, pairs: DataFrame) -> DataFrame:
        """Return distinct node pairs whose postings `one` and `two` pass the positional filter."""
        combined_size = col("one.size") + col("two.size")
        filtered_pairs = pairs.filter(
            self._suffices(least("one.rest", "two.rest"), combined_size)
        )
        return filtered_pairs.select(
            col("one.node").alias("node"),
            col("two.node").alias("other"),
            combined_size.alias("sizes"),
        ).distinct()

    def _linked(self, candidates: DataFrame, shingle_sets: DataFrame) -> DataFrame:
        """Return the candidates whose overlap, summed over fragments, meets the threshold."""
        segments = shingle_sets.select(
            "node", posexplode("segments").alias("fragment", "shingles")
        )
        segments = segments.filter(size("shingles") > 0)
        left_segments = lookup_join(
            candidates, segments, "node", spread_by="other", how="inner"
        )
        segment_pairs = lookup_join(
            left_segments,
            segments.toDF("other", "fragment", "others"),
            ["other", "fragment"],
            spread_by="node",
            how="inner",
            probe=candidates.withColumn("fragment", explode_salts(lit(self.fragments))),
        )
        partial_overlap = size(array_intersect("shingles", "others"))
        overlaps = segment_pairs.groupBy("node", "other", "sizes").agg(
            F.sum(partial_overlap).alias("overlap")
        )
        matches = overlaps.filter(self._suffices(col("overlap"), col("sizes")))
        return materialize_and_clean_shuffle(matches.select("node", "other"), "links")

    def _pairs_across_classes(self, members: DataFrame) -> DataFrame:
        """Pair the members outside their bucket's largest cluster with those of other clusters.

        Both sides are salted to limit skew, and each pair of salts gets its own join key.
        """
        cluster_sizes = members.groupBy("shingle", "root").count()
        mixed_buckets = cluster_sizes.groupBy("shingle").agg(
            max_by("root", "count").alias("largest"),
            F.sum("count").alias("everyone"),
            (F.sum("count") - F.max("count")).alias("outsiders"),
        )
        mixed_buckets = materialize_and_clean_shuffle(
            mixed_buckets.filter("outsiders > 0"), "mixed-buckets"
        )
        mixed_members = lookup_join(
            members, mixed_buckets, "shingle", spread_by="node", how="inner"
        )
        n_right_salts, n_left_salts = (
            salt_count(name, self.lane_size) for name in ("everyone", "outsiders")
        )
        outside_largest = col("root") != col("largest")
        salted_left = mixed_members.filter(outside_largest).select(
            "shingle",
            node_salt(n_left_salts).alias("down"),
            explode_salts(n_right_salts).alias("across"),
            "root",
            "one",
        )
        salted_right = mixed_members.select(
            "shingle",
            explode_salts(n_left_salts).alias("down"),
            node_salt(n_right_salts).alias("across"),
            when(outside_largest, col("root")).alias("rival"),
            col("one").alias("two"),
        )
        pairs = salted_left.join(salted_right, ["shingle", "down", "across"])
        return pairs.filter("rival IS NULL OR rival < root")

    def roots(self, shingle_sets: DataFrame) -> DataFrame:
        """Return the component roots of the distinct `shingle_sets`; see `find_component_roots`."""
        rank = col("private") + col("pos")
        posting = struct(
            rank.alias("rank"),
            "node",
            col("n_shingles").alias("size"),
            (col("n_shingles") - rank).alias("rest"),
        )
        postings = shingle_sets.select(
            "node", "n_shingles", "private", posexplode("prefix")
        )
        postings = postings.select(
            col("col").alias("shingle"), "node", posting.alias("one")
        )
        # Anchor on the member with the fewest rarer shingles, as it is most likely the original.
        buckets = postings.groupBy("shingle").agg(
            count("*").alias("n"), F.min("one").alias("two")
        )
        buckets = materialize_and_clean_shuffle(buckets.filter("n > 1"), "buckets")
        members = lookup_join(
            postings, buckets, "shingle", spread_by="node", how="inner"
        )
        members = materialize_and_clean_shuffle(members, "members")

        anchor_pairs = materialize_and_clean_shuffle(
            self._candidates(members.filter("node != two.node")), "candidates"
        )
        roots = find_component_roots(self._linked(anchor_pairs, shingle_sets))
        non_anchors = members.filter("n > 2 AND node != two.node").select(
            "shingle", "node", "one"
        )
        non_anchors = materialize_and_clean_shuffle(
            with_component_root(non_anchors, roots, spread_by="shingle"), "members"
        )
        remaining_pairs = materialize_and_clean_shuffle(
            self._candidates(self._pairs_across_classes(non_anchors)), "candidates"
        )
        discard(buckets, members, anchor_pairs, non_anchors)
        if remaining_pairs.isEmpty():
            return roots
        return find_component_roots(
            self._linked(remaining_pairs, shingle_sets).union(roots)
        )


def _assign_clusters(
    docs: DataFrame, join: JaccardJoin, **block_sizes: int
) -> DataFrame:
    passthrough_cols = col("doc_id").cast("long"), _row_key()
    with WordBlocks(docs, *passthrough_cols, key_bytes=4, **block_sizes) as corpus:
        shingled_docs = corpus.apply(
            join.describe, _SHINGLE_SETS_SCHEMA, corpus.ask(join.count_shingles)
        )
        shingle_sets = materialize_and_clean_shuffle(
            shingled_docs, "shingle-sets", **SMALL_ROW_GROUP_OPTIONS
        )

    sort_keys = col("doc_id").asc_nulls_last(), col("row_key")
    eligible_sets = shingle_sets.filter(col("fingerprint").isNotNull())
    distinct_sets = materialize_and_clean_shuffle(
        keep_first(eligible_sets, ["fingerprint"], *sort_keys),
        "sets",
        **SMALL_ROW_GROUP_OPTIONS,
    )
    summaries = materialize_and_clean_shuffle(
        shingle_sets.drop("private", "prefix", "segments"), "set-sizes"
    )
    discard(shingle_sets)

    components = with_component_root(
        distinct_sets.select("fingerprint", "node", "doc_id", "row_key"),
        join.roots(distinct_sets),
    )
    components = materialize_and_clean_shuffle(components, "classes")
    discard(distinct_sets)
    representatives = keep_first(components, ["root"], *sort_keys).select(
        "root", col("doc_id").alias("first_id"), col("node").alias("first_node")
    )
    clusters = lookup_join(
        components.select("fingerprint", "root"),
        representatives,
        "root",
        spread_by="fingerprint",
    )
    assignments = lookup_join(
        summaries,
        materialize_and_clean_shuffle(clusters, "classes"),
        "fingerprint",
        spread_by="node",
    )
    return assignments.select(
        "doc_id",
        "n_shingles",
        coalesce("first_id", "doc_id").alias("component_id"),
        (coalesce("first_node", "node") == col("node")).alias("kept"),
        "row_key",
    )


def _row_key() -> Column:
    return content_hash(col("doc_id").cast("long"), "text").alias("row_key")


def cluster_near_duplicates(
    docs: DataFrame, join: JaccardJoin = JaccardJoin(), **block_sizes: int
) -> DataFrame:
    """Return `n_shingles`, `component_id` and `kept` for each row of `docs` (`doc_id`, `text`).

    `component_id` is the smallest id in the cluster, and `kept` flags the single representative row
    with that id. Text is split on ASCII whitespace and A-Z is lowercased. A text shorter than the
    shingle width forms one shingle, and long texts are not truncated. A null or empty text has no
    shingles and matches nothing. Duplicate rows are clustered like any other copies, and one is
    kept. Null ids sort last. Empty input returns no rows.
    """
    return _assign_clusters(docs, join, **block_sizes).drop("row_key")


def drop_near_duplicates(
    docs: DataFrame, join: JaccardJoin = JaccardJoin()
) -> DataFrame:
    """Return the row that `cluster_near_duplicates` keeps for each cluster, with all its columns.

    Rows with the same id and text are deduplicated to one, even if the text has no words.
    """
    keep_flags = (
        _assign_clusters(docs, join)
        .groupBy("row_key")
        .agg(bool_or("kept").alias("kept"))
    )
    duplicate_keys = materialize_and_clean_shuffle(
        keep_flags.filter("NOT kept").select("row_key.*"), "near-duplicates"
    )
    # Flatten the key so the join reuses the partitioning and texts are shuffled only once.
    keyed_docs = docs.select(_row_key(), struct("*").alias("row")).select(
        "row_key.*", "row"
    )
    distinct_docs = keep_first(
        keyed_docs, duplicate_keys.columns, to_json(col("row").dropFields("text"))
    )
    return distinct_docs.join(
        duplicate_keys, duplicate_keys.columns, "left_anti"
    ).select("row.*")
