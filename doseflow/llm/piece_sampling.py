"""Sample distinct SentencePiece segmentations and decode piece ids.

Adding Gumbel noise to the log probability of every segmentation and keeping the top k samples k of
them without replacement (Kool et al., "Stochastic Beams and Where to Find Them", ICML 2019). An
A* search finds those k without enumerating the rest (Maddison et al., "A* Sampling", NeurIPS 2014).
Its priority queue holds sets of paths, each keyed by its maximum perturbed score. That maximum is
Gumbel-distributed with location equal to the set's log probability mass, which the lattice gives
exactly, so it can be sampled before the path that attains it.
"""

from __future__ import annotations

import heapq
import math
import random
from itertools import count
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    arrow_udf,
    coalesce,
    col,
    isnotnull,
    lit,
    make_valid_utf8,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from doseflow.llm.arrays import arrays_to_list_array
from doseflow.llm.piece_lattice import Lattice, vocabulary_of
from doseflow.llm.tasks import map_slices, distribute_library, text_or_empty

_NO_EDGES = np.empty(0, np.int32)
_END_SENTINEL = 1 << 40
_SAMPLES_SCHEMA = """doc_id long, sample int, ids array<int>, log_probability double,
    perturbed_score double, log_inclusion double, round_trip boolean"""


class _SampledPath(NamedTuple):
    """A sampled path. `tails[i]` is the log probability of the suffix starting at step `i`."""

    edges: np.ndarray
    tails: np.ndarray
    score: float


class _SearchRegion(NamedTuple):
    """The set of paths that share the first `steps` edges of the reference path `beside`.

    If `turn` is set, includes only paths that take that edge next. Otherwise, excludes only `beside`.
    """

    beside: _SampledPath
    steps: int
    turn: int | None = None


class _AStarSearch:
    """A* search over one text. The caller completes each `prefix` with a sampled suffix."""

    def __init__(self, lattice: Lattice, seed: int):
        self._lattice = lattice
        self._agenda: list[tuple[float, int, _SearchRegion]] = []
        self._arrival = count()
        self.random = random.Random(seed)
        self.found: list[_SampledPath] = []
        self.prefix: np.ndarray | None = _NO_EDGES
        self._score = self._gumbel(0.0, math.inf)

    def _gumbel(self, log_mass: float, upper_bound: float) -> float:
        """Sample from a Gumbel distribution with location `log_mass`, truncated at `upper_bound`."""
        noise = math.log(self.random.expovariate(1.0) or math.ulp(0.0)) - log_mass
        return -(
            max(noise, -upper_bound) + math.log1p(math.exp(-abs(noise + upper_bound)))
        )

    def _log_mass(self, region: _SearchRegion) -> float:
        """Return the region's log probability, or negative infinity if it is empty."""
        suffix_log_prob = region.beside.tails[region.steps]
        prefix_log_prob = region.beside.tails[0] - suffix_log_prob
        if region.turn is not None:
            return prefix_log_prob + self._lattice.log_chance[region.turn]
        return (
            prefix_log_prob + math.log(-math.expm1(suffix_log_prob))
            if suffix_log_prob < 0
            else -math.inf
        )

    def _push(self, score: float, region: _SearchRegion) -> None:
        heapq.heappush(self._agenda, (-score, next(self._arrival), region))

    def complete(self, suffix: np.ndarray) -> None:
        """Emit `prefix` plus `suffix` as the region's best path and requeue its remaining paths."""
        edges = np.concatenate([self.prefix, suffix])
        suffix_log_probs = np.zeros(len(edges) + 1)
        np.cumsum(
            self._lattice.log_chance[edges[::-1]], out=suffix_log_probs[:-1][::-1]
        )
        self.found.append(_SampledPath(edges, suffix_log_probs, self._score))
        remaining_region = _SearchRegion(self.found[-1], len(self.prefix))
        if (log_mass := self._log_mass(remaining_region)) > -math.inf:
            self._push(self._gumbel(log_mass, self._score), remaining_region)
        self.prefix = None

    def advance(self) -> None:
        """Split regions until the best one branches off all emitted paths, and set `prefix` from it."""
        while self._agenda and self.prefix is None:
            neg_score, _, (path, depth, branch_edge) = heapq.heappop(self._agenda)
            self._score = -neg_score
            if branch_edge is not None:
                self.prefix = np.append(path.edges[:depth], np.int32(branch_edge))
                return
            while len(out_edges := self._lattice.alternatives(path.edges[depth])) == 1:
                depth += 1
            subregions = [
                _SearchRegion(path, depth, edge)
                for edge in out_edges
                if edge != path.edges[depth]
            ]
            subregions.append(_SearchRegion(path, depth + 1))
            log_masses = [self._log_mass(region) for region in subregions]
            max_log_mass = max(log_masses)
            (argmax_region,) = self.random.choices(
                subregions,
                [math.exp(log_mass - max_log_mass) for log_mass in log_masses],
            )
            for region, log_mass in zip(subregions, log_masses):
                if region is argmax_region:
                    self._push(self._score, region)
                elif log_mass > -math.inf:
                    self._push(self._gumbel(log_mass, self._score), region)

    def log_inclusion(self, path: _SampledPath) -> float:
        """Return the log probability that `path`, once perturbed, outscores all unemitted paths."""
        if not self._agenda:
            return 0.0
        margin = path.tails[0] + self._agenda[0][0]
        return (
            margin
            if margin < -30
            else math.log(-math.expm1(-math.exp(min(margin, 30))))
        )


def search_segmentations(
    lattice: Lattice, seeds: list[int], samples: int
) -> list[_AStarSearch]:
    """Run the searches for all texts in lockstep so that path sampling can be batched."""
    searches = [_AStarSearch(lattice, seed) for seed in seeds]
    for _ in range(samples):
        for search in searches:
            search.advance()
        prefixes = [search.prefix for search in searches]
        if all(prefix is None for prefix in prefixes):
            break
        prefix_lengths = [
            _END_SENTINEL if edges is None else lattice.length[edges].sum()
            for edges in prefixes
        ]
        stream_seeds = np.array(
            [search.random.getrandbits(64) for search in searches], np.uint64
        )
        for search, suffix in zip(
            searches, lattice.draw(np.array(prefix_lengths), stream_seeds)
        ):
            if search.prefix is not None:
                search.complete(suffix)
    return searches


def sample_segmentations(
    docs: DataFrame,
    model_path: str,
    samples: int = 3,
    alpha: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Sample up to `samples` distinct segmentations of each full `text` without replacement.

    Each row has `doc_id`, a zero-based `sample` index in sampling order, the piece `ids`, their
    `log_probability` and `perturbed_score`, and `round_trip`: whether the ids decode to the text.
    Weighting samples by `exp(log_probability - log_inclusion)` gives unbiased estimates over all
    segmentations. A lower `alpha` flattens the distribution.

    Sampling depends only on `seed`, the id and the text, so retries and duplicate rows produce the
    same samples; null ids are valid keys. Texts are not normalised and may have any length. If a text
    has fewer than `samples` segmentations, all are returned with inclusion probability 1. Null or
    empty text yields one sample with empty `ids`, and empty input returns no rows. The model file
    only needs to exist on the driver.
    """
    if samples < 1:
        raise ValueError("at least one sample is needed")
    model_broadcast = docs.sparkSession.sparkContext.broadcast(
        Path(model_path).read_bytes()
    )
    schema = StructType.fromDDL(_SAMPLES_SCHEMA)

    def encode_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        vocabulary = vocabulary_of(model_broadcast.value)
        lattice = Lattice(vocabulary, batch["text"], alpha)
        seeds = batch["seed"].to_numpy().view(np.uint64).tolist()
        records = [
            (
                row_index,
                sample_index,
                path.edges,
                path.tails[0],
                path.score,
                search.log_inclusion(path),
            )
            for row_index, search in enumerate(
                search_segmentations(lattice, seeds, samples)
            )
            for sample_index, path in enumerate(search.found)
        ]
        row_indices, sample_indices, paths, *scores = map(list, zip(*records))
        ids = arrays_to_list_array([lattice.piece[edges] for edges in paths], np.int32)
        source_rows = batch.take(row_indices)
        round_trip = pc.equal(
            vocabulary.decode(ids), source_rows["text"].cast(pa.binary())
        )
        columns = [
            source_rows["doc_id"],
            np.int32(sample_indices),
            ids,
            *map(np.array, scores),
            round_trip,
        ]
        return pa.record_batch(columns, schema.names)

    doc_id = col("doc_id").cast("long")
    seeded_df = docs.select(
        doc_id, xxhash64(lit(seed), doc_id).alias("seed"), text_or_empty()
    )
    return map_slices(seeded_df, encode_batch, schema)


def decode_piece_ids(spark: SparkSession, ids: Column | str, model_path: str) -> Column:
    """Decode an array of piece `ids` to text.

    A null array returns null. Null and control ids are skipped, invalid UTF-8 bytes become U+FFFD,
    and an out-of-vocabulary id raises an error.
    """
    model_broadcast = spark.sparkContext.broadcast(Path(model_path).read_bytes())

    @arrow_udf("binary")
    def decode(id_lists: pa.Array) -> pa.Array:
        return vocabulary_of(model_broadcast.value).decode(id_lists)

    distribute_library(spark)
    non_null_ids = coalesce(array_compact(ids), array()).cast("array<int>")
    return when(isnotnull(ids), make_valid_utf8(decode(non_null_ids).cast("string")))
