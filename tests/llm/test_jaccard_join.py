from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from doseflow.llm.jaccard_join import (
    JaccardJoin,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from doseflow.llm.linking import find_local_components
from doseflow.llm.queries import jaccard_classes
from tests.comparing import assert_rows_equal
from tests.llm.corpus import (
    ascii_lower,
    documents,
    build_edge_case_documents,
    generate_text,
    find_component_min_ids,
    read_table_rows,
    split_words,
)


def brute_force_jaccard_clusters(
    rows: list[tuple], width: int = 5, percent: int = 80
) -> list[tuple]:
    shingle_sets = []
    for row in rows:
        words = split_words(ascii_lower(row[1]))
        starts = range(max(len(words) - width, 0) + 1) if words else ()
        shingle_sets.append({" ".join(words[i : i + width]) for i in starts})

    def meets_threshold(left: set, right: set) -> bool:
        min_size, max_size = sorted([len(left), len(right)])
        if not min_size or 100 * min_size < percent * max_size:
            return False
        overlap = len(left & right)
        return 100 * overlap >= percent * (min_size + max_size - overlap)

    ids = [row[0] for row in rows]
    edges = [
        (a, b)
        for a, b in combinations(range(len(rows)), 2)
        if meets_threshold(shingle_sets[a], shingle_sets[b])
    ]
    return list(zip(ids, map(len, shingle_sets), find_component_min_ids(ids, edges)))


def generate_numbered_words(prefix: str, start: int, stop: int) -> str:
    return " ".join(f"{prefix}{n}" for n in range(start, stop))


def test_clusters_match_brute_force(spark, corpus_dir):
    assert_rows_equal(
        jaccard_classes(spark, corpus_dir).drop("kept"),
        brute_force_jaccard_clusters(read_table_rows(corpus_dir)),
    )


def test_threshold_is_inclusive_and_clustering_is_transitive(spark):
    texts = [
        *[generate_numbered_words("a", 0, 84), generate_numbered_words("a", 0, 104)],
        *[generate_numbered_words("b", 0, 83), generate_numbered_words("b", 0, 104)],
        *[
            generate_numbered_words("c", 10 * step, 10 * step + 104)
            for step in range(5)
        ],
        *["Few Words", "few\twords\n", "few words É", "few words é"],
    ]
    actual_df = cluster_near_duplicates(documents(spark, texts)).select(
        "doc_id", "component_id", "kept"
    )
    component_ids = [0, 0, 2, 3, 4, 4, 4, 4, 4, 9, 9, 11, 12]
    assert_rows_equal(
        actual_df, [(n, min_id, n == min_id) for n, min_id in enumerate(component_ids)]
    )


@pytest.mark.parametrize(("width", "percent", "vocabulary"), [(1, 80, 22), (2, 60, 4)])
def test_finds_similar_pairs_missed_by_anchors(
    spark, no_broadcast, width, percent, vocabulary
):
    rng = random.Random(width)
    words = [f"w{n}" for n in range(vocabulary)]
    rows = [(n, " ".join(rng.choices(words, k=rng.randint(3, 18)))) for n in range(400)]
    join = JaccardJoin(width, percent, fragments=3, lane_size=16)
    actual_df = cluster_near_duplicates(
        documents(spark, rows), join, block_bytes=2000, shard_words=900
    )
    assert_rows_equal(
        actual_df.drop("kept"), brute_force_jaccard_clusters(rows, width, percent)
    )


def test_near_duplicates_and_shared_passages_avoid_quadratic_comparisons(
    spark, monkeypatch
):
    original = generate_text(1, 150).split()
    passage = generate_text(2, 60)
    near_duplicates = [
        " ".join([*original[: n % 150], f"x{n}", *original[n % 150 + 1 :]])
        for n in range(600)
    ]
    shared_passage_texts = [
        f"{passage} {generate_text(100 + n, 60)}" for n in range(300)
    ]
    candidate_counts = []
    original_linked = JaccardJoin._linked

    def linked_spy(join, candidates, sets):
        candidate_counts.append(candidates.count())
        return original_linked(join, candidates, sets)

    monkeypatch.setattr(JaccardJoin, "_linked", linked_spy)
    actual_df = cluster_near_duplicates(
        documents(spark, near_duplicates + shared_passage_texts)
    )
    assert_rows_equal(
        actual_df.select("doc_id", "component_id"),
        [(n, n * (n >= 600)) for n in range(900)],
    )
    assert sum(candidate_counts) < 5 * len(near_duplicates)


def test_deduplication_keeps_one_full_row_per_cluster_and_shuffles_text_once(
    spark, configure, capsys
):
    docs = build_edge_case_documents(spark)
    expected_df = docs.distinct().filter(
        f"NOT (doc_id IS NULL AND text <=> '{generate_text(8, 80)}')"
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert_rows_equal(deduplicated_df, expected_df)

    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    deduplicated_df.select("*").explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 2


@given(st.lists(st.tuples(st.integers(0, 29), st.integers(0, 29)), max_size=40))
def test_local_components_match_brute_force(edges):
    src, dst = np.array(edges, int).reshape(-1, 2).T
    assert find_local_components(30, src, dst).tolist() == find_component_min_ids(
        list(range(30)), edges
    )


@pytest.mark.parametrize("texts", [[], [None, ""]], ids=["no rows", "no words"])
def test_empty_input_has_no_near_duplicates(spark, texts):
    expected = [(n, 0, n, True) for n in range(len(texts))]
    assert_rows_equal(cluster_near_duplicates(documents(spark, texts)), expected)
