from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, spark_partition_id

from doseflow.operators.components import connected_components
from doseflow.operators.counts import with_cumulative_weights, percentile, top
from doseflow.operators.joins import (
    anti_join,
    fits_broadcast,
    lookup_join,
    matching,
    full_outer_join,
    prefilter_by_keys,
)
from doseflow.operators.keyed import keep_first
from doseflow.operators.pagerank import pagerank
from doseflow.operators.sequences import (
    SLICE_COLUMN,
    with_slice_id,
    with_previous,
    with_running_sum,
)
from tests.builders import create_dataframe
from tests.comparing import assert_rows_equal, exact_pagerank, collect_tuples

ROWS = 120_000


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame: a third of the rows have key 0 and a sixth have a null key."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 6 != 1 THEN pmod(hash(id), 5000) END AS key"
    return spark.range(ROWS).selectExpr("id", key_expr)


def has_same_rows(actual_df, expected_df) -> bool:
    return (
        actual_df.exceptAll(expected_df).isEmpty()
        and actual_df.count() == expected_df.count()
    )


def test_deduplication_keeps_entire_first_row_per_key(spark):
    rows = [("a", 2, "later"), ("a", 1, None), ("", 3, "x"), ("A", 4, "y")]
    deduplicated_df = keep_first(
        create_dataframe(spark, rows, "key string, ord int, value string"),
        ["key"],
        "ord",
    )
    assert_rows_equal(deduplicated_df, rows[1:])


def test_top_breaks_ties_by_label_with_nulls_last(spark):
    rows = [(None, 2), ("b", 2), ("B", 2), ("z", 3), ("a", 1)]
    counts = create_dataframe(spark, rows, "label string, n int")
    assert collect_tuples(top(counts, "n", "label", 4)) == [
        ("z", 3),
        ("B", 2),
        ("b", 2),
        (None, 2),
    ]


def test_percentiles_are_not_interpolated(spark):
    histogram = create_dataframe(
        spark, [(0, -5, 1), (0, 3, 1), (0, 9, 2)], "key int, value int, n bigint"
    )
    percentile_exprs = [
        percentile("value", p).alias(f"p{p}") for p in (25, 26, 50, 51, 100)
    ]
    assert collect_tuples(
        with_cumulative_weights(histogram, ["key"], "value", "n").agg(*percentile_exprs)
    ) == [(-5, 3, 3, 9, 9)]


def test_only_small_tables_fit_broadcast_threshold(spark):
    assert fits_broadcast(spark.range(1000))
    assert not fits_broadcast(spark.range(10**9))
    assert not fits_broadcast(spark.range(10**18).join(spark.range(10**18), "id"))


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_shuffled_lookup_matches_native_join(spark, skewed, no_broadcast, how):
    lookup_df = spark.range(0, 4000, 2).selectExpr("int(id) AS key", "id * 10 AS value")
    joined_df = lookup_join(skewed, lookup_df, "key", spread_by="id", how=how)
    assert has_same_rows(joined_df, skewed.join(lookup_df, "key", how))


def test_shuffled_lookup_matches_join_keys_of_different_types(
    spark, skewed, no_broadcast
):
    lookup_df = spark.range(10).toDF("key")
    joined_df = lookup_join(skewed, lookup_df, "key", spread_by="id", how="inner")
    assert joined_df.count() == skewed.filter("key < 10").count()


def test_shuffled_lookup_distributes_hot_and_null_keys_across_partitions(
    spark, skewed, no_broadcast, configure
):
    configure("spark.sql.adaptive.enabled", "false")
    lookup_df = spark.range(5000).selectExpr("int(id) AS key", "id AS value")
    joined_df = lookup_join(skewed, lookup_df, "key", spread_by="id").withColumn(
        "task", spark_partition_id()
    )
    assert (
        max(
            row_count
            for _, row_count in collect_tuples(joined_df.groupBy("task").count())
        )
        < ROWS / 5
    )


@pytest.mark.parametrize("stored_rows", [100, 3_000_000])
def test_anti_join_returns_unmatched_keys_for_small_and_large_tables(
    spark, stored_rows
):
    assert_rows_equal(
        anti_join(spark.range(-2, 5), spark.range(stored_rows), ["id"]), [(-2,), (-1,)]
    )


def test_large_table_is_prefiltered_before_shuffle(spark, configure, capsys):
    configure("spark.sql.autoBroadcastJoinThreshold", "64k")
    stored_df = spark.range(500_000).selectExpr("nullif(id, 0) AS key", "id AS value")
    keys_df = spark.range(-100, 500_000, 25).selectExpr("nullif(int(id), 0) AS key")
    assert not fits_broadcast(keys_df)
    assert prefilter_by_keys(stored_df, keys_df, ["key"]).count() < 35_000

    matched_df = matching(stored_df, keys_df, ["key"])
    assert has_same_rows(matched_df, stored_df.filter("value % 25 = 0"))
    matched_df.explain()
    plan = capsys.readouterr().out
    assert plan.index("LeftSemi") < plan.index("BroadcastHashJoin")


@pytest.mark.parametrize("stored_rows", [100, 1_000_000])
def test_full_outer_join_matches_native_join(spark, stored_rows):
    stored_df = spark.range(stored_rows).withColumn("old", col("id") + 1)
    incoming_df = spark.range(-2, 3).withColumn("new", col("id") * 2)
    assert has_same_rows(
        full_outer_join(stored_df, incoming_df, "id"),
        stored_df.join(incoming_df, "id", "full"),
    )


def test_sliced_windows_match_native_window_functions(skewed):
    df = skewed.dropna().selectExpr(
        "key", "-id AS ord", "nullif(id % 4, 0) AS v", "id % 7 AS n"
    )
    sliced_df = with_slice_id(df, ["key"], ["ord"])
    assert sliced_df.filter("key = 0").select(SLICE_COLUMN).distinct().count() > 1

    actual_df = with_previous(sliced_df, ["key"], ["ord"], "v", "before")
    actual_df = with_running_sum(actual_df, ["key"], ["ord"], "n", "total").drop(
        SLICE_COLUMN
    )
    window = Window.partitionBy("key").orderBy("ord")
    assert has_same_rows(
        actual_df, df.select("*", lag("v").over(window), F.sum("n").over(window))
    )


def test_connected_components_match_reference_implementation(spark):
    rng = random.Random(5)
    path_nodes = rng.sample(range(1000, 1300), 300)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *[(9999, leaf) for leaf in range(2000, 2400)],
        *[(rng.randrange(300), rng.randrange(300)) for _ in range(170)],
        *[(5000, 5000), (5001, None), (5002, 5003), (5003, 5002)],
    ]
    components_by_node: dict[int, frozenset] = {}
    for source, target in edges:
        if target not in (None, source):
            merged = frozenset(
                {
                    source,
                    target,
                    *components_by_node.get(source, ()),
                    *components_by_node.get(target, ()),
                }
            )
            components_by_node.update(dict.fromkeys(merged, merged))

    actual_df = connected_components(
        create_dataframe(spark, edges, "a int, b int"), "a", "b"
    )
    assert_rows_equal(
        actual_df,
        [
            (node, min(component), len(component))
            for node, component in components_by_node.items()
        ],
    )


def test_pagerank_matches_exact_solution(spark):
    cycle_edges = {(node, (node + 1) % 4): 1 for node in range(4)}
    edges = cycle_edges | {(4, 0): 3, (4, 5): 1, (6, 7): 2, (7, 6): 1, (8, 6): 1}
    scores = pagerank(
        spark.range(10).toDF("node"),
        create_dataframe(
            spark,
            [(*e, w) for e, w in edges.items()],
            "source long, target long, weight long",
        ),
        damping=0.6,
    )
    expected = exact_pagerank([*range(10)], edges, 0.6)
    assert dict(collect_tuples(scores)) == pytest.approx(expected, abs=1e-10)
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"


def test_pagerank_matches_exact_solution_with_multiple_partitions(spark):
    rng = random.Random(2)
    pairs = {(rng.randrange(590), rng.randrange(600)) for _ in range(60_000)}
    edges = {(source, target): 1 + target % 7 for source, target in pairs}
    scores = pagerank(
        spark.range(600).toDF("node"),
        create_dataframe(
            spark,
            [(*e, w) for e, w in edges.items()],
            "source long, target long, weight long",
        ),
    )
    expected = exact_pagerank([*range(600)], edges, 0.85)
    assert dict(collect_tuples(scores)) == pytest.approx(expected, abs=1e-10)
