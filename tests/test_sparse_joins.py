"""Tests that sparse joins avoid shuffling rows that cannot match."""

from __future__ import annotations

import pytest

from doseflow.models.duplicates import find_probable_duplicates
from doseflow.operators.joins import sparse_lookup_join
from tests.builders import build_large_feed
from tests.comparing import assert_rows_equal, collect_tuples


@pytest.mark.parametrize("threshold", ["-1", "16", "1k", "1m"])
def test_sparse_lookup_join_matches_regular_join_for_any_filter_size(
    spark, configure, threshold
):
    configure("spark.sql.autoBroadcastJoinThreshold", threshold)
    df = spark.range(2000).selectExpr("int(nullif(id % 900, 7)) AS key", "id")
    lookup_df = spark.range(300).selectExpr(
        "nullif(id % 200 * 7, 14) AS key", "id AS value"
    )
    for how in "left", "inner", "left_semi", "left_anti":
        joined_df = sparse_lookup_join(df, lookup_df, "key", spread_by="id", how=how)
        assert_rows_equal(joined_df, collect_tuples(df.join(lookup_df, "key", how)))


def test_rare_null_patient_attributes_do_not_inflate_shuffle_size(
    spark, shuffled_bytes
):
    def build_attribute_expr(index: int, cardinality: int) -> str:
        return f"if(id DIV 8 % 100 = {index}, NULL, pmod(hash(id DIV 8, {index}), {cardinality}))"

    feed = build_large_feed(
        spark,
        24_000,
        doc="md5(string(id))",
        patient="md5(string(id DIV 8))",
        sex=build_attribute_expr(0, 2),
        race=build_attribute_expr(1, 3),
        age=build_attribute_expr(2, 20),
        home=build_attribute_expr(3, 2),
        postcode=build_attribute_expr(4, 2),
        facility="pmod(hash(id), 3000)",
        day="date_add('2025-01-01', pmod(hash(id, 1), 300))",
    )
    assert (
        shuffled_bytes(lambda: find_probable_duplicates(feed).collect()) < 800 * 24_000
    )
