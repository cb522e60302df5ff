"""Tests for merging a feed that is too large to broadcast."""

from __future__ import annotations

from doseflow.plans import load, merge
from tests.builders import build_large_feed
from tests.comparing import assert_rows_equal

LONG_BATCH_EXPR = (
    "concat_ws('', transform(sequence(1, 8), n -> sha2(concat(id, '/', n), 512)))"
)


def test_merge_shuffles_only_doses_with_matching_keys(spark, location, shuffled_bytes):
    load.refresh(
        build_large_feed(spark, 5000, doc="id", day="id", batch=LONG_BATCH_EXPR),
        location,
    )
    doc_expr = "CASE WHEN id < 50 THEN id WHEN id < 100 THEN 50 ELSE -id END"
    feed = build_large_feed(spark, 5000, doc=doc_expr, day="id", batch=LONG_BATCH_EXPR)
    results = []

    shuffle_size = shuffled_bytes(
        lambda: results.append(merge.apply_dose_corrections(feed, location))
    )
    expected = [
        *[(str(n), str(n), "unchanged") for n in range(5000) if n != 50],
        ("50", "99", "updated"),
        *[(str(-n), str(n), "inserted") for n in range(100, 5000)],
    ]
    assert_rows_equal(results[0].select("id", "data_aplicacao", "outcome"), expected)
    assert shuffle_size < 200 * 10_000
