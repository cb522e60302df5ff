"""Test audits on a feed with too many duplicate documents to broadcast."""

from __future__ import annotations

import pytest

from doseflow.quality import first_record, quarantine
from tests.builders import build_large_feed
from tests.comparing import assert_rows_equal

NUM_RECORDS = 20_000


@pytest.fixture(scope="module")
def feed(spark):
    """Build records of about 1,000 bytes, where every 20th duplicates the previous document ID."""
    return build_large_feed(
        spark,
        NUM_RECORDS,
        "1",
        doc="md5(string(id - int(id % 20 = 1)))",
        day="'2025-01-01'",
        batch="concat_ws('', transform(sequence(1, 8), n -> sha2(concat(id, '/', n), 512)))",
    )


def test_validation_shuffles_only_duplicate_records(
    spark, feed, location, shuffled_bytes
):
    shuffle_size = shuffled_bytes(lambda: quarantine.split_feed(feed, location))
    valid_df, quarantined_df = quarantine.read_split(spark, location)
    assert sorted(valid_df.collect()) == sorted(feed.filter("ord % 20 != 1").collect())
    expected = [(n, "repeated_document") for n in range(1, NUM_RECORDS, 20)]
    assert_rows_equal(quarantined_df.select("ord", "reasons"), expected)
    assert shuffle_size < 400 * NUM_RECORDS


def test_find_duplicate_documents_shuffles_only_duplicate_records(feed, shuffled_bytes):
    def check_duplicates() -> None:
        expected = [
            (2, 2, n, n + 1, "codigo_lote_vacina") for n in range(0, NUM_RECORDS, 20)
        ]
        assert_rows_equal(
            first_record.find_duplicate_documents(feed).drop("codigo_documento"),
            expected,
        )

    assert shuffled_bytes(check_duplicates) < 500 * NUM_RECORDS
