"""The pages in these tests are synthetic."""

from __future__ import annotations

import base64
import gzip
import hashlib
import random
from datetime import datetime, timezone
from pathlib import Path
from urllib.parse import unquote, urlsplit

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from doseflow.llm.capture_index import build_capture_index, merge_sorted_runs, url_key
from doseflow.llm.queries import archived_captures
from doseflow.llm.warc import read_archives, write_archives
from tests.builders import create_dataframe
from tests.comparing import assert_rows_equal, collect_tuples
from tests.llm.corpus import read_table_rows, with_conflicting_columns

PAGES_SCHEMA = "page_id long, url string, html string"
METADATA_COLUMNS = (
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
)


def compute_expected_records(rows: list[tuple]) -> list[tuple]:
    records = []
    for page_id, _, html, *_ in rows:
        payload = (html or "").encode()
        same_payload_ids = [
            row[0]
            for row in rows
            if (row[2] or "") == (html or "") and row[0] is not None
        ]
        canonical_id = min(same_payload_ids, default=None)
        type_and_reference = (
            ("response", None) if page_id == canonical_id else ("revisit", canonical_id)
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        records.append((page_id, len(payload), digest, *type_and_reference))
    return records


def test_sample_pages_match_brute_force(spark, sample_dir):
    actual_df = archived_captures(spark, sample_dir).select(*METADATA_COLUMNS)
    assert_rows_equal(
        actual_df, compute_expected_records(read_table_rows(sample_dir, "pages"))
    )


def test_edge_case_pages_match_brute_force(spark, folder_of, no_broadcast):
    rows = [
        (5, None, None),
        (4, "", ""),
        (3, "http://a.test/\r\nWARC-Type: forged", "é\x00\r\n\r\nWARC/1.1\r\n"),
        (2, "http://a.test/é", "same"),
        (2, "http://a.test/é", "same"),
        (None, "http://b.test", "same"),
        (None, "http://b.test", "alone"),
        (1, "http://long.test", "long " * 4_000_000),
        *[(100 + n, f"http://hot.test/{n}", "hot") for n in range(1500)],
    ]
    data_dir = folder_of(
        with_conflicting_columns(
            create_dataframe(spark, rows, PAGES_SCHEMA)
        ).repartition(3),
        "pages",
    )
    assert_rows_equal(
        archived_captures(spark, data_dir).select(*METADATA_COLUMNS),
        compute_expected_records(rows),
    )


def test_each_record_is_a_gzip_member_at_its_offset(spark, location):
    rows = [
        (1, "http://a.test/", "<p>é</p>"),
        (2, "http://b.test/", "<p>é</p>"),
        (3, "c", "x"),
    ]
    capture_time = lit(datetime(2025, 1, 5, 1, 2, 3, tzinfo=timezone.utc))
    write_archives(
        create_dataframe(spark, rows, PAGES_SCHEMA).coalesce(1),
        location,
        capture_time,
        records_per_archive=2,
    )
    records = read_archives(spark, location).orderBy("page_id").collect()
    assert [record.payload for record in records] == ["<p>é</p>".encode(), None, b"x"]
    assert len({record.archive for record in records}) == 2

    def read_raw_record(record) -> str:
        archive = Path(unquote(urlsplit(record.archive).path)).read_bytes()
        return gzip.decompress(archive[record.offset :][: record.length]).decode()

    response, revisit, _ = map(read_raw_record, records)
    assert response.startswith("WARC/1.1\r\nWARC-Type: response\r\n")
    assert "\r\nWARC-Date: 2025-01-05T01:02:03Z\r\n" in response
    assert response.endswith("\r\n\r\n<p>é</p>\r\n\r\n")
    assert (
        f"\r\nWARC-Refers-To: {records[0].record_id}\r\n" in revisit
        and "<p>" not in revisit
    )


@pytest.mark.parametrize(
    ("damage", "message"),
    [
        (lambda archive: archive[:-9], "cut off"),
        (
            lambda archive: gzip.compress(
                gzip.decompress(archive).replace(b"<p>", b"<b>")
            ),
            "digest",
        ),
    ],
)
def test_rejects_corrupt_archive(spark, location, tmp_path, damage, message):
    write_archives(
        create_dataframe(spark, [(1, "u", "<p>")], PAGES_SCHEMA).coalesce(1), location
    )
    (archive,) = Path(location).glob("part-*")
    (tmp_path / "damaged.warc.gz").write_bytes(damage(archive.read_bytes()))
    with pytest.raises(Exception, match=f"damaged.warc.gz.*{message}"):
        read_archives(spark, str(tmp_path / "damaged.warc.gz")).collect()


@given(st.lists(st.lists(st.integers(0, 9), max_size=8).map(sorted), max_size=13))
def test_loser_tree_merges_any_number_of_runs(runs):
    assert list(merge_sorted_runs(runs)) == sorted(item for run in runs for item in run)


def test_loser_tree_merge_is_stable():
    assert list(map(repr, merge_sorted_runs([[1.0], [0, 1], [True]]))) == [
        "0",
        "1.0",
        "1",
        "True",
    ]


def test_equivalent_urls_normalize_to_same_key(spark):
    expected_keys = {
        "https://www.Shop.org/a/?y&x#top": "org,shop)/a?x&y",
        "http://user@shop.org:80/a?x&y": "org,shop)/a?x&y",
        "http://m.shop.org:8080": "org,shop,m:8080)/",
        "shop.org/?": "org,shop)/",
        None: ")/",
    }
    urls_df = create_dataframe(spark, [(url,) for url in expected_keys], "url string")
    assert (
        dict(collect_tuples(urls_df.select("url", url_key(col("url")))))
        == expected_keys
    )


def test_capture_history_continues_across_range_partitions(spark):
    rng = random.Random(9)
    rows = [
        (
            n,
            rng.choice(["hot"] * 20 + list("abcxyz")),
            f"2025-01-{rng.randint(10, 15)}",
            digest,
        )
        for n, digest in enumerate(rng.choices("AB", k=600))
    ]
    records_df = create_dataframe(
        spark, rows, "page_id long, url string, date string, payload_digest string"
    )
    actual_df = build_capture_index(
        with_conflicting_columns(records_df).repartition(7), range_captures=40
    )

    expected, digests_by_url = [], {}
    for page_id, url, _, digest in sorted(
        rows, key=lambda row: (row[1], row[2], row[0])
    ):
        previous_digests = digests_by_url.setdefault(url, [])
        expected.append(
            (
                page_id,
                len(expected),
                len(previous_digests),
                previous_digests[-1:] != [digest],
            )
        )
        previous_digests.append(digest)
    assert_rows_equal(
        actual_df.select("page_id", "position", "capture", "changed"), expected
    )


def test_empty_input_returns_no_rows(spark, folder_of):
    assert archived_captures(
        spark, folder_of(create_dataframe(spark, [], PAGES_SCHEMA), "pages")
    ).isEmpty()
