"""Tests for API pagination. No test opens a network connection."""

from __future__ import annotations

import io
import time
import urllib.error
import urllib.request
import urllib.response
from itertools import pairwise

import pytest

from doseflow.sources.page_store import fetch_until_stop, request_history, scan_pages
from doseflow.sources.pages import read_pages
from doseflow.sources.service import (
    HttpGet,
    LiveService,
    PaginationConfig,
    RecordedService,
    Response,
)
from tests.builders import body, create_dataframe, build_pages
from tests.comparing import assert_rows_equal
from tests.failures import dying_at_publish

URL = "https://service.invalid/doses"


class RecordingService(LiveService):
    """Fake service that returns responses keyed by (run_id, offset) and logs each request to a file."""

    def __init__(self, folder, responses: dict, connections: int = 2):
        log_path = self.notes = folder / "requests.txt"

        def fetch(run_id: int, offset: int, limit: int) -> Response | None:
            with log_path.open("a") as file:
                file.write(f"{time.time_ns()} {run_id} {offset} {limit}\n")
            return (
                Response(*responses[run_id, offset])
                if (run_id, offset) in responses
                else None
            )

        super().__init__(fetch, connections)

    def requests(self) -> list[tuple[int, ...]]:
        """Return the timestamp, run ID, offset and limit of each request, oldest first."""
        return sorted(
            tuple(map(int, line.split()))
            for line in self.notes.read_text().splitlines()
        )


def runs(spark, *run_ids):
    return create_dataframe(spark, [(run_id,) for run_id in run_ids], "run_id bigint")


def test_scan_stores_all_responses_and_requests_each_page_once(
    spark, tmp_path, location
):
    responses = {
        (1, 0): (200, "ç"),
        (1, 1): (500, ""),
        (1, 2): (None, None),
        (2, 2): (200, "b"),
    }
    service = RecordingService(tmp_path, responses)
    for max_pages in (2, 2, 3):
        scan_pages(
            service,
            runs(spark, 1, 2, 2),
            location,
            PaginationConfig(max_pages, pause=0),
        ).collect()

    stored_df = read_pages(spark, location).drop("fetched_at")
    assert_rows_equal(
        stored_df, [(*key, *response) for key, response in responses.items()]
    )
    requested = sorted(request[1:] for request in service.requests())
    assert requested == [
        (run_id, offset, 1000) for run_id in (1, 2) for offset in range(3)
    ]


def test_rate_limit_applies_across_all_connections(spark, tmp_path, location):
    service = RecordingService(tmp_path, {}, connections=3)
    pause = 0.15
    scan_pages(
        service, runs(spark, 1), location, PaginationConfig(max_pages=9, pause=pause)
    )
    request_times = [request[0] / 1e9 for request in service.requests()]
    assert len(request_times) == 9
    assert all(
        later - earlier > 2.9 * pause for earlier, later in pairwise(request_times[::3])
    )


def test_supports_record_based_offsets(spark, tmp_path, location):
    service = RecordingService(tmp_path, {(1, 50): (200, "second")})
    config = PaginationConfig(max_pages=2, page_size=50, offset_step=50, pause=0)
    stored_df = scan_pages(service, runs(spark, 1), location, config)
    assert_rows_equal(stored_df.select("page", "body"), [(1, "second")])


def test_fetch_ends_at_stop_page_and_retry_replaces_it(spark, tmp_path, location):
    responses = {
        (run_id, page): (200, body("d")) for run_id in (1, 2) for page in range(4)
    }
    responses[1, 1], responses[2, 2] = (429, ""), (200, body())
    service = RecordingService(tmp_path, responses)
    runs_df = runs(spark, 1, 2)
    for _ in range(2):
        fetch_until_stop(service, runs_df, location, PaginationConfig(pause=0))
    requested = sorted(request[1:3] for request in service.requests())
    assert requested == [(1, 0), (1, 1), (2, 0), (2, 1), (2, 2)]

    responses[1, 1] = (200, body("a", "b"))
    stored_df = fetch_until_stop(
        service, runs(spark, 1), location, PaginationConfig(pause=0), retry=True
    )
    expected = [
        (*key, *response) for key, response in responses.items() if key != (2, 3)
    ]
    assert_rows_equal(stored_df.drop("fetched_at"), expected)
    anomalies_df = request_history(spark, location).filter(
        "requests > 1 OR outcome != 'good'"
    )
    assert_rows_equal(
        anomalies_df,
        [
            (1, 1, 2, "good", 200, 2),
            (1, 4, 1, "absent", None, 0),
            (2, 2, 1, "bad", 200, 0),
        ],
    )


def test_fetches_long_run_in_full_and_logs_truncation_at_page_limit(
    spark, location, caplog
):
    service = RecordedService(
        build_pages(spark, *[(1, n, 200, body("d")) for n in range(250)])
    )
    assert (
        fetch_until_stop(
            service, runs(spark, 1), location, PaginationConfig(max_pages=60)
        ).count()
        == 60
    )
    assert "limit of 60 pages cut 1 runs short" in caplog.text
    stored_df = fetch_until_stop(service, runs(spark, 1), location)
    assert_rows_equal(stored_df.select("page"), [(n,) for n in range(250)])


def test_interrupted_scan_keeps_committed_batches_and_can_retry_failures(
    spark, tmp_path, location
):
    responses = {
        (1, 0): (200, "a"),
        (1, 1): (None, None),
        (1, 2): (500, ""),
        (1, 3): (200, "d"),
    }
    service = RecordingService(tmp_path, responses)
    config = PaginationConfig(max_pages=4, pause=0)
    with dying_at_publish(after=True):
        scan_pages(service, runs(spark, 1), location, config, wave=2)

    responses[1, 1] = (200, "b")
    stored_df = scan_pages(
        service, runs(spark, 1), location, config, wave=2, retry=True
    )
    assert_rows_equal(
        stored_df.drop("fetched_at"),
        [(*key, *response) for key, response in responses.items()],
    )
    assert sorted(request[2] for request in service.requests()) == [0, 1, 1, 2, 3]


def test_rejects_invalid_pagination_config():
    with pytest.raises(ValueError):
        PaginationConfig(page_size=0)


def test_http_get_requests_json_with_limit_and_offset(monkeypatch):
    def urlopen(request, timeout):
        assert request.full_url == f"{URL}?ano=2025&limit=1000&offset=3"
        assert request.get_header("Accept") == "application/json"
        return urllib.response.addinfourl(io.BytesIO("ção".encode()), {}, URL, 200)

    monkeypatch.setattr(urllib.request, "urlopen", urlopen)
    assert HttpGet(f"{URL}?ano=2025")(1, 3, 1000) == (200, "ção")


@pytest.mark.parametrize(
    ("failure", "response"),
    [
        (urllib.error.HTTPError(URL, 429, "", {}, io.BytesIO(b"wait")), (429, "wait")),
        (urllib.error.URLError("no route"), (None, None)),
        (TimeoutError(), (None, None)),
    ],
)
def test_http_get_converts_errors_to_responses(monkeypatch, failure, response):
    def urlopen(request, timeout):
        raise failure

    monkeypatch.setattr(urllib.request, "urlopen", urlopen)
    assert HttpGet(URL)(1, 0, 1000) == response
