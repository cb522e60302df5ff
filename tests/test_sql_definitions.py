"""Tests that every named query with a SQL definition returns exactly the same result as that SQL."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from doseflow.catalog import get_named_queries, get_sql_definitions
from doseflow.session import create_isolated_session
from tests.awkward_data import write_edge_case_data
from tests.comparing import assert_matches_sql

QUERIES = get_named_queries()
SQL_QUERY_NAMES = list(get_sql_definitions())
END_TO_END_QUERIES = [
    name for name in SQL_QUERY_NAMES if not QUERIES[name].__module__.endswith(".steps")
]
FIXED_ROW_QUERIES = [
    "build_warehouse",
    "check_foreign_keys",
    "check_primary_keys",
    "feed_profile",
    "frozen_attributes",
    "incremental_load",
]
CASES = [
    *[(name, "sample") for name in END_TO_END_QUERIES],
    *[(name, "awkward") for name in SQL_QUERY_NAMES],
    *[(name, "empty") for name in FIXED_ROW_QUERIES],
]

# Disable auto-broadcast for the edge-case data so joins use the same strategy as on a cluster.
SPARK_CONF_OVERRIDES = {"awkward": {"spark.sql.autoBroadcastJoinThreshold": "-1"}}


@pytest.fixture(scope="module")
def comparisons(request, spark, sample_dir, awkward_dir, tmp_path_factory):
    """Run the selected cases concurrently, since each is too small to saturate the cores."""
    empty_dir = tmp_path_factory.mktemp("empty")
    write_edge_case_data(empty_dir, empty=True)
    data_dirs = {"sample": sample_dir, "awkward": awkward_dir, "empty": str(empty_dir)}

    def compare(name: str, data: str) -> None:
        session = create_isolated_session(spark, SPARK_CONF_OVERRIDES.get(data, {}))
        assert_matches_sql(
            QUERIES[name](session, data_dirs[data]), name, data_dirs[data]
        )

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        item.nodeid: pool.submit(compare, **item.callspec.params)
        for item in selected_tests
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "data"), CASES)
def test_query_matches_sql_definition(request, comparisons, name, data):
    comparisons[request.node.nodeid].result()
