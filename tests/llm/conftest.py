from __future__ import annotations

import pytest

from tests.llm.corpus import build_edge_case_documents


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    """Return a data directory of edge-case documents with extra, conflicting column names."""
    data_dir = tmp_path_factory.mktemp("odd")
    build_edge_case_documents(spark).write.parquet(f"{data_dir}/documents.parquet")
    return str(data_dir)


@pytest.fixture(params=["sample_dir", "odd_dir"])
def corpus_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def folder_of(tmp_path):
    """Write one table to a temporary data directory and return the directory path."""

    def write_table(df, table: str = "documents") -> str:
        df.write.parquet(f"{tmp_path}/{table}.parquet")
        return str(tmp_path)

    return write_table
