"""Tests for building the four small tables in a single scan. All records are synthetic."""

from __future__ import annotations

import pytest

from doseflow.plans.normalize import SMALL_TABLES, build_table, normalize
from doseflow.session import run_concurrently
from tests.builders import build_feed, build_large_feed, record
from tests.comparing import assert_rows_equal


def test_concurrent_small_table_reads_share_one_scan(spark, rows_read):
    tables = normalize(build_large_feed(spark, 5000, "id % 7"))
    names = ["UF", "Municipio", "Estabelecimento", "Vacina"]
    rows_scanned = rows_read(
        lambda: run_concurrently(spark, lambda name: tables[name].collect(), names)
    )
    assert 5000 <= rows_scanned < 2 * 5000


@pytest.mark.parametrize("order", ["ord", "struct('file', ord)"])
def test_shared_scan_matches_per_table_build_with_null_empty_and_duplicate_keys(
    spark, order
):
    records_df = build_feed(
        spark,
        record(city_name="no key", maker="no key"),
        record(
            city="1",
            city_name="Ouro",
            facility="1",
            vaccine="1",
            sigla_uf_estabelecimento="1",
        ),
        record(home="1", facility="1", city="", vaccine="1", maker="late"),
        record(
            home="",
            home_name="",
            facility="",
            sigla_uf_paciente="1",
            nome_uf_paciente="Um",
        ),
    )
    feed = records_df.union(records_df).selectExpr("* EXCEPT (ord)", f"{order} AS ord")
    tables = normalize(feed)
    assert_rows_equal(tables["Municipio"], [("1", None, None), ("", "", "1")])
    for table in SMALL_TABLES:
        assert tables[table.name].schema == table.schema
        assert_rows_equal(tables[table.name], build_table(feed, table))


def test_empty_feed_produces_empty_small_tables(spark):
    tables = normalize(build_feed(spark))
    assert all(tables[table.name].isEmpty() for table in SMALL_TABLES)
