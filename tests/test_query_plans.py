"""Tests for the physical plan properties that job performance depends on at scale."""

from __future__ import annotations

import re

import pytest

from doseflow.catalog import get_named_queries
from doseflow.sources import inputs


@pytest.fixture
def plan(spark, sample_dir, configure, capsys):
    configure("spark.sql.maxMetadataStringLength", "10000")

    def explain(name: str) -> str:
        get_named_queries()[name](spark, sample_dir).explain()
        return capsys.readouterr().out

    return explain


def test_partial_deduplication_runs_before_single_shuffle(plan):
    plan_text = plan("fact_aplicacao")
    assert plan_text.count("Exchange") == 1
    assert re.search(
        r"Exchange hashpartitioning.*\n.*WindowGroupLimit.*Partial", plan_text
    )


def test_scan_prunes_unused_columns(plan):
    (read_schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan("reporting_delay"))
    assert read_schema.count(":") == 5


def test_code_tables_share_single_scan(plan):
    assert plan("code_dimensions").count("FileScan") == 1


def test_each_page_is_parsed_once(plan):
    unique_branch, duplicate_branch = plan("unnest_pages").split("LeftAnti")
    assert unique_branch.count("from_json") == duplicate_branch.count("from_json") == 1


def test_only_duplicate_pages_are_shuffled_and_status_filter_is_pushed_down(plan):
    plan_text = plan("unnest_pages")
    assert (
        plan_text.count("EqualTo(status,200)")
        == plan_text.count("api_pages.parquet")
        == 2
    )
    (shuffle_subplan,) = plan_text.split("Exchange hashpartitioning")[1:]
    assert (
        re.search("BroadcastHashJoin.*LeftSemi", shuffle_subplan)
        and "LeftAnti" not in shuffle_subplan
    )


def test_bodies_are_read_in_small_batches_without_changing_session_config(
    spark, sample_dir
):
    config_key = "spark.sql.parquet.columnarReaderBatchSize"
    for df in inputs.pages(spark, sample_dir), inputs.read_array_files(
        spark, sample_dir
    ):
        scan = df._jdf.queryExecution().sparkPlan().collectLeaves().head()
        assert scan.relation().sparkSession().conf().get(config_key) == "16"
        assert df.sparkSession.conf.get(config_key) == "4096"


def test_city_filter_is_pushed_down_to_municipality_scan(plan):
    assert "EqualTo(nome,BELO HORIZONTE)" in plan("doses_by_age_band_city")


def test_six_dashboard_charts_scan_dose_table_four_times(plan, configure):
    configure("spark.sql.adaptive.enabled", "false")
    assert plan("dashboard_reports").count("wh_aplicacao.parquet") == 4


def test_rankings_avoid_global_sort(plan):
    plan_text = plan("top_municipalities")
    assert "TakeOrderedAndProject" in plan_text and "rangepartitioning" not in plan_text


@pytest.mark.parametrize(
    "name", ["dashboard_reports", "batch_trace", "residence_flows"]
)
def test_tables_over_threshold_are_not_broadcast(plan, no_broadcast, name):
    assert not re.search("Broadcast|Cartesian|Python", plan(name))
