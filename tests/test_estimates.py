"""Test the analyses that have no reference SQL against brute-force results."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import date
from itertools import pairwise

import pytest
from pyspark.sql.functions import rand

from doseflow.analytics import people, queries
from doseflow.reports.dashboard import age_bands
from doseflow.reports.doses import doses_with_date
from doseflow.sources import inputs
from doseflow.sources.warehouse import Warehouse
from tests.builders import build_warehouse
from tests.comparing import assert_rows_equal, exact_pagerank, collect_tuples


def test_hub_scores_match_pagerank_of_patient_transitions(spark, awkward_dir):
    doses_df = doses_with_date(inputs.warehouse(spark, awkward_dir))
    visits = sorted(
        collect_tuples(
            doses_df.select("paciente_fk", "dia", "id", "estabelecimento_fk").dropna()
        )
    )
    transitions = Counter(
        (prev_visit[3], next_visit[3])
        for prev_visit, next_visit in pairwise(visits)
        if prev_visit[0] == next_visit[0] and prev_visit[3] != next_visit[3]
    )
    inbound_counts = Counter(target for _, target in transitions.elements())
    expected_scores = exact_pagerank(
        sorted({visit[3] for visit in visits}), transitions, 0.85
    )

    actual = collect_tuples(queries.facility_hub_scores(spark, awkward_dir))
    assert {facility: n for facility, n, _ in actual} == {
        key: inbound_counts[key] for key in expected_scores
    }
    assert {facility: score for facility, _, score in actual} == pytest.approx(
        expected_scores, abs=1e-10
    )


@pytest.mark.parametrize("folder", ["awkward_dir", "large_sample_dir"])
def test_distinct_patient_estimates_are_within_five_percent(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    doses_df = doses_with_date(inputs.warehouse(spark, data_dir)).select(
        "vacina_fk", "dia", "paciente_fk"
    )
    monthly_patients = defaultdict(list)
    for vaccine, dose_date, patient in collect_tuples(doses_df.dropna()):
        monthly_patients[vaccine, dose_date.replace(day=1)].append(patient)

    actual = sorted(collect_tuples(queries.approx_people_to_date(spark, data_dir)))
    assert [row[:2] for row in actual] == sorted(monthly_patients)
    cumulative_patients = defaultdict(set)
    for vaccine, month, dose_count, monthly_estimate, cumulative_estimate in actual:
        cumulative_patients[vaccine].update(monthly_patients[vaccine, month])
        assert dose_count == len(monthly_patients[vaccine, month])
        assert monthly_estimate == pytest.approx(
            len(set(monthly_patients[vaccine, month])), rel=0.05
        )
        assert cumulative_estimate == pytest.approx(
            len(cumulative_patients[vaccine]), rel=0.05
        )


def test_sketches_merge_across_incremental_loads(spark, location):
    def build_increment(start_id: int, end_id: int, dose_date: str) -> Warehouse:
        doses_df = spark.range(start_id, end_id).selectExpr(
            "string(id) AS paciente_fk",
            "'v' AS vacina_fk",
            f"'{dose_date}' AS data_aplicacao",
        )
        return Warehouse(spark, lambda dataset: doses_df)

    people.save_monthly_sketches(build_increment(0, 100_000, "2025-01-05"), location)
    people.save_monthly_sketches(
        build_increment(50_000, 150_000, "2025-01-20"), location, append=True
    )
    people.save_monthly_sketches(
        build_increment(100_000, 300_000, "2025-03-01"), location, append=True
    )
    january, march = sorted(
        collect_tuples(people.estimate_cumulative_patients(spark, location))
    )
    assert (january[1], march[1]) == (date(2025, 1, 1), date(2025, 3, 1))
    assert january[2:] == pytest.approx((200_000, 150_000, 150_000), rel=0.03)
    assert march[2:] == pytest.approx((200_000, 200_000, 300_000), rel=0.03)


def test_age_band_estimates_are_within_tolerance_and_independent_of_row_order(
    spark, large_sample_dir
):
    warehouse = inputs.warehouse(spark, large_sample_dir)
    exact_counts = dict(collect_tuples(age_bands(warehouse)))
    estimates = collect_tuples(people.estimate_age_band_report(warehouse))
    assert len(estimates) == 5
    for band, sample_count, estimate, margin in estimates:
        assert estimate == 10 * sample_count
        assert margin == pytest.approx(1.96 * math.sqrt(90 * sample_count))
        assert abs(estimate - exact_counts[band]) <= 2 * margin

    reordered_warehouse = Warehouse(
        spark, lambda name: warehouse.dataset(name).orderBy(rand(1))
    )
    assert_rows_equal(people.estimate_age_band_report(reordered_warehouse), estimates)
    full_sample_df = people.estimate_age_band_report(warehouse, one_in=1)
    assert_rows_equal(
        full_sample_df,
        [(band, count, count, 0.0) for band, count in exact_counts.items()],
    )


def test_age_band_estimates_include_bands_without_doses(spark):
    estimates_df = people.estimate_age_band_report(build_warehouse(spark))
    assert (
        collect_tuples(estimates_df, "sampled", "estimate", "margin")
        == [(0, 0, 0.0)] * 5
    )
