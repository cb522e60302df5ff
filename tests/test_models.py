"""Tests for the ML jobs using holdout accuracy and injected cases. All small inputs are synthetic."""

from __future__ import annotations

import math
import random
from collections import Counter
from datetime import date, datetime, timedelta, timezone

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from doseflow.analytics.trends import state_days
from doseflow.models import (
    anomalies,
    dropout_risk,
    duplicates,
    forecast,
    profiles,
    queries,
    sites,
)
from doseflow.models.nowcast import nowcast
from doseflow.sources import inputs
from tests.builders import doses, build_feed, record, build_warehouse
from tests.comparing import assert_rows_equal, collect_tuples

JULY = date(2025, 7, 1)
OCTOBER = date(2025, 10, 1)
MONDAY = date(2025, 3, 3)


@pytest.fixture(params=["sample_dir", "large_sample_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_site_imputation_outperforms_majority_class_baseline(spark, data_dir):
    rows = collect_tuples(
        queries.impute_anatomical_site(spark, data_dir),
        "split",
        "recorded",
        "predicted",
    )
    train_counts = Counter(recorded for split, recorded, _ in rows if split == "train")
    holdout = [
        (recorded, predicted) for split, recorded, predicted in rows if split == "test"
    ]
    majority_class = max(train_counts, key=train_counts.get)
    accuracy_gain = np.mean(
        [
            (label == prediction) - (label == majority_class)
            for label, prediction in holdout
        ]
    )
    assert accuracy_gain >= 0.25
    assert {predicted for *_, predicted in rows} <= set(train_counts)
    assert len(rows) == inputs.warehouse(spark, data_dir)["Aplicacao"].count()


def test_site_imputation_fits_on_training_split_only(spark):
    rows = [
        *[("2025-01-01", "flu", "muscle", "arm")] * 3,
        *[(None, "polio", "oral", "mouth")] * 2,
        ("2025-10-01", "bcg", "skin", "leg"),
        ("2025-01-01", "polio", None, None),
        ("2025-01-01", "unseen", "oral", "unknown code"),
        ("2025-11-01", None, None, None),
    ]
    dose_rows = doses(
        "data_aplicacao vacina_fk via_administracao_fk local_aplicacao_fk", rows
    )
    labels = [("LocalAplicacao", site, site) for site in ("arm", "mouth", "leg")]

    imputed_df = sites.impute_sites(
        build_warehouse(spark, Aplicacao=dose_rows, Codigo=labels), OCTOBER
    )
    assert sorted(collect_tuples(imputed_df))[4:] == [
        ("4", "train", "mouth", "mouth"),
        ("5", "test", "leg", "arm"),
        ("6", "impute", None, "mouth"),
        ("7", "impute", None, "mouth"),
        ("8", "impute", None, "arm"),
    ]
    untrained_df = sites.impute_sites(
        build_warehouse(spark, Aplicacao=dose_rows[5:], Codigo=labels), OCTOBER
    )
    assert collect_tuples(untrained_df, "predicted") == [(None,)] * 4


def test_risk_ranks_missed_second_doses_higher(spark, data_dir):
    spark.range(1).observe(Observation(), F.count("*")).collect()
    rows = collect_tuples(
        queries.second_dose_risk(spark, data_dir), "split", "missed", "risk"
    )
    assert all(0 < risk < 1 for *_, risk in rows)
    missed_scores, completed_scores = (
        np.array(
            [
                risk
                for split, outcome, risk in rows
                if split == "test" and outcome == label
            ]
        )
        for label in (True, False)
    )
    roc_auc = (np.sign(missed_scores[:, None] - completed_scores).mean() + 1) / 2
    assert roc_auc >= 0.65


def test_second_dose_window_spans_days_1_to_90(spark):
    rows = [
        *[(patient, "v", "1", "2025-07-01") for patient in "abc"],
        ("a", "v", "2", "2025-07-01"),
        ("b", "v", "2", "2025-09-29"),
        ("c", "v", "2", "2025-09-30"),
        ("d", "v", "1", "2025-10-01"),
        ("e", "v", "1", "2025-06-30"),
        ("f", "v", "1", None),
        (None, "v", "1", "2025-06-30"),
    ]
    dose_rows = doses("paciente_fk vacina_fk dose_fk data_aplicacao", rows)
    scored_df = dropout_risk.score_courses(
        build_warehouse(spark, Aplicacao=dose_rows), JULY, OCTOBER
    )
    expected = [
        ("a", "test", True),
        ("b", "test", False),
        ("c", "test", True),
        ("d", "open", None),
        ("e", "train", True),
    ]
    actual_df = scored_df.select("paciente_fk", "split", "missed", "risk")
    assert_rows_equal(actual_df, [(*row, 2 / 3) for row in expected])


@pytest.mark.parametrize(
    ("folder", "limit"), [("sample_dir", 1.0), ("large_sample_dir", 0.5)]
)
def test_forecast_outperforms_state_mean_baseline(spark, request, folder, limit):
    data_dir = request.getfixturevalue(folder)
    state_means = Counter()
    for state, day, count in collect_tuples(
        state_days(inputs.warehouse(spark, data_dir)).dropna()
    ):
        if date(2025, 1, 1) <= day <= date(2025, 11, 30):
            state_means[state] += count / 334

    rows = collect_tuples(queries.forecast_daily_doses(spark, data_dir))
    forecast_dates = [date(2025, 12, day) for day in range(1, 29)]
    assert sorted(row[:2] for row in rows) == [
        (s, day) for s in sorted(state_means) for day in forecast_dates
    ]
    squared_error = sum((actual - predicted) ** 2 for *_, actual, predicted in rows)
    assert squared_error <= limit * sum(
        (actual - state_means[state]) ** 2 for state, _, actual, _ in rows
    )


def test_forecast_captures_weekly_seasonality_and_ignores_campaign_spike(spark):
    weekly_pattern = [4, 4, 4, 4, 3, 1, 0]
    counts = weekly_pattern * 8 + [9] * 7
    counts[40] = 50
    rows = [
        ("e", str(MONDAY + timedelta(n)))
        for n, c in enumerate(counts)
        for _ in range(c)
    ]
    warehouse = build_warehouse(
        spark,
        Aplicacao=doses(
            "estabelecimento_fk data_aplicacao", [*rows, ("e", None), (None, "")]
        ),
        Estabelecimento=[{"id": "e", "municipio_fk": "m"}],
        Municipio=[("m", None, "")],
    )
    forecast_df = forecast.forecast_states(
        warehouse, MONDAY, MONDAY + timedelta(55), days=7
    )
    assert_rows_equal(
        forecast_df,
        [
            ("", MONDAY + timedelta(56 + n), 9, float(weekly_pattern[n]))
            for n in range(7)
        ],
    )


def test_forecast_level_is_weighted_mean_of_full_history(spark):
    rows = [("e", str(MONDAY + timedelta(n))) for n in range(259)] * 10
    warehouse = build_warehouse(
        spark,
        Aplicacao=doses("estabelecimento_fk data_aplicacao", rows),
        Estabelecimento=[{"id": "e", "municipio_fk": "m"}],
        Municipio=[("m", None, "MG")],
    )
    forecast_df = forecast.forecast_states(
        warehouse, MONDAY, MONDAY + timedelta(328), 7, half_life=70
    )
    weights = 0.5 ** (np.arange(47) / 10)
    assert_rows_equal(
        forecast_df.select("forecast"),
        [(float(10 * weights[10:].sum() / weights.sum()),)] * 7,
    )


def test_nowcast_outperforms_reported_counts(spark, large_sample_dir):
    rows = collect_tuples(queries.nowcast_recent_doses(spark, large_sample_dir))
    reported, actual, estimate = np.array([row[3:] for row in rows]).T
    assert (
        len({row[:3] for row in rows})
        == len(rows)
        == 14 * len({row[:2] for row in rows})
    )
    assert len({row[0] for row in rows}) == 10 and (estimate >= reported).all()
    assert ((estimate - actual) ** 2).sum() <= 0.5 * ((reported - actual) ** 2).sum()


def test_nowcast_fits_only_on_records_received_by_as_of_date(spark):
    def build_delayed_record(doc: str, day: int, delay: int, state: str = "MG") -> dict:
        received_at = datetime(2025, 3, 3, 23, 59, tzinfo=timezone.utc) + timedelta(
            day + delay
        )
        dose_date = str(MONDAY + timedelta(day))
        return record(
            doc=doc,
            day=dose_date,
            received_at=received_at,
            sigla_uf_estabelecimento=state,
        )

    as_of = MONDAY + timedelta(59)
    baseline_records = [
        build_delayed_record(f"{day} {n}", day, n % 2)
        for day in range(60)
        for n in range(20)
    ]
    extra_records = [
        build_delayed_record("a", 59, 5),
        build_delayed_record("b", 58, 2, "SP"),
        build_delayed_record("59 1", 59, 0),
    ]
    baseline_rows, combined_rows = (
        sorted(collect_tuples(nowcast(build_feed(spark, *records), [as_of], days=2)))
        for records in (baseline_records, baseline_records + extra_records)
    )
    assert [row[1:5] for row in combined_rows] == [
        ("MG", as_of - timedelta(1), 20, 20),
        ("MG", as_of, 10, 21),
    ]
    assert [row[5] for row in combined_rows] == pytest.approx(
        [row[5] for row in baseline_rows]
    )
    assert [row[5] for row in combined_rows] == pytest.approx([20, 20], abs=1)


def test_profiles_explain_most_age_distribution_variance(spark, data_dir):
    rows = collect_tuples(queries.facility_profiles(spark, data_dir))
    points = np.array([row[2:6] for row in rows])
    clusters = np.array([row[6] for row in rows])

    def compute_inertia(samples):
        return ((samples - samples.mean(axis=0)) ** 2).sum()

    assert set(clusters) == {0, 1, 2, 3}
    assert (
        sum(compute_inertia(points[clusters == cluster]) for cluster in range(4))
        <= compute_inertia(points) / 2
    )


@pytest.mark.parametrize(
    "mixes",
    [[], ["c"], ["c", "cc", "e"], ["e", "a", "c" * 99 + "e", "c" * 100, "cc"]],
    ids=["none", "one", "two", "four"],
)
def test_few_distinct_age_distributions_each_get_own_cluster(spark, mixes):
    ages = {"c": 5, "a": 30, "e": 80, "?": None}
    rows = [(mix, patient) for mix in [*mixes, None] for patient in f"{mix or 'c'}?"]
    warehouse = build_warehouse(
        spark,
        Aplicacao=doses("estabelecimento_fk paciente_fk", rows),
        Paciente=[{"id": patient, "idade": age} for patient, age in ages.items()],
    )
    profiles_df = profiles.cluster_facilities(warehouse)
    shares = {
        mix: tuple(mix.count(band) / len(mix) for band in "c-ae") for mix in mixes
    }
    assert_rows_equal(
        profiles_df.drop("profile"), [(mix, len(mix), *shares[mix]) for mix in mixes]
    )
    clusters = {
        (shares[mix], c)
        for mix, c in collect_tuples(profiles_df, "estabelecimento_fk", "profile")
    }
    assert sorted(cluster for _, cluster in clusters) == list(
        range(len(set(shares.values())))
    )


def test_flags_injected_anomalies_but_not_campaigns(spark):
    rng = np.random.default_rng(3)
    anomalous_days = {
        ("f0", 9): ["a", "b"] * 40,
        ("f1", 10): ["rare"] * 12,
        ("big", 11): ["a", "b"],
        ("f2", 15): [None] * 90,
        ("f3", -36_525): ["a"],
        ("big", 16): [],
    }
    normal_days = {("lone", 0): ["a"]}
    for facility, base_volume in {
        "big": 70,
        **{f"f{n}": 12 for n in range(12)},
    }.items():
        for day in range(28):
            is_campaign = day == 19
            multiplier = 4 if is_campaign else 0.2 if day % 7 > 4 else 1
            vaccine_pool = ["flu"] * 8 * is_campaign + ["a", "b"]
            normal_days[facility, day] = rng.choice(
                vaccine_pool, rng.poisson(base_volume * multiplier)
            ).tolist()
    normal_days |= {
        ("closed at weekends", day): ["a", "b"] * 40 for day in range(28) if day % 7 < 5
    }
    rows = [(None, str(MONDAY), "a"), ("f0", "sem data", "a")]
    for (facility, day), vaccines in (normal_days | anomalous_days).items():
        rows += [
            (facility, str(MONDAY + timedelta(day)), vaccine) for vaccine in vaccines
        ]
    dose_rows = doses("estabelecimento_fk data_aplicacao vacina_fk", rows)

    scored_rows = anomalies.score_days(
        build_warehouse(spark, Aplicacao=dose_rows)
    ).collect()
    flagged = {
        (r[0], (r.dia - MONDAY).days): r.reasons for r in scored_rows if r.unusual
    }
    expected_reasons = [
        "spike",
        "vaccine_mix",
        "drop",
        "spike,vaccine_mix",
        "stray_date",
        "drop",
    ]
    assert flagged == dict(zip(anomalous_days, expected_reasons))
    assert sum(row.doses for row in scored_rows) == len(rows) - 2


def test_duplicate_patient_matching_has_high_precision_and_recall(spark):
    rng = random.Random(8)
    records, true_pairs = [], set()
    for person in range(1500):
        age = rng.randrange(90)
        location_code = str(rng.randrange(100))
        attributes = {
            "sex": rng.choice("FM"),
            "race": rng.choice("1234"),
            "postcode": location_code,
        }
        ids = [f"p{person}"] * 2
        days = [str(MONDAY + timedelta(rng.randrange(250))) for _ in ids]
        if person < 40:
            ids, days = [*ids, f"twin{person}"], [*days, days[0]]
            true_pairs.add((ids[2], ids[0]))
        for n, (patient, day) in enumerate(zip(ids, days)):
            dose_fields = {
                "vaccine": f"v{n}",
                "dose": "1",
                "day": day,
                "facility": location_code,
                "home": location_code,
            }
            recorded_age = str(age + (n == 2 and person % 2))
            records.append(
                record(
                    doc=f"{person}-{n}",
                    patient=patient,
                    age=recorded_age,
                    **attributes,
                    **dose_fields,
                )
            )

    matches_df = duplicates.find_probable_duplicates(build_feed(spark, *records))
    predicted_pairs = set(collect_tuples(matches_df, "codigo_paciente", "same_as"))
    assert len(predicted_pairs & true_pairs) >= 0.9 * len(true_pairs)
    assert len(predicted_pairs & true_pairs) >= 0.9 * len(predicted_pairs)


def test_block_yields_one_match_per_id_and_excludes_shared_documents(spark):
    attributes = {
        "sex": "F",
        "race": "1",
        "age": "40",
        "postcode": "1",
        "home": "1",
        "facility": "e",
    }
    feed = build_feed(
        spark,
        *[record(doc=doc, patient="main", **attributes) for doc in ("shared", "own")],
        record(doc="shared", patient="corrected", **attributes),
        *[record(doc=f"d{n}", patient=f"copy{n}", **attributes) for n in range(30)],
        *[record(doc="odd", patient=patient, **attributes) for patient in (None, "")],
        record(doc="x", patient="older", **{**attributes, "age": "42"}),
        record(doc="y", patient="unknown"),
    )
    matches_df = duplicates.find_probable_duplicates(feed, min_probability=0)
    expected = [(f"copy{n}", "main") for n in range(30)]
    assert_rows_equal(matches_df.select("codigo_paciente", "same_as"), expected)


DUPLICATE_PATIENT_FIELDS = {
    "sex": "F",
    "race": "1",
    "age": "40",
    "postcode": "1",
    "home": "1",
    "facility": "e",
}


def find_matches_with_unrelated_patients(spark, *records: dict) -> set[tuple]:
    unrelated_records = [
        record(
            doc=f"s{n}",
            patient=f"s{n}",
            sex="M",
            race="2",
            age="9",
            postcode=str(n),
            home="2",
        )
        for n in range(300)
    ]
    matches_df = duplicates.find_probable_duplicates(
        build_feed(spark, *unrelated_records, *records), duplicate_rate=0.05
    )
    return set(collect_tuples(matches_df, "codigo_paciente", "same_as"))


def test_matches_duplicates_when_block_anchor_is_unrelated(spark):
    visit_fields = {**DUPLICATE_PATIENT_FIELDS, "day": "2025-03-03", "vaccine": "flu"}
    dose_records = [
        record(
            doc=f"{patient}1",
            patient=patient,
            **DUPLICATE_PATIENT_FIELDS,
            day=day,
            vaccine="v",
            dose="1",
        )
        for patient, day in (
            ("A", "2025-01-01"),
            ("B", "2025-02-02"),
            ("C", "2025-02-02"),
        )
    ]
    for dose_record in dose_records:
        dose_record["codigo_cnes_estabelecimento"] = None
    visit_records = [
        record(doc=f"{patient}{n}0", patient=patient, **visit_fields)
        for n, patient in enumerate("AABC")
    ]
    assert find_matches_with_unrelated_patients(
        spark, *dose_records, *visit_records
    ) == {("C", "B")}


def test_matching_ignores_missing_attributes_but_penalizes_mismatches(spark):
    overrides_by_pair = {
        "a": ({}, {"race": None, "postcode": ""}),
        "b": ({"age": "x"}, {"postcode": None}),
        "c": ({"race": "3"}, {"postcode": None}),
    }
    records = [
        record(
            doc=f"{pair}{n}",
            patient=f"{pair}{n}",
            day="2025-03-03",
            **DUPLICATE_PATIENT_FIELDS | overrides | {"home": pair},
        )
        for pair, pair_overrides in overrides_by_pair.items()
        for n, overrides in enumerate(pair_overrides)
    ]
    assert find_matches_with_unrelated_patients(spark, *records) == {
        ("a1", "a0"),
        ("b1", "b0"),
    }


@pytest.mark.parametrize(
    "query",
    [
        queries.impute_anatomical_site,
        queries.second_dose_risk,
        queries.forecast_daily_doses,
        queries.nowcast_recent_doses,
        queries.facility_profiles,
        queries.unusual_facility_days,
        queries.probable_duplicate_patients,
    ],
)
def test_edge_case_data_produces_finite_values(spark, awkward_dir, no_broadcast, query):
    result_df = query(spark, awkward_dir)
    double_columns = [name for name, dtype in result_df.dtypes if dtype == "double"]
    assert all(
        math.isfinite(row[name])
        for row in result_df.collect()
        for name in double_columns
    )
