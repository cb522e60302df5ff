"""Test the analyses on small synthetic edge cases against hand-computed results."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

import pytest

from doseflow.analytics.cards import build_vaccination_cards
from doseflow.model import UNRECORDED_SITE
from doseflow.sources import inputs
from tests.builders import doses, record
from tests.comparing import assert_matches_sql, assert_rows_equal, collect_tuples

CHILDREN = "Crianças (0-11)"
ADULTS = "Adultos (18-59)"
UNKNOWN = "Não Informado"
DOSE_COLUMNS = "paciente_fk vacina_fk dose_fk data_aplicacao"

# Facility and patient IDs match their municipality code. The first two municipalities share a name.
LOCATION_DATASETS = {
    "UF": [("MG", "Minas")],
    "Municipio": [("a", "Ouro", "MG"), ("b", "Ouro", "MG"), ("c", None, None)],
    "Estabelecimento": [{"id": code, "municipio_fk": code} for code in "abcx"],
    "Paciente": [
        {"id": code, "municipio_fk": code, "idade": age, "sexo": sex}
        for code, age, sex in [
            ("a", 11, "F"),
            ("b", 18, "F"),
            ("c", None, None),
            ("x", 59, "M"),
        ]
    ],
}


def day(day_number: int) -> date:
    """Return the date for a day number, where day 1 is Wednesday, 1 January 2025."""
    return date(2024, 12, 31) + timedelta(day_number)


def convert_days_to_dates(*rows: tuple) -> list[tuple]:
    """Convert the day number at the end of each row to a date string."""
    return [(*row[:-1], row[-1] and str(day(row[-1]))) for row in rows]


def visits(*pairs: str) -> list[dict]:
    """Build dose rows from pairs of single-letter patient and facility IDs."""
    return doses("paciente_fk estabelecimento_fk", pairs)


def test_city_reports_group_by_name_and_weekday_counts_include_unmatched_patients(
    query,
):
    rows = convert_days_to_dates(
        ("a", "a", 5), ("nobody", "b", 5), ("c", "b", None), ("a", "c", 5)
    )
    dose_rows = doses("paciente_fk estabelecimento_fk data_aplicacao", rows)
    assert_rows_equal(
        query("reports_for_every_city", Aplicacao=dose_rows, **LOCATION_DATASETS),
        [
            ("Ouro", "age_band", CHILDREN, 1),
            ("Ouro", "age_band", UNKNOWN, 1),
            ("Ouro", "weekday", "Domingo", 2),
            ("Ouro", "weekday", None, 1),
        ],
    )


def test_geography_rollup_sums_doses_and_counts_distinct_patients(query):
    dose_rows = visits("aa", "ab", (None, "c"), "ax")
    assert_rows_equal(
        query("geography_totals", Aplicacao=dose_rows, **LOCATION_DATASETS),
        [
            *[("estabelecimento", "MG", code, code, 1, 1) for code in "ab"],
            *[("municipio", "MG", code, None, 1, 1) for code in "ab"],
            ("estabelecimento", None, "c", "c", 1, 0),
            ("municipio", None, "c", None, 1, 0),
            ("uf", "MG", None, None, 2, 1),
            ("uf", None, None, None, 1, 0),
            ("total", None, None, None, 3, 1),
        ],
    )


def test_top_municipalities_break_ties_by_code_and_report_share_of_state_total(query):
    codes = [str(n) for n in range(1, 12)]
    result_df = query(
        "top_municipalities_per_state",
        Municipio=[(code, "same", None) for code in codes],
        Estabelecimento=[{"id": code, "municipio_fk": code} for code in codes],
        Aplicacao=doses("estabelecimento_fk", [(code,) for code in [*codes, "5"]]),
    )
    tied_ranks = enumerate("1 10 11 2 3 4 6 7 8".split(), 2)
    expected = [
        (1, "5", "same", 2, 2 / 12),
        *[(rank, code, "same", 1, 1 / 12) for rank, code in tied_ranks],
    ]
    assert_rows_equal(result_df, [(None, None, *row) for row in expected])


def test_residence_flows_require_both_municipalities(query):
    result_df = query(
        "residence_flows",
        Aplicacao=visits("aa", "ab", "ab", "ac", "ax", "xa"),
        **LOCATION_DATASETS,
    )
    assert_rows_equal(
        result_df,
        [
            ("a", "a", 1, 1, 0.25, True),
            ("a", "b", 2, 1, 0.5, True),
            ("a", "c", 1, 1, 0.25, None),
        ],
    )


def test_care_regions_link_municipalities_at_exactly_ten_percent_of_doses(query):
    dose_rows = visits(*["bb"] * 9, "ba", *["cc"] * 10, "ca")
    result_df = query("care_regions", Aplicacao=dose_rows, **LOCATION_DATASETS)
    assert_rows_equal(result_df, [("a", "a", 2), ("b", "a", 2), ("c", "c", 1)])


def test_rolling_average_covers_seven_calendar_days(query):
    rows = convert_days_to_dates(
        ("a", 1), ("b", 1), ("a", 7), ("a", 8), ("a", None), ("c", 1)
    )
    dose_rows = doses("estabelecimento_fk data_aplicacao", rows)
    assert_rows_equal(
        query("daily_doses_by_state", Aplicacao=dose_rows, **LOCATION_DATASETS),
        [
            ("MG", day(1), 2, 2 / 7, 2),
            ("MG", day(7), 1, 3 / 7, 3),
            ("MG", day(8), 1, 2 / 7, 4),
            (None, day(1), 1, 1 / 7, 1),
        ],
    )


def test_monthly_growth_requires_previous_calendar_month(query):
    rows = convert_days_to_dates(
        ("v", -1), ("v", 1), ("v", 31), ("w", 31), ("v", 60), (None, 1)
    )
    dose_rows = doses("vacina_fk data_aplicacao", rows)
    assert_rows_equal(
        query(
            "monthly_vaccine_trend",
            Aplicacao=dose_rows,
            Vacina=[{"id": "v", "sigla": "V"}],
        ),
        [
            ("v", date(2024, 12, 1), "V", 1, None, 1.0),
            ("v", day(1), "V", 2, 1.0, 2 / 3),
            ("w", day(1), None, 1, None, 1 / 3),
            ("v", day(60), "V", 1, None, 1.0),
        ],
    )


def test_facility_gap_requires_at_least_fourteen_inactive_days(query):
    rows = convert_days_to_dates(
        ("e", 1), ("e", 15), ("e", 15), ("e", 30), (None, 1), (None, 99)
    )
    result_df = query(
        "facility_gaps", Aplicacao=doses("estabelecimento_fk data_aplicacao", rows)
    )
    assert_rows_equal(result_df, [("e", day(15), day(30), 14)])


def test_seven_day_reporting_delay_is_not_late(query):
    def build_delayed_record(doc: str, delay_days: int | None) -> dict:
        end_of_day = datetime(2025, 1, 10, 23, 59, tzinfo=timezone.utc)
        return record(
            doc=doc,
            day="2025-01-10",
            received_at=delay_days and end_of_day + timedelta(delay_days),
        )

    arrivals = [
        ("a", -1),
        ("b", 7),
        ("c", 8),
        ("d", 30),
        ("a", 99),
        ("e", None),
        ("e", 99),
    ]
    result_df = query(
        "reporting_delay", feed=[build_delayed_record(*arrival) for arrival in arrivals]
    )
    assert_rows_equal(result_df, [(None, 4, 0.5, 7, 30, 30)])


def test_people_reached_counts_distinct_patients_with_doses(query):
    result_df = query(
        "people_reached", Aplicacao=doses("paciente_fk", "aaaxz"), **LOCATION_DATASETS
    )
    assert_rows_equal(
        result_df, [("a", CHILDREN, "Ouro", 1, 3, 3.0), ("x", ADULTS, None, 1, 1, 1.0)]
    )


def test_demographic_breakdown_distinguishes_null_values_from_subtotals(query):
    result_df = query(
        "demographic_breakdown",
        Aplicacao=doses("paciente_fk", "aabc"),
        **LOCATION_DATASETS,
    )
    expected_without_race = [
        (False, False, None, None, 4, 3),
        *[(True, False, "F", None, 3, 2), (True, False, None, None, 1, 1)],
        *[(False, True, None, CHILDREN, 2, 1), (True, True, "F", CHILDREN, 2, 1)],
        *[(False, True, None, ADULTS, 1, 1), (True, True, "F", ADULTS, 1, 1)],
        *[(False, True, None, UNKNOWN, 1, 1), (True, True, None, UNKNOWN, 1, 1)],
    ]
    assert_rows_equal(
        result_df.drop("by_raca", "raca_cor_fk"), expected_without_race * 2
    )


def test_age_percentiles_are_weighted_by_dose_count(query):
    dose_rows = doses("paciente_fk", "a" * 3 + "b" * 5 + "x" * 2 + "c")
    expected_ages = {10: 11, 25: 11, 50: 18, 75: 18, 90: 59}
    result_df = query(
        "approx_age_percentiles", Aplicacao=dose_rows, **LOCATION_DATASETS
    )
    assert_rows_equal(
        result_df, [(None, pct, 10, age) for pct, age in expected_ages.items()]
    )


def test_card_is_sorted_by_date_and_id_with_null_dates_last(query):
    dose_rows = doses(
        DOSE_COLUMNS,
        convert_days_to_dates(
            ("a", "v", "1", None), ("a", None, "1", 9), *[("a", "v", "2", 2)] * 2
        ),
    )
    expected_card = (
        ("2", day(2), "v", "2"),
        ("3", day(2), "v", "2"),
        ("1", day(9), None, "1"),
        ("0", None, "v", "1"),
    )
    result_df = query(
        "vaccination_cards",
        Aplicacao=dose_rows,
        Paciente=LOCATION_DATASETS["Paciente"][:2],
    )
    assert_rows_equal(
        result_df, [("a", 11, 4, 1, day(9), expected_card), ("b", 18, 0, 0, None, ())]
    )


def test_long_cards_are_built_in_slices_and_oversized_cards_raise(
    spark, awkward_dir, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    warehouse = inputs.warehouse(spark, awkward_dir)
    cards_df = build_vaccination_cards(warehouse, long_card=3)
    assert sum("slices" in path for path in cards_df.inputFiles()) > 1
    assert_matches_sql(cards_df, "vaccination_cards", awkward_dir)
    with pytest.raises(ValueError, match="vaccination_card_pages"):
        build_vaccination_cards(warehouse, max_card_bytes=200)


def test_cards_are_paginated_at_fifty_doses(query):
    dose_rows = doses(
        "paciente_fk data_aplicacao",
        convert_days_to_dates(*[("a", 100 - n) for n in range(51)], ("z", 1)),
    )
    actual = collect_tuples(
        query("vaccination_card_pages", Aplicacao=dose_rows, **LOCATION_DATASETS),
        "page",
        "card.id",
    )
    assert sorted(actual) == [(1, tuple(map(str, range(50, 0, -1)))), (2, ("0",))]


def test_dose_intervals_ignore_same_day_duplicates(query):
    rows = convert_days_to_dates(
        *[("p", "v", n) for n in (1, 1, 11, 31)], *[("q", "v", n) for n in (1, 31, 71)]
    )
    dose_rows = doses(
        "paciente_fk vacina_fk data_aplicacao",
        [*rows, *convert_days_to_dates(("r", "v", 1), ("p", "w", 2))],
    )
    assert_rows_equal(
        query("dose_intervals", Aplicacao=dose_rows), [("v", 4, 2, 10, 20, 40, 40)]
    )


def test_course_completion_requires_second_dose_on_later_date(query):
    rows = convert_days_to_dates(
        *[(patient, "v", "1", 31) for patient in "abcd"],
        *[
            ("a", "v", "2", 32),
            ("b", "v", "2", 31),
            ("c", "w", "2", 40),
            ("d", "v", "1", 40),
        ],
        ("e", "v", "1", None),
    )
    assert_rows_equal(
        query("second_dose_dropout", Aplicacao=doses(DOSE_COLUMNS, rows)),
        [("v", day(1), 4, 1, 0.75)],
    )


def test_second_dose_is_overdue_on_day_91_but_not_day_90(query):
    rows = convert_days_to_dates(
        ("on time", "v", "1", 365 - 90),
        *[(patient, "v", "1", 365 - 91) for patient in ("due", "done", "next year")],
        *[("done", "v", "2", 365), ("next year", "v", "2", 366)],
    )
    result_df = query("overdue_second_doses", Aplicacao=doses(DOSE_COLUMNS, rows))
    assert_rows_equal(
        result_df,
        [(patient, "v", day(274), None, 1) for patient in ("due", "next year")],
    )


def test_second_dose_is_too_soon_at_thirteen_days_but_not_fourteen(query):
    first_dose_days = {"fine": 6, "soon": 7, "reversed": 21, "undated": None}
    rows = [
        (patient, "v", "1", day_number)
        for patient, day_number in first_dose_days.items()
    ]
    rows += [(patient, "v", "2", 20) for patient in [*first_dose_days, "lone"]]
    assert_rows_equal(
        query(
            "dose_sequence_errors",
            Aplicacao=doses(DOSE_COLUMNS, convert_days_to_dates(*rows)),
        ),
        [
            ("soon", "v", day(7), day(20), "too_soon"),
            ("reversed", "v", day(21), day(20), "second_before_first"),
            ("lone", "v", None, day(20), "no_first_dose"),
        ],
    )


def test_sites_are_grouped_by_label_and_ties_share_rank(query):
    labels = zip("123456", ["Coxa", "Coxa", "Boca", "Braço", None, UNRECORDED_SITE])
    result_df = query(
        "sites_by_vaccine_and_route",
        Aplicacao=doses(
            "via_administracao_fk local_aplicacao_fk", [("r", s) for s in "12334567"]
        ),
        Codigo=[
            *[("LocalAplicacao", *label) for label in labels],
            ("ViaAdministracao", "r", "Oral"),
        ],
    )
    ranked_sites = [("Coxa", 2, 1), ("Boca", 2, 1), ("Braço", 1, 3)]
    assert_rows_equal(
        result_df,
        [(None, "r", site, "Oral", n, n / 5, rank) for site, n, rank in ranked_sites],
    )


def test_coadministration_counts_each_vaccine_once_per_visit(query):
    rows = convert_days_to_dates(
        ("p", "a", 1),
        ("p", "a", 1),
        ("p", "B", 1),
        ("p", "a", 2),
        ("q", "c", 1),
        ("q", "a", None),
    )
    dose_rows = doses("paciente_fk vacina_fk data_aplicacao", rows)
    assert_rows_equal(
        query("vaccines_given_together", Aplicacao=dose_rows), [("B", "a", 1, 1.5)]
    )


def test_batch_trace_normalizes_only_surrounding_spaces_and_ascii_case(query):
    rows = convert_days_to_dates(
        (" lé1 ", "p", "a", 3),
        ("Lé1", "p", "z", 1),
        ("LÉ1", None, None, None),
        ("  ", "p", "a", 1),
    )
    dose_rows = doses("lote paciente_fk estabelecimento_fk data_aplicacao", rows)
    assert_rows_equal(
        query("batch_trace", Aplicacao=dose_rows, **LOCATION_DATASETS),
        [
            (None, "Lé1", 2, 1, 2, 1, day(1), day(3)),
            (None, "LÉ1", 1, 0, 0, 0, None, None),
        ],
    )


def test_patient_ids_link_transitively_except_through_empty_document_ids(query):
    pairs = [
        ("1", "c"),
        ("1", "b"),
        ("2", "b"),
        ("2", "A"),
        ("", "x"),
        ("", "y"),
        ("3", "x"),
        ("3", ""),
    ]
    result_df = query(
        "linked_patient_ids", feed=[record(doc=doc, patient=p) for doc, p in pairs]
    )
    assert_rows_equal(result_df, [(patient, "A", 3) for patient in "Abc"])
