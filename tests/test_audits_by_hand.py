"""Test the audits on small synthetic edge cases against hand-computed results."""

from __future__ import annotations

from datetime import date

from doseflow.model import UNRECORDED_SITE
from doseflow.plans.consolidate import RELEASE_KIND, consolidate
from doseflow.storage.releases import Release
from tests.builders import body, doses, build_feed, record
from tests.comparing import assert_rows_equal


def build_facilities(*municipality_codes: str | None) -> list[dict]:
    """Build one facility per municipality, using the municipality code as its ID."""
    return [{"id": str(code), "municipio_fk": code} for code in municipality_codes]


def test_foreign_key_check_counts_orphan_rows_and_missing_keys_ignoring_nulls(query):
    result_df = query(
        "check_foreign_keys",
        Aplicacao=doses(
            "paciente_fk dose_fk", [("p", "1"), ("P", "1"), ("P", None), ("", "2")]
        ),
        Paciente=[{"id": "p"}],
        Municipio=[("m", None, "MG ")],
        UF=[("MG", None)],
        Codigo=[("DoseVacina", "1", None), ("RacaCor", "2", None)],
    )
    assert result_df.count() == 20
    assert_rows_equal(
        result_df.filter("checked + orphans + missing_keys > 0"),
        [
            ("Aplicacao", "paciente_fk", "Paciente", 4, 3, 2),
            ("Aplicacao", "dose_fk", "DoseVacina", 3, 1, 1),
            ("Municipio", "uf_sigla", "UF", 1, 1, 1),
        ],
    )


def test_profile_distinguishes_null_from_blank_and_breaks_ties_by_code_point(query):
    batches = ["b", "b", "B", "B", "", "  ", "\t", None, "😀😀😀"]
    result_df = query("feed_profile", feed=[record(batch=batch) for batch in batches])
    assert result_df.count() == 51
    assert_rows_equal(
        result_df.filter("field IN ('codigo_lote_vacina', 'data_vacina')"),
        [
            ("codigo_lote_vacina", 1, 2, 6, 3, "B", 2),
            ("data_vacina", 9, 0, 0, None, None, None),
        ],
    )


def test_value_is_frequent_at_exactly_half_a_percent(query):
    batches = ["often"] * 5 + ["seldom"] * 3 + [None] * 992
    feed = [record(doc=str(n), batch=batch) for n, batch in enumerate(batches)]
    assert_rows_equal(
        query("frequent_feed_values", feed=feed), [("codigo_lote_vacina", "often", 5)]
    )


def test_repeated_documents_distinguish_exact_duplicates_from_versions(query):
    feed = [
        *[record(doc="replay", age="1")] * 2,
        *[
            record(doc="", batch=None),
            record(doc="", batch="", age="1"),
            record(doc=""),
        ],
        *[record(doc="once"), record(), record()],
    ]
    assert_rows_equal(
        query("repeated_documents", feed=feed),
        [
            ("replay", 2, 1, 0, 10, ""),
            ("", 3, 2, 20, 40, "codigo_lote_vacina,numero_idade_paciente"),
        ],
    )


def test_null_label_counts_as_conflict_and_can_be_retained(query):
    labels = [
        ("1", None),
        ("1", "Coxa"),
        ("1", "Coxa"),
        ("2", "Boca"),
        (None, "a"),
        (None, "b"),
    ]
    result_df = query(
        "label_conflicts",
        feed=[record(site=code, site_name=name) for code, name in labels],
    )
    assert_rows_equal(
        result_df,
        [
            ("LocalAplicacao", "1", None, 1, True),
            ("LocalAplicacao", "1", "Coxa", 2, False),
        ],
    )


def test_frozen_attributes_compare_raw_strings_with_first_record(query):
    ages = [
        ("a", "34"),
        ("a", "34.0"),
        ("a", None),
        ("b", None),
        ("b", "7"),
        ("c", "1"),
        (None, "2"),
    ]
    result_df = query(
        "frozen_attributes", feed=[record(patient=p, age=age) for p, age in ages]
    )
    assert result_df.count() == 17
    assert_rows_equal(
        result_df.filter("differing > 0"),
        [("Paciente", "numero_idade_paciente", 6, 3, 2, 1)],
    )


def test_facility_history_starts_new_version_when_values_revert(query):
    feed = [record(facility="e", city=city) for city in ("1", "1", None, "1")] + [
        record(city="2")
    ]
    assert_rows_equal(
        query("facility_history", feed=feed).drop(
            "razao_social", "nome_fantasia", "tipo_fk"
        ),
        [
            ("e", 1, 0, 20, 2, "1", None),
            ("e", 2, 20, 30, 1, None, None),
            ("e", 3, 30, None, 1, "1", None),
        ],
    )


def test_retained_manufacturer_can_come_from_record_without_document_id(query):
    doc_manufacturers = [
        (None, None),
        ("a", "x"),
        ("a", "y"),
        ("b", "x"),
        ("c", "x"),
        ("d", None),
    ]
    feed = [
        record(doc=doc, vaccine="v", maker=manufacturer)
        for doc, manufacturer in doc_manufacturers
    ]
    assert_rows_equal(
        query("manufacturer_share", feed=feed),
        [("v", "x", 3, 0.75, False), ("v", None, 1, 0.25, True)],
    )


def test_refresh_diff_distinguishes_null_from_empty_and_compares_dates_as_strings(
    query,
):
    existing_rows = doses(
        "data_aplicacao lote", [("2025-01-05", None), (None, "L"), (None, None)]
    )
    feed = [
        record(doc="0", day="2025-01-05T00:00", batch=""),
        *[record(doc="1", batch=batch) for batch in ("L", "later")],
        record(doc="3"),
    ]
    assert_rows_equal(
        query("refresh_diff", feed=feed, Aplicacao=existing_rows),
        [
            ("0", "changed", "data_aplicacao,lote"),
            ("2", "removed", None),
            ("3", "added", None),
        ],
    )


def test_schema_drift_infers_top_level_types_despite_duplicate_nested_keys(query):
    records_json = (
        '{"codigo_documento": "1", "x": {"k": 1, "k": 2}, "a \\": b": "{\\":"},'
        '{"codigo_documento": 1e400, "x": [], "y": "", "y": "true", "z": null, "Z": false}'
    )
    valid_body = f'{{"doses_aplicadas_pni": [{records_json}]}}'
    malformed_body = '{"doses_aplicadas_pni": [{"unseen": "\\q"}]}'
    pages = [
        *[(1, 0, 200, valid_body)] * 2,
        (2, 5, 200, body("d")),
        (3, 0, 500, valid_body),
        (4, 0, 200, malformed_body),
    ]
    unknown_fields = [
        ("x", "object"),
        ('a ": b', "string"),
        ("x", "array"),
        ("y", "string"),
        ("z", "null"),
        ("Z", "boolean"),
    ]
    assert_rows_equal(
        query("schema_drift", pages=pages),
        [
            ("codigo_documento", "string", 2, 2, True),
            ("codigo_documento", "number", 1, 1, True),
            *[(*field, 1, 1, False) for field in unknown_fields],
        ],
    )


def test_page_overlap_checks_previous_page_current_run_and_earlier_runs(query):
    pages = [
        (1, 0, 200, body("a", "7", "a", record())),
        (1, 1, 200, body(record(doc=7), "c")),
        (1, 2, 500, body("d")),
        (1, 3, 200, body("c", "d")),
        *[(2, 0, 200, body("a", "e"))] * 2,
    ]
    assert_rows_equal(
        query("page_overlap", pages=pages),
        [
            (1, 0, 4, 2, 0, 2, 2),
            (1, 1, 2, 2, 1, 1, 1),
            (1, 3, 2, 2, 0, 1, 1),
            (2, 0, 2, 2, 0, 2, 1),
        ],
    )


def test_stranded_records_include_pages_before_failure(query):
    second_responses = {1: (500, ""), 2: (None, None), 3: (200, body("x"))}
    pages = [
        (run_id, page, *response)
        for run_id, second_response in second_responses.items()
        for page, response in enumerate(
            [(200, body("a")), second_response, (200, body("b", "c"))]
        )
    ]
    assert_rows_equal(
        query("stranded_records", pages=pages),
        [(1, "http_error", 1, 1, 2), (2, "failed", 1, 2, 3)],
    )


def test_homonyms_match_exact_names_and_spelling_variants_match_normalized_names(query):
    names = {
        "1": "São",
        "2": "São",
        "3": "SAO ",
        "4": "Ouro",
        "5": "Ouro",
        "6": None,
        "7": None,
    }
    tables = {
        "Municipio": [(code, name, "MG") for code, name in names.items()],
        "Estabelecimento": build_facilities(*names),
        "Aplicacao": doses("estabelecimento_fk", "111236"),
    }
    assert_rows_equal(
        query("municipality_homonyms", **tables).drop("uf_sigla"),
        [
            ("1", "São", 2, 3, 0.75),
            ("2", "São", 2, 1, 0.25),
            ("4", "Ouro", 2, 0, None),
            ("5", "Ouro", 2, 0, None),
        ],
    )
    assert_rows_equal(
        query("municipality_spellings", **tables),
        [("SAO", "São", 4, 2, 1), ("SAO", "SAO ", 1, 2, 4)],
    )


def test_attrition_assigns_each_dose_one_outcome_per_report(query):
    rows = [("p", "m", "1"), ("q", "None", "2"), (None, "lost", "3"), ("p", None, "4")]
    result_df = query(
        "report_attrition",
        Aplicacao=doses("paciente_fk estabelecimento_fk local_aplicacao_fk", rows),
        Paciente=[{"id": "p"}],
        Estabelecimento=build_facilities("m", None, "lost"),
        Municipio=[("m", None, None)],
        Codigo=[
            ("LocalAplicacao", *site)
            for site in zip("123", ["Coxa", None, UNRECORDED_SITE])
        ],
    )
    assert_rows_equal(
        result_df,
        [
            ("age_band", "counted", 2, 0.5),
            ("age_band", "no_patient", 2, 0.5),
            ("municipality", "counted", 1, 0.25),
            ("municipality", "no_facility", 1, 0.25),
            ("municipality", "no_municipality", 2, 0.5),
            *[
                ("site", outcome, 1, 0.25)
                for outcome in ("counted", "null_label", "unrecorded", "no_site")
            ],
        ],
    )


def test_double_registrations_are_matched_by_utc_date(query):
    rows = [
        ("p", "v", "1", "2025-01-06", "e"),
        ("p", "v", "1", "2025-01-05T21:00-03:00", None),
        ("p", "v", "1", "2025-01-05", "e"),
        *[("p", "v", None, "2025-01-06", "e"), ("p", "v", "1", "soon", "e")] * 2,
    ]
    dose_rows = doses(
        "paciente_fk vacina_fk dose_fk data_aplicacao estabelecimento_fk", rows
    )
    result_df = query("double_registrations", Aplicacao=dose_rows)
    assert_rows_equal(result_df, [("p", "v", "1", date(2025, 1, 6), 2, "0", 1, 0)])


def test_consolidation_applies_corrections_links_patients_and_deduplicates(
    spark, location
):
    dose_fields = {"vaccine": "v", "dose": "1", "day": "2025-01-05"}
    pairs = [
        ("a", "p2"),
        ("b", "p1"),
        ("a", "p1"),
        ("c", "p2"),
        ("00", "p2"),
        ("d", "0"),
        ("e", "0"),
    ]
    feed_df = build_feed(
        spark,
        *[record(doc=doc, patient=patient, **dose_fields) for doc, patient in pairs],
    )
    consolidate(build_feed(spark, record(doc="earlier run")), location)
    assert_rows_equal(
        consolidate(feed_df, location),
        [
            (0, "p1", "superseded", 10),
            (10, "p1", "kept", 10),
            (20, "p1", "double", 10),
            (30, "p1", "double", 10),
            (40, "p1", "no_document", None),
            (50, None, "kept", 50),
            (60, None, "kept", 60),
        ],
    )
    consolidated_df = spark.read.parquet(f"{location}/shots/*")
    assert_rows_equal(
        consolidated_df.select(*feed_df.columns), feed_df.filter("ord IN (10, 50, 60)")
    )
    assert_rows_equal(
        Release(spark, location, RELEASE_KIND).read("quarantine", feed_df.schema),
        feed_df.filter("ord = 40"),
    )
