"""Tests for the reports, using eleven input records and hand-calculated expected results."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException

from doseflow.model import TABLES, UNRECORDED_SITE
from doseflow.plans.load import refresh
from doseflow.quality.tables import table_sizes
from doseflow.reports.dashboard import report
from doseflow.reports.user_sql import run_sql
from tests.builders import build_feed, record, build_warehouse
from tests.comparing import collect_tuples

BH, BJ = "BELO HORIZONTE", "BOM JESUS"
FIELDS = (
    "doc patient age home home_name facility city city_name day site site_name".split()
)
RECORDS = [
    (
        "d1",
        "p1",
        "11",
        "M1",
        BH,
        "e1",
        "M1",
        "Belo Horizonte",
        "2025-01-05",
        "L1",
        "Deltoide",
    ),
    (
        "d2",
        "p1",
        "12",
        "M1",
        BH,
        "e1",
        "M1",
        "Belo Horizonte",
        "2025-01-06",
        "L1",
        "Deltoide",
    ),
    ("d3", "p2", "12", None, None, "e2", "M2", BJ, "2025-01-06", "L2", None),
    ("d4", "p3", "17", None, None, "e3", "M3", "Bom Jesus", "2025-01-07", "L2", "Coxa"),
    (
        "d5",
        "p4",
        "18",
        "M3",
        BJ,
        "e1",
        "M2",
        BJ,
        "2025-01-05T23:30-03:00",
        "L0",
        UNRECORDED_SITE,
    ),
    ("d6", "p5", "59", None, None, "e4", None, None, "2025-01-08", "L3", "Deltoide"),
    ("d7", "p6", "60", None, None, "e2", "M2", BJ, "05/01/2025", "L4", "Boca"),
    (
        "d8",
        "p7",
        None,
        None,
        None,
        "e1",
        "M1",
        "Belo Horizonte",
        "2025-01-11",
        None,
        None,
    ),
    ("d1", "p8", "40", None, None, "e5", "M4", "MANAUS", "2025-01-09", "L4", "Boca"),
    (None, "p9", "70", None, None, "e5", "M4", "MANAUS", "2025-01-10", "L4", "Boca"),
    ("d9", None, "30", None, None, "e3", "M3", "Bom Jesus", None, "L1", "Deltoide"),
]
EXPECTED = {
    ("doses_by_age_band", None): [
        ("Adolescentes (12-17)", 2),
        ("Adultos (18-59)", 2),
        ("Crianças (0-11)", 2),
        ("Idosos (60+)", 1),
        ("Não Informado", 1),
    ],
    ("doses_by_age_band", BH): [
        ("Crianças (0-11)", 2),
        ("Adultos (18-59)", 1),
        ("Não Informado", 1),
    ],
    ("doses_by_weekday", None): [
        ("Segunda", 3),
        (None, 2),
        ("Domingo", 1),
        ("Sábado", 1),
        ("Terça", 1),
    ],
    ("doses_by_weekday", BH): [("Segunda", 2), ("Domingo", 1), ("Sábado", 1)],
    ("doses_by_weekday", "Belo Horizonte"): [],
    ("top_municipalities", None): [(BH, 4), (BJ, 4)],
    ("top_anatomical_sites", None): [("Deltoide", 4), ("Boca", 1)],
}


@pytest.fixture(scope="module")
def warehouse(spark, tmp_path_factory):
    feed = build_feed(
        spark, *[record(**dict(zip(FIELDS, values))) for values in RECORDS]
    )
    return refresh(feed, str(tmp_path_factory.mktemp("warehouse")))


def test_records_with_duplicate_or_null_document_id_still_populate_dimensions(
    warehouse,
):
    row_counts = dict(collect_tuples(table_sizes(warehouse), "tabela", "row_count"))
    expected_counts = {
        "Aplicacao": 9,
        "Paciente": 9,
        "Estabelecimento": 5,
        "LocalAplicacao": 5,
    }
    assert row_counts == dict.fromkeys(TABLES, 0) | expected_counts | {"Municipio": 4}


@pytest.mark.parametrize(("name", "city"), EXPECTED)
def test_reports_return_expected_rows_in_order(warehouse, name, city):
    assert collect_tuples(report(warehouse, name, city)) == EXPECTED[name, city]


def test_top_k_excludes_ties_beyond_limit(warehouse):
    assert collect_tuples(report(warehouse, "top_facilities", k=2)) == [
        (1, "e1", None, BH, 4, 3, 4 / 9),
        (2, "e2", None, BJ, 2, 2, 2 / 9),
    ]


def test_municipalities_with_null_names_are_grouped_together(spark):
    null_name_warehouse = build_warehouse(
        spark,
        Municipio=[("1", None, "MG"), ("2", None, "SP")],
        Estabelecimento=[{"id": code, "municipio_fk": code} for code in "12"],
        Aplicacao=[{"id": code, "estabelecimento_fk": code} for code in "123"],
    )
    assert collect_tuples(report(null_name_warehouse, "top_municipalities")) == [
        (None, 2)
    ]


@pytest.mark.parametrize(
    ("name", "options", "message"),
    [
        ("doses_by_mood", {}, "unknown report"),
        ("top_municipalities", {"city": BH}, "takes no city"),
        ("doses_by_weekday", {"k": 3}, "takes no limit"),
    ],
)
def test_report_rejects_invalid_arguments(warehouse, name, options, message):
    with pytest.raises(ValueError, match=message):
        report(warehouse, name, **options)


def test_sql_can_query_all_20_tables(warehouse):
    statement = " UNION ALL ".join(
        f"SELECT {t.key.name} FROM {name}" for name, t in TABLES.items()
    )
    assert run_sql(warehouse, statement).count() == 32


def test_bound_parameters_prevent_sql_injection(warehouse):
    statement = "SELECT count(*) FROM Municipio WHERE nome = :city"
    assert collect_tuples(run_sql(warehouse, statement, {"city": BJ})) == [(2,)]
    # Simulate a SQL injection attempt.
    assert collect_tuples(
        run_sql(warehouse, statement, {"city": "x' OR '1' = '1"})
    ) == [(0,)]


def test_sql_cannot_write_to_tables(warehouse):
    with pytest.raises(AnalysisException):
        run_sql(warehouse, "INSERT OVERWRITE Municipio VALUES ('1', 'Ouro', 'MG')")
    assert warehouse["Municipio"].count() == 4


def test_statements_written_for_sqlite_run_unchanged(warehouse):
    statement = """
        SELECT CASE strftime('%w', data_aplicacao) WHEN '0' THEN 'closed' ELSE 'open' END AS state,
               max(strftime('%d/%m/%Y #%j', data_aplicacao))
        FROM Aplicacao GROUP BY state ORDER BY state;
    """
    expected = [("closed", "05/01/2025 #005"), ("open", "11/01/2025 #011")]
    assert collect_tuples(run_sql(warehouse, statement)) == expected
    with pytest.raises(Exception, match="strftime supports only"):
        run_sql(
            warehouse, "SELECT strftime('%H', data_aplicacao) FROM Aplicacao"
        ).collect()


def test_sql_supports_age_band_function(warehouse):
    statement = (
        "SELECT id FROM Paciente WHERE age_band(idade) = 'Idosos (60+)' ORDER BY id"
    )
    assert collect_tuples(run_sql(warehouse, statement)) == [("p6",), ("p9",)]
