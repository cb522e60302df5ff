"""Tests for incremental audits, which reuse the previous audit's results. All rows are synthetic."""

from __future__ import annotations

import pytest

from doseflow.plans import load, merge
from doseflow.quality.keys import KeyConstraintError, validate_key_constraints
from doseflow.quality.orphans import read_orphan_report
from tests.builders import build_feed, build_large_feed, record, build_warehouse
from tests.comparing import assert_rows_equal


def test_audit_scans_doses_at_most_twice_and_skips_them_when_unchanged(
    spark, location, rows_read
):
    warehouse = load.refresh(
        build_large_feed(spark, 20_000, "id % 30", doc="md5(string(id))"), location
    )
    assert (
        20_000 <= rows_read(lambda: validate_key_constraints(warehouse)) < 2.5 * 20_000
    )

    feed = build_feed(spark, record(patient="2"))
    merge.update_patients(feed, location)
    assert rows_read(lambda: merge.update_patients(feed, location)) < 1000


@pytest.mark.parametrize("threshold", ["16", "10m"], ids=["large", "small"])
def test_orphan_status_in_unchanged_tables_reflects_parent_changes(
    spark, configure, location, threshold
):
    configure("spark.sql.autoBroadcastJoinThreshold", threshold)
    warehouse = build_warehouse(
        spark,
        Aplicacao=[
            {"id": "a", "paciente_fk": "", "vacina_fk": ""},
            {"id": "", "paciente_fk": "never"},
            {"id": "c"},
        ],
        Paciente=[{"id": "p", "municipio_fk": "m1"}],
    )
    load.rewrite_warehouse(warehouse, location)
    relocated_patient = record(patient="p", home="m2")
    feed = build_feed(
        spark,
        record(patient="", vaccine=""),
        relocated_patient,
        relocated_patient,
        record(),
    )
    unresolved = ("Aplicacao", "", "paciente_fk", "never", "unchanged")
    vaccine_orphan = ("Aplicacao", "a", "vacina_fk", "")
    home_orphan = ("Paciente", "p", "municipio_fk", "m2")

    merge.update_patients(feed, location)
    expected = [
        unresolved,
        (*vaccine_orphan, "unchanged"),
        (*home_orphan, "introduced"),
        ("Aplicacao", "a", "paciente_fk", "", "resolved"),
        ("Paciente", "p", "municipio_fk", "m1", "resolved"),
    ]
    assert_rows_equal(read_orphan_report(spark, location), expected)

    for expected in [
        unresolved,
        (*vaccine_orphan, "resolved"),
        (*home_orphan, "resolved"),
    ], [unresolved]:
        load.add_new_rows(feed, location, audit=True)
        assert_rows_equal(read_orphan_report(spark, location), expected)


def test_primary_key_violations_in_any_table_block_write(spark, location):
    warehouse = build_warehouse(
        spark,
        Aplicacao=[{"id": None}],
        Municipio=[("m",), ("m",)],
        Paciente=[("p",), ("p",), ()],
    )
    load.rewrite_warehouse(warehouse, location)
    error_pattern = "in Aplicacao: 1 null; Municipio: 1 repeated; Paciente: 1 null; Paciente: 1 repeated$"
    with pytest.raises(KeyConstraintError, match=error_pattern):
        merge.update_patients(build_feed(spark), location)
