"""Test audits on a warehouse that is too large to broadcast."""

from __future__ import annotations

from doseflow.model import DOSES
from doseflow.plans import load
from doseflow.plans.normalize import candidates
from doseflow.quality.keys import key_problems, orphan_rows
from doseflow.sources.warehouse import Warehouse
from doseflow.storage.scratch import materialize
from tests.builders import build_feed, build_large_feed, record, build_warehouse
from tests.comparing import assert_rows_equal


def test_missing_patients_do_not_trigger_shuffle_of_all_foreign_keys(
    spark, shuffled_bytes
):
    feed_df = build_large_feed(
        spark, 20_000, "1", doc="md5(string(id))", patient="md5(string(-id))"
    )
    dimensions = build_warehouse(
        spark,
        Codigo=[(column.parent, "1", "") for column in DOSES.foreign_keys[3:]],
        Vacina=[{"id": "1"}],
        Estabelecimento=[{"id": "1"}],
    )
    doses_df = candidates(feed_df, DOSES)
    warehouse = Warehouse(
        spark, lambda name: doses_df if name == DOSES.name else dimensions.dataset(name)
    )

    def check_orphan_rows() -> None:
        orphans_df = orphan_rows(
            warehouse, materialize(key_problems(warehouse), "problems")
        )
        expected_df = feed_df.selectExpr(
            "'Aplicacao'", "codigo_documento", "'paciente_fk'", "codigo_paciente"
        )
        assert sorted(orphans_df.collect()) == sorted(expected_df.collect())

    assert shuffled_bytes(check_orphan_rows) < 300 * 20_000


def test_detects_null_and_duplicate_ids_in_large_dose_table(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "1k")
    ids = [*map(str, range(500)), "7", "", None]
    violations_df = key_problems(
        build_warehouse(spark, Aplicacao=[{"id": key} for key in ids])
    )
    assert_rows_equal(
        violations_df, [("Aplicacao", "7", "repeated"), ("Aplicacao", None, "null")]
    )


def test_append_with_key_prefilter_inserts_first_record_per_new_key(
    spark, configure, location
):
    configure("spark.sql.autoBroadcastJoinThreshold", "16")
    load.rewrite_warehouse(
        build_warehouse(spark, Aplicacao=[{"id": "old"}], Paciente=[{"id": "p"}]),
        location,
    )
    feed_df = build_feed(
        spark,
        record(doc="old", patient="", age="1"),
        record(doc="new", patient="p", age="2"),
        record(doc="new", patient="", age="3"),
        record(age="4"),
    )
    inserted = load.add_new_rows(feed_df, location, mostly_stored=True)
    assert_rows_equal(inserted["Aplicacao"].select("id", "paciente_fk"), [("new", "p")])
    assert_rows_equal(inserted["Paciente"].select("id", "idade"), [("", 1)])
