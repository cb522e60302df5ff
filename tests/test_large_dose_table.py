"""Test the denormalized dose table when the patient table is too large to broadcast."""

from __future__ import annotations

from datetime import date

from doseflow.model import DOSES
from doseflow.operators import joins
from doseflow.plans.dose_table import denormalize_doses
from doseflow.sources.warehouse import Warehouse
from doseflow.storage.scratch import materialize
from tests.builders import doses, build_warehouse
from tests.comparing import assert_rows_equal


def test_hot_key_detection_does_not_parse_dates(spark, configure, monkeypatch, capsys):
    configure("spark.sql.autoBroadcastJoinThreshold", "1k")
    # Synthetic data: a hot patient key, a duplicate dose, and null, empty and unmatched values.
    edge_cases = [("", "31/01/2025"), (None, "2025-02-01"), ("unknown", None)]
    dose_rows = doses(
        "paciente_fk data_aplicacao", [*edge_cases, *[("7", "2025-01-31")] * 3000]
    )
    patients = [{"id": str(n or ""), "idade": n} for n in range(100)]
    base_warehouse = build_warehouse(
        spark, Aplicacao=[dose_rows[0], *dose_rows], Paciente=patients
    )
    doses_df = materialize(base_warehouse[DOSES.name], "doses")
    warehouse = Warehouse(
        spark,
        lambda name: doses_df if name == DOSES.name else base_warehouse.dataset(name),
    )

    original_hot_values = joins._hot_values
    hot_keys = []

    def spy_hot_values(probe_df, key_hash, num_buckets):
        probe_df.select(key_hash).explain()
        hot_keys.extend(original_hot_values(probe_df, key_hash, num_buckets))
        return hot_keys

    monkeypatch.setattr(joins, "_hot_values", spy_hot_values)
    denormalized_df = denormalize_doses(warehouse)
    plan = capsys.readouterr().out
    assert len(hot_keys) == 1 and "paciente_fk" in plan and "data_aplicacao" not in plan

    expected = [
        *[("0", None, 0)] * 2,
        ("1", date(2025, 2, 1), None),
        ("2", None, None),
        *[(str(n), date(2025, 1, 31), 7) for n in range(3, 3003)],
    ]
    assert_rows_equal(denormalized_df.select("id", "dia", "idade"), expected)
