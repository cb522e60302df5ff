from __future__ import annotations

import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from doseflow.model import (
    CODES,
    DATASETS,
    FEED_FIELDS,
    MUNICIPALITIES,
    TABLES,
    VACCINES,
    get_dataset_name,
)
from doseflow.plans import dose_table, load, merge
from doseflow.plans.normalize import build_table, normalize
from doseflow.quality.keys import (
    KeyConstraintError,
    primary_key_conflicts,
    validate_key_constraints,
)
from doseflow.quality.orphans import read_orphan_report
from doseflow.quality.quarantine import split_feed
from doseflow.sources import inputs
from doseflow.sources.snapshots import save_feed
from doseflow.sources.warehouse import clone_warehouse, open_warehouse
from doseflow.storage.addresses import address_of, read_table_at_address
from tests.builders import build_feed, create_dataframe, record, build_warehouse
from tests.comparing import assert_rows_equal, collect_tuples
from tests.failures import dying_at_publish, get_file_mtimes


def ids(warehouse, table) -> list[str]:
    return sorted(row[0] for row in collect_tuples(warehouse[table]))


def assert_warehouses_equal(actual, expected) -> None:
    for dataset in DATASETS:
        assert_rows_equal(actual.dataset(dataset), expected.dataset(dataset))


@pytest.fixture
def old_feed(spark):
    return build_feed(
        spark, record(doc="old", patient="p1", age="30", site="1", site_name="Coxa")
    )


@pytest.fixture
def new_feed(spark):
    return build_feed(
        spark,
        record(doc="new", patient="p2", site="2", home="m1", sigla_uf_paciente="MG"),
        record(doc="new", patient="p1", age="31", site="1", site_name="COXA"),
    )


def test_model_maps_all_feed_fields_to_20_tables():
    columns = [(table, column) for table in TABLES.values() for column in table.columns]
    mapped_fields = {
        column.field.format(role=role)
        for table, column in columns
        for role in table.roles
    }
    foreign_keys = [
        (table.name, column.parent) for table, column in columns if column.parent
    ]
    assert (len(TABLES), len(columns), len(foreign_keys), len(FEED_FIELDS)) == (
        20,
        67,
        20,
        51,
    )
    assert mapped_fields == set(FEED_FIELDS)

    load_stage = {
        name: stage for stage, group in enumerate(load.LOAD_ORDER) for name in group
    }
    assert all(
        load_stage[get_dataset_name(parent)] < load_stage[child]
        for child, parent in foreign_keys
    )


def test_patient_municipality_takes_precedence_over_earlier_facility_municipality(
    spark,
):
    feed = build_feed(
        spark, record(city="1", city_name="Ouro"), record(home="1", city="2")
    )
    assert_rows_equal(
        build_table(feed, MUNICIPALITIES), [("1", None, None), ("2", None, None)]
    )


def test_vaccine_keeps_first_manufacturer(spark):
    feed = build_feed(
        spark, record(vaccine="v", maker="b"), record(vaccine="v", maker="a")
    )
    assert collect_tuples(build_table(feed, VACCINES), "id", "fabricante_fk") == [
        ("v", "b")
    ]


def test_refresh_rejects_feed_with_missing_fields(old_feed, location):
    with pytest.raises(ValueError, match="data_vacina"):
        load.refresh(old_feed.drop("data_vacina"), location)


def test_refresh_replaces_all_20_tables_on_disk(spark, old_feed, new_feed, location):
    load.refresh(old_feed, location)
    for name, table in TABLES.items():
        pattern = (
            f"{CODES}/*/tabela={name}"
            if get_dataset_name(name) == CODES
            else f"{name}/*"
        )
        written_schema = pq.read_schema(
            next(Path(location).glob(f"{pattern}/*.parquet"))
        )
        assert written_schema.names == table.schema.names
        assert [str(f.type) for f in written_schema if f.name == "idade"] in (
            [],
            ["int32"],
        )

    load.refresh(new_feed, location)
    assert_warehouses_equal(open_warehouse(spark, location), normalize(new_feed))


def test_interrupted_refresh_is_not_visible_and_can_be_resumed(
    spark, old_feed, new_feed, location
):
    old_warehouse = load.refresh(old_feed, location)
    load.FullRefresh(new_feed, location).write([CODES, "UF"])
    load.FullRefresh(new_feed, location, resume=True).write(["UF", "Aplicacao"])
    assert_warehouses_equal(open_warehouse(spark, location), old_warehouse)

    code_mtimes = get_file_mtimes(Path(location, CODES))
    final_attempt = load.FullRefresh(new_feed, location, resume=True)
    final_attempt.finish()
    assert get_file_mtimes(Path(location, CODES)) == code_mtimes
    assert [
        final_attempt.finished[name]["attempt"]
        for name in ("UF", "Aplicacao", "Vacina")
    ] == [1, 2, 3]
    assert_warehouses_equal(open_warehouse(spark, location), normalize(new_feed))


def test_tables_with_key_violations_are_not_published(spark, new_feed, location):
    load.FullRefresh(new_feed, location).write(["Paciente"])
    for file in Path(location).glob("Paciente/*/part-*"):
        shutil.copy(file, file.with_name(f"copy-{file.name}"))
    with pytest.raises(KeyConstraintError, match="Paciente: 2 repeated"):
        load.refresh(new_feed, location, resume=True)
    with pytest.raises(FileNotFoundError):
        open_warehouse(spark, location)
    assert ids(load.refresh(new_feed, location), "Paciente") == ["p1", "p2"]


def test_resuming_with_changed_feed_restarts_refresh(spark, location):
    original_feed, changed_feed = (
        build_feed(spark, record(doc="d", patient="p", age=age)) for age in ("30", "31")
    )
    load.FullRefresh(original_feed, location).write(["Paciente"])
    assert_warehouses_equal(
        load.refresh(changed_feed, location, resume=True), normalize(changed_feed)
    )


def test_refresh_cleans_up_old_data_without_affecting_clones(
    spark, old_feed, new_feed, location, tmp_path
):
    load.refresh(old_feed, location)
    clone = clone_warehouse(spark, location, str(tmp_path / "clone"))
    dir_counts = []
    for _ in range(3):
        load.refresh(new_feed, location)
        dir_counts.append(len(list(Path(location).glob("*/*"))))
    assert dir_counts[1] == dir_counts[2]
    assert_warehouses_equal(clone, normalize(old_feed))


def test_merge_reports_orphans_and_table_addresses_stay_current(
    spark, old_feed, location, caplog
):
    load.refresh(old_feed, location)
    feed = build_feed(spark, record(doc="old", patient="unknown", site="2"))
    merge.apply_dose_corrections(feed, location)
    orphans = [
        ("Aplicacao", "old", "paciente_fk", "unknown"),
        ("Aplicacao", "old", "local_aplicacao_fk", "2"),
    ]
    assert_rows_equal(
        read_orphan_report(spark, location), [(*row, "introduced") for row in orphans]
    )
    assert "introduced 2 references without a parent" in caplog.text

    load.add_new_rows(feed, location, audit=True)
    assert_rows_equal(
        read_orphan_report(spark, location), [(*row, "resolved") for row in orphans]
    )
    warehouse = open_warehouse(spark, location)
    for table in ("Aplicacao", "Paciente", "LocalAplicacao", "RacaCor", "UF"):
        actual_df = read_table_at_address(
            spark.newSession(), location, address_of(table)
        )
        assert actual_df.dtypes == warehouse[table].dtypes
        assert_rows_equal(actual_df, warehouse[table])


def test_empty_feed_replaces_warehouse_only_with_allow_empty(spark, old_feed, location):
    load.refresh(old_feed, location)
    with pytest.raises(ValueError, match="without doses"):
        load.refresh(build_feed(spark), location)
    assert ids(open_warehouse(spark, location), "Aplicacao") == ["old"]
    empty_warehouse = load.refresh(
        build_feed(spark), location, resume=True, allow_empty=True
    )
    assert ids(empty_warehouse, "Aplicacao") == []


@pytest.mark.parametrize("threshold", ["-1", "10m"], ids=["large", "small"])
def test_detects_null_duplicate_and_orphaned_keys(spark, configure, threshold):
    configure("spark.sql.autoBroadcastJoinThreshold", threshold)
    warehouse = build_warehouse(
        spark,
        UF=[("MG", "a"), ("MG", "b"), (None, "c")],
        Vacina=[{"id": "v", "fabricante_fk": "1"}],
        Codigo=[("RacaCor", "1", None), ("DoseVacina", "'é", None)],
        Aplicacao=[{"id": "a", "dose_fk": "'é"}, {"id": "b", "vacina_fk": "w"}],
    )
    expected_error = (
        "in Fabricante: 1 missing; UF: 1 null; UF: 1 repeated; Vacina: 1 missing$"
    )
    with pytest.raises(KeyConstraintError, match=expected_error):
        validate_key_constraints(warehouse)
    conflicts = primary_key_conflicts(build_feed(spark), warehouse).filter(
        "stored_repeats > 0"
    )
    assert collect_tuples(conflicts) == [("UF", 0, 0, 0, 0, 1)]


def test_incremental_load_inserts_only_new_keys_and_is_idempotent(
    spark, old_feed, new_feed, location
):
    old_warehouse = load.refresh(old_feed, location)
    with dying_at_publish():
        load.add_new_rows(new_feed, location)
    assert_warehouses_equal(open_warehouse(spark, location), old_warehouse)

    assert ids(load.add_new_rows(new_feed, location), "Paciente") == ["p2"]
    assert_warehouses_equal(
        load.add_new_rows(new_feed, location), build_warehouse(spark)
    )
    warehouse = open_warehouse(spark, location)
    assert_rows_equal(
        warehouse["Paciente"].select("id", "idade"), [("p1", 30), ("p2", None)]
    )
    assert_rows_equal(warehouse["LocalAplicacao"], [("1", "Coxa"), ("2", None)])
    assert_warehouses_equal(load.rewrite_warehouse(warehouse, location), warehouse)


def test_append_matches_columns_by_name_and_rejects_key_violations(spark, location):
    load.append_rows(
        create_dataframe(spark, [("Minas", "MG")], "nome string, sigla string"),
        "UF",
        location,
    )
    schema = "uf_sigla string, nome string, codigo int"
    load.append_rows(
        create_dataframe(spark, [("MG", "Ouro", 1)], schema), "Municipio", location
    )
    for row, violation in (
        (("MG", "Prata", 1), "repeated"),
        (("SP", "Santos", 2), "missing"),
    ):
        with pytest.raises(KeyConstraintError, match=violation):
            load.append_rows(
                create_dataframe(spark, [row], schema), "Municipio", location
            )
    assert collect_tuples(open_warehouse(spark, location)["Municipio"]) == [
        ("1", "Ouro", "MG")
    ]


def test_append_to_flat_export_preserves_existing_rows(spark, awkward_dir, location):
    shutil.copytree(awkward_dir, location)
    load.append_rows(
        create_dataframe(spark, [("MG", "Minas")], "sigla string, nome string"),
        "UF",
        location,
    )
    existing_ids = ids(open_warehouse(spark, awkward_dir), "UF")
    assert ids(open_warehouse(spark, location), "UF") == sorted([*existing_ids, "MG"])


def test_refresh_rejects_location_containing_feed_snapshot(old_feed, location):
    save_feed(old_feed, location)
    with pytest.raises(ValueError, match="not a warehouse"):
        load.refresh(old_feed, location)


@pytest.mark.parametrize(
    ("job", "table"),
    [(merge.apply_dose_corrections, "Aplicacao"), (merge.update_patients, "Paciente")],
)
def test_merge_is_idempotent_and_does_not_modify_source(
    spark, awkward_dir, location, job, table
):
    source_mtimes = get_file_mtimes(awkward_dir, "*")
    feed = inputs.feed(spark, awkward_dir)
    clone = clone_warehouse(spark, awkward_dir, location)
    with dying_at_publish():
        job(feed, location)
    assert_rows_equal(open_warehouse(spark, location)[table], clone[table])

    first_run = job(feed, location)
    second_run = job(feed, location)
    assert set(collect_tuples(first_run, "outcome")) == {
        ("inserted",),
        ("updated",),
        ("unchanged",),
    }
    assert set(collect_tuples(second_run, "outcome")) == {("unchanged",)}
    assert_rows_equal(open_warehouse(spark, location)[table], first_run.drop("outcome"))
    assert get_file_mtimes(awkward_dir, "*") == source_mtimes


def test_every_record_is_either_valid_or_quarantined(spark, awkward_dir, location):
    feed = inputs.feed(spark, awkward_dir)
    valid_df, quarantined_df = split_feed(feed, location)
    assert not valid_df.isEmpty() and quarantined_df.filter("reasons = ''").isEmpty()
    assert_rows_equal(valid_df.unionByName(quarantined_df.drop("reasons")), feed)


def test_dose_table_is_partitioned_by_month(spark, location):
    doses = [("a", "2025-01-31T23:00-03:00"), ("b", "2025-01-31"), ("c", "31/01/2025")]
    dose_table.publish(build_warehouse(spark, Aplicacao=doses), location)
    partitions = {path.name for path in Path(location).glob("doses/*/mes=*")}
    assert partitions == {"mes=2025-01", "mes=2025-02", "mes=sem_data"}

    dose_table.publish(build_warehouse(spark, Aplicacao=doses[:1]), location)
    assert collect_tuples(dose_table.read_dose_table(spark, location), "id", "mes") == [
        ("a", "2025-02")
    ]
