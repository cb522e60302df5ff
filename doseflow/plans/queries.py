"""Named queries that run a write job in scratch storage and report on its output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnull, lit

from doseflow.model import (
    CODES,
    DOSES,
    FACILITIES,
    MUNICIPALITIES,
    PATIENTS,
    STATES,
    TABLES,
    VACCINES,
    get_dataset_name,
)
from doseflow.operators.frames import create_literal_df, union_all
from doseflow.operators.joins import anti_join, lookup_join
from doseflow.plans import consolidate, dose_table, extract, load, merge
from doseflow.plans.normalize import build_codes, build_table
from doseflow.quality.tables import (
    column_profile,
    keys_on_disk,
    sum_metrics_by_table,
    row_metrics,
    table_sizes,
)
from doseflow.reports import dashboard
from doseflow.reports.doses import with_facility
from doseflow.session import run_concurrently, create_isolated_session
from doseflow.sources import inputs
from doseflow.sources.warehouse import (
    clone_warehouse,
    open_previous,
    open_warehouse,
    warehouse_release,
)
from doseflow.storage.addresses import address_of, read_table_at_address
from doseflow.storage.releases import RETENTION_CONFIG_KEY
from doseflow.storage.scratch import materialize, scratch_folder


def _create_working_copy(spark: SparkSession, data_dir: str) -> str:
    """Clone the warehouse in `data_dir` to a scratch folder and return the clone's location."""
    location = scratch_folder(spark, "warehouse")
    clone_warehouse(spark, data_dir, location)
    return location


def page_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pages each run retains under the stop rule, with the run's outcome."""
    return extract.apply_stop_rule(inputs.pages(spark, data_dir)).kept


def ingest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the record count of each retained page, with a running total per run."""
    return extract.with_run_totals(page_prefix(spark, data_dir).drop("outcome"))


def extract_to_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each run's retained records to a JSON snapshot and return the run summary."""
    return extract.extract(
        inputs.pages(spark, data_dir), scratch_folder(spark, "snapshot")
    )


def extract_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate recovery: stop extraction after two pages per run, resume, and list saved pages."""
    pages = inputs.pages(spark, data_dir)
    snapshot = scratch_folder(spark, "snapshot")
    extract.resume(pages, snapshot, max_pages=2)
    extract.resume(pages, snapshot)
    return extract.read_saved_pages(spark, snapshot)


def code_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 14 code tables from the feed, keeping each code's first label."""
    return build_codes(inputs.feed(spark, data_dir))


def dim_uf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the state dimension, preferring patient fields over facility fields."""
    return build_table(inputs.feed(spark, data_dir), STATES)


def dim_municipio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the municipality dimension, preferring patient fields over facility fields."""
    return build_table(inputs.feed(spark, data_dir), MUNICIPALITIES)


def entity_paciente(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the patient table from each patient's first record, casting age to an integer."""
    return build_table(inputs.feed(spark, data_dir), PATIENTS)


def entity_estabelecimento(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the facility table from each facility's first record."""
    return build_table(inputs.feed(spark, data_dir), FACILITIES)


def entity_vacina(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the vaccine table from each vaccine's first record."""
    return build_table(inputs.feed(spark, data_dir), VACCINES)


def fact_aplicacao(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dose fact table from each document's first record."""
    return build_table(inputs.feed(spark, data_dir), DOSES)


def build_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed into 20 tables, register them as SQL views, and profile every column."""
    warehouse = load.refresh(
        inputs.feed(spark, data_dir), scratch_folder(spark, "warehouse")
    )
    warehouse.create_views()
    return column_profile(warehouse)


def load_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the JSON array files into 20 tables, and count their rows and nulls."""
    warehouse, _ = load.refresh_from_array_files(
        inputs.read_array_files(spark, data_dir), scratch_folder(spark, "warehouse")
    )
    return table_sizes(warehouse)


def extract_and_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract and load the pages, and return doses with patient sex and facility municipality."""
    warehouse, _ = load.refresh_from_pages(
        inputs.pages(spark, data_dir),
        snapshot=scratch_folder(spark, "snapshot"),
        location=scratch_folder(spark, "warehouse"),
    )
    patients = warehouse.pick("Paciente", paciente_fk="id", sexo="sexo")
    doses = lookup_join(warehouse["Aplicacao"], patients, "paciente_fk", spread_by="id")
    return with_facility(doses, warehouse, how="left").select(
        "id",
        "data_aplicacao",
        "paciente_fk",
        "estabelecimento_fk",
        "sexo",
        "municipio_fk",
    )


def feed_to_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed and build the data for the six dashboard charts from the written tables."""
    feed = inputs.feed(spark, data_dir)
    return dashboard.build_chart_data(
        load.refresh(feed, scratch_folder(spark, "warehouse"))
    )


def load_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate recovery: stop a refresh after the lookup tables, resume, and count visible rows."""
    feed = inputs.feed(spark, data_dir)
    location = _create_working_copy(spark, data_dir)
    load.FullRefresh(feed, location).write([CODES, STATES.name, MUNICIPALITIES.name])
    warehouse_at_stop = open_warehouse(spark, location)

    resumed_refresh = load.FullRefresh(feed, location, resume=True)
    resumed_refresh.finish(allow_empty=True)
    attempts = [
        (table, resumed_refresh.finished[get_dataset_name(table)]["attempt"])
        for table in TABLES
    ]
    return sum_metrics_by_table(
        row_metrics(warehouse_at_stop, "rows_at_stop"),
        row_metrics(open_warehouse(spark, location), "rows_after"),
        create_literal_df(spark, attempts, "tabela string, attempt int"),
    ).withColumn("attempt", col("attempt").cast("int"))


def incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed incrementally into a copy of the stored warehouse, and count rows per table."""
    location = _create_working_copy(spark, data_dir)
    before = open_warehouse(spark, location)
    inserted = load.add_new_rows(inputs.feed(spark, data_dir), location)
    return sum_metrics_by_table(
        row_metrics(before, "rows_before"),
        row_metrics(inserted, "inserted"),
        row_metrics(open_warehouse(spark, location), "rows_after", "null_cells"),
    )


def table_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the feed's new states to a copy of the stored state table, and return that table."""
    location = _create_working_copy(spark, data_dir)
    new_states = anti_join(
        dim_uf(spark, data_dir), open_warehouse(spark, location)["UF"], ["sigla"]
    )
    return load.append_rows(new_states, "UF", location)["UF"]


def warehouse_reset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate a copy of the stored warehouse, and count each table's rows before and after."""
    location = _create_working_copy(spark, data_dir)
    before = open_warehouse(spark, location)
    after = load.reset(spark, location)
    return sum_metrics_by_table(
        row_metrics(before, "rows_before"), row_metrics(after, "rows_after")
    )


def upsert_dose_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each document's latest record into a copy of the stored dose table."""
    feed = inputs.feed(spark, data_dir)
    return merge.apply_dose_corrections(feed, _create_working_copy(spark, data_dir))


def merge_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each attribute's latest non-null value into a copy of the stored patient table."""
    return merge.update_patients(
        inputs.feed(spark, data_dir), _create_working_copy(spark, data_dir)
    )


def publish_dose_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the denormalized dose table for analysts, partitioned by month."""
    location = scratch_folder(spark, "dose-table")
    dose_table.publish(inputs.warehouse(spark, data_dir), location)
    return dose_table.read_dose_table(spark, location).drop("mes")


def audited_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed into a warehouse copy in three writes, and count orphans for each write."""
    return merge.merge_feed_with_audit(
        inputs.feed(spark, data_dir), _create_working_copy(spark, data_dir)
    )


def consolidate_doses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the feed to one record per administered shot, and list each record's outcome."""
    return consolidate.consolidate(
        inputs.feed(spark, data_dir), scratch_folder(spark, "shots")
    )


def purge_old_versions(spark: SparkSession, data_dir: str, keep: int = 1) -> DataFrame:
    """Exercise retention: refresh a warehouse twice, purge it, and count retained rows and keys."""
    writer_session = create_isolated_session(spark, {RETENTION_CONFIG_KEY: str(keep)})
    location = scratch_folder(spark, "warehouse")
    load.rewrite_warehouse(inputs.warehouse(writer_session, data_dir), location)

    def capture_metrics(stage: int) -> DataFrame:
        previous = open_previous(spark, location)
        counts = sum_metrics_by_table(
            row_metrics(open_warehouse(spark, location), "current_rows"),
            keys_on_disk(spark, location),
            *([row_metrics(previous, "previous_rows")] if previous else []),
        )
        if not previous:
            counts = counts.withColumn("previous_rows", lit(None).cast("long"))
        columns = "tabela", "current_rows", "previous_rows", "keys_on_disk"
        return materialize(counts.select(lit(stage).alias("stage"), *columns), "counts")

    load.refresh_from_array_files(
        inputs.read_array_files(writer_session, data_dir), location, allow_empty=True
    )
    stage_metrics = [capture_metrics(1)]
    load.refresh(inputs.feed(writer_session, data_dir), location, allow_empty=True)
    stage_metrics.append(capture_metrics(2))
    warehouse_release(spark, location).purge(keep=0)
    return union_all([*stage_metrics, capture_metrics(3)])


def publish_stable_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and refresh all tables, and summarize what external readers see at stable paths."""
    location = scratch_folder(spark, "warehouse")
    addresses = {table: address_of(table) for table in TABLES}
    addresses[dose_table.TABLE_NAME] = f"analysts/{address_of(dose_table.TABLE_NAME)}"

    def publish_and_summarize(stage: int) -> DataFrame:
        def read_keys(table: str) -> DataFrame:
            df = read_table_at_address(spark, location, addresses[table])
            return df.select(lit(table).alias("tabela"), df[0].alias("key"))

        dose_table.publish(open_warehouse(spark, location), f"{location}/analysts")
        addresses_df = create_literal_df(
            spark, addresses.items(), "tabela string, address string"
        )
        by_table = union_all(
            [addresses_df, *run_concurrently(spark, read_keys, [*addresses])]
        ).groupBy("tabela")
        summary = by_table.agg(
            F.max("address").alias("address"),
            count_if(isnull("address")).alias("row_count"),
            F.min("key").alias("lowest_key"),
            F.max("key").alias("highest_key"),
        )
        return materialize(summary.select(lit(stage).alias("stage"), "*"), "tables")

    load.rewrite_warehouse(inputs.warehouse(spark, data_dir), location)
    initial_summary = publish_and_summarize(1)
    load.refresh(inputs.feed(spark, data_dir), location, allow_empty=True)
    return initial_summary.union(publish_and_summarize(2))
