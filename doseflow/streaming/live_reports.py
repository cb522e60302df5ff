"""Streaming reports that are updated incrementally by each micro-batch instead of recomputed.

A late record may supersede one that was already counted. The old record's contribution is then
retracted and the new one's added. The stored tables are only read for these keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    min_by,
)

from doseflow.analytics.trends import LATE_AFTER_DAYS
from doseflow.functions.ages import age_band, parse_integer
from doseflow.functions.days import days_until, dose_day
from doseflow.model import DOSES
from doseflow.operators.counts import order_by_total_desc
from doseflow.operators.frames import union_all
from doseflow.operators.keyed import keep_first
from doseflow.plans.normalize import candidates
from doseflow.reports.dashboard import TOP_MUNICIPALITIES, rank_municipalities
from doseflow.reports.doses import with_place_for_counts
from doseflow.sources.warehouse import open_warehouse
from doseflow.storage.releases import Release
from doseflow.streaming.batches import (
    KeyedTable,
    StreamJob,
    RunningTotals,
    first_record_updates,
    aggregate_updates,
)


def _first_dose_table(column: str) -> KeyedTable:
    """Define a keyed table holding `id`, `column` and `ord` from each document's first record."""

    def deduplicate(df: DataFrame) -> DataFrame:
        return keep_first(df.select("id", column, "ord"), ["id"], "ord")

    return KeyedTable(
        "doses", f"id string, {column} string, ord bigint", "id", deduplicate
    )


def _aggregate_patient_age_and_doses(patients: DataFrame) -> DataFrame:
    return patients.groupBy("paciente_fk").agg(
        F.min("ord").alias("ord"),
        min_by("idade", "ord").alias("idade"),
        F.sum("doses").alias("doses"),
    )


class AgeBandReport(StreamJob):
    """Counts doses per age band. A patient's earliest record sets the band for all their doses."""

    _doses = _first_dose_table("paciente_fk")
    _patients = KeyedTable(
        "patients",
        "paciente_fk string, ord bigint, idade int, doses bigint",
        "paciente_fk",
        _aggregate_patient_age_and_doses,
    )
    _report = RunningTotals(
        "report", "faixa_etaria string, total_aplicacoes bigint", ["faixa_etaria"]
    )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        # Unpivot each record into two rows to track the first record per document and per patient.
        records_df = stream_df.withColumns(
            {
                "paciente_fk": col("codigo_paciente"),
                "idade": parse_integer("numero_idade_paciente"),
            }
        )
        key_columns = [
            col("codigo_documento").alias("dose"),
            col("codigo_paciente").alias("patient"),
        ]
        unpivoted_df = records_df.unpivot(
            ["ord", "paciente_fk", "idade"], key_columns, "subject", "id"
        )
        return first_record_updates(unpivoted_df.dropna(subset="id"), "subject", "id")

    def apply(self, batch_df: DataFrame, release: Release) -> None:
        first_doses_df = batch_df.filter("subject = 'dose' AND brought")
        dose_changes_df = self._doses.revise(
            release, first_doses_df, first_doses_df.filter("known")
        )
        deltas_df = dose_changes_df.selectExpr("paciente_fk", "sign AS doses").dropna()
        patients_df = batch_df.filter("subject = 'patient'")
        lookup_keys_df = union_all(
            [patients_df.filter("known AND brought"), deltas_df.filter("doses < 0")]
        )
        patient_changes_df = self._patients.revise(
            release, union_all([patients_df, deltas_df]), lookup_keys_df
        )
        report_columns = {
            "faixa_etaria": age_band("idade"),
            "total_aplicacoes": col("doses"),
        }
        self._report.adjust(release, patient_changes_df.withColumns(report_columns))

    def result(self, spark: SparkSession) -> DataFrame:
        report_df = self._report.read(self.tables(spark))
        return order_by_total_desc(report_df, "total_aplicacoes", "faixa_etaria")


class MunicipalityRanking(StreamJob):
    """Ranks the top `k` municipalities by dose count, using the facilities in `warehouse_dir`.

    Doses are counted per facility and the warehouse is reopened for each micro-batch, so adding
    or relocating a facility also reassigns its earlier doses.
    """

    _doses = _first_dose_table("estabelecimento_fk")
    _facilities = RunningTotals(
        "facilities", "estabelecimento_fk string, doses bigint", ["estabelecimento_fk"]
    )

    def __init__(self, location: str, warehouse_dir: str, k: int = TOP_MUNICIPALITIES):
        super().__init__(location)
        self.stored = warehouse_dir
        self.k = k

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        doses_df = candidates(stream_df, DOSES).select(
            "id", "estabelecimento_fk", "ord"
        )
        return first_record_updates(doses_df, "id").filter("brought")

    def apply(self, batch_df: DataFrame, release: Release) -> None:
        dose_changes_df = self._doses.revise(
            release, batch_df, batch_df.filter("known")
        )
        counts_df = self._facilities.adjust(
            release, dose_changes_df.withColumn("doses", lit(1))
        )
        warehouse = open_warehouse(batch_df.sparkSession, self.stored)
        release.replace(
            "ranking",
            rank_municipalities(with_place_for_counts(counts_df, warehouse), self.k),
        )

    def result(self, spark: SparkSession) -> DataFrame:
        ranking_df = self.tables(spark).read(
            "ranking", "municipio string, total_doses bigint"
        )
        return order_by_total_desc(ranking_df, "total_doses", "municipio")


class DailyCounts(StreamJob):
    """Counts records, distinct documents and late records by dose date and state."""

    _schema = (
        "dia date, uf string, records bigint, documents bigint, late_records bigint"
    )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        # Count each record under its document id and under a null id that holds the daily total.
        ids = explode(array_distinct(array("codigo_documento", lit(None))))
        exploded_df = stream_df.withColumn("dia", dose_day("data_vacina")).select(
            "dia",
            col("sigla_uf_estabelecimento").alias("uf"),
            (days_until("received_at", "dia") > LATE_AFTER_DAYS).alias("late"),
            ids.alias("id"),
        )
        aggregations = count("*").alias("records"), count_if("late").alias(
            "late_records"
        )
        return aggregate_updates(exploded_df, ["dia", "uf", "id"], *aggregations)

    def apply(self, batch_df: DataFrame, release: Release) -> None:
        updates_df = batch_df.withColumn(
            "documents", expr("bigint(id IS NOT NULL AND NOT known)")
        )
        grouped = union_all([release.read("counts", self._schema), updates_df]).groupBy(
            "dia", "uf"
        )
        counts_df = grouped.agg(
            F.max("records").alias("records"),
            F.sum("documents").alias("documents"),
            F.max("late_records").alias("late_records"),
        )
        release.replace("counts", counts_df)

    def result(self, spark: SparkSession) -> DataFrame:
        return self.tables(spark).read("counts", self._schema)
