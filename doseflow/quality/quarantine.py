"""Quarantine invalid feed records with their rejection reasons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, isnull, when
from pyspark.sql.types import StructType

from doseflow.functions.ages import parse_integer
from doseflow.functions.days import dose_day
from doseflow.operators.joins import sparse_lookup_join
from doseflow.sources.feed import validate_feed_columns
from doseflow.storage.releases import Release
from doseflow.storage.scratch import materialize
from doseflow.storage.writing import with_concurrent_writers

_RELEASE_KIND = "validated feed"
_RECORDS = "records"


def with_rejection_reasons(feed: DataFrame) -> DataFrame:
    """Add `reasons`, a comma-separated list of the validation rules that each record fails."""
    duplicates = (
        feed.dropna(subset="codigo_documento")
        .groupBy("codigo_documento")
        .agg(F.min("ord").alias("first_ord"), count("*").alias("records"))
        .filter(col("records") > 1)
        .drop("records")
    )
    rules = {
        "no_document": isnull("codigo_documento"),
        "no_patient": isnull("codigo_paciente"),
        "no_facility": isnull("codigo_cnes_estabelecimento"),
        "no_vaccine": isnull("codigo_vacina"),
        "repeated_document": col("ord") > col("first_ord"),
        "bad_date": dose_day("data_vacina").isNull(),
        "bad_age": parse_integer("numero_idade_paciente").isNull(),
    }
    reasons = concat_ws(
        ",", *[when(is_violated, name) for name, is_violated in rules.items()]
    )
    duplicates = materialize(duplicates, "repeated")
    joined = sparse_lookup_join(feed, duplicates, "codigo_documento", spread_by="ord")
    return joined.select(*feed.columns, reasons.alias("reasons"))


def split_feed(feed: DataFrame, location: str) -> tuple[DataFrame, DataFrame]:
    """Write valid and quarantined records to separate partitions, and return both.

    A single write produces both partitions, so each record lands in exactly one. Quarantined
    records keep all their columns, plus `reasons`.
    """
    validated = with_rejection_reasons(validate_feed_columns(feed))
    verdict = when(col("reasons") == "", "sound").otherwise("quarantined")
    release = Release(feed.sparkSession, location, _RELEASE_KIND)
    classified = validated.withColumn("verdict", verdict)
    release.replace(
        _RECORDS, with_concurrent_writers(classified, 2), partition_by=["verdict"]
    )
    release.publish(schema=classified.schema.jsonValue())
    return read_split(feed.sparkSession, location)


def read_split(spark: SparkSession, location: str) -> tuple[DataFrame, DataFrame]:
    """Read the valid records (in the feed schema) and the quarantined records from `location`."""
    release = Release.existing(spark, location, _RELEASE_KIND)
    records = release.read(_RECORDS, StructType.fromJson(release.notes["schema"]))
    is_valid = col("verdict") == "sound"
    return records.filter(is_valid).drop("verdict", "reasons"), records.filter(
        ~is_valid
    ).drop("verdict")
