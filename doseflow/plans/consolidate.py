"""Deduplicate the raw feed to one record per administered dose, tracking each record's lineage.

Duplicates have three causes: a document is resent or corrected, a correction moves it to another
patient id of the same person, or a dose is registered under two documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, isnull, when

from doseflow.analytics.networks import find_shared_documents
from doseflow.functions.days import dose_day
from doseflow.operators.components import stars
from doseflow.operators.joins import lookup_join
from doseflow.operators.keyed import keep_first
from doseflow.sources.feed import validate_feed_columns
from doseflow.storage.releases import Release
from doseflow.storage.scratch import materialize, scratch_scope

RELEASE_KIND = "consolidated feed"

_DOCUMENT = "codigo_documento"
_PATIENT = "codigo_paciente"
_SHOT_KEY = ["person", "codigo_vacina", "codigo_dose_vacina", "dia"]


def _nullify_placeholder_id(id_col: str) -> Column:
    """Return the id, or null if it is empty or an all-zero placeholder."""
    return when(col(id_col).rlike("[^0]"), col(id_col)).alias(id_col)


def build_record_lineage(feed: DataFrame) -> DataFrame:
    """Return each record's `ord`, `person`, status (`fate`) and surviving record (`kept_ord`).

    `person` is the minimum of the patient ids transitively linked by shared documents. `fate` is
    `no_document`, `superseded` (by a later record of the same document), `double` (a duplicate of
    an earlier document with the same person, vaccine, dose and day) or `kept`.
    """
    day = dose_day("data_vacina").alias("dia")
    records = feed.select(
        "ord",
        _nullify_placeholder_id(_DOCUMENT),
        _nullify_placeholder_id(_PATIENT),
        *_SHOT_KEY[1:3],
        day,
    )
    roots = stars(find_shared_documents(records), _PATIENT, "lowest_id").toDF(
        _PATIENT, "root"
    )
    linked = lookup_join(records, roots, _PATIENT, spread_by="ord")
    records = linked.withColumn("person", coalesce("root", _PATIENT)).drop(
        "root", _PATIENT
    )
    records = materialize(records, "persons")

    latest = keep_first(records.dropna(subset=_DOCUMENT), [_DOCUMENT], desc("ord"))
    latest = materialize(latest, "latest-records")
    shot_groups = latest.dropna(subset=_SHOT_KEY).groupBy(*_SHOT_KEY)
    duplicates = shot_groups.agg(
        F.min("ord").alias("first"), count("*").alias("n")
    ).filter("n > 1")
    documents = lookup_join(
        latest, materialize(duplicates, "doubles"), _SHOT_KEY, spread_by="ord"
    ).select(
        _DOCUMENT,
        col("ord").alias("latest"),
        coalesce("first", "ord").alias("kept_ord"),
    )
    status = (
        when(isnull(_DOCUMENT), "no_document")
        .when(col("ord") != col("latest"), "superseded")
        .when(col("ord") != col("kept_ord"), "double")
        .otherwise("kept")
    )
    lineage = lookup_join(records, documents, _DOCUMENT, spread_by="ord")
    return lineage.select("ord", "person", status.alias("fate"), "kept_ord")


@scratch_scope()
def consolidate(feed: DataFrame, location: str) -> DataFrame:
    """Atomically replace three datasets at `location` and return the record lineage.

    `fates` holds the output of `build_record_lineage`, `shots` holds the full surviving records
    with their `person`, and `quarantine` holds the records without a document id.
    """
    release = Release(feed.sparkSession, location, RELEASE_KIND, keep=0)
    lineage = release.replace(
        "fates", build_record_lineage(validate_feed_columns(feed))
    )
    release.replace(
        "shots",
        feed.join(lineage.filter("fate = 'kept'").select("ord", "person"), "ord"),
    )
    release.replace(
        "quarantine", feed.filter(_nullify_placeholder_id(_DOCUMENT).isNull())
    )
    release.publish()
    return lineage
