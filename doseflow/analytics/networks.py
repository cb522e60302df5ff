"""Graph analytics on patient ids, municipalities and facilities."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, when

from doseflow.analytics.places import flows
from doseflow.operators.components import connected_components
from doseflow.operators.counts import count_by
from doseflow.operators.joins import lookup_join, sparse_lookup_join
from doseflow.operators.keyed import keep_first
from doseflow.operators.pagerank import pagerank
from doseflow.operators.sequences import with_slice_id, with_previous
from doseflow.reports.doses import doses_with_date
from doseflow.sources.warehouse import Warehouse
from doseflow.storage.scratch import materialize


def find_shared_documents(feed: DataFrame) -> DataFrame:
    """Return the patient ids of documents that have more than one, with each one's `lowest_id`.

    Rows with an empty document or patient id are excluded because they would create false links.
    """
    document_col = "codigo_documento"
    patient_col = "codigo_paciente"
    valid_records = feed.filter((col(document_col) != "") & (col(patient_col) != ""))
    shared_documents = (
        valid_records.groupBy(document_col)
        .agg(
            F.min(patient_col).alias("lowest_id"),
            F.max(patient_col).alias("highest_id"),
        )
        .filter(col("lowest_id") != col("highest_id"))
        .drop("highest_id")
    )
    shared_documents = materialize(shared_documents, "shared")
    matched_records = sparse_lookup_join(
        valid_records, shared_documents, document_col, spread_by="ord", how="inner"
    )
    return matched_records.select(document_col, patient_col, "lowest_id").distinct()


def persons(feed: DataFrame) -> DataFrame:
    """Cluster patient ids linked by shared documents, labelling each cluster with its lowest id.

    Linking each id to its document's lowest id gives the same connected components as linking
    every pair.
    """
    components = connected_components(
        find_shared_documents(feed), "codigo_paciente", "lowest_id"
    )
    return components.toDF("codigo_paciente", "person", "ids")


def assign_regions(warehouse: Warehouse, min_share: float = 0.1) -> DataFrame:
    """Assign each municipality to a region (`regiao`), identified by its lowest municipality code.

    Each municipality is linked to the other municipality where its residents receive the most
    doses, provided that destination accounts for at least `min_share` of all their doses.
    """
    outbound_flows = flows(warehouse).filter(col("origem") != col("destino"))
    candidate_edges = outbound_flows.filter(col("share") >= min_share)
    edges = keep_first(candidate_edges, ["origem"], desc("doses"), "destino")
    components = connected_components(edges, "origem", "destino").withColumnRenamed(
        "node", "codigo"
    )
    return (
        warehouse["Municipio"]
        .join(components, "codigo", "left")
        .select(
            "codigo",
            coalesce("root", "codigo").alias("regiao"),
            coalesce("size", lit(1)).alias("municipalities"),
        )
    )


def compute_facility_pagerank(warehouse: Warehouse, damping: float = 0.85) -> DataFrame:
    """Compute each facility's PageRank from patient transitions between consecutive doses."""
    patient_key = ["paciente_fk"]
    order_cols = ["dia", "id"]
    visits = doses_with_date(warehouse).select(
        *patient_key, *order_cols, col("estabelecimento_fk").alias("target")
    )
    sliced_visits = with_slice_id(visits.dropna(), patient_key, order_cols)
    transitions = with_previous(
        sliced_visits, patient_key, order_cols, "target", "source"
    )
    edges = materialize(
        count_by(transitions, "source", "target", name="weight"), "moves"
    )

    facility_changed = col("source") != col("target")
    facilities = edges.groupBy(col("target").alias("node")).agg(
        F.sum(when(facility_changed, col("weight")).otherwise(0)).alias("moves_in")
    )
    scores = pagerank(facilities, edges.filter(facility_changed), damping)
    return facilities.join(scores, "node").withColumnRenamed(
        "node", "estabelecimento_fk"
    )
