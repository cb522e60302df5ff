"""Vaccination cards: each patient's doses in chronological order, with undated doses last."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_distinct,
    flatten,
    isnull,
    lit,
    max_by,
    octet_length,
    sort_array,
    struct,
    transform,
)

from doseflow.operators.joins import lookup_join
from doseflow.operators.sequences import SLICE_COLUMN, with_slice_id, with_running_sum
from doseflow.reports.doses import doses_with_date
from doseflow.sources.warehouse import Warehouse
from doseflow.storage.scratch import materialize

_CARD_ORDER = ["undated", "dia", "id"]
_CARD_ENTRY_COLUMNS = ["id", "dia", "vacina_fk", "dose_fk"]

_MAX_ROW_BYTES = 2**31 - 1
# Per-entry overhead in Spark's row format, excluding string data. Strings are 8-byte aligned.
_ENTRY_BYTES = 72


def _select_card_entries(warehouse: Warehouse) -> DataFrame:
    doses = doses_with_date(warehouse).dropna(subset="paciente_fk")
    return doses.select(
        "paciente_fk", isnull("dia").alias("undated"), *_CARD_ENTRY_COLUMNS
    )


def _collect_sorted_entries() -> Column:
    """Return an aggregate expression that collects a group's entries in card order."""
    sorted_entries = sort_array(
        collect_list(struct(*_CARD_ORDER, "vacina_fk", "dose_fk"))
    )
    return transform(
        sorted_entries,
        lambda dose: struct(*[dose[c].alias(c) for c in _CARD_ENTRY_COLUMNS]),
    )


def build_vaccination_cards(
    warehouse: Warehouse, long_card: int = 1 << 15, max_card_bytes: int = _MAX_ROW_BYTES
) -> DataFrame:
    """Return one row per patient, with all their doses in the `card` array.

    Cards with more than `long_card` doses are sorted in slices across tasks, and only the final
    concatenation runs in a single task. Each card must still fit in one row, so a ValueError is
    raised up front if any would exceed `max_card_bytes` (by default, Spark's 2 GB row limit).
    `paginate_cards` has no such limit.
    """
    entries = _select_card_entries(warehouse)
    entry_size = _ENTRY_BYTES + octet_length(
        concat_ws("", "id", "vacina_fk", "dose_fk")
    )
    totals = entries.groupBy("paciente_fk").agg(
        count("*").alias("doses"),
        count_distinct("vacina_fk").alias("vaccines"),
        F.max("dia").alias("last_dose"),
        F.sum(entry_size).alias("bytes"),
    )
    patients = warehouse.pick("Paciente", paciente_fk="id", idade="idade")
    patient_stats = patients.join(totals, "paciente_fk", "left").fillna(
        0, ["doses", "vaccines"]
    )
    patient_stats = materialize(patient_stats, "card-holders")
    max_stats = patient_stats.agg(
        F.max("doses"), F.max("bytes"), max_by("paciente_fk", "bytes")
    ).first()
    if (max_stats[1] or 0) > max_card_bytes:
        raise ValueError(
            f"the card of patient {max_stats[2]!r} would take {max_stats[1]} bytes, which no row can "
            "hold; vaccination_card_pages gives the same cards in pages"
        )

    skewed_patients = patient_stats.filter(col("doses") > long_card).select(
        "paciente_fk"
    )
    cards = _assemble_cards(
        entries, skewed_patients if (max_stats[0] or 0) > long_card else None
    )
    # Force a sort-merge join: the optimizer sizes the cards by their keys and would broadcast them.
    return patient_stats.join(cards.hint("merge"), "paciente_fk", "left").select(
        col("paciente_fk").alias("id"),
        "idade",
        "doses",
        "vaccines",
        "last_dose",
        coalesce("card", array()).alias("card"),
    )


def _assemble_cards(entries: DataFrame, skewed_patients: DataFrame | None) -> DataFrame:
    if skewed_patients is None:
        return entries.groupBy("paciente_fk").agg(
            _collect_sorted_entries().alias("card")
        )
    skewed_keys = materialize(skewed_patients, "long-cards")
    regular_entries, skewed_entries = (
        lookup_join(entries, skewed_keys, "paciente_fk", spread_by="id", how=how)
        for how in ("left_anti", "left_semi")
    )
    slices = with_slice_id(skewed_entries, ["paciente_fk"], _CARD_ORDER).groupBy(
        "paciente_fk", SLICE_COLUMN
    )
    sorted_slices = sort_array(collect_list(struct(SLICE_COLUMN, "card")))
    partial_cards = slices.agg(_collect_sorted_entries().alias("card")).groupBy(
        "paciente_fk"
    )
    return _assemble_cards(regular_entries, None).unionByName(
        partial_cards.agg(flatten(sorted_slices["card"]).alias("card"))
    )


def paginate_cards(warehouse: Warehouse, page_size: int = 50) -> DataFrame:
    """Split each vaccinated patient's card into pages of up to `page_size` doses, numbered from 1.

    Cards are never truncated. Very long cards are numbered and assembled across multiple tasks.
    """
    if page_size < 1:
        raise ValueError("a page needs room for at least one dose")
    patient_key = ["paciente_fk"]
    patients = warehouse.pick("Paciente", paciente_fk="id")
    entries = lookup_join(
        _select_card_entries(warehouse),
        patients,
        patient_key,
        spread_by="id",
        how="left_semi",
    )
    sliced = with_slice_id(entries, patient_key, _CARD_ORDER).withColumn("one", lit(1))
    numbered = with_running_sum(sliced, patient_key, _CARD_ORDER, "one", "entry_no")
    page = ceil(col("entry_no") / page_size).alias("page")
    pages = numbered.groupBy("paciente_fk", page).agg(
        _collect_sorted_entries().alias("card")
    )
    return pages.withColumnRenamed("paciente_fk", "id")
