"""Patient-level analytics: vaccination reach and demographics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    sqrt,
    struct,
    trunc,
    xxhash64,
)

from doseflow.functions.ages import AGE_BANDS
from doseflow.operators.counts import with_cumulative_weights, percentile
from doseflow.operators.frames import create_literal_df, sum_with_zero_fill
from doseflow.reports.doses import doses_with_date, count_doses_by_patient, sum_doses
from doseflow.sources.warehouse import Warehouse
from doseflow.storage.releases import Release

_DEMOGRAPHIC_DIMENSIONS = {
    "by_sexo": "sexo",
    "by_raca": "raca_cor_fk",
    "by_faixa": "faixa_etaria",
}

# 2^14 registers: at most 16 KB per sketch, and a standard error of about 0.8%.
_HLL_LG_CONFIG_K = 14
_KIND = "sketch table"
_MONTHS_DATASET = "months"
_MONTHS_SCHEMA = "vacina_fk string, mes date, doses bigint, people binary"

_Z_95 = 1.96


def _count_patients_by(warehouse: Warehouse, *dimensions: str) -> DataFrame:
    """Count patients and doses by `dimensions`.

    Each patient has one value per dimension, so the row count is the distinct patient count.
    """
    return (
        count_doses_by_patient(warehouse["Aplicacao"], warehouse)
        .groupBy(*dimensions)
        .agg(count("*").alias("patients"), F.sum("doses").alias("doses"))
    )


def count_vaccinated_patients(warehouse: Warehouse) -> DataFrame:
    """Count vaccinated patients and their doses by municipality of residence and age band."""
    municipality_names = warehouse.pick(
        "Municipio", residencia_fk="codigo", nome="nome"
    )
    return (
        _count_patients_by(warehouse, "residencia_fk", "faixa_etaria")
        .join(municipality_names, "residencia_fk", "left")
        .select(
            col("residencia_fk").alias("municipio_fk"),
            "faixa_etaria",
            "nome",
            "patients",
            "doses",
            (col("doses") / col("patients")).alias("doses_per_patient"),
        )
    )


def build_demographics_cube(warehouse: Warehouse) -> DataFrame:
    """Cube dose and patient counts by sex, race and age band; `by_*` flags the grouping set."""
    grouping_flags = [
        (grouping(column) == 0).alias(flag)
        for flag, column in _DEMOGRAPHIC_DIMENSIONS.items()
    ]
    return (
        _count_patients_by(warehouse, *_DEMOGRAPHIC_DIMENSIONS.values())
        .cube(*_DEMOGRAPHIC_DIMENSIONS.values())
        .agg(
            *grouping_flags,
            F.sum("doses").alias("doses"),
            F.sum("patients").alias("patients"),
        )
        .select(
            *_DEMOGRAPHIC_DIMENSIONS,
            *_DEMOGRAPHIC_DIMENSIONS.values(),
            "doses",
            "patients",
        )
    )


def compute_age_percentiles(
    warehouse: Warehouse, percentiles: Sequence[int] = (10, 25, 50, 75, 90)
) -> DataFrame:
    """Compute patient age percentiles per vaccine, weighted by dose count.

    Ages are integers, so a histogram is both exact and smaller than a quantile sketch.
    """
    counts = count_doses_by_patient(
        warehouse["Aplicacao"], warehouse, "vacina_fk"
    ).dropna(subset="idade")
    histogram = with_cumulative_weights(
        sum_doses(counts, "vacina_fk", "idade"), ["vacina_fk"], "idade", "doses"
    )
    age_percentiles = [
        struct(lit(pct).alias("pct"), percentile("idade", pct).alias("idade"))
        for pct in percentiles
    ]
    return (
        histogram.groupBy("vacina_fk")
        .agg(F.sum("doses").alias("doses"), array(*age_percentiles).alias("ages"))
        .select("vacina_fk", "doses", inline("ages"))
        .select("vacina_fk", "pct", "doses", "idade")
    )


def save_monthly_sketches(
    warehouse: Warehouse, location: str, append: bool = False
) -> None:
    """Write the dose count and a HyperLogLog sketch of patient ids for each vaccine and month.

    With `append`, `warehouse` must contain only new doses, such as the output of `add_new_rows`.
    """
    sketches = (
        doses_with_date(warehouse)
        .dropna(subset=["paciente_fk", "vacina_fk", "dia"])
        .groupBy("vacina_fk", trunc("dia", "month").alias("mes"))
        .agg(
            count("*").alias("doses"),
            # Hash ids first: sketches ignore the empty string, which is a valid patient id.
            hll_sketch_agg(xxhash64("paciente_fk"), _HLL_LG_CONFIG_K).alias("people"),
        )
    )
    release = Release(warehouse.spark, location, _KIND)
    (release.append if append else release.replace)(_MONTHS_DATASET, sketches)
    release.publish()


def estimate_cumulative_patients(spark: SparkSession, location: str) -> DataFrame:
    """Estimate monthly and cumulative distinct patients per vaccine from stored sketches."""
    monthly_sketches = (
        Release.existing(spark, location, _KIND)
        .read(_MONTHS_DATASET, _MONTHS_SCHEMA)
        .groupBy("vacina_fk", "mes")
        .agg(F.sum("doses").alias("doses"), hll_union_agg("people").alias("people"))
    )
    cumulative_sketch = hll_union_agg("people").over(
        Window.partitionBy("vacina_fk").orderBy("mes")
    )
    return monthly_sketches.select(
        "vacina_fk",
        "mes",
        "doses",
        hll_sketch_estimate("people").alias("patients"),
        hll_sketch_estimate(cumulative_sketch).alias("patients_to_date"),
    )


def estimate_age_band_report(
    warehouse: Warehouse, one_in: int = 10, seed: int = 0
) -> DataFrame:
    """Estimate the age-band report from a 1/`one_in` sample of doses, with 95% margins of error.

    Doses are sampled by a hash of their id, so the sample is deterministic across data layouts
    and task retries.
    """
    if one_in < 1:
        raise ValueError("one_in must be at least 1")
    hash_threshold = -(2**63) + 2**64 // one_in - 1
    sampled_doses = warehouse["Aplicacao"].filter(
        xxhash64(lit(seed), "id") <= hash_threshold
    )
    counts = count_doses_by_patient(sampled_doses, warehouse).select(
        "faixa_etaria", col("doses").alias("sampled")
    )
    bands = create_literal_df(
        warehouse.spark, [(band,) for band in AGE_BANDS], "faixa_etaria string"
    )
    return sum_with_zero_fill(bands, counts).withColumns(
        {
            "estimate": col("sampled") * one_in,
            "margin": _Z_95 * sqrt(col("sampled") * one_in * (one_in - 1)),
        }
    )
