"""Cluster facilities by patient age distribution."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, row_number, when

from doseflow.functions.ages import ADOLESCENTS, ADULTS, CHILDREN, ELDERLY
from doseflow.operators.counts import count_by
from doseflow.reports.doses import count_doses_by_patient
from doseflow.session import run_concurrently
from doseflow.sources.warehouse import Warehouse
from doseflow.storage.scratch import materialize

_AGE_BAND_FEATURES = {
    "criancas": CHILDREN,
    "adolescentes": ADOLESCENTS,
    "adultos": ADULTS,
    "idosos": ELDERLY,
}

# K-means only finds a local optimum, so fit with several seeds and select the model with the fewest
# empty clusters, breaking ties by lowest training cost.
_SEEDS = (1, 2, 3)


def age_mixes(warehouse: Warehouse) -> DataFrame:
    """Return each facility's dose count and share per age band, excluding unknown ages."""
    counts = count_doses_by_patient(
        warehouse["Aplicacao"], warehouse, "estabelecimento_fk"
    )

    def compute_band_share(band: str) -> Column:
        band_doses = when(col("faixa_etaria") == band, col("doses")).otherwise(0)
        return F.sum(band_doses) / F.sum("doses")

    shares = [
        compute_band_share(band).alias(name)
        for name, band in _AGE_BAND_FEATURES.items()
    ]
    return (
        counts.dropna(subset=["estabelecimento_fk", "idade"])
        .groupBy("estabelecimento_fk")
        .agg(F.sum("doses").alias("doses"), *shares)
    )


def cluster_facilities(warehouse: Warehouse, k: int = 4) -> DataFrame:
    """Add a cluster id (`profile`, 0 to `k` - 1) to `age_mixes`, weighting facilities equally."""
    distributions = materialize(age_mixes(warehouse), "age-mixes")
    distinct_distributions = count_by(
        distributions, *_AGE_BAND_FEATURES, name="facilities"
    ).sortWithinPartitions(*_AGE_BAND_FEATURES)
    points = materialize(distinct_distributions, "points")
    if points.count() <= k:
        # `KMeans` would fail with so few points, so assign each point to its own cluster.
        cluster_id = row_number().over(Window.orderBy(*_AGE_BAND_FEATURES)) - 1
        assignments = points.withColumn("profile", cluster_id)
        return distributions.join(assignments, list(_AGE_BAND_FEATURES)).select(
            *distributions.columns, "profile"
        )

    features = array_to_vector(array(*_AGE_BAND_FEATURES))
    points = points.withColumn("features", features)

    def fit_kmeans(seed: int) -> tuple[int, float, KMeansModel]:
        model = KMeans(k=k, seed=seed, initSteps=k, weightCol="facilities").fit(points)
        empty_cluster_count = (
            k - model.transform(points).select("prediction").distinct().count()
        )
        return empty_cluster_count, model.summary.trainingCost, model

    *_, best_model = min(
        run_concurrently(warehouse.spark, fit_kmeans, _SEEDS),
        key=lambda result: result[:2],
    )
    clustered = best_model.transform(distributions.withColumn("features", features))
    return clustered.select(*distributions.columns, col("prediction").alias("profile"))
