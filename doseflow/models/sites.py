"""Impute anatomical sites that are missing from the source data.

The site is predicted from three features: route, vaccine and life stage. Each feature subset votes
for the sites of the training doses that match it. More specific subsets get a higher weight and
rare ones a lower weight, so a dose with a null or unseen feature falls back to its other subsets,
and ultimately to the most frequent site. Training is a single count aggregation over the doses.
"""

from __future__ import annotations

from datetime import date
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    desc,
    explode,
    isnull,
    lit,
    when,
)

from doseflow.functions.ages import life_stage
from doseflow.operators.counts import count_by
from doseflow.operators.joins import lookup_join
from doseflow.operators.keyed import keep_first
from doseflow.reports.doses import doses_with_date, recorded_site_labels, sum_doses
from doseflow.sources.warehouse import Warehouse
from doseflow.storage.scratch import materialize

# Each feature and the multiplier it applies to the weight of any subset that includes it.
_FEATURE_WEIGHTS = {"via_administracao_fk": 8, "vacina_fk": 4, "stage": 3}

# A feature subset observed in this many doses gets half of its full weight.
_SMOOTHING_DOSES = 5


def impute_sites(warehouse: Warehouse, test_start_date: date) -> DataFrame:
    """Return each dose's `recorded` and `predicted` site and its `split` (train, test or impute).

    Doses with a recorded site on or after `test_start_date` are held out to measure accuracy.
    """
    ages = warehouse.pick("Paciente", paciente_fk="id", idade="idade")
    sites = recorded_site_labels(warehouse).withColumnRenamed(
        "local_anatomico", "recorded"
    )
    doses = lookup_join(doses_with_date(warehouse), ages, "paciente_fk", spread_by="id")
    doses = lookup_join(doses, sites, "local_aplicacao_fk", spread_by="id")
    split = (
        when(isnull("recorded"), "impute")
        .when(col("dia") >= test_start_date, "test")
        .otherwise("train")
    )
    features = doses.withColumn("stage", life_stage("idade")).select(
        "id", split.alias("split"), "recorded", array(*_FEATURE_WEIGHTS).alias("inputs")
    )
    examples = materialize(features, "site-examples")

    train_label = when(col("split") == "train", col("recorded")).alias("site")
    predictions = materialize(
        _predict(count_by(examples, "inputs", train_label)), "site-model"
    )
    return lookup_join(examples, predictions, "inputs", spread_by="id").drop("inputs")


def _explode_feature_subsets(df: DataFrame) -> DataFrame:
    """Explode `inputs` into one row per feature subset (`clue`), with excluded features as null."""
    subsets = [
        array(*[col("inputs")[i] if used else lit(None) for i, used in enumerate(mask)])
        for mask in product([True, False], repeat=len(_FEATURE_WEIGHTS))
    ]
    return df.withColumn("clue", explode(array_distinct(array(*subsets))))


def _predict(counts: DataFrame) -> DataFrame:
    """Return the `predicted` site for each `inputs` value, given `doses` per training `site`."""
    weight = lit(1)
    for i, factor in enumerate(_FEATURE_WEIGHTS.values()):
        weight *= when(col("clue")[i].isNull(), 1).otherwise(factor)
    support = F.sum("doses").over(Window.partitionBy("clue"))
    votes = sum_doses(
        _explode_feature_subsets(counts.dropna(subset="site")), "clue", "site"
    ).withColumn("vote", weight * col("doses") / (support + _SMOOTHING_DOSES))
    # Sum as decimals so that scores, and therefore ties, do not depend on row order.
    scores = (
        _explode_feature_subsets(counts.select("inputs").distinct())
        .join(votes, "clue")
        .groupBy("inputs", col("site").alias("predicted"))
        .agg(F.sum(col("vote").cast("decimal(18,12)")).alias("score"))
    )
    return keep_first(scores, ["inputs"], desc("score"), "predicted").drop("score")
