"""Predict the risk of a missed or late second dose using logistic regression."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, isnull, lit, when, zeroifnull

from doseflow.analytics.courses import COURSE_KEYS, DUE_AFTER_DAYS, get_started_courses
from doseflow.functions.ages import life_stage
from doseflow.operators.counts import count_by
from doseflow.reports.doses import patients, with_facility
from doseflow.session import create_isolated_session
from doseflow.sources.warehouse import Warehouse
from doseflow.storage.scratch import materialize

# All features are categorical and available on the date of the first dose.
_FEATURES = ["vacina_fk", "estrategia_fk", "stage", "tipo_fk", "away_from_home"]
_NUM_HASHED_FEATURES = 2**13

# L2 (ridge) penalty on the total loss. Shrinks rare categories towards the average.
_REGULARIZATION_STRENGTH = 4.0


def score_courses(
    warehouse: Warehouse,
    test_from: date,
    open_from: date,
    due_after_days: int = DUE_AFTER_DAYS,
) -> DataFrame:
    """Return each started course with its `risk` of no second dose within `due_after_days`.

    Courses started before `test_from` form the training set, and the rest before `open_from` form
    the test set. Later courses are too recent to label, so their `missed` is null.
    """
    first_dose = col("first_dose")
    split = when(first_dose < test_from, "train").when(first_dose < open_from, "test")
    is_missed = isnull("second_dose") | (
        datediff("second_dose", first_dose) > due_after_days
    )

    courses = get_started_courses(warehouse, "estrategia_fk")
    course_features = (
        with_facility(courses, warehouse, how="left")
        .join(patients(warehouse), "paciente_fk", "left")
        .select(
            *COURSE_KEYS,
            "first_dose",
            split.otherwise("open").alias("split"),
            when(first_dose < open_from, is_missed).alias("missed"),
            "estrategia_fk",
            "tipo_fk",
            life_stage("idade").alias("stage"),
            (col("residencia_fk") != col("municipio_fk")).alias("away_from_home"),
        )
    )
    scored = _with_risk(materialize(course_features, "courses"))
    return scored.select(*COURSE_KEYS, "first_dose", "split", "missed", "risk")


def _with_risk(courses: DataFrame) -> DataFrame:
    """Add `risk`, training on one weighted row per feature/label combination for fast iterations."""
    training = courses.filter(col("split") == "train")
    label = col("missed").cast("double").alias("label")
    # Fit in an isolated session: a model is sent to the executors along with its training session,
    # and in Spark 4.1 a session cannot be serialised once it has used an `Observation`.
    isolated_session = create_isolated_session(courses.sparkSession, {})
    weighted_samples = materialize(
        count_by(training, *_FEATURES, label, name="courses"), "cells", isolated_session
    )
    total_count, missed_count = weighted_samples.agg(
        zeroifnull(F.sum("courses")), zeroifnull(F.sum(col("courses") * col("label")))
    ).first()
    if missed_count in (0, total_count):
        # Fall back to the Laplace-smoothed rate if the training set is empty or has a single class.
        return courses.withColumn("risk", lit((missed_count + 1) / (total_count + 2)))

    hasher = FeatureHasher(
        inputCols=_FEATURES, outputCol="features", numFeatures=_NUM_HASHED_FEATURES
    )
    regression = LogisticRegression(
        weightCol="courses",
        regParam=_REGULARIZATION_STRENGTH / total_count,
        standardization=False,
        tol=1e-4,
    )
    scored = regression.fit(hasher.transform(weighted_samples)).transform(
        hasher.transform(courses)
    )
    return scored.withColumn("risk", vector_to_array(col("probability"))[1])
