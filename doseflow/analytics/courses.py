"""Vaccination course analytics. A course is one patient's doses of one vaccine."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    asc_nulls_last,
    bool_or,
    col,
    collect_set,
    count,
    count_if,
    datediff,
    isnull,
    lag,
    lit,
    row_number,
    struct,
    trunc,
    when,
)

from doseflow.model import FIRST_DOSE, SECOND_DOSE
from doseflow.operators.counts import with_cumulative_weights, percentile
from doseflow.reports.doses import doses_with_date
from doseflow.sources.warehouse import Warehouse

COURSE_KEYS = ["paciente_fk", "vacina_fk"]
DUE_AFTER_DAYS = 90


def _group_doses_by_course(warehouse: Warehouse) -> GroupedData:
    """Group first and second doses by patient and vaccine."""
    doses = doses_with_date(warehouse).filter(
        col("dose_fk").isin(FIRST_DOSE, SECOND_DOSE)
    )
    return doses.dropna(subset=COURSE_KEYS).groupBy(*COURSE_KEYS)


def _dose_date(dose_type: str) -> Column:
    return when(col("dose_fk") == dose_type, col("dia"))


def get_started_courses(warehouse: Warehouse, *extra_cols: str) -> DataFrame:
    """Return courses that have a `first_dose` date, with the next `second_dose` date, if any.

    `id`, `estabelecimento_fk` and `extra_cols` come from the earliest first dose, with ties broken
    by lowest id. Second doses are collected as a set of distinct dates, which stays small even for
    a heavily skewed placeholder patient id.
    """
    start_record = struct(
        col("dia").alias("first_dose"), "id", "estabelecimento_fk", *extra_cols
    )
    courses = _group_doses_by_course(warehouse).agg(
        F.min(when(_dose_date(FIRST_DOSE).isNotNull(), start_record)).alias("start"),
        collect_set(_dose_date(SECOND_DOSE)).alias("second_days"),
    )
    later_dates = F.filter(
        "second_days", lambda dose_date: dose_date > col("start.first_dose")
    )
    started_courses = courses.filter(col("start").isNotNull())
    return started_courses.select(
        *COURSE_KEYS, "start.*", array_min(later_dates).alias("second_dose")
    )


def dropout(warehouse: Warehouse) -> DataFrame:
    """Compute the share of courses with no subsequent second dose, by vaccine and start month."""
    courses = _group_doses_by_course(warehouse).agg(
        F.min(_dose_date(FIRST_DOSE)).alias("first_dose"),
        F.max(_dose_date(SECOND_DOSE)).alias("last_second_dose"),
    )
    completed_count = count_if(col("last_second_dose") > col("first_dose"))
    return (
        courses.dropna(subset="first_dose")
        .groupBy("vacina_fk", trunc("first_dose", "month").alias("mes"))
        .agg(count("*").alias("started"), completed_count.alias("completed"))
        .withColumn("dropout", 1 - col("completed") / col("started"))
    )


def find_overdue_courses(
    warehouse: Warehouse, as_of: date, due_after: int = DUE_AFTER_DAYS
) -> DataFrame:
    """Return courses overdue for a second dose on `as_of`, with the facility of the first dose."""
    days_overdue = (datediff(lit(as_of), "first_dose") - due_after).alias(
        "days_overdue"
    )
    return (
        get_started_courses(warehouse)
        .filter(isnull("second_dose") | (col("second_dose") > as_of))
        .select(*COURSE_KEYS, "first_dose", "estabelecimento_fk", days_overdue)
        .filter(col("days_overdue") > 0)
    )


def find_sequence_errors(warehouse: Warehouse, min_days: int = 14) -> DataFrame:
    """Return courses whose earliest second dose has no first dose at least `min_days` before it.

    Undated doses are excluded from ordering checks, but an undated first dose counts as present.
    """
    interval_days = datediff("second_dose", "first_dose")
    error_type = (
        when(~col("started"), "no_first_dose")
        .when(interval_days < 0, "second_before_first")
        .when(interval_days < min_days, "too_soon")
    )
    return (
        _group_doses_by_course(warehouse)
        .agg(
            bool_or(col("dose_fk") == FIRST_DOSE).alias("started"),
            F.min(_dose_date(FIRST_DOSE)).alias("first_dose"),
            F.min(_dose_date(SECOND_DOSE)).alias("second_dose"),
        )
        .select(*COURSE_KEYS, "first_dose", "second_dose", error_type.alias("problem"))
        .dropna(subset="problem")
    )


def intervals(warehouse: Warehouse) -> DataFrame:
    """Summarize the intervals between a patient's consecutive distinct dose dates, per vaccine."""
    dose_dates = (
        doses_with_date(warehouse)
        .select(*COURSE_KEYS, "dia")
        .dropna(subset=COURSE_KEYS)
        .distinct()
    )
    course_window = Window.partitionBy(*COURSE_KEYS).orderBy(asc_nulls_last("dia"))
    gaps = dose_dates.select(
        "vacina_fk",
        datediff("dia", lag("dia").over(course_window)).alias("days"),
        (row_number().over(course_window) == 2).alias("first_of_course"),
    )
    histogram = (
        gaps.dropna(subset="days")
        .groupBy("vacina_fk", "days")
        .agg(
            count("*").alias("intervals"), count_if("first_of_course").alias("patients")
        )
    )
    return (
        with_cumulative_weights(histogram, ["vacina_fk"], "days", "intervals")
        .groupBy("vacina_fk")
        .agg(
            F.sum("intervals").alias("intervals"),
            F.sum("patients").alias("patients"),
            F.min("days").alias("min_days"),
            percentile("days", 50).alias("median_days"),
            percentile("days", 90).alias("p90_days"),
            F.max("days").alias("max_days"),
        )
    )
