"""Dose time series. Window partitions have one row per day or month, so their size is bounded."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    datediff,
    lag,
    lead,
    trunc,
    unix_date,
    when,
)

from doseflow.functions.days import days_until, dose_day
from doseflow.operators.counts import (
    count_by,
    with_cumulative_weights,
    percentile,
    share,
)
from doseflow.plans.normalize import get_first_records
from doseflow.reports.doses import doses_with_date, count_doses_by_facility, sum_doses
from doseflow.sources.warehouse import Warehouse

# A record is late if it arrives more than this many days after the dose date.
LATE_AFTER_DAYS = 7


def state_days(warehouse: Warehouse) -> DataFrame:
    """Count `doses` by state (`uf_sigla`) and date (`dia`). Dates with no doses are omitted."""
    counts = count_doses_by_facility(
        doses_with_date(warehouse).dropna(subset="dia"), warehouse, "dia"
    )
    return sum_doses(counts, "uf_sigla", "dia")


def compute_state_progress(warehouse: Warehouse) -> DataFrame:
    """Add a running total and 7-day moving average to `state_days`. Missing days count as zero."""
    state_window = Window.partitionBy("uf_sigla").orderBy(unix_date("dia"))
    return state_days(warehouse).withColumns(
        {
            "mean_7_days": F.sum("doses").over(state_window.rangeBetween(-6, 0)) / 7,
            "doses_to_date": F.sum("doses").over(state_window),
        }
    )


def compute_monthly_vaccine_trends(warehouse: Warehouse) -> DataFrame:
    """Compute each vaccine's monthly doses, month-over-month growth and monthly share."""
    doses = doses_with_date(warehouse).dropna(subset=["vacina_fk", "dia"])
    counts = count_by(doses, "vacina_fk", trunc("dia", "month").alias("mes"))
    vaccine_window = Window.partitionBy("vacina_fk").orderBy("mes")
    is_consecutive = add_months(lag("mes").over(vaccine_window), 1) == col("mes")
    growth = when(is_consecutive, col("doses") / lag("doses").over(vaccine_window) - 1)
    vaccine_names = warehouse.pick("Vacina", vacina_fk="id", sigla="sigla")
    return counts.join(vaccine_names, "vacina_fk", "left").select(
        "vacina_fk",
        "mes",
        "sigla",
        "doses",
        growth.alias("growth"),
        share("doses", "mes").alias("share"),
    )


def find_activity_gaps(warehouse: Warehouse, min_days: int = 14) -> DataFrame:
    """Find gaps of at least `min_days` with no doses between a facility's active days."""
    active_days = doses_with_date(warehouse).select(
        "estabelecimento_fk", col("dia").alias("last_active")
    )
    facility_window = Window.partitionBy("estabelecimento_fk").orderBy("last_active")
    return (
        active_days.dropna(subset="estabelecimento_fk")
        .distinct()
        .withColumn("next_active", lead("last_active").over(facility_window))
        .withColumn("silent_days", datediff("next_active", "last_active") - 1)
        .filter(col("silent_days") >= min_days)
    )


def compute_reporting_delays(
    feed: DataFrame, late_after: int = LATE_AFTER_DAYS
) -> DataFrame:
    """Summarize the delay in days from a dose to its document's first record, per source system.

    Percentiles are exact, computed from a histogram with one row per distinct delay.
    """
    delay = days_until("received_at", dose_day("data_vacina")).alias("delay")
    record_delays = get_first_records(feed).select(
        col("codigo_sistema_origem").alias("sistema"), delay
    )
    histogram = count_by(record_delays.dropna(subset="delay"), "sistema", "delay")
    late_count = F.sum(when(col("delay") > late_after, col("doses")).otherwise(0))
    return (
        with_cumulative_weights(histogram, ["sistema"], "delay", "doses")
        .groupBy("sistema")
        .agg(
            F.sum("doses").alias("doses"),
            (late_count / F.sum("doses")).alias("late_share"),
            percentile("delay", 50).alias("median_days"),
            percentile("delay", 95).alias("p95_days"),
            F.max("delay").alias("max_days"),
        )
    )
