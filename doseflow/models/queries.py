"""Named queries for the modelling jobs."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from doseflow.models import (
    anomalies,
    dropout_risk,
    duplicates,
    forecast,
    nowcast,
    profiles,
    sites,
)
from doseflow.sources import inputs


def impute_anatomical_site(
    spark: SparkSession, data_dir: str, test_from: date = date(2025, 10, 1)
) -> DataFrame:
    """Predict the anatomical site of every dose to impute missing values."""
    return sites.impute_sites(inputs.warehouse(spark, data_dir), test_from)


def second_dose_risk(
    spark: SparkSession,
    data_dir: str,
    test_from: date = date(2025, 7, 1),
    open_from: date = date(2025, 10, 1),
) -> DataFrame:
    """Score each first dose for the risk of no second dose within 90 days."""
    return dropout_risk.score_courses(
        inputs.warehouse(spark, data_dir), test_from, open_from
    )


def forecast_daily_doses(
    spark: SparkSession,
    data_dir: str,
    start: date = date(2025, 1, 1),
    end: date = date(2025, 11, 30),
    days: int = 28,
    half_life: float = forecast.HALF_LIFE_DAYS,
) -> DataFrame:
    """Forecast each state's daily doses after `end`, with actual counts for comparison."""
    return forecast.forecast_states(
        inputs.warehouse(spark, data_dir), start, end, days, half_life
    )


def nowcast_recent_doses(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2025, 3, 31),
    last: date = date(2025, 12, 31),
    days: int = 14,
) -> DataFrame:
    """Nowcast each state's recent doses as of `last` and each month end from `first` to `last`."""
    date_range = (first + timedelta(offset) for offset in range((last - first).days))
    month_ends = [day for day in date_range if (day + timedelta(1)).day == 1]
    return nowcast.nowcast(inputs.feed(spark, data_dir), [*month_ends, last], days)


def facility_profiles(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """Cluster facilities by patient age distribution."""
    return profiles.cluster_facilities(inputs.warehouse(spark, data_dir), k)


def unusual_facility_days(
    spark: SparkSession, data_dir: str, threshold: float = 5.0
) -> DataFrame:
    """Score facility-days and flag anomalies in volume, vaccine mix or date."""
    return anomalies.score_days(inputs.warehouse(spark, data_dir), threshold)


def probable_duplicate_patients(
    spark: SparkSession, data_dir: str, min_probability: float = 0.5
) -> DataFrame:
    """Find probable duplicates among patient ids that share no document."""
    feed = inputs.feed(spark, data_dir)
    return duplicates.find_probable_duplicates(feed, min_probability=min_probability)
