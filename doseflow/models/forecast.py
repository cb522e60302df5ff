"""Forecast daily doses per state.

Daily counts in small states are too noisy to estimate weekly seasonality, so the forecast is the
national volume for the weekday multiplied by the state's share. Both are estimated from the full
history with exponentially decaying weights.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    datediff,
    element_at,
    explode,
    lit,
    sequence,
    size,
    sort_array,
    sqrt,
    when,
    zeroifnull,
)

from doseflow.analytics.trends import state_days
from doseflow.functions.days import weekday_number
from doseflow.operators.counts import share
from doseflow.operators.frames import sum_with_zero_fill
from doseflow.sources.warehouse import Warehouse
from doseflow.storage.scratch import materialize

HALF_LIFE_DAYS = 28.0

# Shares are noisier and change more slowly than volumes, so they use a longer half-life.
_SHARE_HALF_LIFE_FACTOR = 3

# Outlier threshold, in standard deviations from the rolling median for the same weekday.
_OUTLIER_DEVIATIONS = 5

# Weight, in doses, of the prior that smooths a state's weekday share towards its overall share.
_PRIOR_DOSES = 200


def forecast_states(
    warehouse: Warehouse,
    start: date,
    end: date,
    days: int,
    half_life: float = HALF_LIFE_DAYS,
) -> DataFrame:
    """Fit on `start` to `end` and return each state's `forecast` and `actual` for the next `days`."""
    if start > end or days < 1:
        raise ValueError(
            "a forecast needs at least one day of history and one day to forecast"
        )
    if half_life < 1:
        raise ValueError("the half-life must be at least one day")
    forecast_end = end + timedelta(days)
    counts = state_days(warehouse).dropna(subset="uf_sigla")
    counts = materialize(
        counts.filter(col("dia").between(start, forecast_end)), "state-days"
    )
    history = counts.filter(col("dia") <= end)

    forecast_shares = (
        _state_shares(history, _decay_weight(end, _SHARE_HALF_LIFE_FACTOR * half_life))
        .withColumn("dia", _explode_date_range(end + timedelta(1), forecast_end))
        .filter(weekday_number("dia") == col("weekday"))
    )
    return (
        forecast_shares.join(
            _weekday_volumes(history, start, end, half_life), "weekday", "left"
        )
        .join(counts, ["uf_sigla", "dia"], "left")
        .select(
            "uf_sigla",
            "dia",
            zeroifnull("doses").alias("actual"),
            (col("share") * zeroifnull("volume")).alias("forecast"),
        )
    )


def _explode_date_range(start: date, end: date) -> Column:
    return explode(sequence(lit(start), lit(end)))


def _decay_weight(end: date, half_life: float) -> Column:
    return F.pow(0.5, datediff(lit(end), "dia") / half_life)


def _weekday_volumes(
    history: DataFrame, start: date, end: date, half_life: float
) -> DataFrame:
    """Compute the exponentially weighted average of national doses for each weekday.

    Campaign days and holidays do not recur, so outliers are replaced with the median for the same
    weekday within two weeks either side. A level shift also moves that median, so it is preserved.
    """
    calendar = history.sparkSession.range(0, 1, 1, 1).select(
        _explode_date_range(start, end).alias("dia")
    )
    daily_totals = sum_with_zero_fill(calendar, history.drop("uf_sigla"))
    weekday_window = Window.partitionBy("weekday").orderBy("dia").rowsBetween(-2, 2)
    doses = col("doses")
    window_values = col("nearby")
    weight = _decay_weight(end, half_life)
    median = element_at(window_values, ceil(size(window_values) / 2).cast("int"))
    is_outlier = F.abs(doses - median) > _OUTLIER_DEVIATIONS * sqrt(median + 1)
    cleaned_doses = when(is_outlier & (size(window_values) > 2), median).otherwise(
        doses
    )
    return (
        daily_totals.withColumn("weekday", weekday_number("dia"))
        .withColumn("nearby", sort_array(collect_list(doses).over(weekday_window)))
        .groupBy("weekday")
        .agg((F.sum(cleaned_doses * weight) / F.sum(weight)).alias("volume"))
    )


def _state_shares(history: DataFrame, weight: Column) -> DataFrame:
    """Compute each state's recency-weighted share of national doses for each weekday."""
    weighted_counts = history.groupBy(
        "uf_sigla", weekday_number("dia").alias("weekday")
    ).agg(F.sum(col("doses") * weight).alias("seen"))
    weekday_totals = weighted_counts.groupBy("weekday").agg(
        F.sum("seen").alias("country")
    )
    state_totals = (
        weighted_counts.groupBy("uf_sigla")
        .agg(F.sum("seen").alias("state"))
        .withColumn("weekday", explode(sequence(lit(0), lit(6))))
    )
    national_seasonality = (
        zeroifnull("country") / weighted_counts.agg(F.sum("seen")).scalar()
    )
    state_seasonality = (zeroifnull("seen") + _PRIOR_DOSES * national_seasonality) / (
        col("state") + _PRIOR_DOSES
    )
    return (
        state_totals.join(weighted_counts, ["uf_sigla", "weekday"], "left")
        .join(weekday_totals, "weekday", "left")
        .withColumn("expected", col("state") * state_seasonality)
        .select(
            "uf_sigla",
            "weekday",
            zeroifnull(share("expected", "weekday")).alias("share"),
        )
    )
