"""Detect likely reporting errors in daily dose counts per facility.

A backlog uploaded under one date appears as a spike, a partial or lost upload as a drop, a miscoded
vaccine as a skewed vaccine mix, and a mistyped year as a date in a period with almost no activity.
Each day is compared with the facility's other days (leave-one-out), so an error cannot distort its
own baseline. It is also compared with other facilities on the same day, so weekends, campaign days
and seasonal vaccines are not flagged. Baselines for facilities with little history are smoothed
towards their facility type. Scores are deviance residuals and can be interpreted like z-scores.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    col,
    concat_ws,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    log,
    median,
    percentile_approx,
    sequence,
    signum,
    sqrt,
    struct,
    trunc,
    try_divide,
    when,
)

from doseflow.functions.days import weekday_number
from doseflow.operators.counts import count_by, share
from doseflow.operators.frames import union_all
from doseflow.operators.joins import lookup_join
from doseflow.operators.keyed import keep_first
from doseflow.reports.doses import doses_with_date, facilities, sum_doses
from doseflow.sources.warehouse import Warehouse
from doseflow.storage.scratch import materialize

_FACILITY_KEY = "estabelecimento_fk"
_FACILITY_DAY_KEYS = [_FACILITY_KEY, "dia"]

# Weight of the facility-type prior on vaccine mix, in doses. The volume prior counts as one day.
_PRIOR_DOSES = 20

# Median of a squared standard normal, used to estimate dispersion from a facility's deviances.
_MEDIAN_SQUARED_NORMAL = 0.455
_MIN_DAYS_FOR_DISPERSION = 5

# Lower bound on a vaccine's expected share of a day's doses.
_MIN_SHARE = 0.005

# A month is flagged `stray` if its centred three-month total is below this share of the peak total.
_SPARSE_MONTH_SHARE = 0.02


def score_days(warehouse: Warehouse, threshold: float = 5.0) -> DataFrame:
    """Score each facility-day by its volume and its most over-represented vaccine.

    Includes days with at least one observed or expected dose. A day is `unusual` if it falls in a
    sparse month or an absolute score reaches `threshold`; `reasons` lists the failed checks. Doses
    are scanned once, and windows run over per-facility aggregates rather than individual doses.
    """
    doses = doses_with_date(warehouse).dropna(subset=_FACILITY_DAY_KEYS)
    counts = count_by(doses, *_FACILITY_DAY_KEYS, "vacina_fk")
    counts_with_type = counts.join(facilities(warehouse), _FACILITY_KEY, "left").select(
        *_FACILITY_DAY_KEYS,
        # Wrap in structs to make joins on type and vaccine null-safe.
        struct("tipo_fk").alias("type"),
        struct("vacina_fk").alias("vaccine"),
        "doses",
    )
    vaccine_counts = materialize(counts_with_type, "facility-days")
    reasons = concat_ws(
        ",",
        when(col("volume_score") >= threshold, "spike"),
        when(col("volume_score") <= -threshold, "drop"),
        when(col("mix_score") >= threshold, "vaccine_mix"),
        when(col("stray"), "stray_date"),
    )
    calendar = materialize(_build_calendar(vaccine_counts), "calendar")
    facility_days = lookup_join(
        sum_doses(vaccine_counts, *_FACILITY_DAY_KEYS, "type"),
        calendar,
        "dia",
        spread_by=_FACILITY_KEY,
    )
    scored = union_all(
        [
            _score_volumes(facility_days).join(
                _score_vaccine_mix(vaccine_counts), _FACILITY_DAY_KEYS
            ),
            _score_inactive_days(facility_days, calendar),
        ]
    )
    return scored.withColumns({"unusual": reasons != "", "reasons": reasons}).drop(
        "stray"
    )


def _build_calendar(vaccine_counts: DataFrame) -> DataFrame:
    """Return each active day with its national total (`country`) and sparse-month flag (`stray`)."""
    daily_totals = sum_doses(vaccine_counts, "dia", name="country").withColumn(
        "month", trunc("dia", "month")
    )
    window_months = explode(
        array(*[add_months("month", offset) for offset in (-1, 0, 1)])
    )
    rolling_totals = (
        daily_totals.withColumn("month", window_months)
        .groupBy("month")
        .agg(F.sum("country").alias("n"))
    )
    is_sparse = col("n") < _SPARSE_MONTH_SHARE * rolling_totals.agg(F.max("n")).scalar()
    return daily_totals.join(rolling_totals, "month").select(
        "dia", "country", is_sparse.alias("stray")
    )


def _poisson_deviance(observed: Column, expected: Column) -> Column:
    """Return the Poisson deviance. Its sum over successes and failures is the binomial deviance."""
    log_term = when(observed > 0, observed * log(observed / expected)).otherwise(0)
    return greatest(2 * (log_term - observed + expected), lit(0))


def _score_inactive_days(facility_days: DataFrame, calendar: DataFrame) -> DataFrame:
    """Score days in a facility's active date range when it reported no doses but others did.

    The baseline is the facility's median share for that weekday, including zero-dose days, so it
    is zero for weekdays when the facility is usually closed.
    """
    active_days = facility_days.filter("NOT stray")
    date_ranges = active_days.groupBy(_FACILITY_KEY).agg(
        sequence(F.min("dia"), F.max("dia")).alias("span")
    )
    date_spine = date_ranges.select(_FACILITY_KEY, explode("span").alias("dia"))
    date_spine = lookup_join(
        date_spine,
        calendar.filter("NOT stray"),
        "dia",
        spread_by=_FACILITY_KEY,
        how="inner",
    )
    zero_filled = date_spine.join(
        active_days.select(*_FACILITY_DAY_KEYS, "doses"), _FACILITY_DAY_KEYS, "left"
    ).fillna({"doses": 0})

    doses = col("doses")
    expected = col("expected_doses")
    weekday_window = Window.partitionBy(_FACILITY_KEY, "weekday")
    exposure = col("country") - doses + 1
    median_share = percentile_approx(doses / exposure, 0.5).over(weekday_window)
    dispersion = (
        median("deviance").over(Window.partitionBy(_FACILITY_KEY))
        / _MEDIAN_SQUARED_NORMAL
    )
    return (
        zero_filled.withColumn("weekday", weekday_number("dia"))
        .withColumn("expected_doses", exposure * median_share)
        .filter(expected > 0)
        .withColumn("deviance", _poisson_deviance(doses, expected))
        .withColumn(
            "volume_score", -sqrt(col("deviance") / greatest(dispersion, lit(1)))
        )
        .filter((doses == 0) & (expected >= 1))
        .select(*_FACILITY_DAY_KEYS, "doses", "expected_doses", "volume_score", "stray")
        .withColumns(
            dict.fromkeys(
                ["vaccine_doses", "expected_vaccine_doses", "mix_score"], lit(0)
            )
        )
    )


def _score_volumes(facility_days: DataFrame) -> DataFrame:
    doses = col("doses")
    facility_days = facility_days.withColumn("others", col("country") - doses + 1)
    peer_averages = facility_days.groupBy("type").agg(
        avg("doses").alias("peer_doses"), avg("others").alias("peer_others")
    )

    facility_window = Window.partitionBy(_FACILITY_KEY)
    exposure = col("others")
    baseline_doses = F.sum(doses).over(facility_window) - doses
    baseline_exposure = F.sum(exposure).over(facility_window) - exposure
    smoothed_estimate = (
        exposure
        * (baseline_doses + col("peer_doses"))
        / (baseline_exposure + col("peer_others"))
    )
    # Cap the estimate so a drop is flagged only against the facility's own history, not its peers.
    upper_bound = greatest(
        exposure * try_divide(baseline_doses, baseline_exposure), doses
    )

    expected = col("expected_doses")
    dispersion = median("deviance").over(facility_window) / _MEDIAN_SQUARED_NORMAL
    dispersion = greatest(
        when(count("*").over(facility_window) >= _MIN_DAYS_FOR_DISPERSION, dispersion),
        lit(1),
    )
    score = signum(doses - expected) * sqrt(col("deviance") / dispersion)
    return (
        lookup_join(facility_days, peer_averages, "type", spread_by=_FACILITY_KEY)
        .withColumn(
            "expected_doses", greatest(least(smoothed_estimate, upper_bound), lit(1))
        )
        .withColumn("deviance", _poisson_deviance(doses, expected))
        .select(
            *_FACILITY_DAY_KEYS,
            "doses",
            "expected_doses",
            score.alias("volume_score"),
            "stray",
        )
    )


def _score_vaccine_mix(vaccine_counts: DataFrame) -> DataFrame:
    peer_shares = sum_doses(vaccine_counts, "type", "vaccine").select(
        "type", "vaccine", share("doses", "type").alias("peer_share")
    )
    national_totals = sum_doses(
        vaccine_counts, "dia", "vaccine", name="country"
    ).withColumn("country_all", F.sum("country").over(Window.partitionBy("dia")))
    vaccine_counts = lookup_join(
        vaccine_counts, peer_shares, ["type", "vaccine"], spread_by=_FACILITY_KEY
    )
    vaccine_counts = lookup_join(
        vaccine_counts, national_totals, ["dia", "vaccine"], spread_by=_FACILITY_KEY
    )

    def sum_facility_doses(*partition_cols: str) -> Column:
        return F.sum("doses").over(Window.partitionBy(_FACILITY_KEY, *partition_cols))

    doses = col("doses")
    daily_total = col("day_all")
    expected = col("expected")
    baseline_share = (
        sum_facility_doses("vaccine") - doses + _PRIOR_DOSES * col("peer_share")
    ) / (col("own_all") - daily_total + _PRIOR_DOSES)
    other_facilities_share = (col("country") - doses) / (
        col("country_all") - daily_total + _PRIOR_DOSES
    )
    deviance = _poisson_deviance(doses, expected) + _poisson_deviance(
        daily_total - doses, daily_total - expected
    )
    scored = (
        vaccine_counts.withColumn("own_all", sum_facility_doses())
        .withColumn("day_all", sum_facility_doses("dia"))
        .withColumn(
            "expected",
            daily_total
            * greatest(baseline_share, other_facilities_share, lit(_MIN_SHARE)),
        )
        .withColumn("mix_score", when(doses > expected, sqrt(deviance)).otherwise(0))
    )
    return keep_first(scored, _FACILITY_DAY_KEYS, desc("mix_score"), "vaccine").select(
        *_FACILITY_DAY_KEYS,
        "vaccine.vacina_fk",
        doses.alias("vaccine_doses"),
        expected.alias("expected_vaccine_doses"),
        "mix_score",
    )
