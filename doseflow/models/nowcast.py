"""Nowcast recent dose counts, correcting for late-arriving records.

Completeness, the share of a day's documents that arrive within d days, is estimated with the
chain-ladder method. Using dose dates at least d days old, each step measures the fraction of
documents received within d days that had already arrived by day d - 1. The unreported count is then
(1 - completeness) times the expected volume, as in the Bornhuetter-Ferguson method. The expected
volume is the completeness-adjusted national count times the state's share, which avoids amplifying
a small state's few early reports.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_sub,
    datediff,
    desc,
    exp,
    explode,
    lit,
    log1p,
    when,
    zeroifnull,
)

from doseflow.functions.days import days_until, dose_day
from doseflow.operators.counts import count_by, share
from doseflow.operators.frames import union_all
from doseflow.plans.normalize import get_first_records
from doseflow.storage.scratch import materialize

_SHARE_HALF_LIFE_DAYS = 60

# Weight, in documents, of the expected-volume prior relative to a state's own reports.
_PRIOR_DOCUMENTS = 20


def _count_arrivals_by_delay(feed: DataFrame) -> DataFrame:
    """Count `documents` by state, date and `delay` in days. The date range bounds the output size."""
    records = get_first_records(feed).withColumn("dia", dose_day("data_vacina"))
    state = col("sigla_uf_estabelecimento")
    delay = days_until("received_at", "dia")
    documents = records.select(state.alias("uf"), "dia", delay.alias("delay")).dropna()
    return materialize(
        count_by(documents, "uf", "dia", "delay", name="documents"), "arrivals"
    )


def _completeness(known_arrivals: DataFrame, days: int) -> DataFrame:
    """Estimate the share of documents received (`arrived`) per `as_of` and `age` below `days`."""
    # A document counts towards the running total from its delay through the age of its dose date.
    deltas_expr = """inline(array(
        struct(bigint(greatest(delay, 0)) AS at, documents AS came, documents AS seen),
        struct(bigint(age + 1) AS at, 0L AS came, -documents AS seen)))"""
    delay_grid = (
        known_arrivals.select("as_of")
        .distinct()
        .withColumn("at", explode(lit([*range(days)])))
    )
    deltas = union_all(
        [known_arrivals.filter("age >= 0").selectExpr("as_of", deltas_expr), delay_grid]
    ).fillna(0)
    deltas_by_delay = deltas.groupBy("as_of", "at").agg(
        *[F.sum(name).alias(name) for name in ("came", "seen")]
    )

    delay_window = Window.partitionBy("as_of").orderBy("at")
    # The prior stops isolated extreme delays, caused by mistyped years, from skewing the estimate.
    prior = 1 + F.sum("came").over(Window.partitionBy("as_of")) / 20
    arrival_rates = deltas_by_delay.withColumn(
        "late", col("came") / (F.sum("seen").over(delay_window) + prior)
    )
    longer_delays_window = delay_window.orderBy(desc("at")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    completeness = exp(
        coalesce(F.sum(log1p(-col("late"))).over(longer_delays_window), lit(0))
    )
    completeness_by_age = arrival_rates.select(
        "as_of", col("at").alias("age"), completeness.alias("arrived")
    )
    return completeness_by_age.filter(col("age") < days)


def nowcast(feed: DataFrame, as_of_dates: Sequence[date], days: int = 14) -> DataFrame:
    """Estimate daily document counts per state for the last `days` up to each as-of date.

    `reported` is the count received by the as-of date, `estimate` is the final count predicted from
    the data available then, and `actual` is the count eventually received.
    """
    if not as_of_dates or days < 1:
        raise ValueError("a nowcast needs at least one date and one day")
    arrivals = _count_arrivals_by_delay(feed).withColumn(
        "as_of", explode(lit(sorted(set(as_of_dates))))
    )
    arrivals = arrivals.withColumn("age", datediff("as_of", "dia"))
    has_arrived = col("delay") <= col("age")
    known_arrivals = arrivals.filter(has_arrived)

    decay_weight = F.pow(0.5, F.abs("age") / _SHARE_HALF_LIFE_DAYS)
    state_shares = known_arrivals.groupBy("as_of", "uf").agg(
        F.sum(col("documents") * decay_weight).alias("weight")
    )
    state_shares = state_shares.select(
        "as_of", "uf", zeroifnull(share("weight", "as_of")).alias("share")
    )
    counts = arrivals.filter(col("age").between(0, days - 1)).groupBy(
        "as_of", "uf", "age"
    )
    counts = counts.agg(
        F.sum(when(has_arrived, col("documents"))).alias("reported"),
        F.sum("documents").alias("actual"),
    )
    state_day_grid = (
        state_shares.withColumn("age", explode(lit([*range(days)])))
        .join(counts, ["as_of", "uf", "age"], "left")
        .fillna(0, ["reported", "actual"])
        .join(_completeness(known_arrivals, days), ["as_of", "age"])
    )
    reported = col("reported")
    completeness = col("arrived")
    expected_reported = col("share") * F.sum(reported).over(
        Window.partitionBy("as_of", "age")
    )
    expected_total = (
        expected_reported
        / completeness
        * (reported + _PRIOR_DOCUMENTS)
        / (expected_reported + _PRIOR_DOCUMENTS)
    )
    estimate = reported + (1 - completeness) * expected_total
    dose_date = date_sub("as_of", col("age").cast("int"))
    return state_day_grid.select(
        "as_of",
        "uf",
        dose_date.alias("dia"),
        reported,
        "actual",
        estimate.alias("estimate"),
    )
