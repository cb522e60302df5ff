"""Extract paginated API responses into an ordered JSON snapshot.

A run keeps pages 0, 1, 2... up to its stop page, the first that is missing or not `GOOD`. A partial
page does not stop a run, and pages after the stop are ignored. The run's outcome is the `kind` of
its stop page, `end` if that page is missing, or `limit` if the run reached a given page limit.
"""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, lit, min_by, when, zeroifnull

from doseflow.operators.counts import count_by
from doseflow.operators.frames import create_empty_df, union_all
from doseflow.operators.joins import fits_broadcast, lookup_join
from doseflow.operators.sequences import SLICE_COLUMN, with_running_sum
from doseflow.sources.pages import (
    FAILED,
    GOOD,
    PAGE_KEY,
    filter_successful_responses,
    classify_pages,
    deduplicate_pages,
)
from doseflow.sources.snapshots import (
    RECORD_LINES,
    SNAPSHOT,
    to_record_lines,
    read_saved_records,
    snapshot_release,
)
from doseflow.storage.releases import Release
from doseflow.storage.scratch import materialize

log = logging.getLogger(__name__)

OUTCOME_END = "end"
OUTCOME_LIMIT = "limit"

# Snapshot metadata: where each run stopped and which attempt saved each page.
_STOPS = "stops"
_STOPS_SCHEMA = "run_id bigint, stop bigint, outcome string"
_SAVED_PAGES = "pages"
_SAVED_PAGES_SCHEMA = "run_id bigint, page int, attempt int"

_PAGES_PER_SLICE = 2**16


class StopRuleResult(NamedTuple):
    """Each run's `stop` and `outcome`, and its pages with those columns plus `kind` and `records`."""

    stops: DataFrame
    pages: DataFrame

    @property
    def kept(self) -> DataFrame:
        before_stop = self.pages.filter(col("page") < col("stop"))
        return before_stop.select(*PAGE_KEY, "records", "outcome")


def apply_stop_rule(
    pages: DataFrame,
    max_pages: int | None = None,
    previous_stops: DataFrame | None = None,
) -> StopRuleResult:
    """Find where each run stops. Runs that reach `max_pages` stop there, with a warning.

    Runs resume from `previous_stops`, if given; earlier pages are skipped without being parsed.
    """
    if previous_stops is None:
        previous_stops = create_empty_df(pages.sparkSession, _STOPS_SCHEMA)
    resume_points = previous_stops.select("run_id", col("stop").alias("start"))
    start = coalesce("start", lit(0))

    pending = lookup_join(pages, resume_points, "run_id", spread_by="page").filter(
        col("page") >= start
    )
    if max_pages is not None:
        pending = pending.filter(col("page") < max_pages)
    classified_pages = materialize(classify_pages(pending), "page-kinds")

    runs = union_all([pages.select("run_id"), resume_points])
    start_pages = runs.groupBy("run_id").agg(F.max(start).alias("page"))
    outcome = when(col("stop") >= lit(max_pages), OUTCOME_LIMIT).otherwise(
        col("outcome")
    )
    stops = materialize(
        _find_stop_pages(classified_pages, start_pages).withColumn("outcome", outcome),
        "stops",
    )
    if max_pages is not None and (
        truncated_count := stops.filter(col("outcome") == OUTCOME_LIMIT).count()
    ):
        log.warning(
            "the limit of %d pages cut %d runs short", max_pages, truncated_count
        )
    return StopRuleResult(
        stops,
        lookup_join(classified_pages, stops, "run_id", spread_by="page", how="inner"),
    )


def _find_stop_pages(classified_pages: DataFrame, start_pages: DataFrame) -> DataFrame:
    """Find each run's stop page using only aggregations, so no task has to sort a whole run.

    A missing page can be the stop only if it is the run's first page or follows a stored page.
    These candidates are added with a null `kind`, which stays null if the page is missing.
    """
    next_pages = classified_pages.select(
        "run_id", (col("page").cast("long") + 1).alias("page")
    )
    candidates = union_all(
        [classified_pages.drop("records"), start_pages, next_pages]
    ).groupBy(*PAGE_KEY)
    outcomes = candidates.agg(
        coalesce(F.max("kind"), lit(OUTCOME_END)).alias("outcome")
    )
    return (
        outcomes.filter(col("outcome") != GOOD)
        .groupBy("run_id")
        .agg(F.min("page").alias("stop"), min_by("outcome", "page").alias("outcome"))
    )


def _save_pages(
    release: Release, pages: DataFrame, pages_to_save: DataFrame, attempt: int
) -> None:
    manifest = release.append(
        _SAVED_PAGES, pages_to_save.select(*PAGE_KEY, lit(attempt).alias("attempt"))
    )
    # The pages are consecutive, so one range per run selects them without shuffling response bodies.
    ranges = manifest.groupBy("run_id").agg(
        F.min("page").alias("first"), F.max("page").alias("last")
    )
    ranges = ranges if fits_broadcast(ranges) else materialize(ranges, "ranges")
    responses = lookup_join(
        filter_successful_responses(pages),
        ranges,
        "run_id",
        spread_by="page",
        how="inner",
    )
    responses = deduplicate_pages(responses.filter("page BETWEEN first AND last"))
    release.append(RECORD_LINES, to_record_lines(responses), "text")


def extract(
    pages: DataFrame,
    location: str | None,
    max_pages: int | None = None,
    save: bool = True,
    allow_empty: bool = True,
) -> DataFrame:
    """Overwrite the snapshot at `location` with the kept records of all runs that did not fail.

    Returns each run's `outcome`, its kept `pages` and `records` counts, and the number of records
    read back from the snapshot (`saved`), which is null if the run failed or `save` is false. If
    `allow_empty` is false, having no records to save raises and leaves the snapshot unchanged.
    """
    runs = apply_stop_rule(pages, max_pages)
    totals = runs.kept.groupBy("run_id").agg(F.sum("records").alias("records"))
    summary = runs.stops.join(totals, "run_id", "left").select(
        "run_id",
        "outcome",
        col("stop").alias("pages"),
        zeroifnull("records").alias("records"),
    )
    if not save:
        return summary.withColumn("saved", lit(None).cast("long"))
    if location is None:
        raise ValueError("saving a snapshot needs a location")
    is_failed = col("outcome") == FAILED
    if not allow_empty and runs.kept.filter(~is_failed).isEmpty():
        raise ValueError(
            f"no run supplies records, so nothing was replaced: {summary.head(3)}"
        )

    release = snapshot_release(pages.sparkSession, location)
    release.folders.clear()
    _save_pages(release, pages, runs.kept.filter(~is_failed), attempt=1)
    # A failed run has saved nothing, so a later `resume` has to start it from page 0.
    progress = runs.stops.withColumn("stop", when(is_failed, 0).otherwise(col("stop")))
    release.replace(_STOPS, progress)
    release.publish(attempt=1)
    if failed_count := runs.stops.filter(is_failed).count():
        log.warning("%d runs failed and supply no records", failed_count)

    saved_counts = count_by(read_saved_records(release), "run_id", name="saved")
    return summary.join(saved_counts, "run_id", "left").withColumn(
        "saved", when(~is_failed, zeroifnull("saved"))
    )


def resume(pages: DataFrame, location: str, max_pages: int | None = None) -> None:
    """Append the kept pages not saved by previous attempts to the snapshot at `location`.

    Unlike `extract`, this saves a run's kept pages regardless of its outcome. Records and progress
    are published atomically, so a failed attempt commits nothing and is always safe to retry.
    """
    release = snapshot_release(pages.sparkSession, location)
    runs = apply_stop_rule(pages, max_pages, release.read(_STOPS, _STOPS_SCHEMA))
    if release.number and runs.kept.isEmpty():
        return
    attempt = release.notes.get("attempt", 0) + 1
    _save_pages(release, pages, runs.kept, attempt)
    release.replace(_STOPS, runs.stops)
    release.publish(attempt=attempt)


def with_run_totals(counts: DataFrame) -> DataFrame:
    """Add `total`, the running sum of `records` per run, including the current page."""
    slices = counts.withColumn(SLICE_COLUMN, floor(col("page") / _PAGES_PER_SLICE))
    return with_running_sum(slices, ["run_id"], ["page"], "records", "total").drop(
        SLICE_COLUMN
    )


def read_saved_pages(spark: SparkSession, location: str) -> DataFrame:
    """Return the `records` count, running `total` and `attempt` for each page of a snapshot."""
    release = Release.existing(spark, location, SNAPSHOT)
    counts = count_by(read_saved_records(release), *PAGE_KEY, name="records")
    pages = counts.join(release.read(_SAVED_PAGES, _SAVED_PAGES_SCHEMA), PAGE_KEY)
    totals = with_run_totals(materialize(pages, "page-counts"))
    return totals.select(*PAGE_KEY, "records", "total", "attempt")
