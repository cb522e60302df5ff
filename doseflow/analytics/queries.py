"""Named analytics queries."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from doseflow.analytics import (
    cards,
    courses,
    networks,
    people,
    places,
    practice,
    trends,
)
from doseflow.sources import inputs
from doseflow.storage.scratch import scratch_folder


def geography_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up dose and patient counts by facility, municipality, state and country."""
    return places.rollup_by_location(inputs.warehouse(spark, data_dir))


def top_municipalities_per_state(
    spark: SparkSession, data_dir: str, k: int = 10
) -> DataFrame:
    """Return each state's top `k` municipalities by doses, grouped by code rather than name."""
    return places.get_top_municipalities_per_state(inputs.warehouse(spark, data_dir), k)


def residence_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count doses and patients by municipality of residence and municipality of vaccination."""
    return places.flows(inputs.warehouse(spark, data_dir))


def daily_doses_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily doses per state, with a seven-day moving average and a running total."""
    return trends.compute_state_progress(inputs.warehouse(spark, data_dir))


def monthly_vaccine_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count monthly doses per vaccine, with month-over-month growth and monthly share."""
    return trends.compute_monthly_vaccine_trends(inputs.warehouse(spark, data_dir))


def facility_gaps(spark: SparkSession, data_dir: str, min_days: int = 14) -> DataFrame:
    """Find long gaps in a facility's doses, which may indicate closures or missing reports."""
    return trends.find_activity_gaps(inputs.warehouse(spark, data_dir), min_days)


def reporting_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the reporting delay in days for each source system."""
    return trends.compute_reporting_delays(inputs.feed(spark, data_dir))


def people_reached(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count vaccinated patients (the coverage numerator) by home municipality and age band."""
    return people.count_vaccinated_patients(inputs.warehouse(spark, data_dir))


def demographic_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count doses and patients by every combination of sex, race and age band."""
    return people.build_demographics_cube(inputs.warehouse(spark, data_dir))


def approx_age_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the patient age distribution for each vaccine as five percentiles."""
    return people.compute_age_percentiles(inputs.warehouse(spark, data_dir))


def approx_people_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write monthly sketches and use them to estimate cumulative distinct patients per vaccine."""
    location = scratch_folder(spark, "sketches")
    people.save_monthly_sketches(inputs.warehouse(spark, data_dir), location)
    return people.estimate_cumulative_patients(spark, location)


def sampled_age_band_preview(
    spark: SparkSession, data_dir: str, one_in: int = 10
) -> DataFrame:
    """Estimate the age-band report from a random sample of doses, with margins of error."""
    return people.estimate_age_band_report(inputs.warehouse(spark, data_dir), one_in)


def vaccination_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's vaccination card as a sorted array of doses."""
    return cards.build_vaccination_cards(inputs.warehouse(spark, data_dir))


def vaccination_card_pages(
    spark: SparkSession, data_dir: str, page_size: int = 50
) -> DataFrame:
    """Return paginated vaccination cards, which scale to patient ids with millions of doses."""
    return cards.paginate_cards(inputs.warehouse(spark, data_dir), page_size)


def dose_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the number of days between a patient's consecutive doses, per vaccine."""
    return courses.intervals(inputs.warehouse(spark, data_dir))


def second_dose_dropout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dropout rate between first and second doses, by vaccine and start month."""
    return courses.dropout(inputs.warehouse(spark, data_dir))


def dose_sequence_errors(
    spark: SparkSession, data_dir: str, min_days: int = 14
) -> DataFrame:
    """Find second doses that have no first dose, precede it or follow it too soon."""
    return courses.find_sequence_errors(inputs.warehouse(spark, data_dir), min_days)


def overdue_second_doses(
    spark: SparkSession,
    data_dir: str,
    as_of: date = date(2025, 12, 31),
    due_after: int = courses.DUE_AFTER_DAYS,
) -> DataFrame:
    """List patients overdue for a second dose, with the facility that should follow up."""
    return courses.find_overdue_courses(
        inputs.warehouse(spark, data_dir), as_of, due_after
    )


def sites_by_vaccine_and_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank anatomical sites per vaccine and route to help identify unusual practice."""
    return practice.rank_administration_sites(inputs.warehouse(spark, data_dir))


def vaccines_given_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vaccine pairs administered to the same patient on the same day."""
    return practice.find_coadministered_vaccines(inputs.warehouse(spark, data_dir))


def batch_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the patients, facilities, municipalities and dates of each vaccine batch."""
    return practice.summarize_vaccine_batches(inputs.warehouse(spark, data_dir))


def linked_patient_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster patient ids linked by record corrections so that patients can be deduplicated."""
    return networks.persons(inputs.feed(spark, data_dir))


def care_regions(
    spark: SparkSession, data_dir: str, min_share: float = 0.1
) -> DataFrame:
    """Group municipalities into regions based on where their residents are vaccinated."""
    return networks.assign_regions(inputs.warehouse(spark, data_dir), min_share)


def facility_hub_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score facilities by PageRank over patient transitions between them."""
    return networks.compute_facility_pagerank(inputs.warehouse(spark, data_dir))
