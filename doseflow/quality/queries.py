"""Named queries that audit the pages, the feed and the stored warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, split

from doseflow.quality import counted, fields, first_record, keys, quarantine, service
from doseflow.sources import inputs
from doseflow.storage.scratch import scratch_folder


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the feed's null, duplicate and already stored primary keys per table."""
    feed = inputs.feed(spark, data_dir)
    warehouse = inputs.warehouse(spark, data_dir)
    return keys.primary_key_conflicts(feed, warehouse)


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphaned references for each foreign key in the stored warehouse."""
    return keys.orphans(inputs.warehouse(spark, data_dir))


def validate_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the feed into valid and quarantined records, and list each rule violation."""
    feed = inputs.feed(spark, data_dir)
    _, quarantined = quarantine.split_feed(feed, scratch_folder(spark, "validated"))
    reason = explode(split("reasons", ",")).alias("reason")
    return quarantined.select("ord", reason, "codigo_documento")


def feed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the missing values, cardinality and value length of each feed field."""
    return fields.profile(inputs.feed(spark, data_dir))


def frequent_feed_values(
    spark: SparkSession, data_dir: str, min_share: float = 0.005
) -> DataFrame:
    """Find frequent values: placeholder ids and dominant facilities, batches and postcodes."""
    return fields.frequent_values(inputs.feed(spark, data_dir), min_share=min_share)


def repeated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents received more than once, as exact duplicates or conflicting versions."""
    return first_record.find_duplicate_documents(inputs.feed(spark, data_dir))


def label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find codes with multiple labels and flag the label a load keeps."""
    return first_record.conflicting_labels(inputs.feed(spark, data_dir))


def frozen_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count later records that conflict with the first for a patient, facility or vaccine."""
    return first_record.count_attribute_conflicts(inputs.feed(spark, data_dir))


def facility_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each facility's attributes, with the record range it covers."""
    return first_record.build_version_history(inputs.feed(spark, data_dir))


def manufacturer_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vaccine's dose share by manufacturer. The warehouse keeps one per vaccine."""
    return first_record.count_doses_by_manufacturer(inputs.feed(spark, data_dir))


def refresh_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the doses that a full refresh from the feed would add, remove or change."""
    feed = inputs.feed(spark, data_dir)
    warehouse = inputs.warehouse(spark, data_dir)
    return first_record.preview_refresh_changes(feed, warehouse)


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the keys and JSON types returned by the API with the 51 declared fields."""
    return service.profile_json_keys(inputs.pages(spark, data_dir))


def page_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each page's overlap with earlier pages."""
    return service.overlap(inputs.pages(spark, data_dir))


def stranded_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the runs with valid pages that cannot be extracted, and the page blocking each run."""
    return service.count_unextracted_pages(inputs.pages(spark, data_dir))


def municipality_homonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find municipalities that the reports merge because they share a name."""
    return counted.namesakes(inputs.warehouse(spark, data_dir))


def municipality_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spelling variants the reports count separately, and the doses a filter on each misses."""
    return counted.spellings(inputs.warehouse(spark, data_dir))


def report_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile report totals by counting the doses each report drops, by cause."""
    return counted.attrition(inputs.warehouse(spark, data_dir))


def double_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find shots registered under multiple documents, which every report counts more than once."""
    return counted.find_duplicate_shots(inputs.warehouse(spark, data_dir))
