"""Entry points that run the data quality jobs on a dataset directory. All writes go to scratch space."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from freightmart.feed import filter_by_source_files
from freightmart.functions.cells import nullify_missing_values
from freightmart.quality import (
    constraints,
    files,
    jobs,
    matching,
    monitoring,
    profiling,
    rules,
)
from freightmart.schemas import FEED_ORDER
from freightmart.settings import (
    REQUIRED_COLUMNS,
    SHIPMENT_FILE_PREFIX,
    DEFAULT_RUN_TIME,
)
from freightmart.sources.dataset import read_table, read_tables
from freightmart.sources.scratch import new_scratch_path, stage, with_scratch_scope
from freightmart.sources.star_schema import create_working_copy


@with_scratch_scope
def discover_pending_files(
    spark: SparkSession, data_dir: str, prefix: str = SHIPMENT_FILE_PREFIX
) -> DataFrame:
    """Return the shipment files not yet in the ledger, numbered in load order."""
    return files.build_load_queue(
        *read_tables(spark, data_dir, "landing_files", "processed_files"), prefix
    )


@with_scratch_scope
def check_required_columns(
    spark: SparkSession, data_dir: str, required: Sequence[str] = REQUIRED_COLUMNS
) -> DataFrame:
    """Report the required columns missing from each shipment file."""
    headers = files.split_headers(
        files.discover_files(read_table(spark, data_dir, "landing_files"))
    )
    checked = files.check_required_columns(headers, required)
    return checked.select(
        "file_name", "missing_columns", "missing_count", "is_accepted"
    )


@with_scratch_scope
def header_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each distinct file header and how it differs from the standard schema."""
    return files.summarize_header_drift(
        *read_tables(spark, data_dir, "landing_files", "shipment_feed")
    )


@with_scratch_scope
def remove_duplicate_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the feed, keeping the first row per file and shipment."""
    return rules.remove_duplicate_shipments(_read_normalized_feed(spark, data_dir))


@with_scratch_scope
def remove_missing_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed rows that have a customer ID."""
    return rules.remove_missing_customer(_read_normalized_feed(spark, data_dir))


@with_scratch_scope
def remove_negative_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed rows with a numeric, non-negative weight."""
    return rules.remove_negative_weight(_read_normalized_feed(spark, data_dir))


@with_scratch_scope
def validate_master_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed rows whose warehouse and carrier are known, with their dimension keys."""
    return rules.validate_master_data(
        _read_normalized_feed(spark, data_dir), *_read_dimensions(spark, data_dir)
    )


@with_scratch_scope
def tag_row_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the rows of accepted files into clean and removed, and return each row's verdict."""
    feed = filter_by_source_files(
        read_table(spark, data_dir, "shipment_feed"),
        _read_accepted_files(spark, data_dir),
    )
    tagged = jobs.split_feed(
        feed, *_read_dimensions(spark, data_dir), new_scratch_path(spark, "verdicts")
    )
    return tagged.select(*FEED_ORDER, "shipment_id", "verdict", "first_line_no")


@with_scratch_scope
def dq_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audit counts that a load would record for each accepted file."""
    feed = read_table(spark, data_dir, "shipment_feed")
    return rules.dq_summary(
        feed, _read_accepted_files(spark, data_dir), *_read_dimensions(spark, data_dir)
    )


@with_scratch_scope
def quarantine_unknown_masters(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Quarantine and return the rows of pending files that have an unknown warehouse or carrier."""
    feed, ledger = read_tables(spark, data_dir, "shipment_feed", "processed_files")
    pending = files.skip_processed(_read_accepted_files(spark, data_dir), ledger)
    unmatched = stage(
        rules.filter_unknown_master_rows(
            filter_by_source_files(feed, pending), *_read_dimensions(spark, data_dir)
        )
    )
    return jobs.store_quarantine(
        create_working_copy(spark, data_dir), unmatched, pending, run_time
    )


@with_scratch_scope
def replay_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recheck each quarantined shipment against the latest master data and return the outcome."""
    star = create_working_copy(
        spark, data_dir, "shipment_quarantine", "dim_warehouse", "dim_carrier"
    )
    masters = read_tables(spark, data_dir, "warehouse_master", "carrier_master")
    return jobs.replay_quarantine(star, *masters, new_scratch_path(spark, "released"))


@with_scratch_scope
def suggest_master_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the closest known name for each unknown warehouse or carrier name in the feed."""
    return matching.suggest_matches(
        read_table(spark, data_dir, "shipment_feed"), *_read_dimensions(spark, data_dir)
    )


@with_scratch_scope
def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find warehouse, carrier and date keys in the fact table that have no matching dimension row."""
    return constraints.check_foreign_keys(
        read_table(spark, data_dir, "fact_shipment"), *_read_dimensions(spark, data_dir)
    )


@with_scratch_scope
def profile_feed_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each feed column: missing values, cardinality, maximum length and most frequent value."""
    return profiling.profile_columns(read_table(spark, data_dir, "shipment_feed"))


@with_scratch_scope
def count_silent_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the currency and exception flag corrections that a load applies to each accepted file."""
    feed = read_table(spark, data_dir, "shipment_feed")
    return profiling.count_silent_repairs(feed, _read_accepted_files(spark, data_dir))


@with_scratch_scope
def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate shipments and whether keeping the first row discards conflicting or valid data."""
    return profiling.find_duplicate_conflicts(
        read_table(spark, data_dir, "shipment_feed")
    )


@with_scratch_scope
def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how long each day's shipments take to arrive in an accepted file."""
    return profiling.summarize_late_arrivals(
        read_table(spark, data_dir, "shipment_feed"),
        _read_accepted_files(spark, data_dir),
    )


@with_scratch_scope
def reconcile_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the ledger, audit and fact row counts for each file."""
    tables = read_tables(
        spark, data_dir, "processed_files", "dq_run_summary", "fact_shipment"
    )
    return monitoring.reconcile_ledger(*tables)


@with_scratch_scope
def dq_rate_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each load's bad row rate with the baseline from the preceding four weeks."""
    return monitoring.dq_rate_alerts(read_table(spark, data_dir, "dq_run_summary"))


def _read_normalized_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return nullify_missing_values(read_table(spark, data_dir, "shipment_feed"))


def _read_accepted_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return files.get_accepted_files(
        files.split_headers(read_table(spark, data_dir, "landing_files"))
    )


def _read_dimensions(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "dim_warehouse", "dim_carrier")
