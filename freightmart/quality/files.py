"""File-level rules: file discovery and header validation.

A *listing* has one row per ``file_name``. A *headers* DataFrame is a listing with a ``columns`` array.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_intersect,
    array_join,
    coalesce,
    col,
    count,
    lit,
    size,
    sort_array,
    split,
)

from freightmart.facts import load_batch_id
from freightmart.functions.text import string_array_literal
from freightmart.operators.numbering import with_row_number
from freightmart.schemas import STANDARD_CELLS
from freightmart.settings import (
    REQUIRED_COLUMNS,
    SHIPMENT_FILE_PREFIX,
    DEFAULT_LOAD_SETTINGS,
    LoadSettings,
)


def is_shipment_file(prefix: str = SHIPMENT_FILE_PREFIX) -> Column:
    """Return whether ``file_name`` matches ``<prefix>*.csv`` (case-sensitive)."""
    return col("file_name").startswith(prefix) & col("file_name").endswith(".csv")


def discover_files(listing: DataFrame, prefix: str = SHIPMENT_FILE_PREFIX) -> DataFrame:
    """Filter a listing to shipment files."""
    return listing.filter(is_shipment_file(prefix))


def skip_processed(listing: DataFrame, ledger: DataFrame) -> DataFrame:
    """Exclude files already in the ledger. Matching is by name only, so modified files are not reloaded."""
    return listing.join(ledger, "file_name", "left_anti")


def get_pending_files(
    listing: DataFrame, ledger: DataFrame, prefix: str = SHIPMENT_FILE_PREFIX
) -> DataFrame:
    """Return the shipment files that have not been processed yet."""
    return skip_processed(discover_files(listing, prefix), ledger)


def build_load_queue(
    listing: DataFrame, ledger: DataFrame, prefix: str = SHIPMENT_FILE_PREFIX
) -> DataFrame:
    """Return the pending files with their batch ID and load order (by file name)."""
    pending = with_row_number(
        get_pending_files(listing, ledger, prefix), ["file_name"], "load_order"
    )
    return pending.select(
        "file_name",
        "load_order",
        load_batch_id("file_name").alias("load_batch_id"),
        "arrived_at",
    )


def split_headers(landing_files: DataFrame) -> DataFrame:
    """Split the comma-separated ``header`` into ``columns``. A null header (empty file) gives an empty array."""
    return landing_files.withColumn(
        "columns", coalesce(split("header", ","), string_array_literal([]))
    )


def check_required_columns(
    headers: DataFrame, required: Sequence[str] = REQUIRED_COLUMNS
) -> DataFrame:
    """Add each file's missing required columns, in ``required`` order. Any missing column rejects the file."""
    missing = array_except(string_array_literal(required), "columns")
    return headers.withColumns(
        {
            "missing_columns": array_join(missing, ","),
            "missing_count": size(missing),
            "is_accepted": size(missing) == 0,
        }
    )


def get_accepted_files(
    headers: DataFrame, settings: LoadSettings = DEFAULT_LOAD_SETTINGS
) -> DataFrame:
    """Return the shipment files that have all required columns."""
    checked = check_required_columns(
        discover_files(headers, settings.file_prefix), settings.required_columns
    )
    return checked.filter("is_accepted").select(*headers.columns)


def summarize_header_drift(landing_files: DataFrame, feed: DataFrame) -> DataFrame:
    """Summarize each distinct shipment file header: volume, first and last arrival, and drift from the standard."""
    row_counts = feed.groupBy(col("source_file").alias("file_name")).agg(
        count("*").alias("rows")
    )
    header_stats = (
        discover_files(landing_files)
        .join(row_counts, "file_name", "left")
        .groupBy("header")
        .agg(
            count("*").alias("file_count"),
            coalesce(F.sum("rows"), lit(0)).alias("row_count"),
            F.min("arrived_at").alias("first_seen"),
            F.max("arrived_at").alias("last_seen"),
        )
    )
    columns = col("columns")
    standard = string_array_literal(STANDARD_CELLS)
    drift_columns = {
        "added_columns": array_join(sort_array(array_except(columns, standard)), ","),
        "dropped_columns": array_join(sort_array(array_except(standard, columns)), ","),
        # array_intersect preserves the order of its first argument.
        "is_reordered": array_intersect(columns, standard)
        != array_intersect(standard, columns),
    }
    return split_headers(header_stats).withColumns(drift_columns).drop("columns")
