"""The four row-level data quality rules, in the order in which they are applied.

1. Deduplicate by ``shipment_id`` within each file, keeping the first row even if only a later one is valid.
   Null ids are treated as equal.
2. ``customer_id`` must not be null.
3. ``weight_kg`` must be a non-negative number, before any rounding.
4. The warehouse and carrier names must each exactly match some version in their dimension table.

Each rule is a separate filter and expects missing values to be normalized to null. ``filter_valid_rows``
chains them, while ``tag_verdicts`` keeps all rows and labels each with the first rule it fails.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    min_by,
    when,
)

from freightmart.dimensions.lookups import lookup_keys
from freightmart.functions.cells import parse_decimal, nullify_missing_values
from freightmart.operators.groups import first_per_group, mark_repeats
from freightmart.operators.key_filter import find_duplicate_candidates
from freightmart.operators.notes import ROW_ID, attach_annotations, with_row_ids
from freightmart.schemas import ROW_COUNTS
from freightmart.sources.scratch import stage

DUPLICATE = "duplicate"
MISSING_CUSTOMER = "missing_customer"
BAD_WEIGHT = "bad_weight"
UNKNOWN_MASTER = "unknown_master"
CLEAN = "clean"

DEDUP_KEY = ("source_file", "shipment_id")


def has_customer() -> Column:
    return col("customer_id").isNotNull()


def has_valid_weight() -> Column:
    return coalesce(parse_decimal("weight_kg") >= 0, lit(False))


def has_known_masters() -> Column:
    return col("warehouse_key").isNotNull() & col("carrier_key").isNotNull()


def remove_duplicate_shipments(rows: DataFrame) -> DataFrame:
    return first_per_group(rows, DEDUP_KEY, ["line_no"])


def remove_missing_customer(rows: DataFrame) -> DataFrame:
    return rows.filter(has_customer())


def remove_negative_weight(rows: DataFrame) -> DataFrame:
    """Drop rows whose weight is negative, null or unparseable."""
    return rows.filter(has_valid_weight())


def validate_master_data(
    rows: DataFrame, warehouses: DataFrame, carriers: DataFrame
) -> DataFrame:
    """Keep rows that match both the warehouse and carrier dimensions, and add their surrogate keys."""
    return lookup_keys(rows, warehouses, carriers).filter(has_known_masters())


def filter_valid_rows(
    feed: DataFrame, warehouses: DataFrame, carriers: DataFrame
) -> DataFrame:
    """Return the feed rows that pass all four rules, with missing values as null and surrogate keys added."""
    return (
        nullify_missing_values(feed)
        .transform(remove_duplicate_shipments)
        .transform(remove_missing_customer)
        .transform(remove_negative_weight)
        .transform(validate_master_data, warehouses, carriers)
    )


def tag_row_level_verdicts(
    feed: DataFrame, warehouses: DataFrame, carriers: DataFrame
) -> DataFrame:
    """Add surrogate keys and a ``verdict`` based on every rule except deduplication."""
    verdict = (
        when(~has_customer(), MISSING_CUSTOMER)
        .when(~has_valid_weight(), BAD_WEIGHT)
        .when(~has_known_masters(), UNKNOWN_MASTER)
        .otherwise(CLEAN)
    )
    return lookup_keys(nullify_missing_values(feed), warehouses, carriers).withColumn(
        "verdict", verdict
    )


def tag_verdicts(
    feed: DataFrame, warehouses: DataFrame, carriers: DataFrame
) -> DataFrame:
    """Add surrogate keys, a ``verdict`` based on all four rules, and the ``first_line_no`` per file and id."""
    return tag_duplicates(
        stage(with_row_ids(tag_row_level_verdicts(feed, warehouses, carriers)))
    ).drop(ROW_ID)


def tag_duplicates(rows: DataFrame) -> DataFrame:
    """Add ``first_line_no`` and override the ``verdict`` of duplicates. ``rows`` must be staged with row ids."""
    first_line_no = col("first_line_no")
    candidates = find_duplicate_candidates(
        rows.select(*DEDUP_KEY, "line_no", ROW_ID), DEDUP_KEY
    )
    rows = attach_annotations(
        rows,
        _with_first_line_no(candidates).filter(col("line_no") > first_line_no),
        "first_line_no",
    )
    verdict = when(first_line_no.isNotNull(), DUPLICATE).otherwise(col("verdict"))
    return rows.withColumns(
        {"verdict": verdict, "first_line_no": coalesce(first_line_no, "line_no")}
    )


def filter_unknown_master_rows(
    feed: DataFrame, warehouses: DataFrame, carriers: DataFrame
) -> DataFrame:
    """Return rows that fail only the master data rule. Only this small subset is joined to the duplicate ids."""
    rows = _with_first_line_no(tag_row_level_verdicts(feed, warehouses, carriers))
    return rows.filter(
        (col("verdict") == UNKNOWN_MASTER) & (col("line_no") == col("first_line_no"))
    )


def deduplicate_verdicts(
    feed: DataFrame, warehouses: DataFrame, carriers: DataFrame
) -> DataFrame:
    """Return the row count (``copies``) and first ``verdict`` per file and shipment id. Supports streaming."""
    return (
        tag_row_level_verdicts(feed, warehouses, carriers)
        .groupBy(*DEDUP_KEY)
        .agg(count("*").alias("copies"), min_by("verdict", "line_no").alias("verdict"))
    )


def count_verdicts(rows: DataFrame, rows_read: Column) -> DataFrame:
    """Compute audit counts per ``source_file``. Rows not loaded, quarantined or rejected are duplicates."""
    verdict = col("verdict")
    counts = rows.groupBy("source_file").agg(
        rows_read.alias("rows_read"),
        count_if(verdict == CLEAN).alias("rows_loaded"),
        count_if(verdict == UNKNOWN_MASTER).alias("rows_quarantined"),
        count_if(~verdict.isin(CLEAN, UNKNOWN_MASTER, DUPLICATE)).alias(
            "rows_rejected"
        ),
    )
    return counts.withColumn(
        "rows_autocorrected",
        expr("rows_read - rows_loaded - rows_quarantined - rows_rejected"),
    )


def fill_missing_file_counts(counts: DataFrame, files: DataFrame) -> DataFrame:
    """Return counts per ``source_file`` for exactly the given files, with zeros for files that have no rows."""
    return (
        files.select(col("file_name").alias("source_file"))
        .join(counts, "source_file", "left")
        .fillna(0)
    )


def dq_summary(
    feed: DataFrame, files: DataFrame, warehouses: DataFrame, carriers: DataFrame
) -> DataFrame:
    """Compute the audit counts a load would record for each file, in a single pass over the feed."""
    counts = count_verdicts(
        deduplicate_verdicts(feed, warehouses, carriers), F.sum("copies")
    )
    return fill_missing_file_counts(counts, files).select("source_file", *ROW_COUNTS)


def _with_first_line_no(rows: DataFrame) -> DataFrame:
    marked = mark_repeats(
        rows, DEDUP_KEY, F.min("line_no").alias("first_line_no"), spread_by=["line_no"]
    )
    return marked.withColumn("first_line_no", coalesce("first_line_no", "line_no"))
