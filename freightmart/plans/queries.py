"""Run the batch jobs against a dataset directory. Output goes to scratch storage; the dataset is not modified."""

import math
import uuid
from contextlib import nullcontext
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from freightmart.functions.cells import nullify_missing_values
from freightmart.plans import corrections, exchange, maintenance, rehearsal
from freightmart.plans.assessment import get_loadable_rows
from freightmart.plans.backfill import backfill_facts
from freightmart.plans.defects import inject_defects
from freightmart.plans.tolerant_load import run_tolerant_load
from freightmart.quality.files import split_headers
from freightmart.schemas import FEED_ORDER
from freightmart.settings import DEFAULT_CALENDAR, DEFAULT_RUN_TIME
from freightmart.sources.dataset import read_table, read_tables
from freightmart.sources.scratch import new_scratch_path, stage, with_scratch_scope
from freightmart.sources.star_schema import create_working_copy

_DIMENSIONS = ("dim_warehouse", "dim_carrier")
_STORED_TABLES = (
    "fact_shipment",
    *_DIMENSIONS,
    "processed_files",
    "dq_run_summary",
    "shipment_quarantine",
)


@with_scratch_scope
def load_skipping_bad_rows(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Run a load that skips invalid rows instead of failing, and return the outcome of every pending row."""
    star = create_working_copy(
        spark, data_dir, "fact_shipment", "processed_files", *_DIMENSIONS
    )
    return run_tolerant_load(
        *_read_headers_and_feed(spark, data_dir), star, run_time
    ).select(*FEED_ORDER, "shipment_id", "outcome")


@with_scratch_scope
def upsert_shipment_corrections(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Upsert the latest valid row for each shipment and return the resulting fact table."""
    star = create_working_copy(
        spark, data_dir, "fact_shipment", "processed_files", *_DIMENSIONS
    )
    return corrections.upsert_corrections(
        *_read_headers_and_feed(spark, data_dir), star, run_time
    ).select(
        "shipment_id",
        "merge_action",
        "date_key",
        "customer_id",
        "weight_kg",
        "currency_code",
        "freight_cost_usd",
        "exception_flag",
        "source_file",
    )


@with_scratch_scope
def reload_resent_files(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Replace the facts of files resent under an already processed name, and return the changes."""
    star = create_working_copy(
        spark, data_dir, "fact_shipment", "processed_files", *_DIMENSIONS
    )
    return corrections.reload_files(
        *_read_headers_and_feed(spark, data_dir), star, run_time
    )


@with_scratch_scope
def migrate_star_to_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the star schema to catalog tables and return catalog and Parquet row counts with control totals."""
    sources = {name: read_table(spark, data_dir, name) for name in _STORED_TABLES}
    star = maintenance.migrate_to_catalog(
        sources, f"freight_{uuid.uuid4().hex}", new_scratch_path(spark, "star")
    )
    return maintenance.build_table_inventory(star, sources)


@with_scratch_scope
def roll_back_loads(
    spark: SparkSession, data_dir: str, since: datetime = datetime(2026, 6, 1)
) -> DataFrame:
    """Roll back all loads at or after ``since`` and return a summary for each processed file."""
    star = create_working_copy(
        spark,
        data_dir,
        "processed_files",
        "fact_shipment",
        "dq_run_summary",
        "shipment_quarantine",
    )
    return maintenance.roll_back_loads(star, since)


@with_scratch_scope
def export_daily_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export daily feed files and master data as CSV, and return row and character counts per file."""
    folder = new_scratch_path(spark, "export")
    exchange.export_feed(
        *read_tables(
            spark, data_dir, "shipment_feed", "carrier_master", "warehouse_master"
        ),
        folder,
    )
    return exchange.measure_export(spark, folder)


@with_scratch_scope
def generate_test_feed(
    spark: SparkSession, data_dir: str, days: int = 15, seed: int = 0
) -> DataFrame:
    """Generate a synthetic feed with the real feed's size, names and cities, write it as daily files and return it."""
    feed, warehouses, carriers = read_tables(
        spark, data_dir, "shipment_feed", *_DIMENSIONS
    )
    shipments = rehearsal.generate_shipments(
        warehouses,
        carriers,
        nullify_missing_values(feed).select("destination_city"),
        days=days,
        rows_per_day=math.ceil(feed.count() / days),
        seed=seed,
    )
    rehearsal.write_daily_files(shipments, new_scratch_path(spark, "generated"))
    return shipments.drop("number")


@with_scratch_scope
def inject_feed_defects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inject the five standard defects into a copy of the feed, write it to files and return its rows."""
    corrupted_feed = inject_defects(
        read_table(spark, data_dir, "shipment_feed"), new_scratch_path(spark, "damaged")
    )
    return corrupted_feed.select(
        "source_file",
        "row_no",
        "shipment_id",
        "customer_id",
        "status",
        "currency_code",
        "exception_flag",
        col("dropped_column").eqNullSafe("customer_id").alias("customer_dropped"),
    )


def _read_headers_and_feed(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    landing_files, feed = read_tables(spark, data_dir, "landing_files", "shipment_feed")
    return split_headers(landing_files), feed
