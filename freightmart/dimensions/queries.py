"""Entry points that run the dimension jobs on a dataset directory. Writes go to a working copy."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from freightmart.dimensions import jobs, lookups
from freightmart.dimensions.kinds import CARRIER, WAREHOUSE
from freightmart.dimensions.versions import audit_history
from freightmart.functions.cells import nullify_missing_values
from freightmart.schemas import FEED_ORDER
from freightmart.settings import Calendar
from freightmart.sources.dataset import read_table, read_tables
from freightmart.sources.scratch import with_scratch_scope
from freightmart.sources.star_schema import create_working_copy

INITIAL_CALENDAR = Calendar(date(2026, 7, 1), date(2026, 7, 31))


@with_scratch_scope
def load_dim_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the currency dimension from the exchange rate quotes and stored facts."""
    star = create_working_copy(spark, data_dir, "fact_shipment")
    jobs.load_dim_currency(star, read_table(spark, data_dir, "exchange_rates"))
    return star["dim_currency"].read()


@with_scratch_scope
def extend_dim_date(
    spark: SparkSession,
    data_dir: str,
    initial_calendar: Calendar = INITIAL_CALENDAR,
    pad_initial_names: bool = True,
) -> DataFrame:
    """Return the date dimension after seeding it with an initial calendar and extending it to cover all facts."""
    star = create_working_copy(spark, data_dir, "fact_shipment")
    jobs.load_dim_date(star, initial_calendar, pad_initial_names)
    jobs.extend_dim_date(star)
    return star["dim_date"].read()


@with_scratch_scope
def lookup_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the warehouse and carrier surrogate keys that a load would assign to each feed row."""
    feed, warehouses, carriers = read_tables(
        spark, data_dir, "shipment_feed", "dim_warehouse", "dim_carrier"
    )
    keyed_feed = lookups.lookup_keys(nullify_missing_values(feed), warehouses, carriers)
    return keyed_feed.select(
        *FEED_ORDER, "warehouse", "warehouse_key", "carrier", "carrier_key"
    )


@with_scratch_scope
def rekey_facts_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct stale dimension keys in the stored facts and return the old and new keys of updated rows."""
    return jobs.rekey_facts(
        create_working_copy(
            spark, data_dir, "fact_shipment", "dim_warehouse", "dim_carrier"
        )
    )


@with_scratch_scope
def audit_dimension_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit both dimensions for gaps, overlaps, incorrect flags and name collisions, with fact usage per version."""
    facts, warehouses, carriers = read_tables(
        spark, data_dir, "fact_shipment", "dim_warehouse", "dim_carrier"
    )
    return audit_history(carriers, facts, CARRIER).unionByName(
        audit_history(warehouses, facts, WAREHOUSE)
    )
