"""Entry points that run the billing jobs on a dataset directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from freightmart.billing import audits
from freightmart.billing.pricing import price_rows
from freightmart.functions.cells import nullify_missing_values
from freightmart.schemas import FEED_ORDER
from freightmart.settings import DEFAULT_PRICING, Pricing
from freightmart.sources.dataset import read_table, read_tables
from freightmart.sources.scratch import with_scratch_scope


@with_scratch_scope
def price_shipments(
    spark: SparkSession, data_dir: str, pricing: Pricing = DEFAULT_PRICING
) -> DataFrame:
    """Return each feed row's currency, exchange rate, fallback flag, and local, surcharged and USD costs."""
    feed = nullify_missing_values(read_table(spark, data_dir, "shipment_feed"))
    return price_rows(feed, pricing).select(
        *FEED_ORDER,
        col("currency").alias("currency_code"),
        col("exchange_rate").cast("decimal(18,6)"),
        "used_fallback",
        "freight_cost_local",
        "surcharged_cost",
        "freight_cost_usd",
    )


@with_scratch_scope
def audit_usd_pricing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored facts whose USD cost violates the pricing rule."""
    return audits.audit_usd_pricing(read_table(spark, data_dir, "fact_shipment"))


@with_scratch_scope
def reprice_at_daily_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored facts repriced at daily exchange rates instead of the fixed rates."""
    return audits.reprice_at_daily_rates(
        *read_tables(spark, data_dir, "fact_shipment", "exchange_rates")
    )


@with_scratch_scope
def freight_tariff_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return shipments billed more than 25% above or below the list price."""
    return audits.freight_tariff_audit(read_table(spark, data_dir, "shipment_feed"))


@with_scratch_scope
def suspected_double_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored shipments that duplicate an earlier booking under a new id within three days."""
    return audits.suspected_double_billing(read_table(spark, data_dir, "fact_shipment"))
