"""Entry points that run each model on a dataset directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from freightmart.models import anomalies, exceptions, forecast, segments, tariffs
from freightmart.sources.dataset import read_table, read_tables
from freightmart.sources.scratch import with_scratch_scope

_STAR_TABLES = ("fact_shipment", "dim_warehouse", "dim_carrier")


@with_scratch_scope
def fit_carrier_tariffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each carrier's base fee and rates per kilogram and kilometre from the shipment feed."""
    return tariffs.fit_tariffs(read_table(spark, data_dir, "shipment_feed"))


@with_scratch_scope
def predict_shipment_exceptions(
    spark: SparkSession, data_dir: str, first_scored_day: date = date(2026, 4, 1)
) -> DataFrame:
    """Predict exception probabilities for shipments on or after ``first_scored_day``, training on earlier ones."""
    return exceptions.predict_exceptions(
        *read_tables(spark, data_dir, *_STAR_TABLES), first_scored_day
    )


@with_scratch_scope
def forecast_warehouse_volume(
    spark: SparkSession, data_dir: str, cutoff_date: date = date(2026, 6, 2)
) -> DataFrame:
    """Return each warehouse's forecast and actual shipments for the four weeks after the cutoff."""
    return forecast.forecast_volume(
        *read_tables(spark, data_dir, "fact_shipment", "dim_warehouse"), cutoff_date
    )


@with_scratch_scope
def segment_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's volume, parcel weight and exception rate, and assign one of five segments."""
    return segments.segment_customers(read_table(spark, data_dir, "fact_shipment"))


@with_scratch_scope
def detect_shipment_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all shipment facts for cost, weight and route anomalies, sorted by descending score."""
    return anomalies.score_anomalies(*read_tables(spark, data_dir, *_STAR_TABLES))
