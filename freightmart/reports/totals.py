"""Measures shared by the fact table reports.

Reports pre-aggregate the facts by their surrogate keys before joining the dimensions. The join and all
downstream steps then process only a few rows per key, even when a warehouse or carrier is heavily skewed.
"""

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from freightmart.functions.ratios import share_percentage

MONEY_TOTAL_TYPE = "decimal(22,2)"


def aggregate_facts(facts: DataFrame, *group_keys: str | Column) -> DataFrame:
    """Aggregate shipments, exceptions and USD cost per group. The cost is null if all its inputs are null.

    ``facts`` may already be aggregated at a finer grain, so that several reports can share one scan.
    """
    if "total_shipments" in facts.columns:
        return roll_up_totals(facts.groupBy(*group_keys))
    return facts.groupBy(*group_keys).agg(
        count("*").alias("total_shipments"),
        count_if("exception_flag").alias("exception_count"),
        F.sum("freight_cost_usd").alias("total_freight_cost_usd"),
    )


def roll_up_totals(grouped: GroupedData, *extra_aggs: Column) -> DataFrame:
    """Re-aggregate fact totals to a coarser grain."""
    return grouped.agg(
        F.sum("total_shipments").alias("total_shipments"),
        F.sum("exception_count").alias("exception_count"),
        F.sum("total_freight_cost_usd")
        .cast(MONEY_TOTAL_TYPE)
        .alias("total_freight_cost_usd"),
        *extra_aggs,
    )


def exception_rate() -> Column:
    return share_percentage(col("exception_count"), col("total_shipments")).alias(
        "exception_rate_percentage"
    )


def filter_dated_facts(facts: DataFrame) -> DataFrame:
    return facts.filter(col("date_key").isNotNull())
