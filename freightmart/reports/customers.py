"""Reports on customers."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    when,
    xxhash64,
    zeroifnull,
)

from freightmart.dimensions.kinds import WAREHOUSE
from freightmart.dimensions.lookups import star_join
from freightmart.functions.cells import nullify_missing_values
from freightmart.functions.dates import month_start
from freightmart.functions.ratios import ratio
from freightmart.operators.numbering import with_running_total
from freightmart.reports.totals import MONEY_TOTAL_TYPE, filter_dated_facts

# 2**15 registers give a standard error of about 0.6 percent.
_HLL_LG_CONFIG_K = 15


def rank_customers_by_spend(facts: DataFrame) -> DataFrame:
    """Rank all customers by USD spend, with the running total and its share of total spend."""
    customer_facts = facts.filter(col("customer_id").isNotNull())
    spend = zeroifnull(F.sum("freight_cost_usd")).cast(MONEY_TOTAL_TYPE)
    totals = customer_facts.groupBy("customer_id").agg(
        count("*").alias("total_shipments"), spend.alias("spend_usd")
    )
    ranked = with_running_total(
        totals,
        [desc("spend_usd"), "customer_id"],
        "spend_usd",
        number="spend_rank",
        total="running_spend_usd",
    )
    running_spend = col("running_spend_usd")
    total_spend = ranked.agg(F.sum("spend_usd")).scalar()
    return ranked.withColumns(
        {
            "running_spend_usd": running_spend.cast(MONEY_TOTAL_TYPE),
            "running_share": ratio(running_spend, total_spend),
        }
    )


def build_customer_sketches(facts: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Count shipments and build a HyperLogLog ``sketch`` of customer ids per warehouse and month.

    ``hll_sketch_estimate(hll_union_agg(sketch))`` estimates the distinct customers in any subset of these rows.
    """
    # Hash the id first because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("customer_id"), _HLL_LG_CONFIG_K)
    return (
        star_join(
            filter_dated_facts(facts).filter(col("customer_id").isNotNull()),
            warehouses,
            WAREHOUSE,
        )
        .groupBy("warehouse_id", month_start().alias("month"))
        .agg(count("*").alias("total_shipments"), sketch.alias("sketch"))
    )


def estimate_distinct_customers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers per warehouse and month, per warehouse, and overall."""
    level = when(grouping("warehouse_id") == 1, "total").when(
        grouping("month") == 1, "warehouse"
    )
    return (
        sketches.rollup("warehouse_id", "month")
        .agg(
            level.otherwise("month").alias("rollup_level"),
            F.sum("total_shipments").alias("total_shipments"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_customers"),
        )
        .select(
            "rollup_level",
            "warehouse_id",
            "month",
            "total_shipments",
            "approx_customers",
        )
    )


def find_frequent_customers(
    feed: DataFrame, min_share: float = 0.01, tolerance: float = 0.001
) -> DataFrame:
    """Find customers with at least ``min_share`` of the feed's rows, using a frequent-items sketch.

    No customer below ``min_share - tolerance`` is returned, and the count error is less than ``tolerance``
    times the total row count. The feed is scanned once, and only one sketch per task is shuffled.
    """
    # A sketch tracking n items has an error below 4 / n of the row count; this keeps it under half the tolerance.
    max_items_tracked = math.ceil(8 / tolerance)
    top_k = math.ceil(1 / (min_share - tolerance))
    return (
        nullify_missing_values(feed, ["customer_id"])
        .filter(col("customer_id").isNotNull())
        .agg(
            expr(f"approx_top_k(customer_id, {top_k}, {max_items_tracked})").alias(
                "commonest"
            ),
            count("*").alias("total_rows"),
        )
        .select(inline("commonest").alias("customer_id", "approx_rows"), "total_rows")
        .filter(col("approx_rows") >= col("total_rows") * (min_share - tolerance / 2))
    )
