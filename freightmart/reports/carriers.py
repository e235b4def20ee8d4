"""Reports on carriers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    percentile_approx,
    row_number,
    unix_date,
    when,
)

from freightmart.dimensions.kinds import CARRIER, WAREHOUSE
from freightmart.dimensions.lookups import remap_keys_as_of, star_join
from freightmart.functions.dates import month_start
from freightmart.functions.ratios import ratio, share_percentage
from freightmart.operators.quantiles import exact_percentile, with_cumulative_counts
from freightmart.reports.totals import (
    roll_up_totals,
    filter_dated_facts,
    exception_rate,
    aggregate_facts,
)
from freightmart.sources.scratch import stage

# This bucket width limits each bucket to 100,000 distinct cost values.
_COST_BUCKET_USD = 1000


def tier_monthly_cost(facts: DataFrame, carriers: DataFrame) -> DataFrame:
    """Compute monthly totals by the carrier's service tier as of the shipment date (null if it had no tier)."""
    daily_totals = remap_keys_as_of(
        aggregate_facts(facts, "carrier_key", "date_key"), carriers, CARRIER
    )
    return roll_up_totals(
        daily_totals.groupBy("service_tier", month_start().alias("month"))
    )


def scorecard(facts: DataFrame, carriers: DataFrame) -> DataFrame:
    """Compute exact volume, exception, customer and cost metrics per carrier and month, across renames."""
    group_keys = ["carrier_id", "month"]
    shipments = star_join(filter_dated_facts(facts), carriers, CARRIER).withColumn(
        "month", month_start()
    )
    cost = col("freight_cost_usd")
    weight = col("weight_kg")
    has_cost_and_weight = cost.isNotNull() & (weight > 0)
    totals_by_cost = stage(
        shipments.groupBy(*group_keys, cost).agg(
            count("*").alias("count"),
            count_if("exception_flag").alias("exceptions"),
            F.sum(when(has_cost_and_weight, cost)).alias("weighed_usd"),
            F.sum(when(has_cost_and_weight, weight)).alias("weighed_kg"),
        )
    )
    totals = totals_by_cost.groupBy(*group_keys).agg(
        F.sum("count").alias("total_shipments"),
        F.sum("exceptions").alias("exception_count"),
        ratio(F.sum("weighed_usd"), F.sum("weighed_kg")).alias("usd_per_kg"),
    )
    customer_counts = shipments.groupBy(*group_keys).agg(
        count_distinct("customer_id").alias("customers")
    )
    medians = (
        with_cumulative_counts(
            totals_by_cost.filter(cost.isNotNull()),
            group_keys,
            "freight_cost_usd",
            _COST_BUCKET_USD,
        )
        .groupBy(*group_keys)
        .agg(exact_percentile("freight_cost_usd", 50).alias("median_cost_usd"))
    )
    return (
        totals.join(customer_counts, group_keys)
        .join(medians, group_keys, "left")
        .select(
            *group_keys,
            "total_shipments",
            "customers",
            exception_rate(),
            "median_cost_usd",
            "usd_per_kg",
        )
    )


def rank_carriers_per_warehouse(
    facts: DataFrame, warehouses: DataFrame, carriers: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return the ``top_n`` carriers by volume per warehouse and month, with their share of its total shipments."""
    totals = _aggregate_by_warehouse_and_carrier(
        facts.withColumn("month", month_start()), warehouses, carriers, "month"
    )
    window = Window.partitionBy("warehouse_name", "month")
    shipment_count = col("total_shipments")
    return (
        roll_up_totals(totals.groupBy("warehouse_name", "month", "carrier_name"))
        .select(
            "warehouse_name",
            "month",
            row_number()
            .over(window.orderBy(shipment_count.desc(), "carrier_name"))
            .alias("carrier_rank"),
            "carrier_name",
            shipment_count,
            "total_freight_cost_usd",
            share_percentage(shipment_count, F.sum(shipment_count).over(window)).alias(
                "share_percentage"
            ),
        )
        .filter(col("carrier_rank") <= top_n)
    )


def rolling_exception_rate(
    facts: DataFrame, warehouses: DataFrame, carriers: DataFrame, window_days: int = 28
) -> DataFrame:
    """Compute the rolling exception rate per warehouse and carrier for each date with shipments.

    The window covers ``window_days`` calendar days, up to and including that date.
    """
    group_keys = ["warehouse_id", "carrier_id"]
    trailing_window = (
        Window.partitionBy(*group_keys)
        .orderBy(unix_date("date_key"))
        .rangeBetween(1 - window_days, 0)
    )
    rate = share_percentage(col("window_exceptions"), col("window_shipments"))
    return (
        roll_up_totals(
            _aggregate_by_warehouse_and_carrier(
                facts, warehouses, carriers, "date_key"
            ).groupBy(*group_keys, "date_key")
        )
        .select(
            *group_keys,
            "date_key",
            col("total_shipments").alias("day_shipments"),
            F.sum("total_shipments").over(trailing_window).alias("window_shipments"),
            F.sum("exception_count").over(trailing_window).alias("window_exceptions"),
        )
        .withColumn("exception_rate_percentage", rate)
    )


def approx_cost_percentiles(
    facts: DataFrame, carriers: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate the p50, p95 and p99 USD cost per carrier and service level.

    Each estimate is an observed cost whose rank is off by at most ``rank_error`` times the group size.
    """
    quantiles = {"p50_usd": 0.5, "p95_usd": 0.95, "p99_usd": 0.99}
    estimates = percentile_approx(
        "freight_cost_usd", list(quantiles.values()), round(1 / rank_error)
    )
    return (
        star_join(facts.filter(col("freight_cost_usd").isNotNull()), carriers, CARRIER)
        .groupBy("carrier_id", "service_level")
        .agg(
            count("*").alias("total_shipments"),
            *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
        )
    )


def _aggregate_by_warehouse_and_carrier(
    facts: DataFrame, warehouses: DataFrame, carriers: DataFrame, period_col: str
) -> DataFrame:
    totals = aggregate_facts(
        filter_dated_facts(facts), "warehouse_key", "carrier_key", period_col
    )
    return star_join(star_join(totals, warehouses, WAREHOUSE), carriers, CARRIER)
