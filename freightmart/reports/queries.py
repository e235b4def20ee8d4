"""Entry points that run each report against a dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from freightmart.reports import carriers, customers, lanes, orders, warehouses
from freightmart.sources.dataset import read_table, read_tables
from freightmart.sources.scratch import new_scratch_path, with_scratch_scope
from freightmart.sources.stored_table import write_table

_FACT_AND_WAREHOUSE_TABLES = ("fact_shipment", "dim_warehouse")
_FACT_AND_CARRIER_TABLES = ("fact_shipment", "dim_carrier")
_FACT_AND_DIMENSION_TABLES = ("fact_shipment", "dim_warehouse", "dim_carrier")


@with_scratch_scope
def region_cost_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate volume and cost by region, warehouse and month, with subtotals."""
    return warehouses.region_cost_rollup(
        *read_tables(spark, data_dir, *_FACT_AND_WAREHOUSE_TABLES)
    )


@with_scratch_scope
def warehouse_monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month and year-over-year volume growth per warehouse."""
    return warehouses.compute_monthly_growth(
        *read_tables(spark, data_dir, *_FACT_AND_WAREHOUSE_TABLES)
    )


@with_scratch_scope
def warehouse_silent_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of one or more days in each warehouse's shipment dates."""
    return warehouses.find_shipment_gaps(
        *read_tables(spark, data_dir, *_FACT_AND_WAREHOUSE_TABLES)
    )


@with_scratch_scope
def weekday_volume_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean volume per warehouse and day of week, for staff planning."""
    return warehouses.compute_weekday_profile(
        *read_tables(spark, data_dir, *_FACT_AND_WAREHOUSE_TABLES)
    )


@with_scratch_scope
def carrier_tier_monthly_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly totals by the carrier's service tier as of the shipment date."""
    return carriers.tier_monthly_cost(
        *read_tables(spark, data_dir, *_FACT_AND_CARRIER_TABLES)
    )


@with_scratch_scope
def carrier_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volume, exception, customer and cost metrics per carrier and month."""
    return carriers.scorecard(*read_tables(spark, data_dir, *_FACT_AND_CARRIER_TABLES))


@with_scratch_scope
def top_carriers_per_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three carriers by volume per warehouse and month."""
    return carriers.rank_carriers_per_warehouse(
        *read_tables(spark, data_dir, *_FACT_AND_DIMENSION_TABLES)
    )


@with_scratch_scope
def rolling_exception_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling 28-day exception rate per warehouse and carrier."""
    return carriers.rolling_exception_rate(
        *read_tables(spark, data_dir, *_FACT_AND_DIMENSION_TABLES)
    )


@with_scratch_scope
def approx_cost_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p95 and p99 USD cost per carrier and service level."""
    return carriers.approx_cost_percentiles(
        *read_tables(spark, data_dir, *_FACT_AND_CARRIER_TABLES)
    )


@with_scratch_scope
def customer_spend_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all customers by spend, with a running total."""
    return customers.rank_customers_by_spend(
        read_table(spark, data_dir, "fact_shipment")
    )


@with_scratch_scope
def approx_distinct_customers(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Estimate distinct customers at three rollup levels, writing sketches to ``location`` or scratch space."""
    sketches = customers.build_customer_sketches(
        *read_tables(spark, data_dir, *_FACT_AND_WAREHOUSE_TABLES)
    )
    return customers.estimate_distinct_customers(
        write_table(sketches, location or new_scratch_path(spark, "sketches"))
    )


@with_scratch_scope
def approx_heavy_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers with at least one percent of the feed's rows, using approximate counts."""
    return customers.find_frequent_customers(
        read_table(spark, data_dir, "shipment_feed")
    )


@with_scratch_scope
def lane_cost_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volume, exceptions and cost per kilometre by lane and carrier."""
    return lanes.summarize_lane_costs(read_table(spark, data_dir, "shipment_feed"))


@with_scratch_scope
def shortest_lane_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the shortest path over served lanes between each pair of connected cities."""
    return lanes.find_shortest_routes(read_table(spark, data_dir, "shipment_feed"))


@with_scratch_scope
def order_fulfilment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether all, some or none of each order's shipments were delivered."""
    return orders.summarize_fulfilment(read_table(spark, data_dir, "shipment_feed"))


@with_scratch_scope
def linked_shipment_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group shipments that are linked by shared or reassigned orders."""
    return orders.group_linked_shipments(read_table(spark, data_dir, "shipment_feed"))
