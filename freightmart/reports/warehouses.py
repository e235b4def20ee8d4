"""Reports on warehouses. Time series group by business key, so a rename does not split a warehouse's history."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    date_sub,
    datediff,
    explode,
    floor,
    grouping,
    lag,
    lit,
    month,
    pmod,
    sequence,
    struct,
    when,
    year,
)

from freightmart.dimensions.kinds import WAREHOUSE
from freightmart.dimensions.lookups import star_join
from freightmart.functions.dates import (
    in_calendar,
    is_weekend,
    month_start,
    weekday_name,
)
from freightmart.functions.ratios import growth_percentage, ratio
from freightmart.reports.totals import (
    roll_up_totals,
    filter_dated_facts,
    aggregate_facts,
)
from freightmart.settings import DEFAULT_CALENDAR, Calendar
from freightmart.sources.scratch import stage


def compute_daily_totals(facts: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Count shipments and exceptions per ``warehouse_id`` and ``date_key``, omitting days without shipments."""
    totals = star_join(
        aggregate_facts(filter_dated_facts(facts), "warehouse_key", "date_key"),
        warehouses,
        WAREHOUSE,
    )
    return roll_up_totals(totals.groupBy("warehouse_id", "date_key")).drop(
        "total_freight_cost_usd"
    )


def region_cost_rollup(facts: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Aggregate volume and cost by region, warehouse and month, with subtotals and a grand total."""
    totals = star_join(
        aggregate_facts(facts, "warehouse_key", month_start().alias("month")),
        warehouses,
        WAREHOUSE,
    )
    level = (
        when(grouping("region") == 1, "total")
        .when(grouping("warehouse_name") == 1, "region")
        .when(grouping("month") == 1, "warehouse")
        .otherwise("month")
    )
    return roll_up_totals(
        totals.rollup("region", "warehouse_name", "month"), level.alias("rollup_level")
    ).select(
        "rollup_level",
        "region",
        "warehouse_name",
        "month",
        "total_shipments",
        "total_freight_cost_usd",
    )


def compute_monthly_growth(facts: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Compute each warehouse's monthly volume growth, both over its previous month with data and year over year."""
    totals = aggregate_facts(
        filter_dated_facts(facts),
        "warehouse_key",
        month_start().alias("shipment_month"),
    )
    volume = col("volume")
    window = Window.partitionBy("warehouse_id").orderBy(
        year("shipment_month") * 12 + month("shipment_month")
    )
    return (
        star_join(totals, warehouses, WAREHOUSE)
        .groupBy("warehouse_id", "shipment_month")
        .agg(F.sum("total_shipments").alias("volume"))
        .withColumn("previous_volume", lag(volume).over(window))
        .withColumn(
            "growth_percentage", growth_percentage(volume, col("previous_volume"))
        )
        .withColumn(
            "year_ago_volume", F.max(volume).over(window.rangeBetween(-12, -12))
        )
        .withColumn(
            "year_growth_percentage", growth_percentage(volume, col("year_ago_volume"))
        )
    )


def find_shipment_gaps(
    facts: DataFrame, warehouses: DataFrame, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Find gaps between each warehouse's shipment dates, which may indicate missing files or closures."""
    previous_date = lag("date_key").over(
        Window.partitionBy("warehouse_id").orderBy("date_key")
    )
    gap_bounds = date_add(previous_date, 1).alias("first_day"), date_sub(
        "date_key", 1
    ).alias("last_day")
    return (
        compute_daily_totals(facts.filter(in_calendar(calendar)), warehouses)
        .select("warehouse_id", *gap_bounds)
        .withColumn("silent_days", datediff("last_day", "first_day") + 1)
        .filter(col("silent_days") > 0)
    )


def compute_weekday_profile(
    facts: DataFrame, warehouses: DataFrame, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Compute mean volume per warehouse and day of week over the global date range, including zero-volume days."""
    daily_totals = stage(
        compute_daily_totals(facts.filter(in_calendar(calendar)), warehouses)
    )
    date_range = daily_totals.agg(
        struct(F.min("date_key").alias("first"), F.max("date_key").alias("last"))
    ).scalar()
    weekday = col("weekday")
    days_until_weekday = pmod(weekday - F.weekday("period.first"), lit(7))
    occurrences = (
        floor((datediff("period.last", "period.first") - days_until_weekday) / 7) + 1
    )
    matches_weekday = (F.weekday("date_key") == weekday).cast("int")
    return (
        daily_totals.withColumn("weekday", explode(sequence(lit(0), lit(6))))
        .groupBy("warehouse_id", "weekday")
        .agg(
            *(
                F.sum(col(name) * matches_weekday).alias(name)
                for name in ("total_shipments", "exception_count")
            )
        )
        .withColumn("period", date_range)
        .select(
            "warehouse_id",
            weekday_name(weekday).alias("day_of_week"),
            is_weekend(weekday).alias("is_weekend"),
            occurrences.alias("calendar_days"),
            "total_shipments",
            "exception_count",
            ratio(col("total_shipments"), occurrences).alias("shipments_per_day"),
        )
    )
