"""Forecasting each warehouse's daily volume."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    datediff,
    explode,
    floor,
    lit,
    sequence,
    try_divide,
    when,
    zeroifnull,
)

from freightmart.reports.warehouses import compute_daily_totals
from freightmart.sources.scratch import stage

# Exponential decay factor per week, giving a half-life of about three weeks.
_WEEKLY_DECAY = 0.8

# Pseudo-count, in shipments, for shrinking a warehouse's weekday seasonality towards the network's.
_NETWORK_WEIGHT = 200


def forecast_volume(
    facts: DataFrame, warehouses: DataFrame, cutoff_date: date, days: int = 28
) -> DataFrame:
    """Return forecast and actual daily shipments after the cutoff for each warehouse that had shipped by then.

    The forecast is an exponentially smoothed weekly level, distributed across weekdays. Low-volume warehouses
    mostly follow the network-wide weekday seasonality. Facts after the cutoff do not affect the forecast.
    """
    daily_totals = stage(compute_daily_totals(facts, warehouses))
    weeks_ago = floor(datediff(lit(cutoff_date), "date_key") / 7)
    weekday = col("weekday")
    weighted_volume = when(
        F.weekday("date_key") == weekday,
        col("total_shipments") * F.pow(_WEEKLY_DECAY, weeks_ago),
    )
    history = (
        daily_totals.filter(col("date_key") <= cutoff_date)
        .withColumn("weekday", explode(sequence(lit(0), lit(6))))
        .groupBy("warehouse_id", "weekday")
        .agg(
            F.sum(weighted_volume.otherwise(0)).alias("volume"),
            (F.max(weeks_ago) + 1).alias("weeks"),
        )
    )

    # These windows process only seven rows per warehouse.
    warehouse_total = F.sum("volume").over(Window.partitionBy("warehouse_id"))
    network_total = history.agg(F.sum("volume")).scalar()
    network_share = try_divide(
        F.sum("volume").over(Window.partitionBy("weekday")), network_total
    )
    weekday_share = (col("volume") + zeroifnull(network_share) * _NETWORK_WEIGHT) / (
        warehouse_total + _NETWORK_WEIGHT
    )
    weekly_level = (
        warehouse_total * (1 - _WEEKLY_DECAY) / (1 - F.pow(_WEEKLY_DECAY, "weeks"))
    )
    horizon = sequence(date_add(lit(cutoff_date), 1), date_add(lit(cutoff_date), days))
    return (
        history.withColumn(
            "forecast_shipments", F.round(weekly_level * weekday_share, 4)
        )
        .withColumn("date_key", explode(horizon))
        .filter(F.weekday("date_key") == weekday)
        .join(
            daily_totals.filter(col("date_key") > cutoff_date),
            ["warehouse_id", "date_key"],
            "left",
        )
        .select(
            "warehouse_id",
            col("date_key").alias("forecast_day"),
            "forecast_shipments",
            zeroifnull("total_shipments").alias("actual_shipments"),
        )
    )
