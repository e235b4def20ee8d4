"""Reports on orders, each of which has one or more shipments."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    struct,
    when,
)

from freightmart.feed import get_latest_shipments
from freightmart.functions.cells import parse_date, is_exception, nullify_missing_values
from freightmart.operators.graphs import connected_components
from freightmart.operators.groups import mark_repeats
from freightmart.operators.joins import join_lookup
from freightmart.schemas import FEED_ORDER
from freightmart.sources.scratch import stage


def summarize_fulfilment(feed: DataFrame) -> DataFrame:
    """Classify each order's fulfilment as complete, partial or none, using each shipment's latest record."""
    shipment_count = count("*")
    delivered_count = count_if(~is_exception())
    return (
        get_latest_shipments(feed)
        .filter(col("order_id").isNotNull())
        .withColumn("day", parse_date("shipment_date"))
        .groupBy("order_id")
        .agg(
            shipment_count.alias("shipments"),
            delivered_count.alias("delivered"),
            count_distinct("carrier").alias("carriers"),
            when(delivered_count == shipment_count, "complete")
            .when(delivered_count > 0, "partial")
            .otherwise("none")
            .alias("fulfilment"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
        )
    )


def group_linked_shipments(feed: DataFrame) -> DataFrame:
    """Group shipments that are transitively linked by shared orders, including through superseded rows.

    Nearly all shipments have a single order, and only reassigned shipments create edges between orders.
    The iterative connected components algorithm therefore runs on the small graph of those orders, and each
    shipment is assigned to the component of its minimum ``order_id``.
    """
    rows = nullify_missing_values(feed).filter(col("shipment_id").isNotNull())
    min_order_id = F.min("order_id")
    shipments = stage(
        rows.groupBy("shipment_id").agg(
            min_order_id.alias("home"),
            (min_order_id < F.max("order_id")).alias("moved"),
        )
    )
    reassigned = join_lookup(
        rows, shipments.filter("moved"), ["shipment_id"], "inner", spread_by=FEED_ORDER
    )
    components = connected_components(
        reassigned.selectExpr("order_id AS node", "home AS neighbour")
    )

    component_counts = components.groupBy("component").agg(
        count("*").alias("merged_orders")
    )
    group_summary = struct(
        F.min("shipment_id").alias("id"), count("*").alias("shipments")
    )
    grouped = (
        shipments.filter(col("home").isNotNull())
        .transform(
            join_lookup,
            components.withColumnRenamed("node", "home"),
            ["home"],
            "left",
            spread_by=["shipment_id"],
        )
        .withColumn("component", coalesce("component", "home"))
        .transform(
            join_lookup,
            component_counts,
            ["component"],
            "left",
            spread_by=["shipment_id"],
        )
        .transform(
            mark_repeats,
            ["component"],
            group_summary.alias("group"),
            spread_by=["shipment_id"],
        )
        .selectExpr(
            "shipment_id",
            "coalesce(group.id, shipment_id) AS group_id",
            "coalesce(group.shipments, 1) AS group_shipments",
            "coalesce(merged_orders, 0) + 1 AS group_orders",
        )
    )
    shipments_without_order = shipments.filter(col("home").isNull())
    return grouped.union(
        shipments_without_order.selectExpr("shipment_id", "shipment_id", "1", "0")
    )
