"""Reports on lanes (origin-destination city pairs). Origins and distances are only available in the feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from freightmart.billing.pricing import is_default_currency
from freightmart.feed import get_latest_shipments
from freightmart.functions.cells import (
    parse_decimal,
    is_exception,
    nullify_missing_values,
)
from freightmart.functions.ratios import ratio
from freightmart.operators.codegen import filter_without_pushdown
from freightmart.operators.graphs import shortest_paths
from freightmart.sources.scratch import scratch_scope, stage

_LANE = ["origin_city", "destination_city"]
_MAX_VALID_DISTANCE_KM = 100_000


def summarize_lane_costs(feed: DataFrame) -> DataFrame:
    """Compute volume, exceptions and INR per kilometre by lane and carrier, using each shipment's latest record."""
    cost, distance = col("cost"), col("distance")
    has_valid_rate = is_default_currency() & (cost > 0) & (distance > 0)
    return (
        get_latest_shipments(feed)
        .dropna(subset=[*_LANE, "carrier"])
        .withColumns(
            {
                "cost": parse_decimal("shipping_cost"),
                "distance": parse_decimal("distance_km"),
            }
        )
        .groupBy(*_LANE, "carrier")
        .agg(
            count("*").alias("shipments"),
            count_if(is_exception()).alias("exception_count"),
            ratio(
                F.sum(when(has_valid_rate, cost)), F.sum(when(has_valid_rate, distance))
            ).alias("inr_per_km"),
        )
    )


def get_served_lanes(feed: DataFrame) -> DataFrame:
    """Return the distinct lanes in the feed with their minimum valid distance, rounded to whole kilometres."""
    return (
        nullify_missing_values(feed)
        .withColumn("km", F.round(parse_decimal("distance_km")).cast("long"))
        .filter(col("origin_city") != col("destination_city"))
        .transform(
            filter_without_pushdown, col("km").between(1, _MAX_VALID_DISTANCE_KM)
        )
        .groupBy(*_LANE)
        .agg(F.min("km").alias("direct_km"))
    )


def find_shortest_routes(feed: DataFrame) -> DataFrame:
    """Compute all-pairs shortest paths over the served lanes, with the direct distance where a lane exists."""
    lanes = stage(get_served_lanes(feed))
    with scratch_scope(feed.sparkSession) as scope:
        routes = scope.keep(shortest_paths(lanes.toDF("source", "target", "length")))
    return routes.toDF(*_LANE, "shortest_km", "legs").join(lanes, _LANE, "left")
