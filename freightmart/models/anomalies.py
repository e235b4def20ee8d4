"""Anomaly scoring for shipment facts."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    expr,
    greatest,
    lit,
    sqrt,
    stddev_pop,
    struct,
    try_divide,
    zeroifnull,
)

from freightmart.models.features import signed_log, size_band, with_business_ids
from freightmart.operators.joins import join_lookup
from freightmart.sources.scratch import stage

_LANE = ("warehouse_id", "destination_code")
_PRICE_BAND = ("carrier_id", "band")
_VEHICLE = ("service_level",)
_ROUTE = ("carrier_id", "destination_code")
_PEER_COLUMNS = *_LANE, *_PRICE_BAND, *_VEHICLE
_OUTPUT_COLUMNS = (
    "warehouse_name",
    "carrier_name",
    "destination_code",
    "weight_kg",
    "freight_cost_usd",
)

# Pseudo-count, in shipments, for shrinking each peer group's mean towards the global mean.
_PRIOR_SHIPMENTS = 5

# Lower bound on the standard deviation, so differences of about 5% are never anomalous, even in low-variance data.
_MIN_SCALE = 0.05


def score_anomalies(
    facts: DataFrame, warehouses: DataFrame, carriers: DataFrame
) -> DataFrame:
    """Return every fact with its ``anomaly_score`` and ``main_reason``, sorted by descending score.

    The score is the Euclidean norm of four deviations, each on a z-score scale:

    * ``cost``: absolute cost relative to the lane, then to the carrier's prices for that weight band;
    * ``credit``: for a negative cost, the rarity of credits, so that routine credits don't outrank overbilling;
    * ``weight``: weight relative to the vehicle type;
    * ``route``: how much rarer than usual the destination is for the carrier.

    A null cost or weight contributes no deviation. Only peer group aggregates are joined to the facts.
    """
    measures = {
        "cost": F.abs(signed_log("freight_cost_usd")),
        "weight": signed_log("weight_kg"),
    }
    features = with_business_ids(facts, warehouses, carriers).withColumns(
        {**measures, "band": size_band("weight_kg")}
    )
    features = stage(
        features.select(
            "shipment_id", *measures, *dict.fromkeys([*_OUTPUT_COLUMNS, *_PEER_COLUMNS])
        )
    )
    lane_totals, vehicle_totals, route_totals = _aggregate_peer_totals(
        features, _LANE, _VEHICLE, _ROUTE
    )
    residuals = _subtract_peer_mean(
        _subtract_peer_mean(features, "cost", lane_totals, _LANE),
        "weight",
        vehicle_totals,
        _VEHICLE,
    )
    residuals = _subtract_peer_mean(
        residuals, "cost", *_aggregate_peer_totals(residuals, _PRICE_BAND), _PRICE_BAND
    )
    residuals = stage(
        _add_route_rarity(residuals, route_totals).select(
            "shipment_id", *measures, "route", *_OUTPUT_COLUMNS
        )
    )

    is_credit = col("freight_cost_usd") < 0
    cols_to_scale = ("cost", "weight", "route")
    credit_rate, *stddevs = residuals.agg(
        avg(is_credit.cast("int")), *map(stddev_pop, cols_to_scale)
    ).first()
    deviations = {
        name: col(name) / max(stddev or 0, _MIN_SCALE)
        for name, stddev in zip(cols_to_scale, stddevs)
    }
    deviations["route"] = greatest(deviations["route"], lit(0.0))
    deviations["credit"] = is_credit.cast("int") * math.sqrt(
        2 * math.log(1 / (credit_rate or 1))
    )

    magnitudes = {
        name: F.abs(zeroifnull(deviation)) for name, deviation in deviations.items()
    }
    largest = greatest(
        *(
            struct(magnitude.alias("size"), lit(name).alias("name"))
            for name, magnitude in magnitudes.items()
        )
    )
    return residuals.select(
        "shipment_id",
        sqrt(sum(magnitude * magnitude for magnitude in magnitudes.values())).alias(
            "anomaly_score"
        ),
        largest["name"].alias("main_reason"),
        *(
            deviation.alias(f"{name}_deviation")
            for name, deviation in deviations.items()
        ),
        *_OUTPUT_COLUMNS,
    ).orderBy(desc("anomaly_score"), "shipment_id")


def _aggregate_peer_totals(df: DataFrame, *groupings: Sequence[str]) -> list[DataFrame]:
    """Return a DataFrame per grouping set with row counts and both measures' sums and counts, computed in one pass."""
    columns = list(dict.fromkeys(name for grouping in groupings for name in grouping))
    agg_exprs = [
        expr(f"{func}({name}) AS {name}_{func}")
        for name in ("cost", "weight")
        for func in ("sum", "count")
    ]
    grouped = df.groupingSets(groupings, *columns)
    staged = stage(
        grouped.agg(
            F.grouping_id().alias("grouping"), count("*").alias("count"), *agg_exprs
        )
    )
    grouping_ids = (
        int("".join("0" if name in grouping else "1" for name in columns), 2)
        for grouping in groupings
    )
    return [
        staged.filter(col("grouping") == grouping_id) for grouping_id in grouping_ids
    ]


def _subtract_peer_mean(
    df: DataFrame, measure: str, totals: DataFrame, peer_keys: Sequence[str]
) -> DataFrame:
    """Replace the measure with its residual from the peer group's smoothed leave-one-out mean."""
    value = col(measure)
    peer_totals = totals.selectExpr(
        *peer_keys, f"{measure}_sum AS peer_sum", f"{measure}_count AS peer_count"
    )
    global_mean = peer_totals.agg(
        zeroifnull(try_divide(F.sum("peer_sum"), F.sum("peer_count")))
    ).first()[0]
    peer_mean = (col("peer_sum") - value + global_mean * _PRIOR_SHIPMENTS) / (
        col("peer_count") - 1 + _PRIOR_SHIPMENTS
    )
    joined = join_lookup(df, peer_totals, peer_keys, "inner", spread_by=["shipment_id"])
    return joined.withColumn(measure, value - peer_mean).drop("peer_sum", "peer_count")


def _add_route_rarity(df: DataFrame, route_totals: DataFrame) -> DataFrame:
    """Add ``route``: the surprisal of the destination given the carrier, minus that carrier's mean surprisal."""
    mean_log_counts = route_totals.groupBy("carrier_id").agg(
        expr("sum(count * ln(count)) / sum(count)").alias("usual")
    )
    df = join_lookup(
        df,
        route_totals.select(*_ROUTE, "count"),
        _ROUTE,
        "inner",
        spread_by=["shipment_id"],
    )
    df = join_lookup(
        df, mean_log_counts, ["carrier_id"], "inner", spread_by=["shipment_id"]
    )
    return df.withColumn("route", expr("usual - ln(count)"))
