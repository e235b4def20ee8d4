"""Fuzzy match suggestions that help data stewards resolve quarantined rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    levenshtein,
    lit,
    lower,
    sequence,
    struct,
    trim,
    when,
)

from freightmart.dimensions.kinds import CARRIER, WAREHOUSE, Dimension
from freightmart.functions.cells import nullify_missing_values


def suggest_matches(
    feed: DataFrame, warehouses: DataFrame, carriers: DataFrame, max_distance: int = 3
) -> DataFrame:
    """Suggest the closest known name by Levenshtein distance for each unknown warehouse or carrier name.

    Matching ignores case and surrounding spaces, breaks ties lexicographically, and suggests nothing beyond
    ``max_distance``. Each distinct name is matched once, against only the candidates whose length is within
    ``max_distance`` of its own.
    """
    known = (
        _known_names(warehouses, WAREHOUSE)
        .union(_known_names(carriers, CARRIER))
        .distinct()
    )
    unknown = (
        nullify_missing_values(feed)
        .unpivot([], [WAREHOUSE.entity, CARRIER.entity], "column_name", "raw_name")
        .dropna()
        .groupBy("column_name", "raw_name")
        .agg(count("*").alias("row_count"))
        .join(
            known.toDF("column_name", "raw_name"),
            ["column_name", "raw_name"],
            "left_anti",
        )
        .withColumn("length", F.length(_normalize_name("raw_name")))
    )
    length = F.length(_normalize_name("suggested_name"))
    candidates = known.withColumn(
        "length", explode(sequence(length - max_distance, length + max_distance))
    )
    match = when(col("edit_distance") >= 0, struct("edit_distance", "suggested_name"))
    return (
        unknown.join(candidates, ["column_name", "length"], "left")
        .withColumn(
            "edit_distance",
            levenshtein(
                _normalize_name("raw_name"),
                _normalize_name("suggested_name"),
                max_distance,
            ),
        )
        .groupBy("column_name", "raw_name", "row_count")
        .agg(F.min(match).alias("best"))
        .select(
            "column_name",
            "raw_name",
            "row_count",
            "best.suggested_name",
            "best.edit_distance",
        )
    )


def _known_names(versions: DataFrame, dimension: Dimension) -> DataFrame:
    return versions.select(
        lit(dimension.entity).alias("column_name"),
        col(dimension.name).alias("suggested_name"),
    )


def _normalize_name(column_name: str) -> Column:
    return lower(trim(column_name))
