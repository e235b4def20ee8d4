"""Skew-tolerant deduplication and duplicate marking by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, getbit, lit, sequence

from freightmart.operators.joins import SALT_BUCKETS, join_null_safe, salt
from freightmart.sources.scratch import stage


def first_per_group(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """Keep the first row of each group. Null keys form a group like any other.

    Spark applies the limit of one row per group in every task before the shuffle, so a hot key
    shuffles at most one row per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        rows.withColumn("_place", row_number).filter(col("_place") == 1).drop("_place")
    )


def mark_repeats(
    rows: DataFrame, keys: Sequence[str], aggregate: Column, *, spread_by: Sequence[str]
) -> DataFrame:
    """Add the group-level ``aggregate`` to each row with a duplicate key.

    Rows with a unique key get null. A window function would process each group in a single task. Instead, groups
    are pre-aggregated with a bitmask of their rows' salts, and each aggregate is replicated to only those salts.
    A hot key is therefore joined across many tasks, while a two-row group needs at most two copies.
    The aggregates are staged, so Spark knows their size and can broadcast them when they are small enough.
    """
    salted_rows = rows.withColumn("_salt", salt(spread_by))
    duplicate_groups = (
        salted_rows.groupBy(*keys)
        .agg(
            aggregate,
            count("*").alias("_rows"),
            expr("bit_or(shiftleft(1L, _salt))").alias("_salts"),
        )
        .filter(col("_rows") > 1)
        .withColumn("_salt", explode(sequence(lit(0), lit(SALT_BUCKETS - 1))))
        .filter(getbit("_salts", "_salt") == 1)
        .drop("_rows", "_salts")
    )
    return join_null_safe(
        salted_rows, stage(duplicate_groups), [*keys, "_salt"], "left"
    ).drop("_salt")
