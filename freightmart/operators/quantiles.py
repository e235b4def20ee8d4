"""Exact percentiles from value counts, without shuffling all of a group's rows to one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, when

from freightmart.operators.joins import join_null_safe


def with_cumulative_counts(
    counts: DataFrame,
    keys: Sequence[str],
    value_column: str,
    bucket_width: int | None = None,
) -> DataFrame:
    """Add the cumulative and total counts ``exact_percentile`` needs to ``rows.groupBy(*keys, value_column).count()``.

    Values must not be null. One task processes all of a group's distinct values. For high-cardinality values, set
    ``bucket_width``: counts are then accumulated within value buckets, and only a group's bucket totals go to one task.
    """
    group_window = Window.partitionBy(*keys)
    if bucket_width is None:
        return counts.withColumns(
            {
                "_reached": F.sum("count").over(group_window.orderBy(value_column)),
                "_total": F.sum("count").over(group_window),
            }
        )
    counts = counts.withColumn(
        "_bucket", floor(col(value_column).cast("double") / bucket_width)
    )
    bucket_totals = counts.groupBy(*keys, "_bucket").agg(F.sum("count").alias("count"))
    bucket_offsets = with_cumulative_counts(bucket_totals, keys, "_bucket").select(
        *keys, "_bucket", "_total", (col("_reached") - col("count")).alias("_below")
    )
    bucket_running_count = F.sum("count").over(
        Window.partitionBy(*keys, "_bucket").orderBy(value_column)
    )
    joined = join_null_safe(counts, bucket_offsets, [*keys, "_bucket"], "inner")
    return joined.withColumn("_reached", col("_below") + bucket_running_count).drop(
        "_bucket", "_below"
    )


def exact_percentile(value_column: str, percent: int) -> Column:
    """Return a nearest-rank aggregate: the smallest value with at least ``percent`` percent of rows at or below it."""
    return F.min(
        when(col("_reached") * 100 >= col("_total") * percent, col(value_column))
    )
