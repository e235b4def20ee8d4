"""Global row numbers and running totals without moving the table into a single partition.

Rows are range-partitioned, sorted and staged, which pins the sampled range boundaries. Each partition is then
processed independently and offset by the total of the preceding partitions. Only those totals are collected: one
row per shuffle partition, regardless of table size. ``order_by`` must have no ties.
"""

from collections.abc import Sequence
from decimal import Decimal
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from freightmart.sources.scratch import stage

# ``monotonically_increasing_id`` stores the row index within a partition in its lower 33 bits.
_ROWS_PER_PARTITION = 2**33


def with_row_number(
    rows: DataFrame, order_by: Sequence[str | Column], output_column: str
) -> DataFrame:
    """Add ``output_column`` with consecutive row numbers starting at 1."""
    partitioned = _range_partition_and_sort(rows, order_by)
    (row_offset,) = _partition_offsets(partitioned, count("*"))
    return partitioned.withColumn(output_column, row_offset + col("_place")).drop(
        "_range", "_place"
    )


def with_running_total(
    rows: DataFrame,
    order_by: Sequence[str | Column],
    value_column: str,
    *,
    number: str,
    total: str,
) -> DataFrame:
    """Add the row number as ``number`` and the inclusive running sum of the non-null ``value_column`` as ``total``."""
    partitioned = _range_partition_and_sort(rows, order_by)
    row_offset, total_offset = _partition_offsets(
        partitioned, count("*"), F.sum(value_column)
    )
    running_window = (
        Window.partitionBy("_range")
        .orderBy("_place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    new_columns = {
        number: row_offset + col("_place"),
        total: total_offset + F.sum(value_column).over(running_window),
    }
    return partitioned.withColumns(new_columns).drop("_range", "_place")


def assign_surrogate_keys(
    new_rows: DataFrame,
    existing_rows: DataFrame,
    key: str,
    order_by: Sequence[str | Column],
) -> DataFrame:
    """Assign consecutive keys after the existing maximum, or from 1. The new dimension rows must fit in one task."""
    max_key = existing_rows.agg(F.max(key)).first()[0] or 0
    return new_rows.withColumn(
        key, row_number().over(Window.orderBy(*order_by)).cast("long") + max_key
    )


def _range_partition_and_sort(
    rows: DataFrame, order_by: Sequence[str | Column]
) -> DataFrame:
    local_row_number = monotonically_increasing_id() % _ROWS_PER_PARTITION + 1
    partitioned = rows.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return stage(
        partitioned.withColumns(
            {"_range": spark_partition_id(), "_place": local_row_number}
        )
    )


def _partition_offsets(partitioned: DataFrame, *aggregates: Column) -> list[Column]:
    """Return one column per aggregate, holding its sum over all partitions preceding the row's own."""
    totals = {
        partition_id: values
        for partition_id, *values in partitioned.groupBy("_range")
        .agg(*aggregates)
        .collect()
    }
    offsets = []
    for index in range(len(aggregates)):
        preceding_totals = [
            totals[partition_id][index] if partition_id in totals else 0
            for partition_id in range(max(totals, default=0))
        ]
        literals = ", ".join(
            f"{Decimal(offset):f}" for offset in accumulate(preceding_totals, initial=0)
        )
        offsets.append(expr(f"array({literals})[_range]"))
    return offsets
