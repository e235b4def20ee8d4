"""Codegen and optimizer barriers that keep long chains of narrow transformations fast."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode

_MAX_PARTITIONS = 2**31 - 1


def split_generated_code(rows: DataFrame) -> DataFrame:
    """Insert a whole-stage codegen boundary without changing the rows or their partitioning.

    Spark fuses all operators between two shuffles into one Java method. The JVM does not JIT-compile methods over
    8,000 bytes, so they run several times slower. A coalesce ends the codegen stage, and this one merges no partitions.
    """
    return rows.coalesce(_MAX_PARTITIONS)


def filter_without_pushdown(rows: DataFrame, condition: Column) -> DataFrame:
    """Filter rows without predicate pushdown, for conditions on columns that are expensive to compute.

    Spark would push a plain filter below the projection and re-parse the raw values for every column reference.
    A filter on the output of an ``explode`` cannot be pushed down.
    """
    return (
        rows.withColumn("_keep", explode(array(condition)))
        .filter("_keep")
        .drop("_keep")
    )
