"""Join helpers that check table size before broadcasting and salt hot keys to handle skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
    xxhash64,
)

from freightmart.sources.scratch import stage

BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024

# Spark estimates sizes from compressed files; this factor accounts for decompression.
_COMPRESSION_RATIO = 64

# A hot key is spread over this many tasks; adaptive query execution (AQE) splits those that are still too large.
SALT_BUCKETS = 64


def salt(spread_by: Sequence[str]) -> Column:
    """Return a salt in ``[0, SALT_BUCKETS)``. It is deterministic per row, so task retries produce the same value."""
    return pmod(xxhash64(*spread_by), lit(SALT_BUCKETS)).cast("int")


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Join on same-named columns using null-safe equality, keeping the left side's join keys."""
    aliases = {name: f"_right_{name}" for name in on}
    conditions = [col(name).eqNullSafe(col(alias)) for name, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def prune_by_key_range(rows: DataFrame, other: DataFrame, column: str) -> DataFrame:
    """Drop rows whose ``column`` is outside its min/max range in ``other`` and so cannot match. Nulls are kept.

    IDs and file names increase over time, so for a recent batch this lets Parquet skip most of a stored table.
    """
    min_key, max_key = other.agg(F.min(column), F.max(column)).first()
    return rows.filter(col(column).between(min_key, max_key) | col(column).isNull())


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether the table is small enough to broadcast.

    The table is measured unless its plan statistics are already far below the limit. Spark's estimate ignores
    rows added by an ``explode``, so an exploded table should be staged first.
    """
    if (
        table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        * _COMPRESSION_RATIO
        <= BROADCAST_LIMIT_BYTES
    ):
        return True
    size_bytes = table.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0]
    return (size_bytes or 0) <= BROADCAST_LIMIT_BYTES


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint if the table is small enough. Otherwise its joins shuffle, and AQE handles skew."""
    return broadcast(table) if fits_broadcast(table) else table


def find_hot_keys(counts: DataFrame) -> DataFrame:
    """Return keys whose ``count`` exceeds a quarter of a shuffle partition, with their salt count in ``_salts``.

    There are at most four such keys per partition, so the result can always be broadcast.
    """
    num_partitions = int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitions_filled = (
        col("count") / (counts.agg(F.sum("count")).first()[0] or 1) * num_partitions
    )
    return (
        counts.filter(partitions_filled > 0.25)
        .withColumn("_salts", ceil(partitions_filled * 8))
        .drop("count")
    )


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str,
    *,
    spread_by: Sequence[str],
) -> DataFrame:
    """Join a large table to a smaller lookup that still grows with the data, such as one row per file.

    The lookup is broadcast if it is small enough. Otherwise this counts rows per key and uses ``join_salted``.
    The join is null-safe. ``how`` is inner, left, left_semi or left_anti.
    """
    if fits_broadcast(lookup):
        return join_null_safe(rows, broadcast(lookup), on, how)
    return join_salted(
        rows, lookup, stage(rows.groupBy(*on).count()), how, spread_by=spread_by
    )


def join_salted(
    rows: DataFrame,
    lookup: DataFrame,
    counts: DataFrame,
    how: str,
    *,
    spread_by: Sequence[str],
) -> DataFrame:
    """Run a salted sort-merge join on the key columns of ``counts``, which holds each frequent key's row ``count``.

    Rows with a hot key are salted by a hash of their ``spread_by`` columns, and only the lookup rows for
    hot keys are replicated.
    """
    on = counts.drop("count").columns
    hot_keys = broadcast(find_hot_keys(counts))
    num_salts = coalesce("_salts", lit(1))
    salted_rows = join_null_safe(rows, hot_keys, on, "left").withColumn(
        "_salt", pmod(xxhash64(*spread_by), num_salts)
    )
    salted_lookup = join_null_safe(lookup, hot_keys, on, "left").withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return join_null_safe(
        salted_rows.drop("_salts"),
        salted_lookup.drop("_salts").hint("merge"),
        [*on, "_salt"],
        how,
    ).drop("_salt")
