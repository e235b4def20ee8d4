"""Bloom filter pruning of a large table against a small key set before a shuffle.

The key hashes populate a Bloom filter of bounded size, which is broadcast. As the filter fills up, more false
positives reach the exact step that follows, but there are never false negatives.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr, lit, pmod, xxhash64

from freightmart.operators.joins import join_null_safe
from freightmart.sources.scratch import stage

# Maximum Bloom filter size in 64-bit words: 13 bits per key for five million keys.
_FILTER_WORDS = 2**20


def find_duplicate_candidates(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Stage and return all rows with duplicate keys, plus a few false positives. Only key hashes are shuffled."""
    duplicate_hashes = (
        rows.groupBy(xxhash64(*keys).alias("_hash")).count().filter(col("count") > 1)
    )
    return stage(_split_by_key_hash(rows, keys, duplicate_hashes)[0])


def join_prefiltered(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Join like ``join_null_safe``, but shuffle only the rows that pass a Bloom filter of the lookup's keys.

    The join keys must have the same types on both sides. ``how`` is inner, left, left_semi or left_anti.
    """
    candidates, unmatched = _split_by_key_hash(
        rows, on, lookup.select(xxhash64(*on).alias("_hash"))
    )
    joined = join_null_safe(candidates, lookup, on, how)
    return (
        joined.unionByName(unmatched, allowMissingColumns=True)
        if how in ("left", "left_anti")
        else joined
    )


def _split_by_key_hash(
    rows: DataFrame, keys: Sequence[str], hashes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches and definite non-matches against the ``_hash`` column of ``hashes``."""
    word_index = pmod("_hash", lit(_FILTER_WORDS))
    bitmask = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(_hash, {shift}) & 63))"
            for shift in (40, 46, 52)
        )
    )
    bloom_filter = hashes.groupBy(word_index.alias("_word")).agg(
        bit_or(bitmask).alias("_bits")
    )
    might_contain = (word_index == col("_word")) & (
        col("_bits").bitwiseAND(bitmask) == bitmask
    )
    hashed_rows = rows.withColumn("_hash", xxhash64(*keys))
    return tuple(
        hashed_rows.join(broadcast(bloom_filter), might_contain, how).drop("_hash")
        for how in ("left_semi", "left_anti")
    )
