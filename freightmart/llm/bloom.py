"""A blocked Bloom filter stored as a DataFrame, built by aggregation and probed by a broadcast join on block index.

Each key sets one bit in each of the eight 64-bit words of a single block, so a probe reads one row of the filter.
"""

import math
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    getbit,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from freightmart.sources.scratch import stage

_WORD_COLUMNS = [f"_bloom_word_{i}" for i in range(8)]


@dataclass(frozen=True)
class BlockedBloomFilter:
    blocks: DataFrame
    block_count: int

    @classmethod
    def of(
        cls, df: DataFrame, key: str, bits_per_key: float = 16, max_bytes: int = 1 << 26
    ) -> "BlockedBloomFilter":
        """Build a filter from the ``key`` column. At the ``max_bytes`` cap, only the false positive rate grows."""
        block_count = max(
            min(math.ceil(df.count() * bits_per_key / 512), max_bytes // 64), 1
        )
        one = lit(1).cast("long")
        words = [
            bit_or(call_function("shiftleft", one, bit)).alias(word)
            for word, bit in zip(_WORD_COLUMNS, _bit_positions(key))
        ]
        return cls(
            stage(df.groupBy(_block_index(key, block_count)).agg(*words)), block_count
        )

    def probe(self, df: DataFrame, key: str, output_col: str) -> DataFrame:
        """Add the membership flag ``output_col``. False positives are possible, but false negatives are not."""
        all_bits_set = reduce(
            and_,
            (
                getbit(word, bit) == 1
                for word, bit in zip(_WORD_COLUMNS, _bit_positions(key))
            ),
        )
        joined = df.select("*", _block_index(key, self.block_count)).join(
            broadcast(self.blocks), "_bloom_block", "left"
        )
        return joined.withColumn(output_col, coalesce(all_bits_set, lit(False))).drop(
            "_bloom_block", *_WORD_COLUMNS
        )


def _block_index(key: str, block_count: int) -> Column:
    return pmod(xxhash64(key), lit(block_count)).alias("_bloom_block")


def _bit_positions(key: str) -> list[Column]:
    rehashed = xxhash64(xxhash64(key))
    return [
        shiftright(rehashed, 6 * i).bitwiseAND(63).cast("int")
        for i in range(len(_WORD_COLUMNS))
    ]
