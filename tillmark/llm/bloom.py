"""A blocked Bloom filter built and probed using only DataFrame functions.

Each key hashes to one block of eight 64-bit words and sets one bit in each word (Putze et al., "Cache-, Hash- and
Space-Efficient Bloom Filters", 2007). The filter is a table with one row per block, so a probe is one lookup in a
broadcast hash join.
"""

import math
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

from tillmark.sources.scratch import Scratch

BLOCK_WORDS = 8

# Gives a false positive rate of about 0.1%.
BITS_PER_KEY = 16

# Caps the broadcast bitset at 64 MB. Above 33 million keys, false positives increase but there are no false negatives.
MAX_BLOCKS = 1 << 20


@dataclass(frozen=True)
class BlockedBloomFilter:
    """A Bloom filter stored in ``blocks``, with one (``block``, ``words``) row per non-empty block."""

    blocks: DataFrame
    block_count: int

    @classmethod
    def of(
        cls,
        keys_df: DataFrame,
        scratch: Scratch,
        bits_per_key: float = BITS_PER_KEY,
        max_blocks: int = MAX_BLOCKS,
    ) -> "BlockedBloomFilter":
        """Build a filter from the single column of ``keys_df``. The input is scanned twice."""
        key = col(keys_df.columns[0])
        block_count = min(
            max(math.ceil(keys_df.count() * bits_per_key / (64 * BLOCK_WORDS)), 1),
            max_blocks,
        )
        words = array(*(bit_or(mask) for mask in _bit_masks(key))).alias("words")
        return cls(
            scratch.save(
                keys_df.groupBy(_block(key, block_count).alias("block")).agg(words)
            ),
            block_count,
        )

    def probe(self, df: DataFrame, key: str, output_col: str) -> DataFrame:
        """Add a boolean ``output_col`` that is false only where ``key`` is null or definitely not in the filter."""
        join_condition = _block(df[key], self.block_count) == self.blocks["block"]
        joined_df = df.join(broadcast(self.blocks), join_condition, "left")
        bit_checks = (
            self.blocks["words"][i].bitwiseAND(mask) != 0
            for i, mask in enumerate(_bit_masks(df[key]))
        )
        might_contain = (
            df[key].isNotNull()
            & self.blocks["block"].isNotNull()
            & reduce(and_, bit_checks)
        )
        return joined_df.select(df["*"], might_contain.alias(output_col))


def _block(key: Column, block_count: int) -> Column:
    return pmod(F.hash(key), lit(block_count))


def _bit_masks(key: Column) -> list[Column]:
    """Return a single-bit mask for each word in a block. Only the lowest six bits of each shift amount are used."""
    shifts = (
        shiftrightunsigned(xxhash64(key), 6 * i).bitwiseAND(63)
        for i in range(BLOCK_WORDS)
    )
    return [
        call_function("shiftleft", lit(1).cast("bigint"), shift.cast("int"))
        for shift in shifts
    ]
