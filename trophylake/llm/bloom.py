"""A blocked Bloom filter implemented with DataFrame operations.

A key sets one bit in each of the eight words of one 512-bit block, so a probe reads one cache line.
The filter is a table of blocks, built with an aggregation and probed with a broadcast join on the block index.
"""

import math
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

from trophylake.llm.frames import materialize, unique_column_name

_WORDS_PER_BLOCK = 8
_BLOCK_BITS = 64 * _WORDS_PER_BLOCK

# 64 MiB, enough for 33 million keys at a 0.1% false positive rate.
MAX_BLOCKS = 2**20


def _block_index(key: Column, n_blocks: int) -> Column:
    return pmod(xxhash64(key), lit(n_blocks))


def _bit_mask(key: Column, word_index: int) -> Column:
    """Return the key's single-bit mask for the given word of its block."""
    position = shiftrightunsigned(xxhash64(xxhash64(key)), 6 * word_index).bitwiseAND(
        63
    )
    return call_function("shiftleft", lit(1).cast("long"), position.cast("int"))


@dataclass(frozen=True)
class BloomFilter:
    """Membership filter with no false negatives and a low false positive rate. Follow it with an exact join."""

    blocks: DataFrame
    n_blocks: int

    @classmethod
    def of(
        cls,
        df: DataFrame,
        key_col: str,
        bits_per_key: int = 16,
        max_blocks: int = MAX_BLOCKS,
    ) -> "BloomFilter":
        """Build a filter on ``key_col``. ``df`` is scanned twice, to size the filter and to populate it.

        ``max_blocks`` caps the broadcast size. Exceeding its capacity only raises the false positive rate.
        """
        n_blocks = max(
            1, min(max_blocks, math.ceil(df.count() * bits_per_key / _BLOCK_BITS))
        )
        words = array(
            *(bit_or(_bit_mask(col(key_col), i)) for i in range(_WORDS_PER_BLOCK))
        )
        blocks_df = df.groupBy(_block_index(col(key_col), n_blocks)).agg(words)
        return cls(materialize(blocks_df.toDF("block", "words")), n_blocks)

    def possible_hits(self, df: DataFrame, key: Column) -> DataFrame:
        """Return the rows whose ``key`` may be in the filter. Its data type must match the filter's keys."""
        return self._select(df, key, True)

    def certain_misses(self, df: DataFrame, key: Column) -> DataFrame:
        """Return the rows whose ``key`` is definitely not in the filter."""
        return self._select(df, key, False)

    def _select(self, df: DataFrame, key: Column, keep_hits: bool) -> DataFrame:
        block_col = unique_column_name(df, "block")
        words_col = unique_column_name(df, "words")
        blocks_df = broadcast(self.blocks.toDF(block_col, words_col))
        joined_df = df.join(
            blocks_df, _block_index(key, self.n_blocks) == col(block_col), "left"
        )
        bit_checks = [
            col(words_col)[i].bitwiseAND(_bit_mask(key, i)) != 0
            for i in range(_WORDS_PER_BLOCK)
        ]
        return joined_df.where(
            coalesce(reduce(and_, bit_checks), lit(False)) == keep_hits
        ).drop(block_col, words_col)
