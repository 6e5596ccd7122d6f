"""Pre-filter join input with a fixed-size broadcast Bloom filter to avoid shuffling rows that can't match."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

_N_WORDS = 1 << 18


class BloomFilterSplit(NamedTuple):
    """Every input row is in exactly one DataFrame. Only ``possible`` rows can match, and some are false positives."""

    possible: DataFrame
    unmatched: DataFrame


def split_by_bloom_filter(
    rows: DataFrame, table: DataFrame, join_keys: Sequence[str]
) -> BloomFilterSplit:
    """Split ``rows``, without shuffling them, by whether ``table`` may contain their ``join_keys``.

    Key types must match on both sides. Each key in the table sets one bit in a fixed number of
    64-bit words, so the false positive rate grows with the number of keys.
    """
    key_hash = xxhash64(*join_keys)
    word_index = pmod(key_hash, lit(_N_WORDS))
    bit_index = shiftrightunsigned(key_hash, 58).cast("int")
    mask = call_function("shiftleft", lit(1).cast("long"), bit_index)
    bloom_filter_df = broadcast(
        table.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))
    )
    might_contain = (word_index == col("_word")) & (bit_get("_bits", bit_index) == 1)
    return BloomFilterSplit(
        rows.join(bloom_filter_df, might_contain, "semi"),
        rows.join(bloom_filter_df, might_contain, "anti"),
    )
