"""Link strings at edit (Levenshtein) distance 1 without pairwise comparisons."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    coalesce,
    col,
    count,
    desc,
    inline,
    lit,
    row_number,
    struct,
    when,
    xxhash64,
)

from trophylake.runtime import get_shuffle_partitions

# A pattern is identified by two independent 64-bit hashes.
_SEEDS = (1, 2)
_PATTERN_COLUMNS = [f"pattern_{seed}" for seed in _SEEDS]


def find_single_edit_edges(
    texts_df: DataFrame, id_col: str, text_col: str, fixed: str = ""
) -> DataFrame:
    """Return ``(source, target)`` edges connecting all distinct strings one insertion, deletion or substitution apart.

    Each string is expanded into patterns with a wildcard replacing one character or inserted at one position.
    Two strings share a pattern if and only if they are one edit apart. All strings with the same pattern are
    linked to the one with the smallest ID. Characters in ``fixed`` are never edited.

    Spark greatly underestimates the number of patterns, so a join might broadcast them. A window is used
    instead, and each window partition holds at most one string per character that can match the wildcard.
    """
    patterns_df = _hash_wildcard_patterns(
        texts_df.selectExpr(f"{id_col} AS source", f"{text_col} AS text"), fixed
    )
    pattern_window = Window.partitionBy(*_PATTERN_COLUMNS)
    edges_df = patterns_df.select(
        "source",
        F.min("source").over(pattern_window).alias("target"),
        count("*").over(pattern_window).alias("n"),
    )
    return edges_df.where("n > 1").drop("n")


def _hash_wildcard_patterns(texts_df: DataFrame, fixed: str) -> DataFrame:
    """Return the hashes of each string's wildcard patterns.

    A pattern consists of the prefix before the wildcard and the suffix after it. Each is hashed as the XOR of
    its characters' hashes, with positions counted from the start for prefixes and from the end for suffixes.
    Cumulative XORs produce all of them in one pass, so the cost is linear in the string length.
    """
    characters_df = texts_df.repartition(
        get_shuffle_partitions(texts_df.sparkSession), "source"
    ).selectExpr(
        "source",
        "posexplode(array_append(regexp_extract_all(text, '(?s).', 0), '')) AS (place, character)",
    )
    prefix_window = (
        Window.partitionBy("source")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    suffix_window = (
        Window.partitionBy("source")
        .orderBy(desc("place"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    characters_df = characters_df.withColumn(
        "from_back", row_number().over(suffix_window)
    )

    insertion_hashes, substitution_hashes = [], []
    for seed, name in zip(_SEEDS, _PATTERN_COLUMNS, strict=True):
        prefix_hash = coalesce(
            bit_xor(xxhash64(lit(seed), "place", "character")).over(prefix_window),
            lit(0),
        )
        char_hash = xxhash64(lit(-seed), "from_back", "character")
        suffix_hash = bit_xor(char_hash).over(suffix_window)
        insertion_hashes.append(prefix_hash.bitwiseXOR(suffix_hash).alias(name))
        substitution_hashes.append(
            col("in_gap")[name].bitwiseXOR(char_hash).alias(name)
        )

    # The trailing empty string is a sentinel for insertion at the end. Every string contains it, so it is never editable.
    is_editable = ~lit(fixed).contains(col("character"))
    patterns = when(
        is_editable, array("in_gap", struct(*substitution_hashes))
    ).otherwise(array("in_gap"))
    return characters_df.withColumn("in_gap", struct(*insertion_hashes)).select(
        "source", inline(patterns)
    )
