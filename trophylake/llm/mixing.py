"""Mix weighted sources into shuffled training shards using only DataFrame functions.

Each source's documents are concatenated and split into blocks of words, and its target determines its block
quota. A binary tree distributes these quotas to the shards, splitting them at each node with a multivariate
hypergeometric draw. Each shard then takes its own range of every source's permuted blocks and shuffles them.
The result has the same distribution as a global shuffle of all blocks, without a global sort of the corpus.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    expr,
    greatest,
    inline,
    least,
    lit,
    nvl,
    regexp_count,
    regexp_extract_all,
    row_number,
    shiftright,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
)

from trophylake.llm.frames import attach, document_key, materialize
from trophylake.llm.sampling import multivariate_hypergeometric, permute_index
from trophylake.operators.joins import lookup
from trophylake.operators.rows import select_once
from trophylake.runtime import get_shuffle_partitions

# Capped because each tree node holds one quota per source and the sources table is broadcast.
MAX_SOURCES = 100_000

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_RANGE_BITS = 12
_LEVELS_PER_SHUFFLE = 6


@dataclass(frozen=True)
class Mixture:
    """A sampling plan that maps word spans of documents to positions in the training mix.

    ``documents`` has one row per input row, with its ``size`` in words and its source's ``source_size`` and
    ``target``. ``pieces`` has one row per sampled span: ``n_words`` starting at ``first_word`` of a ``doc``, with
    its output ``shard``, its block's ``position`` in the mix and its ``offset`` within that block.
    """

    documents: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return each document with its sampled word count (``taken``, including repeats) and ``first_position``."""
        doc_usage = self.pieces.groupBy("source_no", "start").agg(
            F.sum("n_words").alias("taken"), F.min("position").alias("first_position")
        )
        joined = lookup(
            self.documents, doc_usage, ["source_no", "start"], "left", col("size") > 0
        )
        return joined.selectExpr(
            "doc.doc_id",
            "size",
            "source_size",
            "target",
            "nvl(taken, 0) AS taken",
            "source",
            "first_position",
        )

    def texts(self, docs: DataFrame) -> DataFrame:
        """Return each piece with its ``text`` from ``docs``, partitioned by shard and sorted by position and offset."""
        position_cols = ["shard", "position", "offset"]
        pieces_by_doc = self.pieces.groupBy("doc").agg(
            collect_list(
                struct(*position_cols, "epoch", "first_word", "n_words")
            ).alias("pieces")
        )
        sampled_docs = attach(
            docs.select("doc_id", "source", "text"),
            document_key(),
            pieces_by_doc,
            "doc",
            "inner",
        )
        words = regexp_extract_all("text", lit(rf"{_WORD_PATTERN}\s*"), 0)
        return (
            select_once(sampled_docs, "doc_id", "source", "pieces", words=words)
            .select("doc_id", "source", "words", inline("pieces"))
            .withColumn(
                "text",
                expr("concat_ws('', slice(words, int(first_word) + 1, int(n_words)))"),
            )
            .select(
                *position_cols,
                "doc_id",
                "source",
                "epoch",
                "first_word",
                "n_words",
                "text",
            )
            .repartition("shard")
            # Duplicate input rows share a join key, so each matches the pieces of every copy.
            .dropDuplicates(position_cols)
            .sortWithinPartitions(*position_cols)
        )


def compute_source_targets(
    sources: DataFrame, share: float, max_epochs: float
) -> DataFrame:
    """Add each source's ``target`` word count, allocating ``share`` times the total ``source_size`` by ``weight``.

    Targets are capped at ``max_epochs`` times the source size, and the excess is redistributed by weight
    (water-filling). Sources reach their caps in order of size divided by weight. For each source, assuming all
    earlier ones are capped gives a candidate level in words per unit of weight. No candidate exceeds the true
    level and one equals it, so the maximum is used.
    """
    weight = col("weight")
    cap = col("source_size") * float(max_epochs)
    saturation_window = Window.orderBy(
        try_divide("source_size", weight).asc_nulls_last(), "source"
    )
    full_window = saturation_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    capped_words = nvl(
        F.sum(cap).over(saturation_window.rowsBetween(Window.unboundedPreceding, -1)),
        lit(0),
    )
    remaining_weight = F.sum(weight).over(
        saturation_window.rowsBetween(0, Window.unboundedFollowing)
    )
    levels = sources.withColumn(
        "level",
        try_divide(
            F.sum("source_size").over(full_window) * share - capped_words,
            remaining_weight,
        ),
    )
    level = nvl(F.max("level").over(full_window), lit(0))
    return levels.withColumn("target", least(cap, weight * level)).drop("level")


def _with_quotas(targets: DataFrame, block_words: int) -> DataFrame:
    """Index the sources and add the ``quota`` of blocks needed to hold each target, rounded to whole words."""
    return targets.selectExpr(
        "*",
        "row_number() OVER (ORDER BY source) - 1 AS source_no",
        "bigint(round(target)) AS n_wanted",
        f"(source_size + {block_words - 1}) div {block_words} AS n_blocks",
    ).selectExpr(
        "*",
        "if(source_size = 0, 0, n_wanted div source_size * n_blocks"
        f" + (n_wanted % source_size + {block_words - 1}) div {block_words}) AS quota",
    )


def _with_start_offsets(
    doc_sizes: DataFrame, sources: DataFrame, seed: int
) -> DataFrame:
    """Add each document's ``start`` word offset within its source, with documents concatenated in hash order.

    The running sum is computed within hash ranges and then across them, so a skewed source is split across tasks.
    """
    source_lookup = broadcast(
        sources.selectExpr("source AS known", "source_no", "source_size", "target")
    )
    docs = doc_sizes.join(source_lookup, col("source").eqNullSafe(col("known"))).drop(
        "known"
    )
    docs = docs.withColumn("draw", xxhash64(lit(seed), "doc"))
    docs = docs.withColumn("range", shiftright("draw", 64 - _RANGE_BITS))

    def count_preceding_words(*partition_cols: str, order: str) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(order)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum("size").over(window) - col("size")

    ranges = docs.groupBy("source_no", "range").agg(F.sum("size").alias("size"))
    ranges = ranges.select(
        "source_no",
        "range",
        count_preceding_words("source_no", order="range").alias("range_start"),
    )
    start = col("range_start") + count_preceding_words(
        "source_no", "range", order="draw"
    )
    return (
        docs.join(ranges, ["source_no", "range"])
        .withColumn("start", start)
        .drop("draw", "range", "range_start")
    )


def split_quotas(sources: DataFrame, n_shards: int, seed: int) -> DataFrame:
    """Split each source's ``quota`` across evenly sized shards as ``(shard, source_no, first_draw, n_draws)``.

    Each tree node covers a range of shards and a range of each source's draws. The left child takes a prefix of
    every range, sized by a hypergeometric draw, and the right child takes the rest, so ranges never overlap.
    """
    nodes = sources.agg(
        sort_array(collect_list(struct("source_no", "quota")))["quota"].alias("counts")
    )
    nodes = nodes.selectExpr(
        "0L AS shard",
        f"{n_shards}L AS n_shards",
        "*",
        "transform(counts, n -> 0L) AS firsts",
    )
    left_counts = multivariate_hypergeometric(
        col("counts"),
        col("n_all"),
        col("n_drawn"),
        xxhash64(lit(seed), "shard", "n_shards"),
    )
    children = expr(
        "array(struct(shard, half AS n_shards, left AS counts, firsts),"
        " struct(shard + half AS shard, n_shards - half AS n_shards,"
        " zip_with(counts, left, (n, gone) -> n - gone) AS counts,"
        " zip_with(firsts, left, (n, gone) -> n + gone) AS firsts))"
    )
    for level in range(1, (n_shards - 1).bit_length() + 1):
        nodes = nodes.selectExpr(
            "*",
            "n_shards div 2 AS half",
            "aggregate(counts, 0L, (sum, n) -> sum + n) AS n_all",
        )
        nodes = select_once(
            nodes,
            "*",
            n_drawn=expr("n_all div n_shards * half + least(n_all % n_shards, half)"),
        )
        nodes = (
            select_once(nodes, "*", left=left_counts)
            .select(inline(children))
            .where("n_shards > 0")
        )
        if level % _LEVELS_PER_SHUFFLE == 0:
            nodes = nodes.repartition(
                get_shuffle_partitions(sources.sparkSession), "shard"
            )
    return nodes.selectExpr(
        "shard", "posexplode(arrays_zip(firsts, counts)) AS (source_no, own)"
    ).selectExpr(
        "shard", "source_no", "own.firsts AS first_draw", "own.counts AS n_draws"
    )


def _sample_blocks(
    shard_quotas: DataFrame,
    sources: DataFrame,
    block_words: int,
    shard_blocks: int,
    seed: int,
) -> DataFrame:
    """Map draws to blocks using a new permutation per epoch, and assign each block a ``position`` in its shard.

    A source's trailing partial block stays last in every epoch, and its final draw is truncated to meet the target.
    """
    draws = (
        shard_quotas.where("n_draws > 0")
        .repartition(get_shuffle_partitions(shard_quotas.sparkSession), "shard")
        .join(
            broadcast(
                sources.select("source_no", "source_size", "n_blocks", "n_wanted")
            ),
            "source_no",
        )
        .selectExpr(
            "*", "explode(sequence(first_draw, first_draw + n_draws - 1)) AS draw"
        )
        .selectExpr("*", "draw div n_blocks AS epoch", "draw % n_blocks AS slot")
    )
    slot = col("slot")
    n_full_blocks = expr(f"source_size div {block_words}")
    block = when(
        slot < n_full_blocks,
        permute_index(slot, n_full_blocks, xxhash64(lit(seed), "source_no", "epoch")),
    ).otherwise(slot)
    length_expr = f"least({block_words}, least(source_size, n_wanted - epoch * source_size) - slot * {block_words})"
    shuffle_window = Window.partitionBy("shard").orderBy(
        xxhash64(lit(seed), "draw", "source_no"), "source_no", "draw"
    )
    position = col("shard") * shard_blocks + row_number().over(shuffle_window) - 1
    return draws.select(
        "shard",
        position.alias("position"),
        "source_no",
        "epoch",
        block.alias("block"),
        expr(length_expr).alias("length"),
    )


def _pieces(documents: DataFrame, blocks: DataFrame, block_words: int) -> DataFrame:
    overlapping_blocks_expr = f"explode(sequence(start div {block_words}, (start + size - 1) div {block_words})) AS block"
    start_expr = f"greatest(start, block * {block_words})"
    return (
        documents.where("size > 0")
        .selectExpr("doc", "source_no", "start", "size", overlapping_blocks_expr)
        .join(blocks, ["source_no", "block"])
        .selectExpr(
            "shard",
            "position",
            f"{start_expr} - block * {block_words} AS offset",
            "doc",
            "source_no",
            "start",
            "epoch",
            f"{start_expr} - start AS first_word",
            f"least(start + size, block * {block_words} + length) - {start_expr} AS n_words",
        )
        .where("n_words > 0")
    )


def mix_sources(
    docs: DataFrame,
    weight_fn: Callable[[Column], Column],
    share: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 512,
    shard_blocks: int = 1024,
    seed: int = 0,
) -> Mixture:
    """Sample ``share`` times the words in ``docs(doc_id, source, text)``, weighting sources by ``weight_fn(source)``.

    ``weight_fn`` is evaluated on a table with one row per source; null or negative weights are treated as 0.
    Words are delimited by ASCII whitespace. Each source contributes its :func:`compute_source_targets` target,
    rounded to whole words. All of its words are used once before any is reused, so none appears more than
    ``max_epochs`` times. The result depends only on the rows and the ``seed``, not on partitioning.

    A null source is treated as its own source. Null or blank texts have size 0 and are never sampled. Every row
    is a document, even with a null or duplicate id, and other columns are ignored. Raises ``ValueError`` if there
    are more than ``MAX_SOURCES`` sources.
    """
    word_count = nvl(regexp_count("text", lit(_WORD_PATTERN)), lit(0)).cast("long")
    doc_sizes = materialize(
        docs.select(document_key().alias("doc"), "source", word_count.alias("size"))
    )
    sources = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    if (n_sources := sources.count()) > MAX_SOURCES:
        raise ValueError(
            f"{n_sources} sources are more than the {MAX_SOURCES} that can be mixed; group them first"
        )
    sources = sources.withColumn(
        "weight", greatest(weight_fn(col("source")).cast("double"), lit(0.0))
    )
    sources = materialize(
        _with_quotas(compute_source_targets(sources, share, max_epochs), block_words)
    )

    documents = materialize(_with_start_offsets(doc_sizes, sources, seed))
    n_shards = math.ceil((sources.agg(F.sum("quota")).first()[0] or 1) / shard_blocks)
    blocks = _sample_blocks(
        materialize(split_quotas(sources, n_shards, seed)),
        sources,
        block_words,
        shard_blocks,
        seed,
    )
    return Mixture(documents, _pieces(documents, blocks, block_words))
