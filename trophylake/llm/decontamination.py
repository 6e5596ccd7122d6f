"""Detect benchmark contamination in documents using only DataFrame functions.

Similarity between a passage and a benchmark item is based on their shared shingles. The shingle at every word
position of every document is joined to the benchmark, and a cumulative sum over the hits scores the passages
at all offsets in one pass.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    collect_set,
    count,
    explode,
    expr,
    greatest,
    lag,
    lead,
    least,
    lit,
    log1p,
    lower,
    monotonically_increasing_id,
    nvl,
    regexp_extract_all,
    size,
    sort_array,
)

from trophylake.llm.bloom import BloomFilter
from trophylake.llm.frames import attach, document_key, materialize
from trophylake.operators.joins import lookup, salted_lookup
from trophylake.operators.rows import select_once

# Benchmark tables with up to this many rows are broadcast. Larger ones use a shuffle join.
MAX_BROADCAST_ROWS = 2_000_000


def _words() -> Column:
    return regexp_extract_all(lower("text"), lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def _explode_shingles(df: DataFrame) -> DataFrame:
    """Explode ``words`` into one row per ``shingle`` of ``width`` words, with its start index in ``at``."""
    return (
        df.where("size(words) >= width")
        .withColumn("at", expr("explode(sequence(0, size(words) - width))"))
        .withColumn("shingle", expr("concat_ws(' ', slice(words, at + 1, width))"))
        .drop("words")
    )


def _prepare_benchmark_items(
    benchmark: DataFrame, min_words: int, shingle_words: int
) -> DataFrame:
    """Tokenize and deduplicate benchmark items, adding a surrogate key, word count and shingle ``width``."""
    items = (
        select_once(benchmark, "item_id", words=_words())
        .where(size("words") >= max(min_words, 2))
        .distinct()
    )
    width = least(size("words"), lit(shingle_words))
    return items.withColumns(
        {
            "item": monotonically_increasing_id(),
            "item_words": size("words"),
            "width": width,
        }
    )


def _compute_shingle_weights(items: DataFrame) -> DataFrame:
    """Return each item's distinct shingles with their last ``offset`` and an IDF ``weight``.

    ``ceiling`` is the similarity of a passage containing this shingle and all lower-weighted ones. Weights are
    integers so that their sums don't depend on row order.
    """
    shingles = _explode_shingles(items).groupBy(
        "item", "item_id", "item_words", "width", "shingle"
    )
    shingles = shingles.agg(F.max("at").alias("offset"))
    weight = ceil(1_000_000 * log1p(items.count() / count("*")))
    weighted = lookup(
        shingles, shingles.groupBy("shingle").agg(weight.alias("weight")), ["shingle"]
    )
    item_window = Window.partitionBy("item")
    upper_bound = F.sum("weight").over(item_window.orderBy("weight", "offset")) / col(
        "item_weight"
    )
    return weighted.withColumn(
        "item_weight", F.sum("weight").over(item_window)
    ).withColumn("ceiling", upper_bound)


def _find_shingle_hits(
    docs: DataFrame, weights: DataFrame, use_broadcast: bool
) -> DataFrame:
    """Return ``(doc, doc_words, at, shingle)`` for each occurrence of a benchmark shingle in a document."""
    widths = sorted(width for (width,) in weights.select("width").distinct().collect())
    texts = select_once(docs, doc=document_key(), words=_words()).withColumn(
        "doc_words", size("words")
    )
    shingles = _explode_shingles(
        texts.withColumn("width", explode(lit(widths).cast("array<int>")))
    ).drop("width")
    benchmark_shingles = weights.select("shingle").distinct()
    if use_broadcast:
        return shingles.join(
            broadcast(benchmark_shingles), "shingle", "semi"
        ).distinct()
    candidates = materialize(
        BloomFilter.of(benchmark_shingles, "shingle").possible_hits(
            shingles, col("shingle")
        )
    )
    return salted_lookup(
        candidates, benchmark_shingles, ["shingle"], how="semi"
    ).distinct()


def _find_candidate_matches(
    hits: DataFrame, weights: DataFrame, threshold: float, use_broadcast: bool
) -> DataFrame:
    """Join ``hits`` to their shingle weights for each candidate document-item pair.

    A passage's score is bounded by the ``ceiling`` of its highest-weighted shingle. Pruning on that bound stops a
    template that can't reach ``threshold`` on its own from pairing a document with every item that shares it.
    """

    def join_lookup(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
        return (
            df.join(broadcast(lookup_df), key)
            if use_broadcast
            else salted_lookup(df, lookup_df, [key])
        )

    discriminative_shingles = weights.where(col("ceiling") >= threshold).select(
        "shingle", "item"
    )
    candidates = (
        join_lookup(hits, discriminative_shingles, "shingle")
        .select("doc", "item")
        .distinct()
    )
    return lookup(join_lookup(candidates, weights, "item"), hits, ["doc", "shingle"])


def _find_peak_passages(matches: DataFrame) -> DataFrame:
    """Return the item-length passages whose similarity is a local maximum.

    A hit contributes to the passages that contain it but not the previous hit of the same shingle. Their start
    positions form a range, so its weight is added at one ``start`` and subtracted at another. Ties between
    adjacent passages go to the one best aligned with the item.
    """
    pair_columns = ["doc", "item", "item_id", "doc_words", "item_words", "item_weight"]
    previous_position = lag("at", 1, -1).over(
        Window.partitionBy("doc", "item", "offset").orderBy("at")
    )
    endpoints_expr = (
        "stack(2, greatest(before + 1, at + width - item_words), weight, int(NULL), at + 1, -weight, at - offset)"
        " AS (start, change, lined_up)"
    )
    pair_window = Window.partitionBy("doc", "item").orderBy("start")
    score_columns = {
        "similarity": F.sum("change").over(pair_window) / col("item_weight"),
        "is_peak": (col("change") > 0) & (lead("change").over(pair_window) < 0),
        "first_word": greatest("start", lead("lined_up").over(pair_window)),
    }
    return (
        matches.withColumn("before", previous_position)
        .selectExpr(*pair_columns, endpoints_expr)
        .groupBy(*pair_columns, "start")
        .agg(F.sum("change").alias("change"), F.max("lined_up").alias("lined_up"))
        .where("change != 0")
        .withColumns(score_columns)
        .where("is_peak")
        .withColumn("n_words", expr("least(item_words, doc_words - first_word)"))
        .select("doc", "item_id", "first_word", "n_words", "similarity")
    )


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    *,
    min_words: int = 5,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Return ``(doc, item_id, first_word, n_words, similarity)`` for each match of a ``benchmark`` item in ``docs``.

    Words are lower-cased runs of letters and digits, indexed from 0, so matching ignores case, punctuation and
    line breaks. ``similarity`` is the weighted fraction of the item's shingles found in a passage of the same
    length. Shingles are weighted by rarity in the benchmark, which down-weights templates shared by many items.
    Every copy that reaches a positive ``threshold`` is found, regardless of edits or position.
    An edited copy may be reported at several nearby offsets.

    Null texts and texts without words never match. Single-word items and items shorter than ``min_words`` are
    skipped because they occur in clean texts by chance. Duplicate rows count once, identical items with
    different ids are each reported, null ids are preserved and other columns are ignored.
    """
    weights = materialize(
        _compute_shingle_weights(
            materialize(_prepare_benchmark_items(benchmark, min_words, shingle_words))
        )
    )
    use_broadcast = weights.count() <= max_broadcast_rows
    hits = materialize(_find_shingle_hits(docs, weights, use_broadcast))
    return _find_peak_passages(
        _find_candidate_matches(hits, weights, threshold, use_broadcast)
    ).where(col("similarity") >= threshold)


def with_contamination_flags(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Add ``is_contaminated``, the sorted ``item_ids`` and the maximum ``similarity`` from each row's ``leaks``.

    Clean documents get empty ``item_ids`` and similarity 0. Existing columns with these names are replaced.
    """
    summary = leaks.groupBy("doc").agg(
        sort_array(collect_set("item_id")).alias("item_ids"),
        F.max("similarity").alias("similarity"),
    )
    return attach(docs, document_key(), summary, "doc").withColumns(
        {
            "is_contaminated": col("similarity").isNotNull(),
            "item_ids": nvl("item_ids", array()),
            "similarity": nvl("similarity", lit(0.0)),
        }
    )


def drop_contaminated_docs(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` that have no match in ``leaks``, unchanged."""
    return attach(docs, document_key(), leaks.select("doc"), "doc", "anti")
