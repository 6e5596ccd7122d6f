"""Cluster near-duplicate documents with an exact Jaccard similarity join on their word n-grams.

1. Documents with identical shingle sets are deduplicated to one set, regardless of the number of copies.
2. Sets with too many unique shingles to match any other set are filtered out. This removes most of a corpus.
3. The remaining sets have their shingles sorted in one global order, rarest first, and are partitioned into
   tiles of bounded size so that similar sets are usually in the same tile.
4. Two tiles are compared if their sets share a prefix shingle, as any similar pair must (prefix filtering).
   A task indexes one tile in a prefix tree and probes it with the other.
5. Each task emits link counts and a spanning forest instead of pairs. Connected components merge the forests.

Shingles are compared as 64-bit hashes and sets as 128-bit digests. No step samples or caps candidates.
"""

from collections.abc import Iterable, Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    lit,
    monotonically_increasing_id,
    nvl,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)

from trophylake.llm.bloom import BloomFilter
from trophylake.llm.frames import attach, document_key, materialize
from trophylake.llm.prefix_tree import OrderedSets, find_similar_pairs
from trophylake.llm.words import (
    Lists,
    split_text_batches,
    concat_ranges,
    mix64,
    hash_whitespace_tokens,
)
from trophylake.operators.graphs import with_component
from trophylake.operators.joins import lookup, salted_lookup
from trophylake.operators.rows import union_by_name
from trophylake.runtime import get_shuffle_partitions

# Extra fraction of a set that the prefilter checks, beyond the fraction that must be unique to rule out a match.
_PREFILTER_MARGIN = 0.1
# Up to this many tiles, comparing all pairs is faster than first searching for a connected core.
_FEW_TILES = 4


def _build_shingle_sets(texts: pa.Array, n_words: int) -> Lists:
    """Return each text's sorted, distinct shingle hashes. A text shorter than ``n_words`` yields one shingle."""
    words = hash_whitespace_tokens(texts)
    starts = words.offsets[:-1] + n_words * np.arange(len(words))
    padded = np.zeros(len(words.values) + n_words * (len(words) + 1), np.uint64)
    padded[concat_ranges(starts, words.sizes)] = words.values
    hashes = np.zeros(len(padded) - n_words, np.uint64)
    for offset in range(n_words):
        hashes = mix64(hashes + padded[offset : offset - n_words])
    n_shingles = np.maximum(words.sizes - n_words + 1, words.sizes > 0)
    shingles = Lists.of_sizes(
        hashes.view(np.int64)[concat_ranges(starts, n_shingles)], n_shingles
    )
    for doc_shingles in shingles:
        doc_shingles.sort()
    return shingles.where(
        (np.diff(shingles.values, prepend=0) != 0)
        | (np.diff(shingles.owners, prepend=-1) != 0)
    )


def _shingle_batches(
    batches: Iterable[pa.RecordBatch], n_words: int, share: float
) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches):
        sets = _build_shingle_sets(batch["text"], n_words)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text_hash": batch["text_hash"],
                "digest": pa.array(
                    [xxhash.xxh3_128_digest(doc_shingles) for doc_shingles in sets],
                    pa.binary(),
                ),
                "n_shingles": sets.sizes,
                "shingles": sets.where(
                    sets.values & 0xFFFF < share * 0x10000
                ).to_arrow(),
            }
        )


def _shingle_documents(docs: DataFrame, n_words: int, share: float) -> DataFrame:
    """Return each row's shingle set digest and size, plus its shingles within a fixed ``share`` of the hash range."""
    return docs.mapInArrow(
        partial(_shingle_batches, n_words=n_words, share=share),
        "doc_id long, text_hash long, digest binary, n_shingles long, shingles array<long>",
    )


def _row_hash() -> Column:
    return xxhash64("doc_id", "text_hash")


def _min_overlap(threshold: Fraction) -> Column:
    """Return the minimum number of shingles a set must share with another to reach ``threshold``."""
    return expr(
        f"(n_shingles * {threshold.numerator} + {threshold.denominator - 1}) div {threshold.denominator}"
    )


def _prefilter_candidates(
    docs: DataFrame, sets: DataFrame, n_words: int, threshold: Fraction
) -> DataFrame:
    """Filter out sets that have too many unique shingles to match any other set.

    Unique shingles only need to be counted in part of the hash range, so only that part is shuffled.
    All other shingles are assumed to be shared, so there are no false negatives.
    """
    shingled = _shingle_documents(
        docs, n_words, float(1 - threshold) + _PREFILTER_MARGIN
    )
    unique_counts = (
        shingled.select(xxhash64("digest").alias("owner"), "shingles")
        .select("owner", explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("owner").alias("owner"), F.max("owner").alias("last_owner"))
        .where("owner = last_owner")
        .groupBy("owner")
        .agg(count("*").alias("n_own"))
    )
    cannot_match = (xxhash64("digest") == col("owner")) & (
        expr("n_shingles - n_own") < _min_overlap(threshold)
    )
    return sets.where("n_shingles > 0").join(unique_counts, cannot_match, "anti")


def _with_shingles(candidates: DataFrame, docs: DataFrame, n_words: int) -> DataFrame:
    """Compute each candidate's full ``shingles`` from one of its documents. Other texts are scanned, not shuffled."""
    representatives = BloomFilter.of(candidates, "row_hash").possible_hits(
        docs, _row_hash()
    )
    shingled = (
        _shingle_documents(representatives, n_words, 1)
        .select("digest", "shingles")
        .dropDuplicates(["digest"])
    )
    return shingled.join(candidates, "digest").select("set_id", "shingles")


def _order_shingles_by_frequency(
    shingled: DataFrame, candidates: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return each candidate's shared ``shingles``, rarest first, with their ``frequencies`` and a bucket key.

    The bucket key, ``home``, is the minimum hash among shingles near the set's median frequency. These represent
    the text common to a group of near-duplicates, rather than individual edits or boilerplate. The key only affects
    which sets are co-located.
    """
    exploded = shingled.select("set_id", explode("shingles").alias("shingle"))
    frequencies = (
        exploded.groupBy("shingle")
        .agg(count("*").alias("frequency"))
        .where("frequency > 1")
    )
    return (
        salted_lookup(exploded, materialize(frequencies), ["shingle"], "set_id")
        .groupBy("set_id")
        .agg(sort_array(collect_list(struct("frequency", "shingle"))).alias("shared"))
        .join(candidates, "set_id")
        .where(size("shared") >= _min_overlap(threshold))
        .withColumn("median", expr("shared[int(size(shared) / 2)].frequency"))
        .selectExpr(
            "set_id",
            "n_copies",
            "n_shingles",
            "shared.shingle AS shingles",
            "shared.frequency AS frequencies",
            "array_min(filter(shared, each -> each.frequency BETWEEN median / 2 AND median * 2).shingle) AS home",
        )
    )


def _tile_id(tile_index: Column) -> Column:
    return xxhash64("home", tile_index)


def _assign_tiles(ordered: DataFrame, tile_sets: int, tile_shingles: int) -> DataFrame:
    """Split each ``home`` bucket into enough tiles to meet the per-tile set and shingle targets."""
    required_tiles = greatest(
        count("*") / tile_sets, F.sum(size("shingles")) / tile_shingles
    )
    tile_counts = ordered.groupBy("home").agg(ceil(required_tiles).alias("n_tiles"))
    tile = _tile_id(pmod(xxhash64("set_id"), "n_tiles"))
    return salted_lookup(
        ordered.drop("tile", "n_tiles"), tile_counts, ["home"], "set_id"
    ).withColumn("tile", tile)


def _find_candidate_tile_pairs(tiled: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the ``(stored, probing)`` tile pairs that may contain a similar pair of sets.

    Tiles in the same ``core`` are already connected, so they are treated as one group and never paired together.
    """
    prefix = F.slice(
        "shingles", 1, (size("shingles") - _min_overlap(threshold) + 1).cast("int")
    )
    tile_groups = tiled.withColumn("party", nvl("core", "tile"))
    prefix_index = materialize(
        tile_groups.select(
            "party", "core", "n_shingles", explode(prefix).alias("shingle")
        )
        .groupBy("shingle", "party")
        .agg(
            *map(
                expr,
                [
                    "count_if(core IS NULL) AS n_open",
                    "min(n_shingles) AS low",
                    "max(n_shingles) AS high",
                ],
            )
        )
    )
    other_index = prefix_index.selectExpr(
        "shingle", "party AS other", "low AS other_low", "high AS other_high"
    )
    may_match = expr(
        "(party < other OR party = other AND n_open > 1)"
        f" AND least(high, other_high) * {threshold.denominator} >= greatest(low, other_low) * {threshold.numerator}"
    )
    pairs = (
        lookup(prefix_index, other_index, ["shingle"], also=may_match)
        .select("party", "other")
        .distinct()
    )
    tiles = tile_groups.select("party", "tile").distinct()
    pairs = lookup(
        lookup(pairs, tiles.toDF("party", "stored"), ["party"]),
        tiles.toDF("other", "probing"),
        ["other"],
    )
    return pairs.select("stored", "probing")


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the lowest index in each node's connected component, given a symmetric adjacency matrix."""
    roots = np.full(len(adjacency), -1)
    for root in range(len(roots)):
        frontier = [root] if roots[root] < 0 else []
        while len(frontier):
            roots[frontier] = root
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots


def _join_tiles(sets: pa.Table, threshold: Fraction) -> pa.Table:
    """Join one tile pair and return each matched set's linked document count and spanning tree root."""
    shingles = Lists.from_arrow(sets["shingles"])
    _, first_indices, inverse_indices = np.unique(
        shingles.values, return_index=True, return_inverse=True
    )
    ranks = np.argsort(
        np.argsort(
            Lists.from_arrow(sets["frequencies"]).values[first_indices], kind="stable"
        )
    )
    tokens = list(Lists(ranks[inverse_indices], shingles.offsets))
    sizes = sets["n_shingles"].to_numpy()

    sides = [
        np.flatnonzero(sets["tile"].to_numpy() == sets[side].to_numpy())
        for side in ("stored", "probing")
    ]
    adjacency = np.zeros((len(sets), len(sets)), bool)
    if all(map(len, sides)):
        stored, probing = (
            OrderedSets(Lists.of_arrays([tokens[row] for row in rows]), sizes[rows])
            for rows in sides
        )
        adjacency[np.ix_(*sides)] = find_similar_pairs(
            stored, probing, len(ranks), threshold
        )
    adjacency |= adjacency.T
    np.fill_diagonal(adjacency, False)

    ids = sets["set_id"].to_numpy()
    n_links = adjacency @ sets["n_copies"].to_numpy()
    return pa.table(
        {
            "set_id": ids,
            "root": ids[_find_component_roots(adjacency)],
            "n_links": n_links,
        }
    ).filter(n_links > 0)


def _link_forests(
    tiled: DataFrame, tile_pairs: DataFrame, threshold: Fraction
) -> DataFrame:
    exploded_pairs = tile_pairs.withColumn(
        "tile", explode(array_distinct(array("stored", "probing")))
    )
    return (
        lookup(tiled.drop("home", "core", "n_tiles"), exploded_pairs, ["tile"])
        .repartition(get_shuffle_partitions(tiled.sparkSession), "stored", "probing")
        .groupBy("stored", "probing")
        .applyInArrow(
            lambda sets: _join_tiles(sets, threshold),
            "set_id long, root long, n_links long",
        )
    )


def _with_component(sets: DataFrame, forests: DataFrame) -> DataFrame:
    edges = forests.selectExpr("0 AS scope", "set_id AS source", "root AS target")
    return materialize(
        with_component(sets.selectExpr("*", "0 AS scope", "set_id AS node"), edges)
    )


def _connect_skewed_buckets(
    tiled: DataFrame, threshold: Fraction, min_sets: int
) -> tuple[DataFrame, DataFrame]:
    """Connect most of each skewed bucket in linear time by pairing each tile only with itself and one other.

    Returns the spanning forests and a ``core`` id for each set in a component of at least ``min_sets`` sets.
    """
    indices = (
        tiled.select("home", "n_tiles")
        .distinct()
        .selectExpr("home", "explode(sequence(0, n_tiles - 1)) AS own")
    )
    index_pairs = indices.selectExpr(
        "*", "explode(array_distinct(array(own, own div 2))) AS other"
    )
    tile_pairs = index_pairs.select(
        _tile_id(col("own")).alias("stored"), _tile_id(col("other")).alias("probing")
    )
    forests = materialize(_link_forests(tiled, tile_pairs, threshold))
    nodes = _with_component(forests.select("set_id").distinct(), forests)
    large_components = (
        nodes.groupBy("component").count().where(col("count") >= min_sets)
    )
    members = salted_lookup(nodes, large_components, ["component"], "set_id")
    return forests, members.select("set_id", xxhash64("component").alias("core"))


def _build_spanning_forests(
    ordered: DataFrame,
    threshold: Fraction,
    tile_sets: int,
    tile_shingles: int,
    count_links: bool,
) -> DataFrame:
    tiled = materialize(
        _assign_tiles(ordered, tile_sets, tile_shingles).withColumn(
            "core", lit(None).cast("long")
        )
    )
    skewed = tiled.where(col("n_tiles") > _FEW_TILES)
    core_forests = []
    if not (count_links or skewed.isEmpty()):
        forests, cores = _connect_skewed_buckets(skewed, threshold, tile_sets)
        rebucketed = (
            tiled.drop("core")
            .join(cores, "set_id", "left")
            .withColumn("home", nvl("core", "home"))
        )
        tiled = materialize(
            _assign_tiles(materialize(rebucketed), tile_sets, tile_shingles)
        )
        core_forests = [forests]
    return materialize(
        union_by_name(
            [
                *core_forests,
                _link_forests(
                    tiled, _find_candidate_tile_pairs(tiled, threshold), threshold
                ),
            ]
        )
    )


def _get_linked_sets(forests: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return ``(digest, component_id, group, n_near)`` for each set that is linked to another set."""
    link_counts = (
        forests.groupBy("set_id")
        .agg(F.sum("n_links").alias("n_near"))
        .join(candidates, "set_id")
    )
    nodes = _with_component(
        link_counts.select("set_id", "digest", "first_doc", "n_near"), forests
    )
    labels = nodes.groupBy("component").agg(
        F.min("first_doc").alias("component_id"), F.min("digest").alias("group")
    )
    return salted_lookup(nodes, labels, ["component"], "node").select(
        "digest", "component_id", "group", "n_near"
    )


def near_duplicate_components(
    docs: DataFrame,
    n_words: int = 5,
    threshold: float = 0.8,
    tile_sets: int = 1_000,
    tile_shingles: int = 600_000,
    count_links: bool = True,
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id, n_links, doc, group)`` for every row of ``docs(doc_id, text)``.

    Text is split on ASCII whitespace, with A-Z lower-cased. Each document is represented by its distinct
    shingles of ``n_words`` words, or by a single shingle if it is shorter. Two documents are linked if the Jaccard
    similarity of their sets is at least ``threshold``, using integer arithmetic. ``n_links`` is a document's
    link count, and ``component_id`` is the smallest id in its connected component, including its own.

    Null texts and texts without words have no shingles or links. Each row is a separate document, so duplicate
    rows link to each other. A row with a null id links normally but never supplies the ``component_id``, which is
    null if the component has no other member. Use ``doc`` and ``group`` to identify documents and linked
    components when ids are ambiguous. Other columns are ignored.

    Counting all links is quadratic in the size of a group of distinct, mutually similar texts. The work is split
    into tasks of two tiles, each with about ``tile_sets`` sets or ``tile_shingles`` shingles. If ``count_links``
    is false, ``n_links`` is omitted and sets already known to be connected are not compared again. The
    components are the same, but such a group takes linear time.
    """
    if n_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            f"Shingles of {n_words} words and a threshold of {threshold} define no join"
        )
    exact_threshold = Fraction(threshold).limit_denominator(10_000)
    docs = docs.select(
        col("doc_id").cast("long"), "text", xxhash64("text").alias("text_hash")
    )

    doc_digests = materialize(_shingle_documents(docs, n_words, 0).drop("shingles"))
    sets = doc_digests.groupBy("digest", "n_shingles").agg(
        F.min("doc_id").alias("first_doc"),
        count("*").alias("n_copies"),
        F.min(_row_hash()).alias("row_hash"),
    )
    candidates = _prefilter_candidates(docs, sets, n_words, exact_threshold)
    candidates = materialize(
        candidates.withColumn("set_id", monotonically_increasing_id())
    )
    ordered = materialize(
        _order_shingles_by_frequency(
            materialize(_with_shingles(candidates, docs, n_words)),
            candidates,
            exact_threshold,
        )
    )
    forests = _build_spanning_forests(
        ordered, exact_threshold, tile_sets, tile_shingles, count_links
    )

    set_components = (
        sets.where("n_shingles > 0")
        .join(_get_linked_sets(forests, candidates), "digest", "left")
        .withColumn("n_links", expr("n_copies - 1 + nvl(n_near, 0)"))
        .selectExpr(
            "digest",
            "nvl(component_id, first_doc) AS first_doc",
            "nvl(group, digest) AS group",
            "n_links",
        )
    )
    return salted_lookup(
        doc_digests, set_components.where("n_links > 0"), ["digest"], "doc_id", "left"
    ).selectExpr(
        "doc_id",
        "n_shingles",
        "nvl(first_doc, doc_id) AS component_id",
        *["nvl(n_links, 0) AS n_links"] * count_links,
        "struct(doc_id, text_hash) AS doc",
        "group",
    )


def drop_near_duplicates(
    docs: DataFrame, n_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the row with the lowest id from each of the :func:`near_duplicate_components`, with all its columns.

    Null texts and texts without words are always kept. Null ids sort last, and duplicate rows are reduced to one.
    """
    components = near_duplicate_components(docs, n_words, threshold, count_links=False)
    linked = materialize(components.where("group IS NOT NULL").select("doc", "group"))
    representatives = linked.groupBy("group").agg(
        expr("min(struct(doc.doc_id IS NULL, doc)).doc AS doc")
    )
    doc_counts = materialize(
        linked.groupBy("doc").count().join(representatives, "doc", "left")
    )
    unique_docs = attach(
        docs,
        document_key(),
        doc_counts.where("group IS NULL OR count > 1").select("doc"),
        "doc",
        "anti",
    )
    duplicate_keys = doc_counts.where("group IS NOT NULL AND count > 1").select("doc")
    if duplicate_keys.isEmpty():
        return unique_docs
    return unique_docs.union(
        attach(docs, document_key(), duplicate_keys, "doc", "semi").dropDuplicates(
            ["doc_id", "text"]
        )
    )
