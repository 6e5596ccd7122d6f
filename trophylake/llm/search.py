"""Exact BM25 top-k search of many queries against a whole corpus.

Documents are hash-partitioned into shards of bounded size, and each task indexes and searches one. Document
frequencies and the mean length are computed over the whole corpus, so scores are comparable across shards and
merging the per-shard top ``k`` gives the same result as a single index. A first pass searches a subset of the
shards. Its k-th score is a lower bound on the final one, so the other shards can prune nearly every document.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    flatten,
    lit,
    log1p,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
)

from trophylake.llm.block_max_index import BlockMaxIndex
from trophylake.llm.frames import materialize
from trophylake.llm.words import (
    Lists,
    split_text_batches,
    split_batch_by_size,
    hash_terms,
)
from trophylake.operators.joins import salted_lookup

_SLICES_PER_COUNT = 16
_CHUNKS_PER_SHARD = 16
_QUERY_BATCH_TERMS = 500_000
_MERGE_FAN_IN = 64
_FIRST_PASS_FRACTION = 1 / 16
_RANKINGS_SCHEMA = "query_id long, doc_ids array<long>, scores array<double>"


def _compute_term_frequencies(
    batches: Iterable[pa.RecordBatch],
) -> tuple[Lists, np.ndarray]:
    """Return each text's distinct terms and their frequencies. Requires at least one text."""
    term_counts = [
        np.unique(terms, return_counts=True)
        for batch in batches
        for terms in hash_terms(batch["text"])
    ]
    return Lists.of_arrays([terms for terms, _ in term_counts]), np.concatenate(
        [counts for _, counts in term_counts]
    )


def _count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial document frequencies. Rows with a null term hold the document count and total length."""
    slices = split_text_batches(batches)
    while group := list(islice(slices, _SLICES_PER_COUNT)):
        doc_terms, counts = _compute_term_frequencies(group)
        distinct_terms, n_docs = np.unique(doc_terms.values, return_counts=True)
        yield pa.record_batch(
            {"term": distinct_terms, "n_docs": n_docs, "length": np.zeros_like(n_docs)}
        )
        yield pa.record_batch(
            {
                "term": pa.nulls(1, pa.int64()),
                "n_docs": [len(doc_terms)],
                "length": [counts.sum()],
            }
        )


def _list_query_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches):
        terms, counts = _compute_term_frequencies([batch])
        yield pa.record_batch(
            {
                "query_id": batch["query_id"].take(terms.owners),
                "term": terms.values,
                "count": counts,
            }
        )


def _weight_query_terms(
    queries: DataFrame, term_stats: DataFrame, n_docs: int
) -> DataFrame:
    """Return each query's ``terms`` that occur in the corpus, with their TF-IDF ``weights``."""
    query_terms = materialize(
        queries.mapInArrow(_list_query_terms, "query_id long, term long, count long")
    )
    weight = col("count") * log1p(
        (n_docs - col("n_docs") + 0.5) / (col("n_docs") + 0.5)
    )
    return (
        salted_lookup(query_terms, term_stats, ["term"], "query_id")
        .groupBy("query_id")
        .agg(
            sort_array(collect_list(struct("term", weight.alias("weight")))).alias(
                "bag"
            )
        )
        .selectExpr("query_id", "bag.term AS terms", "bag.weight AS weights")
    )


def _pack_queries(
    batches: Iterable[pa.RecordBatch], parcel_terms: int
) -> Iterator[pa.RecordBatch]:
    """Serialize query batches as Parquet to dictionary-encode their terms, since every shard gets every query."""
    for batch in batches:
        for queries in split_batch_by_size(
            batch, Lists.from_arrow(batch["terms"]).sizes, parcel_terms
        ):
            sink = pa.BufferOutputStream()
            pq.write_table(pa.table(queries), sink, compression="zstd")
            yield pa.record_batch({"parcel": [sink.getvalue().to_pybytes()]})


def _index_shard(
    docs: pa.Table, k1: float, b: float, mean_length: float
) -> tuple[BlockMaxIndex, np.ndarray]:
    """Return the shard's index and document ids. Documents are processed in chunks to limit memory use."""
    # Documents of similar length have similar impact scores, which keeps the block maxima tight.
    length_order = pc.sort_indices(pc.binary_length(docs["text"])).to_numpy()
    values, sizes, impacts = [], [], []
    for rows in np.array_split(length_order, min(len(docs), _CHUNKS_PER_SHARD)):
        doc_terms, counts = _compute_term_frequencies(
            split_text_batches(docs.take(rows).to_batches())
        )
        length_norm = k1 * (
            1
            - b
            + b * np.bincount(doc_terms.owners, counts, len(doc_terms)) / mean_length
        )
        values.append(doc_terms.values)
        sizes.append(doc_terms.sizes)
        impacts.append(counts * (k1 + 1) / (counts + length_norm[doc_terms.owners]))
    # Concatenate one at a time, so that only one array is ever duplicated in memory.
    values = np.concatenate(values)
    impacts = np.concatenate(impacts)
    doc_ids = docs["doc_id"].to_numpy()[length_order]
    return (
        BlockMaxIndex(Lists.of_sizes(values, np.concatenate(sizes)), impacts, doc_ids),
        doc_ids,
    )


def _search_shard(
    docs: pa.Table,
    query_batches: pa.Table,
    k: int,
    k1: float,
    b: float,
    mean_length: float,
) -> pa.Table:
    query_ids, doc_ids, scores = [], [], []
    if len(docs) and len(query_batches):
        index, shard_doc_ids = _index_shard(docs, k1, b, mean_length)
        for query_batch in query_batches["parcel"]:
            queries = pq.ParquetFile(query_batch.as_buffer()).read(use_threads=False)
            query_ids += queries["query_id"].to_pylist()
            query_terms = Lists.from_arrow(queries["terms"])
            weights = Lists.from_arrow(queries["weights"])
            for ranking in index.top_k_of_each(
                query_terms, weights.values, queries["floor"].to_numpy(), k
            ):
                doc_ids.append(shard_doc_ids[ranking.docs])
                scores.append(ranking.scores)
    return pa.table(
        {
            "query_id": pa.array(query_ids, pa.int64()),
            "doc_ids": pa.array(doc_ids, pa.list_(pa.int64())),
            "scores": pa.array(scores, pa.list_(pa.float64())),
        }
    )


def _merge_rankings(results: DataFrame, n_shards: int, k: int) -> DataFrame:
    """Merge per-shard rankings by tree aggregation, so that no group holds more than a few dozen of them."""
    rankings = results.selectExpr(
        "query_id",
        "zip_with(scores, doc_ids, (s, d) -> (-s AS cost, d AS doc_id)) AS hits",
    )
    n_groups = n_shards
    while n_groups > 1:
        n_groups = math.ceil(n_groups / _MERGE_FAN_IN)
        top_k = F.slice(sort_array(flatten(collect_list("hits"))), 1, k)
        rankings = rankings.groupBy("query_id", _hash_bucket(n_groups, "hits")).agg(
            top_k.alias("hits")
        )
    return rankings.select("query_id", posexplode("hits")).selectExpr(
        "query_id", "pos + 1 AS rank", "col.doc_id", "-col.cost AS score"
    )


def _hash_bucket(n_buckets: int, key: str) -> Column:
    return pmod(xxhash64(key), lit(n_buckets)).cast("int")


def _explode_buckets(n_buckets: int) -> Column:
    return explode(sequence(lit(0), lit(n_buckets - 1)))


def bm25_top_k(
    docs: DataFrame,
    queries: DataFrame,
    k: int = 10,
    k1: float = 1.2,
    b: float = 0.75,
    task_terms: int = 8_000_000,
) -> DataFrame:
    """Return the top ``k`` of ``docs(doc_id, text)`` for each query in ``queries(query_id, text)``.

    The output columns are ``(query_id, rank, doc_id, score)``.

    Full texts are tokenized into lower-cased runs of letters and digits, and query terms are weighted by their
    frequency. Ties go to the lower ``doc_id``. Only documents that share a term with the query are ranked, so
    a null or empty query returns no rows; a null or empty document counts in the statistics with length 0.
    Rows with a null id are ignored, as are other columns. Duplicate documents are ranked separately, and rows
    that share a ``query_id`` form one query.

    Each task holds one shard of about ``task_terms`` tokens and one block of queries no larger than that.
    Cost scales with the number of queries times the number of shards.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    docs = docs.select(col("doc_id").cast("long"), "text").dropna(subset="doc_id")
    queries = queries.select(col("query_id").cast("long"), "text").dropna(
        subset="query_id"
    )

    partial_counts = docs.select("text").mapInArrow(
        _count_terms, "term long, n_docs long, length long"
    )
    term_stats = materialize(
        partial_counts.groupBy("term")
        .sum("n_docs", "length")
        .toDF("term", "n_docs", "length")
    )
    _, n_docs, total_length = term_stats.where("term IS NULL").first() or (None, 0, 0)
    weighted_queries = materialize(_weight_query_terms(queries, term_stats, n_docs))

    n_cores = docs.sparkSession.sparkContext.defaultParallelism
    n_shards = max(n_cores, math.ceil(total_length / task_terms))
    n_blocks = math.ceil(
        (weighted_queries.agg(F.sum(size("terms"))).first()[0] or 1) / task_terms
    )
    shards = docs.withColumn("shard", _hash_bucket(n_shards, "doc_id")).withColumn(
        "block", _explode_buckets(n_blocks)
    )
    pack = partial(_pack_queries, parcel_terms=min(task_terms, _QUERY_BATCH_TERMS))
    search = partial(
        _search_shard, k=k, k1=k1, b=b, mean_length=total_length / max(n_docs, 1)
    )

    def search_shard_range(
        first_shard: int, last_shard: int, queries_df: DataFrame
    ) -> DataFrame:
        batches = queries_df.mapInArrow(pack, "parcel binary").withColumn(
            "block", _hash_bucket(n_blocks, "parcel")
        )
        query_blocks = batches.withColumn(
            "shard", explode(sequence(lit(first_shard), lit(last_shard)))
        )
        return (
            shards.where(col("shard").between(first_shard, last_shard))
            .groupBy("shard", "block")
            .cogroup(query_blocks.groupBy("shard", "block"))
            .applyInArrow(
                lambda shard_docs, query_batches: search(shard_docs, query_batches),
                _RANKINGS_SCHEMA,
            )
            .where(size("scores") > 0)
        )

    n_first_pass = max(n_cores, int(n_shards * _FIRST_PASS_FRACTION))
    results = search_shard_range(
        0, n_first_pass - 1, weighted_queries.withColumn("floor", lit(0.0))
    )
    if n_first_pass < n_shards:
        results = materialize(results)
        thresholds = (
            _merge_rankings(results, n_first_pass, k)
            .where(col("rank") == k)
            .selectExpr("query_id", "score AS floor")
        )
        queries_with_thresholds = weighted_queries.join(
            thresholds, "query_id", "left"
        ).fillna({"floor": 0.0})
        results = results.union(
            search_shard_range(n_first_pass, n_shards - 1, queries_with_thresholds)
        )
    return _merge_rankings(results, n_shards, k)
