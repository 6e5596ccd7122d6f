import math
import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.support import corpus, generate_text, with_conflicting_columns
from tests.support import assert_rows, create_df, rows_of
from trophylake.llm import block_max_index, search
from trophylake.llm.block_max_index import BlockMaxIndex
from trophylake.llm.frames import read_table
from trophylake.llm.queries import find_similar_documents
from trophylake.llm.words import Lists


def brute_force_top_k(docs, queries, k):
    def count_terms(text):
        return Counter(re.findall(r"[^\W_]+", (text or "").lower()))

    term_freqs = [(doc_id, count_terms(text)) for doc_id, text in docs]
    doc_freqs = Counter(term for _, doc_tf in term_freqs for term in doc_tf)
    mean_length = sum(doc_tf.total() for _, doc_tf in term_freqs) / len(term_freqs)

    def bm25_score(query_tf, doc_tf):
        length_norm = 1.2 * (0.25 + 0.75 * doc_tf.total() / mean_length)
        idfs = {
            term: math.log1p(
                (len(term_freqs) - doc_freqs[term] + 0.5) / (doc_freqs[term] + 0.5)
            )
            for term in query_tf & doc_tf
        }
        return math.fsum(
            query_tf[term] * idf * doc_tf[term] * 2.2 / (doc_tf[term] + length_norm)
            for term, idf in idfs.items()
        )

    for query_id, query_tf in (
        (query_id, count_terms(text)) for query_id, text in queries
    ):
        top_docs = sorted(
            (-bm25_score(query_tf, doc_tf), doc_id) for doc_id, doc_tf in term_freqs
        )[:k]
        yield from (
            (query_id, rank, doc_id, -neg_score)
            for rank, (neg_score, doc_id) in enumerate(top_docs, start=1)
            if neg_score
        )


def assert_same_ranking(result, expected):
    assert sorted(rows_of(result)) == [
        (*row[:3], pytest.approx(row[3], abs=1e-5)) for row in sorted(expected)
    ]


def test_pruning_skips_most_documents_and_preserves_top_k():
    rng = np.random.default_rng(1)
    term_mask = rng.random((2_000, 300)) < 2 / np.arange(2, 302)
    impacts = term_mask * rng.integers(1, 4, term_mask.shape) / 2
    index = BlockMaxIndex(
        Lists.of_sizes(np.nonzero(term_mask)[1], term_mask.sum(axis=1)),
        impacts[term_mask],
        np.arange(2_000),
    )
    n_scored = []
    for query in term_mask[:40]:
        weights = np.round(np.log2(1 + 1 / term_mask.mean(axis=0)))[query]
        ranking = index.top_k(np.flatnonzero(query), weights, 5)
        assert (
            ranking.docs.tolist()
            == np.argsort(-(impacts[:, query] @ weights), kind="stable")[:5].tolist()
        )
        n_scored.append(ranking.n_scored)
    assert np.mean(n_scored) < 600


@pytest.mark.parametrize("long_cells", [0, 5_000, 1 << 24])
def test_batched_ranking_is_exact_when_float32_scores_would_tie(
    monkeypatch, long_cells
):
    monkeypatch.setattr(block_max_index, "_LONG_CELLS", long_cells)
    monkeypatch.setattr(block_max_index, "_BATCH_QUERIES", 7)
    rng = np.random.default_rng(2)
    term_mask = np.tile(rng.random((50, 300)) < 2 / np.arange(2, 302), (10, 1))
    impacts = term_mask * (1 + rng.random(term_mask.shape) * 1e-7)
    index = BlockMaxIndex(
        Lists.of_sizes(np.nonzero(term_mask)[1], term_mask.sum(axis=1)),
        impacts[term_mask],
        np.arange(500),
    )
    queries = Lists.of_arrays(
        [
            *map(np.flatnonzero, term_mask[:20]),
            np.array([9, 1, 9, 1, 9]),
            np.zeros(0, int),
        ]
    )
    weights = 1 + rng.random(len(queries.values))
    rankings = index.top_k_of_each(queries, weights, np.zeros(len(queries)), 5)
    for terms, query_weights, ranking in zip(
        queries, Lists(weights, queries.offsets), rankings, strict=True
    ):
        quantized_scores = np.ceil(
            impacts[:, terms] * query_weights / block_max_index.SCORE_UNIT
        ).sum(axis=1)
        top_docs = [
            doc
            for doc in np.argsort(-quantized_scores, kind="stable")[:5]
            if quantized_scores[doc]
        ]
        assert ranking.docs.tolist() == top_docs
        assert (
            ranking.scores.tolist()
            == (quantized_scores[top_docs] * block_max_index.SCORE_UNIT).tolist()
        )
        thresholds = np.array([min(ranking.scores, default=0), 1e6])
        matched, pruned = index.top_k_of_each(
            Lists.of_arrays([terms] * 2), np.tile(query_weights, 2), thresholds, 5
        )
        assert (matched.docs.tolist(), pruned.n_scored) == (top_docs, 0)


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize("task_terms", [400, 8_000_000])
def test_ranking_matches_brute_force_regardless_of_sharding(
    spark, monkeypatch, task_terms
):
    monkeypatch.setattr(search, "_MERGE_FAN_IN", 3)
    texts = [
        *(generate_text(seed, 5 + seed % 40) for seed in range(120)),
        *["Same, same-but different"] * 9,
        None,
        "",
        "?!",
    ]
    docs = [*enumerate(texts), (7, texts[7]), (999, generate_text("long", 3_000))]
    queries = [*docs[::6], (7_000, "SAME"), (7_001, None), (7_002, "unheard"), docs[-1]]
    result = search.bm25_top_k(
        with_conflicting_columns(
            corpus(spark, [*docs, (None, "same")]), "shard", "score"
        ),
        with_conflicting_columns(
            create_df(spark, "query_id long, text string", [*queries, (None, "same")]),
            "term",
        ),
        k=4,
        task_terms=task_terms,
    )
    assert_same_ranking(result, brute_force_top_k(docs, queries, 4))


def test_merges_rows_by_query_id_and_handles_empty_inputs(spark):
    docs = [(1, "a b"), (2, "b c")]
    queries_df = create_df(
        spark, "query_id long, text string", [(5, "a"), (5, "a"), (5, "c")]
    )
    assert_same_ranking(
        search.bm25_top_k(corpus(spark, docs), queries_df),
        brute_force_top_k(docs, [(5, "a a c")], 10),
    )
    assert_rows(search.bm25_top_k(corpus(spark, []), queries_df), [])
    assert_rows(search.bm25_top_k(corpus(spark, docs), queries_df.limit(0)), [])


def test_find_similar_documents_queries_corpus_with_every_fiftieth_document(
    spark, medium_landing
):
    docs = rows_of(
        read_table(spark, medium_landing, "documents").select("doc_id", "text")
    )
    expected = brute_force_top_k(docs, [row for row in docs if row[0] % 50 == 0], 10)
    assert_same_ranking(find_similar_documents(spark, medium_landing), expected)
