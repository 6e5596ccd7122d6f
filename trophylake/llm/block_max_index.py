"""Inverted index for a single shard, with top-k search using block-max WAND pruning.

Following Ding and Suel, "Faster Top-k Document Retrieval Using Block-Max Indexes", a document is scored only
if the sum of its posting blocks' maxima reaches the current k-th best score. This implementation vectorizes
that check over all documents in the shard instead of advancing one cursor per term. Short posting lists are
scanned in full, which is cheaper than bounding them. Long lists, which hold most of a query's postings,
are bounded by their block maxima and evaluated only for documents that pass the check.

Queries are batched so that their block upper bounds take a single matrix multiplication. Pruning uses single
precision; the few documents in or within rounding error of the top k are then rescored exactly.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from trophylake.llm.words import Lists, concat_ranges

# Each term's score contribution is quantized to a multiple of this unit, so sums are exact in any order and
# identical documents get identical scores across shards.
SCORE_UNIT = 2.0**-30

# A posting list is long if it covers more than this fraction of the shard's documents, subject to _LONG_CELLS.
_LONG_LIST_SHARE = 1 / 20
_LONG_CELLS = 1 << 24
# Cap blocks by document count and by postings (in average-length documents): long documents need tight bounds.
_BLOCK_DOCS = 3
_BLOCK_MEAN_DOCS = 2
_BLOCK_POSTINGS = 8
_POSTINGS_PER_BATCH = 1 << 18
_BATCH_QUERIES = 256
_BATCH_CELLS = 1 << 21


class Ranking(NamedTuple):
    docs: np.ndarray
    scores: np.ndarray
    n_scored: int


class _ShortPostingLists:
    """Posting lists of ``(document, impact)``, padded to whole blocks, which copy faster than single postings."""

    def __init__(self, sizes: np.ndarray, n_docs: int) -> None:
        self._n_blocks = -(-sizes // _BLOCK_POSTINGS)
        self._first_block = np.cumsum(self._n_blocks) - self._n_blocks
        self._ends, shape = self._first_block * _BLOCK_POSTINGS, (
            self._n_blocks.sum(),
            _BLOCK_POSTINGS,
        )
        self._docs = np.zeros(shape, np.min_scalar_type(n_docs))
        self._impacts = np.zeros(shape, np.float32)

    def extend(
        self,
        term_ids: np.ndarray,
        sizes: np.ndarray,
        docs: np.ndarray,
        impacts: np.ndarray,
    ) -> None:
        """Append ``sizes[i]`` postings to the list for ``term_ids[i]``. The term IDs must be distinct."""
        slots = concat_ranges(self._ends[term_ids], sizes)
        self._docs.put(slots, docs)
        self._impacts.put(slots, impacts)
        self._ends[term_ids] += sizes

    def scores(
        self, term_ids: np.ndarray, weights: np.ndarray, n_docs: int
    ) -> np.ndarray:
        """Return every document's partial score from the short posting lists for ``term_ids``."""
        scores = np.zeros(n_docs, np.float32)
        n_blocks = self._n_blocks[term_ids]
        blocks = concat_ranges(self._first_block[term_ids], n_blocks)
        contributions = self._impacts.take(blocks, axis=0).ravel()
        contributions *= np.repeat(
            weights.astype(np.float32), n_blocks * _BLOCK_POSTINGS
        )
        np.add.at(scores, self._docs.take(blocks, axis=0).ravel(), contributions)
        return scores


class _LongPostingLists:
    """Dense posting lists with random access by document and a maximum impact per block of documents."""

    def __init__(self, impacts: np.ndarray, block_starts: np.ndarray) -> None:
        self._impacts = impacts
        self._maxima = np.stack(
            [
                block.max(axis=0, initial=0)
                for block in np.split(impacts, block_starts[1:])
            ]
        ).T

    def bounds(self, weights: np.ndarray) -> np.ndarray:
        """Return per-block upper bounds on the long lists' score contribution, for each row of ``weights``."""
        return weights @ self._maxima

    def scores(self, weights: np.ndarray, docs: np.ndarray) -> np.ndarray:
        """Return the partial scores of ``docs`` from the long posting lists."""
        return self._impacts.take(docs, axis=0) @ weights


class BlockMaxIndex:
    def __init__(
        self, doc_terms: Lists, impacts: np.ndarray, tie_order: np.ndarray
    ) -> None:
        """Index each document's distinct terms. Score ties are broken by ascending ``tie_order``."""
        self._tie_order = tie_order
        self._n_docs = len(doc_terms)
        self._terms, n_postings = np.unique(doc_terms.values, return_counts=True)
        self._doc_lists = Lists(np.empty(len(impacts), np.int32), doc_terms.offsets)
        self._impacts = impacts

        long_term_ids = np.flatnonzero(n_postings > _LONG_LIST_SHARE * self._n_docs)
        long_term_ids = long_term_ids[np.argsort(-n_postings[long_term_ids])][
            : _LONG_CELLS // max(self._n_docs, 1)
        ]
        self._n_long = len(long_term_ids)
        self._long_number = np.full(len(n_postings), -1, np.int32)
        self._long_number[long_term_ids] = np.arange(len(long_term_ids))

        self._short = _ShortPostingLists(
            np.where(self._long_number < 0, n_postings, 0), self._n_docs
        )
        long_impacts = np.zeros((self._n_docs, len(long_term_ids)), np.float32)
        for start in range(0, len(impacts), _POSTINGS_PER_BATCH):
            self._file_postings(
                doc_terms,
                start,
                min(start + _POSTINGS_PER_BATCH, len(impacts)),
                long_impacts,
            )
        block_usage = np.maximum(
            doc_terms.sizes * self._n_docs / max(_BLOCK_MEAN_DOCS * len(impacts), 1),
            1 / _BLOCK_DOCS,
        )
        blocks = np.floor(np.cumsum(block_usage) - block_usage)
        _, block_starts, self._block_of = np.unique(
            blocks, return_index=True, return_inverse=True
        )
        self._long = _LongPostingLists(long_impacts, block_starts)

    def _file_postings(
        self, doc_terms: Lists, start: int, end: int, long_impacts: np.ndarray
    ) -> None:
        batch = Lists(
            doc_terms.values[start:end], np.clip(doc_terms.offsets, start, end) - start
        )
        term_order, (terms, sizes) = np.argsort(batch.values), np.unique(
            batch.values, return_counts=True
        )
        term_ids = np.searchsorted(self._terms, terms)
        self._doc_lists.values[start + term_order] = np.repeat(term_ids, sizes)
        docs = batch.owners[term_order]
        impacts = self._impacts[start + term_order]
        is_short = self._long_number[term_ids] < 0
        long_indices = np.repeat(self._long_number[term_ids], sizes)
        in_long_list = long_indices >= 0
        long_impacts[docs[in_long_list], long_indices[in_long_list]] = impacts[
            in_long_list
        ]
        self._short.extend(
            term_ids[is_short],
            sizes[is_short],
            docs[~in_long_list],
            impacts[~in_long_list],
        )

    def top_k(self, terms: np.ndarray, weights: np.ndarray, k: int) -> Ranking:
        """Return the top ``k`` documents matching any query term, ranked by the sum of weight times impact."""
        return next(
            self.top_k_of_each(Lists.of_arrays([terms]), weights, np.zeros(1), k)
        )

    def top_k_of_each(
        self, queries: Lists, weights: np.ndarray, floors: np.ndarray, k: int
    ) -> Iterator[Ranking]:
        """Yield the :meth:`top_k` result for each query. Documents scoring below the query's floor may be omitted."""
        batch_size = max(
            1,
            min(
                _BATCH_QUERIES,
                _BATCH_CELLS // max(self._n_docs // _BLOCK_DOCS, self._n_long, 1),
            ),
        )
        for start in range(0, len(queries), batch_size):
            offsets = queries.offsets[start : start + batch_size + 1]
            term_slice = slice(offsets[0], offsets[-1])
            batch = Lists(queries.values[term_slice], offsets - offsets[0])
            yield from self._search(
                batch,
                weights[term_slice] / SCORE_UNIT,
                floors[start : start + batch_size] / SCORE_UNIT,
                k,
            )

    def _search(
        self, queries: Lists, weights: np.ndarray, floors: np.ndarray, k: int
    ) -> Iterator[Ranking]:
        terms, inverse = np.unique(queries.values, return_inverse=True)
        vocab_indices = np.searchsorted(self._terms, terms)
        in_vocab = vocab_indices < len(self._terms)
        in_vocab[in_vocab] = self._terms[vocab_indices[in_vocab]] == terms[in_vocab]
        encoded_queries = Lists(vocab_indices[inverse], queries.offsets).where(
            in_vocab[inverse]
        )
        weights = weights[in_vocab[inverse]]

        long_indices = self._long_number[encoded_queries.values]
        long_weights = np.zeros((len(encoded_queries), self._n_long), np.float32)
        is_long = long_indices >= 0
        np.add.at(
            long_weights,
            (encoded_queries.owners[is_long], long_indices[is_long]),
            weights[is_long].astype(np.float32),
        )
        term_positions = np.zeros(
            len(self._terms), np.min_scalar_type(encoded_queries.sizes.max())
        )
        batch = zip(
            encoded_queries,
            Lists(weights, encoded_queries.offsets),
            long_weights,
            self._long.bounds(long_weights),
            floors,
        )
        for term_ids, query_weights, query_long_weights, block_bounds, floor in batch:
            short_scores = self._short.scores(term_ids, query_weights, self._n_docs)
            bounds = short_scores + block_bounds.take(self._block_of)
            docs, n_scored = self._contenders(
                short_scores, bounds, query_long_weights, len(term_ids), floor, k
            )
            scores = self._exact_scores(term_ids, query_weights, docs, term_positions)
            top_indices = np.lexsort((self._tie_order[docs], -scores))[:k]
            yield Ranking(docs[top_indices], scores[top_indices] * SCORE_UNIT, n_scored)

    def _contenders(
        self,
        short_scores: np.ndarray,
        bounds: np.ndarray,
        long_weights: np.ndarray,
        n_terms: int,
        floor: float,
        k: int,
    ) -> tuple[np.ndarray, int]:
        """Return the candidates for the top ``k`` and the number of documents scored against the long lists."""
        candidates = np.zeros(0, np.intp)
        scores = np.zeros(0, np.float32)
        n_scored = 0
        threshold = _pruning_threshold(floor, n_terms)
        # Score documents with high upper bounds first to raise the pruning threshold early.
        pivots = np.flatnonzero(bounds >= threshold)
        docs = pivots[_select_candidate_indices(bounds[pivots], 4 * k)]
        while len(docs):
            candidates = np.concatenate([candidates, docs])
            scores = np.concatenate(
                [scores, short_scores[docs] + self._long.scores(long_weights, docs)]
            )
            n_scored, bounds[docs] = n_scored + len(docs), 0
            if len(scores) >= k:
                threshold = max(
                    threshold, _pruning_threshold(np.partition(scores, -k)[-k], n_terms)
                )
            candidates = candidates[scores >= threshold]
            scores = scores[scores >= threshold]
            pivots = np.flatnonzero(bounds >= threshold)
            docs = pivots[_select_candidate_indices(bounds[pivots], 4 * n_scored)]
        return candidates, n_scored

    def _exact_scores(
        self,
        term_ids: np.ndarray,
        weights: np.ndarray,
        docs: np.ndarray,
        term_positions: np.ndarray,
    ) -> np.ndarray:
        """Score ``docs`` in multiples of ``SCORE_UNIT``. ``term_positions`` is a zeroed per-term scratch buffer."""
        scores = np.zeros(len(docs))
        if not len(docs):
            return scores
        starts = self._doc_lists.offsets[docs]
        ends = self._doc_lists.offsets[docs + 1]
        doc_term_ids = Lists.of_arrays(
            [self._doc_lists.values[start:end] for start, end in zip(starts, ends)]
        )
        # A query may contain duplicate terms; each iteration processes one occurrence of each term.
        while len(term_ids):
            term_positions[term_ids] = positions = np.arange(1, len(term_ids) + 1)
            query_positions = term_positions.take(doc_term_ids.values)
            is_pending = term_positions[term_ids] != positions
            hits = np.flatnonzero(query_positions > 0)
            doc_indices = np.repeat(
                np.arange(len(docs)),
                np.diff(np.searchsorted(hits, doc_term_ids.offsets)),
            )
            impacts = self._impacts.take(
                hits + (starts - doc_term_ids.offsets[:-1]).take(doc_indices)
            )
            scores += np.bincount(
                doc_indices,
                np.ceil(weights.take(query_positions.take(hits) - 1) * impacts),
                len(docs),
            )
            term_positions[term_ids] = 0
            term_ids = term_ids[is_pending]
            weights = weights[is_pending]
        return scores


def _pruning_threshold(score: float, n_terms: int) -> np.float32:
    """Return a positive threshold that allows for rounding error in both ``score`` and any score compared to it."""
    return np.float32(max(score * (1 - (n_terms + 8) * 2.0**-22) - n_terms, 2.0**-126))


def _select_candidate_indices(bounds: np.ndarray, n_chunks: int) -> np.ndarray:
    """Return the index of the highest bound in each of ``n_chunks`` chunks, or all indices if too few to chunk."""
    chunk_size = len(bounds) // n_chunks
    if chunk_size < 2:
        return np.arange(len(bounds))
    return bounds[: chunk_size * n_chunks].reshape(n_chunks, chunk_size).argmax(
        axis=1
    ) + chunk_size * np.arange(n_chunks)
