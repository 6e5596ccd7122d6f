"""Find similar pairs between two bounded collections of ordered sets by traversing a trie.

Sets with a common prefix share a path, so a probe's overlap with that prefix is computed once for all of them.
All probes traverse the trie together. A subtree is pruned for a probe as soon as the remaining tokens, in either
the probe or the subtree, cannot reach the overlap required by even the smallest set in that subtree.
"""

from dataclasses import dataclass, field
from fractions import Fraction
from itertools import groupby

import numpy as np

from trophylake.llm.words import Lists


@dataclass(frozen=True)
class OrderedSets:
    """Sets stored as ascending token ids. ``sizes`` includes tokens omitted because they occur in no other set."""

    tokens: Lists
    sizes: np.ndarray


@dataclass
class Node:
    """A compressed trie node, holding a non-branching token sequence and the subtree below it."""

    edge: np.ndarray
    longest_rest: int
    smallest_size: int
    ending_sets: list[int] = field(default_factory=list)
    children: list["Node"] = field(default_factory=list)


def build_tree(sets: OrderedSets) -> Node:
    """Build a compressed trie from ``sets``, which must contain at least one set."""
    paths = list(sets.tokens)
    lengths = sets.tokens.sizes
    sorted_ids = sorted(
        range(len(paths)), key=lambda set_id: paths[set_id].astype(">u4").tobytes()
    )
    roots: list[Node] = []
    stack = [(sorted_ids, 0, roots)]
    while stack:
        set_ids, start, siblings = stack.pop()
        # The paths are sorted, so the common prefix of the first and last is shared by all.
        first = paths[set_ids[0]]
        last = paths[set_ids[-1]]
        end = min(len(first), len(last))
        mismatches = np.flatnonzero(first[start:end] != last[start:end])
        end = start + mismatches[0] if len(mismatches) else end
        node = Node(
            first[start:end], lengths[set_ids].max() - end, sets.sizes[set_ids].min()
        )
        siblings.append(node)
        node.ending_sets = [set_id for set_id in set_ids if lengths[set_id] == end]
        for _, branch in groupby(
            set_ids[len(node.ending_sets) :],
            lambda set_id, depth=end: paths[set_id][depth],
        ):
            stack.append((list(branch), end, node.children))
    return roots[0]


def _pack_bits(bit_indexes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pack ascending bit indexes into 64-bit words and return the word indexes and their bitmasks."""
    word_indexes = bit_indexes >> 6
    starts = np.flatnonzero(np.diff(word_indexes, prepend=-1))
    return word_indexes[starts], np.bitwise_or.reduceat(
        np.uint64(1) << (bit_indexes & 63).astype(np.uint64), starts
    )


class _ProbeBitsets:
    """One bitset per probe set, used to count overlap with an edge 64 tokens at a time."""

    def __init__(self, tokens: Lists, n_tokens: int) -> None:
        self._row_words = n_tokens // 64 + 1
        self._ends = tokens.offsets[1:]
        self._set_bits = (
            tokens.owners.astype(np.int64) * (64 * self._row_words) + tokens.values
        )
        self._words = np.zeros(len(tokens) * self._row_words, np.uint64)
        self._words.put(*_pack_bits(self._set_bits))

    def count_among(self, probe_ids: np.ndarray, edge: np.ndarray) -> np.ndarray:
        word_indexes, masks = _pack_bits(edge)
        intersection = (
            self._words.take(probe_ids[:, None] * self._row_words + word_indexes)
            & masks
        )
        return np.bitwise_count(intersection).sum(axis=1, dtype=np.int64)

    def count_after(self, probe_ids: np.ndarray, token: int) -> np.ndarray:
        return self._ends[probe_ids] - np.searchsorted(
            self._set_bits, probe_ids * (64 * self._row_words) + token, "right"
        )


def find_similar_pairs(
    indexed_sets: OrderedSets,
    probe_sets: OrderedSets,
    n_tokens: int,
    threshold: Fraction,
) -> np.ndarray:
    """Return a boolean matrix marking the (indexed, probe) pairs with Jaccard similarity of at least ``threshold``."""
    bitsets = _ProbeBitsets(probe_sets.tokens, n_tokens)
    is_similar = np.zeros((len(indexed_sets.sizes), len(probe_sets.sizes)), bool)

    def meets_threshold(overlap: np.ndarray, size_sum: np.ndarray) -> np.ndarray:
        return (
            overlap * threshold.denominator
            >= (size_sum - overlap) * threshold.numerator
        )

    stack = [(build_tree(indexed_sets), np.arange(len(probe_sets.sizes)), 0)]
    while stack:
        node, active_ids, overlap = stack.pop()
        overlap = overlap + bitsets.count_among(active_ids, node.edge)
        for set_id in node.ending_sets:
            is_similar[set_id, active_ids] = meets_threshold(
                overlap, probe_sets.sizes[active_ids] + indexed_sets.sizes[set_id]
            )
        if node.children:
            max_remaining = np.minimum(
                bitsets.count_after(active_ids, node.edge.max(initial=-1)),
                node.longest_rest,
            )
            may_match = meets_threshold(
                overlap + max_remaining,
                probe_sets.sizes[active_ids] + node.smallest_size,
            )
            if may_match.any():
                active_ids, overlap = active_ids[may_match], overlap[may_match]
                stack.extend((child, active_ids, overlap) for child in node.children)
    return is_similar
