"""Count byte-pair encoding (BPE) tokens without materializing them."""

import itertools
import json
import os
import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from heapq import heapify, heappop, heappush
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from tokenizers.pre_tokenizers import ByteLevel

# Symbols are integer ids: the 256 bytes, then merged tokens. ``merges[left][right]`` is a pair's rank and merged id.
Merges = Sequence[Mapping[int, tuple[int, int]]]
_NO_SYMBOL = 256

# A space after a non-whitespace character is always a pre-token boundary, so texts can be split into chunks there.
_CHUNK_END = re.compile(r" (?<=\S )")
_CACHE_MAX_ENTRIES = 1_000_000
_CACHE_MAX_KEY_LENGTH = 40


def count_bpe_tokens(data: bytes, merges: Merges) -> int:
    """Count the symbols left after applying all BPE merges, lowest rank first and leftmost on ties.

    Symbols form a doubly linked list, and candidate pairs are kept in a heap. Entries made stale by a merge
    are deleted lazily: they are skipped when popped. This takes ``O(n log n)`` time for any input.
    """
    # The end sentinel also serves as the first symbol's predecessor, at index -1.
    symbols = [*data, _NO_SYMBOL]
    next_index = list(range(1, len(data) + 1))
    prev_index = list(range(-1, len(data)))
    pairs = [merges[left].get(right) for left, right in zip(data, symbols[1:])] + [None]
    heap = [(pair[0], left) for left, pair in enumerate(pairs) if pair]
    heapify(heap)
    n_merges = 0
    while heap:
        rank, left = heappop(heap)
        pair = pairs[left]
        if not pair or pair[0] != rank:
            continue
        predecessor, right = prev_index[left], next_index[left]
        successor = next_index[left] = next_index[right]
        prev_index[successor], pairs[right] = left, None
        merged = symbols[left] = pair[1]
        n_merges += 1
        pair = pairs[left] = merges[merged].get(symbols[successor])
        if pair:
            heappush(heap, (pair[0], left))
        pair = pairs[predecessor] = merges[symbols[predecessor]].get(merged)
        if pair:
            heappush(heap, (pair[0], predecessor))
    return len(data) - n_merges


class _TokenCountCache(dict):
    """Caches the token counts of short strings. A cache hit needs no Python function call.

    When full, it evicts the newer half, because common words tend to be inserted first.
    """

    def __init__(self, count: Callable[[str], int]) -> None:
        self._count = count

    def __missing__(self, text: str) -> int:
        count = self._count(text)
        if len(self) >= _CACHE_MAX_ENTRIES:
            for _ in range(_CACHE_MAX_ENTRIES // 2):
                self.popitem()
        if len(text) <= _CACHE_MAX_KEY_LENGTH:
            self[text] = count
        return count


class TokenCounter:
    """Counts the tokens in individual texts for one byte-level vocabulary."""

    def __init__(self, merges: Merges, special_tokens: Sequence[str]) -> None:
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self._special = re.compile("|".join(map(re.escape, longest_first)) or "(?!)")
        self._pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
        self._merges = merges
        self._after_space = _TokenCountCache(self._count_after_space)

    def count(self, text: str | None) -> int:
        segments = self._special.split(text or "")
        n_tokens = len(segments) - 1
        for segment in segments:
            chunks = iter(_CHUNK_END.split(segment))
            n_tokens += self._count_chunk(next(chunks)) + sum(
                map(self._after_space.__getitem__, chunks)
            )
        return n_tokens

    def forget(self) -> None:
        """Clear the cache eagerly; a worker is reused for other tasks long before garbage collection runs."""
        self._after_space.clear()

    def _count_after_space(self, chunk: str) -> int:
        if chunk.isalpha():
            return count_bpe_tokens(b" " + chunk.encode(), self._merges)
        return self._count_chunk(" " + chunk)

    def _count_chunk(self, chunk: str) -> int:
        n_tokens = 0
        for _, (start, end) in self._pre_tokenize(chunk):
            word = chunk[start + 1 : end]
            if chunk[start] == " " and word.isalpha():
                n_tokens += self._after_space[word]
            else:
                n_tokens += count_bpe_tokens(chunk[start:end].encode(), self._merges)
        return n_tokens


def _bytes_to_unicode() -> list[str]:
    """Map each byte to its character in vocabulary files: visible Latin-1 to itself, the rest to U+0100 onwards."""
    substitutes = map(chr, itertools.count(256))
    return [
        char if char.isprintable() and char != " " else next(substitutes)
        for char in map(chr, range(256))
    ]


def _build_merge_table(pairs: Sequence[Sequence[str]]) -> Merges:
    tokens = dict.fromkeys([*_bytes_to_unicode(), "", *map("".join, pairs)])
    symbol_ids = {token: symbol_id for symbol_id, token in enumerate(tokens)}
    merges = [{} for _ in symbol_ids]
    for rank, (left, right) in enumerate(pairs):
        merges[symbol_ids[left]][symbol_ids[right]] = (rank, symbol_ids[left + right])
    return merges


def read_vocabulary(path: str) -> tuple[Merges, list[str]]:
    """Read the merges and special tokens of a ``tokenizer.json``, rejecting configs that would be miscounted."""
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        (model["type"], pre_tokenizer.get("type"), pre_tokenizer.get("use_regex", True))
        != ("BPE", "ByteLevel", True)
        or config["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or any(map(model.get, unsupported_options))
        or any(
            token[option]
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip")
        )
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    pairs = [
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    ]
    return _build_merge_table(pairs), [token["content"] for token in added_tokens]


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def with_token_counts(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``n_tokens``, the number of byte-level BPE tokens in each full ``text``.

    A special token inside a text counts as one token; none are added. Null and empty texts have
    0 tokens. All rows are kept, including duplicates, and an existing ``n_tokens`` column is replaced.
    Nothing is shuffled, and only the vocabulary is broadcast.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(
        read_vocabulary(tokenizer_path)
    )

    @arrow_udf("long")
    def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = TokenCounter(*vocabulary.value)
        for texts in batches:
            yield pa.array([counter.count(text.as_py()) for text in texts], pa.int64())
        counter.forget()

    return docs.withColumn("n_tokens", count_tokens("text"))
