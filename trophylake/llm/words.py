"""Tokenize Arrow text columns into flat arrays of word hashes, inside a task."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Intermediate arrays are many times larger than the text, so a task processes this many bytes at a time.
_SLICE_BYTES = 1 << 20

_IS_NOT_SPACE = np.array([not bytes([byte]).isspace() for byte in range(256)])
_IS_TERM_BYTE = np.array([bytes([byte]).isalnum() or byte > 127 for byte in range(256)])
_GOLDEN_RATIO = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class Lists:
    """A ragged array with one list per text: list ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_sizes(cls, values: np.ndarray, sizes: np.ndarray | list[int]) -> "Lists":
        return cls(values, np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]))

    @classmethod
    def of_arrays(cls, arrays: list[np.ndarray]) -> "Lists":
        return cls.of_sizes(np.concatenate(arrays), [len(array) for array in arrays])

    @classmethod
    def from_arrow(cls, column: pa.Array | pa.ChunkedArray) -> "Lists":
        sizes = pc.list_value_length(column).fill_null(0)
        return cls.of_sizes(pc.list_flatten(column).to_numpy(), sizes.to_numpy())

    def to_arrow(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), self.values)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        bounds = self.offsets.tolist()
        return (self.values[start:end] for start, end in zip(bounds, bounds[1:]))

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The parent list index of each value."""
        return np.repeat(np.arange(len(self), dtype=np.int32), self.sizes)

    def where(self, mask: np.ndarray) -> "Lists":
        """Filter each list to the values where ``mask`` is true."""
        return Lists(
            self.values[mask], np.concatenate([[0], np.cumsum(mask)])[self.offsets]
        )


def split_batch_by_size(
    batch: pa.RecordBatch, sizes: np.ndarray, target_size: int
) -> Iterator[pa.RecordBatch]:
    """Split a batch into non-empty batches whose row ``sizes`` add up to about ``target_size``."""
    _, starts = np.unique(
        np.cumsum(sizes, dtype=np.int64) // target_size, return_index=True
    )
    return (
        batch.slice(start, end - start)
        for start, end in zip(starts, [*starts[1:], len(batch)])
    )


def split_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into non-empty batches of about a megabyte of ``text``. Individual texts are never split."""
    for batch in batches:
        yield from split_batch_by_size(
            batch, pc.binary_length(batch["text"]).fill_null(0).to_numpy(), _SLICE_BYTES
        )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer in place: a bijection in which every input bit affects every output bit."""
    values ^= values >> 30
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def _hash_byte_spans(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return a 64-bit hash of each span, read eight bytes at a time. ``data`` must end in eight padding bytes."""
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))

    def hash_chunks(positions: np.ndarray, n_remaining: np.ndarray) -> np.ndarray:
        chunks = uint64_view[positions] << (64 - 8 * np.minimum(n_remaining, 8)).view(
            np.uint64
        )
        return mix64(chunks + n_remaining.view(np.uint64) * _GOLDEN_RATIO)

    hashes = hash_chunks(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    n_extra = (lengths[long_spans] - 1) // 8
    span_ids = np.repeat(long_spans, n_extra)
    offsets = 8 * concat_ranges(np.ones_like(long_spans), n_extra)
    np.add.at(
        hashes,
        span_ids,
        hash_chunks(starts[span_ids] + offsets, lengths[span_ids] - offsets),
    )
    return hashes.view(np.int64)


def _words(
    texts: pa.Array, is_word_byte: np.ndarray, prefix_lengths: Iterable[int] = ()
) -> list[Lists]:
    """Hash each text's runs of ``is_word_byte`` bytes: first in full, then truncated to each of ``prefix_lengths``."""
    padded = pc.binary_join_element_wise(
        texts.cast(pa.string()).fill_null(""), "", " " * 8
    )
    offsets = np.frombuffer(padded.buffers()[1], np.int32, len(padded) + 1)
    data = np.frombuffer(padded.buffers()[2], np.uint8, offsets[-1])
    starts, ends = (
        np.flatnonzero(np.diff(is_word_byte.take(data), prepend=False)).reshape(-1, 2).T
    )
    span_lengths = [
        ends - starts,
        *(np.minimum(ends - starts, n_bytes) for n_bytes in prefix_lengths),
    ]
    return [
        Lists(_hash_byte_spans(data, starts, lengths), np.searchsorted(starts, offsets))
        for lengths in span_lengths
    ]


def hash_whitespace_tokens(texts: pa.Array) -> Lists:
    """Hash the tokens delimited by ASCII whitespace, with A-Z lower-cased. A null text has no tokens."""
    return _words(pc.ascii_lower(texts), _IS_NOT_SPACE)[0]


def hash_terms(texts: pa.Array) -> Lists:
    """Hash the lower-cased runs of Unicode letters, marks and digits. A null text has no terms."""
    return hash_terms_and_stems(texts, ())[0]


def hash_terms_and_stems(texts: pa.Array, stem_bytes: Iterable[int]) -> list[Lists]:
    """Return the result of :func:`hash_terms`, then the term prefix hashes for each length in ``stem_bytes``."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\pL\pM\pN\x00-\x7F]", " "
    )
    return _words(normalized, _IS_TERM_BYTE, stem_bytes)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` into one array."""
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(
        sizes.sum()
    )
