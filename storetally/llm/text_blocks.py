"""Vectorized splitting and hashing of words and lines, computed directly on Arrow buffers within a task."""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 2**19
# Added to each row's size, so that a block of tiny texts has a bounded number of rows.
ROW_OVERHEAD_BYTES = 256
RUN_ROWS = 2**16

# An odd base for polynomial hashes modulo 2**64, and its inverse.
HASH_BASE = 0x9E3779B97F4A7C15
HASH_BASE_INVERSE = pow(HASH_BASE, -1, 2**64)
PAGE_BITS = 10
PAGE_SIZE = 2**PAGE_BITS


def iter_blocks(
    texts: pa.Array, *other_cols: pa.Array, block_bytes: int = BLOCK_BYTES
) -> Iterator[tuple[pa.Array, ...]]:
    """Yield column slices of about ``block_bytes``. Texts are never split, so peak memory depends on the longest."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + ROW_OVERHEAD_BYTES
    block_starts = np.flatnonzero(
        run_start_mask((np.cumsum(sizes) - sizes) // block_bytes)
    )
    for start, end in pairwise([*block_starts, len(texts)]):
        yield tuple(column[start:end] for column in (texts, *other_cols))


def rebatch_by_group(
    batches: Iterator[pa.RecordBatch],
    find_group_starts: Callable[[pa.RecordBatch], np.ndarray],
) -> Iterator[pa.RecordBatch]:
    """Rebatch a task's rows so that no group is split. ``find_group_starts`` returns row indices where groups begin."""
    buffer, buffered_rows = [], 0
    for batch in batches:
        if buffered_rows >= RUN_ROWS and len(starts := find_group_starts(batch)):
            yield pa.concat_batches([*buffer, batch[: starts[0]]])
            buffer = []
            buffered_rows = 0
            batch = batch[starts[0] :]
        buffer.append(batch)
        buffered_rows += len(batch)
    if buffered_rows:
        yield pa.concat_batches(buffer)


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser to unsigned 64-bit values, so that every input bit affects all output bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


class Ragged(NamedTuple):
    """A ragged array with one list per text, stored contiguously: text ``i`` has ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_sizes(cls, values: np.ndarray, sizes: np.ndarray) -> "Ragged":
        return cls(values, np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64))

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each value belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.sizes)

    def lists(self) -> list[np.ndarray]:
        return [self.values[start:end] for start, end in pairwise(self.bounds.tolist())]

    def to_arrow(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(self.bounds.astype(np.int32), self.values)

    def tally(self) -> tuple["Ragged", np.ndarray]:
        """Return each text's distinct values in ascending order, and their counts within that text."""
        ordered = Ragged(self.values.copy(), self.bounds)
        for values in ordered.lists():
            values.sort()
        is_run_start = run_start_mask(ordered.values)
        is_run_start[self.bounds[:-1][self.sizes > 0]] = True
        starts = np.flatnonzero(is_run_start)
        return Ragged(
            ordered.values[starts], np.searchsorted(starts, self.bounds)
        ), np.diff(starts, append=len(is_run_start))


class TextBlock:
    """Texts stored in one UTF-8 byte array, each terminated by a line feed. Words are delimited by ASCII whitespace."""

    def __init__(self, texts: pa.Array):
        terminated_texts = pc.binary_join_element_wise(
            texts.cast(pa.string()), "", "\n"
        )
        _, offsets, data = terminated_texts.buffers()
        self.offsets = np.frombuffer(offsets, np.int32, len(texts) + 1).astype(np.int64)
        self.data = np.frombuffer(data, np.uint8, self.offsets[-1])

    def word_spans(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end byte offsets of every word."""
        in_word = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
        return boundaries[0::2], boundaries[1::2]

    def line_spans(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end byte offsets of every line."""
        ends = np.flatnonzero(self.data == 0x0A)
        return np.concatenate([[0], ends[:-1] + 1]), ends

    def hashed(self, *span_sets: tuple[np.ndarray, np.ndarray]) -> list[Ragged]:
        """Return the 64-bit polynomial hashes of the bytes in each set of spans, grouped by text.

        Each byte's power of the base is factored into a per-page and a within-page power, so that only the latter has
        to be applied to every byte.
        """
        num_pages = len(self.data) // PAGE_SIZE + 1
        padded = np.pad(
            self.data, (1, num_pages * PAGE_SIZE - len(self.data) - 1)
        ).reshape(num_pages, PAGE_SIZE)
        sums = padded * _modular_powers(HASH_BASE, PAGE_SIZE)
        np.cumsum(sums, axis=1, out=sums)
        page_powers = _modular_powers(HASH_BASE, num_pages, PAGE_SIZE)
        page_prefix_sums = (
            np.cumsum(sums[:, -1] * page_powers) - sums[:, -1] * page_powers
        )
        page_shifts = _modular_powers(HASH_BASE_INVERSE, num_pages, PAGE_SIZE)
        shifts = _modular_powers(HASH_BASE_INVERSE, PAGE_SIZE)

        def get_prefix_sums(positions: np.ndarray) -> np.ndarray:
            page_ids = positions >> PAGE_BITS
            return page_prefix_sums[page_ids] + page_powers[page_ids] * sums.take(
                positions
            )

        def hash_spans(starts: np.ndarray, ends: np.ndarray) -> Ragged:
            shifted = (get_prefix_sums(ends) - get_prefix_sums(starts)) * page_shifts[
                starts >> PAGE_BITS
            ]
            hashes = shifted * shifts[starts & (PAGE_SIZE - 1)] + (ends - starts).view(
                np.uint64
            )
            return Ragged(splitmix64_mix(hashes), np.searchsorted(starts, self.offsets))

        return [hash_spans(*spans) for spans in span_sets]


def hash_lowercase_words(texts: pa.Array) -> Ragged:
    """Return the hashes of each text's lowercased words."""
    block = TextBlock(pc.utf8_lower(texts))
    return block.hashed(block.word_spans())[0]


def hash_word_windows(
    word_hashes: Ragged, ngram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of the n-gram starting at each word, and a mask of the n-grams that fit within their text."""
    remaining_words = np.repeat(word_hashes.bounds[1:], word_hashes.sizes) - np.arange(
        len(word_hashes.values)
    )
    hashes = word_hashes.values.copy()
    for offset in range(1, ngram_size):
        hashes *= np.uint64(HASH_BASE)
        hashes[:-offset] += word_hashes.values[offset:] * (
            remaining_words[:-offset] > offset
        )
    return hashes, remaining_words >= ngram_size


def _modular_powers(base: int, count: int, step: int = 1) -> np.ndarray:
    """Return ``base ** (i * step)`` modulo 2**64 for each ``i`` in ``range(count)``."""
    return np.power(
        np.uint64(pow(base, step, 2**64)), np.arange(count, dtype=np.uint64)
    )
