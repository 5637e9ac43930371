"""Vectorised splitting of texts into words and word shingles, represented as 64-bit hashes.

Two distinct words or shingles collide with probability 2^-64.
"""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.arrays import (
    get_binary_buffers,
    counts_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    find_run_offsets,
)

_NOT_SPACE = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))
_ALPHANUMERIC = bytes(byte >= 0x80 or chr(byte).isalnum() for byte in range(256))
_NON_ASCII_PUNCTUATION = r"[^\x00-\x7F\p{L}\p{M}\p{N}]"

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

# The constants of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_FIRST_FACTOR = 0xBF58476D1CE4E5B9
_SECOND_FACTOR = 0x94D049BB133111EB


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit integers."""
    mixed = values.view(np.uint64) + _GOLDEN
    mixed ^= mixed >> 30
    mixed *= _FIRST_FACTOR
    mixed ^= mixed >> 27
    mixed *= _SECOND_FACTOR
    mixed ^= mixed >> 31
    return mixed


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash variable-length spans of ``data`` in 8-byte blocks."""
    blocks = np.ndarray(
        len(data) + 1, "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=1
    )

    def read_blocks(positions: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        return blocks[positions] & _LOW_BYTE_MASKS.take(remaining_bytes, mode="clip")

    hashes = mix64(read_blocks(starts, lengths))
    long_span_idx = np.flatnonzero(lengths > 8)
    n_tail_blocks = (lengths[long_span_idx] - 1) // 8
    span_idx = np.repeat(long_span_idx, n_tail_blocks)
    offsets = concat_ranges(8, n_tail_blocks, 8)
    tail_hashes = mix64(
        read_blocks(starts[span_idx] + offsets, lengths[span_idx] - offsets)
        ^ mix64(offsets)
    )
    hashes[long_span_idx] += np.add.reduceat(
        tail_hashes, counts_to_offsets(n_tail_blocks)[:-1]
    )
    return mix64(hashes + lengths.view(np.uint64))


class Words(NamedTuple):
    """Word spans in ``data``, a buffer of newline-terminated texts; ``offsets`` groups the words by text."""

    data: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return one hash per word."""
        return hash_spans(self.data, self.starts, self.lengths)


def _split(texts: pa.Array, word_byte_table: bytes) -> Words:
    empty = pa.scalar("", texts.type)
    line_feed = pa.scalar("\n", texts.type)
    data, text_offsets = get_binary_buffers(
        pc.binary_join_element_wise(texts, empty, line_feed)
    )
    is_word_byte = np.frombuffer(
        b"\0" + data.tobytes().translate(word_byte_table), bool
    )
    boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
    starts = boundaries[::2].copy()
    return Words(
        data,
        text_offsets[:-1],
        starts,
        boundaries[1::2] - starts,
        np.searchsorted(starts, text_offsets),
    )


def split_on_whitespace(texts: pa.Array) -> Words:
    """Lowercase ASCII letters and split on ASCII whitespace."""
    return _split(pc.ascii_lower(texts), _NOT_SPACE)


def split_alphanumeric(texts: pa.Array) -> Words:
    """Split into lowercased runs of Unicode letters and digits, preserving code point offsets."""
    return _split(
        pc.replace_substring_regex(pc.utf8_lower(texts), _NON_ASCII_PUNCTUATION, " "),
        _ALPHANUMERIC,
    )


def shingle_hashes(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the ``width``-word shingle starting at each word, padding with zeros past the end."""
    padded = np.concatenate([word_hashes, np.zeros(width, np.uint64)])
    shingles = word_hashes.copy()
    for shift in range(1, width):
        shingles *= _GOLDEN
        shingles += padded[shift : shift + len(shingles)]
    return mix64(shingles)


class ShingleSets(NamedTuple):
    """Each text's distinct shingle hashes in ascending order, stored as a ragged array."""

    hashes: np.ndarray
    offsets: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        """The number of shingles in each set."""
        return np.diff(self.offsets)

    def each(self) -> list[np.ndarray]:
        """Return each set as a view into ``hashes``."""
        return [
            self.hashes[start:stop] for start, stop in pairwise(self.offsets.tolist())
        ]


def shingle_sets(words: Words, width: int) -> ShingleSets:
    """Build each text's set of ``width``-word shingles. A shorter text has one shingle, or none if it has no words."""
    word_counts = np.diff(words.offsets)
    pad_counts = np.where(word_counts > 0, np.maximum(width - word_counts, 0), 0)
    padded = np.insert(words.hashes(), np.repeat(words.offsets[1:], pad_counts), 0)
    shingle_counts = np.maximum(word_counts + pad_counts - width + 1, 0)
    starts = concat_ranges(
        counts_to_offsets(word_counts + pad_counts)[:-1], shingle_counts
    )
    all_shingles = ShingleSets(
        shingle_hashes(padded, width)[starts], counts_to_offsets(shingle_counts)
    )
    for text_shingles in all_shingles.each():
        text_shingles.sort()
    run_offsets = find_run_offsets(
        all_shingles.hashes, offsets_to_row_indices(all_shingles.offsets)
    )
    return ShingleSets(
        all_shingles.hashes[run_offsets[:-1]],
        np.searchsorted(run_offsets, all_shingles.offsets),
    )
