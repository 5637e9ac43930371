"""Directly addressable codes (Brisaboa, Ladra and Navarro, 2013): variable-length integers with random access.

Each value is split into chunks, least significant first. Level ``k`` stores chunk ``k`` of every value that has one,
plus a continuation bitmap. The number of set bits before a position is the position in the next level, and a rank
directory provides that count in constant time. Any value can be read in a few lookups without decoding the rest.

Layout (little-endian, aligned to 8-byte words): the number of levels; each level's length and chunk width; then
for each level its chunks, its bitmap in 512-bit blocks, and a 32-bit count of the set bits before each block.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

# Token ids roughly follow frequency rank: 12 bits cover most tokens in a text and 16 bits cover typical vocabularies.
CHUNK_BITS = (8, 4, 4, 8, 8)

_BLOCK_WORDS = 8
_BLOCK_BITS = 64 * _BLOCK_WORDS
_LOW_BIT_MASKS = np.array([(1 << count) - 1 for count in range(65)], np.uint64)


def pack_arrays(*arrays: np.ndarray) -> bytes:
    """Concatenate the arrays' bytes, padding each array to an 8-byte boundary."""
    return b"".join(array.tobytes() + bytes(-array.nbytes % 8) for array in arrays)


class ArrayReader:
    """Reads ``pack_arrays`` output as zero-copy views of a buffer, which may be a memory-mapped file."""

    def __init__(self, buffer: bytes | memoryview | np.ndarray):
        self._buffer, self._position = buffer, 0

    def take(self, dtype: str, count: int) -> np.ndarray:
        """Read the next array and advance past its padding."""
        array = np.frombuffer(self._buffer, dtype, count, self._position)
        self._position += array.nbytes + -array.nbytes % 8
        return array


def _pack_chunks(values: np.ndarray, width: int) -> np.ndarray:
    chunks_per_byte = 8 // width
    chunks = np.pad(
        values.astype(np.uint8) & (1 << width) - 1, (0, -len(values) % chunks_per_byte)
    )
    return np.bitwise_or.reduce(
        [
            chunks[slot::chunks_per_byte] << slot * width
            for slot in range(chunks_per_byte)
        ]
    )


def encode_codes(values: np.ndarray, chunk_bits: Sequence[int] = CHUNK_BITS) -> bytes:
    """Encode unsigned 32-bit integers. Chunk widths must be 1, 2, 4 or 8 bits and sum to 32."""
    if sum(chunk_bits) != 32 or not set(chunk_bits) <= {1, 2, 4, 8}:
        raise ValueError("chunk widths must be 1, 2, 4 or 8 bits and add up to 32")
    shapes, arrays = [], []
    for width in chunk_bits:
        if not len(values):
            break
        has_next = values >= 1 << width
        bitmap = np.packbits(
            np.pad(has_next, (0, _BLOCK_BITS - len(values) % _BLOCK_BITS)),
            bitorder="little",
        )
        popcounts = (
            np.bitwise_count(bitmap.view("<u8")).reshape(-1, _BLOCK_WORDS).sum(axis=1)
        )
        shapes += [len(values), width]
        arrays += [
            _pack_chunks(values, width),
            bitmap,
            (np.cumsum(popcounts) - popcounts).astype("<u4"),
        ]
        values = values[has_next] >> width
    return pack_arrays(np.array([len(shapes) // 2, *shapes], "<i8"), *arrays)


class _Level(NamedTuple):
    length: int
    width: int
    packed: np.ndarray
    bitmap: np.ndarray
    directory: np.ndarray

    def chunks(self, positions: np.ndarray) -> np.ndarray:
        bit_pos = positions * self.width
        return (
            self.packed[bit_pos >> 3] >> (bit_pos & 7).astype(np.uint8)
            & (1 << self.width) - 1
        ).astype(np.uint32)

    def goes_on(self, positions: np.ndarray) -> np.ndarray:
        return self.bitmap.view(np.uint8)[positions >> 3] >> (positions & 7) & 1 == 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        block, bit_offset = np.divmod(positions, _BLOCK_BITS)
        prefix_masks = _LOW_BIT_MASKS.take(
            bit_offset[:, None] - 64 * np.arange(_BLOCK_WORDS), mode="clip"
        )
        popcounts = np.bitwise_count(
            self.bitmap.reshape(-1, _BLOCK_WORDS)[block] & prefix_masks
        )
        return self.directory[block] + popcounts.sum(axis=1, dtype=np.int64)

    def all_chunks(self) -> np.ndarray:
        slots = [
            self.packed >> shift & (1 << self.width) - 1
            for shift in range(0, 8, self.width)
        ]
        return np.stack(slots, axis=1).ravel()[: self.length].astype(np.uint32)


class DirectlyAddressableCodes:
    """An integer sequence stored as directly addressable codes."""

    def __init__(self, reader: ArrayReader):
        self._levels = []
        for length, width in (
            reader.take("<i8", 2 * reader.take("<i8", 1)[0]).reshape(-1, 2).tolist()
        ):
            n_blocks = length // _BLOCK_BITS + 1
            packed = reader.take("u1", -(-length * width // 8))
            bitmap = reader.take("<u8", n_blocks * _BLOCK_WORDS)
            self._levels.append(
                _Level(length, width, packed, bitmap, reader.take("<u4", n_blocks))
            )

    def __len__(self) -> int:
        return self._levels[0].length if self._levels else 0

    def at(self, positions: Sequence[int] | np.ndarray) -> np.ndarray:
        """Decode the values at ``positions``, reading only each value's chunks and one bitmap block per level."""
        positions = np.asarray(positions, np.int64)
        if ((positions < 0) | (positions >= len(self))).any():
            raise IndexError(f"positions must lie between 0 and {len(self) - 1}")
        values = np.zeros(len(positions), np.uint32)
        active_idx = np.arange(len(positions))
        shift = 0
        for level in self._levels:
            values[active_idx] |= level.chunks(positions) << shift
            has_next = level.goes_on(positions)
            active_idx = active_idx[has_next]
            positions = level.rank(positions[has_next])
            shift = shift + level.width
        return values

    def to_numpy(self) -> np.ndarray:
        """Decode all values. Sequential decoding needs no rank queries."""
        values = np.empty(0, np.uint32)
        for level in reversed(self._levels):
            has_next = np.unpackbits(
                level.bitmap.view(np.uint8), count=level.length, bitorder="little"
            ).view(bool)
            high_bits = values
            values = np.zeros(level.length, np.uint32)
            values[has_next] = high_bits << level.width
            values |= level.all_chunks()
        return values
