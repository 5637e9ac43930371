"""SimHash fingerprints of word windows (Charikar, 2002), and an index for Hamming radius search."""

import numpy as np

from tillhouse.llm.arrays import counts_to_offsets, iter_chunk_slices, concat_ranges

_BLOCKS, _BLOCK_VALUES = 4, 1 << 16
_CHUNK_WORDS = 1 << 14
_CANDIDATE_BATCH_SIZE = 1 << 20


def window_fingerprints(
    hashes: np.ndarray, weights: np.ndarray, starts_by_width: dict[int, np.ndarray]
) -> dict[int, np.ndarray]:
    """Compute each window's SimHash by a weighted majority vote per bit. Starts must be ascending for each width.

    Per-bit prefix sums reduce each window to one subtraction. They are packed several to a machine word, in the
    narrowest lanes that fit a window's sum; any carry into the next lane cancels out in the subtraction.
    """
    max_width = max(starts_by_width, default=0)
    lane_dtype = np.min_scalar_type(max_width * int(weights.max(initial=1)))
    cumulative_weights = counts_to_offsets(weights)
    fingerprints = {
        width: np.empty(len(starts), np.uint64)
        for width, starts in starts_by_width.items()
    }
    for chunk_start in range(0, len(hashes), _CHUNK_WORDS):
        chunk = slice(chunk_start, chunk_start + _CHUNK_WORDS + max_width)
        votes = np.unpackbits(hashes[chunk].view(np.uint8)).reshape(-1, 64) * weights[
            chunk, None
        ].astype(lane_dtype)
        prefix_sums = np.zeros((len(votes) + 1, 8 * lane_dtype.itemsize), np.uint64)
        np.cumsum(votes.view(np.uint64), axis=0, out=prefix_sums[1:])
        for width, starts in starts_by_width.items():
            window_slice = slice(
                *np.searchsorted(starts, [chunk_start, chunk_start + _CHUNK_WORDS])
            )
            positions = starts[window_slice]
            bit_weights = (
                prefix_sums.take(positions - chunk_start + width, axis=0)
                - prefix_sums.take(positions - chunk_start, axis=0)
            ).view(lane_dtype)
            threshold = (
                (cumulative_weights[positions + width] - cumulative_weights[positions])
                // 2
            ).astype(lane_dtype)
            fingerprints[width][window_slice] = np.packbits(
                bit_weights > threshold[:, None]
            ).view(np.uint64)
    return fingerprints


class HammingIndex:
    """Multi-index hashing (Norouzi, Punjani and Fleet, 2012).

    Each fingerprint is split into four 16-bit blocks. Two fingerprints within ``radius`` bits differ by at most
    ``radius // 4`` bits in some block, so indexing all block values within that distance gives no false negatives.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self._fingerprints = fingerprints
        self._radius = radius
        self._tables = []
        values = np.arange(_BLOCK_VALUES).astype(np.uint16)
        flip_masks = values[np.bitwise_count(values) <= radius // _BLOCKS]
        for block in range(_BLOCKS):
            bucket_keys = (
                fingerprints.view(np.uint16)[block::_BLOCKS, None] ^ flip_masks
            ).ravel()
            offsets = counts_to_offsets(
                np.bincount(bucket_keys, minlength=_BLOCK_VALUES)
            ).astype(np.int32)
            self._tables.append(
                (
                    offsets,
                    (np.argsort(bucket_keys, kind="stable") // len(flip_masks)).astype(
                        np.int32
                    ),
                )
            )

    def search(self, queries: np.ndarray) -> np.ndarray:
        """Return the distinct ``(query, fingerprint)`` index pairs within the Hamming radius."""
        matches = [np.empty((0, 2), np.int64)]
        for block, (offsets, postings) in enumerate(self._tables):
            bucket_keys = queries.view(np.uint16)[block::_BLOCKS].astype(np.int64)
            counts = np.diff(offsets).take(bucket_keys)
            hits = np.flatnonzero(counts)
            for batch in iter_chunk_slices(counts[hits], _CANDIDATE_BATCH_SIZE):
                batch_hits = hits[batch]
                candidate_idx = postings.take(
                    concat_ranges(
                        offsets.take(bucket_keys[batch_hits]), counts[batch_hits]
                    )
                )
                query_idx = np.repeat(batch_hits, counts[batch_hits])
                within_radius = (
                    np.bitwise_count(
                        queries.take(query_idx) ^ self._fingerprints.take(candidate_idx)
                    )
                    <= self._radius
                )
                matches.append(
                    np.column_stack(
                        [query_idx[within_radius], candidate_idx[within_radius]]
                    )
                )
        return np.unique(np.concatenate(matches), axis=0)
