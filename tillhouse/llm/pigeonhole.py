"""Pigeonhole signatures for set similarity joins (Deng, Li, Wen and Feng, "An Efficient Partition Based Method for
Exact Set Similarity Joins", 2015).

Sets are grouped into size bands, and each band partitions the shingle hash space into segments. A set is indexed
in its own band under each non-empty segment subset and that subset's one-deletion neighbours. To find similar sets
of equal or smaller size that differ in at most H shingles, a set probes their band with a budget of H + 1 units.
One unit on a segment finds exact matches in that segment; a second also finds sets that differ by one shingle. A
set that no probe finds differs in more than H shingles, so there are no false negatives under any allocation.

Units are allocated to the segments with the fewest expected candidates, estimated from a shingle frequency sketch.
This avoids probing boilerplate. The sketch only affects performance, not results.
"""

from typing import NamedTuple

import numpy as np

from tillhouse.llm.arrays import (
    counts_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    find_run_offsets,
)
from tillhouse.llm.words import ShingleSets, mix64

# Role bit flags for a signature entry. ``COMMON`` marks a potential hot key shared by many sets.
INDEXED, PROBES, COMMON = 1, 2, 4
ROLE_BITS = 3

SKETCH_BITS = 22

_COMMON_MIN_COUNT = 1 << 12
_COMMON_MEAN_RATIO = 16


def sketch_slots(hashes: np.ndarray) -> np.ndarray:
    """Map each shingle hash to its slot in the sketch."""
    return (hashes >> 64 - SKETCH_BITS).view(np.int64)


class Frequencies(NamedTuple):
    """A fixed-size frequency sketch holding the log2 of the observed shingle repeat count per slot."""

    levels: np.ndarray
    common_level: int

    @classmethod
    def from_counts(cls, slots: np.ndarray, counts: np.ndarray) -> "Frequencies":
        """Build a sketch from per-slot counts."""
        levels = np.zeros(1 << SKETCH_BITS, np.uint8)
        levels[slots] = np.log2(counts)
        return cls(
            levels,
            int(
                np.log2(
                    max(
                        _COMMON_MIN_COUNT,
                        _COMMON_MEAN_RATIO * counts.sum() / len(levels),
                    )
                )
            ),
        )


class SignatureEntries(NamedTuple):
    """Parallel arrays of signatures, their set indices and their role flags."""

    signature: np.ndarray
    owner: np.ndarray
    role: np.ndarray


def _size_band(sizes: np.ndarray) -> np.ndarray:
    """Return each size's band, identified by its upper bound: the size rounded up to a power of two."""
    return 1 << np.frexp(sizes - 1)[1].astype(np.int64)


def _segment_count(band: np.ndarray, threshold_pct: int) -> np.ndarray:
    """Return a segment count above the largest probing set's budget, so that the allocation can skip costly segments."""
    return band * (100 - threshold_pct) * 100 // threshold_pct**2 + 8


def _allocate_units(
    set_idx: np.ndarray, cost: np.ndarray, budget: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of each set's ``budget`` cheapest units, and a mask of the sets with too few units."""
    available = np.bincount(set_idx, minlength=len(budget))
    cost_order = (
        np.sort((set_idx << 10 | cost) << 32 | np.arange(len(set_idx))) & (1 << 32) - 1
    )
    selected = np.zeros(len(set_idx), bool)
    selected[
        cost_order[
            concat_ranges(
                counts_to_offsets(available)[:-1], np.minimum(budget, available)
            )
        ]
    ] = True
    return selected, available < budget


def _band_entries(
    sets: ShingleSets,
    band: np.ndarray,
    threshold_pct: int,
    frequencies: Frequencies,
    own: bool,
) -> SignatureEntries:
    """Build entries for non-empty sets in one band each: their own if ``own``, else a lower band that they only probe."""
    n_segments = np.repeat(_segment_count(band, threshold_pct), sets.sizes)
    shingle_set_idx = offsets_to_row_indices(sets.offsets)
    bounds = find_run_offsets(
        (sets.hashes >> 33).view(np.int64) * n_segments >> 31, shingle_set_idx
    )
    starts = bounds[:-1]
    sizes = np.diff(bounds)
    segment_idx = offsets_to_row_indices(bounds)
    set_idx = shingle_set_idx[starts]
    subset_hashes = np.add.reduceat(sets.hashes, starts) + mix64(band)[set_idx]

    # A subset's frequency is bounded by that of its rarest shingle, or of its second rarest after one deletion.
    levels = frequencies.levels[sketch_slots(sets.hashes)]
    sorted_levels = np.sort(segment_idx << 8 | levels) & 255
    min_level = sorted_levels[starts]
    second_level = sorted_levels.take(starts + 1, mode="clip")
    size_penalty = 7 - np.minimum(sizes, 7)
    multi_shingle_idx = np.flatnonzero(sizes > 1)
    costs = np.concatenate(
        [
            min_level << 4 | size_penalty,
            second_level[multi_shingle_idx] << 4 | 8 | size_penalty[multi_shingle_idx],
        ]
    )
    max_distance = (
        (sets.sizes + np.minimum(sets.sizes, band))
        * (100 - threshold_pct)
        // (100 + threshold_pct)
    )
    selected, needs_fallback = _allocate_units(
        np.concatenate([set_idx, set_idx[multi_shingle_idx]]), costs, max_distance + 1
    )
    exact_role = own * INDEXED | selected[: len(starts)] * PROBES

    # A two-unit probe has at least two shingles, so only subsets of three or more index their deletion neighbours.
    deletion_role = (own & (sizes > 2)) * INDEXED
    deletion_role[multi_shingle_idx[selected[len(starts) :]]] |= PROBES
    exact_idx = np.flatnonzero(exact_role)
    deletion_idx = np.flatnonzero(deletion_role[segment_idx])
    source_segment = segment_idx[deletion_idx]
    min_remaining_level = np.where(
        levels[deletion_idx] == min_level[source_segment],
        second_level[source_segment],
        min_level[source_segment],
    )

    # A set with too few non-empty segments falls back to probing the empty subset, which indexes the entire band.
    empty_role = own * INDEXED | needs_fallback * PROBES
    empty_idx = np.flatnonzero(empty_role)
    is_common = (
        np.concatenate(
            [min_level[exact_idx], min_remaining_level, np.full(len(empty_idx), 255)]
        )
        >= frequencies.common_level
    )
    return SignatureEntries(
        mix64(
            np.concatenate(
                [
                    subset_hashes[exact_idx],
                    subset_hashes[source_segment] - sets.hashes[deletion_idx],
                    mix64(band)[empty_idx],
                ]
            )
        ),
        np.concatenate([set_idx[exact_idx], set_idx[source_segment], empty_idx]),
        np.concatenate(
            [
                exact_role[exact_idx],
                deletion_role[source_segment],
                empty_role[empty_idx],
            ]
        )
        | is_common * COMMON,
    )


def signature_entries(
    sets: ShingleSets, threshold_pct: int, frequencies: Frequencies
) -> SignatureEntries:
    """Build all entries. In any pair with similarity >= ``threshold_pct``, one set probes a signature the other indexes."""
    sizes = sets.sizes
    active_idx = np.flatnonzero(sizes)
    band = _size_band(sizes[active_idx])
    min_band = _size_band(-(-sizes * threshold_pct // 100))
    parts = [SignatureEntries(sets.hashes[:0], active_idx[:0], active_idx[:0])]
    while len(active_idx):
        active_sets = ShingleSets(
            sets.hashes[concat_ranges(sets.offsets[active_idx], sizes[active_idx])],
            counts_to_offsets(sizes[active_idx]),
        )
        entries = _band_entries(
            active_sets, band, threshold_pct, frequencies, own=len(parts) == 1
        )
        parts.append(entries._replace(owner=active_idx[entries.owner]))
        has_lower_band = band > min_band[active_idx]
        active_idx = active_idx[has_lower_band]
        band = band[has_lower_band] >> 1
    return SignatureEntries(*map(np.concatenate, zip(*parts, strict=True)))
