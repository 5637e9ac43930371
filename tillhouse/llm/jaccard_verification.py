"""Exact Jaccard similarity verification for document pairs and block pairs."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillhouse.llm.arrays import offsets_to_row_indices, iter_text_chunk_slices
from tillhouse.llm.words import ShingleSets, shingle_sets, split_on_whitespace
from tillhouse.operators.components import collapse_edges

_COLUMN_BATCH_SIZE = 2048


def _meets_jaccard_threshold(
    overlaps: np.ndarray, size_sums: np.ndarray, percent: int
) -> np.ndarray:
    return (overlaps > 0) & (100 * overlaps >= percent * (size_sums - overlaps))


def verify_pairs(pairs: DataFrame, width: int, percent: int) -> DataFrame:
    """Return the ``(doc_id, pivot)`` pairs whose ``text`` and ``pivot_text`` meet the Jaccard threshold."""

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_text_chunk_slices(batch["text"]):
                doc_sets, pivot_sets = (
                    shingle_sets(split_on_whitespace(batch[name][chunk]), width)
                    for name in ("text", "pivot_text")
                )
                overlaps = [
                    len(np.intersect1d(a, b, True))
                    for a, b in zip(doc_sets.each(), pivot_sets.each(), strict=True)
                ]
                is_similar = _meets_jaccard_threshold(
                    np.array(overlaps), doc_sets.sizes + pivot_sets.sizes, percent
                )
                yield batch[chunk].select(["doc_id", "pivot"]).filter(is_similar)

    return pairs.mapInArrow(verify_batches, "doc_id long, pivot long")


def _intersection_sizes(
    sets: ShingleSets, left_mask: np.ndarray, right_mask: np.ndarray
) -> np.ndarray:
    """Compute intersection sizes between distinct left and right sets as a matrix product over shared shingles."""
    row_indices = offsets_to_row_indices(sets.offsets)
    _, shingle_ids, counts = np.unique(
        sets.hashes, return_inverse=True, return_counts=True
    )
    is_shared = (
        (counts > 1)
        & (np.bincount(shingle_ids, left_mask[row_indices]) > 0)
        & (np.bincount(shingle_ids, right_mask[row_indices]) > 0)
    )
    row_indices = row_indices[is_shared[shingle_ids]]
    col_indices = (np.cumsum(is_shared) - 1)[shingle_ids[is_shared[shingle_ids]]]
    overlaps = np.zeros((left_mask.sum(), right_mask.sum()))
    for start in range(0, is_shared.sum(), _COLUMN_BATCH_SIZE):
        incidence_matrix = np.zeros(
            (len(left_mask), min(_COLUMN_BATCH_SIZE, is_shared.sum() - start)),
            np.float32,
        )
        in_batch = (col_indices >= start) & (col_indices < start + _COLUMN_BATCH_SIZE)
        incidence_matrix[row_indices[in_batch], col_indices[in_batch] - start] = 1
        overlaps += incidence_matrix[left_mask] @ incidence_matrix[right_mask].T
    return overlaps


def verify_tiles(tiles: DataFrame, width: int, percent: int) -> DataFrame:
    """Return ``(high, low)`` edges that preserve the connectivity of each tile's similar pairs, fewer than its documents.

    A tile holds the ``(left, right, block, doc_id, text)`` rows of two blocks, or of one block compared with itself.
    """

    def verify_tile(tile: pa.Table) -> pa.Table:
        sets = shingle_sets(split_on_whitespace(tile["text"].combine_chunks()), width)
        left_mask, right_mask = (
            tile["block"].to_numpy() == tile[side].to_numpy()
            for side in ("left", "right")
        )
        size_sums = sets.sizes[left_mask][:, None] + sets.sizes[right_mask]
        left_indices, right_indices = np.nonzero(
            _meets_jaccard_threshold(
                _intersection_sizes(sets, left_mask, right_mask), size_sums, percent
            )
        )
        doc_ids = tile["doc_id"].to_numpy()
        edges = pa.record_batch(
            {
                "high": doc_ids[left_mask][left_indices],
                "low": doc_ids[right_mask][right_indices],
            }
        )
        return pa.Table.from_batches(collapse_edges(iter([edges])))

    return tiles.groupBy("left", "right").applyInArrow(
        verify_tile, "high long, low long"
    )
