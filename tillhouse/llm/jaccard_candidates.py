"""Build the similarity join's posting lists: the documents that probe or are indexed under each shared signature.

A corpus has about one signature per word, and nearly all are unique. Signatures are therefore shuffled in packed
arrays at six bytes each, and only shared ones are expanded into rows.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    to_binary_array,
    get_binary_buffers,
    counts_to_offsets,
    concat_ranges,
    find_run_offsets,
    iter_text_chunk_slices,
)
from tillhouse.llm.pigeonhole import (
    COMMON,
    INDEXED,
    PROBES,
    ROLE_BITS,
    Frequencies,
    signature_entries,
    sketch_slots,
)
from tillhouse.llm.words import ShingleSets, mix64, shingle_sets, split_on_whitespace

_BUCKET_SHINGLES = 1 << 20

# The bucket implies a signature's high bits, so only the low 48 are shuffled. A collision only adds a candidate.
_PACKED_DTYPE = np.dtype([("low", "<u4"), ("high", "<u2")])


def _iter_shingle_sets(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[tuple[np.ndarray, ShingleSets]]:
    for batch in batches:
        for chunk in iter_text_chunk_slices(batch["text"]):
            yield batch["doc_id"][chunk].to_numpy(), shingle_sets(
                split_on_whitespace(batch["text"][chunk]), width
            )


def estimate_shingle_frequencies(documents: DataFrame, width: int) -> Frequencies:
    """Build a corpus-wide frequency sketch of the shingles that repeat within a chunk of a task's input."""

    def count_repeated_shingles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, sets in _iter_shingle_sets(batches, width):
            shingles, counts = np.unique(sets.hashes, return_counts=True)
            yield pa.record_batch(
                {
                    "slot": sketch_slots(shingles[counts > 1]),
                    "count": counts[counts > 1],
                }
            )

    partial_counts = documents.mapInArrow(
        count_repeated_shingles, "slot long, count long"
    )
    sketch = partial_counts.groupBy("slot").agg(F.sum("count").alias("count")).toArrow()
    return Frequencies.from_counts(
        sketch["slot"].to_numpy(), sketch["count"].to_numpy()
    )


def _find_shared_rare_signatures(keys: np.ndarray) -> np.ndarray:
    """Return the indices of entries that share a signature and aren't flagged ``COMMON``, sorted by signature."""
    order = np.argsort(keys)
    matches_next = np.diff(keys[order] >> ROLE_BITS) == 0
    order = order[np.append(matches_next, False) | np.append(False, matches_next)]
    return order[keys[order] & COMMON == 0]


def _build_bucket_posting_lists(bucket: pa.Table) -> pa.Table:
    """Build a bucket's posting lists that have both probe and indexed entries, deduplicated by a hash of their members.

    Common signatures are salted across all buckets, so their entries pass through with the signature as ``list_id``.
    """
    packed = get_binary_buffers(bucket["entries"].combine_chunks())[0].view(
        _PACKED_DTYPE
    )
    doc_ids = get_binary_buffers(bucket["doc_ids"].combine_chunks())[0].view("<i8")
    keys = packed["high"].astype(np.int64) << 32 | packed["low"]
    common_indices = np.flatnonzero(keys & COMMON)
    rare_indices = _find_shared_rare_signatures(keys)
    offsets = find_run_offsets(keys[rare_indices] >> ROLE_BITS)
    has_both_roles = (
        np.bitwise_or.reduceat(keys[rare_indices], offsets[:-1]) & (INDEXED | PROBES)
        == INDEXED | PROBES
    )
    starts = offsets[:-1][has_both_roles]
    sizes = np.diff(offsets)[has_both_roles]
    member_indices = rare_indices[concat_ranges(starts, sizes)]
    member_hashes = mix64(
        mix64(doc_ids[member_indices]).view(np.int64)
        + (keys[member_indices] & (INDEXED | PROBES))
    )
    list_ids, unique_indices = np.unique(
        np.add.reduceat(member_hashes, counts_to_offsets(sizes)[:-1]), return_index=True
    )
    output_indices = np.concatenate(
        [
            rare_indices[concat_ranges(starts[unique_indices], sizes[unique_indices])],
            common_indices,
        ]
    )
    return pa.table(
        {
            "list_id": np.concatenate(
                [
                    np.repeat(list_ids.view(np.int64), sizes[unique_indices]),
                    keys[common_indices] >> ROLE_BITS,
                ]
            ),
            "doc_id": doc_ids[output_indices],
            "probes": keys[output_indices] & PROBES > 0,
            "indexed": keys[output_indices] & INDEXED > 0,
        }
    )


def build_posting_lists(
    documents: DataFrame,
    n_shingles: int,
    frequencies: Frequencies,
    width: int,
    percent: int,
) -> DataFrame:
    """Return ``(list_id, doc_id, probes, indexed)`` such that every similar pair shares a list, one in each role."""
    n_partitions = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_buckets = max(n_shingles // _BUCKET_SHINGLES, n_partitions)

    def pack_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, sets in _iter_shingle_sets(batches, width):
            signatures, doc_indices, roles = signature_entries(
                sets, percent, frequencies
            )
            salted = np.where(
                roles & COMMON, signatures + mix64(doc_ids)[doc_indices], signatures
            )
            bucket = ((salted >> 32) * n_buckets >> 32).astype(
                np.min_scalar_type(n_buckets)
            )
            # Sort by document within each bucket so that the repeated ids compress well in the shuffle.
            order = np.lexsort(
                (doc_indices.astype(np.min_scalar_type(len(doc_ids))), bucket)
            )
            offsets = find_run_offsets(bucket[order])
            keys = (signatures << ROLE_BITS | roles.view(np.uint64))[order]
            packed = np.empty(len(keys), _PACKED_DTYPE)
            packed["low"], packed["high"] = keys, keys >> 32
            yield pa.record_batch(
                {
                    "bucket": bucket[order[offsets[:-1]]].astype(np.int64),
                    "entries": to_binary_array(
                        packed.view(np.uint8), offsets * _PACKED_DTYPE.itemsize
                    ).cast(pa.binary()),
                    "doc_ids": to_binary_array(
                        doc_ids[doc_indices[order]], offsets * 8
                    ).cast(pa.binary()),
                }
            )

    buckets = documents.mapInArrow(
        pack_signatures, "bucket long, entries binary, doc_ids binary"
    ).groupBy("bucket")
    return buckets.applyInArrow(
        _build_bucket_posting_lists,
        "list_id long, doc_id long, probes boolean, indexed boolean",
    )
