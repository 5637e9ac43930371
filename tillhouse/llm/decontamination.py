"""Detect documents that contain a benchmark item, even if its case, formatting or a few words differ.

Each item is compared with sliding windows of the same length. Similarity is the fraction of the item's shingle weight
contained in the window. A shingle's weight is 1 divided by the number of distinct items that contain it, so an
instruction shared by many items is weak evidence for any one of them.

Each document shingle is looked up in an index of anchors, the items' highest-weight shingles. A window is pruned only
if its anchors would miss the threshold even with all of the item's other shingles matching, so the result is identical
to an exhaustive comparison of every window with every item.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import partial
from itertools import count
from math import lcm

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from tillhouse.llm.arrays import (
    to_list_array,
    counts_to_offsets,
    iter_chunk_slices,
    map_in_chunks,
    concat_ranges,
    row_sums,
    offsets_to_row_indices,
    iter_text_chunk_slices,
)
from tillhouse.llm.corpus import read_table, sanitise_text
from tillhouse.llm.words import Words, split_alphanumeric, shingle_hashes, shingle_sets
from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import skew_join, split_by_keys
from tillhouse.sources.storage import checkpointed

SHINGLE_WORDS = 5
SIMILARITY_THRESHOLD = 0.75

# Bytes of benchmark text indexed and sent to the tasks per pass. Larger benchmarks require multiple passes.
MAX_INDEX_BYTES = 1 << 19

# A lookup table of anchor hash prefixes filters out most document shingles before the binary search.
_HASH_PREFIX_BITS = 20
_HIT_BATCH_SIZE = 1 << 18

# Fixed-point scale for summing fractions of an item's weight. Rounding favours keeping a candidate.
_WEIGHT_SCALE = 1 << 30

_UNSPACED_SCRIPT_PATTERN = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]"
)

_MATCH_ARROW_SCHEMA = pa.schema(
    dict.fromkeys(
        ("doc_id", "row_key", "item_key", "first_word", "n_words"), pa.int64()
    )
    | {"similarity": pa.float64()}
)
_MATCH_SPARK_SCHEMA = "doc_id long, row_key long, item_key long, first_word long, n_words long, similarity double"


def _words(texts: pa.Array) -> Words:
    """Split texts into words. In unspaced scripts each character is a word, since an item can start mid-clause."""
    return split_alphanumeric(
        pc.replace_substring_regex(texts, _UNSPACED_SCRIPT_PATTERN, r" \0 ")
    )


def _hash_prefixes(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> (64 - _HASH_PREFIX_BITS)).view(np.int64)


class _TokenizedTexts:
    """Word hashes for a batch of texts, stored as a flat array with offsets."""

    def __init__(self, texts: pa.Array):
        words = _words(texts)
        self.hashes = words.hashes()
        self.offsets = words.offsets
        self.sizes = np.diff(words.offsets)

    def locate(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        text_idx = np.searchsorted(self.offsets, positions, "right") - 1
        return text_idx, positions - self.offsets[text_idx]

    def shingles(
        self, text_idx: int, start: int, n_words: int, width: int
    ) -> list[int]:
        words = self.hashes[self.offsets[text_idx] : self.offsets[text_idx + 1]][
            start : start + n_words
        ]
        return shingle_hashes(words, width)[: max(len(words) - width + 1, 0)].tolist()


class _BenchmarkItem:
    """A benchmark item's weighted shingles. Weights are scaled to integers so that sums and ties are exact."""

    def __init__(self, key: int, shingles: list[int], frequencies: dict[int, int]):
        self.key = key
        self.span = len(shingles)
        self._times = Counter(shingles)
        scale = lcm(*{frequencies.get(shingle, 1) for shingle in shingles})
        self._weights = {
            shingle: scale // frequencies.get(shingle, 1) for shingle in shingles
        }
        self._total = sum(map(self._weights.get, shingles))

    def anchors(self, threshold: float) -> tuple[dict[int, int], int]:
        """Return each anchor's normalised weight and the anchor weight a window needs to reach ``threshold``.

        The lowest-weight shingles, totalling at most half of ``threshold``, are assumed to match. This avoids pairing
        a text that contains only a shared instruction with every item that uses that instruction.
        """
        anchor_weights, remaining_weight = {}, self._total
        for shingle in sorted(self._weights, key=self._weights.get, reverse=True):
            anchor_weights[shingle] = (
                self._weights[shingle] * _WEIGHT_SCALE // self._total + 1
            )
            remaining_weight -= self._weights[shingle] * self._times[shingle]
            if remaining_weight / self._total <= threshold / 2:
                break
        return anchor_weights, int(
            (threshold - remaining_weight / self._total) * _WEIGHT_SCALE
        )

    def best_stretch(self, shingles: list[int]) -> tuple[int, float]:
        """Return the start index and similarity of the best window over ``shingles``. Ties go to the earliest."""
        deficit = dict(self._times)
        window_weight = 0
        best_weight = 0
        best_start = 0
        for i, entering in enumerate(shingles):
            if i >= self.span and (leaving := shingles[i - self.span]) in deficit:
                deficit[leaving] += 1
                if deficit[leaving] > 0:
                    window_weight -= self._weights[leaving]
            if entering in deficit:
                if deficit[entering] > 0:
                    window_weight += self._weights[entering]
                deficit[entering] -= 1
                if window_weight > best_weight:
                    best_weight = window_weight
                    best_start = max(i - self.span + 1, 0)
        return best_start, best_weight / self._total


class _AnchorIndex:
    """An index of benchmark items by anchor, for items with ``width``-word shingles."""

    def __init__(self, items: list[_BenchmarkItem], width: int, threshold: float):
        self._items = items
        self._width = width
        self._least = threshold
        anchors, min_weights = zip(
            *(item.anchors(threshold) for item in items), strict=True
        )
        self._needed = np.array(min_weights)
        self._spans = np.array([item.span for item in items])
        self._offsets = counts_to_offsets(
            np.array([len(item_anchors) for item_anchors in anchors])
        )
        self._anchors = np.array(
            [shingle for item_anchors in anchors for shingle in item_anchors], np.uint64
        )
        self._shares = np.array(
            [weight for item_anchors in anchors for weight in item_anchors.values()]
        )

    def _hits(
        self, texts: _TokenizedTexts
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield ``(item index, position, weight)`` arrays of anchor hits in batches, sorted by item and position."""
        prefix_filter = np.zeros(1 << _HASH_PREFIX_BITS, bool)
        prefix_filter[_hash_prefixes(self._anchors)] = True
        shingles = shingle_hashes(texts.hashes, self._width)
        positions = np.flatnonzero(prefix_filter.take(_hash_prefixes(shingles)))
        positions = positions[np.argsort(shingles[positions])]
        starts, stops = (
            np.searchsorted(shingles[positions], self._anchors, side)
            for side in ("left", "right")
        )
        counts = stops - starts
        anchor_to_item = offsets_to_row_indices(self._offsets)
        for item_slice in iter_chunk_slices(
            row_sums(counts, self._offsets), _HIT_BATCH_SIZE
        ):
            idx = np.arange(
                self._offsets[item_slice.start], self._offsets[item_slice.stop]
            )
            hit_anchors = np.repeat(idx, counts[idx])
            hit_positions = positions[concat_ranges(starts[idx], counts[idx])]
            order = np.lexsort((hit_positions, anchor_to_item[hit_anchors]))
            yield anchor_to_item[hit_anchors[order]], hit_positions[
                order
            ], self._shares[hit_anchors[order]]

    def _candidates(self, texts: _TokenizedTexts) -> Iterator[list[int]]:
        """Yield sorted ``(item, text, start, n_words)`` regions covering every window that may reach the threshold."""
        for item_idx, positions, weights in self._hits(texts):
            sort_keys = item_idx * (len(texts.hashes) + self._spans.max()) + positions
            cum_weights = counts_to_offsets(weights)
            is_candidate = (
                cum_weights[
                    np.searchsorted(sort_keys, sort_keys + self._spans[item_idx])
                ]
                - cum_weights[:-1]
                >= self._needed[item_idx]
            )
            item_idx, (text_idx, word_idx) = item_idx[is_candidate], texts.locate(
                positions[is_candidate]
            )
            starts = np.maximum(word_idx - self._spans[item_idx] + 1, 0)
            stops = word_idx + self._spans[item_idx] + self._width - 1
            is_start = np.ones(len(item_idx), bool)
            is_start[1:] = (
                (item_idx[1:] != item_idx[:-1])
                | (text_idx[1:] != text_idx[:-1])
                | (starts[1:] > stops[:-1])
            )
            n_words = stops[np.roll(is_start, -1)] - starts[is_start]
            yield from np.column_stack(
                [item_idx[is_start], text_idx[is_start], starts[is_start], n_words]
            ).tolist()

    def matches(
        self, texts: _TokenizedTexts
    ) -> Iterator[tuple[int, int, int, int, float]]:
        best_matches = {}
        for item_idx, text_idx, start, n_words in self._candidates(texts):
            item = self._items[item_idx]
            best_similarity = best_matches.get((text_idx, item.key), (0, 0, 0.0))[-1]
            if best_similarity < 1:
                offset, similarity = item.best_stretch(
                    texts.shingles(text_idx, start, n_words, self._width)
                )
                if similarity >= self._least and similarity > best_similarity:
                    match_length = int(
                        min(item.span + self._width - 1, texts.sizes[text_idx])
                    )
                    best_matches[text_idx, item.key] = (
                        start + offset,
                        match_length,
                        similarity,
                    )
        return ((*pair, *match) for pair, match in best_matches.items())


class _BenchmarkIndex:
    def __init__(self, items: pa.Table, width: int, threshold: float):
        texts = _TokenizedTexts(items["text"].combine_chunks())
        keys = items["item_key"].to_pylist()
        shared = items["shared"].combine_chunks().flatten()
        shingles = shared.field("shingle").to_numpy().view(np.uint64)
        frequencies = dict(
            zip(shingles.tolist(), shared.field("count").to_pylist(), strict=True)
        )
        by_width = defaultdict(list)
        for i, n_words in enumerate(texts.sizes.tolist()):
            if item_width := min(width, n_words):
                by_width[item_width].append(
                    _BenchmarkItem(
                        keys[i], texts.shingles(i, 0, n_words, item_width), frequencies
                    )
                )
        self._indexes = [
            _AnchorIndex(group, item_width, threshold)
            for item_width, group in by_width.items()
        ]

    def matches(
        self, documents: pa.Array
    ) -> Iterator[tuple[int, int, int, int, float]]:
        """Yield ``(row, item key, start, n_words, similarity)`` for the earliest best window per row and item."""
        texts = _TokenizedTexts(documents)
        return (match for index in self._indexes for match in index.matches(texts))


def _scan_for_matches(
    index: _BenchmarkIndex, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk_slice in iter_text_chunk_slices(batch["text"]):
            doc_ids, row_keys, texts = batch[chunk_slice].columns
            matches = [
                (doc_ids[row], row_keys[row], *match)
                for row, *match in index.matches(texts)
            ]
            if matches:
                yield pa.record_batch(
                    list(map(list, zip(*matches, strict=True))),
                    schema=_MATCH_ARROW_SCHEMA,
                )


def _row_key() -> Column:
    """Hash ``doc_id`` and ``text`` into a key that distinguishes rows with duplicate or null ids."""
    return xxhash64("doc_id", "text").alias("row_key")


def _compute_item_shingle_frequencies(items: DataFrame, width: int) -> DataFrame:
    """Return distinct item texts with a ``shared`` column of the shingles found in multiple items and their counts."""

    def compute_shingle_sets(texts: pa.Array) -> pa.Array:
        hashes, offsets = shingle_sets(_words(texts), width)
        return to_list_array(hashes.view(np.int64), offsets)

    texts_df = items.select("item_key", "text").distinct()
    shingles = map_in_chunks(lambda: compute_shingle_sets, col("text"), "array<long>")
    shingles_df = texts_df.select("item_key", explode(shingles).alias("shingle"))
    shared_df = skew_join(
        shingles_df,
        "shingle",
        shingles_df.groupBy("shingle").count().filter("count > 1"),
        "shingle",
    )
    per_item_df = shared_df.groupBy("item_key").agg(
        collect_list(struct("shingle", "count")).alias("shared")
    )
    return texts_df.join(per_item_df, "item_key", "left")


def _iter_item_batches(items: DataFrame, max_bytes: int) -> Iterator[pa.Table]:
    """Hash-partition items into Arrow tables, each with at most ``max_bytes`` of text excluding its longest item."""
    size = octet_length("text")
    for bucket_bits in count():
        bucket = pmod("item_key", lit(1 << bucket_bits))
        bucket_sizes_df = items.groupBy(bucket).agg(
            (F.sum(size) - F.max(size)).alias("size")
        )
        if (bucket_sizes_df.agg(F.max("size")).first()[0] or 0) <= max_bytes:
            return (
                items.filter(bucket == bucket_id).toArrow()
                for bucket_id in range(1 << bucket_bits)
            )


def find_benchmark_passages(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    threshold: float = SIMILARITY_THRESHOLD,
    width: int = SHINGLE_WORDS,
    *,
    index_bytes: int = MAX_INDEX_BYTES,
) -> DataFrame:
    """Return ``(doc_id, row_key, first_word, n_words, similarity, item_id)`` per item found anywhere in a document.

    Words are case-insensitive alphanumeric runs, or single characters in Chinese, Japanese, Thai, Lao, Khmer and
    Burmese. Word positions are zero-based. An item shorter than ``width`` words is one shingle and must match in full.
    ``row_key`` is a hash of id and text, so rows with null or duplicate ids are each matched on their own text.
    Documents and items that are null or have no words never match. The documents are not shuffled.
    """
    items_df = benchmark_df.select(
        "item_id",
        xxhash64("text").alias("item_key"),
        sanitise_text("text").alias("text"),
    )
    keyed_df = documents_df.select(
        col("doc_id").cast("long"), _row_key(), sanitise_text("text").alias("text")
    )
    matches_df = union_all(
        checkpointed(
            keyed_df.mapInArrow(
                partial(
                    _scan_for_matches, _BenchmarkIndex(item_batch, width, threshold)
                ),
                _MATCH_SPARK_SCHEMA,
            )
        )
        for item_batch in _iter_item_batches(
            checkpointed(_compute_item_shingle_frequencies(items_df, width)),
            index_bytes,
        )
    )
    return (
        skew_join(matches_df, "item_key", items_df.drop("text"), "item_key")
        .drop("item_key")
        .distinct()
    )


def _prepare_passage_join(passages_df: DataFrame) -> tuple[DataFrame, Column]:
    renamed_df = passages_df.withColumnsRenamed(
        {"doc_id": "found_id", "row_key": "found_key"}
    )
    return renamed_df, col("doc_id").eqNullSafe(col("found_id")) & (
        col("row_key") == col("found_key")
    )


def drop_contaminated(documents_df: DataFrame, passages_df: DataFrame) -> DataFrame:
    """Drop rows that contain a matched passage, preserving all columns. Most rows are not shuffled."""
    packed_df = documents_df.select(struct("*").alias("row"), "doc_id", _row_key())
    candidates_df, clean_df = split_by_keys(
        packed_df, "row_key", passages_df, "row_key"
    )
    return clean_df.union(
        candidates_df.join(*_prepare_passage_join(passages_df), "left_anti")
    ).select("row.*")


def build_contamination_report(
    documents_df: DataFrame, passages_df: DataFrame
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, the maximum ``similarity`` (or 0), ``item_ids`` and ``passages`` per row."""
    passage = struct("item_id", "first_word", "n_words", "similarity")
    per_row_df = passages_df.groupBy("doc_id", "row_key").agg(
        sort_array(collect_list(passage)).alias("passages")
    )
    joined_df = documents_df.select("doc_id", _row_key()).join(
        *_prepare_passage_join(per_row_df), "left"
    )
    matches = coalesce("passages", array())
    return joined_df.select(
        "doc_id",
        (F.size(matches) > 0).alias("contaminated"),
        coalesce(array_max(matches["similarity"]), lit(0.0)).alias("similarity"),
        matches["item_id"].alias("item_ids"),
        matches.alias("passages"),
    )


def benchmark_contamination(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report which benchmark items each document contains and where they occur."""
    documents_df = read_table(spark, corpus_dir, "documents")
    passages_df = find_benchmark_passages(
        documents_df, read_table(spark, corpus_dir, "benchmark")
    )
    return build_contamination_report(documents_df, passages_df)
