"""Cluster documents into connected components with an exact Jaccard similarity self-join on word shingles.

1. Documents with identical shingle sets are linked and deduplicated to one representative.
2. The pigeonhole filter (``pigeonhole``) guarantees that every similar pair shares a posting list.
3. Each candidate is verified against one pivot, the most central document in its posting lists. This merges a group
   of near-duplicates into one class with a single comparison per member.
4. Posting lists with a single class are resolved, as their edges cannot change a component. Documents in the other
   lists are partitioned into blocks of bounded size, and two blocks are compared if a list has a candidate pair in
   them. This preserves connectivity without ever expanding a list into pairs or collecting it in a single task.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    octet_length,
    pmod,
    shiftleft,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from tillhouse.llm.arrays import to_struct_array, map_in_chunks
from tillhouse.llm.corpus import read_table, sanitise_text
from tillhouse.llm.jaccard_candidates import (
    estimate_shingle_frequencies,
    build_posting_lists,
)
from tillhouse.llm.jaccard_verification import verify_pairs, verify_tiles
from tillhouse.llm.words import shingle_sets, split_on_whitespace
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import skew_join, prefilter_by_keys, split_by_keys
from tillhouse.sources.storage import (
    checkpointed,
    scratch_folder,
    make_unique_path,
    materialize,
)

SHINGLE_WORDS = 5
SIMILARITY_THRESHOLD_PERCENT = 75

# Target text size per block. A fixed overhead per document also bounds the number of documents in a block.
BLOCK_BYTES = 1 << 20
_BYTES_PER_DOCUMENT = 1 << 10

MaterialiseFn = Callable[[DataFrame], DataFrame]


def _summarise_shingle_set(text: Column, width: int) -> Column:
    def summarise(texts: pa.Array) -> pa.Array:
        sets = shingle_sets(split_on_whitespace(texts), width)
        digests = [
            xxhash.xxh3_128_hexdigest(hashes.view(np.uint8)) for hashes in sets.each()
        ]
        return to_struct_array(n_shingles=sets.sizes, digest=pa.array(digests))

    return map_in_chunks(
        lambda: summarise, text, "struct<n_shingles: long, digest: string>"
    )


def _find_duplicate_sets(summaries: DataFrame) -> DataFrame:
    """Return ``(doc_id, original)`` for each row with a duplicated shingle set; ``original`` is the set's smallest id."""
    valid_summaries = summaries.filter(
        col("doc_id").isNotNull() & (col("n_shingles") > 0)
    )
    groups = valid_summaries.groupBy("digest").agg(
        F.min("doc_id").alias("original"), count("*").alias("n_rows")
    )
    return skew_join(
        valid_summaries, "digest", groups.filter("n_rows > 1"), "digest"
    ).select("doc_id", "original")


def _deduplicate_documents(documents: DataFrame, duplicate_ids: DataFrame) -> DataFrame:
    """Drop duplicate rows and ids flagged as ``spare``. Most rows aren't shuffled."""
    matched, unmatched = split_by_keys(documents, "doc_id", duplicate_ids, "doc_id")
    return unmatched.union(
        skew_join(
            matched, "doc_id", duplicate_ids.filter("spare"), "doc_id", "left_anti"
        ).distinct()
    )


def _find_duplicate_ids(summaries: DataFrame, exact_duplicates: DataFrame) -> DataFrame:
    """Find ids that repeat or duplicate another document, flagged ``spare`` if all their rows duplicate a smaller id."""
    flags = summaries.select("doc_id", lit(0).alias("copy"))
    flags = flags.union(
        exact_duplicates.filter("original < doc_id").select("doc_id", lit(1))
    )
    id_counts = flags.groupBy("doc_id").agg(
        count("*").alias("marks"), F.sum("copy").alias("copies")
    )
    return id_counts.filter("marks > 1").select(
        "doc_id", (col("marks") == 2 * col("copies")).alias("spare")
    )


def _has_candidates(key_col: str) -> Column:
    return (
        bool_or("probes") & bool_or("indexed") & (F.min(key_col) < F.max(key_col))
    ).alias("has_candidates")


def _with_centrality(postings: DataFrame) -> DataFrame:
    """Add ``centrality``: the document's posting list count, with a hash tie-breaker. Originals outrank their copies."""
    n_lists = count("*").over(Window.partitionBy("doc_id"))
    centrality = shiftleft(n_lists, 32) + shiftrightunsigned(xxhash64("doc_id"), 32)
    return (
        postings.repartition("doc_id").distinct().withColumn("centrality", centrality)
    )


def _assign_pivots(postings: DataFrame) -> DataFrame:
    """Return ``(doc_id, pivot)`` for every document in a candidate pair."""
    list_pivots = postings.groupBy("list_id").agg(
        max_by("doc_id", "centrality").alias("pivot"),
        F.max("centrality").alias("rank"),
        _has_candidates("doc_id"),
    )
    candidate_pivots = skew_join(
        postings.select("list_id", "doc_id"),
        "list_id",
        list_pivots.filter("has_candidates"),
        "list_id",
    )
    return candidate_pivots.groupBy("doc_id").agg(
        max_by("pivot", "rank").alias("pivot")
    )


def _join_candidate_texts(documents: DataFrame, pivots: DataFrame) -> DataFrame:
    """Return ``(doc_id, text, pivot)``. Deduplication and the join share a single shuffle of the candidate texts."""
    return (
        prefilter_by_keys(documents, "doc_id", pivots, "doc_id")
        .repartition("doc_id")
        .distinct()
        .join(pivots, "doc_id")
    )


def _with_pivot_texts(texts: DataFrame) -> DataFrame:
    member_texts = texts.filter("doc_id != pivot")
    pivot_texts = prefilter_by_keys(texts, "doc_id", member_texts, "pivot").select(
        "doc_id", col("text").alias("pivot_text")
    )
    return skew_join(member_texts, "pivot", pivot_texts, "doc_id")


def _find_unresolved_lists(postings: DataFrame, pivot_edges: DataFrame) -> DataFrame:
    """Return the postings of multi-class lists, each with its ``class`` and its list's ``size`` and smallest id."""
    with_class = skew_join(
        postings.drop("centrality"), "doc_id", pivot_edges, "doc_id", "left"
    )
    with_class = with_class.withColumn("class", coalesce("pivot", "doc_id")).drop(
        "pivot"
    )
    list_stats = with_class.groupBy("list_id").agg(
        count("*").alias("size"),
        F.min("doc_id").alias("first"),
        _has_candidates("class"),
    )
    return skew_join(
        with_class,
        "list_id",
        list_stats.filter("has_candidates").drop("has_candidates"),
        "list_id",
    )


def _get_unresolved_members(unresolved_lists: DataFrame, texts: DataFrame) -> DataFrame:
    """Return ``(doc_id, class, home, weight)``; ``home`` is the smallest id in the document's longest posting list."""
    weights = texts.groupBy("doc_id").agg(
        F.sum(octet_length("text") + _BYTES_PER_DOCUMENT).alias("weight")
    )
    blocking_key = F.max(struct("size", "first"))["first"].alias("home")
    return (
        unresolved_lists.groupBy("doc_id")
        .agg(F.min("class").alias("class"), blocking_key)
        .join(weights, "doc_id")
    )


def _assign_blocks(members: DataFrame, block_bytes: int) -> DataFrame:
    """Partition documents into blocks, returning ``(doc_id, block, large_class, n_blocks)``.

    A large class gets dedicated blocks, which needn't be compared with each other. All other documents are grouped
    by their longest posting list, so that even a very long list spans few blocks.
    """
    large_classes = (
        members.groupBy("class")
        .agg(F.sum("weight").alias("total"))
        .filter(col("total") > block_bytes)
    )
    members = skew_join(
        members,
        "class",
        large_classes.select("class", col("class").alias("large_class")),
        "class",
        "left",
    )
    large_class = col("large_class")
    members = members.withColumn(
        "group", xxhash64(large_class.isNull(), coalesce(large_class, "home"))
    )
    groups = members.groupBy("group").agg(
        ceil(F.sum("weight") / block_bytes).alias("n_blocks")
    )
    block = xxhash64("group", pmod(xxhash64("doc_id"), "n_blocks")).alias("block")
    return skew_join(members, "group", groups, "group").select(
        "doc_id", block, "large_class", "n_blocks"
    )


def _build_block_pairs(
    unresolved_lists: DataFrame, blocks: DataFrame, texts: DataFrame
) -> DataFrame:
    """Return the texts of every block pair that contains a candidate pair which could link two classes."""
    list_blocks = skew_join(unresolved_lists, "doc_id", blocks, "doc_id").groupBy(
        "list_id", "block", "large_class", "n_blocks"
    )
    list_blocks = list_blocks.agg(
        bool_or("probes").alias("probes"), bool_or("indexed").alias("indexed")
    )
    largest_class = F.max(struct("n_blocks", "large_class"))["large_class"].alias(
        "largest"
    )
    largest_per_list = (
        list_blocks.dropna(subset=["large_class"]).groupBy("list_id").agg(largest_class)
    )
    remaining_blocks = skew_join(
        list_blocks, "list_id", largest_per_list, "list_id", "left"
    ).filter("(large_class = largest) IS NOT TRUE")
    pairs = skew_join(
        remaining_blocks,
        "list_id",
        list_blocks.select("list_id", struct("*").alias("other")),
        "list_id",
    )
    pairs = pairs.filter("probes AND other.indexed OR indexed AND other.probes")
    pairs = pairs.filter("(large_class = other.large_class) IS NOT TRUE")
    tiles = pairs.select(
        least("block", "other.block"), greatest("block", "other.block")
    ).toDF("left", "right")
    tile_blocks = tiles.distinct().withColumn(
        "block", explode(array_distinct(array("left", "right")))
    )
    tile_docs = skew_join(
        tile_blocks, "block", blocks.select("doc_id", "block"), "block"
    )
    return skew_join(
        tile_docs,
        "doc_id",
        prefilter_by_keys(texts.drop("pivot"), "doc_id", blocks, "doc_id"),
        "doc_id",
    )


def _near_duplicate_edges(
    documents: DataFrame,
    postings: DataFrame,
    materialise_fn: MaterialiseFn,
    width: int,
    percent: int,
    block_bytes: int,
) -> DataFrame:
    """Return edges that give the same connected components as verifying every candidate pair in the posting lists."""
    texts = materialise_fn(
        _join_candidate_texts(documents, materialise_fn(_assign_pivots(postings)))
    )
    pivot_edges = materialise_fn(verify_pairs(_with_pivot_texts(texts), width, percent))
    unresolved_lists = materialise_fn(_find_unresolved_lists(postings, pivot_edges))
    blocks = materialise_fn(
        _assign_blocks(
            materialise_fn(_get_unresolved_members(unresolved_lists, texts)),
            block_bytes,
        )
    )
    return pivot_edges.union(
        verify_tiles(
            _build_block_pairs(unresolved_lists, blocks, texts), width, percent
        )
    )


def cluster_near_duplicates(
    documents: DataFrame,
    width: int = SHINGLE_WORDS,
    percent: int = SIMILARITY_THRESHOLD_PERCENT,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id)`` for every row, identifying each component by its smallest id.

    Text is split on ASCII whitespace, with A to Z lowercased, and reduced to its distinct shingles of ``width`` words,
    compared by 64-bit hash; a shorter text forms one shingle. Two documents are linked when their Jaccard similarity
    is at least ``percent`` percent. Null, empty and blank texts are never linked. Rows that share an id are treated as
    one document with the edges of all its texts. Rows with a null id are never linked and have a null component.
    """
    if width < 1 or not 50 <= percent <= 100:
        raise ValueError(
            "shingles need a word at least, and the similarity must lie between 50 and 100 percent"
        )
    clean_docs = documents.select(
        col("doc_id").cast("long"), sanitise_text("text").alias("text")
    )
    docs_with_id = clean_docs.dropna(subset=["doc_id"])
    with scratch_folder(documents.sparkSession) as scratch_dir:

        def materialise_df(df: DataFrame) -> DataFrame:
            return materialize(df, make_unique_path(scratch_dir, "table"))

        summaries = materialise_df(
            clean_docs.select(
                "doc_id", _summarise_shingle_set(col("text"), width).alias("s")
            ).select("doc_id", "s.*")
        )
        n_shingles = summaries.agg(F.sum("n_shingles")).first()[0] or 0
        exact_duplicates = materialise_df(_find_duplicate_sets(summaries))
        unique_docs = _deduplicate_documents(
            docs_with_id,
            materialise_df(_find_duplicate_ids(summaries, exact_duplicates)),
        )
        postings = build_posting_lists(
            unique_docs,
            n_shingles,
            estimate_shingle_frequencies(docs_with_id, width),
            width,
            percent,
        )
        edges = exact_duplicates.union(
            _near_duplicate_edges(
                docs_with_id,
                materialise_df(_with_centrality(postings)),
                materialise_df,
                width,
                percent,
                block_bytes,
            )
        )
        clustered = skew_join(
            summaries,
            "doc_id",
            connected_components(edges, *edges.columns),
            "node",
            "left",
        )
        component = coalesce("component", "doc_id").alias("component_id")
        return checkpointed(clustered.select("doc_id", "n_shingles", component))


def drop_near_duplicates(
    documents: DataFrame,
    width: int = SHINGLE_WORDS,
    percent: int = SIMILARITY_THRESHOLD_PERCENT,
) -> DataFrame:
    """Keep the row with the smallest id in each cluster, with all its columns, breaking ties by smallest text.

    Rows with a null id are always kept.
    """
    id_counts = (
        cluster_near_duplicates(documents, width, percent)
        .dropna()
        .groupBy("doc_id", "component_id")
        .count()
    )
    duplicate_ids = checkpointed(
        id_counts.filter("doc_id != component_id OR count > 1")
    )
    keyed_rows = documents.select(
        struct("*").alias("row"), col("doc_id").cast("long").alias("key")
    )
    matched, unmatched = split_by_keys(keyed_rows, "key", duplicate_ids, "doc_id")
    canonical_rows = skew_join(
        matched,
        "key",
        duplicate_ids.filter("doc_id != component_id"),
        "doc_id",
        "left_anti",
    )
    first_row = min_by(
        "row", struct("row.text", xxhash64(col("row").cast("string")))
    ).alias("row")
    return (
        unmatched.select("row")
        .union(canonical_rows.groupBy("key").agg(first_row).select("row"))
        .select("row.*")
    )


def jaccard_components(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Cluster documents linked, directly or transitively, by at least 75% Jaccard similarity on five-word shingles."""
    return cluster_near_duplicates(read_table(spark, corpus_dir, "documents"))
