"""Merkle tree document fingerprints, built with DataFrame functions only.

The root hashes a text's sections, a section its paragraphs, and a paragraph its sentences. Equal roots mean equal
texts. Edits are located by comparing two trees top-down and descending only into subtrees that differ.

A paragraph is a line including its line feed. A section ends at a blank paragraph, and also after about one in eight
paragraphs, selected by hash (content-defined chunking). This splits texts without blank lines too, and keeps an
insertion from shifting later section boundaries.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    concat,
    flatten,
    get,
    greatest,
    inline,
    length,
    lit,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    unhex,
    when,
)

from tillhouse.llm.corpus import read_table, sanitise_text
from tillhouse.llm.expressions import let, split_runs

_PARAGRAPH = r"[^\n]*+\n|[^\n]++"
_SENTENCE = r"[^.!?]*+[.!?]++\s*+|[^.!?]++"
_SECTION_BOUNDARY_THRESHOLD = b"\x20"


def _digest(level: str, content: Column) -> Column:
    """Hash with SHA-256, prefixing the level name so that nodes at different levels cannot collide."""
    return sha2(concat(lit(f"{level}:"), content), 256)


def _concat_hashes(children: Column) -> Column:
    return array_join(children["hash"].cast("array<string>"), "")


def _sentence_node(text: Column) -> Column:
    return struct(
        unhex(_digest("sentence", text)).alias("hash"), length(text).alias("n_chars")
    )


def _paragraph_node(text: Column, number: Column) -> Column:
    def build_node(sentences: Column) -> Column:
        node_hash = unhex(_digest("paragraph", _concat_hashes(sentences))).alias("hash")
        is_blank = (~text.rlike(r"\S")).alias("blank")
        return struct(
            node_hash, number.alias("number"), is_blank, sentences.alias("sentences")
        )

    return let(
        transform(regexp_extract_all(text, lit(_SENTENCE), 0), _sentence_node),
        build_node,
    )


def _section_node(paragraphs: Column) -> Column:
    node_hash = unhex(_digest("section", _concat_hashes(paragraphs))).alias("hash")
    return struct(node_hash, paragraphs.alias("paragraphs"))


def build_merkle_tree(text: Column | str) -> Column:
    """Return a struct of the hex ``root`` hash, ``n_chars`` and the ``sections`` with their paragraphs and sentences.

    The text is never truncated, and every code point belongs to exactly one leaf. Null is treated as an empty string.
    """

    def build_tree(full_text: Column) -> Column:
        paragraphs = transform(
            regexp_extract_all(full_text, lit(_PARAGRAPH), 0), _paragraph_node
        )
        grouped = split_runs(
            paragraphs,
            lambda prev, _: prev["blank"]
            | (prev["hash"] < lit(_SECTION_BOUNDARY_THRESHOLD)),
        )

        def build_root(sections: Column) -> Column:
            root = _digest("document", _concat_hashes(sections)).alias("root")
            return struct(
                root,
                length(full_text).cast("long").alias("n_chars"),
                sections.alias("sections"),
            )

        return let(transform(grouped, _section_node), build_root)

    return let(sanitise_text(text), build_tree)


def _unmatched_nodes(nodes: Column, other_hashes: Column) -> Column:
    """Return the multiset difference in order: each of ``other_hashes`` removes the first remaining node it matches.

    Sorting groups equal hashes, with the other side's first, which avoids quadratic time in the number of nodes.
    """

    def get_unmatched_indices(group: Column) -> Column:
        n_other = size(F.filter(group, lambda entry: entry["at"] < 0))
        return F.slice(group["at"], 2 * n_other + 1, size(group))

    node_entries = transform(
        nodes, lambda node, i: struct(node["hash"].alias("hash"), i.alias("at"))
    )
    other_entries = transform(
        other_hashes, lambda other: struct(other.alias("hash"), lit(-1).alias("at"))
    )
    hash_groups = split_runs(
        sort_array(concat(node_entries, other_entries)),
        lambda prev, entry: prev["hash"] != entry["hash"],
    )
    return transform(
        sort_array(flatten(transform(hash_groups, get_unmatched_indices))),
        lambda i: get(nodes, i),
    )


def _symmetric_difference(nodes: Column, other_nodes: Column) -> Column:
    """Return a two-element array holding each side's unmatched nodes."""
    return let(
        array(nodes, other_nodes),
        lambda sides: transform(
            sides, lambda side, i: _unmatched_nodes(side, get(sides, 1 - i)["hash"])
        ),
    )


def _leaves(paragraphs: Column) -> Column:
    def add_location(paragraph: Column, leaf: Column, sentence_idx: Column) -> Column:
        location = struct(
            paragraph["number"].alias("paragraph"),
            sentence_idx.alias("sentence"),
            leaf["n_chars"].alias("n_chars"),
        )
        return struct(leaf["hash"].alias("hash"), location.alias("place"))

    return flatten(
        transform(
            paragraphs,
            lambda p: transform(p["sentences"], lambda s, i: add_location(p, s, i)),
        )
    )


def diff_trees(tree: Column, other: Column) -> Column:
    """Return the sentences in ``tree`` but not in ``other``, as zero-based ``paragraph`` and ``sentence`` plus ``n_chars``.

    Duplicates are counted separately, and moved text is not an edit. Both trees should be plain column references.
    """

    def diff_sentences(paragraphs: Column) -> Column:
        other_hashes = flatten(paragraphs[1]["sentences"])["hash"]
        return let(
            _leaves(paragraphs[0]),
            lambda leaves: _unmatched_nodes(leaves, other_hashes),
        )["place"]

    def diff_paragraphs(sections: Column) -> Column:
        return let(
            _symmetric_difference(
                *(flatten(sections[side]["paragraphs"]) for side in (0, 1))
            ),
            diff_sentences,
        )

    edits = let(
        _symmetric_difference(tree["sections"], other["sections"]), diff_paragraphs
    )
    return when(tree["root"] != other["root"], edits).otherwise(array())


def likeness(
    tree: Column, other: Column, precomputed_edits: Column | None = None
) -> Column:
    """Return the similarity: code points in shared subtrees over the longer text's length, or 1 if both are empty."""
    unmatched_lengths = (
        diff_trees(tree, other) if precomputed_edits is None else precomputed_edits
    )["n_chars"]
    shared_chars = aggregate(
        unmatched_lengths, tree["n_chars"], lambda acc, n_chars: acc - n_chars
    )
    return coalesce(
        try_divide(shared_chars, greatest(tree["n_chars"], other["n_chars"])), lit(1.0)
    )


def fingerprint_documents(documents_df: DataFrame) -> DataFrame:
    """Add or replace the ``tree`` and ``fingerprint`` (root hash) columns, keeping duplicate rows."""
    return documents_df.withColumn("tree", build_merkle_tree("text")).withColumn(
        "fingerprint", col("tree.root")
    )


def compare_versions(df: DataFrame, old_col: str, new_col: str) -> DataFrame:
    """Diff two text columns, returning ``doc_id``, ``equal``, ``likeness``, and the ``removed`` and ``added`` edits."""
    trees_df = df.select(
        "doc_id",
        inline(
            array(struct(build_merkle_tree(old_col), build_merkle_tree(new_col)))
        ).alias("old", "new"),
    )
    old_tree, new_tree = col("old"), col("new")
    return trees_df.withColumn("removed", diff_trees(old_tree, new_tree)).select(
        "doc_id",
        (old_tree["root"] == new_tree["root"]).alias("equal"),
        likeness(old_tree, new_tree, col("removed")).alias("likeness"),
        "removed",
        diff_trees(new_tree, old_tree).alias("added"),
    )


def document_fingerprints(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Fingerprint every document, keeping its Merkle tree for diffing against later versions."""
    return fingerprint_documents(read_table(spark, corpus_dir, "documents")).select(
        "doc_id", "fingerprint", "tree"
    )
