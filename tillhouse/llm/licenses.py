"""Rule-based licence detection (German, Manabe and Inoue, "A Sentence-Matching Method", 2010).

A text is split into sentences, each normalised sentence is mapped to the ids of the patterns it matches, and ordered
rules are matched against the resulting id sequence. A licence is therefore detected by its grant terms, regardless of
line wrapping or comment style, and not by a mention of its name. The scan runs in a single pass without a shuffle.
"""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    array_remove,
    arrays_overlap,
    coalesce,
    concat,
    exists,
    flatten,
    get,
    inline,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    struct,
    transform,
    trim,
    when,
)

from tillhouse.llm.corpus import read_table, sanitise_text
from tillhouse.llm.expressions import let
from tillhouse.llm.license_rules import (
    CATEGORIES,
    CUES,
    NEGATION_PATTERN,
    KEYWORDS,
    OTHER_GRANT,
    PREAMBLE,
    RULES,
    SENTENCE_PATTERNS,
)

# Notices are often wrapped, so a line break ends a sentence only before an empty line or a typical sentence start.
_COMMENT_PREFIX = r"[ \t\r/*#;%!<>-]*+"
_SENTENCE_START = r"Copyright|©|SPDX|Licen[sc]e:|Licen[sc]ed|Released|Distributed|All rights|This\b|Permission|Redistribution"
_SENTENCE_END = (
    rf"""[.!?](?<!\b[vV]\.)["')]*\s|\n(?={_COMMENT_PREFIX}(?:\n|{_SENTENCE_START}))"""
)

_NORMALISATION = {
    "licenc": "licens",
    "©": " copyright c ",
    r"[^a-z0-9.]+|(?<!\d)\.|\.(?!\d)": " ",
    " +": " ",
}

# Placeholder id for non-licence sentences, so that rules only match adjacent sentences.
_NON_LICENSE_ID = "-"


def _contains_any(text: Column, substrings: tuple[str, ...]) -> Column:
    terms = array(*map(lit, substrings))
    return let(
        lower(text), lambda lowered: exists(terms, lambda term: lowered.contains(term))
    )


def normalise(sentence: Column) -> Column:
    """Lowercase a sentence, standardise its spelling, and strip punctuation and comment markers."""
    normalised = lower(sentence)
    for pattern, replacement in _NORMALISATION.items():
        normalised = regexp_replace(normalised, pattern, replacement)
    return trim(normalised)


def _match_sentence_patterns(normal: Column) -> Column:
    matched_ids = array_compact(
        array(
            *[
                when(normal.rlike(pattern), name)
                for name, pattern in SENTENCE_PATTERNS.items()
            ]
        )
    )
    fallback_ids = array_compact(
        array(when(normal.rlike(OTHER_GRANT[1]), OTHER_GRANT[0]))
    )
    return let(
        matched_ids, lambda ids: when(size(ids) > 0, ids).otherwise(fallback_ids)
    )


def _sentence_ids(sentence: Column) -> Column:
    placeholder = array_compact(
        array(when(sentence.rlike(r"\p{L}\W+\p{L}+\W+\p{L}"), _NON_LICENSE_ID))
    )

    def classify(normalised: Column) -> Column:
        matched_ids = let(
            regexp_replace(normalised, f"{NEGATION_PATTERN}.*", ""),
            _match_sentence_patterns,
        )
        return let(
            matched_ids,
            lambda ids: when(
                (size(ids) > 0) | _contains_any(normalised, KEYWORDS), ids
            ).otherwise(placeholder),
        )

    return when(
        _contains_any(sentence, CUES), let(normalise(sentence), classify)
    ).otherwise(placeholder)


def _sequence_pattern(sentences: str) -> str:
    groups = (
        f"(?: {re.escape(name.rstrip('?'))}(?= )){'?' * name.endswith('?')}"
        for name in sentences.split()
    )
    return "".join(groups)


def _apply_rules(sentence_ids: Column) -> Column:
    """Return the distinct licences in text order. Each rule replaces the ids it matches with its licence in brackets."""
    replacements = [
        array(
            lit(_sequence_pattern(f"{PREAMBLE} {r.sentences}")), lit(f" [{r.license}]")
        )
        for r in RULES
    ]
    sequence = concat(lit(" "), array_join(sentence_ids, " "), lit(" "))
    collapsed = regexp_replace(
        sequence, f" {_NON_LICENSE_ID}(?= {_NON_LICENSE_ID} )", ""
    )
    rewritten = aggregate(
        array(*replacements),
        collapsed,
        lambda acc, rule: regexp_replace(acc, rule[0], rule[1]),
    )
    return array_distinct(regexp_extract_all(rewritten, lit(r"\[(\S+)\]")))


def _strictest_category(licenses: Column) -> Column:
    def has_category(category: str) -> Column:
        return arrays_overlap(
            licenses, lit([rule.license for rule in RULES if rule.category == category])
        )

    return coalesce(
        *[when(has_category(category), category) for category in CATEGORIES],
        lit("none"),
    )


def _build_scan_result(licenses: Column, sentence_ids: Column) -> Column:
    matched_ids = array_remove(sentence_ids, _NON_LICENSE_ID)
    return struct(
        licenses.alias("licenses"),
        _strictest_category(licenses).alias("category"),
        matched_ids.alias("sentence_ids"),
    )


def scan_licenses(text: Column | str) -> Column:
    """Return a struct of the text's ``licenses``, their strictest ``category``, and the ordered ``sentence_ids``.

    The full text is scanned without truncation. A text that is null, empty or has no notice yields no licences and
    the category ``none``. A grant that matches no named licence is reported as ``Unknown``.
    """
    text = sanitise_text(text)
    empty_array = array().cast("array<string>")
    sentence_ids = flatten(transform(split(text, _SENTENCE_END), _sentence_ids))
    result = let(
        sentence_ids,
        lambda ids: let(
            _apply_rules(ids), lambda licenses: _build_scan_result(licenses, ids)
        ),
    )
    return when(_contains_any(text, CUES), result).otherwise(
        _build_scan_result(empty_array, empty_array)
    )


def license_scan(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Detect each document's licences. Returns one row per input row, including duplicates and null ids."""
    scanned_df = read_table(spark, corpus_dir, "documents").select(
        "doc_id", inline(array(scan_licenses("text")))
    )
    return scanned_df.select(
        "doc_id",
        get("licenses", 0).alias("license"),
        "licenses",
        "category",
        "sentence_ids",
    )
