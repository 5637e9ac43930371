"""Document- and sentence-level toxicity scoring, trained on document-level labels only.

A document is modelled as a bag of sentences and is toxic if any sentence is (see ``noisy_or``). Sentence features
are words and their stems. The model is fitted on a bounded sample; scoring is a single pass with no shuffle.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32

from tillhouse.llm.arrays import (
    to_list_array,
    to_struct_array,
    map_in_chunks,
    offsets_to_row_indices,
    find_run_offsets,
    iter_text_chunk_slices,
)
from tillhouse.llm.corpus import read_table, sanitise_text
from tillhouse.llm.noisy_or import (
    Bags,
    fit_weights,
    instance_hazards,
    prior_weights,
    hazard_to_probability,
)
from tillhouse.llm.sampling import bounded_sample
from tillhouse.llm.words import Words, hash_spans, split_alphanumeric, shingle_sets
from tillhouse.operators.joins import semi_join
from tillhouse.operators.ranking import uniform_sample

THRESHOLD = 0.7
SENTENCE_THRESHOLD = 0.5

SAMPLE_DOCUMENTS = 20_000
SAMPLE_BYTES = 48 << 20

# Word prefixes of these byte lengths approximate stems, so the model generalises to unseen word forms.
_STEM_BYTES = range(4, 8)
_MIN_PROBABILITY = 1e-4
_SKETCH_WIDTH, _SKETCH_SIZE = 5, 4

# The distinct feature count is estimated by sampling the hashes that are multiples of this value.
_TALLY_STEP = 64

# Each word yields several features, so intermediate arrays are large relative to the input text.
_CHUNK_BYTES = 1 << 19

_TOXICITY_SCHEMA = "struct<score: double, offending: array<struct<start: long, length: long, score: double>>>"


class _Sentences(NamedTuple):
    """Word offsets and text index per sentence, plus the hash and sentence index of each feature occurrence."""

    words: Words
    offsets: np.ndarray
    text: np.ndarray
    features: np.ndarray
    sentence: np.ndarray


def _featurize_sentences(texts: pa.Array) -> _Sentences:
    words = split_alphanumeric(texts)
    delimiter_positions = np.flatnonzero(
        np.isin(words.data, list(b".!?\n"), kind="sort")
    )
    is_boundary = np.zeros(len(words.starts) + 1, bool)
    is_boundary[0] = is_boundary[np.searchsorted(words.starts, delimiter_positions)] = (
        True
    )
    offsets = np.flatnonzero(is_boundary)
    word_to_sentence = offsets_to_row_indices(offsets)
    features = [words.hashes()]
    sentence_idx = [word_to_sentence]
    for stem_length in _STEM_BYTES:
        long_word_idx = np.flatnonzero(words.lengths > stem_length)
        features.append(
            ~hash_spans(
                words.data,
                words.starts[long_word_idx],
                np.full(len(long_word_idx), stem_length),
            )
        )
        sentence_idx.append(word_to_sentence[long_word_idx])
    text_idx = np.searchsorted(words.offsets, offsets[:-1], "right") - 1
    return _Sentences(
        words, offsets, text_idx, np.concatenate(features), np.concatenate(sentence_idx)
    )


def _lookup_features(
    vocabulary: np.ndarray, sentences: _Sentences
) -> tuple[np.ndarray, np.ndarray]:
    """Return the vocabulary index and sentence index of each feature occurrence found in ``vocabulary``."""
    matches = pc.index_in(sentences.features, pa.array(vocabulary))
    return (
        matches.drop_null().to_numpy(),
        sentences.sentence[matches.is_valid().to_numpy(zero_copy_only=False)],
    )


def _spans(
    sentences: _Sentences, sentence_idx: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each selected sentence's start offset within its text and its length, both in code points."""
    words = sentences.words
    last_word_idx = sentences.offsets[sentence_idx + 1] - 1
    continuation_offsets = np.flatnonzero(words.data & 0xC0 == 0x80)
    byte_offsets = np.stack(
        [
            words.text_starts[sentences.text[sentence_idx]],
            words.starts[sentences.offsets[sentence_idx]],
            words.starts[last_word_idx] + words.lengths[last_word_idx],
        ]
    )
    text_start, start, end = byte_offsets - np.searchsorted(
        continuation_offsets, byte_offsets
    )
    return start - text_start, end - start


class ToxicityModel(NamedTuple):
    """Hashes of the words and stems that indicate toxicity, with their weights."""

    features: np.ndarray
    weights: np.ndarray

    def assess(self, texts: pa.Array) -> pa.Array:
        """Return the toxicity score and offending sentences of each text."""
        sentences = _featurize_sentences(texts)
        feature_idx, sentence_idx = _lookup_features(self.features, sentences)
        hazards = instance_hazards(
            self.weights[feature_idx], sentence_idx, len(sentences.text)
        )
        scores = hazard_to_probability(hazards)
        offending = np.flatnonzero(scores >= SENTENCE_THRESHOLD)
        start, length = _spans(sentences, offending)
        list_offsets = np.searchsorted(
            sentences.text[offending], np.arange(len(texts) + 1)
        )
        return to_struct_array(
            score=hazard_to_probability(
                np.bincount(sentences.text, hazards, len(texts))
            ),
            offending=to_list_array(
                to_struct_array(start=start, length=length, score=scores[offending]),
                list_offsets,
            ),
        )


class _ExampleBatch(NamedTuple):
    """A batch of training examples. Fitting handles one batch at a time, so it needs little memory beyond the texts."""

    texts: pa.Array
    toxic: np.ndarray
    counted: np.ndarray


def _iter_example_batches(sample: pa.Table) -> Iterator[_ExampleBatch]:
    """Yield batches of examples with a ``counted`` mask that excludes near-duplicates.

    A text is counted if it shares at most one of its smallest shingle hashes with earlier texts of the same label.
    Counting near-duplicates separately would make every rare word in a toxic text look toxic.
    """
    seen = set()
    for batch in sample.to_batches():
        for chunk in iter_text_chunk_slices(batch["text"], _CHUNK_BYTES):
            texts = batch["text"][chunk]
            toxic = batch["toxic"][chunk].to_pylist()
            counted = []
            for label, shingles in zip(
                toxic,
                shingle_sets(split_alphanumeric(texts), _SKETCH_WIDTH).each(),
                strict=True,
            ):
                sketch = {
                    (label, shingle) for shingle in shingles[:_SKETCH_SIZE].tolist()
                }
                counted.append(len(sketch & seen) <= 1)
                seen |= sketch
            yield _ExampleBatch(texts, np.array(toxic), np.array(counted))


def _distinct_features_per_text(texts: pa.Array) -> np.ndarray:
    """Return the feature hashes of all texts, deduplicated within each text."""
    sentences = _featurize_sentences(texts)
    dedup_keys = sentences.features + sentences.text[sentences.sentence].view(np.uint64)
    order = np.argsort(dedup_keys)
    return sentences.features[order[find_run_offsets(dedup_keys[order])[:-1]]]


def _select_candidate_features(
    batches: list[_ExampleBatch],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the features associated with toxic texts, each with an initial probability of indicating toxicity.

    The estimate is the feature's toxic rate, discounted unless its likelihood ratio is significant among features
    that are at least as frequent. By Zipf's law, about one in k features occurs in k or more texts.
    """
    toxic_features = (
        _distinct_features_per_text(texts.filter(toxic & counted))
        for texts, toxic, counted in batches
    )
    features, n_toxic = np.unique(
        np.concatenate([np.empty(0, np.uint64), *toxic_features]), return_counts=True
    )
    if not len(features):
        return features, np.empty(0)
    doc_freq = np.zeros(len(features), np.int64)
    n_occurrences = 0
    sampled_hashes = set()
    for texts, _, counted in batches:
        batch_features = _distinct_features_per_text(texts.filter(counted))
        feature_idx = np.searchsorted(features, batch_features)
        np.add.at(
            doc_freq,
            feature_idx[features.take(feature_idx, mode="clip") == batch_features],
            1,
        )
        n_occurrences += len(batch_features)
        sampled_hashes.update(
            batch_features[batch_features % _TALLY_STEP == 0].tolist()
        )
    base_rate = (n_toxic.sum() + 1) / (n_occurrences + 2)
    n_features = max(_TALLY_STEP * len(sampled_hashes), len(features))
    toxic_rate = (n_toxic + base_rate) / (doc_freq + 1)
    llr = n_toxic * np.log(toxic_rate / base_rate) + (doc_freq - n_toxic) * np.log(
        (1 - toxic_rate) / (1 - base_rate)
    )
    priors = (
        (toxic_rate - base_rate)
        / (1 - base_rate)
        / (1 + n_features / doc_freq * np.exp(-llr)) ** 2
    )
    return features[priors > _MIN_PROBABILITY], priors[priors > _MIN_PROBABILITY]


def _fit_feature_weights(
    batches: list[_ExampleBatch], features: np.ndarray, priors: np.ndarray
) -> ToxicityModel:
    if not len(features):
        return ToxicityModel(features, priors)
    batch_arrays, n_sentences, n_texts = [], 0, 0
    for texts, toxic, counted in batches:
        sentences = _featurize_sentences(texts.filter(counted))
        feature_idx, sentence_idx = _lookup_features(features, sentences)
        matched_idx, instance_idx = np.unique(sentence_idx, return_inverse=True)
        batch_arrays.append(
            (
                feature_idx,
                instance_idx + n_sentences,
                sentences.text[matched_idx] + n_texts,
                toxic[counted],
            )
        )
        n_sentences = n_sentences + len(matched_idx)
        n_texts = n_texts + counted.sum()
    bags = Bags(*map(np.concatenate, zip(*batch_arrays, strict=True)))
    return ToxicityModel(features, fit_weights(bags, prior_weights(priors)))


def _exclude_detected_toxic(
    examples: _ExampleBatch, model: ToxicityModel
) -> _ExampleBatch:
    """Return the batch with ``counted`` cleared for the toxic examples that the model already detects."""
    counted = examples.counted.copy()
    if examples.toxic.any():
        scores = (
            model.assess(examples.texts.filter(examples.toxic))
            .field("score")
            .to_numpy()
        )
        counted[examples.toxic] &= scores < THRESHOLD
    return examples._replace(counted=counted)


def _fit(sample: pa.Table) -> ToxicityModel:
    """Fit the model with two passes of feature selection.

    Rarer kinds of toxicity and rarer languages only become significant once the common cases are excluded.
    """
    batches = list(_iter_example_batches(sample))
    common_candidates = _select_candidate_features(batches)
    initial_model = _fit_feature_weights(batches, *common_candidates)
    rare_candidates = _select_candidate_features(
        [_exclude_detected_toxic(batch, initial_model) for batch in batches]
    )
    candidate_features, candidate_priors = map(
        np.concatenate, zip(common_candidates, rare_candidates, strict=True)
    )
    features, feature_idx = np.unique(candidate_features, return_inverse=True)
    priors = np.zeros(len(features))
    np.maximum.at(priors, feature_idx, candidate_priors)
    return _fit_feature_weights(batches, features, priors)


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    sample_documents: int = SAMPLE_DOCUMENTS,
    sample_bytes: int = SAMPLE_BYTES,
) -> ToxicityModel:
    """Fit a model on a deterministic sample of labelled documents, capped by ``sample_documents`` and ``sample_bytes``.

    Documents are never truncated. Null labels and labels with no matching document are ignored. Duplicate texts count
    once, and are toxic if any of their labels is. With no toxic examples, the model flags nothing as toxic.
    """
    doc_labels = (
        labels.dropna(subset=["doc_id", "toxic"])
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    sampled = uniform_sample(
        semi_join(doc_labels, "doc_id", documents, "doc_id"),
        ["doc_id"],
        sample_documents,
        seed=0,
    )
    labelled = documents.select("doc_id", sanitise_text("text").alias("text")).join(
        broadcast(sampled), "doc_id"
    )
    examples = labelled.select("text", col("toxic").cast("boolean"))
    return _fit(bounded_sample(examples, "text", sample_documents, sample_bytes))


def score_toxicity(text: Column | str, model: ToxicityModel) -> Column:
    """Return a struct column with the text's ``score`` (0 to 1) and its ``offending`` sentences.

    Offending sentences score at least ``SENTENCE_THRESHOLD``; each has a zero-based ``start`` and a ``length``
    in code points. A null or empty text scores 0. Texts are never truncated, and non-toxic sentences don't
    lower the score.
    """
    return map_in_chunks(
        lambda: model.assess, sanitise_text(text), _TOXICITY_SCHEMA, _CHUNK_BYTES
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows whose text scores below ``threshold``, preserving duplicates and all columns."""
    return documents.filter(score_toxicity("text", model)["score"] < threshold)


def is_held_out(doc_id: str = "doc_id") -> Column:
    """Return whether a document is in the one-third holdout split used for evaluation; false for a null id."""
    return (crc32(col(doc_id).cast("string").cast("binary")) % 3).eqNullSafe(1)


def fit_corpus_model(spark: SparkSession, corpus_dir: str) -> ToxicityModel:
    """Fit a model on the corpus labels, excluding the holdout split."""
    labels = read_table(spark, corpus_dir, "labels").filter(~is_held_out())
    return fit_toxicity(read_table(spark, corpus_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score every document for toxicity and locate its offending sentences."""
    toxicity = score_toxicity("text", fit_corpus_model(spark, corpus_dir))
    scored_df = read_table(spark, corpus_dir, "documents").select(
        "doc_id", toxicity.alias("found")
    )
    predicted = (col("found.score") >= THRESHOLD).cast("int")
    return scored_df.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "found.score",
        predicted.alias("predicted"),
        "found.offending",
    )
