"""Extract the main text of web pages with a recurrent block labeller (Leonhardt, Anand and Khosla, 2020).

Each leaf block is encoded as a feature vector of its tag path, hashed words and a few numeric features. A bidirectional
LSTM labels a page's whole block sequence, so it can use context to keep a one-word paragraph or drop a long comment.
The labeller is trained on a bounded sample (``html_training``); extraction is a single pass without a shuffle.
"""

from collections.abc import Iterator
from functools import partial
from itertools import chain, compress, cycle, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import length

from tillhouse.llm.arrays import (
    counts_to_offsets,
    map_in_chunks,
    concat_ranges,
    offsets_to_row_indices,
)
from tillhouse.llm.corpus import read_table, sanitise_text
from tillhouse.llm.html_blocks import PATH_BITS, Block, page_blocks
from tillhouse.llm.html_training import (
    LabelledPage,
    SyntheticPageGenerator,
    label_by_landmarks,
)
from tillhouse.llm.lstm import BiLstm
from tillhouse.llm.sampling import bounded_sample
from tillhouse.llm.words import split_on_whitespace

SAMPLE_PAGES = 400
SAMPLE_BYTES = 32 << 20

_SYNTHETIC_PAGES = 1600
_TRAINING_STEPS = 400
_PAGES_PER_STEP = 32
_BLOCKS_PER_STRETCH = 48
_DENSE_UNITS, _HIDDEN_UNITS = 32, 16
_WORD_BUCKETS = 128

# Added to the denominator when normalising word features, so that no single word determines a block's label.
_WORD_SMOOTHING = 10

_BLOCK_BATCH_SIZE = 8192


def extract_block_features(blocks: list[Block]) -> np.ndarray:
    """Return one feature row per block: tag path bits, a normalised hashed bag of words, and numeric features."""
    texts, paths, link_density, closed, opened = zip(*blocks, strict=True)
    packed_paths = np.frombuffer(
        b"".join(path.to_bytes(PATH_BITS // 8 + 1) for path in paths), np.uint8
    )
    words = split_on_whitespace(pa.array(texts, pa.large_string()))
    n_words = np.diff(words.offsets)
    flat_indices = offsets_to_row_indices(words.offsets) * _WORD_BUCKETS + (
        words.hashes() % _WORD_BUCKETS
    ).view(np.int64)
    present = (
        np.bincount(flat_indices, minlength=len(blocks) * _WORD_BUCKETS).reshape(
            len(blocks), -1
        )
        > 0
    )
    numeric_features = [
        np.ones(len(blocks)),
        np.log1p(n_words) / 4,
        link_density,
        [text[-1] in ".!?" for text in texts],
    ]
    numeric_features += [
        np.minimum(closed, 4) / 2,
        np.minimum(opened, 4) / 2,
        np.maximum(closed, opened) <= 1,
    ]
    word_features = present / (present.sum(axis=1, keepdims=True) + _WORD_SMOOTHING)
    columns = [
        np.unpackbits(packed_paths).reshape(len(blocks), -1),
        word_features,
        np.transpose(numeric_features),
    ]
    return np.concatenate(columns, axis=1, dtype=np.float32)


def train_labeller(pages: list[LabelledPage], seed: int = 0) -> BiLstm:
    """Train the BiLSTM on labelled pages. A long page is cropped to a random window each time it is sampled."""
    rng = np.random.default_rng(seed)
    features = extract_block_features(
        [block for page in pages for block in page.blocks]
    )
    labels = np.concatenate([page.is_main for page in pages]).astype(np.float32)
    offsets = counts_to_offsets([len(page.blocks) for page in pages])

    def iter_batches() -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        while True:
            page_indices = rng.integers(len(pages), size=_PAGES_PER_STEP)
            lengths = np.minimum(np.diff(offsets)[page_indices], _BLOCKS_PER_STRETCH)
            block_indices = concat_ranges(
                rng.integers(
                    offsets[page_indices], offsets[page_indices + 1] - lengths + 1
                ),
                lengths,
            )
            yield features[block_indices], counts_to_offsets(lengths), labels[
                block_indices
            ]

    labeller = BiLstm.untrained(features.shape[1], _DENSE_UNITS, _HIDDEN_UNITS, rng)
    labeller.fit(iter_batches(), _TRAINING_STEPS)
    return labeller


def build_training_pages(sample: list[str], seed: int = 0) -> list[LabelledPage]:
    """Generate synthetic pages from the sample's text and add its landmark-labelled pages, oversampled to half as many."""
    parsed_pages = list(map(page_blocks, sample))
    generator = SyntheticPageGenerator(
        [
            block.text
            for block in chain.from_iterable(parsed_pages)
            if block.link_share < 0.5
        ],
        seed,
    )
    landmark_pages = islice(
        cycle(filter(None, map(label_by_landmarks, parsed_pages))),
        max(_SYNTHETIC_PAGES // 2, len(parsed_pages)),
    )
    return [*landmark_pages, *(generator.page() for _ in range(_SYNTHETIC_PAGES))]


def fit_labeller(
    pages: DataFrame, sample_pages: int = SAMPLE_PAGES, sample_bytes: int = SAMPLE_BYTES
) -> BiLstm:
    """Fit a labeller on a deterministic sample of whole pages, capped by count and bytes. Empty input is supported."""
    sample = bounded_sample(
        pages.select(sanitise_text("html").alias("html")),
        "html",
        sample_pages,
        sample_bytes,
    )
    return train_labeller(build_training_pages(sample["html"].to_pylist()))


def extract_texts(labeller: BiLstm, pages: pa.Array) -> pa.Array:
    """Extract the main text of each page in an Arrow array of HTML."""
    parsed_pages = list(map(page_blocks, pages.to_pylist()))
    blocks = list(chain.from_iterable(parsed_pages))
    offsets = counts_to_offsets(list(map(len, parsed_pages)))
    embeddings = np.empty((len(blocks), labeller.dense.shape[1]), np.float32)
    for start in range(0, len(blocks), _BLOCK_BATCH_SIZE):
        batch_slice = slice(start, start + _BLOCK_BATCH_SIZE)
        embeddings[batch_slice] = labeller.embed(
            extract_block_features(blocks[batch_slice])
        )
    is_main = np.split(labeller.log_odds(embeddings, offsets) > 0, offsets[1:-1])
    return pa.array(
        [
            "\n".join(block.text for block in main_blocks)
            for main_blocks in map(compress, parsed_pages, is_main)
        ],
        pa.string(),
    )


def extract_main_text(html: Column | str, labeller: BiLstm) -> Column:
    """Return the article text, one block per line, with HTML entities decoded and whitespace collapsed.

    Every block is labelled, even on very long or malformed pages. Null pages, empty pages and pages without an
    article produce an empty string.
    """
    return map_in_chunks(
        lambda: partial(extract_texts, labeller), sanitise_text(html), "string"
    )


def page_texts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Extract the main text of every page. All rows are kept, including duplicates and rows with a null id or URL."""
    pages = read_table(spark, corpus_dir, "pages")
    texts = pages.select(
        "page_id", "url", extract_main_text("html", fit_labeller(pages)).alias("text")
    )
    return texts.withColumn("n_chars", length("text").cast("long"))
