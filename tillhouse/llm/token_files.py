"""Store a corpus as a single stream of token ids in binary files that support random access.

``<folder>/tokens`` holds the files, and ``<folder>/manifest`` is a Parquet table of their start offsets in the stream.
File layout, in little-endian 8-byte words: magic bytes; document count; document ids; null mask (one byte per id);
document offsets, including the final end offset; encoded token ids (see ``dac``); and a trailing line feed.

Spark's text writer stores a row's bytes unchanged. Using it to write one row per file applies Spark's commit
protocol on any file system, so a lost executor leaves no partial or duplicate files.
"""

import zlib
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    crc32,
    explode,
    floor,
    regexp_extract,
    sequence,
    shiftright,
    substring_index,
)
from tokenizers import Tokenizer

from tillhouse.llm.arrays import (
    to_binary_array,
    to_list_array,
    counts_to_offsets,
    iter_text_chunk_slices,
)
from tillhouse.llm.byte_level import BpeMerger, is_plain_byte_level, load_tokenizer_json
from tillhouse.llm.corpus import read_table, resolve_tokenizer_path, sanitise_text
from tillhouse.llm.dac import (
    ArrayReader,
    DirectlyAddressableCodes,
    encode_codes,
    pack_arrays,
)
from tillhouse.llm.pre_tokens import CHUNKED_PIECE_BYTES, PreTokenCache
from tillhouse.sources.storage import (
    checkpointed,
    get_shared_root,
    make_unique_path,
    materialize,
)

TOKENIZER = "byte_bpe_50k.json"
END_ID = 2

# Start a new file once the current one reaches this many tokens. Documents are never split across files.
FILE_TOKENS = 1 << 21

MAGIC = b"TOKDAC01"

_TASKS_PER_GROUP = 1024

# Maps texts to a flat array of token ids and per-text offsets.
Encoder = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


class TokenFile:
    """Zero-copy view of a token file: ``TokenFile(numpy.memmap(path, mode="r")).tokens.at([5, 70_000])``."""

    def __init__(self, content: bytes | memoryview | np.ndarray):
        reader = ArrayReader(content)
        if reader.take("u1", len(MAGIC)).tobytes() != MAGIC:
            raise ValueError("not a token file")
        n_documents = int(reader.take("<i8", 1)[0])
        self.doc_ids = pa.array(
            reader.take("<i8", n_documents), mask=reader.take("?", n_documents)
        )
        self.offsets = reader.take("<i8", n_documents + 1)
        self.tokens = DirectlyAddressableCodes(reader)

    def document(self, index: int) -> np.ndarray:
        """Return the token ids of the document at the zero-based ``index`` in this file."""
        return self.tokens.at(np.arange(self.offsets[index], self.offsets[index + 1]))


def _serialize_token_file(documents: pa.RecordBatch) -> bytes:
    doc_ids, ids = documents.columns
    header = pack_arrays(
        np.array([len(doc_ids)], "<i8"),
        doc_ids.fill_null(0).to_numpy(),
        doc_ids.is_null().to_numpy(zero_copy_only=False),
        counts_to_offsets(ids.value_lengths().to_numpy()),
    )
    return MAGIC + header + encode_codes(ids.flatten().to_numpy())


def _whole_text_encoder(definition: str) -> Encoder:
    tokenizer = Tokenizer.from_str(definition)

    def encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = [
            np.array(tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)
            for text in texts.to_pylist()
        ]
        return np.concatenate(ids), counts_to_offsets(list(map(len, ids)))

    return encode


def _byte_level_encoder(definition: str) -> Encoder:
    """Build a faster equivalent of ``_whole_text_encoder`` that runs BPE only on pre-tokens the task hasn't cached."""
    merger = BpeMerger(definition)

    def encode(pre_tokens: list[bytes]) -> np.ndarray:
        ids, offsets = merger(pre_tokens)
        return to_binary_array(ids, ids.itemsize * offsets).to_numpy(
            zero_copy_only=False
        )

    return PreTokenCache(
        encode,
        {
            token: np.uint32(token_id).tobytes()
            for token, token_id in merger.added.items()
        },
    )


def _encode_token_files(
    make_encoder: Callable[[], Encoder],
    end_id: int,
    file_tokens: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    encode = make_encoder()
    buffered = []
    n_buffered_tokens = 0
    for batch in batches:
        for chunk in iter_text_chunk_slices(
            batch["text"], min(CHUNKED_PIECE_BYTES, file_tokens)
        ):
            ids, offsets = encode(batch["text"][chunk])
            terminated_ids = to_list_array(
                np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))
            )
            buffered.append(
                pa.record_batch(
                    {"doc_id": batch["doc_id"][chunk], "ids": terminated_ids}
                )
            )
            n_buffered_tokens += len(terminated_ids.values)
            if n_buffered_tokens >= file_tokens:
                yield pa.record_batch(
                    {"content": [_serialize_token_file(pa.concat_batches(buffered))]}
                )
                buffered, n_buffered_tokens = [], 0
    if buffered:
        yield pa.record_batch(
            {"content": [_serialize_token_file(pa.concat_batches(buffered))]}
        )


def _map_files(
    files: DataFrame, extract_columns: Callable[..., dict], schema: str
) -> DataFrame:
    """Apply ``extract_columns`` to each token file and its extra columns, prepending the file name to each row."""

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_name, content, *extra_values in zip(*batch.columns, strict=True):
                rows = pa.record_batch(
                    extract_columns(
                        TokenFile(memoryview(content.as_buffer())), *extra_values
                    )
                )
                yield rows.add_column(0, "file", pa.repeat(file_name, len(rows)))

    return files.mapInArrow(map_batches, f"file string, {schema}")


def _read_binary_files(spark: SparkSession, folder: str) -> DataFrame:
    files = (
        spark.read.format("binaryFile").load(f"{folder}/tokens").filter("length > 0")
    )
    return files.select(substring_index("path", "/", -1).alias("file"), "content")


def _build_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each file's start offset and counts, ordering files by the task and sequence numbers in their names.

    Offsets are a two-level cumulative sum: within each group of files, then across groups.
    """
    sizes = _map_files(
        _read_binary_files(spark, folder),
        lambda file: {
            "n_documents": [len(file.doc_ids)],
            "n_tokens": [len(file.tokens)],
        },
        "n_documents long, n_tokens long",
    )
    task, file_seq = (
        regexp_extract("file", pattern, 1).cast("long")
        for pattern in (r"^part-(\d+)", r"-c(\d+)\.")
    )
    sizes = checkpointed(sizes.withColumn("group", floor(task / _TASKS_PER_GROUP)))
    groups = sizes.groupBy("group").agg(F.sum("n_tokens").alias("size"))
    groups = groups.select(
        "group",
        (F.sum("size").over(Window.orderBy("group")) - col("size")).alias("before"),
    )
    offset_in_group = F.sum("n_tokens").over(
        Window.partitionBy("group").orderBy(task, file_seq)
    ) - col("n_tokens")
    start = (col("before") + offset_in_group).alias("start")
    return sizes.join(groups, "group").select("file", start, "n_documents", "n_tokens")


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int = END_ID,
    file_tokens: int = FILE_TOKENS,
) -> DataFrame:
    """Write each document's token ids followed by ``end_id``, in ascending ``doc_id`` order, and return the manifest.

    Texts are never truncated, and a null or empty text produces only ``end_id``. Null ids sort first, ties on
    ``doc_id`` are broken by the text's CRC-32, and duplicate rows are kept. ``folder`` must not already exist.
    An empty input produces an empty manifest.
    """
    sanitised_df = documents.select(
        col("doc_id").cast("long"), sanitise_text("text").alias("text")
    )
    # Range partitioning collects a sample of the sort keys to the driver, so the text itself must not be a sort key.
    sorted_df = sanitised_df.orderBy("doc_id", crc32(col("text").cast("binary")))
    definition = load_tokenizer_json(tokenizer_path)
    make_encoder = partial(
        _byte_level_encoder if is_plain_byte_level(definition) else _whole_text_encoder,
        definition,
    )
    encode_partition = partial(_encode_token_files, make_encoder, end_id, file_tokens)
    contents = sorted_df.mapInArrow(encode_partition, "content binary").select(
        col("content").cast("string")
    )
    contents.write.options(maxRecordsPerFile=1, compression="none").text(
        f"{folder}/tokens"
    )
    return materialize(
        _build_manifest(documents.sparkSession, folder), f"{folder}/manifest"
    )


def read_token_files(
    spark: SparkSession, folder: str, with_ids: bool = True
) -> DataFrame:
    """Read each document's ``doc_id``, stream offset ``start``, ``n_tokens``, ``ids_crc32`` and optionally ``ids``."""

    def decode_documents(file: TokenFile) -> dict:
        ids = file.tokens.to_numpy()
        checksums = [
            zlib.crc32(tokens.astype("<u4", copy=False))
            for tokens in np.split(ids, file.offsets[1:-1])
        ]
        columns = {
            "doc_id": file.doc_ids,
            "offset": file.offsets[:-1],
            "n_tokens": np.diff(file.offsets),
        }
        optional_columns = (
            {"ids": to_list_array(ids.astype(np.int64), file.offsets)}
            if with_ids
            else {}
        )
        return columns | {"ids_crc32": checksums} | optional_columns

    schema = "doc_id long, offset long, n_tokens long, ids_crc32 long" + (
        ", ids array<long>" if with_ids else ""
    )
    decoded_df = _map_files(_read_binary_files(spark, folder), decode_documents, schema)
    joined_df = decoded_df.join(
        spark.read.parquet(f"{folder}/manifest").select("file", "start"), "file"
    )
    return joined_df.select(
        "doc_id", (col("start") + col("offset")).alias("start"), *decoded_df.columns[3:]
    )


def lookup_tokens(positions: DataFrame, folder: str) -> DataFrame:
    """Return ``(position, token_id)`` for each distinct in-range ``position``, decoding only the requested tokens."""

    def read_tokens(
        file: TokenFile, start: pa.Scalar, requested_positions: pa.ListScalar
    ) -> dict:
        ids = file.tokens.at(requested_positions.values.to_numpy() - start.as_py())
        return {
            "position": requested_positions.values,
            "token_id": ids.astype(np.int64),
        }

    spark = positions.sparkSession
    bucket_bits = FILE_TOKENS.bit_length()
    position = col("position")
    start = col("start")
    last = col("start") + col("n_tokens") - 1
    buckets = sequence(shiftright(start, bucket_bits), shiftright(last, bucket_bits))
    manifest = spark.read.parquet(f"{folder}/manifest").withColumn(
        "stretch", explode(buckets)
    )
    join_condition = (
        shiftright(position, bucket_bits) == col("stretch")
    ) & position.between(start, last)
    matched_df = (
        positions.select(position.cast("long"))
        .distinct()
        .join(manifest, join_condition)
    )
    requests = matched_df.groupBy("file", "start").agg(
        collect_list(position).alias("wanted")
    )
    return _map_files(
        _read_binary_files(spark, folder).join(requests, "file"),
        read_tokens,
        "position long, token_id long",
    ).drop("file")


def token_stream(
    spark: SparkSession,
    corpus_dir: str,
    folder: str | None = None,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Write the corpus as token files and read back each document's start offset, token count and checksum."""
    folder = folder or make_unique_path(get_shared_root(spark), "tokens")
    write_token_files(
        read_table(spark, corpus_dir, "documents"),
        folder,
        tokenizer_path or resolve_tokenizer_path(TOKENIZER),
    )
    return read_token_files(spark, folder, with_ids=False)
