"""Byte-level BPE pre-tokenization, with a per-task cache of the results for each distinct pre-token.

The split pattern never joins a visible character with following whitespace, or a letter or digit with following
punctuation, and it has no lookbehind. A text can therefore be split at those boundaries into chunks that are
pre-tokenized independently. Chunks repeat so often that deduplicating them with Arrow is far cheaper than running
the pattern over the full text, and most are a single pre-token.
"""

import string
from collections.abc import Callable, Iterable, Mapping
from itertools import compress, filterfalse

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from tillhouse.llm.arrays import to_binary_array, get_binary_buffers

# Pre-tokenization pattern for GPT-2-style byte-level BPE vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Larger batches of text have fewer distinct chunks per byte.
CHUNKED_PIECE_BYTES = 2 << 20

# The cache's memory use is about 15 times the size of its chunks.
_MAX_CACHE_BYTES = 4 << 20

_BLANK, _MARK = 1, 2


def _build_boundary_table() -> np.ndarray:
    """Build a lookup from a character's last two bytes to the byte classes that always start a new pre-token after it."""
    table = np.full((256, 256), _BLANK, np.uint8)
    for max_code_point, pattern, byte_classes in (
        (0x7FF, r"[\p{L}\p{N}]", _BLANK | _MARK),
        (0x3000, r"\s", 0),
    ):
        for *lead, last in map(
            str.encode,
            regex.findall(pattern, "".join(map(chr, range(max_code_point + 1)))),
        ):
            table[lead[-1] if lead else slice(None), last] = byte_classes
    return table


def _to_bytes_list(binaries: pa.Array) -> list[bytes]:
    return binaries.to_numpy(zero_copy_only=False).tolist()


class PreTokenCache:
    """Maps texts to values computed per pre-token, using a size-bounded cache keyed by chunk.

    ``compute`` takes a list of pre-tokens and returns, for each, any number of uint32 values packed as bytes.
    ``added_tokens`` maps special tokens to their packed values; these are extracted before the text is split.
    """

    def __init__(
        self,
        compute: Callable[[list[bytes]], Iterable[bytes]],
        added_tokens: Mapping[str, bytes] | None = None,
        most_bytes: int = _MAX_CACHE_BYTES,
    ):
        self._compute = compute
        self._added = added_tokens or {}
        self._most_bytes = most_bytes
        self._find_pre_tokens = regex.compile(SPLIT_PATTERN).findall
        longest_first = sorted(self._added, key=len, reverse=True)
        self._split_at_added = regex.compile(
            f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})"
        ).split
        char_classes = dict.fromkeys(" \n", _BLANK) | dict.fromkeys(
            string.punctuation, _MARK
        )
        char_classes |= dict.fromkeys("".join(self._added), 0)
        self._kinds = bytes(char_classes.get(chr(byte), 0) for byte in range(256))
        self._cuts = _build_boundary_table()
        self._forget()

    def _forget(self) -> None:
        self._known = {token.encode(): values for token, values in self._added.items()}
        self._known_bytes = 0

    def _chunk_bounds(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        byte_classes = np.frombuffer(data.tobytes().translate(self._kinds), np.uint8)
        candidates = np.flatnonzero(byte_classes != 0)
        allowed = self._cuts[
            data.take(candidates - 2, mode="clip"),
            data.take(candidates - 1, mode="clip"),
        ]
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[candidates] = allowed & byte_classes[candidates]
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def _split(self, chunk: bytes) -> list[bytes]:
        parts = self._split_at_added(chunk.decode())
        return [
            p.encode()
            for part in parts
            for p in ([part] if part in self._added else self._find_pre_tokens(part))
        ]

    def _learn(self, chunks: pa.Array) -> pa.Array:
        is_word = pc.match_substring_regex(
            chunks.view(pa.large_string()), r"^ ?\p{L}+$"
        ).to_numpy(zero_copy_only=False)
        chunk_list = _to_bytes_list(chunks)
        cache = self._known
        split_chunks = {
            chunk: self._split(chunk)
            for chunk in compress(chunk_list, (~is_word).tolist())
        }
        uncached = [
            *compress(chunk_list, is_word.tolist()),
            *filterfalse(cache.__contains__, set().union(*split_chunks.values())),
        ]
        cache.update(zip(uncached, self._compute(uncached), strict=True))
        cache.update(
            {
                chunk: b"".join(map(cache.get, parts))
                for chunk, parts in split_chunks.items()
            }
        )
        self._known_bytes += chunks.total_values_length
        return pa.array(list(map(cache.get, chunk_list)), pa.large_binary())

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened values of all pre-tokens in order, and each text's offsets into them."""
        if self._known_bytes > self._most_bytes:
            self._forget()
        data, text_offsets = get_binary_buffers(texts)
        bounds = self._chunk_bounds(data, text_offsets)
        chunks = to_binary_array(data, bounds).dictionary_encode()
        values = pa.array(
            list(map(self._known.get, _to_bytes_list(chunks.dictionary))),
            pa.large_binary(),
        )
        is_miss = values.is_null()
        values = pc.replace_with_mask(
            values, is_miss, self._learn(chunks.dictionary.filter(is_miss))
        )
        packed, chunk_offsets = get_binary_buffers(values.take(chunks.indices))
        return (
            packed.view(np.uint32),
            chunk_offsets[np.searchsorted(bounds, text_offsets)] // 4,
        )
