"""Load ``tokenizers`` library files and apply byte-level BPE merges to pre-tokens."""

import codecs
import json
from itertools import batched, chain

import numpy as np
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import CharDelimiterSplit

from tillhouse.llm.arrays import counts_to_offsets

# Byte-level vocabularies map visible Latin-1 bytes to themselves and all others to code points starting at U+0100.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
]
_BYTE_TO_UNICODE = "".join(
    chr(
        0x100 + _NON_PRINTABLE_BYTES.index(byte)
        if byte in _NON_PRINTABLE_BYTES
        else byte
    )
    for byte in range(256)
)

_INVALID_UTF8_BYTE = 0xFF
_PRE_TOKENS_PER_CALL = 128


def load_tokenizer_json(path: str) -> str:
    """Load a tokenizer file and return its JSON with truncation and padding disabled."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer.to_str()


def is_plain_byte_level(tokenizer_json: str) -> bool:
    """Check whether a tokenizer is byte-level BPE with no normalizer and the standard pre-tokenizer."""
    config = json.loads(tokenizer_json)
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        config["normalizer"] is None
        and [
            pre_tokenizer.get(name)
            for name in ("type", "use_regex", "add_prefix_space")
        ]
        == ["ByteLevel", True, False]
        and model["type"] == "BPE"
        and set(_BYTE_TO_UNICODE) <= model["vocab"].keys()
        and not any(
            model[name]
            for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in config["added_tokens"]
        )
    )


def token_to_bytes(token: str) -> bytes:
    """Convert a byte-level vocabulary token to its raw bytes."""
    return bytes(map(_BYTE_TO_UNICODE.index, token))


class BpeMerger:
    """Applies the library's merges without its much slower pre-tokenization. ``added`` maps added tokens to ids."""

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        self.added = {token["content"]: token["id"] for token in config["added_tokens"]}
        vocabulary, merges, ignore_merges = map(
            config["model"].get, ("vocab", "merges", "ignore_merges")
        )
        # Pre-tokens are already deduplicated, so the library's cache would only waste memory.
        model = BPE(
            vocabulary,
            list(map(tuple, merges)),
            cache_capacity=0,
            ignore_merges=ignore_merges,
        )
        self._tokenizer = Tokenizer(model)
        self._tokenizer.pre_tokenizer = CharDelimiterSplit(
            _BYTE_TO_UNICODE[_INVALID_UTF8_BYTE]
        )
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))

    def _ids(self, pre_tokens: tuple[bytes, ...]) -> list[int]:
        mapped_text, _ = codecs.charmap_decode(
            _INVALID_UTF8_BYTE.to_bytes().join(pre_tokens), "strict", _BYTE_TO_UNICODE
        )
        return self._tokenizer.encode_batch_fast(
            [mapped_text], add_special_tokens=False
        )[0].ids

    def __call__(self, pre_tokens: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Encode pre-tokens and return the flat token ids with per-pre-token offsets."""
        ids = np.fromiter(
            chain.from_iterable(
                map(self._ids, batched(pre_tokens, _PRE_TOKENS_PER_CALL))
            ),
            np.uint32,
        )
        return ids, np.searchsorted(
            counts_to_offsets(self._token_bytes[ids]),
            counts_to_offsets(list(map(len, pre_tokens))),
        )
