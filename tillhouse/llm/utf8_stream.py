"""Incremental UTF-8 decoding of byte-level tokens, where one character may span several tokens."""

from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa

from tillhouse.llm.arrays import to_binary_array, get_binary_buffers, counts_to_offsets

_REPLACEMENT = "\N{REPLACEMENT CHARACTER}".encode()

# From the Unicode standard's table of well-formed UTF-8: lead bytes that restrict the range of the second byte.
_CONTINUATION = range(0x80, 0xC0)
_SECOND_BYTES = {
    b"\xe0": range(0xA0, 0xC0),
    b"\xed": range(0x80, 0xA0),
    b"\xf0": range(0x90, 0xC0),
    b"\xf4": range(0x80, 0x90),
}


def decode_utf8_chunk(pending: bytes, data: bytes) -> tuple[bytes, bytes]:
    """Feed ``data`` through the UTF-8 state machine and return the new pending bytes and the completed output.

    ``pending`` holds the bytes of an incomplete character. Each maximal subpart of an ill-formed sequence is
    replaced with U+FFFD.
    """
    output = bytearray()
    for byte in data:
        if pending and byte not in _SECOND_BYTES.get(pending, _CONTINUATION):
            output += _REPLACEMENT
            pending = b""
        if pending or 0xC2 <= byte <= 0xF4:
            pending += byte.to_bytes()
            if len(pending) == 2 + (pending[0] >= 0xE0) + (pending[0] >= 0xF0):
                output += pending
                pending = b""
        else:
            output += byte.to_bytes() if byte < 0x80 else _REPLACEMENT
    return pending, bytes(output)


class TokenDecoder:
    """Decode token ids to text. Unknown ids and incomplete characters are replaced with U+FFFD."""

    def __init__(self, ranks: Mapping[bytes, int]):
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self._unknown = max(tokens_by_rank) + 1
        self._spellings = [
            tokens_by_rank.get(rank, _REPLACEMENT) for rank in range(self._unknown + 1)
        ]
        self._table = pa.array(self._spellings, pa.large_binary())
        self._ragged = np.array(
            [decode_utf8_chunk(b"", token) != (b"", token) for token in self._spellings]
        )

    def stream(self, ids: Iterable[int]) -> Iterator[str]:
        """Yield the characters completed by each id, then U+FFFD if the input ends mid-character."""
        pending = b""
        for token_id in ids:
            pending, output = decode_utf8_chunk(
                pending,
                self._spellings[token_id if 0 <= token_id < self._unknown else -1],
            )
            yield output.decode()
        if pending:
            yield _REPLACEMENT.decode()

    def __call__(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of ids to the same text that ``stream`` produces.

        At a character boundary, a token that is valid UTF-8 passes through unchanged and doesn't affect the decoder
        state. The state machine therefore only runs on tokens that aren't valid UTF-8 on their own.
        """
        offsets = counts_to_offsets(id_lists.value_lengths().to_numpy())
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids < 0) | (ids > self._unknown), self._unknown, ids)
        fragment_idx = np.flatnonzero(self._ragged[ids])
        next_is_fragment = np.isin(fragment_idx + 1, fragment_idx) & ~np.isin(
            fragment_idx + 1, offsets
        )
        pending, outputs = b"", []
        for token_id, has_next in zip(
            ids[fragment_idx].tolist(), next_is_fragment.tolist(), strict=True
        ):
            pending, output = decode_utf8_chunk(pending, self._spellings[token_id])
            if pending and not has_next:
                pending, output = b"", output + _REPLACEMENT
            outputs.append(output)
        ids[fragment_idx] = len(self._table) + np.arange(len(fragment_idx))
        data, byte_offsets = get_binary_buffers(
            pa.concat_arrays([self._table, pa.array(outputs, pa.large_binary())]).take(
                ids
            )
        )
        return to_binary_array(data, byte_offsets[offsets]).cast(pa.string())
