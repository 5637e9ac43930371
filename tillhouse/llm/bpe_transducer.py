"""BPE encoding with a lazily determinised finite-state transducer from bytes to tokens.

A token sequence is a valid BPE output if and only if every adjacent pair, encoded on its own, yields that same pair
(Berglund, Martens and van der Merwe, "Constructing a BPE Tokenization DFA", 2024). This defines a nondeterministic
transducer: traverse the vocabulary trie and, at each complete token, branch on whether to end there. A deterministic
state is the set of active hypotheses, each with its pending tokens. The token prefix common to all hypotheses is
emitted, so the lookahead depends on the vocabulary rather than the input length.
"""

import marshal
from collections.abc import Mapping
from itertools import repeat
from operator import add

# A tokenization hypothesis: its pending tokens and the byte prefix of the next token.
Guess = tuple[tuple[int, ...], bytes]

# A state and its transitions take about half a kilobyte.
MAX_STATES = 150_000

_START_STATE = 0
_NO_RANK = 1 << 29
_SINGLE_BYTES = [byte.to_bytes() for byte in range(256)]

# States are serialised with the latest marshal version that produces identical bytes for equal values.
_PLAIN_FORMAT = 2


class BpeTransducer:
    """A ``tiktoken``-compatible pre-token encoder. Clears its state cache when it reaches ``most_states`` entries."""

    def __init__(self, ranks: Mapping[bytes, int], most_states: int = MAX_STATES):
        self._ranks = ranks
        self._spellings = {rank: token for token, rank in ranks.items()}
        self._unfinished = {
            token[:size] for token in ranks for size in range(1, len(token))
        }
        self._most_states = most_states
        self._forget()

    def _forget(self) -> None:
        self._states: list[bytes] = []
        self._held_back: list[tuple[int, ...]] = []
        self._numbers: dict[bytes, int] = {}
        self._moves: dict[int, tuple[int, tuple[int, ...]]] = {}
        self._neighbours: dict[int, bool] = {}
        self._number([((), b"")])

    def _number(self, hypotheses: list[Guess]) -> int:
        """Get or assign a state id. The low eight bits are reserved for the input byte."""
        serialised = marshal.dumps(hypotheses, _PLAIN_FORMAT)
        state_id = self._numbers.setdefault(serialised, len(self._states) << 8)
        if len(self._numbers) > len(self._states):
            self._states.append(serialised)
            self._held_back.append(hypotheses[-1][0])
        return state_id

    def _merged(self, data: bytes) -> list[bytes]:
        get_rank = self._ranks.get
        parts = list(map(_SINGLE_BYTES.__getitem__, data))
        ranks = list(map(get_rank, map(add, parts, parts[1:]), repeat(_NO_RANK)))
        while ranks and (min_rank := min(ranks)) < _NO_RANK:
            i = ranks.index(min_rank)
            parts[i] = merged = parts[i] + parts.pop(i + 1)
            del ranks[i]
            if i:
                ranks[i - 1] = get_rank(parts[i - 1] + merged, _NO_RANK)
            if i < len(ranks):
                ranks[i] = get_rank(merged + parts[i + 1], _NO_RANK)
        return parts

    def _may_follow(self, pending: tuple[int, ...], token: int) -> bool:
        """Check whether BPE reproduces the last ``pending`` token (if any) and ``token`` from their joined bytes."""
        pair_key = (pending[-1] + 1) * _NO_RANK + token if pending else token
        if (is_valid := self._neighbours.get(pair_key)) is None:
            token_bytes = [
                self._spellings[token_id] for token_id in (*pending[-1:], token)
            ]
            is_valid = self._neighbours[pair_key] = (
                self._merged(b"".join(token_bytes)) == token_bytes
            )
        return is_valid

    def _determinise(self, state: int, byte: int) -> tuple[int, tuple[int, ...]]:
        """Compute and cache a new transition. A state's last hypothesis is the one that ends on a token boundary."""
        prev_hypotheses = marshal.loads(self._states[state >> 8])
        symbol = _SINGLE_BYTES[byte]
        if len(self._states) >= self._most_states:
            self._forget()
            state = self._number(prev_hypotheses)
        hypotheses, completed = [], None
        for pending, partial_token in prev_hypotheses:
            partial_token += symbol
            if partial_token in self._unfinished:
                hypotheses.append((pending, partial_token))
            if (
                completed is None
                and (token := self._ranks.get(partial_token)) is not None
                and self._may_follow(pending, token)
            ):
                completed = (*pending, token)
        common_prefix = completed
        for pending, _ in hypotheses:
            while pending[: len(common_prefix)] != common_prefix:
                common_prefix = common_prefix[:-1]
        hypotheses.append((completed, b""))
        if common_prefix:
            hypotheses = [
                (pending[len(common_prefix) :], partial_token)
                for pending, partial_token in hypotheses
            ]
        transition = self._moves[state | byte] = self._number(hypotheses), common_prefix
        return transition

    def read(self, data: bytes) -> tuple[list[int], tuple[int, ...]]:
        """Return the emitted tokens, which further input can't change, and the pending tokens to flush at the end."""
        state, emitted = _START_STATE, []
        for byte in data:
            state, tokens = self._moves.get(state | byte) or self._determinise(
                state, byte
            )
            emitted += tokens
        return emitted, self._held_back[state >> 8]

    def encode(self, pre_token: bytes) -> list[int]:
        """Encode a complete pre-token. A vocabulary entry maps to its own rank even if no merges produce it."""
        if pre_token in self._ranks:
            return [self._ranks[pre_token]]
        emitted, pending = self.read(pre_token)
        emitted += pending
        return emitted
