"""Byte-level BPE as a finite-state transducer, and the UTF-8 automaton that decodes its output.

Merging pairs by rank yields the unique token sequence in which every adjacent pair, re-encoded in
isolation, produces the same two tokens. An automaton that tracks candidate token boundaries and
validates adjacent pairs can therefore compute BPE from left to right. See Berglund and van der
Merwe, "Formalizing BPE Tokenization" (2023), who also show that the lookahead needed to finalize a
token is bounded.
"""

from __future__ import annotations

import base64
import math
from collections.abc import Callable, Mapping, Sequence

Tokens = tuple[int, ...]

_BYTES = [bytes([byte]) for byte in range(256)]


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """Parse a rank file. Each line holds a Base64 token and its rank, which is also its id."""
    lines = (line.split() for line in content.splitlines() if line.strip())
    return {base64.b64decode(token): int(rank) for token, rank in lines}


class Transducer:
    """Deterministic BPE transducer whose transitions are built lazily from the input.

    A state is the input that has been consumed but not yet emitted as tokens. It represents all
    remaining candidates: each position at which an incomplete token may have started. A transition
    emits the token prefix shared by all candidates. The transition cache is cleared and rebuilt
    when it would exceed ``max_transitions``.
    """

    def __init__(self, ranks: Mapping[bytes, int], max_transitions: int = 500_000):
        if any(byte not in ranks for byte in _BYTES):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self._ranks = ranks
        self._max_transitions = max_transitions
        self._openings = {
            token[:end] for token in ranks for end in range(1, len(token))
        }
        self._halves: dict[int, tuple[int, int]] = {}
        self._merged: dict[tuple[int, int], int] = {}
        self._transitions: dict[bytes, int] = {}
        self._endings: dict[bytes, Tokens] = {b"": ()}
        for token in sorted(
            (token for token in ranks if len(token) > 1), key=ranks.get
        ):
            self._compile_merge(token)

    def _compile_merge(self, token: bytes) -> None:
        """Find and record the pair of tokens that lower-rank merges produce for ``token``."""
        rank = self._ranks[token]
        for split in range(1, len(token)):
            pair = self._ranks.get(token[:split], rank), self._ranks.get(
                token[split:], rank
            )
            if max(pair) < rank and self._stay_apart(*pair):
                self._halves[rank], self._merged[pair] = pair, rank
                return
        raise ValueError(
            f"token {token!r} is not the merge of two tokens of lower rank"
        )

    def _stay_apart(self, left: int, right: int) -> bool:
        """Undo merges at the boundary of two tokens to check that no earlier merge crosses it."""
        rank_limit = math.inf
        while self._merged.get((left, right), rank_limit) >= rank_limit:
            # Equal-rank merges apply left to right, so on a tie the right token was merged last.
            if right in self._halves and (right >= left or left not in self._halves):
                rank_limit = right + 1
                right = self._halves[right][0]
            elif left in self._halves:
                rank_limit, left = left, self._halves[left][1]
            else:
                return True
        return False

    def finish(self, state: bytes) -> Tokens:
        """Return the remaining tokens to emit if the input ends in ``state``."""
        tokens = self._endings.get(state)
        if tokens is None:
            for split in range(len(state)):
                last_token = self._ranks.get(state[split:])
                if last_token is not None:
                    prefix_tokens = self.finish(state[:split])
                    if not prefix_tokens or self._stay_apart(
                        prefix_tokens[-1], last_token
                    ):
                        break
            tokens = self._endings[state] = (*prefix_tokens, last_token)
        return tokens

    def _add_transition(self, buffer: bytes) -> int:
        """Cache and return the number of leading bytes in ``buffer`` that can be emitted.

        ``buffer`` is a state plus one input byte. The remaining bytes form the next state.
        """
        if len(self._transitions) >= self._max_transitions:
            self._transitions.clear()
            self._endings = {b"": ()}
        common_prefix = self.finish(buffer)
        end = len(buffer)
        for split in range(len(buffer)):
            if common_prefix and buffer[split:] in self._openings:
                candidate = self.finish(buffer[:split])
                while candidate[: len(common_prefix)] != common_prefix:
                    common_prefix = common_prefix[:-1]
        while self.finish(buffer[:end]) != common_prefix:
            end -= 1
        if 0 < end < len(buffer):
            del self._endings[buffer]
        self._transitions[buffer] = end
        return end

    def feed(self, state: bytes, data: bytes, output: list[int]) -> bytes:
        """Consume ``data``, append finalized tokens to ``output``, and return the new state."""
        transitions = self._transitions
        for byte in data:
            state += _BYTES[byte]
            emit_length = transitions.get(state)
            if emit_length is None:
                emit_length = self._add_transition(state)
            if emit_length:
                output += self.finish(state[:emit_length])
                state = state[emit_length:]
        return state

    def encode(self, data: bytes, output: list[int]) -> None:
        """Encode a complete input and append its tokens to ``output``."""
        output += self.finish(self.feed(b"", data, output))


# Well-formed UTF-8, per table 3-7 of the Unicode standard. Each lead byte range maps to the number
# of continuation bytes and the valid range of the first one. Later ones are between 80 and BF.
_UTF8_SEQUENCES = (
    (0xC2, 0xDF, (1, 0x80, 0xBF)),
    (0xE0, 0xE0, (2, 0xA0, 0xBF)),
    (0xE1, 0xEC, (2, 0x80, 0xBF)),
    (0xED, 0xED, (2, 0x80, 0x9F)),
    (0xEE, 0xEF, (2, 0x80, 0xBF)),
    (0xF0, 0xF0, (3, 0x90, 0xBF)),
    (0xF1, 0xF3, (3, 0x80, 0xBF)),
    (0xF4, 0xF4, (3, 0x80, 0x8F)),
)
_UTF8_LEAD_BYTE_STATES = {
    byte: state for low, high, state in _UTF8_SEQUENCES for byte in range(low, high + 1)
}
_UTF8_START_STATE = (0, 0x80, 0xBF)


def count_incomplete_utf8_bytes(data: bytes) -> int:
    """Count the trailing bytes that form an incomplete UTF-8 sequence.

    UTF-8 is self-synchronizing, so only the last three bytes need to be scanned.
    """
    state, pending_count = _UTF8_START_STATE, 0
    for byte in data[-3:]:
        remaining, low, high = state
        if remaining and low <= byte <= high:
            state = (remaining - 1, 0x80, 0xBF)
            pending_count = pending_count + 1
        else:
            state = _UTF8_LEAD_BYTE_STATES.get(byte, _UTF8_START_STATE)
            pending_count = 1
    return pending_count if state[0] else 0


class StreamDecoder:
    """Incremental decoder from token ids to text that buffers incomplete UTF-8 sequences.

    Invalid bytes are replaced with U+FFFD, regardless of how the stream is chunked.
    """

    def __init__(self, ids_to_bytes: Callable[[Sequence[int]], bytes]):
        self._spell = ids_to_bytes
        self._held = b""

    def feed(self, ids: Sequence[int]) -> str:
        """Decode ``ids`` and return the characters they complete."""
        data = self._held + self._spell(ids)
        complete_length = len(data) - count_incomplete_utf8_bytes(data)
        self._held = data[complete_length:]
        return data[:complete_length].decode(errors="replace")

    def finish(self) -> str:
        """Flush any buffered bytes and reset the decoder for a new stream."""
        pending, self._held = self._held, b""
        return pending.decode(errors="replace")
