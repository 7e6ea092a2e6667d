"""A static range asymmetric numeral system (rANS) coder with interleaved lanes.

See Duda, "Asymmetric numeral systems" (2013), and Giesen, "Interleaved entropy coders" (2014).
Token i of a block belongs to lane i mod n. Each lane has a 63-bit state, and all lanes advance in
one vectorized step and share one stream of 32-bit words. A *checkpoint* stores all states and the
stream position at the start of a *segment*, so each segment can be decoded independently.
"""

import zlib
from functools import cached_property
from itertools import accumulate
from typing import NamedTuple

import numpy as np

PRECISION = 20

_WORD_BITS = 32
_STATE_BITS = 63
_STATE_LOWER_BOUND = 1 << (_STATE_BITS - _WORD_BITS)
# At this size, checkpointed states add a quarter of a bit of overhead per token.
_TOKENS_PER_LANE = 256


class ChecksumError(ValueError):
    """Raised when stored tokens do not decode to what was written."""


class Checkpoint(NamedTuple):
    """The decoder state at the start of a segment, with the segment's token count and checksum."""

    states: bytes
    position: int
    n_tokens: int
    crc32: int


def ids_crc32(ids: np.ndarray) -> int:
    """Compute the CRC-32 of ``ids`` encoded as little-endian unsigned 32-bit integers."""
    return zlib.crc32(ids.astype("<u4"))


def scale_counts(counts: np.ndarray) -> np.ndarray:
    """Normalize counts to sum to 2**PRECISION: 1 per observed token, the rest proportionally."""
    is_observed = counts > 0
    remaining_slots = 2**PRECISION - int(is_observed.sum())
    if remaining_slots < 0:
        raise ValueError(
            f"A frequency table holds at most {2**PRECISION} different tokens"
        )
    cumulative_slots = np.rint(
        np.cumsum(counts) / max(counts.sum(), 1) * remaining_slots
    ).astype(np.int64)
    return is_observed + np.diff(cumulative_slots, prepend=0)


class RansCoder:
    """Encodes and decodes blocks using a fixed table of ``frequencies``, indexed by token."""

    def __init__(self, frequencies: np.ndarray) -> None:
        self._frequencies = frequencies.astype(np.int64)
        self._starts = np.cumsum(self._frequencies) - self._frequencies

    @cached_property
    def _token_at(self) -> np.ndarray:
        vocab_size = len(self._frequencies)
        return np.repeat(
            np.arange(vocab_size, dtype=np.min_scalar_type(vocab_size)),
            self._frequencies,
        )

    def encode(
        self, tokens: np.ndarray, segment_tokens: int
    ) -> tuple[bytes, list[Checkpoint]]:
        """Encode a block as a word stream, with a checkpoint about every ``segment_tokens`` tokens."""
        n_lanes = max(1, min(len(tokens), segment_tokens) // _TOKENS_PER_LANE)
        states = np.full(n_lanes, _STATE_LOWER_BOUND, np.int64)
        words, snapshots = [], []
        # rANS is last-in, first-out, so encode in reverse order.
        for start in reversed(range(0, len(tokens), n_lanes * _TOKENS_PER_LANE)):
            segment = tokens[start : start + n_lanes * _TOKENS_PER_LANE]
            words.append(self._push(segment, states))
            snapshots.append((states.astype("<i8").tobytes(), segment))

        positions = accumulate(map(len, reversed(words)), initial=0)
        return b"".join(reversed(words)), [
            Checkpoint(initial_states, position, len(segment), ids_crc32(segment))
            for (initial_states, segment), position in zip(
                reversed(snapshots), positions
            )
        ]

    def decode(self, stream: bytes, checkpoint: Checkpoint) -> np.ndarray:
        """Decode the segment that starts at ``checkpoint`` and verify its checksum."""
        states = np.frombuffer(checkpoint.states, "<i8").copy()
        words = np.frombuffer(stream, "<u4")[checkpoint.position :]
        token_matrix = np.empty(
            (-(-checkpoint.n_tokens // len(states)), len(states)), np.int64
        )
        for step_tokens in token_matrix:
            slots = states & (2**PRECISION - 1)
            step_tokens[:] = self._token_at.take(slots)
            states >>= PRECISION
            states *= self._frequencies.take(step_tokens)
            states += slots - self._starts.take(step_tokens)
            (underflow_lanes,) = (states < _STATE_LOWER_BOUND).nonzero()
            if len(underflow_lanes) > len(words):
                raise ChecksumError("A block of tokens ends too early")
            states[underflow_lanes] = (
                states.take(underflow_lanes) << _WORD_BITS
                | words[: len(underflow_lanes)]
            )
            words = words[len(underflow_lanes) :]

        tokens = token_matrix.ravel()[: checkpoint.n_tokens].astype(np.int32)
        if ids_crc32(tokens) != checkpoint.crc32:
            raise ChecksumError("A segment of tokens does not match its checksum")
        return tokens

    def _push(self, segment: np.ndarray, states: np.ndarray) -> np.ndarray:
        """Encode a segment into ``states`` in place and return the emitted words in decoding order."""
        padding = np.full(-len(segment) % len(states), self._frequencies.argmax())
        token_matrix = np.concatenate([segment, padding]).reshape(-1, len(states))
        frequencies = self._frequencies.take(token_matrix)
        starts = self._starts.take(token_matrix)
        if not frequencies.all():
            raise ValueError("A token is missing from the frequency table")

        words = []
        for frequency, start in zip(frequencies[::-1], starts[::-1]):
            (overflow_lanes,) = (
                states >> (_STATE_BITS - PRECISION) >= frequency
            ).nonzero()
            words.append(states.take(overflow_lanes))
            states[overflow_lanes] = words[-1] >> _WORD_BITS
            quotient, remainder = np.divmod(states, frequency)
            np.add(quotient << PRECISION, remainder + start, out=states)
        return np.concatenate(words[::-1]).astype("<u4")
