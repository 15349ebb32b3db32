"""Static range asymmetric numeral systems (rANS) coding (Duda, 2013) with interleaved states (Giesen, 2014).

A block's ids are distributed round-robin across lanes. Each lane has a 64-bit state, and all lanes share one
stream of 32-bit words, so a single vectorized operation advances them together. A checkpoint stores the states
and stream offset needed to decode the following segment independently, plus the checksum of that segment's ids.
"""

from __future__ import annotations

import zlib

import numpy as np

from caretrail.llm.arrays import lengths_to_offsets
from caretrail.llm.tokens import ID_TYPE

SCALE_BITS = 20
STATE_LOWER_BOUND = 1 << 31
MAX_LANES = 1024
STEPS_PER_SEGMENT = 256

CHECKPOINT_TYPE = (
    "struct<first_id:bigint,n_ids:bigint,first_word:bigint,states:binary,crc32:bigint>"
)


class CorruptBlockError(ValueError):
    """Raised when a block's stream is truncated or its decoded ids do not match the stored checksum."""


def normalize_frequencies(counts: np.ndarray) -> np.ndarray:
    """Rescale counts to sum to ``2 ** SCALE_BITS``, giving every observed id a frequency of at least 1."""
    is_observed = counts > 0
    remaining_slots = (1 << SCALE_BITS) - int(is_observed.sum())
    if remaining_slots < 0:
        raise ValueError(f"At most {1 << SCALE_BITS} different ids can be coded.")
    frequencies = is_observed + (
        counts * (remaining_slots / max(counts.sum(), 1))
    ).astype(np.int64)
    frequencies[counts.argmax()] += (1 << SCALE_BITS) - frequencies.sum()
    return frequencies


class RansCodec:
    """Encodes and decodes blocks using a shared frequency table from :func:`normalize_frequencies`."""

    def __init__(self, frequencies: np.ndarray):
        self._frequency = frequencies.astype(np.uint64)
        self._first_slot = lengths_to_offsets(frequencies).astype(np.uint64)
        self._id_of_slot = np.repeat(
            np.arange(len(frequencies), dtype=ID_TYPE), frequencies
        )

    def encode(self, ids: np.ndarray) -> tuple[bytes, list[dict]]:
        """Encode a non-empty block of ids and return its stream and checkpoints."""
        n_lanes = min(MAX_LANES, -(-len(ids) // STEPS_PER_SEGMENT))
        segment_size = n_lanes * STEPS_PER_SEGMENT
        states = np.full(n_lanes, STATE_LOWER_BOUND, "<u8")
        words, n_words, checkpoints = [], 0, []
        for start in reversed(range(0, len(ids), n_lanes)):
            step_ids = ids[start : start + n_lanes]
            state = states[: len(step_ids)]
            frequency = self._frequency.take(step_ids)
            overflow_lanes = np.flatnonzero(state >= frequency << (63 - SCALE_BITS))
            words.append(state[overflow_lanes].astype("<u4"))
            n_words += len(overflow_lanes)
            state[overflow_lanes] >>= 32
            quotient, remainder = np.divmod(state, frequency)
            state[:] = (
                (quotient << SCALE_BITS) + remainder + self._first_slot.take(step_ids)
            )
            if start % segment_size == 0:
                segment = ids[start : start + segment_size]
                location = {
                    "first_id": start,
                    "n_ids": len(segment),
                    "first_word": -n_words,
                }
                checkpoints.append(
                    location
                    | {"states": states.tobytes(), "crc32": zlib.crc32(segment)}
                )

        # Encoding runs in reverse, so offsets were recorded relative to the end of the stream.
        for checkpoint in checkpoints:
            checkpoint["first_word"] += n_words
        return np.concatenate(words[::-1]).tobytes(), checkpoints[::-1]

    def decode(self, stream: bytes, checkpoint: dict) -> np.ndarray:
        """Decode the ids of the segment starting at ``checkpoint`` and verify their checksum."""
        words = np.frombuffer(stream, "<u4", len(stream) // 4)[
            checkpoint["first_word"] :
        ]
        states = np.frombuffer(checkpoint["states"], "<u8").copy()
        ids = np.empty(checkpoint["n_ids"], ID_TYPE)
        for start in range(0, len(ids), len(states)):
            state = states[: len(ids) - start]
            slot = state & ((1 << SCALE_BITS) - 1)
            step_ids = ids[start : start + len(state)] = self._id_of_slot.take(
                slot.view(np.int64)
            )
            state[:] = (
                self._frequency.take(step_ids) * (state >> SCALE_BITS)
                + slot
                - self._first_slot.take(step_ids)
            )
            underflow_lanes = np.flatnonzero(state < STATE_LOWER_BOUND)
            if len(underflow_lanes) > len(words):
                raise CorruptBlockError("A block's stream ends too early.")
            state[underflow_lanes] = (state[underflow_lanes] << 32) | words[
                : len(underflow_lanes)
            ]
            words = words[len(underflow_lanes) :]
        if zlib.crc32(ids) != checkpoint["crc32"]:
            raise CorruptBlockError("A segment's ids don't match its checksum.")
        return ids
