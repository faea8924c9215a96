"""Static range asymmetric numeral system (rANS) coding of one block of token ids.

See Duda, "Asymmetric numeral systems" (2013), and Giesen, "Interleaved entropy coders" (2014).
Token ``i`` belongs to lane ``i % lanes``. Each lane has a 64-bit state, and all lanes share one
stream of 32-bit words, so one vectorised operation advances them all. Block layout (little-endian):

    header       magic, CRC-32 of the frequency table, token count, lane count, tokens per segment
    checkpoints  per segment: offset of its first word, CRC-32 of its ids, state of every lane
    words        the encoded stream, in decoding order

Decoding can start at any checkpoint, so segments can be read independently or in parallel.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

SCALE_BITS = 20
MAX_LANES = 2048
STEPS_PER_SEGMENT = 256

_MAGIC = b"rAN1"
_HEADER_FORMAT = "<4sIQII"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)
_WORD_BITS = 32
_MIN_STATE = 1 << 31


class CorruptBlockError(ValueError):
    """A block is damaged, or was coded with another frequency table."""


def scale_counts(counts: np.ndarray) -> np.ndarray:
    """Normalise ``counts`` to frequencies that sum to ``2**SCALE_BITS``.

    Every id with a nonzero count gets a frequency of at least 1.
    """
    seen = counts > 0
    remaining_slots = (1 << SCALE_BITS) - int(seen.sum())
    if remaining_slots < 0:
        raise ValueError(f"more than {1 << SCALE_BITS} different ids cannot be coded")
    cumulative_slots = np.round(
        np.cumsum(counts) / max(counts.sum(), 1) * remaining_slots
    ).astype(np.int64)
    return seen + np.diff(cumulative_slots, prepend=0)


def checksum(ids: np.ndarray) -> int:
    """Return the CRC-32 of ``ids`` serialised as little-endian unsigned 32-bit integers."""
    return zlib.crc32(np.ascontiguousarray(ids, "<u4"))


class Coder:
    """Encodes and decodes blocks using a frequency table indexed by token id."""

    def __init__(self, frequencies: np.ndarray):
        self._frequency = frequencies.astype(np.uint64)
        self._first_slot = np.cumsum(self._frequency) - self._frequency
        ids = np.arange(len(frequencies), dtype=np.min_scalar_type(len(frequencies)))
        self._id_of_slot = np.repeat(ids, frequencies)
        self._table_crc = checksum(np.trim_zeros(frequencies, "b"))

    def encode(self, ids: np.ndarray) -> bytes:
        """Encode ``ids`` as one block.

        Short blocks use fewer lanes, since each lane costs eight bytes per checkpoint.
        """
        lanes = min(MAX_LANES, len(ids) // (4 * STEPS_PER_SEGMENT) + 1)
        segment_size = lanes * STEPS_PER_SEGMENT
        checkpoints = np.zeros(-(-len(ids) // segment_size), _checkpoint_type(lanes))
        states = np.full(lanes, _MIN_STATE, np.uint64)
        words, word_count = [], 0
        for start in reversed(range(0, len(ids), lanes)):
            words.append(self._push(states, ids[start : start + lanes]))
            word_count += len(words[-1])
            if start % segment_size == 0:
                crc = checksum(ids[start : start + segment_size])
                checkpoints[start // segment_size] = (word_count, crc, states)
        checkpoints["first_word"] = word_count - checkpoints["first_word"]
        header = struct.pack(
            _HEADER_FORMAT, _MAGIC, self._table_crc, len(ids), lanes, segment_size
        )
        return b"".join([header, checkpoints.tobytes(), *reversed(words)])

    def decode(
        self, block: bytes, start: int = 0, stop: int | None = None
    ) -> np.ndarray:
        """Decode the ids in ``[start, stop)``, reading and verifying only the segments needed."""
        try:
            magic, table_crc, size, lanes, segment_size = struct.unpack_from(
                _HEADER_FORMAT, block
            )
            checkpoint_dtype = _checkpoint_type(lanes)
            checkpoints = np.frombuffer(
                block, checkpoint_dtype, -(-size // segment_size), _HEADER_BYTES
            )
            words = np.frombuffer(
                block, "<u4", offset=_HEADER_BYTES + checkpoints.nbytes
            )
        except (struct.error, ArithmeticError, ValueError) as error:
            raise CorruptBlockError(
                "the block's length does not fit its header"
            ) from error
        if (magic, table_crc) != (_MAGIC, self._table_crc):
            raise CorruptBlockError("the block was not coded with this frequency table")

        stop = size if stop is None else min(stop, size)
        aligned_start = start - start % segment_size
        ids = [
            self._decode_segment(
                checkpoints[offset // segment_size],
                words,
                min(segment_size, size - offset),
            )
            for offset in range(aligned_start, stop, segment_size)
        ]
        return np.concatenate([np.empty(0, np.int32), *ids])[
            start - aligned_start : stop - aligned_start
        ]

    def _push(self, states: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Encode one id into each leading lane and return the words emitted by renormalisation."""
        ids, states = ids.astype(np.intp), states[: len(ids)]
        frequency = self._frequency[ids]
        if not frequency.all():
            raise ValueError("an id has no frequency in the table")
        overflow_lanes = np.flatnonzero(states >= frequency << (63 - SCALE_BITS))
        words = states[overflow_lanes].astype("<u4")
        states[overflow_lanes] >>= _WORD_BITS
        quotient, remainder = np.divmod(states, frequency)
        states[:] = (quotient << SCALE_BITS) + remainder + self._first_slot[ids]
        return words

    def _decode_segment(
        self, checkpoint: np.void, words: np.ndarray, size: int
    ) -> np.ndarray:
        states = checkpoint["states"]
        words = words[int(checkpoint["first_word"]) :]
        ids = np.empty(size, np.int32)
        for start in range(0, size, len(states)):
            states = states[: size - start]
            slots = states & ((1 << SCALE_BITS) - 1)
            decoded_ids = self._id_of_slot[slots.view(np.int64)].astype(np.intp)
            ids[start : start + len(decoded_ids)] = decoded_ids
            slot_offsets = slots - self._first_slot[decoded_ids]
            states = (
                self._frequency[decoded_ids] * (states >> SCALE_BITS) + slot_offsets
            )
            underflow_lanes = np.flatnonzero(states < _MIN_STATE)
            if len(underflow_lanes) > len(words):
                raise CorruptBlockError("the block's words run out")
            states[underflow_lanes] = (
                states[underflow_lanes] << _WORD_BITS | words[: len(underflow_lanes)]
            )
            words = words[len(underflow_lanes) :]
        if checksum(ids) != checkpoint["crc32"]:
            raise CorruptBlockError("a segment's ids do not match their checksum")
        return ids


def _checkpoint_type(lanes: int) -> np.dtype:
    return np.dtype(
        [("first_word", "<u4"), ("crc32", "<u4"), ("states", "<u8", (lanes,))]
    )
