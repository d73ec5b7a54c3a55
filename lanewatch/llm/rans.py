"""Static rANS (range asymmetric numeral systems) entropy coder (Duda, 2013; Giesen, 2014).

Ids are split into independent blocks. Within a block, 32 interleaved lanes share one stream of
32-bit words. A block's checkpoint stores everything needed to decode it: the lane states, the
offset of its words and a checksum of its ids. Each step is vectorized across all lanes and blocks.

An encoded stream is little-endian and contains the header, one checkpoint per block, and the words.
"""

import struct
import zlib

import numpy as np

from lanewatch.llm.texts import sizes_to_offsets
from lanewatch.llm.tokenizing import ID_DTYPE

LANES = 32
MAX_STEPS = 1024
SCALE_BITS = 20

_MAGIC = b"rAN1"
# Magic bytes, total number of ids, and number of ids per lane in each block.
_HEADER_FORMAT = "<4sQI"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)
_CHECKPOINT_DTYPE = np.dtype(
    [("states", "<u8", LANES), ("first_word", "<u4"), ("crc32", "<u4")]
)
_STATE_LOWER_BOUND = 1 << 31


class FrequencyTable:
    """Allocation of the ``2 ** SCALE_BITS`` slots to token ids."""

    def __init__(self, frequencies: np.ndarray):
        self.frequencies = np.asarray(frequencies, np.uint64)
        self.first_slots = np.cumsum(self.frequencies) - self.frequencies
        self.slot_ids = np.repeat(
            np.arange(len(frequencies), dtype=ID_DTYPE), frequencies
        )


def scale_counts(counts: np.ndarray) -> np.ndarray:
    """Normalize ``counts`` to sum to ``2 ** SCALE_BITS``, with at least 1 for each observed id."""
    is_observed = counts > 0
    free_slots = (1 << SCALE_BITS) - is_observed.sum()
    if free_slots < 0:
        raise ValueError(f"at most {1 << SCALE_BITS} distinct ids can be coded")
    frequencies = is_observed + (counts * (free_slots / max(counts.sum(), 1))).astype(
        np.int64
    )
    frequencies[counts.argmax()] += (1 << SCALE_BITS) - frequencies.sum()
    return frequencies


def encode(ids: np.ndarray, table: FrequencyTable) -> bytes:
    """Encode a non-empty array of ``ids`` as an rANS stream."""
    if ids.max() >= len(table.frequencies) or not table.frequencies[ids].all():
        raise ValueError("an id has no frequency in the table")
    n_blocks = -(-len(ids) // (LANES * MAX_STEPS))
    n_steps = -(-len(ids) // (LANES * n_blocks))
    padded = np.pad(ids.astype(ID_DTYPE), (0, -len(ids) % (LANES * n_steps)), "edge")
    blocks = padded.reshape(-1, n_steps, LANES)
    ids_by_step = np.ascontiguousarray(blocks.swapaxes(0, 1), np.intp)
    words, emit_mask = np.empty(ids_by_step.shape, "<u4"), np.empty(
        ids_by_step.shape, bool
    )
    states = np.full(ids_by_step.shape[1:], _STATE_LOWER_BOUND, np.uint64)
    for step in reversed(range(n_steps)):
        frequency = table.frequencies[ids_by_step[step]]
        words[step] = states
        emit_mask[step] = states >> (63 - SCALE_BITS) >= frequency
        quotient, remainder = np.divmod(
            states >> emit_mask[step] * np.uint64(32), frequency
        )
        states = (
            (quotient << SCALE_BITS) + remainder + table.first_slots[ids_by_step[step]]
        )
    words, emit_mask = (
        array.swapaxes(0, 1).reshape(len(blocks), -1) for array in (words, emit_mask)
    )
    checkpoints = np.empty(len(blocks), _CHECKPOINT_DTYPE)
    checkpoints["states"] = states
    checkpoints["first_word"] = sizes_to_offsets(np.count_nonzero(emit_mask, axis=1))[
        :-1
    ]
    checkpoints["crc32"] = [zlib.crc32(block) for block in blocks]
    header = struct.pack(_HEADER_FORMAT, _MAGIC, len(ids), n_steps)
    return header + checkpoints.tobytes() + words[emit_mask].tobytes()


def decode(
    stream: bytes, table: FrequencyTable, start: int = 0, end: int | None = None
) -> np.ndarray:
    """Return the ids in ``[start, end)``, decoding only their blocks. Raise on corrupt data."""
    magic, n_ids, n_steps = struct.unpack_from(_HEADER_FORMAT, stream)
    if magic != _MAGIC or not 1 <= n_steps <= MAX_STEPS:
        raise ValueError("this is no coded stream of token ids")
    block_size = LANES * n_steps
    end = n_ids if end is None else min(end, n_ids)
    checkpoints = np.frombuffer(
        stream, _CHECKPOINT_DTYPE, -(-n_ids // block_size), _HEADER_BYTES
    )
    words = np.frombuffer(stream, "<u4", offset=_HEADER_BYTES + checkpoints.nbytes)
    checkpoints = checkpoints[start // block_size : -(-end // block_size)]
    blocks = _decode_blocks(checkpoints, words, n_steps, table)
    if [zlib.crc32(block) for block in blocks] != checkpoints["crc32"].tolist():
        raise ValueError("a block of token ids fails its checksum")
    return blocks.ravel()[start % block_size :][: max(end - start, 0)]


def _decode_blocks(
    checkpoints: np.ndarray, words: np.ndarray, n_steps: int, table: FrequencyTable
) -> np.ndarray:
    words = np.append(words, 0).astype(np.uint64)
    states = checkpoints["states"].astype(np.uint64)
    last_read = checkpoints["first_word"].astype(np.int64)[:, None] - 1
    blocks = np.empty((len(checkpoints), n_steps, LANES), ID_DTYPE)
    for step in range(n_steps):
        slots = states & ((1 << SCALE_BITS) - 1)
        blocks[:, step] = ids = table.slot_ids[slots.view(np.int64)].astype(np.intp)
        states = (
            table.frequencies[ids] * (states >> SCALE_BITS)
            + slots
            - table.first_slots[ids]
        )
        needs_renorm = states < _STATE_LOWER_BOUND
        read_offsets = last_read + needs_renorm.cumsum(axis=1)
        states = np.where(
            needs_renorm, states << 32 | words.take(read_offsets, mode="clip"), states
        )
        last_read = read_offsets[:, -1:]
    return blocks
