"""Vectorised word hashing, shingling and MinHash signatures for blocks of texts."""

import numpy as np
import pyarrow as pa
import xxhash

from lanewatch.llm import texts
from lanewatch.llm.texts import Ragged, Spans

# A signature stores 16 bits of each MinHash value; this truncated value is called a label.
LABEL_DTYPE = "<u2"
LABEL_BYTES = 2
SHINGLE_DTYPE = "<u8"
# Small enough for a block's shingles to stay in the CPU cache across all permutations.
SKETCH_BLOCK_BYTES = 1 << 19

_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)
_SHORT_WORD_BYTES = 32


def hash_words(block: Ragged) -> tuple[Spans, np.ndarray]:
    """Return a block's word spans and a 64-bit hash of each word, with A-Z lowercased."""
    words = texts.word_spans(block)
    data = np.concatenate([texts.lower_ascii(block.values), np.zeros(8, np.uint8)])
    uint64_windows = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    sizes = words.ends - words.starts
    hashes = _mix64(sizes.view(np.uint64) * _GOLDEN_GAMMA)
    pending = np.arange(len(sizes))
    for offset in range(0, _SHORT_WORD_BYTES, 8):
        remaining = sizes[pending] - offset
        chunk = (
            uint64_windows[words.starts[pending] + offset]
            & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        hashes[pending] = _mix64(hashes[pending] ^ chunk)
        pending = pending[remaining > 8]
    for idx in pending:
        hashes[idx] = xxhash.xxh3_64_intdigest(
            data[words.starts[idx] : words.ends[idx]]
        )
    return words, hashes


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the sliding window of ``width`` values at each position, zero-padding at the end."""
    hashes = np.concatenate([hashes, np.zeros(width - 1, np.uint64)])
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        hashes = _mix64(hashes[:-step] * _GOLDEN_GAMMA + hashes[step:])
        covered = covered + step
    return hashes


def shingle_sets(
    hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray, width: int
) -> Ragged:
    """Return the sorted, distinct shingle hashes of each word range ``[start, end)``.

    A range with fewer than ``width`` words yields one shingle, and an empty range yields none.
    """
    counts = ends - starts
    offsets = texts.sizes_to_offsets(np.maximum(counts - width + 1, counts > 0))
    positions = np.arange(offsets[-1]) + np.repeat(
        starts - offsets[:-1], np.diff(offsets)
    )
    shingles = window_hashes(hashes, width)[positions]
    for row in np.flatnonzero((counts > 0) & (counts < width)):
        shingles[offsets[row]] = xxhash.xxh3_64_intdigest(
            hashes[starts[row] : ends[row]]
        )
    for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
        shingles[start:end].sort()
    is_duplicate = np.zeros(len(shingles) + 1, bool)
    is_duplicate[1:-1] = shingles[1:] == shingles[:-1]
    is_duplicate[offsets] = False
    duplicates_before = np.searchsorted(np.flatnonzero(is_duplicate), offsets)
    return Ragged(shingles[~is_duplicate[:-1]], offsets - duplicates_before)


def compute_digests(sets: Ragged) -> list[bytes]:
    """Return a 128-bit hash of each set."""
    return [
        xxhash.xxh3_128_digest(sets.row(row)) for row in range(len(sets.offsets) - 1)
    ]


def compute_signatures(sets: Ragged, n_labels: int) -> pa.Array:
    """Return each set's MinHash signature as bytes, using ``n_labels`` fixed permutations.

    An empty set has an all-zero signature.
    """
    values = sets.values.astype(np.uint32)
    non_empty = np.flatnonzero(sets.sizes())
    starts = sets.offsets[non_empty]
    multipliers = (
        _mix64(np.arange(1, n_labels + 1, dtype=np.uint64) * _GOLDEN_GAMMA).astype(
            np.uint32
        )
        | 1
    )
    minima = np.empty((n_labels, len(non_empty)), np.uint32)
    permuted = np.empty_like(values)
    for multiplier, minimum in zip(multipliers, minima):
        np.minimum.reduceat(
            np.multiply(values, multiplier, out=permuted), starts, out=minimum
        )
    signatures = np.zeros((len(sets.offsets) - 1, n_labels), LABEL_DTYPE)
    signatures[non_empty] = minima.T
    return Ragged(
        signatures.ravel(), np.arange(len(sets.offsets)) * n_labels
    ).to_binary()


def sketch_columns(sets: Ragged, n_labels: int) -> dict:
    """Return the ``digest``, ``size`` and ``signature`` columns, with one row per set."""
    return {
        "digest": pa.array(compute_digests(sets), pa.binary()),
        "size": sets.sizes(),
        "signature": compute_signatures(sets, n_labels),
    }


def _mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser in place."""
    values ^= values >> 30
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values
