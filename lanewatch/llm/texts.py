"""Blocks of texts stored as flat NumPy arrays for vectorized processing of many documents."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 2 << 20


class Ragged(NamedTuple):
    """A ragged array in which row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_bytes(cls, column: pa.Array, dtype: str = "u1") -> "Ragged":
        """View a string or binary ``column`` as rows of ``dtype``; nulls become empty rows."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64)[column.offset :][: len(column) + 1]
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    def sizes(self) -> np.ndarray:
        """Return the length of each row."""
        return np.diff(self.offsets)

    def row(self, index: int) -> np.ndarray:
        """Return the row at ``index``."""
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    def to_binary(self) -> pa.Array:
        """Return the rows as an Arrow binary array without copying their bytes."""
        offsets = (self.offsets * self.values.itemsize).astype(np.int64)
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
            pa.binary()
        )


class Spans(NamedTuple):
    """Sorted byte ranges within a block; the spans of text ``i`` start at index ``offsets[i]``."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def dictionary(self, data: np.ndarray) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the spans, returning a code per span and the distinct byte strings."""
        boundaries = np.append(np.column_stack([self.starts, self.ends]), len(data))
        spans_and_gaps = Ragged(data, boundaries).to_binary()
        encoded = spans_and_gaps.take(
            np.arange(0, len(spans_and_gaps), 2)
        ).dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment ``sizes`` to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each segment of integer ``values``."""
    return np.diff(sizes_to_offsets(values)[offsets])


def segment_maxima(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the maximum of each segment of non-negative ``values``, or 0 for an empty segment."""
    maxima = np.maximum.reduceat(np.append(values, 0), offsets[:-1])
    return np.where(np.diff(offsets) > 0, maxima, 0)


def struct_lists(offsets: np.ndarray, **fields: np.ndarray | pa.Array) -> pa.Array:
    """Build an Arrow list-of-structs array from ``offsets`` and flat field arrays."""
    structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), structs)


def iter_blocks(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    max_bytes: int = BLOCK_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Split ``batches`` into blocks whose ``column`` exceeds ``max_bytes`` by at most one row."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        block_starts = np.flatnonzero(
            np.diff(sizes_to_offsets(sizes)[:-1] // max_bytes, prepend=-1)
        )
        for start, end in zip(block_starts, [*block_starts[1:], len(batch)]):
            yield batch.slice(start, end - start)


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes (space, tab, LF, VT, FF and CR)."""
    return (data == 32) | (data - np.uint8(9) <= 4)


def is_ascii_letter(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes in A-Z or a-z."""
    return (data | 32) - np.uint8(ord("a")) < 26


def is_in(data: np.ndarray, characters: bytes) -> np.ndarray:
    """Return a mask of the bytes that match any of a small set of ``characters``."""
    mask = np.zeros(len(data), bool)
    for character in characters:
        mask |= data == character
    return mask


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """Lowercase the ASCII letters in ``data``."""
    return data + (data - np.uint8(ord("A")) < 26) * np.uint8(32)


def runs(mask: np.ndarray, offsets: np.ndarray) -> Spans:
    """Find the maximal runs of true values in ``mask``, splitting them at segment boundaries."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[offsets] = False
    starts = np.flatnonzero(mask & ~continues_run[:-1])
    return Spans(
        starts,
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
        np.searchsorted(starts, offsets),
    )


def word_spans(texts: Ragged) -> Spans:
    """Return the spans of words delimited by ASCII whitespace."""
    return runs(~is_space(texts.values), texts.offsets)


def line_spans(texts: Ragged) -> Spans:
    """Return the spans of non-empty lines."""
    return runs(texts.values != ord("\n"), texts.offsets)


def code_point_offsets(data: np.ndarray, byte_offsets: np.ndarray) -> np.ndarray:
    """Convert ``byte_offsets`` in UTF-8 ``data`` to code point offsets."""
    return byte_offsets - np.searchsorted(
        np.flatnonzero(data & 0xC0 == 0x80), byte_offsets
    )
