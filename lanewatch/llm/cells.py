"""Per-partition MinHash LSH steps over cells: size-bounded groups of near-duplicate candidates.

Shingle sets whose signatures match in a band share an LSH bucket (the ``root`` column). The sorted
buckets are split into cells. Candidate pairs are generated within a task and never materialized as
rows: signatures first identify the members that have any candidate, and then their full sets are
compared. A pair is only compared in its first matching band, and is skipped if other edges already
connect it.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa

from lanewatch.llm.minhash import LABEL_DTYPE, SHINGLE_DTYPE
from lanewatch.llm.texts import Ragged

# A bucket key stores the band index from this bit up, and a hash of the band's labels below it.
BAND_SHIFT = 55

# Adds cell boundaries, given the sorted rows, the current boundaries and a function that flags rows
# in oversized cells.
RefineCellsFn = Callable[
    [pa.RecordBatch, np.ndarray, Callable[[np.ndarray], np.ndarray]], np.ndarray
]

_SCREEN_MISS_RATE = 1e-7


@dataclass(frozen=True)
class SearchConfig:
    """LSH banding parameters and the Jaccard ``threshold`` at or above which two sets match."""

    threshold: float
    bands: int
    labels_per_band: int
    cell_size: int

    def __post_init__(self):
        if not (
            0 < self.threshold <= 1 and 1 <= self.bands <= 256 and self.cell_size >= 2
        ):
            raise ValueError(
                "need a threshold in (0, 1], 1 to 256 bands and cells of 2 or more"
            )

    @property
    def labels(self) -> int:
        """The length of a signature."""
        return self.bands * self.labels_per_band

    @cached_property
    def ratio(self) -> tuple[int, int]:
        """The threshold as an integer ratio, so that comparisons at the boundary are exact."""
        return Fraction(self.threshold).limit_denominator(10_000).as_integer_ratio()

    @cached_property
    def least_agreement(self) -> int:
        """The minimum number of matching labels, allowing a 1e-7 miss rate at the threshold."""
        n, p = self.labels, self.threshold
        pmf = (math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1))
        return sum(cdf <= _SCREEN_MISS_RATE for cdf in accumulate(pmf))

    def is_similar(self, overlap, size, other_size):
        """Check if the Jaccard similarity meets the threshold, for scalars, arrays or columns."""
        numerator, denominator = self.ratio
        return overlap * (numerator + denominator) >= (size + other_size) * numerator


def cut_into_cells(
    batches: Iterator[pa.RecordBatch], cell_size: int, deepen: RefineCellsFn | None
) -> Iterator[pa.RecordBatch]:
    """Assign a partition's sorted rows to cells, yielding ``root, cell, id, crowded``.

    A bucket is ``crowded`` if it may span several cells, because it is oversized or lies at a
    partition boundary. Single-row buckets are dropped unless they are crowded.
    """
    pending, boundary_bucket = None, None
    for batch in batches:
        rows = batch if pending is None else pa.concat_batches([pending, batch])
        buckets = rows["root"].to_numpy()
        boundary_bucket = buckets[0] if boundary_bucket is None else boundary_bucket
        last_bucket_start = np.searchsorted(buckets, buckets[-1])
        split_at = (
            last_bucket_start
            if len(rows) - last_bucket_start <= cell_size
            else len(rows)
        )
        yield _assign_cells(rows.slice(0, split_at), boundary_bucket, cell_size, deepen)
        pending = rows.slice(split_at)
        boundary_bucket = buckets[-1] if split_at == len(rows) else boundary_bucket
    if pending is not None and len(pending):
        yield _assign_cells(pending, pending["root"][0].as_py(), cell_size, deepen)


def screen(
    batches: Iterator[pa.RecordBatch], search: SearchConfig
) -> Iterator[pa.RecordBatch]:
    """Keep the rows that belong to a candidate pair, and drop the ``signature`` column."""
    for cells in _rebatch_by_cell(batches):
        is_candidate = np.zeros(len(cells), bool)
        pairs = _iter_candidate_pairs(
            cells,
            search,
            lambda left, right: ~(is_candidate[left] & is_candidate[right]),
        )
        for left, right in pairs:
            is_candidate[left] = is_candidate[right] = True
        yield cells.drop_columns("signature").filter(is_candidate)


def verify(
    batches: Iterator[pa.RecordBatch], search: SearchConfig
) -> Iterator[pa.RecordBatch]:
    """Check exact similarity per cell and yield ``id, other`` edges between matching components."""
    for cells in _rebatch_by_cell(batches):
        ids = cells["component"].to_numpy()
        shingles = Ragged.of_bytes(cells["shingles"], SHINGLE_DTYPE)
        starts, ends = _group_bounds(_cell_starts(cells))
        min_ids = ids.copy()
        for pairs in _iter_candidate_pairs(
            cells, search, lambda left, right: min_ids[left] != min_ids[right]
        ):
            for left, right in np.column_stack(pairs).tolist():
                low, high = sorted((min_ids[left], min_ids[right]))
                if low != high and _are_similar(
                    shingles.row(left), shingles.row(right), search
                ):
                    cell_min_ids = min_ids[starts[left] : ends[left]]
                    cell_min_ids[cell_min_ids == high] = low
        yield pa.record_batch({"id": ids, "other": min_ids}).filter(min_ids != ids)


def _are_similar(left: np.ndarray, right: np.ndarray, search: SearchConfig) -> bool:
    overlap = len(np.intersect1d(left, right, assume_unique=True))
    return search.is_similar(overlap, len(left), len(right))


def _assign_cells(
    rows: pa.RecordBatch,
    boundary_bucket: int,
    cell_size: int,
    deepen: RefineCellsFn | None,
) -> pa.RecordBatch:
    def get_group_sizes(is_start: np.ndarray) -> np.ndarray:
        starts, ends = _group_bounds(is_start)
        return ends - starts

    buckets = rows["root"].to_numpy()
    is_start = np.diff(buckets, prepend=-1) != 0
    bucket_sizes = get_group_sizes(is_start)
    may_span_cells = (bucket_sizes > cell_size) | (buckets == boundary_bucket)
    if deepen and (bucket_sizes > cell_size).any():
        is_start = deepen(
            rows, is_start, lambda start_mask: get_group_sizes(start_mask) > cell_size
        )
    is_start = (np.arange(len(rows)) - _group_bounds(is_start)[0]) % cell_size == 0
    cell_ids = rows["id"].take(_group_bounds(is_start)[0])
    members = pa.record_batch(
        {"root": buckets, "cell": cell_ids, "id": rows["id"], "crowded": may_span_cells}
    )
    return members.filter(may_span_cells | (bucket_sizes > 1))


def _group_bounds(is_start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end of each row's group, given a mask of group starts."""
    offsets = np.append(np.flatnonzero(is_start), len(is_start))
    return np.repeat(offsets[:-1], np.diff(offsets)), np.repeat(
        offsets[1:], np.diff(offsets)
    )


def _cell_starts(rows: pa.RecordBatch) -> np.ndarray:
    buckets = rows["root"].to_numpy()
    cell_ids = rows["cell"].to_numpy()
    return (np.diff(buckets, prepend=-1) != 0) | (np.diff(cell_ids, prepend=-1) != 0)


def _rebatch_by_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted rows so that no cell spans two batches."""
    pending = None
    for batch in batches:
        rows = batch if pending is None else pa.concat_batches([pending, batch])
        last_cell_start = np.flatnonzero(_cell_starts(rows))[-1]
        if last_cell_start:
            yield rows.slice(0, last_cell_start)
        pending = rows.slice(last_cell_start)
    if pending is not None:
        yield pending


def _iter_candidate_pairs(
    cells: pa.RecordBatch,
    search: SearchConfig,
    should_compare: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of candidate pairs that pass ``should_compare``, nearest rows first.

    Paired rows differ in both ``side`` and ``component``. The smaller of their ``max_overlap``
    values is an upper bound on their intersection size.
    """
    side, component, size, max_overlap, bucket = (
        cells[name].to_numpy()
        for name in ("side", "component", "size", "max_overlap", "root")
    )
    signatures = Ragged.of_bytes(cells["signature"], LABEL_DTYPE).values.reshape(
        len(cells), -1
    )
    band_hashes = np.zeros((len(cells), search.bands), np.uint64)
    for i in range(search.labels_per_band):
        band_hashes = (
            band_hashes * np.uint64(0x100000001B3)
            + signatures[:, i :: search.labels_per_band]
        )
    _, ends = _group_bounds(_cell_starts(cells))
    indices, offset = np.arange(len(cells)), 1
    while len(indices := indices[indices + offset < ends[indices]]):
        left = indices[should_compare(indices, indices + offset)]
        right = left + offset
        can_match = search.is_similar(
            np.minimum(max_overlap[left], max_overlap[right]), size[left], size[right]
        )
        left = left[
            can_match
            & (side[left] != side[right])
            & (component[left] != component[right])
        ]
        first_matching_band = (band_hashes[left] == band_hashes[left + offset]).argmax(
            axis=1
        )
        left = left[first_matching_band == bucket[left] >> BAND_SHIFT]
        n_matching_labels = np.count_nonzero(
            signatures[left] == signatures[left + offset], axis=1
        )
        left = left[n_matching_labels >= search.least_agreement]
        yield left, left + offset
        offset += 1
