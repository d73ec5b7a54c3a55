"""Approximate nearest neighbour search with built-in accuracy validation.

Points are sorted along several randomly rotated Z-order curves, and each is compared with the block
of points around it. The work is linear in the number of points and stays balanced however they
cluster. One extra pass computes exact distances for a random validation sample. More curves and
larger blocks are tried until the sample meets the accuracy target.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct, xxhash64

from lanewatch.plans.reuse import IterationMaterializer, materialize
from lanewatch.sources.commits import empty_table

_MATCH_SCHEMA = "id bigint, group bigint, neighbour_id bigint, neighbour_group bigint, distance double"
_VALIDATION_SAMPLE_SIZE = 400
_CURVES_PER_PASS = 4
_BLOCK_SIZES = (1024, 2048, 4096, *[8192] * 13)
_CODE_BITS = 62
_COMPARISONS_PER_BATCH = 1 << 18


class _Points(NamedTuple):
    ids: np.ndarray
    groups: np.ndarray
    vectors: np.ndarray


def find_nearest_in_other_group(
    points: DataFrame, slack: float = 1.25, target_recall: float = 0.97, seed: int = 0
) -> DataFrame:
    """Match each point ``id, group, vector`` to an approximate nearest neighbour in another group.

    Returns ``id, group, neighbour_id, neighbour_group`` and their exact Euclidean ``distance``, or
    no rows if there is only one group. The search continues until a ``target_recall`` fraction of
    the validation sample is within ``slack`` times its true nearest distance. Raises
    ``RuntimeError`` if the target is not met after sixteen passes.
    """
    points = materialize(points.select("id", "group", "vector"))
    point = struct("group", "id", "vector")
    count, first, last = points.agg(F.count("*"), F.min(point), F.max(point)).first()
    if not count or first["group"] == last["group"]:
        return empty_table(points.sparkSession, _MATCH_SCHEMA)
    # Every block also gets candidates from two different groups, so every point has a match.
    anchors = _to_points(pa.Table.from_pylist([first.asDict(), last.asDict()]))
    sample = _to_points(
        points.orderBy(xxhash64(lit(seed), "id"))
        .limit(_VALIDATION_SAMPLE_SIZE)
        .toArrow()
    )
    exact_distances = _exact_distances(points, sample)

    rng = np.random.default_rng(seed)
    best_matches = empty_table(points.sparkSession, _MATCH_SCHEMA)
    materializer = IterationMaterializer()
    num_rows = count * _CURVES_PER_PASS
    cores = points.sparkSession.sparkContext.defaultParallelism
    for block_size in _BLOCK_SIZES:
        tasks = max(
            min(cores, math.ceil(num_rows / (4 * block_size))), num_rows // 1_000_000
        )
        matches = _search_curves(points, tasks, sample, anchors, block_size, rng)
        best_matches = materializer.store(
            _select_best_matches(
                best_matches.unionByName(matches).repartition(tasks, "id")
            )
        )
        sample_matches = best_matches.filter(
            f"id IN ({', '.join(map(str, exact_distances))})"
        ).collect()
        recall = np.mean(
            [row.distance <= slack * exact_distances[row.id] for row in sample_matches]
        )
        if recall >= target_recall:
            return best_matches
    raise RuntimeError(
        f"only {recall:.0%} of the checked neighbours came close to the best"
    )


def _exact_distances(points: DataFrame, sample: _Points) -> dict[int, float]:
    def match_sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _find_nearest_candidates(sample, _to_points(batch)) for batch in batches
        )

    matches = points.mapInArrow(match_sample, _MATCH_SCHEMA)
    return dict(matches.groupBy("id").agg(F.min("distance")).collect())


def _search_curves(
    points: DataFrame,
    tasks: int,
    sample: _Points,
    anchors: _Points,
    block_size: int,
    rng: np.random.Generator,
) -> DataFrame:
    """Find each point's best match along each of several new random curves."""
    curves = [_random_curve(sample.vectors, rng) for _ in range(_CURVES_PER_PASS)]

    def add_z_order_codes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _to_points(batch).vectors
            for curve_id, curve in enumerate(curves):
                with_curve_id = batch.append_column(
                    "curve", pa.repeat(curve_id, len(batch))
                )
                yield with_curve_id.append_column(
                    "code", pa.array(_z_order(vectors, *curve))
                )

    def search_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookback = anchors
        for batch in batches:
            batch_points = _to_points(batch)
            for indices in np.array_split(
                np.arange(len(batch)), math.ceil(len(batch) / block_size)
            ):
                block = _take(batch_points, indices)
                candidates = _Points(*map(np.concatenate, zip(lookback, block)))
                yield _find_nearest_candidates(block, candidates)
                # Carry over the points at group boundaries, so a long run of one group is still
                # compared with the other groups' points just before it.
                boundaries = np.append(np.flatnonzero(np.diff(candidates.groups)), -1)
                lookback = _take(candidates, boundaries[-block_size // 4 :])

    return (
        points.mapInArrow(
            add_z_order_codes, f"{points.schema.toDDL()}, curve bigint, code bigint"
        )
        .repartitionByRange(tasks, "curve", "code", "id")
        .sortWithinPartitions("curve", "code", "id")
        .mapInArrow(search_blocks, _MATCH_SCHEMA)
    )


def _random_curve(
    sample: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Return random axes biased towards high variance in ``sample``, and quantile cuts on each."""
    dimensions = sample.shape[1]
    directions = (sample - np.median(sample, axis=0)).T @ rng.normal(size=sample.shape)
    axes = np.linalg.qr(directions).Q
    num_cells = 2 ** min(_CODE_BITS // dimensions, 10)
    return (
        axes,
        np.quantile(sample @ axes, np.arange(1, num_cells) / num_cells, axis=0).T,
    )


def _z_order(vectors: np.ndarray, axes: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """Compute each vector's Z-order code by interleaving the bits of its per-axis cell indices."""
    cells = [
        np.searchsorted(axis_cuts, projection)
        for axis_cuts, projection in zip(cuts, (vectors @ axes).T)
    ]
    code = np.zeros(len(vectors), np.int64)
    for bit in reversed(range(cuts.shape[1].bit_length())):
        for cell in cells:
            code = code << 1 | cell >> bit & 1
    return code


def _find_nearest_candidates(queries: _Points, candidates: _Points) -> pa.RecordBatch:
    """Return each query's nearest candidate from another group, if there is one."""
    centre = np.median(candidates.vectors, axis=0)
    offsets = candidates.vectors - centre
    half_squared_norms = (offsets * offsets).sum(axis=1) / 2
    nearest_indices = []
    batch_size = max(1, _COMPARISONS_PER_BATCH // len(offsets))
    for start in range(0, len(queries.ids), batch_size):
        batch = _take(queries, slice(start, start + batch_size))
        distance_scores = half_squared_norms - (batch.vectors - centre) @ offsets.T
        distance_scores[batch.groups[:, None] == candidates.groups] = np.inf
        nearest_indices.append(distance_scores.argmin(axis=1))
    nearest = _take(candidates, np.concatenate(nearest_indices))
    matches = {
        "id": queries.ids,
        "group": queries.groups,
        "neighbour_id": nearest.ids,
        "neighbour_group": nearest.groups,
        "distance": np.linalg.norm(queries.vectors - nearest.vectors, axis=1),
    }
    return pa.record_batch(matches).filter(queries.groups != nearest.groups)


def _select_best_matches(matches: DataFrame) -> DataFrame:
    best_match = F.min(struct("distance", "neighbour_id", "neighbour_group")).alias(
        "best"
    )
    nearest = matches.groupBy("id", "group").agg(best_match)
    return nearest.select("id", "group", "best.*").select(*matches.columns)


def _to_points(rows: pa.Table | pa.RecordBatch) -> _Points:
    vectors = pc.list_flatten(rows["vector"]).to_numpy().reshape(len(rows), -1)
    return _Points(rows["id"].to_numpy(), rows["group"].to_numpy(), vectors)


def _take(points: _Points, selection: np.ndarray | slice) -> _Points:
    return _Points(*(column[selection] for column in points))
