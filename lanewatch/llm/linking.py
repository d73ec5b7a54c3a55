"""Cluster near-duplicates from MinHash sketches, even when a third of all sets are similar.

1. Identical shingle sets are deduplicated into one *unit*.
2. Units are globally sorted by *root* (LSH bucket) and split into cells (:mod:`lanewatch.llm.cells`).
   A root spanning several cells is skewed (``crowded``); its hub unit is replicated to each cell.
3. Candidates in each cell are screened by signature and verified on their full shingle sets. The
   resulting edges form connected components.
4. A skewed root that still has several components is compared exhaustively, in tiles that skip
   pairs within its largest component. Units with too many unshared shingles are pruned first.

The result is equivalent to comparing all pairs that share a band, for any cell size or partitioning.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftleft,
    shiftrightunsigned,
    struct,
    substring,
    when,
    xxhash64,
)

from lanewatch.llm import cells, minhash
from lanewatch.llm.cells import SearchConfig
from lanewatch.llm.components import connected_components
from lanewatch.llm.frames import map_blocks, store
from lanewatch.llm.overlaps import with_max_overlap
from lanewatch.llm.texts import Ragged

_CELL_KEY = ("root", "cell")
# A unit is replicated once per block it is compared with, so blocks are larger than cells.
_CELLS_PER_BLOCK = 4


@dataclass(frozen=True)
class Candidates:
    """Materialized results of the signature-based candidate search."""

    search: SearchConfig
    units: DataFrame
    screened: DataFrame
    # Units whose full shingle sets are required, each with the list of its skewed ``roots``.
    needed: DataFrame

    def wanted_sets(self) -> DataFrame:
        """Return ``doc_id, wanted``: the ``id`` and ``digest`` of each document's required units."""
        required_units = collect_list(struct("id", "digest"))
        return self.needed.groupBy("doc_id").agg(required_units.alias("wanted"))


def deduplicate_sketches(sketches: DataFrame) -> DataFrame:
    """Return ``id, digest, size, signature`` and the minimum ``doc_id`` for each distinct set."""
    grouped = sketches.filter("size > 0 AND doc_id IS NOT NULL").groupBy(
        "digest", "size", "signature"
    )
    units = grouped.agg(F.min("doc_id").alias("doc_id"))
    return store(units.withColumn("id", monotonically_increasing_id()))


def slice_signature(band: Column, search: SearchConfig, n_labels: int) -> Column:
    """Return ``n_labels`` labels of the ``signature`` column, from the start of ``band``."""
    first_byte = band * (search.labels_per_band * minhash.LABEL_BYTES) + 1
    return substring("signature", first_byte, n_labels * minhash.LABEL_BYTES)


def explode_bands(units: DataFrame, search: SearchConfig) -> DataFrame:
    """Return one row per unit and ``band``, with its LSH bucket key in ``root``."""
    band = col("band")
    band_hash = xxhash64(slice_signature(band, search, search.labels_per_band))
    root = shiftleft(band.cast("long"), cells.BAND_SHIFT).bitwiseOR(
        shiftrightunsigned(band_hash, 64 - cells.BAND_SHIFT)
    )
    banded = units.withColumn("band", explode(sequence(lit(0), lit(search.bands - 1))))
    return banded.withColumn("root", root)


def find_candidates(
    units: DataFrame,
    entries: DataFrame,
    search: SearchConfig,
    deepen: cells.RefineCellsFn | None = None,
) -> Candidates:
    """Sort ``entries``, split them into cells and screen each cell for candidates.

    The sort key is all columns, with ``root`` first and ``id`` last. Range partitioning on the full
    key spreads even a single skewed root over many tasks.
    """
    sorted_entries = entries.repartitionByRange(*entries.columns).sortWithinPartitions(
        *entries.columns
    )
    assign_cells = partial(
        cells.cut_into_cells, cell_size=search.cell_size, deepen=deepen
    )
    members = store(
        sorted_entries.mapInArrow(
            assign_cells, "root long, cell long, id long, crowded boolean"
        )
    )
    skewed_members = members.filter("crowded").drop("crowded")
    members_with_hubs = members.drop("crowded").unionByName(
        _replicate_hubs_to_cells(skewed_members)
    )
    with_signatures = members_with_hubs.join(units, "id").selectExpr(
        *_CELL_KEY,
        "id",
        "id AS side",
        "id AS component",
        "size",
        "size AS max_overlap",
        "signature",
    )
    screened = _screen_candidates(with_signatures, search)
    required_ids = skewed_members.unionByName(
        screened.select("id"), allowMissingColumns=True
    )
    required_units = units.join(
        required_ids.groupBy("id").agg(collect_list("root").alias("roots")), "id"
    )
    return Candidates(search, units, screened, store(required_units))


def build_shingle_sets(
    docs: DataFrame, shingle_fn: Callable[[pa.Array], Ragged]
) -> DataFrame:
    """Return ``id, shingles`` for the units requested by rows of ``text, wanted``.

    ``shingle_fn`` computes all shingle sets for an array of texts.
    """

    def select_required_sets(block: pa.RecordBatch) -> dict:
        required = block["wanted"].flatten()
        id_by_digest = dict(
            zip(required.field("digest").to_pylist(), required.field("id").to_pylist())
        )
        sets = shingle_fn(block["text"])
        row_by_id = {
            id_by_digest[key]: row
            for row, key in enumerate(minhash.compute_digests(sets))
            if key in id_by_digest
        }
        row_indices = np.fromiter(row_by_id.values(), np.int64)
        return {"id": list(row_by_id), "shingles": sets.to_binary().take(row_indices)}

    shingle_sets = map_blocks(
        docs.select("text", "wanted"), select_required_sets, "id long, shingles binary"
    )
    return shingle_sets.dropDuplicates(["id"])


def assign_components(candidates: Candidates, sets: DataFrame) -> DataFrame:
    """Return ``digest, doc_id, component`` per unit, given ``sets`` from :func:`build_shingle_sets`."""
    search = candidates.search
    sets = store(sets.join(candidates.needed, "id"))
    components = connected_components(
        _verify_candidates(candidates.screened, sets, search)
    )
    units = _with_component(candidates.units, components)
    if (links := _find_cross_component_links(sets, components, search)) is not None:
        merged = connected_components(links).toDF("component", "merged")
        units = units.join(merged, "component", "left")
        units = units.withColumn("component", coalesce("merged", "component"))
    return store(units.select("digest", "doc_id", "component"))


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    return df.join(components, "id", "left").withColumn(
        "component", coalesce("component", "id")
    )


def _replicate_hubs_to_cells(skewed_members: DataFrame) -> DataFrame:
    """Replicate each skewed root's hub, the member that is skewed in most bands, to all its cells.

    Among many edits of one text, the hub is the original, which may be the only link between them.
    """
    band_counts = skewed_members.withColumn(
        "bands", count("*").over(Window.partitionBy("id"))
    )
    hubs = store(
        band_counts.groupBy("root").agg(F.max(struct("bands", "id"))["id"].alias("id"))
    )
    # A cell's id is that of its first unit, so this filter selects one row per cell.
    return skewed_members.filter("cell = id").drop("id").join(hubs, "root")


def _map_cells(
    members: DataFrame, func: Callable, search: SearchConfig, schema
) -> DataFrame:
    partitioned = members.repartition(*_CELL_KEY).sortWithinPartitions(*_CELL_KEY)
    return partitioned.mapInArrow(partial(func, search=search), schema)


def _screen_candidates(members: DataFrame, search: SearchConfig) -> DataFrame:
    return store(
        _map_cells(members, cells.screen, search, members.drop("signature").schema)
    )


def _verify_candidates(
    screened: DataFrame, sets: DataFrame, search: SearchConfig
) -> DataFrame:
    members = screened.join(sets.select("id", "signature", "shingles"), "id")
    return _map_cells(members, cells.verify, search, "id long, other long")


def _find_cross_component_links(
    sets: DataFrame, components: DataFrame, search: SearchConfig
) -> DataFrame | None:
    """Return the links between ``components`` that share a skewed root, or None if there are none."""
    skewed_units = with_max_overlap(sets.filter("size(roots) > 0")).drop("shingles")
    can_match = search.is_similar(col("max_overlap"), col("size"), col("max_overlap"))
    members = store(_with_component(skewed_units.filter(can_match), components))
    members = members.withColumn("root", explode("roots"))
    block_plan = store(_plan_blocks(members, _CELLS_PER_BLOCK * search.cell_size))
    if block_plan.isEmpty():
        return None
    screened = _screen_candidates(
        _build_comparison_tiles(members.join(block_plan, "root"), search), search
    )
    links = store(_verify_candidates(screened, sets, search))
    return None if links.isEmpty() else links


def _plan_blocks(members: DataFrame, block_size: int) -> DataFrame:
    """Return each multi-component root's ``largest`` component and block counts inside and outside it."""
    component_stats = members.groupBy("root", "component").agg(
        count("*").alias("n"), F.min("size").alias("smallest")
    )
    roots = component_stats.groupBy("root").agg(
        F.max(struct("n", "component"))["component"].alias("largest"),
        ceil((F.sum("n") - F.max("n")) / block_size).alias("outer"),
        ceil(F.max("n") / block_size).alias("inner"),
        F.min("smallest").alias("smallest"),
    )
    return roots.filter(col("outer") > 0)


def _build_comparison_tiles(members: DataFrame, search: SearchConfig) -> DataFrame:
    """Build cells that pair each unit outside a root's largest component with all its other units.

    Units outside the largest component are hashed into the first ``outer`` blocks, and the rest
    into the next ``inner`` blocks. A tile is a pair of blocks, at least one of them an outer block.
    """
    outer, inner, own_block, partner_block = map(
        col, ("outer", "inner", "block", "partner")
    )
    in_largest = col("component") == col("largest")
    unit_hash = xxhash64("root", "id")
    block = when(in_largest, outer + pmod(unit_hash, inner)).otherwise(
        pmod(unit_hash, outer)
    )
    last_partner = when(in_largest, outer).otherwise(outer + inner) - 1
    block_pairs = (
        members.filter(
            search.is_similar(col("max_overlap"), col("size"), col("smallest"))
        )
        .withColumn("block", block)
        .withColumn("partner", explode(sequence(lit(0).cast("long"), last_partner)))
    )
    return block_pairs.select(
        "root",
        (
            least(own_block, partner_block) * (outer + inner)
            + greatest(own_block, partner_block)
        ).alias("cell"),
        "id",
        when(own_block == partner_block, col("id")).otherwise(own_block).alias("side"),
        "component",
        "size",
        "max_overlap",
        "signature",
    )
