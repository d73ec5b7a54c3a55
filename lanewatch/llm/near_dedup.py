"""Near-duplicate document detection with an LSH forest (Bawa, Condie and Ganesan, 2005).

Each tree sorts the documents by a sequence of MinHash labels. Neighbours with a long common prefix
are candidates. The required prefix length is adaptive: where few documents share the first labels,
all of them are candidates, while a dense region is split label by label until its parts are small.
Every match is verified on the full shingle sets, and pairs separated by splitting a dense region
are resolved exactly by :mod:`lanewatch.llm.linking`.

Words are split on ASCII whitespace and compared with A-Z lowercased. A text shorter than the
shingle width is one shingle. A null or blank text has no shingles, matches nothing and is kept.
Duplicate rows get the same result. A row with a null id matches nothing and is kept.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat

from lanewatch.llm import frames, linking, minhash
from lanewatch.llm.cells import SearchConfig
from lanewatch.llm.frames import DOCUMENT_KEY
from lanewatch.llm.texts import Ragged


@dataclass(frozen=True)
class LshForestConfig:
    """Near-duplicate criteria and LSH forest parameters.

    Regions start at a prefix of ``min_depth`` labels and are split while they exceed ``region_size``
    documents. A pair with similarity s is missed with probability ``(1 - s ** min_depth) ** trees``:
    by default, 5 in 100 million for pairs exactly at the threshold.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    trees: int = 32
    min_depth: int = 4
    region_size: int = 128

    def search(self) -> SearchConfig:
        """Return the banded LSH config, with each tree's first ``min_depth`` labels as one band."""
        return SearchConfig(
            self.threshold, self.trees, self.min_depth, self.region_size
        )


def groups(docs: DataFrame, forest: LshForestConfig = LshForestConfig()) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id, kept`` for every row.

    ``component_id`` is the smallest id in the connected component; that document is marked ``kept``.
    """
    return _materialize_groups(docs, forest).drop("variant")


def drop_near_duplicates(
    docs: DataFrame, forest: LshForestConfig = LshForestConfig()
) -> DataFrame:
    """Keep one row per near-duplicate group, with all columns. Duplicate rows are kept once."""
    representatives = (
        _materialize_groups(docs, forest)
        .filter("kept")
        .select(*DOCUMENT_KEY, "kept")
        .distinct()
    )
    flagged = frames.join_doc_results(docs, representatives)
    row_number = F.row_number().over(
        Window.partitionBy(*DOCUMENT_KEY).orderBy(*DOCUMENT_KEY)
    )
    numbered = flagged.withColumn("copy", row_number)
    return numbered.filter("doc_id IS NULL OR (kept AND copy = 1)").select("row.*")


def _materialize_groups(docs: DataFrame, forest: LshForestConfig) -> DataFrame:
    return frames.store_and_clean_up(
        docs.sparkSession, partial(_find_duplicate_groups, docs, forest)
    )


def _find_duplicate_groups(docs: DataFrame, forest: LshForestConfig) -> DataFrame:
    doc_texts = frames.select_id_and_text(docs)
    search = forest.search()
    shingle_fn = partial(_document_shingle_sets, shingle_words=forest.shingle_words)
    sketches = frames.store(_compute_sketches(doc_texts, shingle_fn, search.labels))
    units = linking.deduplicate_sketches(sketches)
    candidates = linking.find_candidates(
        units, _build_leaves(units, search), search, _split_oversized_regions
    )
    sets = linking.build_shingle_sets(
        doc_texts.join(candidates.wanted_sets(), "doc_id"), shingle_fn
    )
    components = linking.assign_components(candidates, sets)
    component_ids = frames.store(
        components.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    )
    members = sketches.join(
        components.drop("doc_id").join(component_ids, "component"), "digest", "left"
    )
    return members.selectExpr(
        *DOCUMENT_KEY,
        "size AS n_shingles",
        "if(doc_id IS NULL, NULL, coalesce(component_id, doc_id)) AS component_id",
        "coalesce(component_id = doc_id, true) AS kept",
    )


def _document_shingle_sets(column: pa.Array, shingle_words: int) -> Ragged:
    words, hashes = minhash.hash_words(Ragged.of_bytes(column))
    return minhash.shingle_sets(
        hashes, words.offsets[:-1], words.offsets[1:], shingle_words
    )


def _compute_sketches(
    docs: DataFrame, shingle_fn: Callable[[pa.Array], Ragged], n_labels: int
) -> DataFrame:
    def sketch_block(block: pa.RecordBatch) -> dict:
        sketches = minhash.sketch_columns(shingle_fn(block["text"]), n_labels)
        return {name: block[name] for name in DOCUMENT_KEY} | sketches

    schema = "doc_id long, variant int, digest binary, size long, signature binary"
    return frames.map_blocks(
        frames.with_variant(docs),
        sketch_block,
        schema,
        max_bytes=minhash.SKETCH_BLOCK_BYTES,
    )


def _build_leaves(units: DataFrame, search: SearchConfig) -> DataFrame:
    """Build each unit's sort key per tree: its ``root``, then the labels of the next two trees."""
    path_segments = (
        linking.slice_signature(
            (col("band") + offset) % search.bands, search, search.labels_per_band
        )
        for offset in (1, 2)
    )
    return linking.explode_bands(units, search).select(
        "root", concat(*path_segments).alias("path"), "id"
    )


def _split_oversized_regions(
    leaves: pa.RecordBatch,
    cuts: np.ndarray,
    too_large: Callable[[np.ndarray], np.ndarray],
) -> np.ndarray:
    """Split oversized regions where adjacent paths diverge, at increasing prefix depths."""
    paths = Ragged.of_bytes(leaves["path"], minhash.LABEL_DTYPE).values.reshape(
        len(leaves), -1
    )
    common_prefix_len = np.append(
        0, np.cumprod(paths[1:] == paths[:-1], axis=1).sum(axis=1)
    )
    for depth in range(paths.shape[1]):
        cuts = cuts | (too_large(cuts) & (common_prefix_len == depth))
    return cuts
