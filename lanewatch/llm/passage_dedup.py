"""Passage-level deduplication using MinHash LSH over paragraphs.

Each line is a paragraph. Paragraphs that collide in an LSH band are verified by exact Jaccard
similarity and clustered into connected components, and all but the first in each component are
marked as duplicates. A run of consecutive duplicates is removed if it reaches the minimum passage
length. Because a single edit can push a short paragraph below the threshold, three consecutive
short paragraphs are also compared as a unit against triples with the same outer paragraphs, which
can mark the middle one as a duplicate.

Paragraph matching misses passages that are embedded in a longer paragraph or wrapped differently.
To catch these, an extra band holds the minimum hash of every sliding window (Schleimer et al.,
"Winnowing", 2003). Where minima collide, the surrounding words are compared, and every exact
duplicate of an earlier span is also removed, regardless of what LSH removed.

Occurrences are ordered by id and then by position, including within a single text. Words are split
on ASCII whitespace and compared with A-Z lowercased. Null, empty and short texts are unchanged.
Rows with the same id and text are treated as one document and get the same result. Rows with a
null id are neither compared nor modified.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    collect_set,
    get,
    inline,
    isnull,
    length,
    lit,
    sort_array,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from lanewatch.llm import frames, linking, minhash, texts
from lanewatch.llm.cells import SearchConfig
from lanewatch.llm.frames import DOCUMENT_KEY
from lanewatch.llm.texts import Ragged, Spans
from lanewatch.sources.folders import Folder, create_scratch_folder, scratch_scope

_POSITION_KEY = (*DOCUMENT_KEY, "start")
_SKETCH_SCHEMA = (
    "doc_id long, variant int, minima array<struct<hash: long, start: int>>, "
    "paragraphs array<struct<start: int, end: int, first_word: int, end_word: int, "
    "digest: binary, size: long, signature: binary>>"
)


@dataclass(frozen=True)
class PassageDedupConfig:
    """Matching thresholds and LSH settings for passage deduplication."""

    # Shorter matches are common phrases or formulas, which can also recur in original text.
    min_words: int = 50
    shingle_words: int = 5
    threshold: float = 0.8
    # Collision probability for two paragraphs whose similarity is exactly at the threshold.
    recall: float = 0.999
    max_labels: int = 128
    bucket_size: int = 128

    def search(self) -> SearchConfig:
        """Choose the longest bands that meet ``recall``, to minimize false positives."""
        for band_size in range(self.max_labels, 0, -1):
            band_miss_prob = 1 - self.threshold**band_size
            for n_bands in range(1, self.max_labels // band_size + 1):
                if 1 - band_miss_prob**n_bands >= self.recall:
                    return SearchConfig(
                        self.threshold, n_bands, band_size, self.bucket_size
                    )
        raise ValueError(
            f"{self.max_labels} labels can't reach a recall of {self.recall}"
        )


def report(
    docs: DataFrame, banding: PassageDedupConfig = PassageDedupConfig()
) -> DataFrame:
    """Return ``doc_id, n_removed, removed_bytes, removed, text`` for every row.

    ``removed`` lists the removed spans as half-open UTF-8 byte ranges ``[start, end)``. A span
    that starts at the beginning of a line also includes its trailing newline, if there is one.
    """
    cleaned = _remove_spans(
        frames.select_id_and_text(docs), repeated_spans(docs, banding)
    )
    return cleaned.selectExpr(
        "row.doc_id",
        "CAST(size(removed) AS long) AS n_removed",
        "aggregate(removed, 0L, (total, span) -> total + span.end - span.start) AS removed_bytes",
        "removed",
        "row.text",
    )


def drop_repeated_passages(
    docs: DataFrame, banding: PassageDedupConfig = PassageDedupConfig()
) -> DataFrame:
    """Return all rows and columns of ``docs``, with ``text`` deduplicated as in :func:`report`."""
    return _remove_spans(docs, repeated_spans(docs, banding)).select("row.*")


def repeated_spans(
    docs: DataFrame, banding: PassageDedupConfig = PassageDedupConfig()
) -> DataFrame:
    """Return ``doc_id, variant, spans`` for documents with duplicates, spans in ascending order."""
    return frames.store_and_clean_up(
        docs.sparkSession, partial(_find_repeated_spans, docs, banding)
    )


def _find_repeated_spans(docs: DataFrame, banding: PassageDedupConfig) -> DataFrame:
    folders = [
        create_scratch_folder(docs.sparkSession, name)
        for name in ("suspects", "near-copies")
    ]
    with scratch_scope():
        candidate_docs, near_dups = _compare_sketches(
            frames.select_keyed_docs(docs), banding, *folders
        )
    windows = frames.store(_candidate_windows(candidate_docs, banding.min_words))
    resolved = frames.store(
        _resolve_duplicate_windows(windows.filter("hash IS NOT NULL"))
    )
    windows = windows.filter("hash IS NULL").union(resolved)
    in_batch_dups = windows.filter("hash IS NULL").select(*_POSITION_KEY, "end")
    cross_batch_dups = _find_later_duplicates(
        windows.filter("hash IS NOT NULL"), "hash"
    ).select(*_POSITION_KEY, "end")
    return _merged(near_dups.union(in_batch_dups).union(cross_batch_dups))


def _compare_sketches(
    docs: DataFrame,
    banding: PassageDedupConfig,
    candidates_folder: Folder,
    near_dups_folder: Folder,
) -> tuple[DataFrame, DataFrame]:
    """Materialize the candidate documents and the near-duplicate paragraph spans to remove.

    Candidates are documents that have ``collisions`` or whose shingle sets need verification.
    """
    search_config = banding.search()
    sketches_folder = create_scratch_folder(docs.sparkSession, "sketches")
    sketches = frames.store(_compute_sketches(docs, banding), sketches_folder)
    paragraphs = sketches.select(*DOCUMENT_KEY, inline("paragraphs"))
    unique_sketches = linking.deduplicate_sketches(paragraphs)
    paragraphs = frames.store(paragraphs.drop("size", "signature"))
    pending_checks = frames.store(_find_colliding_minima(sketches))
    # Signatures of short paragraphs are larger than their text, so keep only the deduplicated ones.
    sketches_folder.release()
    buckets = linking.explode_bands(unique_sketches, search_config).select("root", "id")
    candidates = linking.find_candidates(unique_sketches, buckets, search_config)
    # Use a single join to materialize every text that a later step has to reread.
    pending_checks = pending_checks.join(candidates.wanted_sets(), "doc_id", "full")
    candidate_docs = frames.store(
        docs.join(pending_checks, "doc_id"), candidates_folder
    )
    shingle_sets = linking.build_shingle_sets(
        candidate_docs.filter("wanted IS NOT NULL"),
        partial(_paragraph_shingle_sets, banding=banding),
    )
    components = linking.assign_components(candidates, shingle_sets).drop("doc_id")
    duplicates = _find_later_duplicates(
        paragraphs.join(components, "digest"), "component"
    )
    return candidate_docs, frames.store(
        _find_long_runs(duplicates, banding.min_words), near_dups_folder
    )


def _find_later_duplicates(spans: DataFrame, key: str) -> DataFrame:
    return frames.flag_duplicates(spans, key, _POSITION_KEY).filter("has_earlier")


def _find_long_runs(paragraphs: DataFrame, min_words: int) -> DataFrame:
    """Return the spans of consecutive ``paragraphs`` that total at least ``min_words`` words."""

    def has_gap_after(index: Column) -> Column:
        has_gap = (
            get("parts", index)["end_word"] < get("parts", index + 1)["first_word"]
        )
        return coalesce(has_gap, lit(True))

    parts = sort_array(collect_set(struct("start", "end", "first_word", "end_word")))
    runs = zip_with(
        F.filter("parts", lambda _, index: has_gap_after(index - 1)),
        F.filter("parts", lambda _, index: has_gap_after(index)),
        lambda head, tail: struct(head.alias("head"), tail.alias("tail")),
    )
    grouped = paragraphs.groupBy(*DOCUMENT_KEY).agg(parts.alias("parts"))
    return (
        grouped.select(*DOCUMENT_KEY, inline(runs))
        .filter(col("tail.end_word") - col("head.first_word") >= min_words)
        .select(*DOCUMENT_KEY, "head.start", "tail.end")
    )


def _shingle_paragraphs(
    block: Ragged, words: Spans, hashes: np.ndarray, banding: PassageDedupConfig
) -> tuple[np.ndarray, np.ndarray, Ragged]:
    """Return each line's first word index, exclusive end word index and shingle set.

    When three consecutive short lines reach the passage length, the middle line is emitted a
    second time with the shingle set of all three.
    """
    line_starts = np.union1d(np.flatnonzero(block.values == ord("\n")), block.offsets)
    bounds = np.unique(np.searchsorted(words.starts, line_starts))
    is_short = np.diff(bounds) < banding.min_words
    can_merge_next = (
        is_short[:-1] & is_short[1:] & ~np.isin(bounds[1:-1], words.offsets)
    )
    is_passage = bounds[3:] - bounds[:-3] >= banding.min_words
    middle_lines = (
        np.flatnonzero(can_merge_next[:-1] & can_merge_next[1:] & is_passage) + 1
    )
    lines = np.sort(np.append(np.arange(len(is_short)), middle_lines))
    is_triple = np.diff(lines, prepend=-1) == 0
    first_words = bounds[lines - is_triple]
    end_words = bounds[lines + 1 + is_triple]
    shingle_sets = minhash.shingle_sets(
        hashes, first_words, end_words, banding.shingle_words
    )
    # Overlapping triples in one text are similar without being duplicates. Salt their shingles
    # with a hash of the outer lines so that they share none.
    line_hashes = np.add.reduceat(shingle_sets.values, shingle_sets.offsets[:-1])[
        ~is_triple
    ]
    outer_hashes = np.column_stack(
        [line_hashes[middle_lines - 1], line_hashes[middle_lines + 1]]
    )
    salts = np.zeros(len(lines), np.uint64)
    salts[is_triple] = minhash.window_hashes(outer_hashes.ravel(), 2)[::2]
    salted = Ragged(
        shingle_sets.values ^ salts.repeat(shingle_sets.sizes()), shingle_sets.offsets
    )
    return bounds[lines], bounds[lines + 1], salted


def _paragraph_shingle_sets(column: pa.Array, banding: PassageDedupConfig) -> Ragged:
    block = Ragged.of_bytes(column)
    _, _, shingle_sets = _shingle_paragraphs(block, *minhash.hash_words(block), banding)
    return shingle_sets


def _compute_sketches(docs: DataFrame, banding: PassageDedupConfig) -> DataFrame:
    n_labels = banding.search().labels

    def sketch_batch(batch: pa.RecordBatch) -> dict:
        block = Ragged.of_bytes(batch["text"])
        words, hashes = minhash.hash_words(block)
        byte_starts, byte_ends = _word_byte_offsets(block, words)
        first_words, end_words, shingle_sets = _shingle_paragraphs(
            block, words, hashes, banding
        )
        offsets = np.searchsorted(first_words, words.offsets)
        doc_word_offsets = words.offsets[texts.parent_indices(offsets)]
        positions, minima = _window_minima(hashes, words.offsets, banding.min_words)
        return {name: batch[name] for name in DOCUMENT_KEY} | {
            "paragraphs": texts.struct_lists(
                offsets,
                start=byte_starts[first_words],
                end=byte_ends[end_words - 1],
                first_word=(first_words - doc_word_offsets).astype("i4"),
                end_word=(end_words - doc_word_offsets).astype("i4"),
                **minhash.sketch_columns(shingle_sets, n_labels),
            ),
            "minima": texts.struct_lists(
                np.searchsorted(positions, words.offsets),
                hash=minima,
                start=byte_starts[positions],
            ),
        }

    return frames.map_blocks(
        docs, sketch_batch, _SKETCH_SCHEMA, max_bytes=minhash.SKETCH_BLOCK_BYTES
    )


def _word_byte_offsets(block: Ragged, words: Spans) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's start and end byte offsets, relative to its own text."""
    text_starts = np.repeat(block.offsets[:-1], np.diff(words.offsets))
    return (words.starts - text_starts).astype("i4"), (words.ends - text_starts).astype(
        "i4"
    )


def _phrases_per_window(min_words: int) -> int:
    """Return the number of phrases (word n-grams) in a winnowing window.

    Each phrase spans about half a window, which is too long to recur by chance.
    """
    return math.ceil((min_words + 1) / 2)


def _window_minima(
    hashes: np.ndarray, offsets: np.ndarray, min_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first word index and hash of each phrase that is a window minimum in its text."""
    n_phrases = _phrases_per_window(min_words)
    phrase_hashes = minhash.window_hashes(hashes, min_words - n_phrases + 1)
    minima = _sliding_reduce(np.minimum, phrase_hashes, n_phrases) * _full_window_mask(
        offsets, min_words
    )
    positions = np.flatnonzero(
        phrase_hashes == _sliding_reduce(np.maximum, minima[::-1], n_phrases)[::-1]
    )
    return positions, phrase_hashes[positions].view(np.int64)


def _full_window_mask(offsets: np.ndarray, width: int) -> np.ndarray:
    """Return a mask of the positions where a window of ``width`` words fits within the text."""
    return np.arange(offsets[-1]) <= np.repeat(offsets[1:] - width, np.diff(offsets))


def _sliding_reduce(reducer: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """Compute a forward sliding minimum or maximum over ``width`` values, truncated at the end."""
    values, covered = values.copy(), 1
    while covered < width:
        step = min(covered, width - covered)
        values[:-step] = reducer(values[:-step], values[step:])
        covered += step
    return values


def _find_colliding_minima(sketches: DataFrame) -> DataFrame:
    minima = frames.flag_duplicates(
        sketches.select(*DOCUMENT_KEY, inline("minima")), "hash", _POSITION_KEY
    )
    colliding = minima.filter("has_earlier OR has_later")
    return colliding.groupBy("doc_id").agg(collect_set("start").alias("collisions"))


def _candidate_windows(candidate_docs: DataFrame, min_words: int) -> DataFrame:
    """Return the windows of ``min_words`` words that contain a colliding minimum.

    Duplicates within a block are detected without a shuffle. They are returned as merged spans
    with a null ``hash``.
    """

    def extract_windows(batch: pa.RecordBatch) -> dict:
        block = Ragged.of_bytes(batch["text"])
        words, hashes = minhash.hash_words(block)
        row_indices = batch["collisions"].value_parent_indices().to_numpy()
        positions = (
            batch["collisions"].flatten().to_numpy() + block.offsets[row_indices]
        )
        collisions = np.bincount(
            np.searchsorted(words.starts, positions), minlength=len(hashes) + 1
        )
        window_starts = np.flatnonzero(
            _sliding_reduce(
                np.maximum, collisions[:-1] > 0, _phrases_per_window(min_words)
            )
            & _full_window_mask(words.offsets, min_words)
        )
        return _deduplicate_block_windows(
            batch, block, words, window_starts, hashes, min_words
        )

    docs = (
        candidate_docs.filter("collisions IS NOT NULL")
        .drop("wanted")
        .dropDuplicates(list(DOCUMENT_KEY))
    )
    schema = "doc_id long, variant int, start int, end int, hash long"
    return frames.map_blocks(docs, extract_windows, schema)


def _deduplicate_block_windows(
    batch: pa.RecordBatch,
    block: Ragged,
    words: Spans,
    window_starts: np.ndarray,
    word_hashes: np.ndarray,
    width: int,
) -> dict:
    """Return the earliest window for each hash, plus the duplicate windows merged into runs."""
    hashes = minhash.window_hashes(word_hashes, width)[window_starts].view(np.int64)
    row_indices = texts.parent_indices(words.offsets)
    order = np.lexsort(
        [
            batch[name].to_numpy()[row_indices[window_starts]]
            for name in reversed(DOCUMENT_KEY)
        ]
    )
    earliest = order[np.unique(hashes[order], return_index=True)[1]]
    is_duplicate = np.zeros(len(row_indices), bool)
    is_duplicate[np.delete(window_starts, earliest)] = True
    duplicate_runs = texts.runs(is_duplicate, words.offsets)
    first_words = np.append(window_starts[earliest], duplicate_runs.starts)
    last_words = np.append(window_starts[earliest], duplicate_runs.ends - 1) + width - 1
    byte_starts, byte_ends = _word_byte_offsets(block, words)
    null_hashes = pa.nulls(len(duplicate_runs.starts), pa.int64())
    return {
        name: batch[name].take(row_indices[first_words]) for name in DOCUMENT_KEY
    } | {
        "start": byte_starts[first_words],
        "end": byte_ends[last_words],
        "hash": pa.concat_arrays([pa.array(hashes[earliest]), null_hashes]),
    }


def _resolve_duplicate_windows(windows: DataFrame) -> DataFrame:
    """Sort distinct ``windows`` once, null the ``hash`` of duplicates, and drop first occurrences.

    A hash at a batch boundary may continue in another batch, so its first window is kept as is.
    """

    def mark_duplicates(batches):
        for batch in batches:
            hashes = batch["hash"].to_numpy()
            is_duplicate = np.append(False, hashes[1:] == hashes[:-1])
            masked_hashes = pa.array(hashes, mask=is_duplicate)
            marked = batch.drop_columns("hash").append_column("hash", masked_hashes)
            yield marked.filter(
                is_duplicate | (hashes == hashes[0]) | (hashes == hashes[-1])
            )

    sorted_windows = windows.repartitionByRange(
        "hash", *_POSITION_KEY
    ).sortWithinPartitions("hash", *_POSITION_KEY)
    return sorted_windows.mapInArrow(mark_duplicates, windows.schema)


def _merged(spans: DataFrame) -> DataFrame:
    """Merge each document's overlapping or nested spans.

    With starts and ends sorted independently, a gap occurs where an end precedes the next start.
    """

    def has_gap_after(index: Column) -> Column:
        return coalesce(get("ends", index) < get("starts", index + 1), lit(True))

    grouped = spans.groupBy(*DOCUMENT_KEY).agg(
        sort_array(collect_list("start")).alias("starts"),
        sort_array(collect_list("end")).alias("ends"),
    )
    merged_spans = zip_with(
        F.filter("starts", lambda _, index: has_gap_after(index - 1)),
        F.filter("ends", lambda _, index: has_gap_after(index)),
        lambda start, end: struct(start.alias("start"), end.alias("end")),
    )
    return grouped.select(*DOCUMENT_KEY, merged_spans.alias("spans"))


def _remove_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Return ``row, removed``, rebuilding each text from the bytes outside its spans."""

    def include_trailing_newline(span: Column) -> Column:
        def is_newline(offset: Column) -> Column:
            return substring("bytes", offset + 1, 1) == lit(b"\n")

        is_line_start = (span["start"] == 0) | is_newline(span["start"] - 1)
        covers_full_lines = is_line_start & is_newline(span["end"])
        return span.withField("end", span["end"] + covers_full_lines.cast("int"))

    joined = frames.join_doc_results(docs, spans)
    joined = joined.withColumn("bytes", col("row.text").cast("string").cast("binary"))
    joined = joined.withColumn(
        "removed", coalesce(transform("spans", include_trailing_newline), array())
    )
    segments = zip_with(
        array_prepend(col("removed.end"), 0),
        array_append(col("removed.start"), length("bytes")),
        lambda start, end: substring("bytes", start + 1, end - start).cast("string"),
    )
    text = when(isnull("spans"), col("row.text")).otherwise(array_join(segments, ""))
    return joined.select(col("row").withField("text", text).alias("row"), "removed")
