"""Derive weak token-level labels from document-level toxicity labels."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, expr, lit, xxhash64

from lanewatch.llm import frames, minhash, texts
from lanewatch.llm.texts import Ragged
from lanewatch.llm.word_features import (
    FEATURES_PER_WORD,
    extract_features,
    lookup_feature_values,
    tokenize,
)

# Likelihood ratio (toxic vs. clean documents) that a feature must exceed to be a cue.
_CUE_RATIO = 50
# Limit on the expected number of features that pass the significance threshold by chance.
_EXPECTED_FALSE_CUES = 0.1
# Longer than a boilerplate line, so that only duplicates share shingles.
_DEDUP_SHINGLE_WORDS = 16
_DEDUP_SKETCH_SIZE = 4


def sample_labelled_docs(
    docs_df: DataFrame, labels_df: DataFrame, max_documents: int
) -> DataFrame:
    """Return a deduplicated, stratified sample with columns ``doc_id, text, toxic, weight``.

    Each label contributes up to half of ``max_documents``. Ids are sampled first to avoid shuffling
    the corpus. ``weight`` is the inverse of the sampling rate for the row's label.
    """
    valid_labels_df = labels_df.select(
        col("doc_id").cast("long"), col("toxic").cast("boolean")
    ).dropna()
    doc_labels_df = valid_labels_df.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    label_counts = dict(doc_labels_df.groupBy("toxic").count().collect())
    max_per_label = max_documents // 2
    toxic_df, clean_df = (
        doc_labels_df.filter(col("toxic") == label)
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_per_label)
        .withColumn(
            "weight", lit(max(label_counts.get(label, 0) / max(max_per_label, 1), 1.0))
        )
        for label in (True, False)
    )
    sample_df = frames.select_id_and_text(docs_df).join(
        broadcast(toxic_df.union(clean_df)), "doc_id"
    )
    return frames.store(_deduplicate_sample(frames.store(sample_df)))


def label_tokens(sample_df: DataFrame, max_cues: int) -> DataFrame:
    """Derive ``tokens, tags`` from :func:`sample_labelled_docs` output with up to ``max_cues`` cues.

    A cue is a feature that almost never occurs in clean documents. In a toxic document, tokens with
    a statistically significant cue are tagged, falling back to those with its most frequent cue.
    Toxic documents without any cue are dropped.
    """
    cues, support, min_support = _select_cues(sample_df, max_cues)

    def tag_batch(batch: pa.RecordBatch) -> dict:
        tokens, codes, words = tokenize(Ragged.of_bytes(batch["text"]))
        is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)
        token_support = lookup_feature_values(words, cues, support).max(axis=0)[codes]
        doc_max_support = texts.segment_maxima(token_support, tokens.offsets)
        thresholds = np.where(
            is_toxic, np.minimum(doc_max_support, min_support), np.inf
        )
        tags = token_support >= thresholds[texts.parent_indices(tokens.offsets)]
        offsets = pa.array(tokens.offsets, pa.int32())
        keep_mask = thresholds > 0
        return {
            "tokens": pa.ListArray.from_arrays(offsets, words.take(codes)).filter(
                keep_mask
            ),
            "tags": pa.ListArray.from_arrays(offsets, tags).filter(keep_mask),
        }

    return frames.map_blocks(
        sample_df, tag_batch, "tokens array<string>, tags array<boolean>"
    )


def _deduplicate_sample(sample_df: DataFrame) -> DataFrame:
    """Drop near-duplicates with MinHash so the words of a repeated text don't all become cues."""

    def sketch_batch(batch: pa.RecordBatch) -> dict:
        words, hashes = minhash.hash_words(Ragged.of_bytes(batch["text"]))
        starts = words.offsets[:-1]
        ends = words.offsets[1:]
        shingles = minhash.shingle_sets(hashes, starts, ends, _DEDUP_SHINGLE_WORDS)
        doc_indices = texts.parent_indices(shingles.offsets)
        in_sketch = (
            np.arange(len(doc_indices)) - shingles.offsets[doc_indices]
            < _DEDUP_SKETCH_SIZE
        )
        return {
            name: batch[name].take(doc_indices[in_sketch])
            for name in ("doc_id", "toxic")
        } | {"shingle": shingles.values[in_sketch].view(np.int64)}

    sketches_df = frames.map_blocks(
        sample_df, sketch_batch, "doc_id long, toxic boolean, shingle long"
    )
    keyed_df = sketches_df.select("doc_id", xxhash64("shingle", "toxic").alias("key"))
    duplicates_df = (
        frames.flag_duplicates(keyed_df, "key", ["doc_id"])
        .filter("has_earlier")
        .select("doc_id")
    )
    return sample_df.join(broadcast(duplicates_df), "doc_id", "left_anti")


def _select_cues(
    sample_df: DataFrame, max_cues: int
) -> tuple[pa.Array, np.ndarray, float]:
    """Return the cues, their toxic document counts, and the minimum count that is significant."""
    label_counts = {True: 0, False: 0} | dict(
        sample_df.groupBy("toxic").count().collect()
    )
    partial_counts_df = frames.map_blocks(
        sample_df, _count_features, "feature string, toxic long, n long"
    )
    counts_df = partial_counts_df.groupBy("feature").agg(
        F.sum("toxic").alias("toxic"), F.sum("n").alias("n")
    )
    counts_df = frames.store(counts_df.filter("n >= 2"))
    is_cue = expr(
        f"toxic * {label_counts[False]} > (n - toxic) * {_CUE_RATIO * label_counts[True]}"
    )
    cues = (
        counts_df.filter(is_cue)
        .orderBy(desc("toxic"), "feature")
        .limit(max_cues)
        .toArrow()
    )
    toxic_fraction = label_counts[True] / max(sum(label_counts.values()), 1)
    expected_false_cues, min_support = 0.0, math.inf
    for doc_count, num_features in sorted(
        counts_df.groupBy("n").count().collect(), reverse=True
    ):
        expected_false_cues += num_features * toxic_fraction**doc_count
        min_support = (
            doc_count if expected_false_cues <= _EXPECTED_FALSE_CUES else min_support
        )
    return cues["feature"].combine_chunks(), cues["toxic"].to_numpy(), min_support


def _count_features(batch: pa.RecordBatch) -> dict:
    """Compute the toxic and overall document frequency of each feature in a block."""
    tokens, codes, words = tokenize(Ragged.of_bytes(batch["text"]))
    features = extract_features(words).dictionary_encode()
    token_features = features.indices.to_numpy().reshape(FEATURES_PER_WORD, len(words))[
        :, codes
    ]
    pairs = np.sort(
        texts.parent_indices(tokens.offsets) << 32 | token_features, axis=None
    )
    pairs = pairs[np.diff(pairs, prepend=-1) != 0]
    feature_ids = pairs & 0xFFFFFFFF
    is_toxic = batch["toxic"].to_numpy(False)[pairs >> 32]
    return {
        "feature": features.dictionary,
        "toxic": np.bincount(feature_ids[is_toxic], minlength=len(features.dictionary)),
        "n": np.bincount(feature_ids, minlength=len(features.dictionary)),
    }
