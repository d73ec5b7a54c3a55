"""Quality filters for repetition within a document, based on a word-level suffix array.

Suffixes that share a prefix are adjacent in the array and form a longest common prefix (LCP)
interval. The innermost interval containing a suffix gives the longest repeat starting at that
position. A repeat is maximal if no other repeat contains it, and the union of the maximal repeats'
spans is the repeated portion of the text.

Each row is evaluated independently on its full text, regardless of its id. Null and empty texts
have no words and are rejected as too short. Runtime is O(n log n) in the number of words, even if
they are all identical.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

from lanewatch.llm import texts
from lanewatch.llm.frames import select_id_and_text
from lanewatch.llm.texts import Ragged, Spans

SYMBOLS = b"#*$%&|<>"

_METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "repeat_chars long, longest_repeat long, repeated_spans array<struct<start: long, end: long>>"
)


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds a document must meet to be kept. All bounds are inclusive."""

    min_words: int = 20
    # Shorter repeats are normal in natural language and are ignored.
    min_repeat_words: int = 8
    max_repeat_words: int = 200
    max_percent_of_words: int = 30
    max_percent_of_chars: int = 30

    def base_failed(self, metrics: Column) -> Column:
        """Return whether the word count is too low or the share of repeated words is too high."""
        return (metrics.n_words < self.min_words) | (
            100 * metrics.n_repeat_words > self.max_percent_of_words * metrics.n_words
        )

    def kept(self, metrics: Column) -> Column:
        """Return whether all thresholds are met."""
        return (
            ~self.base_failed(metrics)
            & (
                100 * metrics.repeat_chars
                <= self.max_percent_of_chars * metrics.word_chars
            )
            & (metrics.longest_repeat <= self.max_repeat_words)
        )


def report(
    docs: DataFrame, thresholds: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Return ``doc_id``, the :func:`measure` fields, ``base_failed`` and ``kept`` for every row."""
    metrics_df = select_id_and_text(docs).select(
        "doc_id", measure(col("text"), thresholds.min_repeat_words).alias("measures")
    )
    return metrics_df.select(
        "doc_id",
        "measures.*",
        thresholds.base_failed(metrics_df.measures).alias("base_failed"),
        thresholds.kept(metrics_df.measures).alias("kept"),
    )


def drop_repetitive(
    docs: DataFrame, thresholds: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Filter ``docs`` to rows that meet ``thresholds``, keeping all columns, without a shuffle."""
    return docs.filter(
        thresholds.kept(
            measure(col("text").cast("string"), thresholds.min_repeat_words)
        )
    )


def measure(text: Column, min_repeat_words: int) -> Column:
    """Return a struct of repetition metrics for ``text``, splitting words on ASCII whitespace.

    - ``n_words`` and ``word_chars``: number of words, and total code points in them
    - ``n_symbols``: number of characters that are in :data:`SYMBOLS`
    - ``n_dup_lines``: number of non-blank lines that duplicate an earlier line
    - ``n_repeat_words`` and ``repeat_chars``: words and code points covered by repeats, including
      first occurrences
    - ``longest_repeat``: length in words of the longest repeat, whose occurrences may overlap
    - ``repeated_spans``: union of the repeats, as zero-based, half-open word ranges
    """

    @arrow_udf(_METRICS_SCHEMA)
    def repetition(column: pa.Array) -> pa.Array:
        blocks = texts.iter_blocks(
            [pa.record_batch({"text": column})], max_bytes=1 << 19
        )
        return pa.concat_arrays(
            [_compute_metrics(block["text"], min_repeat_words) for block in blocks]
        )

    return repetition(text)


def suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Build a suffix array by prefix doubling. The last element of ``symbols`` must be unique.

    Also return the ranks from each pass: in pass ``k``, suffixes have equal rank when their first
    ``2 ** k`` symbols match. Each pass re-sorts only the suffixes that are still tied.
    """
    order = np.arange(len(symbols))
    tied, keys, ranks = order.copy(), symbols, []
    while len(tied):
        key_order = np.argsort(keys)
        suffixes = order[tied[key_order]]
        keys = keys[key_order]
        order[tied] = suffixes
        is_boundary = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        rank = ranks[-1].copy() if ranks else np.empty(len(symbols), np.int32)
        rank[suffixes] = np.maximum.accumulate(tied * is_boundary[:-1])
        still_tied = np.flatnonzero(~(is_boundary[:-1] & is_boundary[1:]))
        tied = tied[still_tied]
        suffixes = suffixes[still_tied]
        keys = (
            rank[suffixes].astype(np.int64) << 32 | rank[suffixes + (1 << len(ranks))]
        )
        ranks.append(rank)
    return order, ranks


def longest_repeats(symbols: np.ndarray, min_length: int) -> np.ndarray:
    """Return the longest repeat length starting at each position, or 0 if below ``min_length``."""
    order, ranks = suffix_array(symbols)
    prefix_ranks = ranks[min(min_length.bit_length(), len(ranks)) - 1][order]
    candidates = np.flatnonzero(prefix_ranks[1:] == prefix_ranks[:-1])
    left = order[candidates]
    right = order[candidates + 1]
    lcp = np.zeros(len(candidates), np.int64)
    for level, rank in reversed(list(enumerate(ranks))):
        lcp += (rank[left + lcp] == rank[right + lcp]) * (1 << level)
    lcp[lcp < min_length] = 0
    repeat_lengths = np.zeros(len(symbols), np.int64)
    repeat_lengths[left] = lcp
    repeat_lengths[right] = np.maximum(repeat_lengths[right], lcp)
    return repeat_lengths


def _compute_metrics(column: pa.Array, min_repeat_words: int) -> pa.Array:
    block = Ragged.of_bytes(column)
    words = texts.word_spans(block)
    codes, vocabulary = words.dictionary(block.values)
    word_lengths = np.diff(texts.code_point_offsets(*Ragged.of_bytes(vocabulary)))[
        codes
    ]
    repeat_lengths = _repeats_per_text(
        codes, len(vocabulary), words.offsets, min_repeat_words
    )
    is_repeated = _repeat_coverage_mask(repeat_lengths)
    spans = texts.runs(is_repeated, words.offsets)
    doc_word_offsets = words.offsets[texts.parent_indices(spans.offsets)]
    symbol_positions = np.flatnonzero(texts.is_in(block.values, SYMBOLS))
    fields = {
        "n_words": np.diff(words.offsets),
        "word_chars": texts.segment_sums(word_lengths, words.offsets),
        "n_symbols": np.diff(np.searchsorted(symbol_positions, block.offsets)),
        "n_dup_lines": _count_duplicate_lines(block, words),
        "n_repeat_words": texts.segment_sums(spans.ends - spans.starts, spans.offsets),
        "repeat_chars": texts.segment_sums(word_lengths * is_repeated, words.offsets),
        "longest_repeat": texts.segment_maxima(repeat_lengths, words.offsets),
        "repeated_spans": texts.struct_lists(
            spans.offsets,
            start=spans.starts - doc_word_offsets,
            end=spans.ends - doc_word_offsets,
        ),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _repeats_per_text(
    codes: np.ndarray, n_codes: int, offsets: np.ndarray, min_length: int
) -> np.ndarray:
    """Run :func:`longest_repeats` on a batch of texts, each with its own alphabet and sentinel."""
    padded_offsets = offsets + np.arange(len(offsets))
    symbols = np.insert(codes, offsets[1:], n_codes) + texts.parent_indices(
        padded_offsets
    ) * (n_codes + 1)
    return np.delete(longest_repeats(symbols, min_length), padded_offsets[1:] - 1)


def _repeat_coverage_mask(repeat_lengths: np.ndarray) -> np.ndarray:
    """Return a mask of the positions covered by a repeat.

    A repeat shorter than the one at the previous position is contained in it and can be skipped.
    """
    starts = np.flatnonzero(
        (repeat_lengths > 0) & (np.diff(repeat_lengths, prepend=0) >= 0)
    )
    repeat_ends = np.zeros(len(repeat_lengths), np.int64)
    repeat_ends[starts] = starts + repeat_lengths[starts]
    return np.maximum.accumulate(repeat_ends) > np.arange(len(repeat_lengths))


def _count_duplicate_lines(block: Ragged, words: Spans) -> np.ndarray:
    lines = texts.line_spans(block)
    codes, _ = lines.dictionary(block.values)
    has_words = np.searchsorted(words.starts, lines.ends) > np.searchsorted(
        words.starts, lines.starts
    )
    keys = np.sort((texts.parent_indices(lines.offsets) << 32 | codes)[has_words])
    return np.bincount(
        keys[1:][keys[1:] == keys[:-1]] >> 32, minlength=len(block.offsets) - 1
    )
