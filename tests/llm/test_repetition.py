"""Tests for the suffix-array repetition filters against a brute-force n-gram reference."""

from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from lanewatch.llm import queries, repetition
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_sentence,
    table,
    sort_rows,
    split_words,
)

BASE = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)


def counted(doc_id, text):
    words = split_words(text)
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + n
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for n in range(8)
    }
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


@settings(deadline=None)
@given(st.lists(st.integers(0, 2), max_size=60), st.integers(1, 9))
def test_suffix_array_and_longest_repeats_match_brute_force(values, min_length):
    values = [*values, 9]

    def common_prefix_length(i, j):
        return next(n for n in range(len(values)) if values[i + n] != values[j + n])

    positions = range(len(values))
    longest = [
        max((common_prefix_length(p, q) for q in positions if q != p), default=0)
        for p in positions
    ]
    order, _ = repetition.suffix_array(np.array(values))
    assert order.tolist() == sorted(positions, key=lambda position: values[position:])
    actual = repetition.longest_repeats(np.array(values), min_length)
    assert actual.tolist() == [length * (length >= min_length) for length in longest]


def test_metrics_match_reference_on_recorded_documents(spark, recorded):
    result_df = queries.repetition_rules(spark, recorded)
    assert sort_rows(result_df.select(BASE)) == sort_rows(
        counted(*row) for row in corpus.read_recorded_rows(recorded)
    )
    assert result_df.filter("base_failed AND kept").isEmpty()


def test_metrics_match_reference_on_edge_case_long_and_duplicate_rows(spark):
    duplicate_text = make_sentence(1, 40)
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 300_000,
        "x" * 700_000,
        "same\n same\nsame\n \n \n",
        duplicate_text,
        duplicate_text,
    ]
    rows = [*enumerate(texts), (None, duplicate_text), (3, "another"), (3, "another")]
    result_df = repetition.report(table(spark, rows)).select(BASE)
    assert sort_rows(result_df) == sort_rows(counted(*row) for row in rows)


def test_rejects_documents_just_past_each_threshold(spark):
    def make_repeated_text(phrase, num_filler_words):
        return f"{phrase} {make_sentence('between', num_filler_words)} {phrase}"

    long_words = " ".join(word * 9 for word in corpus.make_words(2, 8))
    cases = {
        1: (make_sentence(1, 20), True),
        2: (make_sentence(1, 19), False),
        3: (make_repeated_text(" ".join("abcdefghijklmno"), 70), True),
        4: (make_repeated_text(" ".join("abcdefghijklmno"), 69), False),
        5: (make_repeated_text(make_sentence(3, 200), 2000), True),
        6: (make_repeated_text(make_sentence(3, 201), 2000), False),
        7: (make_repeated_text(long_words, 84), False),
    }
    docs_df = table(spark, [(doc_id, text) for doc_id, (text, _) in cases.items()])
    rows_by_id = {row.doc_id: row for row in repetition.report(docs_df).collect()}
    assert {key: row.kept for key, row in rows_by_id.items()} == {
        k: v[1] for k, v in cases.items()
    }
    assert [tuple(span) for span in rows_by_id[3].repeated_spans] == [
        (0, 15),
        (85, 100),
    ]
    filtered_df = repetition.drop_repetitive(docs_df)
    assert sort_rows(filtered_df.select("doc_id")) == [(1,), (3,), (5,)]
    corpus.assert_extra_columns_preserved(filtered_df)
    assert (
        filtered_df._jdf.queryExecution().executedPlan().toString().count("repetition(")
        == 1
    )


def test_handles_empty_table_and_null_or_empty_text(spark):
    assert repetition.report(table(spark, [])).collect() == []
    assert (
        repetition.drop_repetitive(table(spark, [(1, None), (2, "")])).collect() == []
    )
