"""Tests for passage deduplication against brute-force paragraph and sliding-window comparison."""

import random
import re
from collections import defaultdict
from itertools import groupby

import pytest

from lanewatch.llm import passage_dedup, queries
from lanewatch.llm.passage_dedup import PassageDedupConfig
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_words,
    replace_words,
    make_sentence,
    table,
    sort_rows,
)
from tests.support import settings


def reference_passage_dedup(rows, min_words=50):
    """Yield ``(doc_id, text)`` with repeated passages removed, keeping the first occurrence.

    Removes long runs of near-duplicate paragraphs and all exact-duplicate word windows.
    """
    texts = dict(
        sorted((doc_id, text or "") for doc_id, text in rows if doc_id is not None)
    )
    word_char = r"[^\x20\x09-\x0D]"
    paragraph_re = re.compile(rf"{word_char}([^\n]*{word_char})?")
    shingles = {}
    triples_by_context = defaultdict(dict)
    for doc_id, text in texts.items():
        lines = list(paragraph_re.finditer(text))
        shingles |= {
            (doc_id, line.start()): corpus.make_shingles(line[0], 5) for line in lines
        }
        for head, middle, tail in zip(lines, lines[1:], lines[2:]):
            word_counts = [
                len(corpus.split_words(line[0])) for line in (head, middle, tail)
            ]
            if max(word_counts) < min_words <= sum(word_counts):
                candidates = triples_by_context[
                    shingles[doc_id, head.start()], shingles[doc_id, tail.start()]
                ]
                triple = text[head.start() : tail.end()]
                candidates[doc_id, middle.start()] = corpus.make_shingles(triple, 5)
    groupings = map(corpus.similar_groups, [shingles, *triples_by_context.values()])
    duplicates = {
        key for labels in groupings for key, root in labels.items() if key != root
    }
    removal_masks = {doc_id: bytearray(len(text)) for doc_id, text in texts.items()}
    for doc_id, text in texts.items():
        runs = groupby(
            paragraph_re.finditer(text),
            lambda line: (doc_id, line.start()) in duplicates,
        )
        for run in (list(lines) for is_duplicate, lines in runs if is_duplicate):
            start, end = run[0].start(), run[-1].end()
            if len(corpus.split_words(text[start:end])) >= min_words:
                removal_masks[doc_id][start:end] = b"x" * (end - start)
    seen = set()
    for doc_id, text in texts.items():
        spans = [match.span() for match in re.finditer(f"{word_char}+", text)]
        words = corpus.split_words(corpus.lower_ascii(text))
        for i, ((start, _), (_, end)) in enumerate(zip(spans, spans[min_words - 1 :])):
            if (window := " ".join(words[i : i + min_words])) in seen:
                removal_masks[doc_id][start:end] = b"x" * (end - start)
            seen.add(window)
    for doc_id, text in rows:
        for span in reversed(list(re.finditer(b"x+", removal_masks.get(doc_id, b"")))):
            head, tail = text[: span.start()], text[span.end() :]
            text = head + (tail.removeprefix("\n") if head[-1:] in ("", "\n") else tail)
        yield doc_id, text


def test_lsh_bands_are_tuned_to_target_recall():
    search = PassageDedupConfig().search()
    assert (search.bands, search.labels_per_band) == (18, 5)
    with pytest.raises(ValueError, match="recall"):
        PassageDedupConfig(max_labels=3).search()


def test_recorded_documents_match_reference(spark, recorded):
    actual = queries.repeated_passage_removal(spark, recorded).select("doc_id", "text")
    assert sort_rows(actual) == sort_rows(
        reference_passage_dedup(corpus.read_recorded_rows(recorded))
    )


def test_keeps_first_passage_and_removes_full_edited_embedded_and_multiline_copies(
    spark,
):
    words = make_words(1, 100)
    passage = " ".join(words)
    head = make_sentence(2, 70)
    tail = make_sentence(3, 70)
    rows = [
        (1, f"first\n{passage}"),
        (2, f"a\n{passage.upper().replace('É', 'é')}\nb"),
        (3, f"c\n{replace_words(words, [33, 66], 1)}\nd"),
        (4, f"{head} {' '.join(words[7:57])} {tail}"),
        (5, "e " + "\n".join(words[20:80]) + " f"),
        (6, f"{make_sentence(4, 70)} {' '.join(words[7:56])} {make_sentence(5, 70)}"),
    ]
    actual = {
        row.doc_id: row for row in passage_dedup.report(table(spark, rows)).collect()
    }
    expected = [rows[0][1], "a\nb", "c\nd", f"{head}  {tail}", "e  f", rows[5][1]]
    assert [actual[doc_id].text for doc_id, _ in rows] == expected
    assert [actual[doc_id].n_removed for doc_id, _ in rows] == [0, 1, 1, 1, 1, 0]
    for doc_id, text in rows:
        assert actual[doc_id].removed_bytes == len(text.encode()) - len(
            actual[doc_id].text.encode()
        )


@pytest.mark.parametrize("batch_rows", ["2", "10000"])
def test_fully_removes_duplicate_passage_with_mixed_paragraph_lengths(
    spark, batch_rows
):
    passage = "\n".join(
        [make_sentence(1, 40), make_sentence(2, 60), make_sentence(3, 40)]
    )
    edited = replace_words(make_words(2, 60), [30], 1)
    head = make_sentence(4, 70)
    tail = make_sentence(5, 70)
    texts = [passage, passage, f"a\n{passage}\nb", edited, f"{head} {edited} {tail}"]
    rows = list(enumerate(texts))
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows}):
        actual = sorted(passage_dedup.report(table(spark, rows)).collect())
    assert [row.text for row in actual] == [passage, "", "a\nb", "", f"{head}  {tail}"]
    assert [row.n_removed for row in actual] == [0, 1, 1, 1, 1]
    assert [(row.doc_id, row.text) for row in actual] == list(
        reference_passage_dedup(rows)
    )


def test_removes_edited_runs_of_short_paragraphs_but_keeps_isolated_and_new_paragraphs(
    spark,
):
    first, second, third = (make_sentence(seed, 30) for seed in (1, 2, 3))
    passage = f"{first}\n{second}\n{third}"
    edited_texts = [
        f"a\n{first}\n{replace_words(make_words(2, 30), [15], 1)}\n{third}\nb",
        "\n\n".join(
            replace_words(make_words(seed, 30), [0], seed) for seed in (1, 2, 3)
        ),
    ]
    retained_texts = [f"c\n{second}\nd", f"{first}\n{make_sentence(4, 30)}\n{third}"]
    retained_texts += [
        "\n".join(
            make_sentence(("own", n), size) for n, size in enumerate([1, 49, 49] * 4)
        )
    ]
    rows = list(enumerate([passage, *edited_texts, *retained_texts]))
    actual = sorted(passage_dedup.report(table(spark, rows)).collect())
    assert [row.text for row in actual] == [passage, "a\nb", "", *retained_texts]
    assert [(row.doc_id, row.text) for row in actual] == list(
        reference_passage_dedup(rows)
    )


def test_handles_edge_case_long_and_duplicate_rows_with_small_buckets(spark):
    rng = random.Random(1)
    passages = [
        replace_words(make_words(n % 3, 60), rng.sample(range(60), n % 4), n)
        for n in range(60)
    ]
    passages += [make_sentence(("short", n), n) for n in range(5, 16)]
    mixed_texts = [
        rng.choice(" \n\n").join(rng.choices(passages, k=3)) for _ in range(70)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *mixed_texts,
        make_sentence(9, 40_000),
        f"{passages[0]}\n" * 500,
        "tick tock " * 200,
    ]
    rows = [
        *enumerate(texts),
        *[(-1, make_sentence(10, 30))] * 2,
        (20, texts[20]),
        (None, passages[0]),
    ]
    deduped_df = passage_dedup.drop_repeated_passages(
        table(spark, rows), PassageDedupConfig(11, bucket_size=3)
    )
    assert sort_rows(deduped_df.select("doc_id", "text")) == sort_rows(
        reference_passage_dedup(rows, 11)
    )
    corpus.assert_extra_columns_preserved(deduped_df)


def test_handles_empty_input(spark):
    assert passage_dedup.report(table(spark, [])).collect() == []
