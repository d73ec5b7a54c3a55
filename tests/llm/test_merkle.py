"""Tests for Merkle tree hashes against a reference implementation, and for locating edits."""

from itertools import pairwise

import pytest
from pyspark.sql.functions import col

from lanewatch.llm import merkle
from tests.llm.corpus import EDGE_CASE_TEXTS, make_sentence, sha256, table, sort_rows

PARAGRAPHS = [make_sentence(seed, 10) for seed in range(200)]


def reference_paragraph_hash(line):
    is_terminator = [char in ".!?。" for char in line]
    starts = [
        i
        for i in range(len(line))
        if i == 0 or (is_terminator[i - 1] and not is_terminator[i])
    ]
    sentences = [line[start:end] for start, end in pairwise([*starts, len(line)])]
    hashes = "".join(sha256(f"sentence:{text}".encode()) for text in sentences)
    return sha256(f"paragraph:{hashes}".encode())


def reference_root_hash(text):
    section_hashes = []
    paragraph_hashes = ""
    lines = (text or "").split("\n")
    for line_number, line in enumerate(lines, 1):
        paragraph_hashes += reference_paragraph_hash(line)
        if not line or paragraph_hashes[-1] in "08" or line_number == len(lines):
            section_hashes.append(sha256(f"section:{paragraph_hashes}".encode()))
            paragraph_hashes = ""
    return sha256(f"root:{''.join(section_hashes)}".encode())


def trees(spark, rows):
    return merkle.compute_fingerprints(
        table(spark, [(doc_id, "\n".join(lines)) for doc_id, lines in rows])
    )


def test_root_hashes_match_reference_for_edge_case_long_and_duplicate_rows(spark):
    long_texts = [
        separator.join(PARAGRAPHS * 200) for separator in ("\n", ". ", " 😀 ")
    ]
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *long_texts, "...a?! b。c."]),
        (None, "one"),
        (5, "one"),
    ]
    actual = merkle.compute_fingerprints(table(spark, rows)).select(
        "doc_id", "tree.root"
    )
    assert sort_rows(actual) == sort_rows(
        (doc_id, reference_root_hash(text)) for doc_id, text in rows
    )


def test_similarity_is_fraction_of_text_in_shared_sentences(spark):
    cases = [
        (None, "", 1.0),
        ("a\nb", "a\nb", 1.0),
        ("abc", "abd", 0.0),
        ("", "abc", 0.0),
        ("123456789\nabc", "123456789\nuvwxyz", 20 / (14 + 17 + 2)),
        ("abc\ndef", "def\nabc\nabc", 16 / 18),
        ("The same. Old", "The same. Newer", 20 / (15 + 17 + 2)),
    ]
    pairs_df = spark.createDataFrame(cases, "one string, other string, wanted double")
    similarity = merkle.tree_similarity(
        merkle.build_tree(col("one")), merkle.build_tree(col("other"))
    )
    for expected, actual in pairs_df.select("wanted", similarity).collect():
        assert actual == pytest.approx(expected)


def test_locates_edits_without_flagging_unchanged_sections(spark):
    changed = [*PARAGRAPHS[:50], "changed", *PARAGRAPHS[51:]]
    inserted = ["new", *PARAGRAPHS[:120], *PARAGRAPHS[121:]]
    before_df = trees(spark, [(doc_id, PARAGRAPHS) for doc_id in (1, 2, 2, 3, 4, None)])
    after_rows = [
        (1, PARAGRAPHS),
        (2, changed),
        (3, inserted),
        (4, [*PARAGRAPHS, PARAGRAPHS[0]]),
    ]
    actual = merkle.locate_edits(
        before_df, trees(spark, [*after_rows, (5, ["only here"])])
    ).collect()
    assert sort_rows(
        (r.doc_id, r.side, r.paragraph) for r in actual if r.paragraph is not None
    ) == [
        (2, "after", 50),
        (2, "before", 50),
        (3, "after", 0),
        (3, "before", 120),
        (4, "after", 200),
        (5, "after", 0),
    ]
    assert len(actual) <= 12


def test_reordered_paragraphs_are_reported_at_section_level(spark):
    before_df = trees(spark, [(1, PARAGRAPHS)])
    after_df = trees(spark, [(1, PARAGRAPHS[::-1])])
    assert sort_rows(
        merkle.locate_edits(before_df, after_df).select("paragraph").distinct()
    ) == [(None,)]


def test_edit_within_paragraph_is_reported_at_sentence_level(spark):
    before_df = trees(spark, [(1, ["Title", "One. Two. Three. Four."])])
    after_df = trees(spark, [(1, ["Title", "One. Second. Three. Four. Five."])])
    actual = merkle.locate_edits(before_df, after_df).select(
        "side", "paragraph", "sentences"
    )
    assert sort_rows(actual) == [("after", 1, [1, 4]), ("before", 1, [1])]


def test_reordered_sections_are_reported_at_document_level(spark):
    before_df = trees(spark, [(1, ["a", "", "b", ""]), (2, ["a", "", "b", ""])])
    after_df = trees(spark, [(1, ["b", "", "a", ""]), (2, ["a", "", "b", ""])])
    actual = merkle.locate_edits(before_df, after_df).select(
        "doc_id", "side", "section", "paragraph"
    )
    assert sort_rows(actual) == [(1, "after", None, None), (1, "before", None, None)]


def test_handles_empty_input(spark):
    assert merkle.locate_edits(trees(spark, []), trees(spark, [])).collect() == []
