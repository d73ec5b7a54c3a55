"""Tests for line deduplication against reference counts, and for the incremental line index."""

import random
from collections import Counter

import duckdb
import pytest

from lanewatch.llm import line_dedup, queries
from lanewatch.llm.line_dedup import LineIndex, hash_lines
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_TEXTS, table, sort_rows


def reference_line_dedup(rows, min_docs):
    def normalize(line):
        return corpus.lower_ascii(line.strip(" \t\n\x0b\x0c\r"))

    distinct_docs = {row for row in rows if row[0] is not None}
    counts = Counter(
        k
        for _, text in distinct_docs
        for k in set(map(normalize, (text or "").split("\n")))
        if k
    )
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept_lines = [
            line
            for line in lines
            if doc_id is None or counts[normalize(line)] < min_docs
        ]
        yield doc_id, len(lines), len(lines) - len(kept_lines), text and "\n".join(
            kept_lines
        )


def mixed_rows():
    rng = random.Random(1)
    lines = ["Menu", " menu\r", "\tMENU\x0b", "É x", "é X", "É X", "", " ", "menu "]
    lines += [f"line {i}" for i in range(60)]
    texts = ["\n".join(rng.choices(lines, k=rng.randint(1, 8))) for _ in range(60)]
    return list(enumerate([*texts, *EDGE_CASE_TEXTS, "Menu\nmenu"]))


def test_recorded_documents_match_reference_sql(spark, recorded):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{recorded}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(queries.COMMON_LINE_REMOVAL_SQL).fetchall()
    assert sort_rows(queries.common_line_removal(spark, recorded)) == sort_rows(
        expected
    )


def test_handles_edge_case_long_and_duplicate_rows(spark):
    rows = [
        *mixed_rows(),
        *[(100, "only here\nMenu")] * 5,
        (100, "Menu\nother"),
        (None, "Menu"),
    ]
    rows.append((101, "Menu\nmine\n" * 40_000))
    docs_df = table(spark, rows)
    expected = list(reference_line_dedup(rows, 4))
    assert sort_rows(
        line_dedup.build_report(docs_df, min_docs=4, batches=2)
    ) == sort_rows(expected)
    deduped_df = line_dedup.drop_common_lines(docs_df, min_docs=4, batches=1)
    assert sort_rows(deduped_df.select("doc_id", "text")) == sort_rows(
        (r[0], r[3]) for r in expected
    )
    corpus.assert_extra_columns_preserved(deduped_df)


def test_index_compacts_by_level_across_reopens_and_replayed_batches(spark, tmp_path):
    rows = mixed_rows()
    for batch_id in (0, 1, 1, 2, 3, 4, 0):
        index = LineIndex(
            spark, str(tmp_path / "it's an index"), min_docs=4, fanout=2, buckets=2
        )
        index.add(hash_lines(table(spark, rows[batch_id::5], 1)), batch_id)
    assert [run[:3] for run in index.runs()] == [(2, 0, 3), (0, 4, 4)]
    cleaned_df = index.clean(table(spark, rows)).select("doc_id", "text")
    assert sort_rows(cleaned_df) == sort_rows(
        (r[0], r[3]) for r in reference_line_dedup(rows, 4)
    )
    assert (
        "Exchange"
        not in index.common_hashes()._jdf.queryExecution().executedPlan().toString()
    )
    with pytest.raises(ValueError, match="batch 5"):
        index.add(hash_lines(table(spark, rows)), 6)
    with pytest.raises(ValueError, match="up to 4"):
        LineIndex(spark, str(tmp_path / "it's an index"), min_docs=5)


def test_clean_before_add_drops_lines_seen_in_earlier_batches(spark, tmp_path):
    index = LineIndex(spark, str(tmp_path), min_docs=1, buckets=1)
    first_df = table(spark, [(1, "a\nb")])
    second_df = table(spark, [(2, "B\n\nc")])
    assert index.clean(first_df).first().text == "a\nb"
    index.add(hash_lines(first_df), 0)
    assert index.clean(second_df).first().text == "\nc"


def test_handles_empty_input(spark):
    assert line_dedup.build_report(table(spark, []), batches=1).collect() == []
