"""Tests for the corpus jobs CLI."""

import pytest

from lanewatch.llm import merkle, queries
from lanewatch.llm.cli import JOBS, main
from lanewatch.llm.sharding import SlotMap
from lanewatch.sources.commits import read_published


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_words = capsys.readouterr().out.split()
    assert all(job.__name__ in help_words for job in JOBS)


def test_saved_fingerprints_detect_edited_document(spark, recorded, tmp_path, capsys):
    main(
        ["document_fingerprints", recorded, "--save", str(tmp_path), "--rows", "1"],
        spark,
    )
    assert "tree" in capsys.readouterr().out
    docs_df = queries.read_documents(spark, recorded)
    edited_df = docs_df.selectExpr(
        "doc_id", "if(doc_id = 7, text || ' More.', text) AS text"
    )
    actual = merkle.locate_edits(
        read_published(spark, str(tmp_path)), merkle.compute_fingerprints(edited_df)
    )
    assert {row.doc_id for row in actual.collect()} == {7}


def test_job_parameters_are_exposed_as_cli_options(spark, recorded, tmp_path):
    main(
        ["balanced_shards", recorded, "--shards", "3", "--output", str(tmp_path)], spark
    )
    assert {row.shard for row in SlotMap(spark, str(tmp_path)).read().collect()} == {
        0,
        1,
        2,
    }
