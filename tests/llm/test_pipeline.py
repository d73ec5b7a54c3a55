"""Tests for the corpus pipeline stages on synthetic documents."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from tokenizers import Tokenizer

import corpus_pipeline
from lanewatch.llm.queries import PACKING_VOCABULARY
from lanewatch.llm.tokenizing import ID_DTYPE, resolve_vocabulary_path
from tests.llm.corpus import make_words, replace_words, make_sentence

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "kept": pa.string(),
        "n_chars": pa.int64(),
    }
)


def write_data_dir(path, rows):
    records = [
        {"doc_id": doc_id, "text": text, "n_chars": len(text or "")}
        for doc_id, text in rows
    ]
    pq.write_table(pa.Table.from_pylist(records, SCHEMA), path / "documents.parquet")
    return str(path)


def test_applies_every_stage_and_preserves_clean_texts(spark, tmp_path, monkeypatch):
    clean_texts = {doc_id: make_sentence(doc_id, 300) for doc_id in range(12)}
    passage = " ".join(make_words(0, 300)[100:170])
    unique_text = make_sentence("own", 80)
    rows = [(doc_id, f"Subscribe now\n{text}") for doc_id, text in clean_texts.items()]
    rows += [
        (20, None),
        (21, ""),
        (22, "too short"),
        (23, "spam and eggs " * 50),
        rows[3],
    ]
    rows += [
        (30, clean_texts[1]),
        (31, replace_words(make_words(2, 300), [150], 1)),
        (40, f"{unique_text} {passage}"),
    ]
    rows += [(doc_id, make_sentence("boilerplate", 30)) for doc_id in range(50, 60)]
    stage_outputs = []
    original_store = corpus_pipeline.store

    def spy_store(df, folder):
        stored_df = original_store(df, folder)
        stage_outputs.append(stored_df.toArrow())
        return stored_df

    monkeypatch.setattr(corpus_pipeline, "store", spy_store)
    sequences = sorted(
        corpus_pipeline.run(spark, write_data_dir(tmp_path, rows)).collect()
    )
    assert [table.num_rows for table in stage_outputs[:4]] == [26, 16, 13, 13]
    for table in stage_outputs[:4]:
        assert table.schema == SCHEMA
        assert all(row["n_chars"] == len(row["text"]) for row in table.to_pylist())
    tokenizer = Tokenizer.from_file(resolve_vocabulary_path(PACKING_VOCABULARY))
    for doc_id, text in (clean_texts | {40: f"{unique_text} "}).items():
        ids = np.frombuffer(
            b"".join(row.ids for row in sequences if row.doc_id == doc_id), ID_DTYPE
        )
        assert (tokenizer.decode(ids[:-1].tolist()), ids[-1]) == (text, 1)


def test_output_is_empty_when_all_documents_are_filtered_out(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_data_dir(tmp_path, [(None, None)])).collect()
        == []
    )
