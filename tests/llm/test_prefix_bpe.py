"""Tests for the dynamic-programming prefix BPE encoder against tiktoken, including after edits."""

import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql.functions import lit

from lanewatch.llm import prefix_bpe, queries
from lanewatch.llm.prefix_bpe import SPLIT_PATTERN, PrefixEncoder
from lanewatch.llm.tokenizing import pack_ids, resolve_vocabulary_path
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_TEXT_STRATEGY,
    EDGE_CASE_TEXTS,
    sha256,
    table,
    sort_rows,
)


def build_tiktoken_encoding(ranks):
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def path():
    return resolve_vocabulary_path(queries.BYTE_LEVEL_RANKS)


@pytest.fixture(scope="module")
def library(path):
    return build_tiktoken_encoding(prefix_bpe.read_ranks(path))


@pytest.fixture(scope="module")
def encoder(path):
    return PrefixEncoder(prefix_bpe.read_ranks(path))


@settings(deadline=None, max_examples=300)
@given(st.lists(EDGE_CASE_TEXT_STRATEGY, min_size=1, max_size=4))
def test_token_ids_match_tiktoken(encoder, library, texts):
    actual = encoder.ids.encode(pa.array(texts)).to_binary().to_pylist()
    assert actual == [pack_ids(library.encode_ordinary(text)) for text in texts]


def test_supports_ranks_not_in_merge_order():
    rng = random.Random(1)
    for _ in range(30):
        tokens = sorted(
            {bytes(rng.choices(b"ab", k=rng.randint(2, 5))) for _ in range(25)}
        )
        rng.shuffle(tokens)
        ranks = {
            t: rank
            for rank, t in enumerate([*(bytes([b]) for b in range(256)), *tokens])
        }
        text = " ".join("".join(rng.choices("ab", k=n)) for n in range(3, 40))
        actual = PrefixEncoder(ranks).ids.encode(pa.array([text])).values
        assert actual.tolist() == build_tiktoken_encoding(ranks).encode_ordinary(text)


@settings(deadline=None, max_examples=400)
@given(
    EDGE_CASE_TEXT_STRATEGY,
    st.none() | st.integers(-1, 40),
    st.integers(0, 5),
    EDGE_CASE_TEXT_STRATEGY,
)
def test_incremental_edit_matches_full_reencoding(
    encoder, library, text, start, length, insertion
):
    offset = len(text) if start is None else max(start, 0)
    edited = text[:offset] + insertion + text[offset + length :]
    ids, last_tokens = (
        e.encode(pa.array([text])).values for e in (encoder.ids, encoder.tables)
    )
    assert encoder.edit(ids, last_tokens, start, length, insertion) == (
        pack_ids(library.encode_ordinary(edited)),
        encoder.tables.encode(pa.array([edited])).values.tobytes(),
    )


def test_append_resumes_from_stored_prefix_table(encoder, monkeypatch):
    text = pa.array(["some words and " + "abc" * 500])
    ids = encoder.ids.encode(text).values
    last_tokens = encoder.tables.encode(text).values
    new_byte_counts = []
    original_extend = encoder.extend

    def spy_extend(piece, prefix_table):
        new_byte_counts.append(len(piece) - len(prefix_table))
        return original_extend(piece, prefix_table)

    monkeypatch.setattr(encoder, "extend", spy_extend)
    encoder.edit(ids, last_tokens, None, 0, "xyz")
    assert new_byte_counts == [3]


def test_recorded_documents_round_trip(spark, recorded, library):
    expected = [
        (doc_id, len(ids), sha256(pack_ids(ids)), sha256(text.encode()))
        for doc_id, text in corpus.read_recorded_rows(recorded)
        for ids in [library.encode_ordinary(text)]
    ]
    assert sort_rows(queries.byte_level_round_trip(spark, recorded)) == sort_rows(
        expected
    )


def test_encodes_edits_and_decodes_edge_case_long_and_duplicate_rows(
    spark, path, library
):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "ab" * 10_000, "word " * 50_000]),
        (None, "x"),
        (5, "one"),
    ]
    encoded_df = prefix_bpe.encode(table(spark, rows, 1), path, editable=True)
    edit_columns = {
        "start": lit(None).cast("int"),
        "length": lit(0),
        "insertion": lit("s more"),
    }
    edited_df = prefix_bpe.edit(encoded_df.withColumns(edit_columns), path).cache()
    expected = [(doc_id, f"{text or ''}s more") for doc_id, text in rows]
    assert sort_rows(edited_df.select("doc_id", "ids")) == sort_rows(
        (doc_id, pack_ids(library.encode_ordinary(text))) for doc_id, text in expected
    )
    decoded_df = prefix_bpe.decode(edited_df, path)
    assert sort_rows(decoded_df) == sort_rows(
        (doc_id, text.encode()) for doc_id, text in expected
    )
    edited_df.unpersist()


def test_decode_raises_on_unknown_token_id(spark, path):
    df = spark.range(1).select("id", lit(pack_ids([99_999]))).toDF("doc_id", "ids")
    with pytest.raises(PythonException, match="not in the vocabulary"):
        prefix_bpe.decode(df, path).collect()


def test_handles_empty_input_and_empty_token_ids(spark, path, encoder):
    assert prefix_bpe.encode(table(spark, []), path).collect() == []
    assert encoder.spell(np.zeros(0, np.uint32)).values.size == 0
