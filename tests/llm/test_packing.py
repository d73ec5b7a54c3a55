"""Tests for chunked tokenization and power-of-two packing against the tokenizers library."""

import zlib

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from lanewatch.llm import packing, queries, tokenizing
from lanewatch.llm.tokenizing import (
    pack_ids,
    broadcast_tokenizer,
    resolve_vocabulary_path,
)
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_TEXT_STRATEGY,
    EDGE_CASE_TEXTS,
    make_sentence,
    table,
    sort_rows,
)


@pytest.fixture(scope="module")
def path():
    return resolve_vocabulary_path(queries.PACKING_VOCABULARY)


@pytest.fixture(
    scope="module", params=[queries.PACKING_VOCABULARY, queries.ARCHIVE_VOCABULARY]
)
def both_ways(spark, request):
    vocabulary_path = resolve_vocabulary_path(request.param)
    return broadcast_tokenizer(spark, vocabulary_path)(), Tokenizer.from_file(
        vocabulary_path
    )


def reference_packing(rows, path, max_length):
    tokenizer = Tokenizer.from_file(path)
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        start = 0
        while start < len(ids):
            length = min(max_length, 1 << (len(ids) - start).bit_length() - 1)
            yield doc_id, start, length, len(ids), pack_ids(ids[start : start + length])
            start += length


@settings(deadline=None, max_examples=300)
@given(st.lists(EDGE_CASE_TEXT_STRATEGY | st.text(), min_size=1, max_size=4))
def test_chunked_encoding_matches_full_text_encoding(both_ways, texts):
    chunk_encoder, tokenizer = both_ways
    expected = [
        pack_ids(tokenizer.encode(text, add_special_tokens=False).ids) for text in texts
    ]
    assert chunk_encoder.encode(pa.array(texts)).to_binary().to_pylist() == expected


def test_full_cache_stays_bounded_and_correct():
    encoder = tokenizing.ChunkEncoder(
        lambda chunks: [pack_ids([len(c)]) for c in chunks], 10
    )
    for text in (make_sentence(seed, 30) for seed in (1, 2, 3, 1)):
        assert encoder.encode(pa.array([text])).values.sum() == len(text)
        assert len(encoder._cache) <= 10


def test_rejects_context_dependent_tokenizer(spark, path, tmp_path):
    tokenizer = Tokenizer.from_file(path)
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    tokenizer.save(str(tmp_path / "prefixing.json"))
    with pytest.raises(ValueError, match="each word by itself"):
        broadcast_tokenizer(spark, str(tmp_path / "prefixing.json"))


def test_recorded_documents_are_split_into_power_of_two_sequences(
    spark, recorded, path
):
    actual = queries.packed_sequences(spark, recorded).collect()
    expected = reference_packing(corpus.read_recorded_rows(recorded), path, 2048)
    assert sort_rows(
        (row.doc_id, row.start, row.length, row.doc_tokens, row.ids_crc32)
        for row in actual
    ) == sort_rows((*sequence[:4], zlib.crc32(sequence[4])) for sequence in expected)
    assert len({row.sequence_id for row in actual}) == len(actual)
    assert all(row.offset == 0 and row.length == 1 << row.bucket for row in actual)


def test_handles_edge_case_long_and_duplicate_rows_regardless_of_partitioning(
    spark, path
):
    texts = [*EDGE_CASE_TEXTS, " a" * 63, " a" * 64, make_sentence(1, 20_000)]
    rows = [*enumerate(texts), (None, "no id"), (5, "one")]
    actual = packing.pack(table(spark, rows), path, max_length=64).collect()
    assert sort_rows(row[:5] for row in actual) == sort_rows(
        reference_packing(rows, path, 64)
    )
    assert len({row.sequence_id for row in actual}) == len(actual)
    assert sort_rows(
        packing.pack(table(spark, rows, 1), path, max_length=64)
    ) == sort_rows(actual)


def test_handles_empty_input_and_rejects_non_power_of_two_length(spark, path):
    assert packing.pack(table(spark, []), path).collect() == []
    with pytest.raises(ValueError, match="power of two"):
        packing.pack(table(spark, []), path, max_length=1000)
