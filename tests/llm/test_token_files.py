"""Round-trip tests for the rANS codec and token files."""

import zlib

import numpy as np
import pytest
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from lanewatch.llm import queries, rans, token_files
from lanewatch.llm.tokenizing import ID_DTYPE, pack_ids, resolve_vocabulary_path
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_TEXTS, make_sentence, table, sort_rows
from tests.support import settings

BLOCK = rans.LANES * rans.MAX_STEPS
THREE_PARTITION_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
}


@pytest.fixture(scope="module")
def path():
    return resolve_vocabulary_path(queries.ARCHIVE_VOCABULARY)


def make_encoded_sample(count):
    ids = np.random.default_rng(count).zipf(1.3, count) % 70_000
    frequencies = rans.FrequencyTable(rans.scale_counts(np.bincount(ids)))
    return ids, frequencies, rans.encode(ids, frequencies)


def reference_tokenization(rows, vocabulary_path):
    tokenizer = Tokenizer.from_file(vocabulary_path)
    offset = 0
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is not None, row[0])):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        yield doc_id, offset, len(ids), pack_ids(ids)
        offset += len(ids)


@pytest.mark.parametrize(
    "count", [1, 2, 31, 33, BLOCK - 1, BLOCK, BLOCK + 1, 3 * BLOCK + 7]
)
def test_codec_round_trips_varying_lengths(count):
    ids, frequencies, stream = make_encoded_sample(count)
    assert np.array_equal(rans.decode(stream, frequencies), ids)


def test_encoded_size_is_close_to_entropy():
    ids, _, stream = make_encoded_sample(10 * BLOCK)
    entropy_bytes = -np.log2(np.bincount(ids)[ids] / len(ids)).sum() / 8
    assert len(stream) < 1.02 * entropy_bytes


def test_corruption_is_detected_and_isolated_to_one_block():
    ids, frequencies, stream = make_encoded_sample(4 * BLOCK)
    # Simulate corruption by flipping one bit in the last block.
    corrupted = stream[:-999] + bytes([stream[-999] ^ 4]) + stream[-998:]
    with pytest.raises(ValueError, match="checksum"):
        rans.decode(corrupted, frequencies)
    start, end = BLOCK + 5, 2 * BLOCK + 9
    assert np.array_equal(
        rans.decode(corrupted, frequencies, start, end), ids[start:end]
    )


def test_encode_rejects_id_without_frequency():
    frequencies = rans.FrequencyTable(rans.scale_counts(np.array([5, 0, 5])))
    for unknown_id in (1, 3):
        with pytest.raises(ValueError, match="no frequency"):
            rans.encode(np.array([0, unknown_id]), frequencies)


def test_recorded_documents_round_trip_in_order(spark, recorded, path):
    encoded = reference_tokenization(corpus.read_recorded_rows(recorded), path)
    expected = [(*row[:3], zlib.crc32(row[3])) for row in encoded]
    assert sort_rows(queries.token_archive(spark, recorded)) == sort_rows(expected)


def test_edge_case_long_and_duplicate_rows_round_trip_across_files(
    spark, path, tmp_path, monkeypatch
):
    monkeypatch.setattr(token_files, "TOKEN_BLOCK_BYTES", 500)
    texts = [
        *EDGE_CASE_TEXTS,
        make_sentence(1, 30_000),
        *(make_sentence(n, 40) for n in range(20)),
    ]
    rows = [
        *((7 - 3 * n, text) for n, text in enumerate(texts)),
        (None, "no id"),
        (-8, "one"),
    ]
    with settings(spark, THREE_PARTITION_SETTINGS):
        token_files.write_tokens(table(spark, rows), path, str(tmp_path))
    result_df = token_files.read_tokens(spark, str(tmp_path))
    assert sort_rows(result_df) == sort_rows(reference_tokenization(rows, path))
    assert spark.read.parquet(str(tmp_path / "index")).count() == 3


def test_read_range_spans_blocks_frames_and_files(spark, path, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "TOKEN_BLOCK_BYTES", 500)
    rows = [(n, make_sentence(n, 30_000 if n == 9 else 40)) for n in range(20)]
    with settings(spark, THREE_PARTITION_SETTINGS):
        token_files.write_tokens(table(spark, rows), path, str(tmp_path))
    ids = np.frombuffer(
        b"".join(row[3] for row in reference_tokenization(rows, path)), ID_DTYPE
    )
    count = len(ids)
    ranges = [
        (-5, 2 * count),
        (BLOCK, 2 * BLOCK),
        (count - 300, count - 1),
        (7, 7),
        (count, 2**40),
    ]
    for start, end in ranges:
        chunks = sorted(
            token_files.read_range(spark, str(tmp_path), start, end).collect()
        )
        assert (
            b"".join(chunk.ids for chunk in chunks)
            == ids[max(start, 0) : end].tobytes()
        )
        assert all(
            ids[chunk.start :].tobytes().startswith(chunk.ids) for chunk in chunks
        )


def test_writes_empty_table_and_refuses_to_overwrite_archive(spark, path, tmp_path):
    token_files.write_tokens(table(spark, []), path, str(tmp_path))
    assert token_files.read_tokens(spark, str(tmp_path)).collect() == []
    assert token_files.read_range(spark, str(tmp_path), 0, 10).collect() == []
    with pytest.raises(AnalysisException, match="already exists"):
        token_files.write_tokens(table(spark, []), path, str(tmp_path))
