"""Byte-level BPE using dynamic programming over prefixes.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is the encoding
of its own bytes (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). Each byte
prefix therefore has exactly one valid last token: the one compatible with the last token of the
preceding prefix. Backtracking through the table of last tokens yields the ids. The table remains
valid when text is appended, and an edit only recomputes it from that position to the end of the
word.

Ids match ``tiktoken`` without special tokens and are stored as little-endian unsigned 32-bit
integers. Each row is encoded independently and in full, regardless of its id. Null texts and null
ids are treated as empty. Runtime is linear in the number of bytes, even for arbitrarily long words.
"""

import base64
from collections.abc import Callable
from functools import lru_cache
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lanewatch.llm.frames import select_id_and_text, map_blocks, cache_per_worker
from lanewatch.llm.texts import Ragged
from lanewatch.llm.tokenizing import (
    ID_DTYPE,
    TOKEN_BLOCK_BYTES,
    ChunkEncoder,
    pack_ids,
    find_safe_boundaries,
)

# Pre-tokenization pattern that byte-level vocabularies apply before merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_ENCODED_SCHEMA = "doc_id long, n_tokens long, ids binary"
_PAIR_CACHE_SIZE = 1 << 18


class PrefixEncoder:
    """Dynamic programming BPE encoder for a vocabulary that maps token bytes to ranks."""

    def __init__(self, ranks: dict[bytes, int]):
        self._ranks = ranks
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self._tokens = [
            tokens_by_rank.get(rank) for rank in range(max(tokens_by_rank) + 1)
        ]
        self._token_column = pa.array(self._tokens, pa.large_binary())
        self._endings = {
            token[start:] for token in ranks for start in range(len(token))
        }
        self._pattern = regex.compile(SPLIT_PATTERN)
        self._may_follow = lru_cache(_PAIR_CACHE_SIZE)(self._survive_merging)
        self.ids = ChunkEncoder(lambda chunks: list(map(self._ids_of_chunk, chunks)))
        self.tables = ChunkEncoder(
            lambda chunks: list(map(self._table_of_chunk, chunks))
        )

    def extend(self, piece: bytes, table: list[int]) -> list[int]:
        """Extend ``table`` in place with the last token of each remaining prefix of ``piece``."""
        for end in range(len(table) + 1, len(piece) + 1):
            min_start = end - 1
            while min_start and piece[min_start - 1 : end] in self._endings:
                min_start -= 1
            for start in range(min_start, end):
                token = self._ranks.get(piece[start:end])
                if token is not None and self._may_follow(
                    table[start - 1] if start else -1, token
                ):
                    table.append(token)
                    break
        return table

    def spell(self, ids: np.ndarray) -> Ragged:
        """Look up the token bytes for each id in ``ids``."""
        if ids.max(initial=0) < len(self._tokens):
            tokens = self._token_column.take(ids)
            if not tokens.null_count:
                return Ragged.of_bytes(tokens)
        raise ValueError("an id is not in the vocabulary")

    def decode(self, ids: Ragged) -> Ragged:
        """Decode each list of ``ids`` to bytes."""
        data, token_offsets = self.spell(ids.values)
        return Ragged(data, token_offsets[ids.offsets])

    def edit(
        self,
        ids: np.ndarray,
        table: np.ndarray,
        start: int | None,
        length: int,
        insertion: str,
    ) -> tuple[bytes, bytes]:
        """Replace ``length`` code points at ``start`` with ``insertion``; return ids and table."""
        data, token_offsets = self.spell(ids)
        old_bytes = data.tobytes()
        text = old_bytes.decode()
        start = len(text) if start is None else max(start, 0)
        edit_start, edit_end = (
            len(text[:pos].encode()) for pos in (start, start + max(length, 0))
        )
        bounds = find_safe_boundaries(Ragged(data, np.array([0, len(data)])))
        low = bounds[bounds < edit_start].max(initial=0)
        high = bounds[bounds >= edit_end + 2].min(initial=len(data))
        new_ids, new_table = self._renew(
            old_bytes[low:high].decode(),
            old_bytes[low:edit_start].decode()
            + insertion
            + old_bytes[edit_end:high].decode(),
            table[low:edit_start].tolist(),
        )
        token_start, token_end = np.searchsorted(token_offsets, [low, high])
        return _splice_ids(ids, token_start, token_end, new_ids), _splice_ids(
            table, low, high, new_table
        )

    def _renew(
        self, old_text: str, new_text: str, prefix_table: list[int]
    ) -> tuple[list[int], list[int]]:
        """Encode ``new_text``, reusing ``prefix_table`` for the prefix shared with ``old_text``."""
        old_ends = dict(
            pairwise(accumulate(map(len, self._pieces(old_text)), initial=0))
        )
        ids, table = [], []
        for piece in self._pieces(new_text):
            reusable_entries = prefix_table[len(table) : old_ends.get(len(table), 0)][
                : len(piece)
            ]
            piece_table = self.extend(piece, reusable_entries)
            ids += self._read_back(piece, piece_table)
            table += piece_table
        return ids, table

    def _pieces(self, text: str) -> list[bytes]:
        return [piece.encode() for piece in self._pattern.findall(text)]

    def _ids_of_chunk(self, chunk: str) -> bytes:
        ids = []
        for piece in self._pieces(chunk):
            ids += self._read_back(piece, self.extend(piece, []))
        return pack_ids(ids)

    def _table_of_chunk(self, chunk: str) -> bytes:
        return b"".join(
            pack_ids(self.extend(piece, [])) for piece in self._pieces(chunk)
        )

    def _read_back(self, piece: bytes, table: list[int]) -> list[int]:
        """Backtrack through ``table`` to recover the ids of ``piece``.

        A piece that is in the vocabulary stays a single token, even if no merges produce it.
        """
        if piece in self._ranks:
            return [self._ranks[piece]]
        ids, end = [], len(piece)
        while end:
            ids.append(table[end - 1])
            end -= len(self._tokens[ids[-1]])
        return ids[::-1]

    def _survive_merging(self, prev_token: int, token: int) -> bool:
        """Return whether BPE on the concatenated bytes of two tokens reproduces those tokens.

        ``prev_token`` is -1 when there is no preceding token.
        """
        expected = [self._tokens[rank] for rank in (prev_token, token) if rank >= 0]
        parts = [bytes([byte]) for byte in b"".join(expected)]
        no_merge_rank = len(self._tokens)
        while True:
            pair_ranks = [
                self._ranks.get(left + right, no_merge_rank)
                for left, right in pairwise(parts)
            ]
            if min(pair_ranks, default=no_merge_rank) == no_merge_rank:
                return parts == expected
            merge_index = pair_ranks.index(min(pair_ranks))
            parts[merge_index] += parts.pop(merge_index + 1)


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a ``.tiktoken`` file, which has one Base64-encoded token and its rank per line."""
    entries = (
        line.split() for line in Path(path).read_bytes().splitlines() if line.strip()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(f"{path} lacks a token for some byte")
    return ranks


def encode(
    docs: DataFrame, ranks_path: str, editable: bool = False, round_trip: bool = False
) -> DataFrame:
    """Encode every row to ``doc_id, n_tokens, ids`` without a shuffle.

    ``editable`` adds ``last_tokens``, the table required by :func:`edit`, with one id per byte.
    ``round_trip`` adds the ``decoded`` column of :func:`decode`, computed in the same task.
    """
    get_encoder = _broadcast_encoder(docs.sparkSession, ranks_path)

    def encode_batch(batch: pa.RecordBatch) -> dict:
        ids = get_encoder().ids.encode(batch["text"])
        columns = {
            "doc_id": batch["doc_id"],
            "n_tokens": ids.sizes(),
            "ids": ids.to_binary(),
        }
        if editable:
            columns["last_tokens"] = (
                get_encoder().tables.encode(batch["text"]).to_binary()
            )
        if round_trip:
            columns["decoded"] = get_encoder().decode(ids).to_binary()
        return columns

    schema = (
        _ENCODED_SCHEMA
        + ", last_tokens binary" * editable
        + ", decoded binary" * round_trip
    )
    return map_blocks(
        select_id_and_text(docs), encode_batch, schema, max_bytes=TOKEN_BLOCK_BYTES
    )


def decode(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Decode ``doc_id, ids`` rows to ``doc_id, decoded``. Out-of-vocabulary ids raise an error.

    ``decoded`` is binary because ids sliced from a longer text may not decode to valid UTF-8.
    """
    get_encoder = _broadcast_encoder(encoded.sparkSession, ranks_path)

    def decode_batch(batch: pa.RecordBatch) -> dict:
        data = get_encoder().decode(Ragged.of_bytes(batch["ids"], ID_DTYPE))
        return {"doc_id": batch["doc_id"], "decoded": data.to_binary()}

    input_df = encoded.select(col("doc_id").cast("long"), "ids")
    return map_blocks(
        input_df, decode_batch, "doc_id long, decoded binary", sized_by="ids"
    )


def edit(edits: DataFrame, ranks_path: str) -> DataFrame:
    """Apply one edit to each editable encoding, re-encoding only the affected words.

    Each row holds ``doc_id, ids, last_tokens`` and an edit that replaces ``length`` code points at
    ``start`` with ``insertion``. A null ``start`` appends, a null ``length`` deletes nothing, and
    a null ``insertion`` inserts nothing. Out-of-range positions are clamped to the text bounds.
    The result can be edited again.
    """
    get_encoder = _broadcast_encoder(edits.sparkSession, ranks_path)

    def edit_batch(batch: pa.RecordBatch) -> dict:
        ids, tables = (
            Ragged.of_bytes(batch[name], ID_DTYPE) for name in ("ids", "last_tokens")
        )
        changes = zip(
            *(batch[name].to_pylist() for name in ("start", "length", "insertion"))
        )
        new_ids, new_tables = zip(
            *(
                get_encoder().edit(
                    ids.row(row), tables.row(row), start, length or 0, insertion or ""
                )
                for row, (start, length, insertion) in enumerate(changes)
            )
        )
        return {
            "doc_id": batch["doc_id"],
            "n_tokens": [len(data) // ids.values.itemsize for data in new_ids],
            "ids": new_ids,
            "last_tokens": new_tables,
        }

    input_df = edits.select(
        col("doc_id").cast("long"), "ids", "last_tokens", "start", "length", "insertion"
    )
    return map_blocks(
        input_df,
        edit_batch,
        f"{_ENCODED_SCHEMA}, last_tokens binary",
        sized_by="last_tokens",
    )


def _broadcast_encoder(
    spark: SparkSession, ranks_path: str
) -> Callable[[], PrefixEncoder]:
    ranks = read_ranks(ranks_path)
    return cache_per_worker(spark, lambda: PrefixEncoder(ranks))


def _splice_ids(
    values: np.ndarray, start: int, end: int, replacement: list[int]
) -> bytes:
    return values[:start].tobytes() + pack_ids(replacement) + values[end:].tobytes()
