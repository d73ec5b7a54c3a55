"""Tokenize blocks of texts, encoding each distinct word only once.

Tokenizers that pre-tokenize text into words never merge across certain boundaries. Texts are split
into chunks at those boundaries, each distinct chunk is encoded or read from a cache, and the ids
are reassembled with Arrow. The result is identical to encoding the whole text.
"""

import os
from collections.abc import Callable, Iterable, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from lanewatch.llm.frames import cache_per_worker
from lanewatch.llm.texts import (
    Ragged,
    is_in,
    is_ascii_letter,
    is_space,
    sizes_to_offsets,
)

# Ids are stored and returned as little-endian unsigned 32-bit integers.
ID_DTYPE = "<u4"
# Larger blocks contain more repeated words, which saves cache lookups.
TOKEN_BLOCK_BYTES = 4 << 20

_MAX_CACHED_CHUNK_BYTES = 48
_WORDS_PER_CALL = 200
_WORD_TERMINATORS = b".,;:!?#$%&*"
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_MULTIBYTE_SPACE_BYTES = b"\xc2\x9a\x80\x81"
_PROBE_TEXT = "It's  a probe,\n\n\tof 1234 words... Déjà vu!    The end. "


def resolve_vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"pass the folder that holds {name}, or set TOKENIZER_DIR")
    return str(Path(directory) / name)


def find_safe_boundaries(texts: Ragged) -> np.ndarray:
    """Return the byte offsets that no token can span.

    These are text boundaries, the start of whitespace, and punctuation that ends a word. Each is
    determined by the two bytes before it and the byte after it.
    """
    data = texts.values
    space_mask = is_space(data)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = space_mask[1:] & ~space_mask[:-1]
    is_boundary[2:-1] &= ~(
        is_in(data[:-2], _MULTIBYTE_SPACE_BYTES) & (data[1:-1] >= 0x80)
    )
    is_boundary[1:-1] |= is_ascii_letter(data[:-1]) & is_in(data[1:], _WORD_TERMINATORS)
    is_boundary[texts.offsets] = True
    return np.flatnonzero(is_boundary)


def pack_ids(ids: Sequence[int]) -> bytes:
    """Serialize ``ids`` to bytes using :data:`ID_DTYPE`."""
    return np.array(ids, ID_DTYPE).tobytes()


class ChunkEncoder:
    """Encodes texts in chunks split at safe boundaries, caching up to ``capacity`` chunks.

    ``encode_chunks`` takes distinct chunks and returns the ids of each in :func:`pack_ids` format.
    """

    def __init__(
        self, encode_chunks: Callable[[list[str]], list[bytes]], capacity: int = 690_000
    ):
        self._encode_chunks = encode_chunks
        self._capacity = capacity
        self._cache: dict[bytes, bytes] = {}

    def encode(self, column: pa.Array, end_id: int | None = None) -> Ragged:
        """Return the token ids of each text in ``column``, followed by ``end_id`` if given."""
        texts = Ragged.of_bytes(column)
        boundaries = find_safe_boundaries(texts)
        chunks = Ragged(texts.values, boundaries).to_binary().dictionary_encode()
        encoded = self._look_up(chunks.dictionary.to_numpy(zero_copy_only=False))
        ids, chunk_offsets = Ragged.of_bytes(encoded.take(chunks.indices), ID_DTYPE)
        offsets = chunk_offsets[np.searchsorted(boundaries, texts.offsets)]
        if end_id is None:
            return Ragged(ids, offsets)
        return Ragged(
            np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))
        )

    def _look_up(self, chunks: np.ndarray) -> pa.Array:
        chunk_ids = np.fromiter(map(self._cache.get, chunks), object, len(chunks))
        cache_misses = np.flatnonzero(np.equal(chunk_ids, None))
        new_ids = self._encode_chunks(
            [chunk.decode(errors="replace") for chunk in chunks[cache_misses]]
        )
        chunk_ids[cache_misses] = np.fromiter(new_ids, object, len(new_ids))
        self._remember(chunks[cache_misses], new_ids)
        return pa.array(chunk_ids, pa.large_binary())

    def _remember(self, chunks: np.ndarray, ids: list[bytes]) -> None:
        """Cache encoded chunks. Eviction is LIFO because frequent words tend to be cached early."""
        entries = [
            entry
            for entry in zip(chunks, ids)
            if len(entry[0]) <= _MAX_CACHED_CHUNK_BYTES
        ]
        del entries[self._capacity // 2 :]
        for _ in range(len(self._cache) + len(entries) - self._capacity):
            self._cache.popitem()
        self._cache.update(entries)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Callable[[], ChunkEncoder]:
    """Distribute the ``tokenizers`` file at ``path`` on the submitting machine to the workers.

    Raises ``ValueError`` if the tokenizer merges across words, pads or truncates.
    """
    tokenizer_json = Path(path).read_text(encoding="utf-8")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    expected_ids = tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
    chunked_ids = (
        _build_chunk_encoder(tokenizer).encode(pa.array([_PROBE_TEXT])).values.tolist()
    )
    if tokenizer.truncation or tokenizer.padding or chunked_ids != expected_ids:
        raise ValueError(f"{path} must encode whole texts, and each word by itself")
    return cache_per_worker(
        spark, lambda: _build_chunk_encoder(Tokenizer.from_str(tokenizer_json))
    )


def _build_chunk_encoder(tokenizer: Tokenizer) -> ChunkEncoder:
    def encode_chunks(chunks: list[str]) -> list[bytes]:
        words = [chunk for chunk in chunks if chunk[0] == " " and chunk[1:].isalpha()]
        ids_by_word: dict[str, bytes] = {}
        for start in range(0, len(words), _WORDS_PER_CALL):
            ids_by_word.update(
                _encode_word_batch(tokenizer, words[start : start + _WORDS_PER_CALL])
            )
        return [
            ids_by_word.get(chunk)
            or pack_ids(tokenizer.encode(chunk, add_special_tokens=False).ids)
            for chunk in chunks
        ]

    return ChunkEncoder(encode_chunks)


def _encode_word_batch(
    tokenizer: Tokenizer, words: list[str]
) -> Iterable[tuple[str, bytes]]:
    """Encode ``words`` in one tokenizer call and return ``(word, packed ids)`` pairs.

    The result is empty if the tokenizer splits the input into a different number of words.
    """
    encoding = tokenizer.encode("".join(words), add_special_tokens=False)
    tokens_per_word = np.bincount(np.array(encoding.word_ids, np.int64))
    if len(tokens_per_word) != len(words):
        return ()
    ids = pack_ids(encoding.ids)
    byte_offsets = (
        sizes_to_offsets(tokens_per_word) * np.dtype(ID_DTYPE).itemsize
    ).tolist()
    return zip(words, [ids[start:end] for start, end in pairwise(byte_offsets)])
