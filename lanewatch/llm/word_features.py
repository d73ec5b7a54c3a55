"""Tokenization and feature extraction for the toxicity model."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lanewatch.llm import texts
from lanewatch.llm.texts import Ragged, Spans

# A token's features are the full word and its prefixes (stems) of these lengths.
STEM_LENGTHS = (4, 5, 6, 7)
FEATURES_PER_WORD = 1 + len(STEM_LENGTHS)


def tokenize(block: Ragged) -> tuple[Spans, np.ndarray, pa.Array]:
    """Return the alphanumeric token spans, their dictionary codes, and the word for each code."""
    data = block.values
    token_mask = (
        texts.is_ascii_letter(data) | (data - np.uint8(ord("0")) < 10) | (data >= 0x80)
    )
    # Exclude Unicode quotes, dashes and wide spaces: U+0080-00BF, U+2000-207F and U+3000-303F.
    for lead_byte, second_bytes, length in (
        (0xC2, None, 2),
        (0xE2, b"\x80\x81", 3),
        (0xE3, b"\x80", 3),
    ):
        positions = np.flatnonzero(data[: max(len(data) - length + 1, 0)] == lead_byte)
        positions = (
            positions[texts.is_in(data[positions + 1], second_bytes)]
            if second_bytes
            else positions
        )
        token_mask[positions[:, None] + np.arange(length)] = False
    tokens = texts.runs(token_mask, block.offsets)
    codes, words = tokens.dictionary(texts.lower_ascii(data))
    return tokens, codes, normalise_words(words)


def normalise_words(words: pa.Array) -> pa.Array:
    """Convert string or binary ``words`` to lowercase strings, replacing invalid UTF-8."""
    try:
        return pc.utf8_lower(words.cast(pa.string()))
    except pa.ArrowInvalid:
        decoded = [
            word.decode(errors="replace")
            for word in words.cast(pa.binary()).to_pylist()
        ]
        return pc.utf8_lower(pa.array(decoded))


def extract_features(words: pa.Array) -> pa.Array:
    """Return all words, followed by their stems of each length as ``<length>:<stem>``."""
    stems = (
        pc.binary_join_element_wise(
            str(length), pc.utf8_slice_codeunits(words, 0, length), ":"
        )
        for length in STEM_LENGTHS
    )
    return pa.concat_arrays([words, *stems])


def lookup_feature_values(
    words: pa.Array, features: pa.Array, values: np.ndarray
) -> np.ndarray:
    """Return a matrix of feature ``values`` with one column per word; unknown features map to 0."""
    indices = (
        pc.index_in(extract_features(words), features)
        .fill_null(len(features))
        .to_numpy()
    )
    return np.append(values, 0)[indices].reshape(FEATURES_PER_WORD, len(words))
