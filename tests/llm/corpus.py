"""Synthetic test corpora and shared pure-Python reference implementations."""

import hashlib
import random
import re
from collections.abc import Iterable, Sequence
from itertools import combinations
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import strategies as st
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n",
    " \t\r\n\x0b\x0c \n\n",
    "one",
    "Two WORDS",
    "ends with a line feed\n",
    "\n\nstarts blank\r\nand has  returns\r\n",
    "Ünïcödé İstanbul ΟΔΟΣ é straße 漢字かな 😀😀 👩‍👩‍👧",
    "wide  spaces  　 x \n y\u0085  z   w",
    "it's they'LL 'd ''s 1234567 3.14, a,b;c ### $$$ <|endoftext|> <b>&amp;</b>",
    "nul\x00 and\x1c \x1f  controls",
]

# Fragments that are tokenizer split boundaries or are easily mistaken for them.
_EDGE_CASE_FRAGMENTS = [
    *"ast  \n\t.,!'1éÉİΣ\u0301\u00a0\u2003\u0085\x1c漢😀",
    "the",
    "'ll",
    "<|endoftext|>",
]
EDGE_CASE_TEXT_STRATEGY = st.lists(
    st.sampled_from(_EDGE_CASE_FRAGMENTS), max_size=25
).map("".join)

# Column names that the operators use internally.
CLASHING_NAMES = (
    "row variant _salt id ids size start end line lines high low dropped kept copy component "
    "digest spans removed bytes measures score tree root file batch count"
).split()

_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def make_words(seed: object, count: int) -> list[str]:
    """Generate ``count`` random words, nearly all distinct."""
    rng = random.Random(str(seed))
    letters = "abdeghiklmnoprstué"
    return ["".join(rng.choices(letters, k=rng.randint(3, 11))) for _ in range(count)]


def make_sentence(seed: object, count: int) -> str:
    """Return the output of :func:`make_words` joined with spaces."""
    return " ".join(make_words(seed, count))


def replace_words(words: Sequence[str], positions: Iterable[int], seed: object) -> str:
    """Join ``words`` with spaces, substituting random words at ``positions``."""
    replacements = dict(zip(positions, make_words(("new", seed), len(words))))
    return " ".join(replacements.get(i, word) for i, word in enumerate(words))


def table(spark: SparkSession, rows: Iterable[tuple], partitions: int = 3) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` rows, adding :data:`CLASHING_NAMES` as columns."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], schema
    )
    extra_columns = {name: lit("extra") for name in CLASHING_NAMES}
    return (
        spark.createDataFrame(arrow_table)
        .repartition(partitions)
        .withColumns(extra_columns)
    )


def assert_extra_columns_preserved(df: DataFrame) -> None:
    """Assert that ``df`` has the columns from :func:`table` and the extra ones are unchanged."""
    assert df.columns == ["doc_id", "text", *CLASHING_NAMES]
    assert {value for row in df.select(*CLASHING_NAMES).collect() for value in row} == {
        "extra"
    }


def read_recorded_rows(data_dir: str) -> list[tuple]:
    """Read the ``(doc_id, text)`` rows from a data directory."""
    documents = pq.read_table(f"{data_dir}/documents.parquet")
    return list(zip(documents["doc_id"].to_pylist(), documents["text"].to_pylist()))


def sort_rows(rows: DataFrame | Iterable[tuple]) -> list[tuple]:
    """Return the rows as tuples in a deterministic, null-safe order."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )


def sha256(data: bytes) -> str:
    """Return the SHA-256 hex digest of ``data``."""
    return hashlib.sha256(data).hexdigest()


def lower_ascii(text: str) -> str:
    """Lowercase only the ASCII letters in ``text``."""
    return text.translate(_LOWER)


def split_words(text: str | None) -> list[str]:
    """Split ``text`` on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_shingles(text: str | None, width: int) -> frozenset:
    """Return the distinct ``width``-word shingles. Shorter texts yield one, or none if blank."""
    words = split_words(lower_ascii(text or ""))
    count = max(len(words) - width + 1, min(len(words), 1))
    return frozenset(tuple(words[start : start + width]) for start in range(count))


def label_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for src, dst in edges:
        low, high = sorted((find_root(src), find_root(dst)))
        parent[high] = low
    return {node: find_root(node) for node in parent}


def similar_groups(sets: dict) -> dict:
    """Run :func:`label_components` on all pairs of ``sets`` with Jaccard similarity >= 0.8."""

    def is_match(left: frozenset, right: frozenset) -> bool:
        overlap = (
            len(left & right)
            if 4 * len(right) <= 5 * len(left) <= 7 * len(right)
            else 0
        )
        return overlap > 0 and 5 * overlap >= 4 * (len(left) + len(right) - overlap)

    pairs = combinations(sets, 2)
    return label_components(
        sets, (pair for pair in pairs if is_match(sets[pair[0]], sets[pair[1]]))
    )
