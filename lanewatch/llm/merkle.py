"""Document fingerprints as Merkle trees over paragraphs and sections.

Each line of a text is a paragraph. Sections use content-defined chunking: a section ends at an
empty line or at a paragraph whose hash marks a boundary (about one in eight), so an insertion
leaves other sections unchanged. The root hashes its sections, a section its paragraphs, and a
paragraph its sentences, so the unedited parts of a long paragraph still match. Roots are equal if
and only if the texts are, and edits are located by following the branches that differ.

Trees are column expressions over the full text and don't depend on ids. A null or empty text is
one empty paragraph with no sentences.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    element_at,
    flatten,
    get,
    inline_outer,
    isnotnull,
    length,
    lit,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    row_number,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
)

# A paragraph ends a section if its hash ends in one of these hex digits.
_SECTION_BOUNDARY_DIGITS = ("0", "8")
_HASH_DIGITS = 64
# Sentence-ending punctuation. Every character of a paragraph belongs to exactly one sentence.
_SENTENCE_TERMINATORS = ".!?。"
_SENTENCE_PATTERN = (
    f"[^{_SENTENCE_TERMINATORS}]+[{_SENTENCE_TERMINATORS}]*|[{_SENTENCE_TERMINATORS}]+"
)
_SECTION_KEY = ("doc_id", "side", "section")


def build_tree(text: Column) -> Column:
    """Build the Merkle tree of ``text`` as a struct of its ``root`` hash and ``sections``.

    A section has a ``hash``, the 0-based index of its ``first`` paragraph, and ``paragraphs``. A
    paragraph has ``hash``, ``chars`` and ``sentences``. A sentence has ``hash`` and ``chars``.
    Hashes are hex-encoded SHA-256.
    """

    def build_root(sections: Column) -> Column:
        return struct(
            _parent_hash("root", sections).alias("root"), sections.alias("sections")
        )

    lines = split(coalesce(text.cast("string"), lit("")), "\n")
    return _let(
        _let(transform(lines, _build_paragraph_node), _build_section_nodes), build_root
    )


def compute_fingerprints(docs: DataFrame) -> DataFrame:
    """Return ``doc_id, tree`` for every row. ``tree.root`` is the fingerprint."""
    return docs.select("doc_id", build_tree(col("text")).alias("tree"))


def tree_similarity(left: Column, right: Column) -> Column:
    """Return 1 for equal roots, otherwise the length-weighted Dice similarity of the sentences.

    Each distinct sentence is weighted by its length plus one. The differing roots each add a weight
    of one, so texts that differ only in sentence order or repetition score just below 1.
    """

    def sum_weights(keys: Column) -> Column:
        def add_weight(acc: Column, key: Column) -> Column:
            return acc + substring(key, _HASH_DIGITS + 1, 10).cast("long") + 1

        return aggregate(keys, lit(0).cast("long"), add_weight)

    def compute_dice(keys: Column) -> Column:
        shared_weight = sum_weights(array_intersect(keys[0], keys[1]))
        return 2 * shared_weight / (sum_weights(keys[0]) + sum_weights(keys[1]) + 2)

    key_sets = array(_leaf_keys(left), _leaf_keys(right))
    return when(left["root"] == right["root"], 1.0).otherwise(
        _let(key_sets, compute_dice)
    )


def locate_edits(before: DataFrame, after: DataFrame) -> DataFrame:
    """Diff the documents in two outputs of :func:`compute_fingerprints`.

    Returns ``doc_id, side, section, paragraph, chars, sentences`` for each paragraph that occurs
    only, or more often, on one side (``before`` or ``after``). ``sentences`` lists the 0-based
    indices of its sentences for which the same holds. Only differing nodes are expanded, top-down.

    A section that differs without such a paragraph, e.g. after paragraphs were moved, yields one
    row with a null ``paragraph``. If whole sections were only reordered, each side yields one row
    with a null ``section``. A document present on only one side is reported in full. Rows with a
    null id are ignored, and duplicate rows count once.
    """
    trees = before.select("doc_id", "tree.*", lit("before").alias("side")).union(
        after.select("doc_id", "tree.*", lit("after"))
    )
    roots = trees.filter("doc_id IS NOT NULL").withColumnRenamed("root", "hash")
    roots = roots.repartition("doc_id").dropDuplicates(["doc_id", "side", "hash"])
    sentences = _compare_sentences(_compare_paragraphs(_compare_sections(roots)))
    paragraphs = sentences.groupBy(*_SECTION_KEY, "paragraph", "chars").agg(
        sort_array(collect_set(_if_unmatched("sentence"))).alias("sentences")
    )
    edited = when(isnotnull("paragraph"), struct("paragraph", "chars", "sentences"))
    sections = paragraphs.groupBy(*_SECTION_KEY).agg(
        collect_list(edited).alias("edited")
    )
    return sections.select(*_SECTION_KEY, inline_outer("edited"))


def _compare_sections(roots: DataFrame) -> DataFrame:
    """Return the unmatched sections of each changed document, or all its sections if they all match."""
    sections = (
        _mark_unmatched(roots, "hash")
        .filter("unmatched")
        .select("doc_id", "side", posexplode("sections").alias("section", "node"))
        .select(*_SECTION_KEY, "node.*")
    )
    only_moved = ~F.max("unmatched").over(Window.partitionBy("doc_id"))
    marked = _mark_unmatched(sections, "section").withColumn("only_moved", only_moved)
    return marked.filter("unmatched OR only_moved")


def _compare_paragraphs(sections: DataFrame) -> DataFrame:
    exploded = _explode_children(sections, "paragraphs", "section")
    paragraphs = exploded.selectExpr(
        *_SECTION_KEY, "first + place AS paragraph", "node.*"
    )
    return _mark_unmatched(paragraphs, "paragraph")


def _compare_sentences(paragraphs: DataFrame) -> DataFrame:
    exploded = _explode_children(paragraphs, "sentences", "paragraph", "chars")
    sentences = exploded.selectExpr(
        *_SECTION_KEY, "paragraph", "chars", "place AS sentence", "node.hash"
    )
    return _mark_unmatched(sentences, "paragraph", "sentence")


def _explode_children(
    nodes: DataFrame, children_col: str, *parent_cols: str
) -> DataFrame:
    """Explode the children of unmatched nodes into ``place, node`` rows.

    A matched node yields a single row with ``place``, ``node`` and ``parent_cols`` set to null.
    """
    masked = nodes.withColumns(
        {name: _if_unmatched(name) for name in (children_col, *parent_cols)}
    )
    return masked.select("*", posexplode_outer(children_col).alias("place", "node"))


def _mark_unmatched(nodes: DataFrame, *order_cols: str) -> DataFrame:
    """Pair the n-th occurrence of a hash on each side of a document and flag unpaired nodes."""
    occurrence = row_number().over(
        Window.partitionBy("doc_id", "hash", "side").orderBy(*order_cols)
    )
    n_sides = count("*").over(Window.partitionBy("doc_id", "hash", "copy"))
    return nodes.withColumn("copy", occurrence).withColumn("unmatched", n_sides == 1)


def _if_unmatched(col_name: str) -> Column:
    return when(col("unmatched"), col(col_name))


def _build_paragraph_node(line: Column) -> Column:
    def build_leaf(text: Column) -> Column:
        return struct(
            _node_hash("sentence", text).alias("hash"), length(text).alias("chars")
        )

    def build_parent(sentences: Column) -> Column:
        return struct(
            _parent_hash("paragraph", sentences).alias("hash"),
            length(line).alias("chars"),
            sentences.alias("sentences"),
        )

    return _let(
        transform(regexp_extract_all(line, lit(_SENTENCE_PATTERN), 0), build_leaf),
        build_parent,
    )


def _build_section_nodes(paragraphs: Column) -> Column:
    def is_section_end(position: Column) -> Column:
        paragraph = element_at(paragraphs, position)
        is_hash_boundary = substring(paragraph["hash"], _HASH_DIGITS, 1).isin(
            *_SECTION_BOUNDARY_DIGITS
        )
        return (
            is_hash_boundary
            | (paragraph["chars"] == 0)
            | (position == size(paragraphs))
        )

    def build_section(start: Column, end: Column) -> Column:
        children = F.slice(paragraphs, start + 1, end - start)
        return struct(
            _parent_hash("section", children).alias("hash"),
            start.alias("first"),
            children.alias("paragraphs"),
        )

    def split_at_boundaries(ends: Column) -> Column:
        return transform(
            ends,
            lambda end, index: build_section(
                coalesce(get(ends, index - 1), lit(0)), end
            ),
        )

    return _let(
        F.filter(sequence(lit(1), size(paragraphs)), is_section_end),
        split_at_boundaries,
    )


def _leaf_keys(tree: Column) -> Column:
    """Concatenate each distinct leaf's hash and length, since Spark intersects strings fastest."""
    leaves = flatten(flatten(tree["sections"]["paragraphs"])["sentences"])
    return array_distinct(
        transform(
            leaves, lambda leaf: concat(leaf["hash"], leaf["chars"].cast("string"))
        )
    )


def _node_hash(node_type: str, content: Column) -> Column:
    """Hash ``content`` prefixed with its node type, so text can't collide with a list of hashes."""
    return sha2(concat(lit(f"{node_type}:"), content), 256)


def _parent_hash(node_type: str, children: Column) -> Column:
    return _node_hash(node_type, array_join(children["hash"], ""))


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often it is referenced."""
    return transform(array(value), func)[0]
