"""Tests for the LSH forest and connected components against a brute-force all-pairs reference."""

import random

import pytest

from lanewatch.llm import near_dedup, queries
from lanewatch.llm.components import connected_components
from lanewatch.llm.near_dedup import LshForestConfig
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_words,
    replace_words,
    make_sentence,
    table,
    sort_rows,
)
from tests.support import settings


def reference_near_dedup(rows, width):
    shingle_sets = {
        doc_id: corpus.make_shingles(text, width)
        for doc_id, text in rows
        if doc_id is not None
    }
    groups = corpus.similar_groups(shingle_sets)
    for doc_id, text in rows:
        group_id = groups.get(doc_id)
        yield doc_id, len(
            corpus.make_shingles(text, width)
        ), group_id, group_id == doc_id


def make_adversarial_texts():
    """Generate texts that are hard to cluster.

    Covers star and chain similarity graphs, a cluster near the similarity threshold, pairs right
    at the threshold, and texts that share a passage.
    """
    rng = random.Random(1)
    star = make_words(1, 101)
    cluster = make_words(2, 80)
    chain = make_words(3, 400)
    return [
        *(
            replace_words(star, rng.sample(range(1, 100, 2), 5), ("star", n))
            for n in range(60)
        ),
        " ".join(star),
        *(
            replace_words(cluster, rng.sample(range(80), n % 8), ("cloud", n % 3))
            for n in range(120)
        ),
        *(" ".join(chain[start : start + 100]) for start in range(0, 300, 9)),
        *(
            make_sentence(("edge", n), size)
            for n in range(20)
            for size in (51, 41 - n % 2)
        ),
        *(
            f"{make_sentence('common', 40)} {make_sentence(('own', n), n % 25)}"
            for n in range(75)
        ),
    ]


def test_recorded_documents_match_all_pairs_reference(spark, recorded):
    expected = reference_near_dedup(corpus.read_recorded_rows(recorded), 2)
    assert sort_rows(queries.near_duplicate_groups(spark, recorded)) == sort_rows(
        expected
    )


@pytest.mark.parametrize("region_size", [3, 128])
def test_groups_match_reference_regardless_of_region_size(spark, region_size):
    texts = make_adversarial_texts()
    rows = list(zip(random.Random(2).sample(range(-(2**61), 2**61), len(texts)), texts))
    multi_partition_settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "997",
    }
    with settings(spark, multi_partition_settings):
        actual = near_dedup.groups(
            table(spark, rows), LshForestConfig(2, region_size=region_size)
        )
    assert sort_rows(actual) == sort_rows(reference_near_dedup(rows, 2))


def test_handles_edge_case_long_and_duplicate_rows(spark):
    long_text = make_sentence(1, 60_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "two  words",
        "É a",
        "é a",
        long_text,
        f"{long_text} more",
    ]
    texts += ["x" * 50 + "a", "X" * 50 + "A", "x" * 50 + "b"]
    rows = [*enumerate(texts), (5, "one"), (None, "one"), (None, None)]
    assert sort_rows(near_dedup.groups(table(spark, rows))) == sort_rows(
        reference_near_dedup(rows, 5)
    )


def test_keeps_one_row_per_group(spark):
    text = make_sentence(1, 100)
    rows = [
        (2, text),
        (2, text),
        (3, f"{text} more"),
        (4, "other"),
        (5, None),
        *[(None, text)] * 2,
    ]
    deduped_df = near_dedup.drop_near_duplicates(table(spark, rows))
    assert sort_rows(deduped_df.select("doc_id")) == [
        (2,),
        (4,),
        (5,),
        (None,),
        (None,),
    ]
    corpus.assert_extra_columns_preserved(deduped_df)


def test_handles_empty_input(spark):
    assert near_dedup.groups(table(spark, [])).collect() == []


def test_connected_components_on_long_path_star_and_random_graph(spark):
    rng = random.Random(3)
    path = rng.sample(range(300), 300)
    edges = [*zip(path, path[1:]), *((999, node) for node in range(400, 900)), (7, 7)]
    edges += [
        (rng.randrange(1000, 1400), rng.randrange(1000, 1400)) for _ in range(250)
    ] * 2
    labels = corpus.label_components({node for edge in edges for node in edge}, edges)
    actual = connected_components(spark.createDataFrame(edges, "id long, other long"))
    assert sort_rows(actual) == sort_rows(
        pair for pair in labels.items() if pair[0] != pair[1]
    )
