"""Tests for CRF inference against brute force and for trained models on held-out documents."""

import itertools
import random

import numpy as np
import pytest

from lanewatch.llm import crf, queries, toxicity
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_words,
    replace_words,
    make_sentence,
    table,
    sort_rows,
)

# These insults are made up for the tests.
INSULTS = ["zorvex", "quxwit", "wyzzlefax", "wyzzlejub", "wyzzlevyq"]


def make_toxic_words(seed):
    rng = random.Random(seed)
    words = make_words(seed, 60)
    for position in rng.sample(range(60), 2):
        words[position] = rng.choice(INSULTS)
    return words


@pytest.fixture(scope="module")
def model(spark):
    """Train on data with duplicate and null labels and many near-duplicates of one toxic text."""
    rows = [
        (n, " ".join(make_toxic_words(n)) if n < 60 else make_sentence(n, 60))
        for n in range(300)
    ]
    rows += [
        (n, replace_words(make_toxic_words(0), [n % 2 * 59], n)) for n in range(-80, 0)
    ]
    rows += [(300, None), (301, ""), (None, "no id"), rows[0]]
    labels = [(n, int(n < 60)) for n in range(-80, 302)] + [
        (3, 0),
        (70, None),
        (None, 1),
        (999, 1),
    ]
    labels_df = spark.createDataFrame(labels, "doc_id long, toxic int")
    return toxicity.train_from_doc_labels(table(spark, rows), labels_df)


def test_marginals_match_brute_force_enumeration():
    emissions = np.random.default_rng(1).normal(0, 2, 10)
    coupling = 1.3
    tag_sequences = np.array(list(itertools.product((0, 1), repeat=10)))
    pairs = tag_sequences[:, 1:] * tag_sequences[:, :-1]
    weights = np.exp(tag_sequences @ emissions + coupling * pairs.sum(axis=1))
    actual = crf.forward_backward(np.tile(np.append(emissions, -np.inf), 60), coupling)
    assert np.allclose(
        actual.on.reshape(60, 11)[:, :10], weights @ tag_sequences / weights.sum()
    )
    assert np.allclose(actual.both_on[11:20], weights @ pairs / weights.sum())
    assert actual.log_partition == pytest.approx(60 * np.log(weights.sum()))


def test_learns_context_dependent_toxicity_from_token_labels(spark):
    examples = [
        (
            [*make_words(n, 3), *phrase, *make_words(-n, 3)],
            [False] * 3 + [toxic] * len(phrase) + [False] * 3,
        )
        for n in range(1, 200)
        for phrase, toxic in ((["Zorvex", "head"], True), (["head"], False))
    ]
    examples += [
        (None, None),
        ([], []),
        (["word", None], None),
        (["word"], [None, False]),
    ]
    trained_model = toxicity.train(
        spark.createDataFrame(examples, "tokens array<string>, tags array<boolean>")
    )
    scores_df = toxicity.score(
        table(spark, [(1, "a zorvex head here"), (2, "a head here")]), trained_model
    )
    assert {row.doc_id: sort_rows(row.spans) for row in scores_df.collect()} == {
        1: [(2, 13)],
        2: [],
    }


def test_spans_cover_known_insults_and_unseen_words_with_same_stem(spark, model):
    text = "Été 😀 “ZORVEX”, then—wyzzleqq!"
    rows = [(1, "é" * 9), (2, text), (3, f"{make_sentence('long', 100_000)} quxwit")]
    rows_by_id = {
        row.doc_id: row
        for row in toxicity.score(table(spark, rows, 1), model).collect()
    }
    assert [text[start:end] for start, end in rows_by_id[2].spans] == [
        "ZORVEX",
        "wyzzleqq",
    ]
    assert [rows[2][1][start:end] for start, end in rows_by_id[3].spans] == ["quxwit"]
    assert rows_by_id[1].score < 0.5 < min(rows_by_id[2].score, rows_by_id[3].score)


def test_benign_words_in_heavily_duplicated_toxic_text_are_not_flagged(spark, model):
    benign_text = " ".join(word for word in make_toxic_words(0) if word not in INSULTS)
    assert toxicity.score(table(spark, [(1, benign_text)]), model).first().score < 0.5


def test_save_and_load_preserves_scores_for_edge_case_and_duplicate_rows(
    spark, model, tmp_path
):
    docs_df = table(spark, [*enumerate(EDGE_CASE_TEXTS), (None, "no id"), (5, "one")])
    scored_rows = toxicity.score(docs_df, model).collect()
    assert len(scored_rows) == len(EDGE_CASE_TEXTS) + 2 and all(
        0 <= row.score < 0.5 for row in scored_rows
    )
    assert {row.score for row in scored_rows if row.doc_id in (0, 1, 2)} == {0}
    model.save(spark, str(tmp_path))
    loaded_model = toxicity.Model.load(spark, str(tmp_path))
    assert sort_rows(toxicity.score(docs_df, loaded_model)) == sort_rows(scored_rows)
    assert toxicity.score(table(spark, []), model).collect() == []


@pytest.mark.parametrize("max_documents", [200, 4000])
def test_mean_score_matches_base_rate_regardless_of_sample_size(spark, max_documents):
    # 5% of the documents are labelled toxic, and half of those contain no toxic word.
    rng = random.Random(1)
    vocabulary = make_words("stock", 40)
    rows = [
        (n, " ".join(rng.choices(vocabulary, k=60) + INSULTS[:1] * (n < 50)))
        for n in range(2000)
    ]
    labels = [(n, int(n < 100)) for n in range(2000)]
    docs_df = table(spark, rows)
    labels_df = spark.createDataFrame(labels, "doc_id long, toxic int")
    trained_model = toxicity.train_from_doc_labels(
        docs_df, labels_df, toxicity.TrainingConfig(max_documents)
    )
    scores = [row.score for row in toxicity.score(docs_df, trained_model).collect()]
    assert np.mean(scores) == pytest.approx(0.05, abs=0.02)


@pytest.mark.parametrize("labels", [[], [(1, 1)], [(1, 0)]])
def test_score_is_zero_when_training_data_lacks_a_class(spark, labels):
    docs_df = table(spark, [(1, "zorvex")], 1)
    degenerate_model = toxicity.train_from_doc_labels(
        docs_df, spark.createDataFrame(labels, "doc_id long, toxic int")
    )
    assert toxicity.score(docs_df, degenerate_model).first().score == 0


@pytest.mark.parametrize(
    ("folder", "least"), [("recorded", 0.75), ("many_games", 0.97)]
)
def test_precision_and_recall_on_held_out_documents(spark, request, folder, least):
    data_dir = request.getfixturevalue(folder)
    # Some low-quality documents are labelled toxic even though they contain no toxic word.
    labels_df = spark.read.parquet(f"{data_dir}/labels.parquet").filter(
        "quality = 1 OR toxic = 0"
    )
    held_out_df = (
        queries.toxicity_scores(spark, data_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    predicted, toxic = np.array(held_out_df.select("predicted", "toxic").collect()).T
    true_positives = (predicted & toxic).sum()
    assert (
        true_positives >= least * toxic.sum()
        and true_positives >= least * predicted.sum()
    )
