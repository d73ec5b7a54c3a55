"""Toxic span detection and document scoring with a token-level conditional random field (CRF).

:func:`train` fits the CRF on labelled tokens. When only document-level labels are available,
:func:`train_from_doc_labels` first finds and tags the words and stems that distinguish toxic
documents. :func:`score` runs forward-backward over each full text. Scores depend only on the text.

Tokens are lowercased runs of letters and digits. A null or tokenless text scores 0 and has no
spans. Every row is scored regardless of its id. Null labels are ignored, and a document with
multiple labels is toxic if any of them is. A model trained without toxic tokens always scores 0.
"""

import math
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    arrays_zip,
    coalesce,
    col,
    explode,
    lit,
    sequence,
    shiftright,
    shiftrightunsigned,
    size,
    when,
    xxhash64,
)

from lanewatch.llm import crf, frames, texts
from lanewatch.llm.optimise import minimise
from lanewatch.llm.texts import Ragged, Spans
from lanewatch.llm.token_labels import label_tokens, sample_labelled_docs
from lanewatch.llm.word_features import (
    extract_features,
    lookup_feature_values,
    normalise_words,
    tokenize,
)
from lanewatch.sources.commits import publish, read_published
from lanewatch.sources.folders import scratch_scope

_SEQUENCE_TOKENS = 16
# A document's calibration features are the log-odds of its two highest marginals, the log1p of its
# expected toxic and total token counts, and an intercept. These weights select only the first.
_MAX_MARGINAL_WEIGHTS = (1.0, 0.0, 0.0, 0.0, 0.0)


@dataclass(frozen=True)
class TrainingConfig:
    """Sample size limits and optimiser settings for training."""

    # Maximum number of labelled documents sampled for cue selection, up to half per label.
    max_documents: int = 20_000
    max_cues: int = 100_000
    # Maximum number of labelled 16-token sequences collected to fit the CRF.
    max_sequences: int = 16_000
    penalty: float = 0.05
    iterations: int = 60


@dataclass(frozen=True)
class Model:
    """CRF and document calibration weights. The default model detects no toxicity."""

    features: pa.Array = field(default_factory=lambda: pa.array([], pa.string()))
    weights: np.ndarray = field(default_factory=lambda: np.zeros(0))
    bias: float = -math.inf
    coupling: float = 0.0
    evidence_weights: tuple[float, ...] = _MAX_MARGINAL_WEIGHTS

    def marginals(self, block: Ragged) -> tuple[Spans, Ragged]:
        """Return a block's token spans and each token's marginal probability of being toxic."""
        tokens, codes, words = tokenize(block)
        word_scores = (
            lookup_feature_values(words, self.features, self.weights).sum(axis=0)
            + self.bias
        )
        ends = tokens.offsets[1:]
        posterior = crf.forward_backward(
            np.insert(word_scores[codes], ends, -np.inf), self.coupling
        )
        return tokens, Ragged(
            np.delete(posterior.on, ends + np.arange(len(ends))), tokens.offsets
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as the latest version at ``path``."""
        list_fields = {
            "features": self.features.to_pylist(),
            "weights": self.weights.tolist(),
        }
        schema = (
            "features array<string>, weights array<double>, bias double, coupling double, "
            "evidence_weights array<double>"
        )
        publish(spark.createDataFrame([vars(self) | list_fields], schema), path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Model":
        """Load the latest model version from ``path``."""
        (row,) = read_published(spark, path).collect()
        features = pa.array(row.features, pa.string())
        weights = np.array(row.weights)
        return cls(
            features, weights, row.bias, row.coupling, tuple(row.evidence_weights)
        )


def train_from_doc_labels(
    docs_df: DataFrame, labels_df: DataFrame, config: TrainingConfig = TrainingConfig()
) -> Model:
    """Train a model from document-level labels with columns ``doc_id`` and ``toxic`` (0 or 1).

    The labels also calibrate document scores, such as how much a single ambiguous word counts.
    """
    with scratch_scope():
        sample_df = sample_labelled_docs(docs_df, labels_df, config.max_documents)
        model = train(label_tokens(sample_df, config.max_cues), config)
        return _calibrate(model, sample_df) if len(model.weights) else model


def train(sequences_df: DataFrame, config: TrainingConfig = TrainingConfig()) -> Model:
    """Train a model from parallel arrays of ``tokens`` (strings) and ``tags`` (true if toxic).

    Sequences with a toxic token are oversampled because they are rare. Missing tags count as false.
    The model scores a document by the highest marginal of its tokens.
    """
    sample = _sample_sequences(sequences_df, config.max_sequences).combine_chunks()
    if not sample.num_rows:
        return Model()
    sequences = sample["stretch"].chunk(0)
    tokens, tags = sequences.flatten().flatten()
    if not tags.true_count:
        return Model()
    words = tokens.fill_null("").dictionary_encode()
    features = extract_features(normalise_words(words.dictionary)).dictionary_encode()
    ends = sequences.offsets.to_numpy()[1:]
    weights, bias, coupling = crf.fit(
        features.indices.to_numpy().reshape(-1, len(words.dictionary)).T,
        np.insert(words.indices.to_numpy(), ends, -1),
        np.insert(tags.fill_null(False).to_numpy(zero_copy_only=False), ends, False),
        config.penalty,
        config.iterations,
    )
    return Model(features.dictionary, weights, bias, coupling)


def score(docs_df: DataFrame, model: Model) -> DataFrame:
    """Return ``doc_id, score, expected_toxic_tokens, spans`` for every row, without a shuffle.

    ``score`` is the probability that the document is toxic, given its token marginals. ``spans``
    are the runs of tokens with a marginal of at least 0.5, as ``[start, end)`` code point offsets.
    """
    get_model = frames.cache_per_worker(docs_df.sparkSession, lambda: model)

    def score_batch(batch: pa.RecordBatch) -> dict:
        block = Ragged.of_bytes(batch["text"])
        tokens, marginals = get_model().marginals(block)
        probabilities = _sigmoid(
            (_calibration_features(marginals) * get_model().evidence_weights).sum(
                axis=1
            )
        )
        return {
            "doc_id": batch["doc_id"],
            "score": probabilities * (texts.segment_maxima(*marginals) > 0),
            "expected_toxic_tokens": _sum_marginals(marginals),
            "spans": _runs_to_spans(
                block, tokens, texts.runs(marginals.values >= 0.5, tokens.offsets)
            ),
        }

    schema = (
        "doc_id long, score double, expected_toxic_tokens double, "
        "spans array<struct<start: long, end: long>>"
    )
    return frames.map_blocks(
        frames.select_id_and_text(docs_df), score_batch, schema, max_bytes=4 << 20
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _sum_marginals(marginals: Ragged) -> np.ndarray:
    return np.bincount(
        texts.parent_indices(marginals.offsets),
        marginals.values,
        len(marginals.sizes()),
    )


def _calibration_features(marginals: Ragged) -> np.ndarray:
    doc_indices = texts.parent_indices(marginals.offsets)
    maxima = texts.segment_maxima(*marginals)
    max_indices = np.flatnonzero(marginals.values == maxima[doc_indices])
    remaining = marginals.values.copy()
    remaining[max_indices[np.diff(doc_indices[max_indices], prepend=-1) != 0]] = 0
    top_two = np.clip(
        [maxima, texts.segment_maxima(remaining, marginals.offsets)], 1e-6, 1 - 1e-6
    )
    log_counts = np.log1p([_sum_marginals(marginals), marginals.sizes()])
    return np.vstack(
        [np.log(top_two / (1 - top_two)), log_counts, np.ones(len(maxima))]
    ).T


def _calibrate(model: Model, sample_df: DataFrame) -> Model:
    """Fit calibration weights by logistic regression, regularised towards the max-marginal prior.

    Rows are weighted by ``weight`` so that scores reflect the toxic base rate across all labels.
    """
    get_model = frames.cache_per_worker(sample_df.sparkSession, lambda: model)

    def featurize_batch(batch: pa.RecordBatch) -> dict:
        _, marginals = get_model().marginals(Ragged.of_bytes(batch["text"]))
        labels = {name: batch[name] for name in ("toxic", "weight")}
        return {"evidence": _calibration_features(marginals).tolist()} | labels

    schema = "evidence array<double>, toxic boolean, weight double"
    rows = frames.map_blocks(sample_df, featurize_batch, schema).collect()
    features, is_toxic, sample_weights = map(np.array, zip(*sorted(rows)))
    # Normalise so the data's weight against the prior is the sample size, not the population size.
    sample_weights /= sample_weights.mean()
    prior = np.array(_MAX_MARGINAL_WEIGHTS)

    def loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        log_odds = features @ weights
        delta = weights - prior
        loss = (
            sample_weights * (np.logaddexp(0, log_odds) - is_toxic * log_odds)
        ).sum() + delta @ delta / 2
        return (
            loss,
            (sample_weights * (_sigmoid(log_odds) - is_toxic)) @ features + delta,
        )

    return replace(
        model, evidence_weights=tuple(minimise(loss_and_gradient, prior, 200).tolist())
    )


def _runs_to_spans(block: Ragged, tokens: Spans, runs: Spans) -> pa.Array:
    text_starts = block.offsets[texts.parent_indices(runs.offsets)]
    byte_offsets = np.array(
        [text_starts, tokens.starts[runs.starts], tokens.ends[runs.ends - 1]]
    )
    doc_start, start, end = texts.code_point_offsets(block.values, byte_offsets)
    return texts.struct_lists(
        runs.offsets, start=start - doc_start, end=end - doc_start
    )


def _sample_sequences(sequences_df: DataFrame, max_sequences: int) -> pa.Table:
    starts = sequence(lit(1), size("tokens"), lit(_SEQUENCE_TOKENS))
    exploded_df = sequences_df.filter("size(tokens) > 0").withColumn(
        "at", explode(starts)
    )
    slices_df = exploded_df.select(
        *(
            F.slice(name, col("at"), _SEQUENCE_TOKENS).alias(name)
            for name in ("tokens", "tags")
        )
    )
    sample_hash = shiftrightunsigned(xxhash64("tokens", "tags"), 1)
    priority = when(array_contains("tags", True), shiftright(sample_hash, 3)).otherwise(
        sample_hash
    )
    sample_df = (
        slices_df.withColumn("priority", priority)
        .orderBy("priority")
        .limit(max_sequences)
    )
    tags = coalesce("tags", array().cast("array<boolean>"))
    return sample_df.select(arrays_zip("tokens", tags).alias("stretch")).toArrow()
