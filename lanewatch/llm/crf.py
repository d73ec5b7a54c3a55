"""A linear-chain conditional random field with two tags, off and on (Lafferty et al., 2001).

With two tags, the transition weights reduce to a single ``coupling`` weight for adjacent tokens
that are both on. A tag sequence's log-potential is the sum of the emission scores of the tokens
tagged on, plus the coupling for each such pair. Multiple sequences are concatenated into one, using
a separator token with an emission score of negative infinity.
"""

import math
from typing import NamedTuple

import numpy as np

from lanewatch.llm.optimise import dot, minimise

_MAX_LOG_ODDS = 50.0


class Posterior(NamedTuple):
    """Marginal probabilities that each token and adjacent pair is on, and the log normaliser."""

    on: np.ndarray
    both_on: np.ndarray
    log_partition: float


def forward_backward(emissions: np.ndarray, coupling: float) -> Posterior:
    """Compute the exact marginals of a chain with the forward-backward algorithm."""
    odds = np.exp(np.minimum(emissions, _MAX_LOG_ODDS))
    transition_factor = math.exp(min(coupling, _MAX_LOG_ODDS))
    forward = odds * _forward_messages(odds, transition_factor)
    backward = _forward_messages(odds[::-1], transition_factor)[::-1]
    on_odds = forward * backward
    left, right = forward[:-1], (odds * backward)[1:]
    both_on = transition_factor * left * right
    return Posterior(
        on_odds / (1 + on_odds),
        both_on / (1 + left + right + both_on),
        np.log1p(forward).sum(),
    )


def fit(
    features: np.ndarray,
    tokens: np.ndarray,
    tags: np.ndarray,
    penalty: float,
    iterations: int,
) -> tuple[np.ndarray, float, float]:
    """Fit the feature weights, bias and coupling to ``tags`` by regularised maximum likelihood.

    Row ``w`` of ``features`` lists the features of word ``w``. ``tokens`` holds the word index at
    each position, or -1 between sequences. ``penalty`` is the L2 coefficient, applied to half the
    sum of squared weights.
    """
    n_words = len(features)
    n_features = features.max(initial=-1) + 1

    def count_features(per_token: np.ndarray, pair_count: float) -> np.ndarray:
        per_word = np.bincount(tokens + 1, per_token, n_words + 1)[1:]
        per_feature = np.bincount(
            features.ravel(), per_word.repeat(features.shape[1]), n_features
        )
        return np.append(per_feature, [per_word.sum(), pair_count])

    observed = count_features(tags, np.count_nonzero(tags[1:] & tags[:-1]))
    # Precondition: take smaller steps for frequent features, where the loss has higher curvature.
    scale = (
        penalty + 0.001 * count_features(np.ones(len(tokens)), len(tokens) / 100)
    ) ** -0.5

    def compute_loss_and_gradient(
        scaled_weights: np.ndarray,
    ) -> tuple[float, np.ndarray]:
        weights = scaled_weights * scale
        word_emissions = np.append(weights[features].sum(axis=1) + weights[-2], -np.inf)
        posterior = forward_backward(word_emissions[tokens], weights[-1])
        loss = posterior.log_partition + dot(weights, penalty / 2 * weights - observed)
        expected = count_features(posterior.on, posterior.both_on.sum())
        return loss, (expected - observed + penalty * weights) * scale

    initial_weights = np.zeros(len(scale))
    initial_weights[-2] = math.log((tags.sum() + 1) / (len(tags) + 1))
    weights = (
        minimise(compute_loss_and_gradient, initial_weights / scale, iterations) * scale
    )
    return weights[:-2], float(weights[-2]), float(weights[-1])


def _forward_messages(odds: np.ndarray, transition_factor: float) -> np.ndarray:
    """Return the factor by which the preceding tokens multiply each token's odds of being on.

    The chain is split into chunks for vectorisation. The first pass computes each chunk's transfer
    matrix, from which the incoming message of every chunk is derived. The second pass computes the
    messages within the chunks.
    """
    chunk_size = math.isqrt(len(odds) // 16) + 1
    chunked_odds = np.ascontiguousarray(
        np.pad(odds, (0, -len(odds) % chunk_size)).reshape(-1, chunk_size).T
    )
    off, on = np.eye(2)[:, :, None].repeat(chunked_odds.shape[1], axis=2)
    for row in chunked_odds:
        on *= row
        off, on = off + on, off + transition_factor * on
        norm = 1 / (off[0] + off[1])
        off *= norm
        on *= norm
    incoming = [1.0]
    for off_off, off_on, on_off, on_on in np.concatenate([off, on]).T.tolist():
        incoming.append(
            (on_off + on_on * incoming[-1]) / (off_off + off_on * incoming[-1])
        )
    message = np.array(incoming[:-1])
    messages = np.empty_like(chunked_odds)
    for step, row in enumerate(chunked_odds):
        messages[step] = message
        forward = message * row
        message = (1 + transition_factor * forward) / (1 + forward)
    return messages.T.ravel()[: len(odds)]
