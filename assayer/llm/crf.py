"""A linear-chain conditional random field over hashed features.

Tag 0 is the background tag, and every sequence is implicitly padded with it at both ends.
Sequences are processed in batches, concatenated into one array and delimited by their lengths.
"""

from dataclasses import dataclass

import numpy as np

# Clipping bound for transition scores; limits how far neighbours can override a token's own score.
MAX_TRANSITION = 2.0


def _token_indices_by_position(
    lengths: np.ndarray,
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return token indices grouped by position, and the index of each sequence's last token."""
    lengths = lengths[lengths > 0]
    ends = np.cumsum(lengths)
    position = np.arange(lengths.sum()) - np.repeat(ends - lengths, lengths)
    order = np.argsort(position, kind="stable")
    return np.split(order, np.cumsum(np.bincount(position))[:-1]), ends - 1


def viterbi(
    scores: np.ndarray, transitions: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return the highest-scoring tag sequences, given an emission score per token and tag."""
    (first_tokens, *steps), last_tokens = _token_indices_by_position(lengths)
    best_scores = scores.astype(np.float64)
    backpointers = np.zeros(scores.shape, np.intp)
    best_scores[first_tokens] += transitions[0]
    for tokens in steps:
        path_scores = best_scores[tokens - 1, :, None] + transitions
        backpointers[tokens] = path_scores.argmax(axis=1)
        best_scores[tokens] += path_scores.max(axis=1)
    tags = np.zeros(len(scores), np.intp)
    tags[last_tokens] = (best_scores[last_tokens] + transitions[:, 0]).argmax(axis=1)
    for tokens in reversed(steps):
        tags[tokens - 1] = backpointers[tokens, tags[tokens]]
    return tags


def marginals(
    scores: np.ndarray, transitions: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute per-token tag probabilities and expected transition counts by forward-backward."""

    def normalise(values: np.ndarray) -> np.ndarray:
        return values / values.sum(axis=1, keepdims=True)

    (first_tokens, *steps), last_tokens = _token_indices_by_position(lengths)
    emissions = np.exp(scores - scores.max(axis=1, keepdims=True), dtype=float)
    exp_trans = np.exp(transitions)
    forward = np.empty_like(emissions)
    backward = np.empty_like(emissions)
    forward[first_tokens], backward[last_tokens] = (
        np.eye(len(exp_trans))[0],
        exp_trans[:, 0],
    )
    for tokens in steps:
        forward[tokens] = normalise(
            forward[tokens - 1] @ exp_trans * emissions[tokens - 1]
        )
    for tokens in reversed(steps):
        backward[tokens - 1] = normalise(
            (backward[tokens] * emissions[tokens]) @ exp_trans.T
        )
    weighted = emissions * backward
    weighted /= (forward @ exp_trans * weighted).sum(axis=1, keepdims=True)
    tag_probs = forward @ exp_trans * weighted
    expected_counts = forward.T @ weighted * exp_trans
    expected_counts[:, 0] += tag_probs[last_tokens].sum(axis=0)
    return tag_probs, expected_counts


@dataclass(frozen=True)
class Crf:
    """A CRF model with a weight per feature and tag, and a transition score per tag pair."""

    weights: np.ndarray
    transitions: np.ndarray

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Return emission scores per token and tag. ``features`` has one row per feature type."""
        return sum(self.weights.take(row, axis=0) for row in features)

    def decode(self, features: np.ndarray, sequence_ids: np.ndarray) -> np.ndarray:
        """Return the most probable tags. ``sequence_ids`` identifies each token's sequence.

        Where the background tag leads by more than any transitions could offset, the best path
        must use it. This splits the chain into short spans for Viterbi without changing the result.
        """
        scores = self.scores(features)
        two_step_scores = self.transitions[:, :, None] + self.transitions[None, :, :]
        max_gain = (two_step_scores - two_step_scores[:, :1, :]).max(axis=(0, 2))
        is_ambiguous = np.zeros(len(scores), bool)
        for tag in range(1, len(max_gain)):
            is_ambiguous |= scores[:, tag] + max_gain[tag] >= scores[:, 0]
        tokens = np.flatnonzero(is_ambiguous)
        is_boundary = (np.diff(tokens) > 1) | (np.diff(sequence_ids[tokens]) != 0)
        lengths = np.diff([0, *np.flatnonzero(is_boundary) + 1, len(tokens)])
        tags = np.zeros(len(scores), np.intp)
        tags[tokens] = viterbi(scores[tokens], self.transitions, lengths)
        return tags


def fit_crf(
    features: np.ndarray,
    tags: np.ndarray,
    lengths: np.ndarray,
    shape: tuple[int, int],
    *,
    epochs: int = 60,
    learning_rate: float = 0.5,
    l2_penalty: float = 0.1,
) -> Crf:
    """Fit a CRF to tagged sequences by maximising the L2-regularised log-likelihood with AdaGrad.

    ``shape`` is ``(n_features, n_tags)``.
    """
    model = Crf(np.zeros(shape, np.float32), np.zeros((shape[1], shape[1])))
    one_hot_tags = np.eye(shape[1])[tags]
    padded_tags = np.insert(tags, np.unique(np.cumsum([0, *lengths])), 0)
    true_counts = np.zeros_like(model.transitions)
    np.add.at(true_counts, (padded_tags[:-1], padded_tags[1:]), 1)

    params = model.weights, model.transitions
    sq_sums = [np.full(param.shape, 1e-8) for param in params]
    for _ in range(epochs):
        tag_probs, expected_counts = marginals(
            model.scores(features), model.transitions, lengths
        )
        errors = np.tile((one_hot_tags - tag_probs).T, len(features))
        weight_grad = np.stack(
            [np.bincount(features.ravel(), e, shape[0]) for e in errors], axis=1
        )
        for param, grad, sq_sum in zip(
            params, (weight_grad, true_counts - expected_counts), sq_sums
        ):
            grad -= l2_penalty * param
            sq_sum += grad**2
            param += learning_rate * grad / np.sqrt(sq_sum)
        np.clip(
            model.transitions, -MAX_TRANSITION, MAX_TRANSITION, out=model.transitions
        )
    return model
