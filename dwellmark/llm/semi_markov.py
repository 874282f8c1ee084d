"""A semi-Markov conditional random field (Sarawagi and Cohen, 2004).

A labelling splits a line of tokens into typed segments and single outside tokens. Its score is the sum
of each segment's feature weights and a transition weight for each pair of adjacent labels. Features
may describe a whole segment. Label 0 is the outside label, and label ``k + 1`` is type ``k``.
"""

import functools
import heapq
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd

_LOG_ZERO = -1e30
_LEARNING_RATE = 0.4
_MIN_FEATURE_COUNT = 2


class CandidateSegments(NamedTuple):
    """Candidate segments over token ranges ``[start, end)``, each with a row of 64-bit ``features``."""

    start: np.ndarray
    end: np.ndarray
    features: np.ndarray


class TrainingBatch(NamedTuple):
    """Lines as disjoint, non-adjacent token ranges ``[first, last)``, with candidate segments and their gold labels."""

    first: np.ndarray
    last: np.ndarray
    segments: CandidateSegments
    labels: np.ndarray


@dataclass(frozen=True)
class SemiMarkovModel:
    """CRF parameters: sorted ``features``, a ``weights`` row for each plus a final zero row, and label ``transitions``."""

    features: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls, batches: list[TrainingBatch], num_types: int, epochs: int
    ) -> "SemiMarkovModel":
        """Maximize the conditional likelihood with AdaGrad, one batch at a time.

        Transitions to and from the outside label stay 0, since segment features can encode the same information.
        """
        all_features = np.concatenate(
            [
                np.zeros(0, np.uint64),
                *(batch.segments.features.ravel() for batch in batches),
            ]
        )
        features, counts = np.unique(all_features, return_counts=True)
        features = features[counts >= _MIN_FEATURE_COUNT]
        model = cls(
            features,
            np.zeros((len(features) + 1, num_types), np.float32),
            np.zeros((num_types + 1, num_types + 1)),
        )
        weight_grad_sq = np.full(model.weights.shape, 0.01)
        transition_grad_sq = np.ones((num_types, num_types))
        lookups = [
            np.unique(model._rows(batch.segments.features), return_inverse=True)
            for batch in batches
        ]
        for batch, (rows, inverse) in epochs * list(zip(batches, lookups)):
            scores = model.weights[rows][inverse].sum(axis=1)
            _, score_grad, transition_grad = compute_log_likelihood(
                batch, scores, model.transitions
            )
            feature_grads = np.repeat(score_grad, inverse.shape[1], axis=0).T
            weight_grad = np.column_stack(
                [
                    np.bincount(inverse.ravel(), grad, len(rows))
                    for grad in feature_grads
                ]
            )
            weight_grad_sq[rows] += weight_grad**2
            model.weights[rows] += (
                _LEARNING_RATE * weight_grad / np.sqrt(weight_grad_sq[rows])
            )
            model.weights[-1] = 0
            transition_grad_sq += transition_grad[1:, 1:] ** 2
            model.transitions[1:, 1:] += (
                _LEARNING_RATE * transition_grad[1:, 1:] / np.sqrt(transition_grad_sq)
            )
        return model

    def promising(
        self, segments: CandidateSegments, penalty: float = 0.0
    ) -> list[tuple[int, int, int, float]]:
        """Return ``(start, end, label, score - penalty)`` for candidates that could be in an optimal labelling.

        Pruned candidates cannot outscore labelling their tokens as outside, regardless of their neighbours.
        """
        scores = (
            sum(
                self.weights.take(rows, axis=0)
                for rows in self._rows(segments.features).T
            )
            - penalty
        )
        selected, types = np.nonzero(scores + 2 * self.transitions.max() > 0)
        columns = (
            segments.start[selected],
            segments.end[selected],
            types + 1,
            scores[selected, types],
        )
        return list(zip(*(column.tolist() for column in columns)))

    def best_labelling(
        self, candidates: list[tuple[int, int, int, float]]
    ) -> list[tuple[int, int, int]]:
        """Run Viterbi decoding and return ``(start, end, label)`` for each segment on the highest-scoring path."""
        # A path is a tuple of (total score, last segment, previous path).
        best_nonadjacent, adjacent, position, pending = (0.0, None, None), [], None, []
        for index, (start, end, label, score) in enumerate(sorted(candidates)):
            if start != position:
                best_nonadjacent, adjacent, position = (
                    max([best_nonadjacent, *adjacent], key=_get_path_score),
                    [],
                    start,
                )
                while pending and pending[0][0] <= start:
                    path_end, _, path = heapq.heappop(pending)
                    if path_end == start:
                        adjacent.append(path)
                    else:
                        best_nonadjacent = max(
                            best_nonadjacent, path, key=_get_path_score
                        )
            predecessors = [
                (best_nonadjacent[0], best_nonadjacent),
                *(
                    (path[0] + self.transitions[path[1][2], label], path)
                    for path in adjacent
                ),
            ]
            total, prev_path = max(predecessors, key=_get_path_score)
            heapq.heappush(
                pending, (end, index, (total + score, (start, end, label), prev_path))
            )
        _, segment, prev_path = max(
            [best_nonadjacent, *adjacent, *(path for *_, path in pending)],
            key=_get_path_score,
        )
        best_segments = []
        while segment:
            best_segments.append(segment)
            _, segment, prev_path = prev_path
        return best_segments[::-1]

    @functools.cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.features)

    def _rows(self, features: np.ndarray) -> np.ndarray:
        rows = self._index.get_indexer(features.ravel("F")).reshape(
            features.shape, order="F"
        )
        return np.where(rows < 0, len(self.features), rows)


def _get_path_score(path: tuple) -> float:
    return path[0]


def compute_log_likelihood(
    batch: TrainingBatch, scores: np.ndarray, transitions: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the gold labels' log likelihood and its gradients with respect to ``scores`` and ``transitions``."""
    first, last, (start, end, _), labels = batch
    size = int(last.max()) + 1
    alpha_end, alpha_start = _run_forward_pass(
        first, last, start, end, scores, transitions, size
    )
    reversed_bounds = (size - 1 - positions for positions in (last, first, end, start))
    beta_start, beta_end = (
        totals[::-1]
        for totals in _run_forward_pass(*reversed_bounds, scores, transitions.T, size)
    )
    log_partition = alpha_start[last, 0]
    normalizer = log_partition[np.searchsorted(last, np.arange(size))]

    gold = np.flatnonzero(labels)
    score_grad = -np.exp(
        alpha_start[start, 1:] + scores + beta_end[end, 1:] - normalizer[start, None]
    )
    score_grad[gold, labels[gold] - 1] += 1
    prev_labels, next_labels = np.zeros((2, size), int)
    prev_labels[end[gold]], next_labels[start[gold]] = labels[gold], labels[gold]
    is_inside = (
        np.bincount(start[gold] + 1, minlength=size).cumsum()
        > np.bincount(end[gold], minlength=size).cumsum()
    )
    is_boundary = ~is_inside & (alpha_end[:, 0] > _LOG_ZERO / 2)
    transition_grad = -np.exp(
        alpha_end[:, :, None]
        + transitions
        + (beta_start - normalizer[:, None])[:, None, :]
    ).sum(axis=0)
    np.add.at(transition_grad, (prev_labels[is_boundary], next_labels[is_boundary]), 1)
    gold_score = (
        scores[gold, labels[gold] - 1].sum()
        + transitions[prev_labels[is_boundary], next_labels[is_boundary]].sum()
    )
    return float(gold_score - log_partition.sum()), score_grad, transition_grad


def _run_forward_pass(
    first, last, start, end, scores, transitions, size
) -> tuple[np.ndarray, np.ndarray]:
    """Run the forward algorithm, vectorized over all lines.

    Return two arrays indexed by position and label: the log-sum-exp of the scores of labellings that end
    a segment with that label there, and of those that transition into one there.
    """
    alpha_end, alpha_start = np.full((2, size, len(transitions)), _LOG_ZERO)
    alpha_end[first, 0] = 0
    line_starts = np.sort(first)
    start_offsets = (
        start - line_starts[np.searchsorted(line_starts, start, side="right") - 1]
    )
    exp_transitions = np.exp(transitions)
    for offset in range(int((last - first).max()) + 1):
        positions = first[last - first >= offset] + offset
        max_score = alpha_end[positions].max(axis=1, keepdims=True)
        alpha_start[positions] = max_score + np.log(
            np.exp(alpha_end[positions] - max_score) @ exp_transitions
        )
        token_positions = first[last - first > offset] + offset
        alpha_end[token_positions + 1, 0] = alpha_start[token_positions, 0]
        active = np.flatnonzero(start_offsets == offset)
        alpha_end[end[active], 1:] = np.logaddexp(
            alpha_end[end[active], 1:], alpha_start[start[active], 1:] + scores[active]
        )
    return alpha_end, alpha_start
