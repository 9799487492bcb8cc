"""Softmax regression on the terms of a bounded sample, with the L2 penalty selected on a validation set.

With a uniform penalty, the few discriminative terms of a low-resource language are outweighed by the many noisy
ones. Each term is therefore scaled by the square of its naive Bayes log odds for a class (after Wang and Manning,
ACL, 2012), which regularizes a weight less when the term counts support it.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np

_L2_PENALTIES = (1e-2, 1e-3, 1e-4, 1e-5)
# Smoothing pseudo-count per term, split across the classes in proportion to their frequency in the sample.
_PRIOR_DOCUMENTS = 10
_REMEMBERED_STEPS, _TOLERANCE = 6, 1e-2


class TrainingSet(NamedTuple):
    """Sparse features and labels. Document ``rows[i]`` has term ``terms[i]``; ``labels`` is one-hot, class by document."""

    rows: np.ndarray
    terms: np.ndarray
    n_terms: int
    labels: np.ndarray

    def where(self, doc_mask: np.ndarray) -> TrainingSet:
        """Return the documents selected by a boolean mask, reindexed from 0."""
        entry_mask = doc_mask[self.rows]
        return TrainingSet(
            np.cumsum(doc_mask)[self.rows[entry_mask]] - 1,
            self.terms[entry_mask],
            self.n_terms,
            self.labels[:, doc_mask],
        )

    def by_term(self, values: np.ndarray) -> np.ndarray:
        """Sum each class's values over the documents that contain each term."""
        return np.array(
            [
                np.bincount(self.terms, class_values.take(self.rows), self.n_terms)
                for class_values in values
            ]
        )

    def log_posteriors(self, weights: np.ndarray, intercepts: np.ndarray) -> np.ndarray:
        """Return the log posterior of each class (row) for each document (column)."""
        sums = np.array(
            [
                np.bincount(
                    self.rows, class_weights.take(self.terms), self.labels.shape[1]
                )
                for class_weights in weights
            ]
        )
        logits = sums + intercepts[:, None]
        return logits - np.logaddexp.reduce(logits)


def fit_softmax(
    dataset: TrainingSet, validation_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit on all documents and return the weights (class by term) and intercepts.

    The penalty is selected by training on the documents outside ``validation_mask`` and maximizing the validation
    log likelihood. Ties go to the largest penalty.
    """
    validation_set = dataset.where(validation_mask)
    models = _fit_regularization_path(dataset.where(~validation_mask), _L2_PENALTIES)
    best_index = np.argmax(
        [
            (validation_set.log_posteriors(*model) * validation_set.labels).sum()
            for model in models
        ]
    )
    return next(_fit_regularization_path(dataset, [_L2_PENALTIES[best_index]]))


def _fit_regularization_path(
    dataset: TrainingSet, penalties: Sequence[float]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the L2-regularized fit for each penalty, warm-started from the previous solution."""
    n_classes = len(dataset.labels)
    n_docs = max(dataset.labels.shape[1], 1)
    counts = dataset.by_term(dataset.labels)
    prior = (
        _PRIOR_DOCUMENTS
        * (dataset.labels.sum(axis=1, keepdims=True) + 1)
        / (n_docs + n_classes)
    )
    scales = (
        np.log1p(counts / prior)
        - np.log1p((counts.sum(axis=0) - counts) / (_PRIOR_DOCUMENTS - prior))
    ) ** 2

    def unpack_params(params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return params[n_classes:].reshape(scales.shape) * scales, params[:n_classes]

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        log_probs = dataset.log_posteriors(*unpack_params(params))
        residuals = (np.exp(log_probs) - dataset.labels) / n_docs
        grad = np.concatenate(
            [residuals.sum(axis=1), (dataset.by_term(residuals) * scales).ravel()]
        )
        return (
            penalty / 2 * (params @ params)
            - (log_probs * dataset.labels).sum() / n_docs,
            grad + penalty * params,
        )

    solution = np.zeros(n_classes + scales.size)
    for penalty in penalties:
        solution = _minimize_lbfgs(objective, solution, penalty)
        yield unpack_params(solution)


def _minimize_lbfgs(
    objective: Callable[[np.ndarray], tuple], params: np.ndarray, min_curvature: float
) -> np.ndarray:
    """Minimize a strongly convex objective with L-BFGS, until the gradient bounds the optimality gap to 1% of the loss."""
    loss, grad = objective(params)
    history = deque(maxlen=_REMEMBERED_STEPS)
    while grad @ grad / (2 * min_curvature) > _TOLERANCE * loss:
        step, alphas = -grad, []
        for param_delta, grad_delta, curvature in reversed(history):
            alphas.append(param_delta @ step / curvature)
            step -= alphas[-1] * grad_delta
        if history:
            _, grad_delta, curvature = history[-1]
            step *= curvature / (grad_delta @ grad_delta)
        for param_delta, grad_delta, curvature in history:
            step += (alphas.pop() - grad_delta @ step / curvature) * param_delta
        while (trial := objective(params + step))[0] > loss + 1e-4 * (grad @ step):
            step /= 2
        params = params + step
        grad_delta = trial[1] - grad
        history.append((step, grad_delta, step @ grad_delta))
        loss, grad = trial
    return params
