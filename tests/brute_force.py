"""Exact reference solvers on dense matrices, used to validate the distributed implementations."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from reelmood.plans import features_sql
from reelmood.plans.inputs_sql import (
    SPLIT_REVIEWS,
    WEIGHTS,
    fit_vocabulary_cte,
    build_token_query,
)
from tests.support import query_tables


@dataclass(frozen=True)
class Dataset:
    """Labelled reviews sorted by id. The last feature is a constant 1 (intercept), and test reviews have fold -1."""

    ids: np.ndarray
    labels: np.ndarray
    folds: np.ndarray
    features: np.ndarray
    terms: list[str]

    def where(self, mask: np.ndarray) -> "Dataset":
        return Dataset(
            self.ids[mask],
            self.labels[mask],
            self.folds[mask],
            self.features[mask],
            self.terms,
        )

    @property
    def training(self) -> "Dataset":
        return self.where(self.folds >= 0)

    @property
    def test(self) -> "Dataset":
        return self.where(self.folds < 0)


def build_tfidf_dataset(data_dir: str, held_out_fold: int | None = None) -> Dataset:
    """Build TF-IDF features for the default train/test split, or with ``held_out_fold`` as the test set."""
    texts_cte = SPLIT_REVIEWS
    if held_out_fold is not None:
        texts_cte = f"""texts AS (
            SELECT * REPLACE (nullif(fold, {held_out_fold}) AS fold, if(fold = {held_out_fold}, 'test', split) AS split)
            FROM (WITH {SPLIT_REVIEWS} FROM texts) WHERE fold IS NOT NULL
        )"""
    ids, labels, folds = _load_split(data_dir, texts_cte)
    weights = query_tables(
        build_token_query(
            texts_cte, fit_vocabulary_cte(), WEIGHTS, select="FROM weights"
        ),
        data_dir,
    )
    terms = sorted(weights["term"].unique().to_pylist())
    features = np.zeros((len(ids), len(terms) + 1))
    indices = np.searchsorted(ids, weights["id"]), np.searchsorted(
        terms, weights["term"].to_pylist()
    )
    features[indices], features[:, -1] = weights["weight"], 1
    return Dataset(ids, labels, folds, features, terms)


def build_vector_dataset(data_dir: str) -> Dataset:
    ids, labels, folds = _load_split(data_dir, SPLIT_REVIEWS)
    vector_rows = query_tables(features_sql.REVIEW_VECTORS, data_dir).to_pylist()
    vectors = {row["review_id"]: row["vector"] for row in vector_rows}
    return Dataset(
        ids,
        labels,
        folds,
        np.array([[*vectors[review_id], 1] for review_id in ids]),
        [],
    )


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-values))


def logistic_objective(data: Dataset, coef: np.ndarray, c: float = 1.0) -> float:
    return (
        coef[:-1] @ coef[:-1] / 2
        + c * np.logaddexp(0, -(2 * data.labels - 1) * (data.features @ coef)).sum()
    )


def hinge_objective(data: Dataset, coef: np.ndarray) -> float:
    return (
        coef @ coef / 2
        + np.square(
            np.maximum(0, 1 - (2 * data.labels - 1) * (data.features @ coef))
        ).sum()
    )


def fit_logistic(
    features: np.ndarray, targets: np.ndarray, penalty: float = 1.0
) -> np.ndarray:
    def loss_derivatives(margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return sigmoid(margins) - targets, sigmoid(margins) * sigmoid(-margins)

    return _minimize_newton(
        features,
        np.append(np.full(features.shape[1] - 1, penalty), 0),
        loss_derivatives,
    )


def fit_squared_hinge(data: Dataset) -> np.ndarray:
    signs = 2 * data.labels - 1

    def loss_derivatives(margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        active = signs * margins < 1
        return 2 * (margins - signs) * active, 2.0 * active

    return _minimize_newton(
        data.features, np.ones(data.features.shape[1]), loss_derivatives
    )


def calibrated_probabilities(data: Dataset) -> np.ndarray:
    """Return test set probabilities from an SVM calibrated with three-fold Platt scaling."""
    fold_probabilities = []
    for fold in range(3):
        coef = fit_squared_hinge(data.where((data.folds >= 0) & (data.folds != fold)))
        held_out = data.where(data.folds == fold)
        negatives, positives = np.bincount(held_out.labels)
        targets = np.where(
            held_out.labels == 1, (positives + 1) / (positives + 2), 1 / (negatives + 2)
        )
        slope, offset = fit_logistic(
            np.column_stack([held_out.features @ coef, np.ones(len(targets))]),
            targets,
            0,
        )
        fold_probabilities.append(sigmoid(slope * (data.test.features @ coef) + offset))
    return np.mean(fold_probabilities, axis=0)


def _load_split(
    data_dir: str, texts_cte: str
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    split = query_tables(f"WITH {texts_cte} FROM texts", data_dir).sort_by("review_id")
    return (
        split["review_id"].to_numpy(),
        split["label"].to_numpy(),
        split["fold"].fill_null(-1).to_numpy(),
    )


def _minimize_newton(
    features: np.ndarray, penalties: np.ndarray, loss_derivatives: Callable
) -> np.ndarray:
    """Minimize the L2-regularized loss with damped Newton-CG steps until the gradient is near zero."""
    coef = np.zeros(features.shape[1])
    for _ in range(200):
        gradients, hessians = loss_derivatives(features @ coef)
        residual = direction = -(penalties * coef + gradients @ features)
        if (grad_norm_sq := residual @ residual) < 1e-12:
            return coef
        while (residual_norm_sq := residual @ residual) > 1e-4 * grad_norm_sq:
            hessian_product = (
                penalties * direction + (hessians * (features @ direction)) @ features
            )
            step_size = residual_norm_sq / (direction @ hessian_product)
            coef = coef + 0.8 * step_size * direction
            residual = residual - step_size * hessian_product
            direction = residual + (residual @ residual) / residual_norm_sq * direction
    raise AssertionError("The exact fit did not converge")
