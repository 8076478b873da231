"""A bounded sample of labelled documents, and a small logistic fit."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kopek.operators.storage import checkpointed


def labelled_sample(docs: DataFrame, labels: DataFrame, label_col: str, max_docs: int, id_col: str) -> DataFrame:
    """At most ``max_docs`` labelled documents, chosen evenly by a hash of their id, with column ``label``.

    The chosen ids are few enough to broadcast, so the documents are not shuffled.
    """
    chosen = (
        labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
        .select(id_col, F.col(label_col).cast("int").alias("label"))
        .orderBy(F.xxhash64(id_col), id_col)
        .limit(max_docs)
    )
    return checkpointed(docs.drop("label").join(F.broadcast(chosen), id_col))


def fit_logistic(features: np.ndarray, labels: np.ndarray, penalty: float = 0.01, steps: int = 50) -> np.ndarray:
    """Weights of a logistic regression, by Newton's method."""
    weights = np.zeros(features.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
        gradient = features.T @ (p - labels) + penalty * weights
        curvature = (features * (p * (1 - p))[:, None]).T @ features + penalty * np.eye(len(weights))
        weights -= np.linalg.solve(curvature, gradient)
    return weights
