"""Helpers for fitting small models: joining labels and minimising a smooth loss."""

from collections import deque
from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull

from lectern.llm.text import text_or_empty
from lectern.operators.joins import broadcast_if_small


def join_labels(docs: DataFrame, labels: DataFrame, label_col: str) -> DataFrame:
    """Return `text` and a boolean `label` for documents with a 0 or 1 in the `label_col` of `labels`.

    Null labels and ids are ignored. If a document has multiple labels, the maximum is used.
    """
    doc_labels = (
        labels.filter(isnotnull(label_col))
        .groupBy("doc_id")
        .agg(F.max(col(label_col).cast("boolean")).alias("label"))
    )
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    return texts.join(broadcast_if_small(doc_labels), "doc_id").drop("doc_id")


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def minimise_lbfgs(
    loss_and_grad: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x0: np.ndarray,
    tolerance: float = 1e-7,
) -> np.ndarray:
    """Minimise a convex loss with L-BFGS until the relative improvement is at most `tolerance`."""
    x, (loss, grad), history = x0, loss_and_grad(x0), deque(maxlen=20)
    while grad.any():
        direction, alphas = -grad, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        if history:
            step, grad_diff = history[-1]
            direction = direction * (step @ grad_diff) / (grad_diff @ grad_diff)
        else:
            direction = direction / np.linalg.norm(grad)
        for step, grad_diff in history:
            direction = (
                direction
                + (alphas.pop() - grad_diff @ direction / (step @ grad_diff)) * step
            )

        while (trial := loss_and_grad(x + direction))[0] > loss + 1e-4 * (
            grad @ direction
        ):
            direction = direction / 2
        if loss - trial[0] <= tolerance * max(abs(loss), 1.0):
            return x + direction
        history.append((direction, trial[1] - grad))
        x, (loss, grad) = x + direction, trial
    return x
