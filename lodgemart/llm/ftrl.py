"""Sparse multinomial logistic regression by follow-the-regularised-leader (McMahan et al., 2013).

Examples are rows of ``label`` (a class index), ``features`` and ``values``. Shards are trained in
parallel, and their states are averaged after each epoch (McDonald, Hall and Mann, 2010).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgemart.llm.tasks import Batches, map_batches, prepare_tasks

TEMPERATURES = np.geomspace(1 / 16, 16, 161)


@dataclass(frozen=True)
class Ftrl:
    """FTRL settings: learning rate ``alpha / (beta + gradient norm)`` and elastic-net penalties."""

    alpha: float = 0.5
    beta: float = 0.05
    l1: float = 0.01
    l2: float = 0.05
    epochs: int = 3

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute the weights from the sums of adjusted (``z``) and squared (``n``) gradients."""
        shrunk = np.clip(z, -self.l1, self.l1) - z
        return shrunk / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)


def log_softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to log probabilities along the last axis."""
    shifted = logits - logits.max(axis=-1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=-1, keepdims=True))


def _unpack_examples(
    examples: pa.Table | pa.RecordBatch,
) -> list[tuple[int, np.ndarray, np.ndarray]]:
    rows = zip(examples["label"].to_pylist(), examples["features"], examples["values"])
    return [
        (label, idx.values.to_numpy(), values.values.to_numpy())
        for label, idx, values in rows
    ]


def _run_epoch(
    examples: DataFrame, state: np.ndarray, ftrl: Ftrl, seed: int
) -> pa.Table:
    """Train for one epoch and return the state deltas per ``cell``, summed across shards."""
    state_bc = examples.sparkSession.sparkContext.broadcast(state)

    def train_shard(shard: pa.Table) -> pa.Table:
        z, n = local_state = state_bc.value.copy()
        rows = _unpack_examples(shard.sort_by("key"))
        np.random.default_rng(seed).shuffle(rows)
        for label, features, values in rows:
            prev_z = z.take(features, axis=0)
            prev_n = n.take(features, axis=0)
            weights = ftrl.weights(prev_z, prev_n)
            errors = np.exp(log_softmax(values @ weights))
            errors[label] -= 1
            gradient = np.outer(values, errors)
            n[features] = new_n = prev_n + gradient**2
            sigma = (np.sqrt(new_n) - np.sqrt(prev_n)) / ftrl.alpha
            z[features] = prev_z + gradient - sigma * weights
        delta = (local_state - state_bc.value).reshape(2, -1)
        cells = np.flatnonzero(delta.any(axis=0))
        return pa.table({"cell": cells, "z": delta[0, cells], "n": delta[1, cells]})

    deltas = examples.groupBy("shard").applyInArrow(
        train_shard, "cell long, z float, n float"
    )
    totals = (
        deltas.groupBy("cell")
        .agg(F.sum("z").alias("z"), F.sum("n").alias("n"))
        .toArrow()
    )
    state_bc.unpersist()
    return totals


def fit_weights(
    examples: DataFrame, num_shards: int, shape: tuple[int, int], ftrl: Ftrl
) -> np.ndarray:
    """Fit a feature-by-class weight matrix. Examples also need a ``shard`` and a sort ``key``."""
    prepare_tasks(examples.sparkSession)
    state = np.zeros((2, *shape), np.float32)
    for epoch in range(ftrl.epochs):
        totals = _run_epoch(examples, state, ftrl, seed=epoch)
        mean_delta = (
            np.stack([totals["z"].to_numpy(), totals["n"].to_numpy()]) / num_shards
        )
        state.reshape(2, -1)[:, totals["cell"].to_numpy()] += mean_delta
    return ftrl.weights(*state)


def fit_temperature(examples: DataFrame, weights: np.ndarray) -> float:
    """Find the softmax temperature that minimises log loss on held-out examples.

    Labels are smoothed following Platt (1999), so that a perfectly classified sample does not make
    the model overconfident. Returns 1 if there are no examples.
    """
    count = examples.count()
    if count == 0:
        return 1.0
    smoothing = 1 / (count + 2)
    weights_bc = examples.sparkSession.sparkContext.broadcast(weights)

    def compute_losses(batches: Batches) -> Batches:
        loss = np.zeros_like(TEMPERATURES)
        for batch in batches:
            for label, features, values in _unpack_examples(batch):
                log_probs = log_softmax(
                    np.outer(1 / TEMPERATURES, values @ weights_bc.value[features])
                )
                loss -= (1 - smoothing) * log_probs[
                    :, label
                ] + smoothing * log_probs.mean(axis=1)
        yield pa.record_batch({"temperature": TEMPERATURES, "loss": loss})

    partial_losses = map_batches(
        examples, compute_losses, "temperature double, loss double"
    )
    totals = partial_losses.groupBy("temperature").agg(F.sum("loss").alias("loss"))
    return totals.orderBy("loss", "temperature").first().temperature
