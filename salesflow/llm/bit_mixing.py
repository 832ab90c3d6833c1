"""Bits predicted by several contexts at once, in numpy.

Every context predicts the next bit from its counts of 0 and 1.  A logistic mixer
weighs the predictions; which weights it uses depends on how often the first context
has been seen, and on the bit's place.  A last table corrects the mixed prediction
where it has been off.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GATES, STEPS = 64, 32


def _first_weights(contexts: int) -> np.ndarray:
    """The first context decides once it has been seen often; before that all contexts do."""
    trust = np.minimum(np.repeat(np.arange(GATES // 4), 4) / 6, 1)[:, None]
    return 1.4 / contexts * (1 - trust) + np.array([1.0] + [0.0] * (contexts - 1)) * trust


@dataclass
class Mixer:
    """Weights by gate and context, and corrections by partial byte and prediction."""

    weights: np.ndarray
    corrections: np.ndarray

    def flat(self) -> np.ndarray:
        return np.concatenate([self.weights.ravel(), self.corrections.ravel()])

    @classmethod
    def of(cls, flat: np.ndarray) -> Mixer:
        cut = len(flat) - 256 * STEPS
        return cls(flat[:cut].reshape(GATES, -1).copy(), flat[cut:].reshape(256, STEPS).copy())

    @classmethod
    def of_contexts(cls, contexts: int) -> Mixer:
        return cls(_first_weights(contexts), np.zeros((256, STEPS)))


def averaged(cells: DataFrame) -> Mixer | None:
    """One mixer from those that tasks learned (``cell``, ``value``, ``mass``); none if no task had anything to learn."""
    learned = cells.groupBy("cell").agg((F.sum("value") / F.sum("mass")).alias("value")).orderBy("cell").collect()
    return Mixer.of(np.array([row["value"] for row in learned])) if learned else None


def predict(mixer: Mixer, place, before, zeros, ones):
    """Gate, inputs, step of the correction, and the chance of a 1, for counts by context."""
    seen = np.minimum(np.log2(zeros[:, 0] + ones[:, 0] + 1), 15).astype(np.int64)
    gate = seen * 4 + place
    inputs = np.log((ones + 0.3) / (zeros + 0.3))
    mixed = np.clip((inputs * mixer.weights[gate]).sum(1), -12, 12)
    step = ((mixed + 12) * (STEPS / 24.001)).astype(np.int64)
    refined = mixed + mixer.corrections[before, step]
    return gate, inputs, step, 1 / (1 + np.exp(-refined))


def adjust(mixer: Mixer, before, guess, bit, weight: np.ndarray, rate: float) -> None:
    """Moves weights and corrections towards the bits that came, each ``weight`` times."""
    gate, inputs, step, chance = guess
    if not len(gate):
        return
    miss = weight * (bit - chance)
    mass = np.bincount(gate, weight, GATES) + 1e-9
    for c in range(inputs.shape[1]):
        mixer.weights[:, c] += rate * np.bincount(gate, miss * inputs[:, c], GATES) / mass
    cell = before * STEPS + step
    mass = np.bincount(cell, weight, 256 * STEPS)
    mixer.corrections += (rate * np.bincount(cell, miss, 256 * STEPS) / (mass + weight.mean() * 20)).reshape(256, STEPS) * 4
