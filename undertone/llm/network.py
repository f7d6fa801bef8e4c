"""A two-layer neural network for binary classification, with probabilities calibrated by temperature scaling.

Guo, Pleiss, Sun and Weinberger, "On Calibration of Modern Neural Networks", ICML 2017.
"""

from dataclasses import dataclass, replace

import numpy as np

_HIDDEN_UNITS = 48
_STEPS = 2000
_BATCH = 256
_LEARNING_RATE = 3e-3
_WEIGHT_DECAY = 1e-3
_MOMENTUM, _SQUARES_MOMENTUM = 0.9, 0.999
# Every Nth example is held out from training to fit the temperature.
_CALIBRATION_STRIDE = 5
_TEMPERATURES = np.geomspace(0.05, 20, 241)


@dataclass(frozen=True)
class Network:
    """An MLP with standardized inputs, one ReLU hidden layer and one output logit, divided by ``temperature``."""

    centre: np.ndarray
    spread: np.ndarray
    weights: tuple[np.ndarray, ...]
    temperature: float = 1.0

    @classmethod
    def fit(cls, inputs: np.ndarray, labels: np.ndarray, seed: int = 0) -> "Network":
        """Train on pre-shuffled examples with labels in [0, 1]. With no examples, the model always predicts 0.5."""
        is_holdout = np.arange(1, len(labels) + 1) % _CALIBRATION_STRIDE == 0
        train_inputs = (
            inputs[~is_holdout] if len(labels) else np.zeros((1, inputs.shape[1]))
        )
        mean = train_inputs.mean(axis=0)
        std = train_inputs.std(axis=0) + 1e-3
        network = cls(
            mean,
            std,
            _fit_adam((inputs[~is_holdout] - mean) / std, labels[~is_holdout], seed),
        )
        return replace(
            network,
            temperature=fit_temperature(
                network.logits(inputs[is_holdout]), labels[is_holdout]
            ),
        )

    def logits(self, inputs: np.ndarray) -> np.ndarray:
        """Return the uncalibrated logits."""
        return _forward(self.weights, (inputs - self.centre) / self.spread)[1]

    def probabilities(self, inputs: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of the positive class."""
        return _sigmoid(self.logits(inputs) / self.temperature)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Find the temperature that minimizes log loss by grid search.

    Labels are smoothed towards 0.5 with one pseudo-count per class, so that a small sample that happens to be
    classified perfectly does not make the model overconfident.
    """
    if not len(labels):
        return 1.0
    targets = (labels * len(labels) + 1) / (len(labels) + 2)
    losses = [
        np.sum(np.logaddexp(0, logits / t) - targets * logits / t)
        for t in _TEMPERATURES
    ]
    return float(_TEMPERATURES[np.argmin(losses)])


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _forward(
    weights: tuple[np.ndarray, ...], inputs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    w1, b1, w2, b2 = weights
    hidden = np.maximum(inputs @ w1 + b1, 0)
    return hidden, hidden @ w2 + b2


def _fit_adam(
    inputs: np.ndarray, labels: np.ndarray, seed: int
) -> tuple[np.ndarray, ...]:
    """Minimize the log loss with Adam."""
    rng = np.random.default_rng(seed)
    n_features = inputs.shape[1]
    w1 = rng.normal(0, n_features**-0.5, (n_features, _HIDDEN_UNITS))
    w2 = np.zeros(_HIDDEN_UNITS)
    weights = w1, np.zeros(_HIDDEN_UNITS), w2, np.zeros(1)
    first_moments, second_moments = (
        [np.zeros_like(param) for param in weights] for _ in range(2)
    )
    for step in range(1, _STEPS + 1 if len(labels) else 0):
        batch_indices = rng.integers(len(labels), size=_BATCH)
        hidden, logits = _forward(weights, inputs[batch_indices])
        logit_grad = (_sigmoid(logits) - labels[batch_indices]) / _BATCH
        hidden_grad = np.outer(logit_grad, w2) * (hidden > 0)
        gradients = (
            inputs[batch_indices].T @ hidden_grad + _WEIGHT_DECAY * w1,
            hidden_grad.sum(axis=0),
            hidden.T @ logit_grad + _WEIGHT_DECAY * w2,
            logit_grad.sum(),
        )
        lr = (
            _LEARNING_RATE
            * (1 - step / _STEPS)
            * (1 - _SQUARES_MOMENTUM**step) ** 0.5
            / (1 - _MOMENTUM**step)
        )
        for param, first_moment, second_moment, gradient in zip(
            weights, first_moments, second_moments, gradients
        ):
            first_moment += (1 - _MOMENTUM) * (gradient - first_moment)
            second_moment += (1 - _SQUARES_MOMENTUM) * (gradient**2 - second_moment)
            param -= lr * first_moment / (np.sqrt(second_moment) + 1e-8)
    return weights
