"""A two-layer neural network for binary classification, calibrated with temperature scaling."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

N_HIDDEN = 32
N_STEPS = 800
BATCH_ROWS = 128
LEARNING_RATE = 0.01
WEIGHT_DECAY = 1e-4
N_FOLDS = 3
_TEMPERATURES = np.geomspace(1 / 20, 20, 241)
# Adam's decay rates (beta1, beta2) for the first and second moments of the gradient.
_MOMENTUM, _SMOOTHING = 0.9, 0.999


@dataclass(frozen=True)
class MlpClassifier:
    centre: np.ndarray
    spread: float
    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray
    temperature: float = 1.0

    def standardised(self, features: np.ndarray) -> np.ndarray:
        return (features - self.centre) / self.spread

    def forward(self, inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the hidden activations and logits for standardised inputs."""
        hidden = np.maximum(inputs @ self.hidden_weights + self.hidden_bias, 0)
        return hidden, hidden @ self.output_weights + self.output_bias

    def logits(self, features: np.ndarray) -> np.ndarray:
        return self.forward(self.standardised(features))[1]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid(self.logits(features) / self.temperature)


def fit_network(
    features: np.ndarray, labels: np.ndarray, seed: int = 0
) -> MlpClassifier:
    """Train on all rows and calibrate the temperature on out-of-fold logits from stratified cross-validation.

    If either class has fewer than `N_FOLDS` rows, calibration is skipped and the temperature stays 1. If a class is
    missing entirely, the model always predicts the smoothed positive rate, which is 0.5 for empty input.
    """
    network = _train(features, labels, seed)
    if min(labels.sum(), len(labels) - labels.sum()) < N_FOLDS:
        return network
    folds = np.argsort(np.argsort(labels, kind="stable")) % N_FOLDS
    logits = np.zeros(len(labels))
    for held_out in (folds == fold for fold in range(N_FOLDS)):
        logits[held_out] = _train(features[~held_out], labels[~held_out], seed).logits(
            features[held_out]
        )
    return replace(network, temperature=fit_temperature(logits, labels))


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimises log loss. Label smoothing keeps separable data from driving it to 0."""
    n_positive = labels.sum()
    targets = np.where(
        labels == 1,
        (n_positive + 1) / (n_positive + 2),
        1 / (len(labels) - n_positive + 2),
    )
    losses = [
        np.sum(np.logaddexp(0, logits / temp) - targets * logits / temp)
        for temp in _TEMPERATURES
    ]
    return float(_TEMPERATURES[np.argmin(losses)])


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _train(features: np.ndarray, labels: np.ndarray, seed: int) -> MlpClassifier:
    """Minimise log loss with mini-batch Adam, starting from a network that predicts the positive rate."""
    rng, (n_rows, n_features), n_positive = (
        np.random.default_rng(seed),
        features.shape,
        labels.sum(),
    )
    samples = features if n_rows else np.zeros((1, n_features))
    weights = (
        rng.normal(0, n_features**-0.5, (n_features, N_HIDDEN)),
        np.zeros(N_HIDDEN),
        np.zeros(N_HIDDEN),
        np.log([(n_positive + 1) / (n_rows - n_positive + 1)]),
    )
    # Use one global scale: per-feature scaling would amplify the many low-variance features and cause overfitting.
    network = MlpClassifier(
        samples.mean(axis=0, dtype=float),
        np.linalg.norm(samples.std(axis=0, dtype=float)) or 1.0,
        *weights,
    )
    if n_positive in (0, n_rows):
        return network

    inputs = network.standardised(features)
    first_moments = [np.zeros_like(param) for param in weights]
    second_moments = [np.zeros_like(param) for param in weights]
    for step in range(1, N_STEPS + 1):
        batch = rng.integers(n_rows, size=BATCH_ROWS)
        step_size = (
            LEARNING_RATE
            * (1 - step / N_STEPS)
            * np.sqrt(1 - _SMOOTHING**step)
            / (1 - _MOMENTUM**step)
        )
        for param, m, v, grad in zip(
            weights,
            first_moments,
            second_moments,
            _compute_gradients(network, inputs[batch], labels[batch]),
        ):
            m += (1 - _MOMENTUM) * (grad - m)
            v += (1 - _SMOOTHING) * (grad**2 - v)
            param -= step_size * m / (np.sqrt(v) + 1e-8)
    return network


def _compute_gradients(
    network: MlpClassifier, inputs: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, ...]:
    hidden, logits = network.forward(inputs)
    errors = (_sigmoid(logits) - labels) / len(labels)
    hidden_errors = np.outer(errors, network.output_weights) * (hidden > 0)
    return (
        inputs.T @ hidden_errors + WEIGHT_DECAY * network.hidden_weights,
        hidden_errors.sum(axis=0),
        errors @ hidden + WEIGHT_DECAY * network.output_weights,
        errors.sum(keepdims=True),
    )
