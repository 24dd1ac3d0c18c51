"""Sparse multinomial logistic regression with follow-the-regularised-leader (FTRL) and calibration.

Training uses the FTRL-Proximal update (McMahan et al., "Ad click prediction: a view from the
trenches", 2013). Calibration uses temperature scaling (Guo et al., "On calibration of modern neural
networks", 2017).
"""

from dataclasses import dataclass

import numpy as np

from hubloom.llm.char_ngrams import SparseVector

_TEMPERATURES = np.geomspace(0.02, 50, 161)


@dataclass(frozen=True)
class FtrlOptimiser:
    """FTRL-Proximal hyperparameters and update rule.

    The optimiser state is an array of shape ``(features, 2, classes)`` holding each weight's
    adjusted gradient sum and sum of squared gradients. Weights are derived from this state.

    Attributes:
        rate: learning rate (alpha in the paper).
        damping: smoothing term that limits the size of a weight's early updates (beta).
        l1: L1 (lasso) penalty of the elastic net, which sets small weights to exactly 0.
        l2: L2 (ridge) penalty of the elastic net.
    """

    rate: float = 0.3
    damping: float = 0.02
    l1: float = 0.01
    l2: float = 0.01

    def weights(self, state: np.ndarray) -> np.ndarray:
        """Return the weights minimising the cumulative regularised loss, by feature and class."""
        grad_sum, sq_grad_sum = state[:, 0], state[:, 1]
        soft_thresholded = np.clip(grad_sum, -self.l1, self.l1) - grad_sum
        return soft_thresholded / (
            (self.damping + np.sqrt(sq_grad_sum)) / self.rate + self.l2
        )

    def learn(self, state: np.ndarray, vector: SparseVector, label: int) -> None:
        """Update the state in place with one training example."""
        indices, values = vector
        active_state = state[indices]
        weights = self.weights(active_state)
        errors = np.exp(log_softmax(values @ weights))
        errors[label] -= 1
        gradient = np.outer(values, errors)
        sq_grad_sum = active_state[:, 1] + gradient**2
        sigma = (np.sqrt(sq_grad_sum) - np.sqrt(active_state[:, 1])) / self.rate
        active_state[:, 0] += gradient - sigma * weights
        active_state[:, 1] = sq_grad_sum
        state[indices] = active_state


def log_softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to log probabilities along the last axis."""
    return logits - np.logaddexp.reduce(logits, axis=-1, keepdims=True)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the softmax temperature that minimises log loss on held-out examples.

    A standard normal prior on the log temperature shrinks the estimate towards 1, so a small sample
    has little effect and a perfectly classified sample does not drive it to zero.
    """

    def loss(temperature: float) -> float:
        label_log_probs = log_softmax(logits / temperature)[
            np.arange(len(labels)), labels
        ]
        return np.log(temperature) ** 2 / 2 - label_log_probs.sum()

    return float(min(_TEMPERATURES, key=loss))
