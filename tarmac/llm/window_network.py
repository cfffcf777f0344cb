"""The network that tasks train: context symbols in, one hidden layer, a softmax over classes."""

import math
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Shape:
    """``reach`` symbols on each side, of ``symbols`` kinds, are embedded in ``width`` numbers."""

    reach: int = 2
    symbols: int = 4096
    width: int = 8
    hidden: int = 32
    classes: int = 64

    @property
    def layers(self) -> list[tuple[int, int]]:
        """The shapes of the embeddings, and of the weights and biases of both layers."""
        return [
            (self.symbols, self.width),
            (self.hidden, 2 * self.reach * self.width),
            (self.hidden, 1),
            (self.classes, self.hidden),
            (self.classes, 1),
        ]

    @property
    def size(self) -> int:
        """The number of weights."""
        return sum(map(math.prod, self.layers))


@dataclass(frozen=True)
class WindowNetwork:
    """All weights lie in one vector, so that models are easy to average."""

    shape: Shape
    weights: np.ndarray

    @classmethod
    def untrained(
        cls, shape: Shape, class_mass: np.ndarray, seed: int
    ) -> "WindowNetwork":
        """A network that predicts each class by its mass, whatever the context."""
        network = cls(shape, np.zeros(shape.size, np.float32))
        embeddings, inner, _, _, outer_bias = network._layers()
        random = np.random.default_rng(seed)
        embeddings[:] = random.normal(0, 0.1, embeddings.shape)
        inner[:] = random.normal(0, math.sqrt(2 / inner.shape[1]), inner.shape)
        outer_bias[:, 0] = np.log(class_mass / class_mass.sum() + 1e-12)
        return network

    def _layers(self) -> list[np.ndarray]:
        layers, first = [], 0
        for rows, columns in self.shape.layers:
            layers.append(
                self.weights[first : first + rows * columns].reshape(rows, columns)
            )
            first += rows * columns
        return layers

    def _forward(
        self, contexts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Activations have a column per example, the layout in which the softmax is quickest."""
        embeddings, inner, inner_bias, outer, outer_bias = self._layers()
        inputs = embeddings.take(contexts, axis=0).reshape(len(contexts), -1)
        hidden = inner @ inputs.T
        hidden += inner_bias
        np.maximum(hidden, 0, out=hidden)
        logits = outer @ hidden
        logits += outer_bias
        logits -= logits.max(axis=0)
        return inputs, hidden, logits

    def log_probabilities(
        self, contexts: np.ndarray, classes: np.ndarray
    ) -> np.ndarray:
        """The log-probability of each class given its context."""
        logits = self._forward(contexts)[2]
        chosen = logits[classes, np.arange(len(classes))]
        return chosen - np.log(np.exp(logits, out=logits).sum(axis=0))

    def gradient(self, contexts: np.ndarray, classes: np.ndarray) -> np.ndarray:
        """The gradient of the summed negative log-probabilities, laid out like the weights."""
        _, inner, _, outer, _ = self._layers()
        inputs, hidden, logits = self._forward(contexts)
        by_logit = np.exp(logits, out=logits)
        by_logit *= 1 / by_logit.sum(axis=0)
        by_logit[classes, np.arange(len(classes))] -= 1
        by_hidden = outer.T @ by_logit
        by_hidden *= hidden > 0
        # One row per embedding coordinate, over all the places of all the contexts.
        width = self.shape.width
        symbols = contexts.T.ravel().astype(np.intp)
        by_coordinate = (
            inner.reshape(len(inner), -1, width).T.reshape(-1, len(inner)) @ by_hidden
        )
        rows = by_coordinate.reshape(width, -1)
        by_embedding = [np.bincount(symbols, row, self.shape.symbols) for row in rows]
        parts = [
            np.array(by_embedding, self.weights.dtype).T,
            by_hidden @ inputs,
            by_hidden.sum(axis=1),
            by_logit @ hidden.T,
            by_logit.sum(axis=1),
        ]
        return np.concatenate(
            [part.ravel() for part in parts], dtype=self.weights.dtype
        )


class Adam:
    """Adam updates of a weight vector, in place."""

    def __init__(self, weights: np.ndarray, learning_rate: float):
        self._weights = weights
        self._learning_rate = learning_rate
        self._steps = 0
        self._mean = np.zeros_like(weights)
        self._square = np.zeros_like(weights)

    def step(self, gradient: np.ndarray) -> None:
        """Move the weights against the gradient."""
        # The offset keeps the moments of idle weights from decaying into slow subnormal numbers.
        gradient = gradient + 1e-12
        self._steps += 1
        self._mean += 0.1 * (gradient - self._mean)
        self._square += 0.001 * (gradient * gradient - self._square)
        rate = (
            self._learning_rate
            * math.sqrt(1 - 0.999**self._steps)
            / (1 - 0.9**self._steps)
        )
        self._weights -= rate * self._mean / (np.sqrt(self._square) + 1e-5)
