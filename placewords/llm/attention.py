"""Gated attention over the passages of a document (Ilse, Tomczak and Welling, 2018).

h = tanh([passage features, pooled word vectors, 1] @ encoder)
a = softmax over the document of (tanh(h @ content) * sigmoid(h @ gate)) @ focus
score = sigmoid(sum(a * h) @ output + bias)
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from placewords.llm.passages import WORD_BUCKETS, Passages
from placewords.llm.words import list_sums, lengths_to_offsets

_WORD_WIDTH = 4
_HIDDEN_WIDTH = 24
_ATTENTION_WIDTH = 12
# Floor the standard deviation so features with low training variance do not explode at inference.
_MIN_STD = 0.1
# Adam's first and second moment decay rates (beta1, beta2), and epsilon for numerical stability.
_MOMENTUM, _SMOOTHING, _EPSILON = 0.9, 0.99, 1e-4


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


class Activations(NamedTuple):
    """Forward-pass activations: `pooled` and `scores` are per document, the rest per passage."""

    inputs: np.ndarray
    hidden: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


@dataclass(frozen=True)
class AttentionNetwork:
    """Model weights (fixed size, about 1 MB) and standardization statistics for the features."""

    weights: dict[str, np.ndarray]
    centre: np.ndarray
    spread: np.ndarray

    @classmethod
    def untrained(
        cls, features: np.ndarray, rng: np.random.Generator
    ) -> "AttentionNetwork":
        """Initialize a network with scaling fitted to `features`. All initial scores are 0.5."""

        def init_weights(*shape: int) -> np.ndarray:
            return rng.normal(0, shape[0] ** -0.5, shape)

        weights = {
            "words": np.zeros((WORD_BUCKETS, _WORD_WIDTH)),
            "encoder": init_weights(features.shape[1] + _WORD_WIDTH + 1, _HIDDEN_WIDTH),
            "content": init_weights(_HIDDEN_WIDTH, _ATTENTION_WIDTH),
            "gate": init_weights(_HIDDEN_WIDTH, _ATTENTION_WIDTH),
            "focus": init_weights(_ATTENTION_WIDTH),
            "output": np.zeros(_HIDDEN_WIDTH),
            "bias": np.zeros(1),
        }
        return cls(
            weights, features.mean(axis=0), np.maximum(features.std(axis=0), _MIN_STD)
        )

    def forward(self, passages: Passages) -> Activations:
        weights = self.weights
        sizes = passages.bag_sizes
        offsets = lengths_to_offsets(passages.bag_sizes)
        word_embeddings = weights["words"].take(passages.words, axis=0)
        passage_embeddings = list_sums(
            word_embeddings, lengths_to_offsets(passages.lengths)
        )
        passage_embeddings /= np.sqrt(np.maximum(passages.lengths, 1))[:, None]
        scaled = (passages.features - self.centre) / self.spread
        inputs = np.column_stack([scaled, passage_embeddings, np.ones(len(scaled))])
        hidden = np.tanh(inputs @ weights["encoder"])
        content = np.tanh(hidden @ weights["content"])
        gate = _sigmoid(hidden @ weights["gate"])
        logits = (content * gate) @ weights["focus"]
        attention = np.exp(
            logits - np.repeat(np.maximum.reduceat(logits, offsets[:-1]), sizes)
        )
        attention /= np.repeat(list_sums(attention, offsets), sizes)
        pooled = list_sums(attention[:, None] * hidden, offsets)
        scores = _sigmoid(pooled @ weights["output"] + weights["bias"])
        return Activations(inputs, hidden, content, gate, attention, pooled, scores)

    def gradients(
        self, passages: Passages, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute gradients of the mean per-document cross-entropy loss, keyed by weight name."""
        weights, sizes = self.weights, passages.bag_sizes
        inputs, hidden, content, gate, attention, pooled, scores = self.forward(
            passages
        )
        errors = (scores - labels) / len(labels)
        passage_errors = np.repeat(errors, sizes) * attention
        d_logits = passage_errors * (
            (hidden - np.repeat(pooled, sizes, axis=0)) @ weights["output"]
        )
        d_gated = np.outer(d_logits, weights["focus"])
        d_content = d_gated * gate * (1 - content**2)
        d_gate = d_gated * content * gate * (1 - gate)
        d_hidden = np.outer(passage_errors, weights["output"])
        d_hidden += d_content @ weights["content"].T + d_gate @ weights["gate"].T
        d_encoded = d_hidden * (1 - hidden**2)
        d_passage_embeddings = d_encoded @ weights["encoder"][-_WORD_WIDTH - 1 : -1].T
        d_passage_embeddings /= np.sqrt(np.maximum(passages.lengths, 1))[:, None]
        d_words = [
            np.bincount(
                passages.words, np.repeat(column, passages.lengths), WORD_BUCKETS
            )
            for column in d_passage_embeddings.T
        ]
        return {
            "words": np.column_stack(d_words),
            "encoder": inputs.T @ d_encoded,
            "content": hidden.T @ d_content,
            "gate": hidden.T @ d_gate,
            "focus": d_logits @ (content * gate),
            "output": errors @ pooled,
            "bias": errors.sum(keepdims=True),
        }


class Adam:
    """Adam optimizer (Kingma and Ba, 2015) with decoupled weight decay and in-place updates."""

    def __init__(self, weights: dict[str, np.ndarray], weight_decay: float):
        self._weights = weights
        self._weight_decay = weight_decay
        self._steps = 0
        self._means = {name: np.zeros_like(values) for name, values in weights.items()}
        self._squares = {
            name: np.zeros_like(values) for name, values in weights.items()
        }

    def step(self, gradients: dict[str, np.ndarray], lr: float) -> None:
        self._steps += 1
        for name, gradient in gradients.items():
            first_moment = self._means[name]
            second_moment = self._squares[name]
            first_moment += (1 - _MOMENTUM) * (gradient - first_moment)
            second_moment += (1 - _SMOOTHING) * (gradient**2 - second_moment)
            denominator = (
                np.sqrt(second_moment / (1 - _SMOOTHING**self._steps)) + _EPSILON
            )
            self._weights[name] *= 1 - lr * self._weight_decay
            self._weights[name] -= (
                lr / (1 - _MOMENTUM**self._steps) * first_moment / denominator
            )
