"""A convolutional text classifier in NumPy, after Kim, "Convolutional Neural Networks for Sentence
Classification" (2014): embeddings, filters of several widths, max pooling and a logistic output.

Each filter keeps its top k responses (the k-max pooling of Kalchbrenner et al., 2014), so the
network can distinguish one isolated word in a long text from several occurrences.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from typing import Self

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from lossloom.llm.arrays import lengths_to_offsets, sigmoid

# Longer texts are convolved in chunks of this many windows, using about 15 MB per chunk.
STRETCH_WORDS = 1 << 16
_PARAMETERS = ("embeddings", "filters", "filter_biases", "output", "bias")
NETWORK_ARRAYS = ("settings", *_PARAMETERS)


@dataclass(frozen=True)
class NetworkSettings:
    """Architecture and training hyperparameters. ``filters`` is per width, ``maxima`` per filter.

    ``slots`` is the minimum size of the word hash table, which grows with the vocabulary.
    """

    slots: int = 1 << 18
    dimensions: int = 8
    widths: tuple[int, ...] = (1, 2, 3)
    filters: int = 8
    maxima: int = 3
    epochs: int = 3
    min_steps: int = 400
    batch_texts: int = 32
    step_size: float = 0.01
    embedding_step_size: float = 0.2
    decay: float = 2e-3
    seed: int = 1234


@dataclass(frozen=True)
class Examples:
    """Labelled texts. ``own_evidence`` is the contribution of a text's own label to each of its
    words' evidence. Training subtracts it to prevent target leakage."""

    texts: Sequence[np.ndarray]
    own_evidence: Sequence[np.ndarray]
    labels: np.ndarray
    weights: np.ndarray

    def batch(self, places: np.ndarray) -> Self:
        """Return the examples at the given indices, with weights that sum to one on average."""
        return replace(
            self,
            texts=[self.texts[index] for index in places],
            own_evidence=[self.own_evidence[index] for index in places],
            labels=self.labels[places],
            weights=self.weights[places] / self.weights.mean() / len(places),
        )


class TextNetwork:
    """Text CNN over arrays of embedding indices. Row 0 stays zero, for padding and unknown words.

    All filters share one matrix sized for the widest; a mask zeroes narrower filters' extra weights.
    """

    def __init__(self, settings: NetworkSettings, evidence: np.ndarray):
        """``evidence`` scores how strongly each word indicates class 1, from 0 to 1. It initializes
        the first embedding dimension, read by the first filter, so that few examples are needed.
        """
        rng = np.random.default_rng(settings.seed)
        self.settings = settings
        self._span = max(settings.widths)
        shape = len(evidence), settings.dimensions
        self.embeddings = rng.normal(0, 0.05, shape).astype(np.float32)
        self.embeddings[:, 0] = evidence
        self.embeddings[0] = 0

        widths = np.repeat(settings.widths, settings.filters)
        self._mask = (
            np.repeat(np.arange(self._span), settings.dimensions) < widths[:, None]
        )
        self.filters = rng.normal(0, 0.1, self._mask.shape).astype(np.float32)
        self.filter_biases = np.zeros(len(widths))
        output_weights = rng.normal(0, 0.1, (len(widths), 1))
        self.filters[0, 0] = output_weights[0] = 3
        self.output = output_weights.repeat(settings.maxima, 1) / settings.maxima
        self.bias = np.array([-3.0])

    def to_arrays(self) -> dict[str, np.ndarray]:
        """Serialize the settings and parameters to arrays keyed by ``NETWORK_ARRAYS``."""
        settings = np.array(json.dumps(asdict(self.settings)))
        return {"settings": settings} | {
            name: getattr(self, name) for name in _PARAMETERS
        }

    @classmethod
    def from_arrays(cls, arrays: Mapping[str, np.ndarray]) -> Self:
        """Restore a network from the output of ``to_arrays``."""
        settings = NetworkSettings(**json.loads(arrays["settings"].item()))
        network = cls(
            replace(settings, widths=tuple(settings.widths)), arrays["embeddings"][:, 0]
        )
        for name in _PARAMETERS:
            setattr(network, name, arrays[name])
        return network

    def _windows(
        self, texts: Sequence[np.ndarray], own_evidence: Sequence[np.ndarray] = ()
    ):
        """Return each window's token IDs and input vector, and each text's slice of windows.

        Windows start at every word and continue into the padding, so even an empty text has enough
        for k-max pooling.
        """
        extra_windows = self.settings.maxima
        stride = self.settings.dimensions
        padding = np.zeros(extra_windows + self._span - 1, np.int8)

        def pad_and_concat(sequences: Sequence[np.ndarray]) -> np.ndarray:
            return np.concatenate(
                [part for sequence in sequences for part in (sequence, padding)]
            )

        token_ids = pad_and_concat(texts)
        embedded = self.embeddings.take(token_ids, axis=0)
        if own_evidence:
            embedded[:, 0] -= pad_and_concat(own_evidence)
        inputs = sliding_window_view(embedded.ravel(), self._span * stride)[
            ::stride
        ].copy()
        starts = lengths_to_offsets(
            [len(text) + len(padding) for text in texts]
        ).tolist()
        window_slices = [
            slice(start, start + len(text) + extra_windows)
            for start, text in zip(starts, texts)
        ]
        return sliding_window_view(token_ids, self._span), inputs, window_slices

    def _pooled(self, inputs: np.ndarray, window_slices: Sequence[slice]):
        """Return the k-max pooled window indices and responses, each shaped (text, filter, rank)."""
        responses = (self.filters * self._mask) @ inputs.T
        shape = (len(window_slices), *self.output.shape)
        filter_indices = np.arange(len(responses))
        top_indices = np.empty(shape, np.int64)
        pooled = np.empty(shape)
        for rank in range(self.settings.maxima):
            max_indices = np.array(
                [span.start + responses[:, span].argmax(1) for span in window_slices]
            )
            top_indices[..., rank], pooled[..., rank] = (
                max_indices,
                responses[filter_indices, max_indices],
            )
            responses[filter_indices, max_indices] = -np.inf
        return top_indices, pooled

    def _pooled_in_stretches(self, text: np.ndarray) -> np.ndarray:
        """Apply k-max pooling to one text in chunks and merge the results."""
        chunk_maxima = []
        for start in range(0, len(text) + 1, STRETCH_WORDS):
            end = start + STRETCH_WORDS
            _, inputs, full_slices = self._windows([text[start : end + self._span - 1]])
            window_slices = (
                full_slices if end > len(text) else [slice(0, STRETCH_WORDS)]
            )
            chunk_maxima.append(self._pooled(inputs, window_slices)[1][0])
        return -np.sort(-np.hstack(chunk_maxima))[:, : self.settings.maxima]

    def _head(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        activations = np.maximum(pooled + self.filter_biases[:, None], 0)
        return activations, sigmoid((activations * self.output).sum((1, 2)) + self.bias)

    def probabilities(self, texts: Sequence[np.ndarray]) -> np.ndarray:
        """Predict the probability of class 1 for each text, without truncation."""
        if max(map(len, texts)) > STRETCH_WORDS:
            pooled = np.array([self._pooled_in_stretches(text) for text in texts])
        else:
            _, inputs, window_slices = self._windows(texts)
            _, pooled = self._pooled(inputs, window_slices)
        return self._head(pooled)[1]

    def dense_parameters(self) -> list[np.ndarray]:
        """Return all parameters except the embeddings."""
        return [self.filters, self.filter_biases, self.output, self.bias]

    def gradients(self, batch: Examples):
        """Backpropagate the weighted log loss. Return one gradient per dense parameter, the token
        IDs selected by pooling, and an embedding gradient for each of those tokens."""
        token_ids, inputs, window_slices = self._windows(
            batch.texts, batch.own_evidence
        )
        top_indices, pooled = self._pooled(inputs, window_slices)
        activations, predictions = self._head(pooled)
        logit_grads = batch.weights * (predictions - batch.labels)
        pooled_grads = logit_grads[:, None, None] * self.output * (activations > 0)
        dense_grads = [
            np.einsum("tfk,tfki->fi", pooled_grads, inputs[top_indices]) * self._mask,
            pooled_grads.sum((0, 2)),
            np.einsum("t,tfk->fk", logit_grads, activations),
            logit_grads.sum(keepdims=True),
        ]
        input_grads = pooled_grads[..., None] * (self.filters * self._mask)[:, None]
        return (
            dense_grads,
            token_ids[top_indices].ravel(),
            input_grads.reshape(-1, self.settings.dimensions),
        )

    def train(self, examples: Examples) -> None:
        """Train the dense parameters with mini-batch Adam. The embeddings use plain SGD, which
        keeps rare words from overfitting to the few documents they appear in."""
        settings = self.settings
        rng = np.random.default_rng(self.settings.seed)
        num_examples = len(examples.texts)
        num_steps = max(
            settings.min_steps, settings.epochs * num_examples // settings.batch_texts
        )
        num_epochs = num_steps * settings.batch_texts // num_examples + 1
        order = np.concatenate(
            [rng.permutation(num_examples) for _ in range(num_epochs)]
        )
        moments = [np.zeros((2, *param.shape)) for param in self.dense_parameters()]
        for step, batch_indices in enumerate(
            order[: num_steps * settings.batch_texts].reshape(num_steps, -1), 1
        ):
            dense_grads, token_ids, embedding_grads = self.gradients(
                examples.batch(batch_indices)
            )
            lr_scale = min(1.0, 2 * (1 - step / num_steps))
            np.subtract.at(
                self.embeddings,
                token_ids,
                lr_scale * settings.embedding_step_size * embedding_grads,
            )
            self.embeddings[0] = 0
            for param, grad, (exp_avg, exp_avg_sq) in zip(
                self.dense_parameters(), dense_grads, moments
            ):
                grad = grad + settings.decay * param
                exp_avg += 0.1 * (grad - exp_avg)
                exp_avg_sq += 0.001 * (grad**2 - exp_avg_sq)
                denom = np.sqrt(exp_avg_sq / (1 - 0.999**step)) + 1e-8
                param -= (
                    lr_scale * settings.step_size * exp_avg / (1 - 0.9**step) / denom
                )
