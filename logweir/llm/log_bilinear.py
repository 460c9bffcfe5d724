"""A log-bilinear model for next-symbol prediction, trained with noise-contrastive estimation (NCE).

See Mnih and Teh, "A Fast and Simple Algorithm for Training Neural Probabilistic Language Models" (2012).
The predicted vector is the sum of the context embeddings, each multiplied by its position matrix. A symbol's
unnormalised probability is prior * exp(prediction . embedding + bias). The prior is also the noise distribution.
"""

from typing import NamedTuple

import numpy as np

# Each group of NOISE_GROUP examples shares the same NOISE_SAMPLES noise symbols.
NOISE_GROUP = 32
NOISE_SAMPLES = 8
LEARNING_RATE = 0.15
ROWS_PER_PREDICTION = 2048
# Small enough for a block of logits to fit in the CPU cache.
ROWS_PER_PRODUCT = 64
# A sum of exponentials keeps full float32 precision while the absolute value of its log is within this bound.
SAFE_EXPONENT = 60


class Weights(NamedTuple):
    """Model parameters: input embeddings, stacked position matrices, and output embeddings with a bias column."""

    inputs: np.ndarray
    mixers: np.ndarray
    outputs: np.ndarray

    @classmethod
    def initial(
        cls, num_inputs: int, num_outputs: int, context_size: int, dimensions: int
    ) -> "Weights":
        """Create deterministic initial weights that predict the prior."""
        rng = np.random.default_rng(0)
        inputs = rng.normal(0, 0.1, (num_inputs, dimensions))
        position_matrices = np.vstack(
            [np.eye(dimensions) / distance for distance in range(1, context_size + 1)]
        )
        return cls(
            *(
                param.astype(np.float32)
                for param in (
                    inputs,
                    position_matrices,
                    np.zeros((num_outputs, dimensions + 1)),
                )
            )
        )

    def flat(self) -> np.ndarray:
        """Flatten all weights into a single vector."""
        return np.concatenate([param.ravel() for param in self])

    def filled(self, vector: np.ndarray) -> "Weights":
        """Unflatten `vector` into new weights with the same shapes as these."""
        chunks = np.split(
            vector.astype(np.float32), np.cumsum([param.size for param in self[:-1]])
        )
        return Weights(
            *(chunk.reshape(param.shape) for chunk, param in zip(chunks, self))
        )

    def predict(self, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated context embeddings and the predicted vectors, which end in a 1 for the bias."""
        context_embeddings = self.inputs.take(contexts, axis=0).reshape(
            len(contexts), -1
        )
        predicted = np.ones((len(contexts), self.outputs.shape[1]), np.float32)
        predicted[:, :-1] = context_embeddings @ self.mixers
        return context_embeddings, predicted


class Trainer:
    """Minimises the NCE loss with Adagrad, starting from a copy of the given weights."""

    def __init__(self, weights: Weights, prior: np.ndarray, seed: int) -> None:
        self.weights = weights.filled(weights.flat())
        self._squares = [np.ones((len(param), 1), np.float32) for param in weights]
        self._prior = prior
        self._random = np.random.default_rng(seed)

    def learn(self, contexts: np.ndarray, targets: np.ndarray, batch_size: int) -> None:
        """Train for one pass over the shuffled examples. A few are repeated to pad the last noise group."""
        num_groups = -(-len(targets) // NOISE_GROUP)
        shuffled_indices = np.resize(
            self._random.permutation(len(targets)), (num_groups, NOISE_GROUP)
        )
        noise = self._random.choice(
            len(self._prior), (num_groups, NOISE_SAMPLES), p=self._prior
        )
        groups_per_batch = max(1, batch_size // NOISE_GROUP)
        for start in range(0, num_groups, groups_per_batch):
            batch = shuffled_indices[start : start + groups_per_batch].ravel()
            examples = contexts.take(batch, axis=0), targets[batch]
            grads = nce_gradient(
                self.weights, *examples, noise[start : start + groups_per_batch]
            )
            for param, grad, squared_grad_sum in zip(
                self.weights, grads, self._squares
            ):
                squared_grad_sum += (
                    np.einsum("ij,ij->i", grad, grad)[:, None] / grad.shape[1]
                )
                param -= grad * (LEARNING_RATE / np.sqrt(squared_grad_sum))


def nce_gradient(
    weights: Weights, contexts: np.ndarray, targets: np.ndarray, noise: np.ndarray
) -> Weights:
    """Compute the gradient of the target-vs-noise logistic loss. Each row of `noise` is shared by one group."""
    context_embeddings, predicted = weights.predict(contexts)
    by_group = predicted.reshape(len(noise), -1, predicted.shape[1])
    target_embeddings = weights.outputs.take(targets, axis=0)
    noise_embeddings = weights.outputs.take(noise, axis=0)
    log_noise_ratio = np.float32(np.log(noise.shape[1]))
    target_error = (
        _sigmoid(np.einsum("ij,ij->i", predicted, target_embeddings) - log_noise_ratio)[
            :, None
        ]
        - 1
    )
    noise_error = _sigmoid(by_group @ noise_embeddings.swapaxes(1, 2) - log_noise_ratio)

    grad_predicted = (
        target_error * target_embeddings
        + (noise_error @ noise_embeddings).reshape(predicted.shape)
    )[:, :-1]
    grad_outputs = _scatter_add_rows(weights.outputs, targets, target_error * predicted)
    grad_outputs += _scatter_add_rows(
        weights.outputs, noise, noise_error.swapaxes(1, 2) @ by_group
    )
    grad_inputs = _scatter_add_rows(
        weights.inputs, contexts, grad_predicted @ weights.mixers.T
    )
    return Weights(grad_inputs, context_embeddings.T @ grad_predicted, grad_outputs)


def log_probabilities(
    weights: Weights, prior: np.ndarray, contexts: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Return the natural log probability of each target, normalised exactly over all symbols."""
    outputs = weights.outputs.copy()
    outputs[:, -1] += np.log(prior)
    result = np.empty(len(targets))
    for start in range(0, len(targets), ROWS_PER_PREDICTION):
        rows = slice(start, start + ROWS_PER_PREDICTION)
        predicted = weights.predict(contexts[rows])[1]
        target_logits = np.einsum(
            "ij,ij->i", predicted, outputs.take(targets[rows], axis=0)
        )
        result[rows] = target_logits - _log_normalisers(predicted, outputs)
    return result


def _log_normalisers(predicted: np.ndarray, outputs: np.ndarray) -> np.ndarray:
    """Compute the log-sum-exp over all output logits for each predicted vector.

    NCE training keeps the sums near 1, so they are computed directly. Only rows whose sum overflows or
    underflows are recomputed in log space.
    """
    outputs_t = np.ascontiguousarray(outputs.T)
    ones = np.ones(len(outputs), np.float32)
    sums = np.empty(len(predicted), np.float32)
    with np.errstate(over="ignore", divide="ignore"):
        for start in range(0, len(predicted), ROWS_PER_PRODUCT):
            rows = slice(start, start + ROWS_PER_PRODUCT)
            logits = predicted[rows] @ outputs_t
            sums[rows] = np.exp(logits, out=logits) @ ones
        result = np.log(sums)
    is_unstable = np.abs(result) > SAFE_EXPONENT
    result[is_unstable] = np.logaddexp.reduce(
        predicted[is_unstable] @ outputs_t, axis=1, dtype=np.float64
    )
    return result


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def _scatter_add_rows(
    template: np.ndarray, indices: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Scatter-add `values` at the given row indices into a zero matrix shaped like `template`."""
    total = np.zeros(template.size, template.dtype)
    np.add.at(
        total,
        (
            indices.reshape(-1, 1) * template.shape[1] + np.arange(template.shape[1])
        ).ravel(),
        values.ravel(),
    )
    return total.reshape(template.shape)
