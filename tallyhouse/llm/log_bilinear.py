"""A log-bilinear trigram model in NumPy, trained with noise-contrastive estimation (NCE).

The two preceding symbols predict a vector: the sum of their embeddings, each multiplied by a
position-specific matrix. A symbol's score is the dot product of that vector and its target
embedding, plus a bias (Mnih and Teh, "A Fast and Simple Algorithm for Training Neural
Probabilistic Language Models", 2012).
"""

import numpy as np

CONTEXT = 2
# Number of examples that share noise samples, so noise can be scored by matrix multiplication.
_GROUP = 32
_NORMALISER_BATCH = 128


class LogBilinear:
    """Log-bilinear model whose parameters are views of a flat `weights` vector, for easy averaging."""

    def __init__(self, weights: np.ndarray, vocab_size: int, dimensions: int):
        self.weights = weights
        self.symbols = vocab_size
        self.dimensions = dimensions
        table_size = vocab_size * dimensions
        contexts, targets, self.biases, positions = np.split(
            weights, [table_size, 2 * table_size, 2 * table_size + vocab_size]
        )
        self.contexts = contexts.reshape(vocab_size, dimensions)
        self.targets = targets.reshape(vocab_size, dimensions)
        self.positions = positions.reshape(CONTEXT, dimensions, dimensions)

    def __reduce__(self):
        return type(self), (self.weights, self.symbols, self.dimensions)

    @classmethod
    def from_unigram(
        cls, unigram_probs: np.ndarray, dimensions: int, seed: int
    ) -> "LogBilinear":
        """Create an untrained model with unigram biases and small random embeddings."""
        embeddings = np.random.default_rng(seed).normal(
            0, 0.05, 2 * len(unigram_probs) * dimensions
        )
        positions = np.tile(np.eye(dimensions).ravel(), CONTEXT)
        weights = np.concatenate(
            [embeddings, np.log(unigram_probs), positions], dtype=np.float32
        )
        return cls(weights, len(unigram_probs), dimensions)

    def with_weights(self, weights: np.ndarray) -> "LogBilinear":
        """Return a model of the same shape with a copy of `weights`."""
        return type(self)(np.array(weights, np.float32), self.symbols, self.dimensions)

    def predict(self, histories: np.ndarray) -> np.ndarray:
        """Return the predicted vector for each history (a column of `CONTEXT` symbols)."""
        tables = self.contexts @ self.positions
        return sum(
            table.take(symbols, axis=0) for table, symbols in zip(tables, histories)
        )

    def scores(self, predicted: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Return the unnormalised log probability of each symbol."""
        dot_products = np.einsum(
            "nd,nd->n", predicted, self.targets.take(symbols, axis=0)
        )
        return dot_products + self.biases.take(symbols)

    def log_normalisers(self, histories: np.ndarray) -> np.ndarray:
        """Compute each history's log-sum-exp over the vocabulary, using batched matrix products."""
        predicted = self.predict(histories)
        log_norms = np.empty(len(predicted), np.float32)
        for start in range(0, len(predicted), _NORMALISER_BATCH):
            batch = slice(start, start + _NORMALISER_BATCH)
            scores = predicted[batch] @ self.targets.T
            scores += self.biases
            max_scores = scores.max(axis=1)
            scores -= max_scores[:, None]
            log_norms[batch] = max_scores + np.log(
                np.exp(scores, out=scores).sum(axis=1)
            )
        return log_norms

    def contrast_gradient(
        self,
        histories: np.ndarray,
        symbols: np.ndarray,
        noise: np.ndarray,
        log_noise: np.ndarray,
    ) -> np.ndarray:
        """Compute the gradient of the NCE log likelihood (observed symbols versus noise).

        Each row of `noise` is shared by an equal-sized group of consecutive examples. `log_noise`
        is the log of each symbol's expected count in one such row.
        """
        predicted = self.predict(histories)
        grouped = predicted.reshape(len(noise), -1, self.dimensions)
        noise_embeddings = self.targets.take(noise, axis=0)
        noise_logits = (
            grouped @ noise_embeddings.mT
            + (self.biases - log_noise).take(noise)[:, None]
        )
        noise_grad = -_sigmoid(noise_logits)
        data_grad = _sigmoid(log_noise.take(symbols) - self.scores(predicted, symbols))[
            :, None
        ]

        gradient = self.with_weights(np.zeros_like(self.weights))
        gradient.targets[:] = self._sum_by(symbols, data_grad * predicted)
        gradient.targets[:] += self._sum_by(noise.ravel(), noise_grad.mT @ grouped)
        gradient.biases[:] = np.bincount(symbols, data_grad.ravel(), self.symbols)
        gradient.biases[:] += np.bincount(
            noise.ravel(), noise_grad.sum(axis=1).ravel(), self.symbols
        )
        predicted_grad = data_grad * self.targets.take(symbols, axis=0)
        predicted_grad += (noise_grad @ noise_embeddings).reshape(predicted.shape)
        for position, context_symbols in enumerate(histories):
            grad_by_symbol = self._sum_by(context_symbols, predicted_grad)
            gradient.contexts[:] += grad_by_symbol @ self.positions[position].T
            gradient.positions[position] = self.contexts.T @ grad_by_symbol
        return gradient.weights

    def _sum_by(self, symbols: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        sums = np.zeros(self.symbols * self.dimensions, np.float32)
        flat_indices = (symbols * self.dimensions)[:, None] + np.arange(self.dimensions)
        np.add.at(sums, flat_indices.ravel(), vectors.ravel())
        return sums.reshape(self.symbols, self.dimensions)


class ContrastiveTrainer:
    """Trains a copy of a model with AdaGrad, sampling NCE noise from the unigram distribution."""

    BATCH = 4096
    NOISE_SAMPLES = 16
    LEARNING_RATE = 0.15

    def __init__(
        self, model: LogBilinear, unigram_probs: np.ndarray, rng: np.random.Generator
    ):
        self.model = model.with_weights(model.weights)
        self._random = rng
        self._cumulative = np.cumsum(unigram_probs)[:-1]
        self._log_noise = np.log(self.NOISE_SAMPLES * unigram_probs).astype(np.float32)
        self._squares = np.ones_like(model.weights)

    def learn(self, histories: np.ndarray, symbols: np.ndarray) -> None:
        """Train for one epoch on shuffled examples, repeating a few to pad the last group."""
        indices = self._random.permutation(len(symbols))
        indices = np.resize(indices, len(indices) + -len(indices) % _GROUP)
        for start in range(0, len(indices), self.BATCH):
            batch = indices[start : start + self.BATCH]
            uniform_samples = self._random.random(
                (len(batch) // _GROUP, self.NOISE_SAMPLES)
            )
            noise = self._cumulative.searchsorted(uniform_samples)
            gradient = self.model.contrast_gradient(
                histories.take(batch, axis=1),
                symbols.take(batch),
                noise,
                self._log_noise,
            )
            self._squares += gradient * gradient
            self.model.weights += self.LEARNING_RATE * gradient / np.sqrt(self._squares)


class NormalisedScorer:
    """Computes exact log probabilities, caching each history's normaliser on first use."""

    def __init__(self, model: LogBilinear):
        self._model = model
        self._shape = (model.symbols,) * CONTEXT
        self._normalisers = np.full(model.symbols**CONTEXT, np.nan, np.float32)

    def log_probabilities(
        self, histories: np.ndarray, symbols: np.ndarray
    ) -> np.ndarray:
        """Return the natural log probability of each symbol given its history."""
        history_ids = np.ravel_multi_index(histories, self._shape)
        uncached = np.unique(history_ids[np.isnan(self._normalisers.take(history_ids))])
        self._normalisers[uncached] = self._model.log_normalisers(
            np.unravel_index(uncached, self._shape)
        )
        scores = self._model.scores(self._model.predict(histories), symbols)
        return np.minimum(scores - self._normalisers.take(history_ids), 0).astype(
            np.float64
        )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)
