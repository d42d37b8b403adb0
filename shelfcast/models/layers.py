"""Forward pass, backpropagation and optimizer for the embedding network, on one block of rows.

A row's inputs are its standardized numeric features and its category embeddings, which feed a ReLU hidden layer.
Each embedding element is also multiplied by a learned linear combination of the numeric features, as in a
factorization machine (Rendle, 2010), so every category value can have its own response to them. Each target's score
is linear in the inputs, these interactions and the hidden activations.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from shelfcast.defaults import SEED
from shelfcast.models.specs import ModelSpec

# Decay rates (beta1, beta2) for the first and second moment estimates in Adam (Kingma and Ba, 2015).
_MOMENTUM, _SQUARE_MOMENTUM = 0.9, 0.999


@dataclass(frozen=True)
class NetworkSettings:
    """Architecture and training hyperparameters for the embedding network.

    Attributes:
        block_rows: Approximate number of rows a task trains on per block and round. Every row belongs to a block.
        batch_rows: Mini-batch size.
        rate: Initial learning rate. It is divided by the round number.
        weight_penalty: L2 regularization strength for the layer weights.
        vector_penalty: L2 regularization strength for the embeddings. It makes the zero vector, which unseen
            values get, represent a typical value.
    """

    hidden_units: int = 32
    block_rows: int = 16_000
    batch_rows: int = 64
    rate: float = 0.01
    weight_penalty: float = 0.01
    vector_penalty: float = 0.02
    seed: int = SEED


class LayerWeights(NamedTuple):
    """All weights except the embeddings. ``output`` has one row per input, interaction term and hidden unit."""

    blends: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def starting_from(
        cls,
        base_scores: list[float],
        n_numeric: int,
        embedding_dim: int,
        settings: NetworkSettings,
    ) -> LayerWeights:
        """Initialize layers that output ``base_scores`` for every row while all embeddings are zero."""
        rng = np.random.default_rng(settings.seed)
        n_inputs = n_numeric + embedding_dim
        n_hidden = settings.hidden_units
        blends = rng.normal(0, n_numeric**-0.5, (n_numeric, embedding_dim))
        hidden = rng.normal(0, n_inputs**-0.5, (n_inputs, n_hidden))
        output = np.zeros((n_inputs + embedding_dim + n_hidden, len(base_scores)))
        output[n_inputs : n_inputs + embedding_dim] = embedding_dim**-0.5
        return cls(blends, hidden, np.zeros(n_hidden), output, np.array(base_scores))

    def flat(self) -> np.ndarray:
        """Flatten all weights into a 1-D array."""
        return np.concatenate([array.ravel() for array in self])

    def filled_from(self, flat_weights: np.ndarray) -> LayerWeights:
        """Return layers with the same shapes whose arrays are views of ``flat_weights``."""
        chunks = np.split(flat_weights, np.cumsum([array.size for array in self]))
        return LayerWeights(
            *(chunk.reshape(array.shape) for array, chunk in zip(self, chunks))
        )

    def _units(self, inputs: np.ndarray) -> np.ndarray:
        numeric, embedded = np.hsplit(inputs, [len(self.blends)])
        relu = np.maximum(inputs @ self.hidden + self.hidden_bias, 0)
        return np.hstack([inputs, embedded * (numeric @ self.blends), relu])

    def scores(self, inputs: np.ndarray) -> np.ndarray:
        """Run the forward pass and return a score for each row of ``inputs`` and each target."""
        return self._units(inputs) @ self.output + self.output_bias

    def gradients(
        self, spec: ModelSpec, inputs: np.ndarray, targets: np.ndarray
    ) -> tuple[LayerWeights, np.ndarray]:
        """Return the gradients of the mean negative log-likelihood with respect to the weights and input embeddings."""
        (numeric, embedded), units = np.hsplit(inputs, [len(self.blends)]), self._units(
            inputs
        )
        errors = (
            spec.expected(units @ self.output + self.output_bias) - targets
        ) / len(inputs)
        hidden_offset = inputs.shape[1] + embedded.shape[1]
        d_inputs, d_interactions, d_relu = np.hsplit(
            errors @ self.output.T, [inputs.shape[1], hidden_offset]
        )
        d_hidden = d_relu * (units[:, hidden_offset:] > 0)
        d_blends = numeric.T @ (d_interactions * embedded)
        d_weights = LayerWeights(
            d_blends,
            inputs.T @ d_hidden,
            d_hidden.sum(axis=0),
            units.T @ errors,
            errors.sum(axis=0),
        )
        d_inputs = d_inputs + d_hidden @ self.hidden.T
        return d_weights, d_inputs[:, len(self.blends) :] + d_interactions * (
            numeric @ self.blends
        )


class TrainingBlock(NamedTuple):
    """A block of training rows. ``cells`` holds each row's indices into the flattened embedding array."""

    numbers: np.ndarray
    cells: np.ndarray
    targets: np.ndarray

    def rows(self, selector: np.ndarray) -> TrainingBlock:
        """Select rows by index array or boolean mask."""
        return TrainingBlock(*(array[selector] for array in self))

    def inputs(self, vectors: np.ndarray) -> np.ndarray:
        """Build the input matrix from the numeric features and the looked-up embeddings."""
        return np.hstack([self.numbers, vectors[self.cells]])


def run_adam_round(
    spec: ModelSpec,
    settings: NetworkSettings,
    round_no: int,
    layers: LayerWeights,
    vectors: np.ndarray,
    block: TrainingBlock,
) -> tuple[LayerWeights, np.ndarray]:
    """Run one round of Adam on a block and return the updated layers and embeddings, optimized jointly.

    A block much smaller than ``block_rows`` is trained for several epochs, so all rounds take a similar number of steps.
    """
    n_weights = len(layers.flat())
    n_rows = len(block.targets)
    # Elements that no row references, such as the padding of narrow embeddings, never change and are excluded.
    updated_vectors = vectors.copy()
    used_mask = np.bincount(block.cells.ravel(), minlength=len(vectors)) > 0
    block = block._replace(cells=(used_mask.cumsum() - 1)[block.cells])
    params = np.concatenate([layers.flat(), vectors[used_mask]])
    layers, vectors = layers.filled_from(params), params[n_weights:]
    penalties = LayerWeights(
        *(
            np.full(array.shape, settings.weight_penalty * (array.ndim > 1))
            for array in layers
        )
    ).flat()
    first_moment, second_moment, gradient, buffer = np.zeros((4, len(params)))
    rng = np.random.default_rng([settings.seed, round_no])
    n_batches = -(-n_rows // settings.batch_rows)
    n_epochs = max(settings.block_rows // settings.batch_rows // n_batches, 1)
    batches = [
        indices
        for _ in range(n_epochs)
        for indices in np.array_split(rng.permutation(n_rows), n_batches)
    ]
    for step, indices in enumerate(batches, start=1):
        batch = block.rows(indices)
        inputs = batch.inputs(vectors)
        d_weights, d_embedded = layers.gradients(spec, inputs, batch.targets)
        d_embedded += (
            settings.vector_penalty * inputs[:, len(layers.blends) :] / len(indices)
        )
        gradient[:n_weights] = d_weights.flat() + penalties * params[:n_weights]
        gradient[n_weights:] = np.bincount(
            batch.cells.ravel(), d_embedded.ravel(), len(vectors)
        )
        first_moment *= _MOMENTUM
        first_moment += np.multiply(gradient, 1 - _MOMENTUM, out=buffer)
        second_moment *= _SQUARE_MOMENTUM
        second_moment += np.multiply(
            np.square(gradient, out=buffer), 1 - _SQUARE_MOMENTUM, out=buffer
        )
        denominator = np.sqrt(
            np.divide(second_moment, 1 - _SQUARE_MOMENTUM**step, out=buffer), out=buffer
        )
        denominator += 1e-8
        update = np.divide(first_moment, 1 - _MOMENTUM**step, out=gradient)
        update /= denominator
        # Decay the learning rate linearly within the round so that the last batches do not dominate the result.
        update *= settings.rate / round_no * 2 * (1 - (step - 1) / len(batches))
        params -= update
    updated_vectors[used_mask] = vectors
    return layers, updated_vectors
