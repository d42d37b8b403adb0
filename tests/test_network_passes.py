"""Tests that network training skips unnecessary parameter updates."""

import numpy as np
import pyarrow as pa

from shelfcast.models.layers import (
    TrainingBlock,
    LayerWeights,
    NetworkSettings,
    run_adam_round,
)
from shelfcast.models.network import NetworkWeights, _train_on_block
from shelfcast.models.specs import NETWORK_MODELS

SPEC = NETWORK_MODELS[0]
SETTINGS = NetworkSettings()
LAYERS = LayerWeights.starting_from([0.0], 1, 2, SETTINGS)


def test_pass_after_final_round_returns_only_losses():
    weights = NetworkWeights(
        {"shop": 2}, np.zeros(1), np.ones(1), np.zeros(1), np.ones(1), LAYERS
    )
    rows = [
        dict(
            ticket=n,
            keys=[n % 3],
            numbers=[n / 20],
            targets=[n % 2.0],
            validates=n > 15,
        )
        for n in range(20)
    ]
    final_round_output, evaluation_output = (
        _train_on_block(
            SPEC,
            SETTINGS,
            round_number,
            weights,
            pa.Table.from_pylist(rows),
            pa.table({}),
        ).to_pylist()
        for round_number in (SPEC.max_rounds, SPEC.max_rounds + 1)
    )
    assert len(final_round_output) > 2 and evaluation_output == final_round_output[:2]


def test_adam_round_updates_only_referenced_embedding_elements():
    block = TrainingBlock(
        np.ones((2, 1)), np.array([[1, 2], [5, 6]]), np.array([[0.0], [1.0]])
    )
    embeddings = np.arange(8.0)
    _, updated_embeddings = run_adam_round(SPEC, SETTINGS, 1, LAYERS, embeddings, block)
    assert np.flatnonzero(updated_embeddings != embeddings).tolist() == [1, 2, 5, 6]
