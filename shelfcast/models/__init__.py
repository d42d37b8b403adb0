"""Sale probability and unit count models: inputs, training, persistence and scoring."""
