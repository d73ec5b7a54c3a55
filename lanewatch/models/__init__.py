"""Models trained on recorded matches: features, training, storage and scoring."""
