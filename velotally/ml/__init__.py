"""Demand models: features, training, tuning, explanation and scoring."""
