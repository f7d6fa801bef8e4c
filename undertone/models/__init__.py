"""Trainable models for sentiment scoring, word weighting, theme clustering and forecasting."""
