"""Prediction and scoring models trained on orders and events."""
