"""Scoring, segmentation, recommendation and forecasting models trained on the event history."""
