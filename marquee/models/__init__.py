"""Fitted models and their recommendations, forecasts and evaluation metrics."""
