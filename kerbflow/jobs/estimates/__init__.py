"""Approximate aggregates, forecasts and predictions for planning."""
