"""Predict an event's token count from its prompt length and model.

This is a per-event regression, not a time series forecast.
"""
