"""Trend, forecasting and clustering models for sensor readings."""
