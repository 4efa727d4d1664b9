"""Closing price forecasting: DataFrame-based neural network training, scoring and selection."""
