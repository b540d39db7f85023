"""Prediction, forecasting and clustering models trained on the stored tables using MLlib and plain aggregations."""
