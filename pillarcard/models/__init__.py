"""Models fitted to the measurements: difficulty, weights, forecasts, clusters and likely owners."""
