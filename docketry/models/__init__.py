"""Prediction, forecasting, clustering and record linkage. Models train on historical data and score later records."""
