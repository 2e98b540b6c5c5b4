"""Fitted models: baselines, seasonality, segments, demand forecasts and risk."""
