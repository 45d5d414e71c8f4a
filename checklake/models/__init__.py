"""Forecasting, clustering and scoring models trained on check data."""
