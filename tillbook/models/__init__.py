"""Forecasting and estimation models trained on the ledger."""
