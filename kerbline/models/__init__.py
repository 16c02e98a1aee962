"""Delay models: ARIMA, linear regression, random forests and a per-ping effects model."""
