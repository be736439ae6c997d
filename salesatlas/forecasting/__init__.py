"""Drift baseline in Spark SQL and automatic ARIMA per series."""
