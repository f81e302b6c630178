"""Weekly retail sales warehouse, reporting and forecasting on Spark."""

__version__ = "0.1.0"
