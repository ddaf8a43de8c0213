"""Demand forecasting and stock allocation on Apache Spark."""

__version__ = "0.2.0"
