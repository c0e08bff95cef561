"""Prepare workforce panel data and forecast many short time series in parallel on Apache Spark."""

__version__ = "0.1.0"
