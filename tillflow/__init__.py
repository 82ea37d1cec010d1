"""Spark pipelines for customer features, segment scoring and latency monitoring on invoice lines."""

__version__ = "0.1.0"
