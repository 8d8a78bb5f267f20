"""Batch and streaming jobs for a loyalty-card programme, built on PySpark."""

__version__ = "0.1.0"
