"""Batch and streaming analytics for a truck fleet, built on PySpark."""

__version__ = "0.1.0"
