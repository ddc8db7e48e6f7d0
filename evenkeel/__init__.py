"""Skew-safe sales rollups and batch platform health checks on PySpark."""

__version__ = "0.1.0"
