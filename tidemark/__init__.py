"""Tidemark: daily sentiment indices for any number of crypto markets, built on Spark."""

__version__ = "0.1.0"
