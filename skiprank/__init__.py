"""Pairwise learning to rank from clicks, on Apache Spark."""

__version__ = "0.1.0"
