"""Crop price analytics and marketplace bookkeeping on Apache Spark."""

__version__ = "0.1.0"
