"""Streaming versions of the cleaning, monitoring and serving jobs."""
