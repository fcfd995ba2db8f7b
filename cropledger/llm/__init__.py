"""Corpus preparation for LLM training: extraction, quality filtering, deduplication and packing."""
