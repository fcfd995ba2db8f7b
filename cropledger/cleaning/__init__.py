"""Parsing, validation and deduplication of raw price reports."""
