"""Validate, apply and respond to marketplace API requests in batch."""
