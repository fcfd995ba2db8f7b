"""Training, persistence and inference for price models."""
