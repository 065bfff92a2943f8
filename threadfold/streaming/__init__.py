"""Structured Streaming jobs that keep forum results current as batches arrive."""
