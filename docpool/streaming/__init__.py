"""Structured Streaming versions of the ingestion, cleaning, weighting and pooling jobs."""
