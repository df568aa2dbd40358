"""Structured Streaming utilities for query execution, windowing, ordering and feed replay."""
