"""Data sources and sinks: tables, files, topics, search indexes and keyed tables."""
