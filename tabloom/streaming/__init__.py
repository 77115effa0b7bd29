"""Restartable Structured Streaming versions of loading, scoring and quality monitoring."""
