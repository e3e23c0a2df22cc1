"""Structured Streaming versions of the staging and reporting jobs."""
