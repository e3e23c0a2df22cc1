"""Readers and writers: raw tables, API payloads, landing extracts, catalog sheets, dumps."""
