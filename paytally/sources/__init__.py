"""Readers and writers of the raw sources and of the published tables."""
