"""Enrichment and analysis of user events with attributes from a key-value store."""
