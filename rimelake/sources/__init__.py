"""Readers and writers for Parquet datasets, versioned tables and key-value stores."""
