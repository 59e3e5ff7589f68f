"""Column expressions for dates, geospatial data, store keys and numbers."""
