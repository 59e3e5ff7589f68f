"""Spark jobs for a data lake of weather observations and user events."""

__version__ = "0.1.0"
