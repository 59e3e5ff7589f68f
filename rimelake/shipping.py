"""Serialization of the library's Python task functions for the executors."""

import sys

from pyspark import cloudpickle


def pickle_module_by_value(module_name: str) -> None:
    """Register a module for pickling by value, so executors don't need the library installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
