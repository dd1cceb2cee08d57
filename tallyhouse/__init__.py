"""Tallyhouse: the lakehouse and back office of a card payment network, as PySpark jobs."""

__version__ = "0.1.0"
