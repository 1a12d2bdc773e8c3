"""Marketplace review analytics on Spark: from captured responses to published marts."""

__version__ = "0.1.0"
