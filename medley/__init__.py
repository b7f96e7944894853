"""Blend recommendation models on Spark, publish the lists and evaluate them on user feedback."""

__version__ = "0.1.0"
