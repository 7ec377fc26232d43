"""Warehouse loads, market analyses and price models for short-term-rental data, on Spark."""

__version__ = "0.1.0"
