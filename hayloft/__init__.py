"""Hayloft: a sales and rental data warehouse on PySpark."""

__version__ = "0.1.0"
