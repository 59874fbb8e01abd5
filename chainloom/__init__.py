"""Ingestion, staging and analytics for Ethereum and Base transactions, on PySpark."""

__version__ = "0.1.0"
