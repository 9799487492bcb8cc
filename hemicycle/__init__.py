"""Spark jobs that ingest, clean, model and analyze a legislature's open data."""

__version__ = "0.1.0"
