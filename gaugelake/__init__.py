"""Ingest, audit and maintain a data lake of gauge readings with PySpark."""

__version__ = "0.1.0"
