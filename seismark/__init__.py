"""Seismark: ingest, geocode, store and summarise seismic event feeds with PySpark."""

__version__ = "0.1.0"
