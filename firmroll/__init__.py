"""Firmroll: load, clean, deduplicate, search and audit a company directory on Spark."""

__version__ = "0.1.0"
