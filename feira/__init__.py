"""Feira: loading, reporting, search and document sync for an online marketplace, on Apache Spark."""

__version__ = "0.1.0"
