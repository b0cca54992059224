"""Marketplace analytics queries: marts, reports, profiles, data quality checks, geospatial analysis and search."""
