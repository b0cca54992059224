"""Readers and writers for input tables, CSV exports, scratch space, reports and the store."""
