"""Batch jobs that maintain stored tables. Each can be safely interrupted and restarted at any point."""
