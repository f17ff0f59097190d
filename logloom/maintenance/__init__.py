"""Maintenance of the usage table and its derived tables."""
