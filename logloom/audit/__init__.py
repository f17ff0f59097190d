"""Audit reports on data access, approvals and suspicious activity."""
