"""Cohort definition analysis: concept usage, co-occurrence and saved query dependencies."""
