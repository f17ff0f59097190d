"""Logical plans that several reports share: entries by kind, runs, cohorts and saved queries."""
