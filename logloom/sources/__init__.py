"""I/O for input tables, log folders, result tables and scratch storage."""
