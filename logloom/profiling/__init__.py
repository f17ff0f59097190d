"""Log profiling and data quality checks that help with writing and validating views."""
