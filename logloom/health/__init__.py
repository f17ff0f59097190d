"""Health metrics for the service and its warehouse: latency, load, errors and SQL usage."""
