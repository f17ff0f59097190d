"""Usage analytics: how much the service is used, by whom, and for what."""
