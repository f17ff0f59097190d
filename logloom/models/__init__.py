"""Models trained on the log. Predictive models are evaluated on a time-based holdout set."""
