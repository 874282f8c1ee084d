"""Models trained on events and sessions. Predictive models take a cutoff to prevent leakage of future data."""
