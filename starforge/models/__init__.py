"""Models trained on order data. Each takes its training data separately from its scoring data."""
