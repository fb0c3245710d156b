"""DataFrame operators of the three stages: prepare, model, explain."""
