"""End-to-end jobs of the three stages: prepare, model, explain."""
