"""Structured Streaming versions of the prepare-stage jobs over arriving purchases."""
