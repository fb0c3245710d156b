"""fraudlens: fraud analytics on large transaction tables, expressed as Spark jobs.

The package cleans and deduplicates web-shop purchases, geolocates them by IP range,
builds per-user behaviour features, profiles and rebalances skewed classes, trains and
cross-validates class-weighted logistic regression and random forests with MLlib, and
explains forest predictions with global and per-transaction feature attributions.

Every operator is a function from DataFrames to DataFrames; nothing passes whole through
the Spark driver except fitted model parameters and a handful of aggregates.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
