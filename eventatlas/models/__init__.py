"""Statistical models, fitted on event counts pre-aggregated in Spark."""
