"""Reading the source tables, storing feature tables and models, and writing
and reading comma-separated file sets for tools outside Spark."""
