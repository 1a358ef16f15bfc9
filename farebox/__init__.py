"""Monthly taxi-trip analytics on Spark: ingest, unify, upsert and report."""
